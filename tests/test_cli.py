import json
from datetime import date
from pathlib import Path

import pytest

from almoner import cli
from almoner.configuration import read_configuration, coerce_arguments
from almoner.sources.tables import Table
from tests.support import make_gift_rows, write_warehouse

EXAMPLE_CONFIG_PATHS = sorted(
    (Path(__file__).parent.parent / "examples").glob("*.json")
)


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda *args: spark)


def test_query_applies_config_overrides_and_writes_output(spark, tmp_path):
    gifts = make_gift_rows((1, date(2020, 1, 5), 7.0), (1, date(2020, 1, 9), 9.0))
    source = write_warehouse(tmp_path / "tables", gifts=gifts)
    (tmp_path / "job.json").write_text(
        json.dumps({"as_of": "2020-01-01", "horizon_days": 100})
    )
    options = [
        "--source",
        source,
        "--output",
        str(tmp_path),
        "--config",
        str(tmp_path / "job.json"),
    ]
    cli.main(["horizon_labels", *options, "--set", "horizon_days=5"])
    assert Table(spark, str(tmp_path / "horizon_labels")).read().collect() == [
        (1, 1, 1, 7.0, 7.0)
    ]


def test_job_writes_its_own_output(spark, tmp_path):
    (tmp_path / "gifts.csv").write_text(
        "donor_id,payment_date,payment_amount\n1,2024-01-01,5\n"
    )
    cli.main(
        [
            "import_gifts",
            "--output",
            str(tmp_path),
            "--set",
            f"path={tmp_path / 'gifts.csv'}",
            "--show",
            "0",
        ]
    )
    assert Table(spark, str(tmp_path / "gifts")).read().first().payment_amount == 5


def test_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    help_text = capsys.readouterr().out
    assert all(f"\n  {name} " in help_text for name in cli.JOBS)


@pytest.mark.parametrize(
    ("arguments", "complaint"),
    [
        (["feature_windowed"], "try features_windowed"),
        (["features_windowed"], "missing a required argument: 'source'"),
        (["features_windowed", "--source", "x", "--set", "as_of=soon"], "soon"),
        (["features_windowed", "--config", "absent.json"], "absent.json"),
    ],
)
def test_invalid_arguments_exit_with_error_message(capsys, arguments, complaint):
    with pytest.raises(SystemExit):
        cli.main(arguments)
    assert complaint in capsys.readouterr().err


@pytest.mark.parametrize("path", EXAMPLE_CONFIG_PATHS, ids=lambda path: path.stem)
def test_example_configs_match_job_signatures(path):
    assert coerce_arguments(cli.JOBS[path.stem], read_configuration(str(path)))
