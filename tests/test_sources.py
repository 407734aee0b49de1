import gzip
from datetime import date
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from almoner.extracts.queries import donor_attributes
from almoner.operators.frames import create_small_frame
from almoner.sources.folders import FileSystem, get_shared_folder
from almoner.sources.schemas import WAREHOUSE_SCHEMAS
from almoner.sources.tables import CsvTable, KeyedTable, PartitionedTable, Table
from almoner.sources.warehouse import Warehouse
from tests.support import make_arrow_table, assert_same_rows, stopping_before_commit

# Synthetic strings that exercise edge cases in CSV reading and writing.
EDGE_CASE_STRINGS = [
    "a,b",
    '"',
    '""',
    'say "hi"',
    "back\\",
    '\\"',
    " pad ",
    " ",
    "\t",
    "x\ny",
    "x\r\ny",
    "x\ry",
    "\n",
    "#1",
]
EDGE_CASE_STRINGS += ["NULL", "\\N", "é🙂", "00501", "z" * 6000, "", None]


def make_fake_session(master: str, configured_dir: str | None):
    checkpoint_dirs = []
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    return (
        SimpleNamespace(
            sparkContext=context,
            conf=SimpleNamespace(get=lambda key, default: configured_dir),
        ),
        checkpoint_dirs,
    )


def test_get_shared_folder_uses_configured_checkpoint_dir():
    session, checkpoint_dirs = make_fake_session("yarn", "hdfs:///shared")
    assert [get_shared_folder(session)] == checkpoint_dirs == ["hdfs:///shared"]


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_get_shared_folder_raises_on_cluster_without_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(make_fake_session(master, None)[0])


def test_write_json_does_not_overwrite_existing_file(spark, tmp_path):
    fs = FileSystem(spark)
    path = str(tmp_path / "note.json")
    fs.write_json(path, {"é": [1.5]})
    with pytest.raises(FileExistsError):
        fs.write_json(path, {})
    assert fs.read_json(path) == {"é": [1.5]}


def test_validation_errors_name_missing_tables_and_columns(spark, tmp_path):
    pq.write_table(
        make_arrow_table("persons", []).drop_columns(["zip"]),
        tmp_path / "persons.parquet",
    )
    with pytest.raises(FileNotFoundError, match="payments"):
        Warehouse(spark, str(tmp_path)).check("payments")
    with pytest.raises(ValueError, match="persons lacks the columns: zip"):
        Warehouse(spark, str(tmp_path)).check("persons")
    with pytest.raises(ValueError, match="persons lacks the columns: zip"):
        donor_attributes(spark, str(tmp_path))


def test_warehouse_identity_includes_bindings(spark):
    binding_cases = [
        {},
        {"gifts": "a"},
        {"gifts": "b"},
        {"gifts": spark.range(1)},
        {"gifts": spark.range(2)},
    ]
    assert len(
        {Warehouse(spark, "/tables", bindings).identity for bindings in binding_cases}
    ) == len(binding_cases)


def test_table_can_be_bound_to_view(spark):
    browsers_df = spark.sql(
        "SELECT '2024' AS joined_at, 7 AS person_id, 1 AS web_user_id, 0 AS extra"
    )
    browsers_df.createOrReplaceTempView("browsers")
    web_users_df = Warehouse(spark, bindings={"web_users": "browsers"})["web_users"]
    assert dict(web_users_df.dtypes) == WAREHOUSE_SCHEMAS["web_users"]
    assert web_users_df.collect() == [(1, 7, "2024")]


def test_replace_overwrites_table_only_on_commit(spark, tmp_path):
    table = Table(spark, str(tmp_path / "numbers"))
    assert not table.exists()
    table.replace(spark.range(5))
    with stopping_before_commit("numbers"):
        table.replace(spark.range(100))
    assert table.read().count() == 5
    table.replace(table.read().filter("id < 2"))
    assert_same_rows(table.read().collect(), [(0,), (1,)])
    assert table.superseded() == [
        str(tmp_path / "numbers" / version) for version in ("v00000001", "v00000002")
    ]


def test_replace_periods_overwrites_only_listed_partitions(spark, tmp_path):
    table = PartitionedTable(spark, str(tmp_path), "month")
    schema = "month string, n int"
    table.replace_periods(
        create_small_frame(spark, [("01", 1), ("02", 2), ("03", 3)], schema),
        ["01", "02", "03"],
    )
    untouched_partition = table.periods()["01"]
    table.replace_periods(create_small_frame(spark, [("02", 20)], schema), ["02", "03"])
    assert_same_rows(table.read().collect(), [("01", 1), ("02", 20)])
    assert table.periods()["01"] == untouched_partition
    assert table.superseded() == []
    assert table.read_periods(["03", "04"]).collect() == []


def test_upsert_keeps_latest_row_per_key_across_compaction(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"], compact_after=2)
    schema = "key int, value string"
    for rows in (
        [(1, "a"), (None, "b"), (2, "c")],
        [(None, "d"), (2, None)],
        [(3, "e")],
        [(3, "e")],
    ):
        table.upsert(create_small_frame(spark, rows, schema))
    assert_same_rows(
        table.read().collect(), [(1, "a"), (None, "d"), (2, None), (3, "e")]
    )
    assert len(table.current()["folders"]) == 2


def test_compaction_does_not_rewrite_older_generations(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"], compact_after=2)
    for batch_id in range(6):
        table.upsert(
            create_small_frame(
                spark, [(batch_id, batch_id), (-1, batch_id)], "key int, value int"
            )
        )
    assert table.current()["generations"] == {"v00000003": 1, "v00000006": 1}
    assert dict(table.read().collect()) == {-1: 5} | {
        batch_id: batch_id for batch_id in range(6)
    }


def test_csv_table_round_trip_is_lossless(spark, tmp_path):
    flags = [True, False, None]
    rows = [
        (text, n, flags[n % 3], date(2024, 2, 29), n / 7 * 1e9)
        for n, text in enumerate(EDGE_CASE_STRINGS)
    ]
    df = create_small_frame(
        spark, rows, "text string, n bigint, flag boolean, day date, amount double"
    )
    assert_same_rows(
        CsvTable(spark, str(tmp_path)).replace(df).collect(), rows, tolerance=0
    )
