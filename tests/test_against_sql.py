"""Check that jobs with a plain SQL equivalent return the same rows as that SQL run on DuckDB."""

from pathlib import Path

import pytest

import almoner
from almoner.cli import JOBS
from almoner.plain_sql import load_sql
from almoner.settings import HOT_ROWS_SETTING
from tests.support import NO_COALESCE_CONF, assert_matches_sql, settings

SQL_JOBS = sorted(
    path.stem
    for path in Path(almoner.__file__).parent.glob("*/sql/*.sql")
    if path.stem in JOBS
)
SKEW_HANDLING_JOBS = [
    "features_lifetime",
    "features_windowed",
    "features_preferences",
    "features_outcomes",
    "features_availability",
    "labels_preference",
    "horizon_labels",
    "snapshot_backfill",
    "feature_store_build",
]
PARTITIONED_SORT_JOBS = ["classification_metrics"]


@pytest.mark.parametrize("name", SKEW_HANDLING_JOBS + PARTITIONED_SORT_JOBS)
def test_job_matches_sql_when_large_groups_are_split(spark, awkward, name):
    with settings(spark, {HOT_ROWS_SETTING: 4, **NO_COALESCE_CONF}):
        assert_matches_sql(JOBS[name](spark, awkward), load_sql(name), awkward)
