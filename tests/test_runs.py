"""End-to-end modeling pipeline tests, using a small number of trees and folds."""

import json
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pytest

from almoner.defaults import AS_OF, RUN_DATE
from almoner.features.assembly import FEATURES, GIFT_MEASURES
from almoner.functions.dates import local_midnight
from almoner.modeling.core_frame import WILL_GIVE_LABEL
from almoner.modeling.learners import BoostedClassifier, Logistic
from almoner.plans import end_to_end
from almoner.plans.end_to_end import (
    feature_store_from_extracts,
    warehouse_to_scores_run,
)
from almoner.plans.feature_store import (
    StoreConfig,
    feature_store_build,
    staged_feature_selection,
)
from almoner.sources.tables import Table
from almoner.sources.warehouse import Warehouse
from tests.support import assert_same_rows

NO_WAREHOUSE = None
COHORTS = {"everyone": {}, "keen": {"x": (">", -0.5)}, "nobody": {"x": (">", 99)}}
SMALL_CLASSIFIER = BoostedClassifier(trees=2, depth=2, min_leaf_rows=10)


@dataclass(frozen=True)
class FailingLearner(Logistic):
    def problem(self, data):
        raise RuntimeError("out of order")


def read_table(spark, path):
    return Table(spark, str(path)).read()


def test_future_payments_do_not_leak_into_training_population_or_gift_features(
    spark, awkward
):
    payments_df = Warehouse(spark, awkward)["payments"]
    config = StoreConfig({"train": AS_OF})
    truncated_warehouse = Warehouse(
        spark,
        awkward,
        {"payments": payments_df.where(f"received_at < {local_midnight(AS_OF)}")},
    )
    full_df, truncated_df = (
        feature_store_from_extracts(spark, source, config=config)
        for source in (awkward, truncated_warehouse)
    )
    columns = ["donor_id", *(name for name in FEATURES if name in GIFT_MEASURES)]
    assert_same_rows(
        truncated_df.select(columns).collect(), full_df.select(columns).collect()
    )
    assert (
        truncated_df.where(f"{WILL_GIVE_LABEL} = 1").isEmpty()
        and not full_df.where(f"{WILL_GIVE_LABEL} = 1").isEmpty()
    )


def test_exported_csv_is_parsed_once_for_all_stages(spark, awkward, tmp_path):
    load_events, _ = end_to_end._export_and_reload_events(
        spark, awkward, str(tmp_path), RUN_DATE
    )
    assert load_events() is load_events()
    for df in (
        load_events().gifts,
        load_events().email_months,
        load_events().site_days,
    ):
        assert {path.rsplit(".", 1)[1] for path in df.inputFiles()} == {"parquet"}
