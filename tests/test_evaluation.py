import numpy as np
import pytest

from almoner.evaluation import queries
from almoner.evaluation.comparison import ModelSelectionRule, select_best_models
from almoner.evaluation.metrics import (
    MODEL_KEY,
    MODEL_SPLIT_KEY,
    compute_classifier_metrics,
)
from almoner.operators.frames import create_small_frame
from almoner.sources.warehouse import Warehouse
from tests import brute_force
from tests.support import assert_same_rows, index_by_key

SCORES_SCHEMA = "cohort string, model string, split string, donor_id int, actual double, predicted double"
METRICS_SCHEMA = "task string, cohort string, model string, split string, metric double"


def make_scores_df(spark, *pairs):
    rows = [
        ("all", "m", "oot", donor_id, float(actual), score)
        for donor_id, (actual, score) in enumerate(pairs)
    ]
    return create_small_frame(spark, rows, SCORES_SCHEMA)


def read_classifier_scores(spark, warehouse_dir):
    return Warehouse(spark, warehouse_dir)["model_scores"].where(
        "task = 'classification'"
    )


def test_classifier_metrics_match_known_values(spark):
    row = compute_classifier_metrics(
        make_scores_df(spark, (1, 0.9), (0, 0.5), (1, 0.5), (0, 0.1))
    ).first()
    assert (row.auc, row.pr_auc, row.brier_score) == pytest.approx(
        (3.5 / 4, (1 + 2 / 3) / 2, 0.13)
    )


def test_auc_matches_pairwise_reference_after_monotonic_transform(spark, awkward):
    scores_df = read_classifier_scores(spark, awkward)
    result = index_by_key(
        compute_classifier_metrics(
            scores_df.withColumn("predicted", scores_df.predicted**3 / 2)
        ),
        *MODEL_SPLIT_KEY,
    )
    for key, group_pdf in scores_df.toPandas().groupby(list(MODEL_SPLIT_KEY)):
        expected = (
            brute_force.auc(group_pdf.actual, group_pdf.predicted)
            if group_pdf.actual.nunique() == 2
            else None
        )
        assert result[key].auc == pytest.approx(expected)


def test_selection_skips_overfit_models_except_on_fallback_or_manual_override(spark):
    aucs = [
        ("a", "keen", 0.99, 0.8),
        ("a", "sober", 0.8, 0.75),
        ("b", "keen", 0.99, 0.7),
        ("b", "keener", 1.0, 0.8),
    ]
    rows = [
        ("classification", cohort, model, split, auc)
        for cohort, model, train_auc, oot_auc in aucs
        for split, auc in (("train", train_auc), ("oot", oot_auc))
    ]
    metrics_df = create_small_frame(spark, rows, METRICS_SCHEMA)

    def collect_best_models(rule):
        return (
            select_best_models(metrics_df, rule)
            .select("cohort", "best_model", "used_fallback")
            .collect()
        )

    assert_same_rows(
        collect_best_models(ModelSelectionRule()),
        [("a", "sober", False), ("b", "keener", True)],
    )
    manual_rule = ModelSelectionRule(manual={"a": "keen", "b": "absent"})
    assert_same_rows(
        collect_best_models(manual_rule), [("a", "keen", False), ("b", "keener", True)]
    )


def test_selection_can_rank_classifiers_by_average_precision(spark):
    aucs = {"broad": (0.8, 0.2), "sharp": (0.7, 0.4)}
    rows = [
        ("classification", "a", model, split, *pair)
        for model, pair in aucs.items()
        for split in ("train", "oot")
    ]
    metrics_df = create_small_frame(spark, rows, f"{METRICS_SCHEMA}, pr_auc double")
    best_models = [
        select_best_models(metrics_df, ModelSelectionRule(curve=curve))
        .first()
        .best_model
        for curve in ("auc", "pr_auc")
    ]
    assert best_models == ["broad", "sharp"]


@pytest.mark.parametrize("tables", ["awkward", "tiny"])
def test_stored_scores_are_calibrated_on_train_split(spark, request, tables):
    warehouse_dir = request.getfixturevalue(tables)
    scores_pdf = read_classifier_scores(spark, warehouse_dir).toPandas()
    result = (
        queries.calibrate_stored_scores(spark, warehouse_dir)
        .toPandas()
        .merge(scores_pdf, validate="one_to_one")
    )
    assert len(result) == len(scores_pdf)
    for _, group_pdf in result.groupby(list(MODEL_KEY)):
        train_pdf = group_pdf[group_pdf.split == "train"]
        if train_pdf.empty:
            assert group_pdf.calibrated.isna().all()
        else:
            expected = np.interp(
                group_pdf.predicted,
                *brute_force.isotonic(train_pdf.predicted, train_pdf.actual),
            )
            assert group_pdf.calibrated.to_numpy() == pytest.approx(expected)
