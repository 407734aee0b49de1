import json
from datetime import date
from unittest import mock

import numpy as np
import pandas as pd
import pytest

from almoner.modeling import queries, training_data
from almoner.modeling.calibration import Calibration
from almoner.modeling.core_frame import WILL_GIVE_LABEL, REVENUE_LABEL
from almoner.modeling.learners import (
    BoostedClassifier,
    BoostedRegressor,
    Glm,
    Logistic,
    Ridge,
    Tweedie,
)
from almoner.modeling.models import (
    FittedModel,
    EnsembleMember,
    blend,
    train,
    train_calibrated,
)
from almoner.modeling.preparation import fit_preprocessor
from almoner.modeling.training_data import prepare_training, with_folds
from almoner.operators.frames import create_small_frame
from almoner.sources.folders import checkpoint
from tests import brute_force
from tests.support import assert_same_rows, index_by_key

FEATURES = ["x", "gappy", "topic"]
FAST_LEARNERS = [
    (Logistic(), "label_gives"),
    (BoostedClassifier(trees=2, depth=2, min_leaf_rows=5), "label_gives"),
    (Ridge(), "label_dollars"),
    (Tweedie(), "label_dollars"),
    (BoostedRegressor(trees=2, depth=2), "label_dollars"),
]


@pytest.fixture(scope="module")
def donors(spark):
    rng = np.random.default_rng(2)
    x = rng.normal(size=203)
    will_give = (x + rng.normal(size=203) > 0.5).astype(float)
    donors_pdf = pd.DataFrame(
        {
            "donor_id": np.arange(203),
            "x": x,
            "gappy": np.where(rng.random(203) < 0.3, np.nan, rng.normal(size=203)),
            "topic": rng.choice(["a", "it's", None], 203),
            "label_gives": will_give,
            "label_dollars": will_give * np.exp(3 + x),
        }
    )
    return checkpoint(
        spark.createDataFrame(donors_pdf).replace(float("nan"), None).coalesce(2)
    )


@pytest.fixture(scope="module")
def prepared(donors):
    return {
        label: prepare_training(donors, FEATURES, label, folds=3)
        for label in ("label_gives", "label_dollars")
    }


def predictions(query, spark, warehouse_dir, core_pdf, *query_args) -> pd.Series:
    result_pdf = (
        query(spark, warehouse_dir, *query_args)
        .toPandas()
        .set_index(["split", "donor_id"])
        .sort_index()
    )
    assert result_pdf.index.equals(core_pdf.index)
    return result_pdf.predicted


def to_numpy_arrays(df):
    rows = df.collect()
    return np.array([row.features.toArray() for row in rows]), np.array(
        [row.actual for row in rows]
    )


def test_preprocessor_fits_on_training_rows_only(spark):
    schema = "donor_id int, amount double, flat double, unknown double, topic string"
    train_rows = [
        (1, 1.0, 0.1, None, "a"),
        (2, 3.0, 0.1, None, None),
        (3, None, 0.1, None, "a"),
    ]
    preprocessor = fit_preprocessor(
        create_small_frame(spark, train_rows, schema),
        ["amount", "flat", "unknown", "topic"],
    )
    new_donor_df = create_small_frame(spark, [(4, 4.0, 2.1, 7.0, "never seen")], schema)
    feature_values = {
        name: row.value
        for name, row in index_by_key(
            preprocessor.long_values(new_donor_df, []), "feature"
        ).items()
    }
    expected = {
        "num__amount": 2 / np.std([1, 2, 3]),
        "num__flat": 2,
        "cat__topic_a": 0,
        "cat__topic_missing": 0,
    }
    assert feature_values == pytest.approx(expected)


def test_unseen_categories_encode_as_zeros_in_every_column(spark):
    schema = "many string, few string"
    preprocessor = fit_preprocessor(
        create_small_frame(spark, [("a", "x"), ("b", "x"), ("c", "x")], schema),
        ["many", "few"],
    )
    encoded_df = preprocessor.with_values(
        create_small_frame(spark, [("c", "new"), ("new", "x")], schema)
    )
    assert [row.input_values for row in encoded_df.collect()] == [
        [0, 0, 1, 0],
        [0, 0, 0, 1],
    ]


def test_high_cardinality_feature_is_encoded_sparsely_and_fitted_exactly(spark):
    df = spark.range(0, 15_000, 1, 2).selectExpr(
        "id AS donor_id",
        "pmod(hash(id), 100) / 50 - 1 AS x",
        "IF(id % 5000 = 0, '', string(id % 5000)) AS code",
        "string(id % 7) AS weekday",
        "double(x + id % 2 + pmod(hash(id, 1), 100) / 50 > 1.5) AS label_gives",
    )
    data = prepare_training(df, ["x", "code", "weekday"], "label_gives")
    assert len(data.whole.rows.first().features.indices) == 3
    feature_values = dict(
        data.whole.preparation.long_values(df.where("donor_id = 4321"), []).collect()
    )
    assert len(feature_values) == 5_008
    assert {name for name, value in feature_values.items() if value == 1} == {
        "cat__code_4321",
        "cat__weekday_2",
    }

    model = train(Logistic(), data)
    scored_pdf = model.score(df, "code", "label_gives").toPandas()
    coefficients = dict(
        zip(feature_values, model.members[0].model.coefficients, strict=True)
    )
    # At the optimum, each category's coefficient equals the sum of its rows' residuals.
    for code, residual_sum in (
        (scored_pdf.label_gives - scored_pdf.predicted)
        .groupby(scored_pdf.code)
        .sum()
        .items()
    ):
        assert coefficients[f"cat__code_{code}"] == pytest.approx(
            residual_sum, abs=1e-7
        )


def test_all_folds_share_one_checkpoint(donors):
    with mock.patch.object(
        training_data, "checkpoint", wraps=checkpoint
    ) as checkpoint_spy:
        assert (
            len(prepare_training(donors, FEATURES, "label_gives", folds=5).folds) == 5
        )
    assert checkpoint_spy.call_count == 1


def test_folds_split_large_class_by_hash_and_rare_class_exactly(spark):
    labels_df = spark.range(60_000).selectExpr(
        "id AS donor_id", "double(id < 5) AS actual"
    )
    fold_counts = (
        with_folds(labels_df, 5).toPandas().groupby("fold").actual.agg(["size", "sum"])
    )
    assert fold_counts["sum"].tolist() == [1] * 5
    assert fold_counts["size"].to_numpy() == pytest.approx(12_000, rel=0.03)


def test_validation_loss_determines_number_of_trees(prepared):
    data = prepared["label_gives"].whole
    learner = BoostedClassifier(depth=2, learning_rate=0.3, min_leaf_rows=5)
    assert (
        len(learner.fit(data).treeWeights)
        == len(learner.fit_for_trial(data).treeWeights)
        < 50
    )


def test_default_tweedie_is_bounded_and_beats_mean_baseline_out_of_time(spark, medium):
    core_pdf, _ = brute_force.load_core_inputs(medium)
    predicted_means = predictions(queries.train_tweedie, spark, medium, core_pdf).loc[
        "oot"
    ]
    oot_revenue = core_pdf.loc["oot", REVENUE_LABEL]
    assert predicted_means.max() < oot_revenue.max()
    assert ((predicted_means - oot_revenue) ** 2).mean() < (
        (core_pdf.loc["train", REVENUE_LABEL].mean() - oot_revenue) ** 2
    ).mean()


def test_folds_are_stratified_and_independent_of_partitioning(donors):
    labels_df = donors.selectExpr("donor_id", "label_gives AS actual")
    folds_df = with_folds(labels_df, 5)
    assert_same_rows(
        folds_df.collect(), with_folds(labels_df.repartition(7), 5).collect()
    )
    fold_counts = folds_df.toPandas().groupby("fold").actual.agg(["size", "sum"])
    assert len(fold_counts) == 5
    assert (fold_counts.max() - fold_counts.min()).max() <= 1


def test_fold_preprocessor_is_fitted_without_held_out_rows(prepared):
    for fold in prepared["label_gives"].folds:
        features, labels = to_numpy_arrays(fold.rows)
        assert (len(labels), labels.sum(), fold.held_out.count()) == (
            fold.size,
            fold.positives,
            203 - fold.size,
        )
        assert (
            *features[:, :2].mean(axis=0),
            *features[:, :2].std(axis=0),
        ) == pytest.approx((0, 0, 1, 1), abs=1e-9)


@pytest.mark.parametrize("tables", ["awkward", "small"])
def test_linear_models_match_exact_reference_solutions(spark, request, tables):
    warehouse_dir = request.getfixturevalue(tables)
    core_pdf, features_pdf = brute_force.load_core_inputs(warehouse_dir)
    design_matrix = brute_force.with_intercept(features_pdf)
    expected_probs = brute_force.sigmoid(
        design_matrix
        @ brute_force.logistic(
            features_pdf.loc["train"], core_pdf.loc["train", WILL_GIVE_LABEL]
        )
    )
    expected_revenue = design_matrix @ brute_force.ridge(
        features_pdf.loc["train"], core_pdf.loc["train", REVENUE_LABEL]
    )
    assert predictions(
        queries.train_logistic, spark, warehouse_dir, core_pdf
    ).to_numpy() == pytest.approx(expected_probs, abs=1e-8)
    assert predictions(
        queries.train_ridge, spark, warehouse_dir, core_pdf
    ).to_numpy() == pytest.approx(expected_revenue, abs=1e-6)


def test_linear_models_handle_constant_and_collinear_features(donors):
    df = donors.selectExpr(
        "*",
        "7D AS flat",
        "'same' AS word",
        "3 * x AS thrice",
        "x + gappy / 100 AS nearly",
    )
    feature_cols = [*FEATURES, "flat", "word", "thrice", "nearly"]
    cases = [
        (Ridge(), "label_dollars", brute_force.ridge),
        (Logistic(), "label_gives", brute_force.logistic),
    ]
    for learner, label, reference_solver in cases:
        data = prepare_training(df, feature_cols, label)
        model = train(learner, data).members[0].model
        expected = reference_solver(*to_numpy_arrays(data.whole.rows))
        assert [model.intercept, *model.coefficients] == pytest.approx(
            expected, abs=1e-5
        )


def test_logistic_fit_converges_with_extreme_outlier(spark):
    dollars_expr = "IF(id = 0, 1e7, pmod(hash(id), 1000)) AS dollars"
    label_expr = "double(dollars + pmod(hash(id, 1), 2000) > 1500) AS label_gives"
    df = spark.range(50_000).selectExpr("id AS donor_id", dollars_expr, label_expr)
    data = prepare_training(df, ["dollars"], "label_gives")
    model = train(Logistic(), data).members[0].model
    assert [model.intercept, *model.coefficients] == pytest.approx(
        brute_force.logistic(*to_numpy_arrays(data.whole.rows))
    )


@pytest.mark.parametrize(
    ("tables", "learner"),
    [("awkward", Tweedie()), ("small", Tweedie(power=1.2, alpha=0.01))],
)
def test_tweedie_fit_converges_to_zero_gradient(spark, request, tables, learner):
    warehouse_dir = request.getfixturevalue(tables)
    core_pdf, features_pdf = brute_force.load_core_inputs(warehouse_dir)
    predicted_means = (
        predictions(queries.train_tweedie, spark, warehouse_dir, core_pdf, learner)
        .loc["train"]
        .to_numpy()
    )
    labels = core_pdf.loc["train", REVENUE_LABEL].to_numpy()
    train_features = features_pdf.loc["train"].to_numpy()
    residuals = (labels - predicted_means) * predicted_means ** (1 - learner.power)
    coefficients = residuals @ train_features / len(labels) / learner.alpha
    assert residuals.mean() == pytest.approx(0, abs=1e-6)
    assert np.ptp(np.log(predicted_means) - train_features @ coefficients) < 1e-3
    deviance = brute_force.tweedie_deviance(labels, predicted_means, learner.power)
    null_deviance = brute_force.tweedie_deviance(labels, labels.mean(), learner.power)
    assert deviance < null_deviance


@pytest.mark.parametrize(
    "query", [queries.train_boosted_classifier, queries.train_calibrated_classifier]
)
def test_classifiers_beat_recency_baseline_out_of_time(spark, medium, query):
    core_pdf, _ = brute_force.load_core_inputs(medium)
    scores = predictions(query, spark, medium, core_pdf)
    oot_pdf = core_pdf.loc["oot"]
    assert scores.between(0, 1).all()
    assert brute_force.auc(
        oot_pdf[WILL_GIVE_LABEL], scores.loc["oot"]
    ) > brute_force.auc(oot_pdf[WILL_GIVE_LABEL], -oot_pdf.days_since_last_gift)
    if query is queries.train_calibrated_classifier:
        assert scores.loc["train"].mean() == pytest.approx(
            core_pdf.loc["train", WILL_GIVE_LABEL].mean(), abs=0.01
        )


def test_boosted_regressor_fits_better_than_median_split_baseline(spark, small):
    core_pdf, _ = brute_force.load_core_inputs(small)
    train_pdf = core_pdf.loc["train"]
    errors = (
        predictions(queries.train_boosted_regressor, spark, small, core_pdf).loc[
            "train"
        ]
        - train_pdf[REVENUE_LABEL]
    )
    group_means = (
        train_pdf[REVENUE_LABEL]
        .groupby(train_pdf.lifetime_amount > train_pdf.lifetime_amount.median())
        .transform("mean")
    )
    assert (errors**2).mean() < ((group_means - train_pdf[REVENUE_LABEL]) ** 2).mean()


def test_balancing_gives_both_classes_equal_weight(donors, prepared):
    single_leaf_model = train(
        BoostedClassifier(trees=1, min_leaf_rows=1000), prepared["label_gives"]
    )
    assert single_leaf_model.score(
        donors
    ).distinct().first().predicted == pytest.approx(0.5)


def test_calibration_averages_isotonic_predictions_across_folds(donors, prepared):
    data, expected = prepared["label_gives"], 0
    all_donors_df = donors.selectExpr("*", "0 AS actual").orderBy("donor_id")
    for fold in data.folds:
        weights = brute_force.logistic(*to_numpy_arrays(fold.rows))
        (held_out_features, held_out_labels), (features, _) = to_numpy_arrays(
            fold.held_out
        ), to_numpy_arrays(fold.preparation.with_vector(all_donors_df))
        held_out_scores = brute_force.sigmoid(
            brute_force.with_intercept(held_out_features) @ weights
        )
        scores = brute_force.sigmoid(brute_force.with_intercept(features) @ weights)
        expected += (
            np.interp(scores, *brute_force.isotonic(held_out_scores, held_out_labels))
            / 3
        )
    calibrated_scores = (
        train_calibrated(Logistic(), data).score(all_donors_df).toPandas().predicted
    )
    assert calibrated_scores.to_numpy() == pytest.approx(expected, abs=1e-3)


def test_calibration_weights_tied_scores_by_row_count(donors):
    scores_df = donors.selectExpr(
        "round(1 / (1 + exp(-x)), 1) AS predicted", "label_gives AS actual"
    )
    scores_pdf = scores_df.toPandas()
    coefficients = brute_force.logistic(
        scores_pdf[["predicted"]], scores_pdf.actual, c=1e12
    )
    expected = {
        "isotonic": np.interp(
            scores_pdf.predicted,
            *brute_force.isotonic(scores_pdf.predicted, scores_pdf.actual),
        ),
        "sigmoid": brute_force.sigmoid(
            brute_force.with_intercept(scores_pdf[["predicted"]]) @ coefficients
        ),
    }
    for method, expected_probs in expected.items():
        calibrated_scores = (
            Calibration.fit(scores_df, method)
            .apply(scores_df, "predicted")
            .toPandas()
            .predicted
        )
        assert calibrated_scores.to_numpy() == pytest.approx(expected_probs, abs=1e-5)


@pytest.mark.parametrize("method", ["isotonic", "sigmoid"])
@pytest.mark.parametrize("score", ["0.3D", "label_gives"])
def test_constant_and_perfect_scores_calibrate_to_event_rate(donors, method, score):
    scores_df = donors.selectExpr(f"{score} AS predicted", "label_gives AS actual")
    calibrated_pdf = (
        Calibration.fit(scores_df, method).apply(scores_df, "predicted").toPandas()
    )
    assert calibrated_pdf.predicted.mean() == pytest.approx(
        calibrated_pdf.actual.mean(), abs=1e-4
    )


@pytest.mark.parametrize(
    ("learner", "label"), FAST_LEARNERS, ids=lambda value: getattr(value, "kind", "")
)
def test_save_load_round_trip_preserves_scores(
    spark, donors, prepared, tmp_path, learner, label
):
    model = (train_calibrated if isinstance(learner, Logistic) else train)(
        learner, prepared[label]
    )
    model.save(spark, str(tmp_path))
    loaded_model = FittedModel.load(spark, str(tmp_path))
    reordered_df = donors.selectExpr(
        "1 AS prediction", "2 AS features", *reversed(donors.columns)
    )
    expected_df = model.score(donors, "donor_id")
    actual_df = loaded_model.score(reordered_df, "donor_id")
    assert_same_rows(actual_df.collect(), expected_df.collect(), tolerance=0)
    with pytest.raises(ValueError, match="lacks the columns: gappy"):
        loaded_model.score(donors.drop("gappy"))


def test_blend_predicts_weighted_mean_of_model_scores(donors, prepared):
    models = [
        train(Logistic(c=0.01), prepared["label_gives"]),
        train_calibrated(Logistic(), prepared["label_gives"]),
    ]
    sorted_df = donors.orderBy("donor_id")
    first_scores, second_scores, blended_scores = (
        model.score(sorted_df).toPandas().predicted
        for model in [*models, blend(models, [1, 3])]
    )
    assert blended_scores.to_numpy() == pytest.approx(
        (first_scores + 3 * second_scores) / 4
    )


@pytest.mark.parametrize(
    ("learners", "label"),
    [
        ([Logistic(0.1), Logistic(10.0)], "label_gives"),
        ([Tweedie(1.1), Tweedie(1.9, 10.0)], "label_dollars"),
    ],
)
def test_batched_glm_trials_use_single_scan_and_match_individual_scoring(
    donors, capsys, learners, label
):
    fold = prepare_training(donors, FEATURES, label, folds=2).folds[0]
    trial_scores_df = Glm.try_together(learners, fold)
    trial_scores_df.explain()
    assert capsys.readouterr().out.count("Scan ") == 1
    rows = trial_scores_df.collect()
    for trial, model in enumerate(Glm.fit_together(learners, fold)):
        expected_rows = (
            EnsembleMember(learners[trial], fold.preparation, model)
            .score_prepared(fold.held_out)
            .collect()
        )
        trial_results = sorted(
            (row.predicted, row.actual) for row in rows if row.trial == trial
        )
        np.testing.assert_allclose(
            trial_results,
            sorted((row.predicted, row.actual) for row in expected_rows),
            rtol=1e-9,
        )
