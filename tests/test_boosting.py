"""Trees grown in shared passes: the same as MLlib's, from fewer jobs."""

import pickle
from dataclasses import replace
from unittest import mock

import pytest
from pyspark import RDD

from almoner.modeling import boosting, training_data
from almoner.modeling.learners import BoostedClassifier, BoostedRegressor
from almoner.modeling.models import EnsembleMember

CLASSIFIER = BoostedClassifier(
    depth=2, learning_rate=0.5, min_leaf_rows=60, max_trees=8
)
REGRESSOR = BoostedRegressor(trees=3, depth=3, min_leaf_rows=30)


@pytest.fixture(scope="module")
def data(spark):
    table = spark.range(0, 1_500, 1, 2).selectExpr(
        "id AS donor_id",
        "pmod(hash(id, 1), 1000) / 500 - 1 AS x",
        "IF(id % 4 = 0, NULL, pmod(hash(id, 2), 7)) AS gappy",
        "string(pmod(hash(id, 3), 3)) AS topic",
        "double(x / 2 + int(topic = '1') / 2 + pmod(hash(id, 4), 100) / 25 > 2.5) AS label_gives",
    )
    with mock.patch.object(training_data, "MAX_VALUES_PER_TASK", 2_000):
        return training_data.prepare_training(
            table, ["x", "gappy", "topic"], "label_gives", folds=2
        )


@pytest.fixture
def passes():
    """Spread even few rows over tasks, store their outputs often, and count the passes."""
    with (
        mock.patch.multiple(
            boosting, MIN_BINNED_VALUES_PER_TASK=100, STORE_EVERY=2, RESTART_EVERY=3
        ),
        mock.patch.object(
            boosting._Passes,
            "measure",
            autospec=True,
            side_effect=boosting._Passes.measure,
        ) as measure,
    ):
        yield measure


def collect_predictions(learner, model, data, rows) -> list[float]:
    scored = EnsembleMember(learner, data.preparation, model).score_prepared(rows)
    return [
        predicted
        for _, predicted in sorted(scored.select("donor_id", "predicted").collect())
    ]


@pytest.mark.parametrize(
    "learner", [CLASSIFIER, REGRESSOR], ids=lambda learner: learner.kind
)
def test_one_task_and_many_grow_the_trees_of_mllib(data, passes, learner):
    whole = data.whole
    trees = len(learner._fit_alone(whole, learner._trial(whole)).treeWeights)
    expected = learner._fit_alone(whole, learner._growth(whole, trees))
    spread = learner.fit(whole)
    assert passes.called
    with mock.patch.object(boosting, "MIN_BINNED_VALUES_PER_TASK", 10**6):
        in_place = learner.fit(whole)
    expected_scores = collect_predictions(learner, expected, whole, whole.rows)
    for model in (spread, in_place):
        assert model.treeWeights == expected.treeWeights
        assert model.featureImportances.toArray() == pytest.approx(
            expected.featureImportances.toArray()
        )
        assert collect_predictions(learner, model, whole, whole.rows) == pytest.approx(
            expected_scores, abs=1e-12
        )


def test_trials_predict_what_their_models_would(data):
    fold = data.folds[0]
    learners = [CLASSIFIER, replace(CLASSIFIER, depth=3, seed=1)]
    together = BoostedClassifier.try_together(learners, fold).toPandas()
    for trial, learner in enumerate(learners):
        alone = collect_predictions(
            learner, learner.fit_for_trial(fold), fold, fold.held_out
        )
        assert sorted(together.predicted[together.trial == trial]) == pytest.approx(
            sorted(alone), abs=1e-12
        )


def test_sampled_thresholds_are_those_of_mllib_also_beyond_the_usual_number(spark):
    table = spark.range(0, 20_000, 1, 2).selectExpr(
        "id AS donor_id", "id / 2e4 AS x", "pow(x, 300) AS label_dollars"
    )
    whole = training_data.prepare_training(table, ["x"], "label_dollars").whole
    bins = []
    for seed in range(4):
        learner = replace(REGRESSOR, trees=1, depth=2, min_leaf_rows=1, seed=seed)
        expected = collect_predictions(
            learner, learner._fit_alone(whole, learner._trial(whole)), whole, whole.rows
        )
        assert collect_predictions(
            learner, learner.fit(whole), whole, whole.rows
        ) == pytest.approx(expected, abs=1e-12)
        bins.append(boosting._fit_binning(whole, *learner._trial(whole).view).span)
    assert max(bins) > boosting.BINS


def test_trees_can_still_sample_their_rows(data):
    assert (
        replace(CLASSIFIER, max_trees=2, row_share=0.5)
        .fit(data.whole)
        .getSubsamplingRate()
        == 0.5
    )


def test_trees_are_counted_and_grown_in_the_same_passes(data, passes):
    CLASSIFIER.fit_for_trial(data.whole)
    counting = passes.call_count
    CLASSIFIER.fit(data.whole)
    assert passes.call_count == 2 * counting


def test_rows_are_spread_only_when_that_repays_a_job_per_level(data, passes):
    learner = replace(CLASSIFIER, trees=2)
    whole = data.whole
    values = (
        whole.size
        * 2
        * boosting._fit_binning(whole, *learner._trial(whole).view).columns
    )
    with mock.patch.object(boosting, "MIN_BINNED_VALUES_PER_TASK", values // 2):
        learner.fit(whole)
        assert not passes.called
        with mock.patch.object(boosting, "MAX_BINNED_VALUES_PER_TASK", values - 1):
            learner.fit(whole)
        assert passes.called


def test_trials_on_few_rows_grow_side_by_side(data):
    learners = [replace(CLASSIFIER, trees=2, depth=depth) for depth in (1, 2, 3)]
    with mock.patch.object(
        RDD, "collect", autospec=True, side_effect=RDD.collect
    ) as collect:
        grown = boosting.fit_ensembles(
            data.whole,
            [learner._trial(data.whole) for learner in learners],
            is_binary=True,
        )
    assert [call.args[0].getNumPartitions() for call in collect.call_args_list] == [3]
    sizes = [len(ensemble.trees[0]) for ensemble in grown]
    assert 3 == sizes[0] < sizes[1] < sizes[2]


def test_a_pass_carries_little_beside_the_codes(data):
    with (
        mock.patch.object(boosting, "MIN_BINNED_VALUES_PER_TASK", 100),
        mock.patch.object(
            boosting, "_grow_in_passes", side_effect=boosting._grow_in_passes
        ) as spread,
    ):
        replace(CLASSIFIER, trees=1).fit(data.whole)
    blocks = [block for (block,) in spread.call_args.args[0].collect()]
    assert sum(len(block.labels) for block in blocks) == data.whole.size
    assert (
        sum(len(pickle.dumps(block)) - block.codes.nbytes for block in blocks)
        < 3 * data.whole.size
    )
