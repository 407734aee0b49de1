"""Supported model types and their hyperparameters.

Each level of each boosted tree costs one pass over the training data, so boosting stops early once
the validation loss no longer improves.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import ClassVar

from pyspark.ml import Estimator, Model
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from almoner.defaults import SEED
from almoner.evaluation.comparison import CLASSIFICATION, REGRESSION
from almoner.modeling import glm
from almoner.modeling.boosting import (
    Growth,
    to_mllib_model,
    fit_ensembles,
    predictions,
    row_weight,
)
from almoner.modeling.training_data import TrainingSet
from almoner.modeling.tree_growth import MIN_TREE_GAIN
from almoner.operators.concurrency import map_concurrently

# Hold out one in every N donors as the validation set for early stopping.
HELD_OUT_EVERY = 5


class Learner:
    """Base class for a model type and its hyperparameters."""

    kind: ClassVar[str]
    task: ClassVar[str]
    model_class: ClassVar[type[Model]]

    def can_learn_from(self, data: TrainingSet) -> bool:
        """Return whether the data has rows, features and, for classification, both classes."""
        has_enough_rows = (
            0 < data.positives < data.size
            if self.task == CLASSIFICATION
            else data.size > 0
        )
        return has_enough_rows and bool(data.preparation.inputs)

    def fit(self, data: TrainingSet) -> Model:
        raise NotImplementedError

    def fit_for_trial(self, data: TrainingSet) -> Model:
        """Fit a temporary model used only for model selection."""
        return self.fit(data)

    def predicted(self) -> Column:
        """Return the predicted probability or amount column of the fitted model's output."""
        return col("prediction")


class Glm(Learner):
    """A generalised linear model. Multiple GLMs can be fitted in shared passes over the data."""

    model_class = glm.GlmModel

    def problem(self, data: TrainingSet) -> glm.Objective:
        raise NotImplementedError

    def fit(self, data: TrainingSet) -> Model:
        return self.fit_together([self], data)[0]

    @staticmethod
    def fit_together(learners: Sequence["Glm"], data: TrainingSet) -> list[Model]:
        return glm.solve(
            data.rows,
            len(data.preparation.inputs),
            [learner.problem(data) for learner in learners],
        )

    @staticmethod
    def try_together(learners: Sequence["Glm"], data: TrainingSet) -> DataFrame:
        """Fit all candidate models in shared passes and return the holdout predictions for each `trial`."""
        return glm.predictions(Glm.fit_together(learners, data), data.held_out)


@dataclass(frozen=True)
class Logistic(Glm):
    """Logistic regression. Minimises the total log loss plus the sum of squared coefficients divided by `2 * c`."""

    kind, task = "logistic", CLASSIFICATION

    c: float = 1.0

    def problem(self, data: TrainingSet) -> glm.Objective:
        return glm.logistic_objective(
            1 / (self.c * data.size), data.positives / data.size
        )


@dataclass(frozen=True)
class Tweedie(Glm):
    """Log-link Tweedie regression for zero-inflated, heavy-tailed amounts. Negative labels are clipped to zero.

    Minimises half the mean deviance plus `alpha / 2` times the sum of squared coefficients. The default
    regularisation is strong, based on cross-validation: with a weak penalty, predictions grow
    exponentially for donors far outside the training range.
    """

    kind, task = "tweedie", REGRESSION

    power: float = 1.5
    alpha: float = 1_000.0

    def __post_init__(self):
        if not (1 < self.power < 2 and self.alpha > 0):
            raise ValueError(
                "a Tweedie model needs a power strictly between 1 and 2 and a positive alpha"
            )

    def can_learn_from(self, data: TrainingSet) -> bool:
        return super().can_learn_from(data) and data.positives > 0

    def problem(self, data: TrainingSet) -> glm.Objective:
        return glm.tweedie_objective(
            self.alpha, self.power, data.positive_total / data.size
        )


@dataclass(frozen=True)
class Ridge(Glm):
    """Ridge regression. Minimises total squared error plus `alpha` times the squared L2 norm, in one pass."""

    kind, task = "ridge", REGRESSION

    alpha: float = 1.0

    def problem(self, data: TrainingSet) -> glm.Objective:
        return glm.ridge_objective(self.alpha / data.size)


@dataclass(frozen=True)
class BoostedTrees(Learner):
    """Gradient-boosted trees that sample `feature_share` of the features per split and `row_share` of rows per tree.

    If `trees` is unset, early stopping picks the count, up to `max_trees`, using an 80/20 train/validation
    split of donors. The final model fits that many trees on all donors, sharing passes where possible.
    """

    estimator: ClassVar[type[Estimator]]

    trees: int | None = None
    depth: int = 4
    learning_rate: float = 0.1
    min_leaf_rows: int = 20
    feature_share: float = 1.0
    row_share: float = 1.0
    seed: int = SEED
    max_trees: int = 1_000

    def fit(self, data: TrainingSet) -> Model:
        trial_config = self._trial(data)
        if not trial_config.held_out:
            return self._fit(data, trial_config)
        if self.shares_passes:
            return self._fit(
                data,
                trial_config,
                replace(self._growth(data, self.max_trees), as_many_as=0),
            )
        return self._fit(
            data, self._growth(data, len(self._fit(data, trial_config).treeWeights))
        )

    def fit_for_trial(self, data: TrainingSet) -> Model:
        return self._fit(data, self._trial(data))

    @property
    def shares_passes(self) -> bool:
        return self.row_share == 1

    @staticmethod
    def try_together(
        learners: Sequence["BoostedTrees"], data: TrainingSet
    ) -> DataFrame:
        """Fit all candidate models in shared passes and return the holdout predictions for each `trial`."""
        configs = map_concurrently(
            data.rows.sparkSession, lambda learner: learner._trial(data), learners
        )
        return predictions(
            fit_ensembles(data, configs, learners[0].task == CLASSIFICATION),
            data.held_out,
        )

    def _fit(self, data: TrainingSet, *configs: Growth) -> Model:
        """Fit the given configs and return the model for the last one."""
        if not self.shares_passes:
            return self._fit_alone(data, *configs)
        return to_mllib_model(
            data.rows.sparkSession,
            fit_ensembles(data, configs, self.task == CLASSIFICATION)[-1],
        )

    def _growth(self, data: TrainingSet, num_trees: int) -> Growth:
        tree_params = (
            self.depth,
            self.learning_rate,
            self.min_leaf_rows,
            self.feature_share,
        )
        return Growth(num_trees, *tree_params, self.seed, self._class_weights(data))

    def _trial(self, data: TrainingSet) -> Growth:
        if self.trees:
            return self._growth(data, self.trees)
        holdout_expr = f"hash(donor_id, {self.seed}) % {HELD_OUT_EVERY} = 0"
        if not data.rows.selectExpr(
            f"bool_or({holdout_expr}) AND NOT bool_and({holdout_expr})"
        ).first()[0]:
            return self._growth(data, 1)
        scaled_min_leaf_rows = self.min_leaf_rows - self.min_leaf_rows // HELD_OUT_EVERY
        return replace(
            self._growth(data, self.max_trees),
            min_leaf_rows=scaled_min_leaf_rows,
            held_out=holdout_expr,
        )

    def _fit_alone(self, data: TrainingSet, config: Growth) -> Model:
        """Fit with MLlib's estimator, which supports per-tree row subsampling but cannot share passes."""
        weight_expr = row_weight(config.class_weights)
        holdout_expr = config.held_out or "false"
        params = self._settings() | {
            "maxIter": config.trees,
            "minInstancesPerNode": config.min_leaf_rows,
        }
        if config.held_out:
            params |= {
                "validationIndicatorCol": "held_out",
                "validationTol": MIN_TREE_GAIN,
            }
        train_df = data.rows.selectExpr(
            "*", f"{weight_expr} AS weight", f"{holdout_expr} AS held_out"
        )
        return self.estimator(**params).fit(train_df)

    def _class_weights(self, data: TrainingSet) -> tuple[float, float]:
        return 1.0, 1.0

    def _settings(self) -> dict:
        return {
            "labelCol": "actual",
            "weightCol": "weight",
            "maxDepth": self.depth,
            "stepSize": self.learning_rate,
            "minInstancesPerNode": self.min_leaf_rows,
            "featureSubsetStrategy": (
                "all" if self.feature_share >= 1 else str(self.feature_share)
            ),
            "subsamplingRate": self.row_share,
            "seed": self.seed,
        }


@dataclass(frozen=True)
class BoostedClassifier(BoostedTrees):
    """Gradient-boosted trees with log loss. If `balanced`, the two classes get equal total weight."""

    kind, task, estimator, model_class = (
        "boosted_classifier",
        CLASSIFICATION,
        GBTClassifier,
        GBTClassificationModel,
    )

    learning_rate: float = 0.03
    min_leaf_rows: int = 300
    feature_share: float = 0.6
    balanced: bool = True

    def _class_weights(self, data: TrainingSet) -> tuple[float, float]:
        if not self.balanced:
            return super()._class_weights(data)
        return data.size / (2 * (data.size - data.positives)), data.size / (
            2 * data.positives
        )

    def predicted(self) -> Column:
        return vector_to_array(col("probability"))[1]


@dataclass(frozen=True)
class BoostedRegressor(BoostedTrees):
    """Gradient-boosted trees with squared error loss."""

    kind, task, estimator, model_class = (
        "boosted_regressor",
        REGRESSION,
        GBTRegressor,
        GBTRegressionModel,
    )

    trees: int | None = 100
    max_trees: int = 100


LEARNERS = {
    learner.kind: learner
    for learner in (Logistic, Ridge, Tweedie, BoostedClassifier, BoostedRegressor)
}
