"""Probability calibration for classifier scores."""

from dataclasses import dataclass
from functools import partial

from pyspark.ml import Model
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (
    GeneralizedLinearRegression,
    GeneralizedLinearRegressionModel,
    IsotonicRegression,
    IsotonicRegressionModel,
)
from pyspark.sql import DataFrame
from pyspark.sql.functions import array

from almoner.operators.frames import summarize

ISOTONIC, SIGMOID = "isotonic", "sigmoid"

# Estimator and model class for each method. Weak regularization keeps the sigmoid fit finite under perfect separation.
METHODS = {
    ISOTONIC: (IsotonicRegression, IsotonicRegressionModel),
    SIGMOID: (
        partial(GeneralizedLinearRegression, family="binomial", regParam=1e-9),
        GeneralizedLinearRegressionModel,
    ),
}


@dataclass(frozen=True)
class Calibration:
    """A fitted calibrator. Isotonic fits any non-decreasing curve; sigmoid has two parameters and suits few positives."""

    method: str
    model: Model

    @classmethod
    def fit(cls, scores: DataFrame, method: str = ISOTONIC) -> "Calibration":
        """Fit a mapping from `predicted` to `actual` on rows held out from the scoring model's training.

        Tree models give many donors the same score. Ties are first aggregated into one weighted row,
        since MLlib would load them all into one task.
        """
        validate_method(method)
        aggregated_df = summarize(
            scores,
            ["predicted"],
            {"actual": "avg(actual)", "donors": "double(count(1))"},
        )
        estimator, _ = METHODS[method]
        column_params = {
            "featuresCol": "_input",
            "labelCol": "actual",
            "weightCol": "donors",
            "predictionCol": "_output",
        }
        return cls(
            method,
            estimator(**column_params).fit(
                _with_input_vector(aggregated_df, "predicted")
            ),
        )

    @classmethod
    def load(cls, path: str, method: str) -> "Calibration":
        _, model_class = METHODS[method]
        return cls(method, model_class.load(path))

    def apply(self, df: DataFrame, score_column: str) -> DataFrame:
        """Replace the values in `score_column` with calibrated probabilities."""
        calibrated_df = self.model.transform(_with_input_vector(df, score_column))
        return calibrated_df.drop(score_column, "_input").withColumnRenamed(
            "_output", score_column
        )


def validate_method(method: str) -> None:
    if method not in METHODS:
        raise ValueError(
            f"unknown calibration {method!r}; choose from {', '.join(METHODS)}"
        )


def _with_input_vector(df: DataFrame, score_column: str) -> DataFrame:
    return df.withColumn("_input", array_to_vector(array(score_column)))
