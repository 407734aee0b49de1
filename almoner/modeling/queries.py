"""Standalone modelling steps on the core recency, frequency and monetary value (RFM) table."""

import json
from collections.abc import Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from almoner.defaults import AS_OF
from almoner.features.giving import (
    CHANNEL_MIX_MEASURES,
    LIFETIME_MEASURES,
    WINDOWED_MEASURES,
)
from almoner.features.timeline import GiftTimeline
from almoner.labels.assembly import with_gift_labels
from almoner.modeling.calibration import ISOTONIC
from almoner.modeling.columns import feature_columns
from almoner.modeling.core_frame import (
    CORE_FEATURES,
    WILL_GIVE_LABEL,
    REVENUE_LABEL,
    build_core_frame,
)
from almoner.modeling.learners import (
    BoostedClassifier,
    BoostedRegressor,
    Learner,
    Logistic,
    Ridge,
    Tweedie,
)
from almoner.modeling.models import FittedModel, train, train_calibrated
from almoner.modeling.preparation import fit_preprocessor
from almoner.modeling.training_data import prepare_training
from almoner.operators.frames import create_small_frame
from almoner.sources.folders import checkpoint, join_path, resolve_output_folder
from almoner.sources.warehouse import Source, Warehouse

CORE_COHORTS = (
    "all_donors",
    "teachers_active",
    "high_ltv_mid_tenure",
    "bt_800_3000_12m_donors",
    "lapsed_small",
    "recent_own_tip",
)
TRAIN_CONDITION = "split = 'train'"


def model_frame(spark: SparkSession, source: Source) -> DataFrame:
    """Build the core modelling table as of the training date and the out-of-time date."""
    return build_core_frame(Warehouse.at(spark, source)["gifts"])


def preprocess_features(spark: SparkSession, source: Source) -> DataFrame:
    """Impute, standardise and encode the features of both splits with a preprocessor fitted on the train split."""
    df = checkpoint(model_frame(spark, source))
    return fit_preprocessor(df.filter(TRAIN_CONDITION), CORE_FEATURES).long_values(
        df, ["split", "donor_id"]
    )


def train_logistic(
    spark: SparkSession, source: Source, learner: Logistic = Logistic()
) -> DataFrame:
    """Train a regularised logistic regression to predict giving within a year, and score both splits."""
    return _fit_and_predict(spark, source, learner, WILL_GIVE_LABEL)


def train_boosted_classifier(
    spark: SparkSession,
    source: Source,
    learner: BoostedClassifier = BoostedClassifier(),
) -> DataFrame:
    """Train class-balanced boosted trees to predict giving within a year, and score both splits."""
    return _fit_and_predict(spark, source, learner, WILL_GIVE_LABEL)


def train_calibrated_classifier(
    spark: SparkSession,
    source: Source,
    learner: Learner = Logistic(),
    folds: int = 3,
    method: str = ISOTONIC,
) -> DataFrame:
    """Train a classifier with cross-validated calibration, and score both splits."""
    df = checkpoint(model_frame(spark, source))
    data = prepare_training(
        df.filter(TRAIN_CONDITION), CORE_FEATURES, WILL_GIVE_LABEL, folds
    )
    return train_calibrated(learner, data, method).predictions(df, WILL_GIVE_LABEL)


def train_ridge(
    spark: SparkSession, source: Source, learner: Ridge = Ridge()
) -> DataFrame:
    """Train a ridge regression to predict next year's revenue, and score both splits."""
    return _fit_and_predict(spark, source, learner, REVENUE_LABEL)


def train_tweedie(
    spark: SparkSession, source: Source, learner: Tweedie = Tweedie()
) -> DataFrame:
    """Train a Tweedie regression to predict next year's revenue, and score both splits."""
    return _fit_and_predict(spark, source, learner, REVENUE_LABEL)


def train_boosted_regressor(
    spark: SparkSession, source: Source, learner: BoostedRegressor = BoostedRegressor()
) -> DataFrame:
    """Train boosted trees to predict next year's revenue, and score both splits."""
    return _fit_and_predict(spark, source, learner, REVENUE_LABEL)


def _build_giving_features(
    spark: SparkSession, source: Source, as_of: date
) -> tuple[GiftTimeline, DataFrame]:
    timeline = GiftTimeline(Warehouse.at(spark, source)["gifts"], [as_of])
    return timeline, timeline.profile(
        {**LIFETIME_MEASURES, **WINDOWED_MEASURES, **CHANNEL_MIX_MEASURES}
    )


def _fit(
    spark: SparkSession, source: Source, learner: Learner, label: str
) -> tuple[DataFrame, FittedModel]:
    df = checkpoint(model_frame(spark, source))
    return df, train(
        learner, prepare_training(df.filter(TRAIN_CONDITION), CORE_FEATURES, label)
    )


def _fit_and_predict(
    spark: SparkSession, source: Source, learner: Learner, label: str
) -> DataFrame:
    df, model = _fit(spark, source, learner, label)
    return model.predictions(df, label)
