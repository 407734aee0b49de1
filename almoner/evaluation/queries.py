"""Jobs that evaluate stored predictions from past campaigns."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from almoner.evaluation import comparison, metrics
from almoner.evaluation.comparison import CLASSIFICATION, REGRESSION, ModelSelectionRule
from almoner.evaluation.metrics import MODEL_KEY, MODEL_SPLIT_KEY
from almoner.operators.frames import union_all
from almoner.operators.isotonic import apply_isotonic, fit_isotonic
from almoner.sources.folders import join_path, resolve_output_folder
from almoner.sources.tables import publish_all
from almoner.sources.warehouse import Source, Warehouse

COMPARED_MODELS = ("logreg", "boosted", "boosted_deep")


def classification_metrics(spark: SparkSession, source: Source) -> DataFrame:
    """Compute exact ranking and probability metrics for every classifier, cohort and split."""
    return metrics.compute_classifier_metrics(
        _read_scores(spark, source, task=CLASSIFICATION)
    )


def regression_metrics(spark: SparkSession, source: Source) -> DataFrame:
    """Compute error and fit metrics for every revenue model, cohort and split."""
    return metrics.compute_regressor_metrics(
        _read_scores(spark, source, task=REGRESSION)
    )


def best_model_choice(
    spark: SparkSession, source: Source, rule: ModelSelectionRule = ModelSelectionRule()
) -> DataFrame:
    """Select each cohort's best model by out-of-time performance, preferring models that do not overfit."""
    tasks = (CLASSIFICATION, REGRESSION)
    task_metrics = union_all(
        comparison.compute_task_metrics(_read_scores(spark, source, task=task), task)
        for task in tasks
    )
    return comparison.select_best_models(task_metrics, rule)


def cohort_auc_comparison(
    spark: SparkSession, source: Source, models: Sequence[str] = COMPARED_MODELS
) -> DataFrame:
    """Compare out-of-time AUC across cohorts, with one column per model."""
    return comparison.pivot_auc_by_model(
        _read_scores(spark, source, task=CLASSIFICATION, split="oot"), models
    )


def ensemble_scores(
    spark: SparkSession,
    source: Source,
    max_spread: float = comparison.MAX_BLEND_AUC_SPREAD,
) -> DataFrame:
    """Compute a blended score per donor for cohorts whose classifiers have similar AUCs."""
    return comparison.blend_classifiers(
        _read_scores(spark, source, task=CLASSIFICATION), max_spread
    )


def calibrate_stored_scores(spark: SparkSession, source: Source) -> DataFrame:
    """Calibrate classifier scores with isotonic regression fitted per cohort and model on the train split."""
    scores = _read_scores(spark, source, task=CLASSIFICATION)
    isotonic_blocks = fit_isotonic(scores.filter("split = 'train'"), MODEL_KEY)
    return apply_isotonic(
        scores.select(*MODEL_SPLIT_KEY, "donor_id", "predicted"),
        isotonic_blocks,
        MODEL_KEY,
    )


def _read_scores(spark: SparkSession, source: Source, **equal_to: str) -> DataFrame:
    condition = " AND ".join(
        f"{column} = '{value}'" for column, value in equal_to.items()
    )
    return Warehouse.at(spark, source)["model_scores"].filter(condition)
