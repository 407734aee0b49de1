"""Select the best model per cohort and blend classifiers with similar performance."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from almoner.evaluation.metrics import (
    MODEL_KEY,
    MODEL_SPLIT_KEY,
    compute_classifier_metrics,
    compute_regressor_metrics,
)
from almoner.functions.aggregates import first_value
from almoner.functions.sql import flag, literal, alias_expressions, safe_divide
from almoner.operators.frames import materialize_lookup, summarize

CLASSIFICATION = "classification"
REGRESSION = "regression"

# Models are blended only if their out-of-time AUCs differ by no more than this.
MAX_BLEND_AUC_SPREAD = 0.02

# Comparison metrics per task: 1 if higher is better, -1 if lower is better.
METRIC_DIRECTIONS = {
    CLASSIFICATION: {"auc": 1, "pr_auc": 1, "brier_score": -1, "log_loss": -1},
    REGRESSION: {"rmse": -1, "mae": -1, "r2": 1},
}


@dataclass(frozen=True)
class ModelSelectionRule:
    """Model selection settings, including overfitting thresholds on the train vs. out-of-time gap.

    Classifiers are ranked by `curve`: "auc" (ROC AUC) or, for rare events, "pr_auc".
    `manual` maps a cohort to a model that is selected regardless of its metrics, if it is a candidate.
    """

    max_auc_gap: float = 0.05
    max_error_growth: float = 0.20
    curve: str = "auc"
    manual: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self):
        if self.curve not in ("auc", "pr_auc"):
            raise ValueError(f"unknown curve {self.curve!r}; choose auc or pr_auc")


def compute_task_metrics(
    scores: DataFrame, task: str, group_cols: Sequence[str] = MODEL_SPLIT_KEY
) -> DataFrame:
    """Compute a task's metrics, adding a `task` column and the primary metric (AUC or RMSE) as `metric`."""
    if task == CLASSIFICATION:
        return compute_classifier_metrics(scores, group_cols).selectExpr(
            f"'{task}' AS task", "*", "auc AS metric"
        )
    return compute_regressor_metrics(scores, group_cols).selectExpr(
        f"'{task}' AS task", "*", "rmse AS metric"
    )


def select_best_models(
    metrics: DataFrame, rule: ModelSelectionRule = ModelSelectionRule()
) -> DataFrame:
    """Select the best model per task and cohort by out-of-time metric, excluding overfitted models.

    `metrics` is the output of `compute_task_metrics`. If every candidate overfits, the best one
    overall is selected and `used_fallback` is true.
    """
    metric = (
        f"IF(task = '{CLASSIFICATION}', {rule.curve}, metric)"
        if rule.curve in metrics.columns
        else "metric"
    )
    split_aggs = {
        f"{split}_metric": f"max(IF(split = '{split}', {metric}, NULL))"
        for split in ("train", "oot")
    }
    candidates = summarize(metrics, ["task", *MODEL_KEY], split_aggs).filter(
        "train_metric + oot_metric IS NOT NULL"
    )
    is_override = (
        " OR ".join(
            f"(cohort = {literal(c)} AND model = {literal(m)})"
            for c, m in rule.manual.items()
        )
        or "false"
    )
    within_tolerance = f"""IF(
        task = '{CLASSIFICATION}',
        round(train_metric - oot_metric, 12) <= {literal(rule.max_auc_gap)},
        round({safe_divide("oot_metric - train_metric", "train_metric")}, 12) <= {literal(rule.max_error_growth)})"""
    sort_keys = {
        "by_rule": f"NOT ({is_override})",
        "used_fallback": f"NOT ({is_override} OR coalesce({within_tolerance}, false))",
        "loss": f"IF(task = '{CLASSIFICATION}', 0 - oot_metric, round(oot_metric, 9))",
    }
    best_model_expr = f"min(struct({', '.join(alias_expressions(sort_keys))}, model, train_metric, oot_metric))"
    return summarize(
        candidates, ["task", "cohort"], {"best": best_model_expr}
    ).selectExpr(
        "task",
        "cohort",
        "best.model AS best_model",
        "best.train_metric",
        "best.oot_metric",
        "best.used_fallback",
    )


def pivot_auc_by_model(scores: DataFrame, models: Sequence[str]) -> DataFrame:
    """Return one row per cohort with an AUC column per listed model and the best model, listed or not."""
    auc_aggs = {
        model: f"max(IF(model = {literal(model)}, auc, NULL))" for model in models
    }
    best_model_expr = first_value("model", "0 - auc", "auc IS NOT NULL")
    return summarize(
        compute_classifier_metrics(scores, MODEL_KEY),
        ["cohort"],
        {**auc_aggs, "best_model": best_model_expr},
    )


def blend_classifiers(
    scores: DataFrame, max_spread: float = MAX_BLEND_AUC_SPREAD
) -> DataFrame:
    """Average each cohort's classifier scores, both weighted by out-of-time AUC and unweighted.

    Only cohorts with at least two models and an AUC spread within `max_spread` are blended, and
    only for donors scored by every model.
    """
    oot_metrics = compute_classifier_metrics(scores.filter("split = 'oot'"), MODEL_KEY)
    cohort_window = "OVER (PARTITION BY cohort)"
    window_exprs = {
        "weight": safe_divide("auc", f"sum(auc) {cohort_window}"),
        "models": f"count(1) {cohort_window}",
        "usable": f"count_if(auc > 0) {cohort_window}",
        "spread": f"max(auc) {cohort_window} - min(auc) {cohort_window}",
    }
    weights = (
        scores.select(*MODEL_KEY)
        .distinct()
        .join(oot_metrics, list(MODEL_KEY), "left")
        .selectExpr(*MODEL_KEY, *alias_expressions(window_exprs))
        .filter(
            f"models >= 2 AND usable = models AND round(spread, 12) <= {literal(max_spread)}"
        )
    )

    def clip_to_score_range(mean_expr: str) -> str:
        return f"least(greatest({mean_expr}, min(predicted)), max(predicted))"

    blended_scores = summarize(
        scores.join(materialize_lookup(weights), list(MODEL_KEY)),
        ["cohort", "split", "donor_id"],
        {
            "predicted": clip_to_score_range("sum(weight * predicted)"),
            "predicted_equal": clip_to_score_range("avg(predicted)"),
            "scored_by_all": "count(1) = max(models)",
        },
    )
    complete_scores = blended_scores.filter("scored_by_all").drop("scored_by_all")
    return complete_scores.selectExpr(
        "*", f"{flag('predicted > 0.5')} AS predicted_class"
    )
