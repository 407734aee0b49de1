"""Classification and regression metrics, with one row per group of predictions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from almoner.functions.sql import safe_divide
from almoner.operators.frames import summarize
from almoner.operators.ordering import with_running_totals

MODEL_KEY = ("cohort", "model")
MODEL_SPLIT_KEY = (*MODEL_KEY, "split")

# Log loss clips probabilities to [epsilon, 1 - epsilon].
PROBABILITY_EPSILON = 2.0**-52


def _clipped_negative_log(probability: str) -> str:
    return f"-ln(least(greatest({probability}, {PROBABILITY_EPSILON!r}), 1 - {PROBABILITY_EPSILON!r}))"


def compute_classifier_metrics(
    scores: DataFrame, group_cols: Sequence[str] = MODEL_SPLIT_KEY
) -> DataFrame:
    """Compute row count, event rate, ROC AUC, average precision, Brier score and log loss without binning.

    Tied scores are aggregated before the shuffle, so many ties make the job cheaper.
    """
    class_count_aggs = {
        "hits": "count_if(actual = 1)",
        "misses": "count_if(actual <> 1)",
    }
    counts_by_score = summarize(scores, [*group_cols, "predicted"], class_count_aggs)
    cumulative_counts = with_running_totals(
        counts_by_score, group_cols, ["0 - predicted"], ["hits", "misses"]
    )
    negatives_ranked_below = "(misses_total - misses_upto + misses / 2)"
    return summarize(
        cumulative_counts,
        group_cols,
        {
            "n": "sum(hits + misses)",
            "baseline_rate": "sum(hits) / sum(hits + misses)",
            "auc": safe_divide(
                f"sum(hits * {negatives_ranked_below})",
                "double(sum(hits)) * sum(misses)",
            ),
            "pr_auc": safe_divide(
                "sum(hits * (hits_upto / (hits_upto + misses_upto)))", "sum(hits)"
            ),
            "brier_score": "sum(hits * pow(1 - predicted, 2) + misses * pow(predicted, 2)) / sum(hits + misses)",
            "log_loss": (
                f"sum(hits * {_clipped_negative_log('predicted')} + misses * {_clipped_negative_log('1 - predicted')}) / sum(hits + misses)"
            ),
        },
    )


def compute_regressor_metrics(
    scores: DataFrame, group_cols: Sequence[str] = MODEL_SPLIT_KEY
) -> DataFrame:
    """Compute error metrics, R2, summary statistics and the baseline RMSE of predicting the group mean."""
    mse_expr = "avg(pow(actual - predicted, 2))"
    return summarize(
        scores,
        group_cols,
        {
            "n": "count(1)",
            "rmse": f"sqrt({mse_expr})",
            "mae": "avg(abs(actual - predicted))",
            "r2": f"""CASE
                WHEN count(1) = 1 THEN NULL
                WHEN min(actual) = max(actual) THEN IF({mse_expr} = 0, 1D, 0D)
                ELSE 1 - {safe_divide(mse_expr, "var_pop(actual)")} END""",
            "mape": "avg(abs(try_divide(actual - predicted, actual)))",
            "mean_actual": "avg(actual)",
            "mean_predicted": "avg(predicted)",
            "std_actual": "stddev_pop(actual)",
            "std_predicted": "stddev_pop(predicted)",
            "baseline_rmse": "stddev_pop(actual)",
        },
    )
