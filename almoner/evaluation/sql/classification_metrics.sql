WITH ranked AS (
    SELECT
        *,
        rank() OVER (PARTITION BY cohort, model, split ORDER BY predicted)
            + (count(*) OVER (PARTITION BY cohort, model, split, predicted) - 1) / 2 AS mid_rank,
        avg(actual) OVER (PARTITION BY cohort, model, split ORDER BY predicted DESC) AS precision_here,
        CASE WHEN actual = 1 THEN predicted ELSE 1 - predicted END AS true_class_probability
    FROM model_scores
    WHERE task = 'classification'
)
SELECT
    cohort,
    model,
    split,
    count(*) AS n,
    avg(actual) AS baseline_rate,
    (sum(mid_rank * actual) - sum(actual) * (sum(actual) + 1) / 2) / nullif(sum(actual) * sum(1 - actual), 0) AS auc,
    avg(precision_here) FILTER (actual = 1) AS pr_auc,
    avg((predicted - actual) ** 2) AS brier_score,
    avg(-ln(least(greatest(true_class_probability, pow(2, -52)), 1 - pow(2, -52)))) AS log_loss
FROM ranked
GROUP BY ALL
