WITH quality AS (
    SELECT 'classification' AS task, cohort, model, split, auc AS metric FROM ${classification_metrics}
    UNION ALL
    SELECT 'regression', cohort, model, split, rmse FROM ${regression_metrics}
)
SELECT
    task,
    cohort,
    model AS best_model,
    t.metric AS train_metric,
    o.metric AS oot_metric,
    NOT CASE task
        WHEN 'classification' THEN round(t.metric - o.metric, 12) <= 0.05
        ELSE t.metric > 0 AND round((o.metric - t.metric) / t.metric, 12) <= 0.20
    END AS used_fallback
FROM quality t
JOIN quality o USING (task, cohort, model)
WHERE t.split = 'train' AND o.split = 'oot' AND t.metric IS NOT NULL AND o.metric IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY task, cohort
    ORDER BY used_fallback, CASE task WHEN 'classification' THEN -o.metric ELSE o.metric END, model
) = 1
