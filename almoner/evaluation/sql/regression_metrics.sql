SELECT
    cohort,
    model,
    split,
    count(*) AS n,
    sqrt(avg((actual - predicted) ** 2)) AS rmse,
    avg(abs(actual - predicted)) AS mae,
    CASE
        WHEN n = 1 THEN NULL
        WHEN count(DISTINCT actual) = 1 THEN (mae = 0)::DOUBLE
        ELSE 1 - sum((actual - predicted) ** 2) / (n * var_pop(actual))
    END AS r2,
    avg(abs((actual - predicted) / actual)) FILTER (actual <> 0) AS mape,
    avg(actual) AS mean_actual,
    avg(predicted) AS mean_predicted,
    stddev_pop(actual) AS std_actual,
    stddev_pop(predicted) AS std_predicted,
    stddev_pop(actual) AS baseline_rmse
FROM model_scores
WHERE task = 'regression'
GROUP BY cohort, model, split
