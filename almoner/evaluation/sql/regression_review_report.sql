WITH metrics AS ${regression_metrics}
SELECT
    cohort,
    model,
    coalesce(t.n, 0) AS n_train,
    o.n AS n_oot,
    t.mean_actual AS train_mean_actual,
    o.mean_actual AS oot_mean_actual,
    t.rmse AS train_rmse,
    o.rmse AS oot_rmse,
    t.r2 AS train_r2,
    o.r2 AS oot_r2,
    o.mae AS oot_mae
FROM (SELECT * FROM metrics WHERE split = 'oot') o
LEFT JOIN (SELECT * FROM metrics WHERE split = 'train') t USING (cohort, model)
