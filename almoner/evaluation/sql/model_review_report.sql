WITH metrics AS ${classification_metrics},
top_lifts AS (
    SELECT
        cohort,
        model,
        max(lift) FILTER (k_percent = 1) AS oot_lift_at_1pct,
        max(lift) FILTER (k_percent = 5) AS oot_lift_at_5pct,
        max(lift) FILTER (k_percent = 10) AS oot_lift_at_10pct
    FROM ${lift_at_k}
    WHERE split = 'oot'
    GROUP BY ALL
),
gains AS (
    SELECT
        cohort,
        model,
        max(cum_pct_captured) FILTER (quantile = 1) AS top_quantile_captured,
        5 * min(quantile) FILTER (cum_lift < 2) AS lift_drop_pct
    FROM ${lift_table}
    WHERE split = 'oot'
    GROUP BY ALL
)
SELECT
    cohort,
    model,
    coalesce(t.n, 0) AS n_train,
    o.n AS n_oot,
    t.auc AS train_auc,
    o.auc AS oot_auc,
    t.pr_auc AS train_pr_auc,
    o.pr_auc AS oot_pr_auc,
    o.brier_score AS oot_brier,
    top_lifts.* EXCLUDE (cohort, model),
    gains.* EXCLUDE (cohort, model)
FROM (SELECT * FROM metrics WHERE split = 'oot') o
LEFT JOIN (SELECT * FROM metrics WHERE split = 'train') t USING (cohort, model)
JOIN top_lifts USING (cohort, model)
JOIN gains USING (cohort, model)
