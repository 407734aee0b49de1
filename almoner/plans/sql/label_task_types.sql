WITH cells AS (
    SELECT label, value, regexp_matches(label, 'next_gift_category|grade_band|quarter_of_max') AS is_text
    FROM (
        UNPIVOT (SELECT COLUMNS('^label_')::VARCHAR FROM ${store_labels}) ON COLUMNS(*) INTO NAME label VALUE value
    )
)
SELECT
    label,
    CASE
        WHEN is_text AND count(DISTINCT value) <= 10 THEN 'classification'
        WHEN NOT is_text AND bool_and(TRY_CAST(value AS DOUBLE) IN (0, 1)) THEN 'classification'
        ELSE 'regression'
    END AS task_type,
    count(*) AS n_samples,
    CASE WHEN NOT is_text THEN count(*) FILTER (TRY_CAST(value AS DOUBLE) <> 0) / count(*) END AS nonzero_share,
    CASE
        WHEN is_text THEN NULL
        WHEN n_samples < 10000 THEN 'small_sample'
        WHEN task_type = 'classification' AND nonzero_share < 0.05 THEN 'sparse_label'
        WHEN task_type = 'classification' THEN 'dense_label'
        WHEN nonzero_share < 0.10 THEN 'sparse_outcomes'
        ELSE 'default'
    END AS grid_rule
FROM cells
GROUP BY label, is_text
