WITH frame AS ${model_frame},
numbers AS (
    SELECT split, donor_id, feature, value
    FROM (
        SELECT
            split,
            donor_id,
            COLUMNS(* EXCLUDE (
                split, donor_id, latest_project_category, label_will_give_next_365d, label_project_revenue_next_365d
            ))::DOUBLE
        FROM frame
    )
    UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (split, donor_id))))
),
filled AS (
    SELECT split, donor_id, feature, coalesce(value, middle) AS value
    FROM numbers
    JOIN (SELECT feature, median(value) AS middle FROM numbers WHERE split = 'train' GROUP BY feature) USING (feature)
    WHERE middle IS NOT NULL
),
scales AS (
    SELECT
        feature,
        avg(value) AS centre,
        CASE WHEN max(value) - min(value) < 1e-12 THEN 1 ELSE stddev_pop(value) END AS scale
    FROM filled
    WHERE split = 'train'
    GROUP BY feature
),
categories AS (SELECT split, donor_id, coalesce(latest_project_category, 'missing') AS category FROM frame)
SELECT split, donor_id, 'num__' || feature AS feature, (value - centre) / scale AS value
FROM filled
JOIN scales USING (feature)
UNION ALL
SELECT split, donor_id, 'cat__latest_project_category_' || level, (category = level)::DOUBLE
FROM (SELECT *, unnest((SELECT list(DISTINCT category) FROM categories WHERE split = 'train')) AS level FROM categories)
