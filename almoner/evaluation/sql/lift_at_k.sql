SELECT
    cohort,
    model,
    split,
    k_percent,
    n_top,
    count(*) FILTER (p < n_top AND actual = 1) AS top_events,
    CASE WHEN avg(actual) = 0 THEN 0 ELSE avg(actual) FILTER (p < n_top) / avg(actual) END AS lift
FROM (
    SELECT *, greatest(donors * k_percent // 100, 1) AS n_top
    FROM (SELECT *, unnest([1, 5, 10]) AS k_percent FROM ${ranked_scores})
)
GROUP BY ALL
