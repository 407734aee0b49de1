WITH ordered AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY task, cohort, model ORDER BY predicted DESC, donor_id) AS from_top,
        count(*) OVER (PARTITION BY task, cohort, model) + 1 - from_top AS from_bottom
    FROM model_scores
    WHERE split = 'oot'
)
SELECT task, cohort, model, side, place::INT AS place, donor_id, actual, predicted
FROM (SELECT *, unnest(['top', 'bottom']) AS side, unnest([from_top, from_bottom]) AS place FROM ordered)
WHERE place <= 20
