SELECT
    *,
    row_number() OVER (PARTITION BY cohort, model, split ORDER BY predicted DESC, donor_id) - 1 AS p,
    count(*) OVER (PARTITION BY cohort, model, split) AS donors,
    sum(actual) OVER (PARTITION BY cohort, model, split) AS events
FROM model_scores
WHERE task = 'classification'
