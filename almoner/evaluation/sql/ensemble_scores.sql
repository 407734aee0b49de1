WITH models AS (
    SELECT cohort, model, max(auc) FILTER (split = 'oot') AS auc FROM ${classification_metrics} GROUP BY ALL
),
blended AS (
    SELECT cohort, count(*) AS model_count, sum(auc) AS auc_sum
    FROM models
    GROUP BY cohort
    HAVING count(*) >= 2 AND bool_and(coalesce(auc > 0, false)) AND round(max(auc) - min(auc), 12) <= 0.02
)
SELECT
    cohort,
    split,
    donor_id,
    sum(s.predicted * auc / auc_sum) AS predicted,
    avg(s.predicted) AS predicted_equal,
    (round(sum(s.predicted * auc / auc_sum), 12) > 0.5)::INT AS predicted_class
FROM model_scores s
JOIN models USING (cohort, model)
JOIN blended USING (cohort)
WHERE task = 'classification'
GROUP BY cohort, split, donor_id, model_count
HAVING count(*) = model_count
