SELECT
    cohort,
    max(auc) FILTER (model = 'logreg') AS logreg,
    max(auc) FILTER (model = 'boosted') AS boosted,
    max(auc) FILTER (model = 'boosted_deep') AS boosted_deep,
    first(model ORDER BY auc DESC, model) FILTER (auc IS NOT NULL) AS best_model
FROM ${classification_metrics}
WHERE split = 'oot'
GROUP BY cohort
