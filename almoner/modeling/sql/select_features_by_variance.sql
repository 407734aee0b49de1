SELECT
    feature,
    count(value) AS n_values,
    var_samp(value) AS variance,
    coalesce(round(variance, 12) >= 0.01, false) AS is_kept
FROM ${giving_feature_values}
GROUP BY feature
