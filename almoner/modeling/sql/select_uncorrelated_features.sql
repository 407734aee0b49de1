WITH cells AS ${giving_feature_values},
pairs AS (
    SELECT later.position, abs(corr(later.value, earlier.value)) AS strength
    FROM cells later
    JOIN cells earlier ON earlier.donor_id = later.donor_id AND earlier.position < later.position
    WHERE later.value IS NOT NULL AND earlier.value IS NOT NULL
    GROUP BY later.position, earlier.position
    HAVING round(min(later.value), 12) < round(max(later.value), 12)
        AND round(min(earlier.value), 12) < round(max(earlier.value), 12)
)
SELECT feature, position, max(strength) AS max_abs_corr, coalesce(max_abs_corr <= 0.95, true) AS is_kept
FROM (SELECT DISTINCT feature, position FROM cells)
LEFT JOIN pairs USING (position)
GROUP BY feature, position
