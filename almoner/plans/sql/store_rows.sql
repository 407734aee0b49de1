WITH joined AS (
    SELECT *
    FROM (SELECT donor_id FROM ${donor_spine})
    LEFT JOIN ${features_identity} USING (donor_id)
    LEFT JOIN (SELECT * EXCLUDE (donor_zip5) FROM ${features_zip}) USING (donor_id)
    LEFT JOIN ${features_lifetime} USING (donor_id)
    LEFT JOIN ${features_windowed} USING (donor_id)
    LEFT JOIN ${features_channel_mix} USING (donor_id)
    LEFT JOIN ${features_monthly} USING (donor_id)
    LEFT JOIN ${features_preferences} USING (donor_id)
    LEFT JOIN ${features_seasonality} USING (donor_id)
    LEFT JOIN ${features_email} USING (donor_id)
    LEFT JOIN ${features_site} USING (donor_id)
    LEFT JOIN ${features_share} USING (donor_id)
    LEFT JOIN ${features_outcomes} USING (donor_id)
    LEFT JOIN ${features_availability} USING (donor_id)
    LEFT JOIN ${features_latest_gift} USING (donor_id)
)
SELECT DATE '2023-11-26' AS as_of, * FROM joined JOIN ${store_labels} USING (donor_id)
