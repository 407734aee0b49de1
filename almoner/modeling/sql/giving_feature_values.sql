WITH frame AS (
    SELECT donor_id, COLUMNS(* EXCLUDE (donor_id, first_donation_date, last_donation_date))::DOUBLE
    FROM ${features_lifetime}
    JOIN ${features_windowed} USING (donor_id)
    JOIN ${features_channel_mix} USING (donor_id)
)
SELECT donor_id, feature, position::INT AS position, value
FROM (
    SELECT
        donor_id,
        unnest(struct_keys(frame)[2:]) AS feature,
        unnest(range(1, 61)) AS position,
        unnest(list_value(*COLUMNS(* EXCLUDE (donor_id)))) AS value
    FROM frame
)
