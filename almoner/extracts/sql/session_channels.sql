SELECT
    donor_id,
    activity_date,
    session_id,
    CASE
        WHEN bool_and(coalesce(utm_source, '') = '') THEN 'unattributed'
        WHEN bool_or(utm_source ILIKE 'dc') THEN 'sharetools'
        WHEN bool_or(utm_medium ILIKE 'email') THEN 'email'
        WHEN bool_or(utm_medium ILIKE 'ad') THEN 'ad'
        ELSE 'other'
    END AS session_channel,
    CASE
        WHEN bool_or(device_type = 'Mobile') THEN 'Mobile'
        WHEN bool_or(device_type = 'Desktop') THEN 'Desktop'
        WHEN bool_or(device_type = 'Tablet') THEN 'Tablet'
    END AS session_device_type
FROM ${session_rows}
GROUP BY ALL
