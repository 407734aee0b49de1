SELECT
    s.*,
    u.person_id AS donor_id,
    CASE WHEN regexp_full_match(start_time, '\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?')
        THEN TRY_CAST(start_time AS TIMESTAMP) END AS started_at,
    started_at::DATE AS activity_date,
    CASE WHEN regexp_full_match(joined_at, '\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?')
        THEN TRY_CAST(joined_at AS TIMESTAMP)::DATE END AS first_seen,
    CASE WHEN regexp_full_match(duration_in_minutes, '-?\d+(\.\d+)?')
        THEN TRY_CAST(duration_in_minutes AS DOUBLE) ELSE 0 END AS duration,
    CASE WHEN regexp_full_match(time_to_checkout_in_minutes, '-?\d+(\.\d+)?')
        THEN TRY_CAST(time_to_checkout_in_minutes AS DOUBLE) ELSE 0 END AS time_to_checkout
FROM web_sessions s
JOIN web_users u USING (web_user_id)
WHERE u.person_id IN (SELECT person_id FROM persons) AND started_at IS NOT NULL
