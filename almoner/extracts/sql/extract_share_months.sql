SELECT
    user_id AS donor_id,
    strftime(timezone('America/New_York', timezone('UTC', event_at)), '%Y-%m') AS share_sent_month,
    count(*) AS share_event_count
FROM share_events
GROUP BY ALL
