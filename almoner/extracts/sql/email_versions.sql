SELECT
    e.*,
    p.person_id AS donor_id,
    timezone('America/New_York', timezone('UTC', e.sent_at)) AS sent_locally,
    strftime(sent_locally, '%Y-%m') AS email_sent_month
FROM emails e
LEFT JOIN persons p ON p.person_id = e.user_id
