SELECT
    donor_id,
    email_type,
    email_sent_month,
    count(DISTINCT email_id) AS email_sent_count,
    count(DISTINCT email_id) FILTER (last_opened_at IS NOT NULL) AS email_open_count,
    count(DISTINCT email_id) FILTER (last_clicked_at IS NOT NULL) AS email_click_count
FROM ${email_versions}
WHERE sent_at >= TIMESTAMP '2023-01-01'
GROUP BY ALL
