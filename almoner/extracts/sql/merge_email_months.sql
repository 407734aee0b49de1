WITH stored AS (
    SELECT
        donor_id,
        email_type,
        email_sent_month,
        count(DISTINCT email_id) AS sent,
        count(DISTINCT email_id) FILTER (last_opened_at IS NOT NULL) AS opened,
        count(DISTINCT email_id) FILTER (last_clicked_at IS NOT NULL) AS clicked
    FROM ${email_versions}
    WHERE sent_at >= TIMESTAMP '2022-12-01' AND loaded_at < TIMESTAMP '2025-12-01'
    GROUP BY ALL
)
SELECT
    coalesce(a.donor_id, b.donor_id) AS donor_id,
    coalesce(a.email_type, b.email_type) AS email_type,
    coalesce(a.email_sent_month, b.email_sent_month) AS email_sent_month,
    CASE
        WHEN b.sent IS NULL THEN 'inserted'
        WHEN a.email_sent_count IS NULL THEN 'deleted'
        WHEN (b.sent, b.opened, b.clicked) = (a.email_sent_count, a.email_open_count, a.email_click_count)
            THEN 'unchanged'
        ELSE 'updated'
    END AS change,
    a.email_sent_count,
    a.email_open_count,
    a.email_click_count
FROM ${extract_email_months} a
FULL JOIN stored b
    ON a.donor_id IS NOT DISTINCT FROM b.donor_id
    AND a.email_type IS NOT DISTINCT FROM b.email_type
    AND a.email_sent_month = b.email_sent_month
