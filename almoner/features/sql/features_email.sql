WITH single_emails AS (
    SELECT
        donor_id,
        date_trunc('month', sent_locally)::DATE AS dated,
        dated >= DATE '2023-11-26' - INTERVAL 3 MONTHS AS in_3m,
        dated >= DATE '2023-11-26' - INTERVAL 12 MONTHS AS in_12m,
        (count(last_opened_at) > 0)::INT AS opened,
        (count(last_clicked_at) > 0)::INT AS clicked
    FROM ${email_versions}
    WHERE donor_id IS NOT NULL AND dated < DATE '2023-11-26'
    GROUP BY donor_id, email_id, email_type, dated
)
SELECT
    donor_id,
    nullif(count(*) FILTER (in_3m), 0) AS emails_sent_3m,
    (sum(opened) FILTER (in_3m))::BIGINT AS emails_opened_3m,
    (sum(clicked) FILTER (in_3m))::BIGINT AS emails_clicked_3m,
    emails_opened_3m / (emails_sent_3m + 1e-6) AS email_open_rate_3m,
    emails_clicked_3m / (emails_sent_3m + 1e-6) AS email_click_rate_3m,
    nullif(count(*) FILTER (in_12m), 0) AS emails_sent_12m,
    (sum(opened) FILTER (in_12m))::BIGINT AS emails_opened_12m,
    (sum(clicked) FILTER (in_12m))::BIGINT AS emails_clicked_12m,
    emails_opened_12m / (emails_sent_12m + 1e-6) AS email_open_rate_12m,
    emails_clicked_12m / (emails_sent_12m + 1e-6) AS email_click_rate_12m,
    email_open_rate_3m - email_open_rate_12m AS email_open_rate_velocity_3m_vs_12m,
    (DATE '2023-11-26' - max(dated))::INT AS days_since_last_email_sent
FROM single_emails
GROUP BY donor_id
