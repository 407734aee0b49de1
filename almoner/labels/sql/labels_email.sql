WITH single_emails AS (
    SELECT
        donor_id,
        email_id,
        sent_at,
        sent_locally::DATE - DATE '2023-11-26' BETWEEN 0 AND 89 AS in_window,
        (count(last_opened_at) > 0)::DOUBLE AS opened,
        (count(last_clicked_at) > 0)::DOUBLE AS clicked,
        bool_or(is_campaign_email) AND sent_locally > TIMESTAMP '2023-11-26' AS later_campaign,
        bool_or(
            timezone('America/New_York', timezone('UTC', unsubscribed_at))::DATE - DATE '2023-11-26' BETWEEN 0 AND 89
        ) AS unsubscribes
    FROM ${email_versions}
    WHERE donor_id IS NOT NULL
    GROUP BY donor_id, email_id, sent_at, sent_locally
)
SELECT
    donor_id,
    coalesce(avg(opened) FILTER (in_window), 0) AS label_email_open_rate_next_90d,
    coalesce(avg(clicked) FILTER (in_window), 0) AS label_email_click_rate_next_90d,
    coalesce(first(opened ORDER BY sent_at, email_id) FILTER (later_campaign), 0)
        AS label_will_open_next_campaign_email,
    coalesce(first(clicked ORDER BY sent_at, email_id) FILTER (later_campaign), 0)
        AS label_will_click_next_campaign_email,
    coalesce(bool_or(unsubscribes), false)::DOUBLE AS label_will_unsubscribe_next_90d
FROM single_emails
GROUP BY donor_id
