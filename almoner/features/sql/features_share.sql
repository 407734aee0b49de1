WITH months AS (
    SELECT donor_id, share_event_count, (share_sent_month || '-01')::DATE AS dated
    FROM ${extract_share_months}
    WHERE donor_id IS NOT NULL AND dated < DATE '2023-11-26'
)
SELECT
    donor_id,
    sum(share_event_count)::BIGINT AS share_events_lifetime,
    (sum(share_event_count) FILTER (dated >= DATE '2023-11-26' - INTERVAL 12 MONTHS))::BIGINT AS share_events_12m,
    nullif(count(*) FILTER (dated >= DATE '2023-11-26' - INTERVAL 12 MONTHS), 0) AS share_active_months_12m,
    avg(gap) AS share_gap_mean_days,
    stddev_samp(gap) / (avg(gap) + 1e-6) AS share_gap_cv_days,
    share_active_months_12m / (greatest(date_diff('month', min(dated), max(dated)), 1) + 1e-6)
        AS share_month_coverage_ratio
FROM (SELECT *, dated - lag(dated) OVER (PARTITION BY donor_id ORDER BY dated) AS gap FROM months)
GROUP BY donor_id
