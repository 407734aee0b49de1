SELECT 'project_dates' AS extract_name, count(*) AS row_count, NULL::BIGINT AS donor_count FROM ${extract_project_dates}
UNION ALL
SELECT 'donor_aggregates', count(*), count(DISTINCT donor_id) FROM ${extract_donor_aggregates}
UNION ALL
SELECT 'gift_records', count(*), count(DISTINCT donor_id) FROM ${extract_gift_records}
UNION ALL
SELECT 'email_months', count(*), count(DISTINCT donor_id) FROM ${extract_email_months}
UNION ALL
SELECT 'subscription_charges', count(*), count(DISTINCT donor_id) FROM ${extract_subscription_charges}
UNION ALL
SELECT 'share_months', count(*), count(DISTINCT donor_id) FROM ${extract_share_months}
UNION ALL
SELECT 'site_days', count(*), count(DISTINCT donor_id) FROM ${extract_site_days}
