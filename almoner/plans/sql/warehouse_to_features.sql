SELECT
    donor_id,
    count(*) FILTER (ahead < 0) AS lifetime_gift_count,
    round(sum(payment_amount) FILTER (ahead < 0), 2) AS lifetime_amount,
    -min(ahead)::INT AS tenure_days,
    -(max(ahead) FILTER (ahead < 0))::INT AS days_since_last_gift,
    nullif(count(*) FILTER (ahead < 0 AND payment_date >= DATE '2023-11-26' - INTERVAL 12 MONTHS), 0) AS gift_count_12m,
    round(sum(payment_amount) FILTER (ahead < 0 AND payment_date >= DATE '2023-11-26' - INTERVAL 12 MONTHS), 2) AS gift_amount_12m,
    bool_or(ahead BETWEEN 0 AND 364)::DOUBLE AS label_will_give_next_365d,
    round(coalesce(sum(payment_amount) FILTER (ahead BETWEEN 0 AND 364), 0), 2) AS label_project_revenue_next_365d
FROM (SELECT *, payment_date - DATE '2023-11-26' AS ahead FROM ${extract_gift_records})
GROUP BY donor_id
HAVING min(ahead) < 0
