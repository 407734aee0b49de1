WITH dated AS (
    SELECT *, payment_date < as_of AS past, past AND payment_date >= as_of - INTERVAL 12 MONTHS AS in_12m
    FROM (
        SELECT *, unnest(generate_series(DATE '2023-01-01', DATE '2024-12-01', INTERVAL 1 MONTH))::DATE AS as_of
        FROM gifts
    )
)
SELECT
    as_of,
    donor_id,
    count(*) FILTER (past) AS lifetime_gift_count,
    sum(payment_amount) FILTER (past) AS lifetime_amount,
    (as_of - max(payment_date) FILTER (past))::INT AS days_since_last_gift,
    nullif(count(*) FILTER (in_12m), 0) AS gift_count_12m,
    sum(payment_amount) FILTER (in_12m) AS gift_amount_12m,
    median(payment_amount) FILTER (in_12m) AS median_gift_amount_12m,
    bool_or(payment_date - as_of BETWEEN 0 AND 89)::DOUBLE AS label_will_give_next_90d
FROM dated
GROUP BY as_of, donor_id
HAVING bool_or(past AND payment_date >= as_of - INTERVAL 24 MONTHS)
