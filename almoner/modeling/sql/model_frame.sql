WITH dated AS (
    SELECT
        *,
        payment_date < as_of AS past,
        past AND payment_date >= as_of - INTERVAL 12 MONTHS AS in_12m,
        payment_date - as_of BETWEEN 0 AND 364 AS in_year
    FROM (
        SELECT *, unnest(['train', 'oot']) AS split, unnest([DATE '2023-11-26', DATE '2024-11-25']) AS as_of FROM gifts
    )
)
SELECT
    split,
    donor_id,
    max(is_teacher) FILTER (past) AS is_teacher,
    (as_of - min(payment_date))::INT AS tenure_days,
    tenure_days / 365.25::DOUBLE AS tenure_years,
    (as_of - max(payment_date) FILTER (past))::INT AS days_since_last_gift,
    count(*) FILTER (past) AS lifetime_gift_count,
    sum(payment_amount) FILTER (past) AS lifetime_amount,
    max(payment_amount) FILTER (past) AS lifetime_max_gift_amount,
    nullif(count(*) FILTER (in_12m), 0) AS gift_count_12m,
    sum(payment_amount) FILTER (in_12m) AS gift_amount_12m,
    sum(payment_amount) FILTER (in_12m AND is_green_payment) AS gift_amount_green_12m,
    sum(payment_on_big_event) FILTER (past) / (lifetime_gift_count + 1e-6) AS pct_count_big_event_lifetime,
    avg(optional_donation_rate) FILTER (past) AS avg_optional_donation_rate_lifetime,
    arg_max(project_category, (payment_date, gift_id)) FILTER (past) AS latest_project_category,
    bool_or(in_year)::DOUBLE AS label_will_give_next_365d,
    coalesce(sum(payment_amount) FILTER (in_year), 0) AS label_project_revenue_next_365d
FROM dated
GROUP BY split, as_of, donor_id
HAVING bool_or(past AND payment_date >= as_of - INTERVAL 24 MONTHS)
