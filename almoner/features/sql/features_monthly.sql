WITH giving AS (
    SELECT
        donor_id,
        min(payment_date) AS first_gift,
        sum(payment_amount) AS ever,
        sum(payment_amount) FILTER (in_12m) AS lately
    FROM ${past_gifts}
    GROUP BY donor_id
)
SELECT
    donor_id,
    coalesce(retired > DATE '2023-11-26', true)::INT AS is_monthly_donor_current,
    (sum(charge) FILTER (charged < DATE '2023-11-26'))::DOUBLE AS monthly_lifetime_amount,
    median(charge::DOUBLE) FILTER (charged < DATE '2023-11-26') AS monthly_median_gift_amount,
    (sum(charge) FILTER (charged >= DATE '2023-11-26' - INTERVAL 12 MONTHS AND charged < DATE '2023-11-26'))::DOUBLE AS monthly_amount_12m,
    monthly_lifetime_amount / (ever + 1e-6) AS pct_amount_monthly_lifetime,
    monthly_amount_12m / (lately + 1e-6) AS pct_amount_monthly_12m,
    date_diff('month', joined, least(retired, DATE '2023-11-26'))::INT AS months_on_program,
    date_diff('month', max(charged) FILTER (charged < DATE '2023-11-26'), DATE '2023-11-26')::INT
        AS months_since_last_monthly_charge,
    streak AS monthly_longest_streak_months,
    coalesce(joined < first_gift, false)::INT AS monthly_joined_before_first_project_gift
FROM ${member_charges}
LEFT JOIN giving USING (donor_id)
WHERE joined < DATE '2023-11-26'
GROUP BY donor_id, joined, retired, streak, first_gift, ever, lately
