WITH dated AS (
    SELECT
        *,
        sum(payment_amount) OVER (PARTITION BY donor_id, month(payment_date)) AS month_dollars,
        sum(payment_amount) OVER (PARTITION BY donor_id, quarter(payment_date)) AS quarter_dollars,
        count(*) OVER (PARTITION BY donor_id, month(payment_date)) / count(*) OVER (PARTITION BY donor_id) AS p
    FROM ${past_gifts}
)
SELECT
    donor_id,
    month(min(payment_date))::INT AS first_donation_month,
    quarter(min(payment_date))::INT AS first_donation_quarter,
    sin(2 * pi() * (isodow(min(payment_date)) - 1) / 7) AS first_donation_dow_sin,
    cos(2 * pi() * (isodow(min(payment_date)) - 1) / 7) AS first_donation_dow_cos,
    coalesce(sum(payment_amount) FILTER (month(payment_date) IN (8, 9)), 0) / (sum(payment_amount) + 1e-6)
        AS pct_amount_in_back_to_school,
    coalesce(sum(payment_amount) FILTER (strftime(payment_date, '%m%d') >= '1224'), 0) / (sum(payment_amount) + 1e-6)
        AS pct_amount_in_final_week_of_year,
    bool_or(payment_date IN ${giving_tuesday_days})::INT AS has_given_during_giving_tuesday_before,
    coalesce(sum(payment_amount) FILTER (isodow(payment_date) > 5), 0) / (sum(payment_amount) + 1e-6)
        AS pct_amount_on_weekends,
    max(month_dollars) / (sum(payment_amount) + 1e-9) AS pct_amount_in_top_month,
    max(quarter_dollars) / (sum(payment_amount) + 1e-9) AS pct_amount_in_top_quarter,
    CASE WHEN count(*) > 1 THEN -avg(ln(p + 1e-9)) END AS entropy_gift_month
FROM dated
GROUP BY donor_id
