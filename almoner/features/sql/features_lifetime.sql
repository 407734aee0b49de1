WITH spaced AS (
    SELECT
        *,
        lead(payment_date) OVER (PARTITION BY donor_id ORDER BY age_rank) AS previous,
        CASE WHEN previous >= DATE '2023-11-26' - 730 THEN payment_date - previous END AS gap
    FROM ${past_gifts}
)
SELECT
    donor_id,
    min(payment_date) AS first_donation_date,
    max(payment_date) AS last_donation_date,
    (DATE '2023-11-26' - first_donation_date)::INT AS tenure_days,
    tenure_days / 365.25::DOUBLE AS tenure_years,
    CASE
        WHEN tenure_years >= 100 THEN NULL
        WHEN tenure_years >= 5 THEN 5
        WHEN tenure_years >= 3 THEN 3
        WHEN tenure_years >= 1 THEN 1
        ELSE 0
    END::DOUBLE AS tenure_bucket,
    count(*) AS lifetime_gift_count,
    sum(payment_amount) AS lifetime_amount,
    median(payment_amount) AS lifetime_median_gift_amount,
    max(payment_amount) AS lifetime_max_gift_amount,
    stddev_samp(payment_amount) / (avg(payment_amount) + 1e-9) AS lifetime_cv_gift_amount,
    avg(gap) AS mean_gap_between_gifts_days_last2yr,
    stddev_samp(gap) / (avg(gap) + 1e-9) AS cv_gap_between_gifts_days_last2yr,
    max(donation_n) AS max_donation_sequence_number,
    count(*) FILTER (donation_n <= 3) / count(*) AS pct_early_gifts_in_lifetime
FROM spaced
GROUP BY donor_id
