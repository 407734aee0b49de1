WITH dated_gifts AS (
    SELECT *, unnest([DATE '2024-07-01', DATE '2025-07-01']) AS as_of FROM gifts
),
members AS (
    SELECT DISTINCT as_of, donor_id, coalesce(retired >= as_of - INTERVAL 12 MONTHS, true) AS recent_member
    FROM (SELECT *, unnest([DATE '2024-07-01', DATE '2025-07-01']) AS as_of FROM ${member_charges})
    WHERE joined < as_of
),
givers AS (
    SELECT
        as_of,
        donor_id,
        max(payment_date) >= as_of - INTERVAL 12 MONTHS AS recent_giver,
        max(is_teacher) AS is_teacher,
        count(*) AS lifetime_gift_count,
        sum(payment_amount) AS lifetime_amount,
        (as_of - min(payment_date)) / 365.25::DOUBLE AS tenure_years
    FROM dated_gifts
    WHERE payment_date < as_of
    GROUP BY as_of, donor_id
),
outcomes AS (
    SELECT
        as_of,
        donor_id,
        1 AS label_gave_any_in_h,
        count(*) AS label_gift_count_in_h,
        sum(payment_amount) AS label_gift_amount_in_h,
        median(payment_amount) AS label_median_gift_amount_in_h
    FROM dated_gifts
    WHERE payment_date - as_of BETWEEN 0 AND 89
    GROUP BY as_of, donor_id
),
donors AS (
    SELECT
        CASE as_of WHEN DATE '2024-07-01' THEN 'train' ELSE 'oot' END AS split,
        donor_id,
        is_teacher,
        (lifetime_gift_count IS NULL)::INT AS is_monthly_only_donor,
        lifetime_gift_count,
        lifetime_amount,
        tenure_years,
        outcomes.* EXCLUDE (as_of, donor_id)
    FROM givers
    FULL JOIN members USING (as_of, donor_id)
    LEFT JOIN outcomes USING (as_of, donor_id)
    WHERE recent_giver OR recent_member
)
SELECT 'all_donors' AS cohort, * FROM donors
UNION ALL
SELECT 'teachers_active', * FROM donors WHERE is_teacher = 1 AND lifetime_gift_count > 3
UNION ALL
SELECT 'high_ltv_mid_tenure', * FROM donors WHERE round(lifetime_amount, 2) >= 500 AND tenure_years BETWEEN 1 AND 5
UNION ALL
SELECT 'monthly_only_subscribers', * FROM donors WHERE is_monthly_only_donor = 1
