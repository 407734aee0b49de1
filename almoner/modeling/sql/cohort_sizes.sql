WITH counted AS (
    SELECT
        split,
        count(*) AS donors,
        count(*) AS all_donors,
        count(*) FILTER (is_teacher = 1 AND lifetime_gift_count > 3) AS teachers_active,
        count(*) FILTER (round(lifetime_amount, 6) >= 500 AND round(tenure_years, 6) BETWEEN 1 AND 5)
            AS high_ltv_mid_tenure,
        count(*) FILTER (round(gift_amount_green_12m, 6) BETWEEN 800 AND 3000) AS bt_800_3000_12m_donors,
        count(*) FILTER (gift_count_12m IS NULL AND lifetime_gift_count IN (1, 2)) AS lapsed_small,
        count(*) FILTER (
            gift_count_12m IS NOT NULL
            AND days_since_last_gift < 90
            AND round(avg_optional_donation_rate_lifetime, 6) IS DISTINCT FROM 0.15
        ) AS recent_own_tip
    FROM ${model_frame}
    GROUP BY split
)
SELECT cohort, split, n_donors, 100 * n_donors / donors AS pct_donors
FROM (UNPIVOT counted ON COLUMNS(* EXCLUDE (split, donors)) INTO NAME cohort VALUE n_donors)
