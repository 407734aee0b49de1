WITH members AS (
    SELECT
        donor_id,
        joined - DATE '2023-11-26' AS joins_in,
        retired - DATE '2023-11-26' AS retires_in,
        joins_in <= 0 AND coalesce(retires_in > 0, true) AS active,
        sum(charge) FILTER (charged - DATE '2023-11-26' BETWEEN 0 AND 179) AS dollars,
        median(charge) FILTER (charged - DATE '2023-11-26' BETWEEN 0 AND 179) AS later,
        median(charge) FILTER (charged - DATE '2023-11-26' BETWEEN -180 AND -1) AS earlier
    FROM ${member_charges}
    GROUP BY donor_id, joined, retired
)
SELECT
    donor_id,
    coalesce(NOT active AND joins_in BETWEEN 0 AND 89, false)::DOUBLE AS label_will_start_monthly_next_90d,
    coalesce(NOT active AND joins_in BETWEEN 0 AND 364, false)::DOUBLE AS label_will_start_monthly_next_365d,
    coalesce(active AND retires_in BETWEEN 0 AND 179, false)::DOUBLE AS label_will_churn_monthly_next_6m,
    coalesce(dollars, 0)::DOUBLE AS label_monthly_amt_next_6m,
    coalesce(later > earlier, false)::DOUBLE AS label_will_upgrade_monthly_next_6m,
    coalesce(later < earlier, false)::DOUBLE AS label_will_downgrade_monthly_next_6m
FROM members
