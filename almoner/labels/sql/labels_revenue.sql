WITH monthly AS (
    SELECT donor_id, sum(charge)::DOUBLE AS charged_dollars
    FROM ${member_charges}
    WHERE charged - DATE '2023-11-26' BETWEEN 0 AND 364
    GROUP BY donor_id
)
SELECT
    donor_id,
    coalesce(sum(green_payment_amount) FILTER (in_year), 0) AS label_green_revenue_next_365d,
    coalesce(sum(payment_amount) FILTER (in_year), 0) AS label_project_revenue_next_365d,
    coalesce(max(charged_dollars), 0) AS label_monthly_revenue_next_365d,
    label_project_revenue_next_365d + label_monthly_revenue_next_365d AS label_grand_revenue_next_365d,
    coalesce(max(payment_amount) FILTER (in_year), 0) AS label_max_single_gift_next_365d,
    coalesce(
        sum(payment_amount) FILTER (in_year)
            / nullif(sum(payment_amount::DECIMAL(30, 12)) FILTER (ahead BETWEEN -365 AND -1), 0),
        1
    ) AS label_revenue_growth_ratio_next_year,
    (round(label_grand_revenue_next_365d, 2) >= 1000)::DOUBLE AS label_will_cross_midlevel_threshold_next_12m,
    (round(label_grand_revenue_next_365d, 2) >= 10000)::DOUBLE AS label_will_cross_tiptop_threshold_next_12m
FROM ${dated_gifts}
LEFT JOIN monthly USING (donor_id)
GROUP BY donor_id
