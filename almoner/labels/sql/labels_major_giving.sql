WITH totals AS (
    SELECT
        donor_id,
        round(coalesce(sum(payment_amount) FILTER (in_year), 0), 2) AS dollars,
        coalesce(sum(payment_amount * daf_payment) FILTER (in_year), 0) AS advised,
        bool_or(in_year AND daf_payment = 1) AS any_advised,
        bool_or(in_year AND payment_amount >= 500) AS any_large
    FROM ${dated_gifts}
    GROUP BY donor_id
)
SELECT
    donor_id,
    advised AS label_daf_revenue_next_365d,
    any_advised::DOUBLE AS label_will_make_daf_gift_next_365d,
    (dollars <> 0 AND round(advised, 2) / dollars >= 0.5)::DOUBLE AS label_will_shift_to_daf_heavy_next_12m,
    (dollars >= 1000)::DOUBLE AS label_will_be_midlevel_grand_next_12m,
    any_large::DOUBLE AS label_will_make_large_single_gift_next_365d
FROM totals
