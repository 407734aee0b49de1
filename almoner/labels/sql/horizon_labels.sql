SELECT
    donor_id,
    1 AS label_gave_any_in_h,
    count(*) AS label_gift_count_in_h,
    sum(payment_amount) AS label_gift_amount_in_h,
    median(payment_amount) AS label_median_gift_amount_in_h
FROM gifts
WHERE payment_date >= DATE '2024-07-01' AND payment_date < DATE '2024-07-01' + 90
GROUP BY donor_id
