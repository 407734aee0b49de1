SELECT
    donor_id,
    nullif(count(*) FILTER (in_3m), 0) AS gift_count_3m,
    sum(payment_amount) FILTER (in_3m) AS gift_amount_3m,
    median(payment_amount) FILTER (in_3m) AS median_gift_amount_3m,
    nullif(count(*) FILTER (in_3m AND is_green_payment), 0) AS gift_count_green_3m,
    sum(payment_amount) FILTER (in_3m AND is_green_payment) AS gift_amount_green_3m,
    nullif(count(*) FILTER (in_3m AND NOT is_green_payment), 0) AS gift_count_nongreen_3m,
    sum(payment_amount) FILTER (in_3m AND NOT is_green_payment) AS gift_amount_nongreen_3m,
    nullif(count(*) FILTER (in_12m), 0) AS gift_count_12m,
    sum(payment_amount) FILTER (in_12m) AS gift_amount_12m,
    median(payment_amount) FILTER (in_12m) AS median_gift_amount_12m,
    nullif(count(*) FILTER (in_12m AND is_green_payment), 0) AS gift_count_green_12m,
    sum(payment_amount) FILTER (in_12m AND is_green_payment) AS gift_amount_green_12m,
    nullif(count(*) FILTER (in_12m AND NOT is_green_payment), 0) AS gift_count_nongreen_12m,
    sum(payment_amount) FILTER (in_12m AND NOT is_green_payment) AS gift_amount_nongreen_12m,
    nullif(count(*) FILTER (in_36m), 0) AS gift_count_36m,
    sum(payment_amount) FILTER (in_36m) AS gift_amount_36m,
    median(payment_amount) FILTER (in_36m) AS median_gift_amount_36m,
    nullif(count(*) FILTER (in_36m AND is_green_payment), 0) AS gift_count_green_36m,
    sum(payment_amount) FILTER (in_36m AND is_green_payment) AS gift_amount_green_36m,
    nullif(count(*) FILTER (in_36m AND NOT is_green_payment), 0) AS gift_count_nongreen_36m,
    sum(payment_amount) FILTER (in_36m AND NOT is_green_payment) AS gift_amount_nongreen_36m,
    (DATE '2023-11-26' - max(payment_date))::INT AS days_since_last_gift,
    (DATE '2023-11-26' - max(payment_date) FILTER (age_rank = 2))::INT AS days_since_second_to_last_gift,
    gift_amount_3m / (sum(payment_amount) FILTER (in_12m AND NOT in_3m) + 1e-6) AS amount_velocity_0to3_vs_3to12,
    gift_amount_12m / (sum(payment_amount) FILTER (in_36m AND NOT in_12m) + 1e-6) AS amount_velocity_0to12_vs_12to36,
    gift_count_12m / (nullif(count(*) FILTER (in_36m AND NOT in_12m), 0) + 1e-6) AS count_velocity_0to12_vs_12to36
FROM ${past_gifts}
GROUP BY donor_id
