SELECT
    donor_id,
    bool_or(ahead >= 0 AND ahead < 30)::DOUBLE AS label_will_give_next_30d,
    bool_or(ahead >= 0 AND ahead < 90)::DOUBLE AS label_will_give_next_90d,
    bool_or(ahead >= 0 AND ahead < 365)::DOUBLE AS label_will_give_next_365d,
    1 - label_will_give_next_30d AS label_will_not_give_next_30d,
    1 - label_will_give_next_90d AS label_will_not_give_next_90d,
    1 - label_will_give_next_365d AS label_will_not_give_next_365d,
    (count(*) FILTER (in_year))::DOUBLE AS label_num_gifts_next_365d,
    (count(*) FILTER (in_year AND is_green_payment))::DOUBLE AS label_num_green_gifts_next_365d,
    (label_num_gifts_next_365d >= 2)::DOUBLE AS label_will_give_2plus_times_next_365d,
    coalesce(max(ahead) FILTER (is_next), 366)::DOUBLE AS label_time_to_next_gift_days,
    bool_or(in_year AND payment_on_big_event = 1)::DOUBLE AS label_will_make_big_event_gift_next_365d
FROM ${dated_gifts}
GROUP BY donor_id
