WITH seasons AS (
    SELECT
        donor_id,
        bool_or(in_year AND month(payment_date) IN (8, 9))::DOUBLE AS label_will_give_in_back_to_school_season,
        bool_or(in_year AND strftime(payment_date, '%m%d') >= '1224')::DOUBLE AS label_will_give_during_eoy,
        bool_or(in_year AND payment_date IN ${giving_tuesday_days})::DOUBLE AS label_will_give_during_giving_tuesday,
        (count(*) FILTER (in_year AND payment_on_big_event = 1) > 1)::DOUBLE AS label_will_be_event_responsive_next_12m,
        CASE WHEN bool_or(in_year) THEN [
            round(coalesce(sum(payment_amount) FILTER (ahead BETWEEN 0 AND 89), 0), 2),
            round(coalesce(sum(payment_amount) FILTER (ahead BETWEEN 90 AND 179), 0), 2),
            round(coalesce(sum(payment_amount) FILTER (ahead BETWEEN 180 AND 269), 0), 2),
            round(coalesce(sum(payment_amount) FILTER (ahead BETWEEN 270 AND 364), 0), 2)
        ] END AS quarters
    FROM ${dated_gifts}
    GROUP BY donor_id
)
SELECT
    * EXCLUDE (quarters),
    coalesce('Q' || list_position(quarters, list_max(quarters)), 'NONE') AS label_quarter_of_max_future_giving_next_12m
FROM seasons
