WITH compared AS (
    SELECT
        *,
        sum(payment_amount) FILTER (in_year) OVER (PARTITION BY donor_id, project_category) AS category_dollars,
        min(ahead) OVER (PARTITION BY donor_id, teacher_id) < 0 AS known_teacher,
        min(ahead) OVER (PARTITION BY donor_id, school_id) < 0 AS known_school
    FROM ${dated_gifts}
)
SELECT
    donor_id,
    coalesce(max(project_category) FILTER (is_next), 'NONE') AS label_next_gift_category,
    coalesce(max(project_grade) FILTER (is_next), 'NONE') AS label_next_gift_grade_band,
    (count(*) FILTER (in_year AND distance_mi <= 25) > 0)::DOUBLE AS label_will_give_local_next_365d,
    coalesce(
        max(category_dollars) FILTER (project_category IS NOT NULL)
            / nullif(sum(payment_amount::DECIMAL(30, 12)) FILTER (in_year), 0),
        0
    ) AS label_pct_future_dollars_to_top_category_next_365d,
    bool_or(in_year AND teacher_id IS NOT NULL AND known_teacher)::DOUBLE
        AS label_will_give_to_teacher_previously_supported_next_365d,
    bool_or(in_year AND school_id IS NOT NULL AND NOT known_school)::DOUBLE
        AS label_will_give_to_new_schools_next_365d
FROM compared
GROUP BY donor_id
