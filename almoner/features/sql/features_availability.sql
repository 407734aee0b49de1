WITH totals AS (
    SELECT
        *,
        round(sum(payment_amount) OVER (PARTITION BY donor_id, school_id), 2) AS school_dollars,
        round(sum(payment_amount) OVER (PARTITION BY donor_id, teacher_id), 2) AS teacher_dollars
    FROM ${past_gifts}
),
favourites AS (
    SELECT
        donor_id,
        first(school_id ORDER BY school_id IS NULL, school_dollars DESC, school_id) AS school,
        first(teacher_id ORDER BY teacher_id IS NULL, teacher_dollars DESC, teacher_id) AS teacher
    FROM totals
    GROUP BY donor_id
),
open_projects AS (
    SELECT *
    FROM ${extract_project_dates}
    WHERE project_last_posted_date <= DATE '2023-11-26' + 7
        AND least(project_funded_date, project_expiration_date) >= DATE '2023-11-26'
)
SELECT
    donor_id,
    coalesce(school IN (SELECT school_id FROM open_projects), false)::INT AS school_still_available_during_range,
    coalesce(teacher IN (SELECT teacher_id FROM open_projects), false)::INT AS teacher_still_available_during_range
FROM favourites
