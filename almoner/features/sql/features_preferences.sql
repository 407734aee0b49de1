WITH past AS ${past_gifts},
per_value AS (
    SELECT
        donor_id,
        dimension,
        sum(payment_amount) AS dollars,
        count(*) / sum(count(*)) OVER (PARTITION BY donor_id, dimension) AS p
    FROM (
        SELECT
            donor_id,
            payment_amount,
            unnest(['teacher', 'school', 'category', 'grade', 'zip']) AS dimension,
            unnest([teacher_id::VARCHAR, school_id::VARCHAR, project_category, project_grade, school_zip]) AS value
        FROM past
    )
    WHERE value IS NOT NULL
    GROUP BY donor_id, dimension, value
),
per_donor AS (
    SELECT
        donor_id,
        count(*) AS n,
        sum(payment_amount) AS total,
        avg(teacher_lifetime_projects_fully_funded) AS mean_teacher_lifetime_projects_fully_funded,
        avg(teacher_lifetime_donations) AS mean_teacher_lifetime_donations,
        sum(gift_is_projects_first) / (n + 1e-6) AS pct_gifts_first_project,
        sum(gift_is_projects_first * payment_amount) / (total + 1e-6) AS pct_amount_first_project,
        sum(gift_is_projects_last) / (n + 1e-6) AS pct_gifts_last_project,
        sum(gift_is_projects_last * payment_amount) / (total + 1e-6) AS pct_amount_last_project
    FROM past
    GROUP BY donor_id
)
SELECT
    donor_id,
    count(*) FILTER (dimension = 'teacher') AS num_unique_teachers,
    count(*) FILTER (dimension = 'school') AS num_unique_schools,
    count(*) FILTER (dimension = 'category') AS num_unique_categories,
    count(*) FILTER (dimension = 'grade') AS num_unique_grades,
    count(*) FILTER (dimension = 'zip') AS num_unique_school_zips,
    -sum(p * ln(p + 1e-9)) FILTER (dimension = 'teacher' AND n > 1) AS entropy_teacher,
    -sum(p * ln(p + 1e-9)) FILTER (dimension = 'school' AND n > 1) AS entropy_school,
    -sum(p * ln(p + 1e-9)) FILTER (dimension = 'category' AND n > 1) AS entropy_category,
    -sum(p * ln(p + 1e-9)) FILTER (dimension = 'grade' AND n > 1) AS entropy_grade,
    -sum(p * ln(p + 1e-9)) FILTER (dimension = 'zip' AND n > 1) AS entropy_zip,
    max(dollars) FILTER (dimension = 'teacher') / (max(total) + 1e-9) AS pct_amount_to_top_teacher,
    max(dollars) FILTER (dimension = 'school') / (max(total) + 1e-9) AS pct_amount_to_top_school,
    max(dollars) FILTER (dimension = 'category') / (max(total) + 1e-9) AS pct_amount_to_top_category,
    max(dollars) FILTER (dimension = 'grade') / (max(total) + 1e-9) AS pct_amount_to_top_grade,
    per_donor.* EXCLUDE (donor_id, n, total)
FROM per_donor
LEFT JOIN per_value USING (donor_id)
GROUP BY ALL
