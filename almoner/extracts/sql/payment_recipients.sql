SELECT
    p.payment_id,
    t.person_id AS teacher_id,
    j.school_id,
    substring(j.school_zip, 1, 5) AS school_zip,
    j.school_latitude::VARCHAR || ',' || j.school_longitude::VARCHAR AS school_lat_long,
    j.project_category,
    CASE
        WHEN j.grade IN ('Grades PreK-2', 'Grades 3-5', 'Grades 6-8', 'Grades 9-12') THEN j.grade
        WHEN j.grade IS NULL THEN ''
        ELSE 'unknown'
    END AS project_grade,
    t.teacher_lifetime_projects_fully_funded,
    t.teacher_lifetime_donations,
    coalesce(j.funded_at IS NOT NULL OR j.is_essentials_list, false)::INT AS project_got_fully_funded,
    j.total_cost::DOUBLE AS project_total_cost,
    (j.essentials_list_id IS NOT NULL)::INT AS is_classroom_essentials_list
FROM (SELECT DISTINCT * FROM payments) p
LEFT JOIN projects j ON j.project_id = coalesce(p.project_id, p.intended_project_id)
LEFT JOIN persons t ON t.person_id = coalesce(
    j.teacher_id,
    p.list_teacher_id,
    TRY_CAST(regexp_extract(p.batch_name, '^DCGIFTCERTIFICATE_TEACH_([0-9]+)$', 1) AS BIGINT)
)
