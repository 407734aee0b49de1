SELECT
    j.school_id,
    t.person_id AS teacher_id,
    j.project_id,
    timezone('America/New_York', timezone('UTC', j.approved_at))::DATE AS project_last_posted_date,
    timezone('America/New_York', timezone('UTC', j.funded_at))::DATE AS project_funded_date,
    timezone('America/New_York', timezone('UTC', j.expired_at))::DATE AS project_expiration_date
FROM projects j
LEFT JOIN persons t ON t.person_id = j.teacher_id AND t.is_teacher
WHERE j.project_id > 0
    AND j.approved_at >= TIMESTAMP '2021-07-01'
    AND NOT coalesce(j.is_essentials_list, false)
    AND coalesce(upper(j.school_state), '') <> 'PR'
