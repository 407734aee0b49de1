SELECT
    donor_id,
    bool_or(ahead BETWEEN 0 AND 29)::DOUBLE AS label_will_visit_site_next_30d,
    (count(DISTINCT session_id) FILTER (ahead BETWEEN 0 AND 89))::DOUBLE AS label_num_sessions_next_90d,
    (count(*) FILTER (ahead BETWEEN 0 AND 89 AND landing_page ILIKE '%/project/%'))::DOUBLE
        AS label_project_page_views_next_90d,
    (count(*) FILTER (ahead BETWEEN 0 AND 29 AND is_login_event = 1) > 0)::DOUBLE AS label_will_login_next_30d
FROM (SELECT *, activity_date - DATE '2023-11-26' AS ahead FROM ${session_rows})
GROUP BY donor_id
