WITH days AS (SELECT * FROM ${site_days_all_time} WHERE activity_date < DATE '2023-11-26'),
recent AS (
    SELECT
        donor_id,
        count(*) AS days_with_any_site_activity_3m,
        sum(sessions_day) / (count(*) + 1e-6) AS avg_sessions_per_active_day_3m,
        sum(duration_sum_min) / sum(sessions_day) AS avg_session_duration_min_3m,
        sum(cart_visits_day) / (sum(sessions_day) + 1e-6) AS checkout_intent_min_per_session_3m,
        avg(came_from_campaign) AS campaign_session_share_3m,
        sum(project_page_visits_day + teacher_page_visits_day + search_visits_day) + 1e-6 AS visits,
        sum(project_page_visits_day) / visits AS share_project_page_session_pct_3m,
        sum(teacher_page_visits_day) / visits AS share_teacher_page_session_pct_3m,
        sum(search_visits_day) / visits AS share_search_page_session_pct_3m,
        count(*) FILTER (device_type = 'Mobile') / (count(*) + 1e-6) AS device_share_mobile_3m,
        count(*) FILTER (device_type = 'Desktop') / (count(*) + 1e-6) AS device_share_desktop_3m,
        count(*) FILTER (device_type = 'Tablet') / (count(*) + 1e-6) AS device_share_tablet_3m
    FROM days
    WHERE activity_date >= DATE '2023-11-26' - INTERVAL 3 MONTHS
    GROUP BY donor_id
)
SELECT donor_id, recent.* EXCLUDE (donor_id, visits), (DATE '2023-11-26' - last_cart)::INT AS days_since_last_cart_visit
FROM (SELECT donor_id, max(activity_date) FILTER (cart_visits_day > 0) AS last_cart FROM days GROUP BY donor_id)
LEFT JOIN recent USING (donor_id)
