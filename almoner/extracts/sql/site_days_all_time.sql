WITH from_sessions AS (
    SELECT
        donor_id,
        activity_date,
        count(*) AS sessions_day,
        avg((session_channel = 'unattributed')::INT) AS share_unattributed,
        avg((session_channel = 'sharetools')::INT) AS share_sharetools,
        avg((session_channel = 'email')::INT) AS share_email,
        avg((session_channel = 'ad')::INT) AS share_ad,
        avg((session_channel = 'other')::INT) AS share_other,
        [
            count(*) FILTER (session_device_type = 'Mobile'),
            count(*) FILTER (session_device_type = 'Desktop'),
            count(*) FILTER (session_device_type = 'Tablet')
        ] AS uses
    FROM ${session_channels}
    GROUP BY ALL
),
from_rows AS (
    SELECT
        donor_id,
        activity_date,
        (activity_date - min(first_seen))::INT AS tenure_days,
        first(region ORDER BY coalesce(region, '') = '', started_at DESC, region DESC NULLS LAST) AS region,
        first(city ORDER BY coalesce(city, '') = '', started_at DESC, city DESC NULLS LAST) AS city,
        sum(duration) AS duration_sum_min,
        sum(time_to_checkout) AS time_to_checkout_sum_min,
        count(*) FILTER (landing_page ILIKE '%/project/%') AS project_page_visits_day,
        count(*) FILTER (landing_page ILIKE '%/classroom/%') AS teacher_page_visits_day,
        count(*) FILTER (landing_page ILIKE '%/donors/search.html%') AS search_visits_day,
        count(*) FILTER (landing_page ILIKE '%/donors/givingCart.html%') AS cart_visits_day,
        max((coalesce(utm_campaign, '') <> '')::INT) AS came_from_campaign
    FROM ${session_rows}
    GROUP BY donor_id, activity_date
)
SELECT
    donor_id, activity_date, tenure_days, region, city, sessions_day, duration_sum_min, time_to_checkout_sum_min,
    share_unattributed, share_sharetools, share_email, share_ad, share_other,
    ['Mobile', 'Desktop', 'Tablet'][list_position(uses, list_max(uses))] AS device_type,
    project_page_visits_day, teacher_page_visits_day, search_visits_day, cart_visits_day, came_from_campaign
FROM from_sessions
JOIN from_rows USING (donor_id, activity_date)
