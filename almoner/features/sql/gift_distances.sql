WITH points AS (
    SELECT
        gift_id,
        donor_id,
        regexp_full_match(donor_lat_long, '-?[0-9]+(\.[0-9]+)?,-?[0-9]+(\.[0-9]+)?')
            AND regexp_full_match(school_lat_long, '-?[0-9]+(\.[0-9]+)?,-?[0-9]+(\.[0-9]+)?') AS readable,
        radians(TRY_CAST(split_part(donor_lat_long, ',', 1) AS DOUBLE)) AS home_lat,
        radians(TRY_CAST(split_part(donor_lat_long, ',', 2) AS DOUBLE)) AS home_lon,
        radians(TRY_CAST(split_part(school_lat_long, ',', 1) AS DOUBLE)) AS school_lat,
        radians(TRY_CAST(split_part(school_lat_long, ',', 2) AS DOUBLE)) AS school_lon
    FROM gifts
)
SELECT
    gift_id,
    donor_id,
    CASE WHEN readable THEN 2 * 3958.8 * asin(sqrt(least(
        1,
        sin((school_lat - home_lat) / 2) ** 2 + cos(home_lat) * cos(school_lat) * sin((school_lon - home_lon) / 2) ** 2
    ))) END AS distance_mi
FROM points
