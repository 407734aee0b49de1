SELECT
    donor_id,
    avg(project_got_fully_funded) AS pct_projects_fully_funded,
    avg(coalesce(match_xyi_multiplier, 1) - 1) FILTER (optional_donation_rate IS NOT NULL) AS mean_match_multiplier,
    count(*) FILTER (match_xyi_multiplier > 1) / count(*) AS pct_gifts_with_match,
    avg(project_total_cost) AS mean_project_total_cost,
    median(project_total_cost) AS median_project_total_cost,
    median(distance_mi) AS median_donor_to_project_distance_mi,
    count(*) FILTER (distance_mi <= 15) / count(*) AS pct_gifts_within_15mi,
    (pct_gifts_within_15mi > 0.75)::INT AS is_local_donor
FROM ${past_gifts}
GROUP BY donor_id
