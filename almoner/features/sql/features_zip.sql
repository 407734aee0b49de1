WITH codes AS (
    SELECT donor_id, coalesce(g.code, m.code) AS code
    FROM (SELECT donor_id, arg_max(donor_zip, age_rank) AS code FROM ${past_gifts} GROUP BY donor_id) g
    FULL JOIN (
        SELECT person_id AS donor_id, substring(zip, 1, 5) AS code
        FROM persons
        WHERE timezone('America/New_York', timezone('UTC', first_joined_at))::DATE < DATE '2023-11-26'
    ) m USING (donor_id)
)
SELECT
    donor_id,
    donor_zip5,
    pct_households_with_children AS zip_pct_households_with_children,
    pct_in_labor_force AS zip_pct_in_labor_force,
    unemployment_rate AS zip_unemployment_rate,
    pct_single_parent AS zip_pct_single_parent,
    pct_minority AS zip_pct_minority,
    avg_household_size AS zip_avg_household_size,
    median_age AS zip_median_age,
    median_home_value AS zip_median_home_value,
    ln(1 + total_population) AS zip_log_total_population
FROM (SELECT donor_id, CASE WHEN regexp_full_match(code, '[0-9]{1,5}') THEN code::INT END AS donor_zip5 FROM codes)
LEFT JOIN zip_areas ON zip5::INT = donor_zip5
