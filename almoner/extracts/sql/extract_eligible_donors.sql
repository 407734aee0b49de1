SELECT
    p.donor_id,
    count(DISTINCT coalesce(p.donation_id, p.gift_purchase_id)) AS green_count_3y,
    coalesce(sum(p.amount), 0)::DOUBLE AS green_amount_3y
FROM (SELECT DISTINCT * FROM payments) p
JOIN persons d ON d.person_id = p.donor_id
LEFT JOIN projects j ON j.project_id = coalesce(p.project_id, p.intended_project_id)
WHERE p.received_at >= TIMESTAMP '2023-01-01'
    AND p.is_green
    AND NOT coalesce(d.grant_account, false)
    AND NOT coalesce(j.government_sponsored, false)
    AND coalesce(upper(j.school_state), '') <> 'PR'
GROUP BY p.donor_id
HAVING (green_count_3y >= 8 AND green_amount_3y >= 100)
    OR (green_count_3y >= 4 AND green_amount_3y >= 200)
    OR (green_count_3y >= 2 AND green_amount_3y >= 500)
    OR (green_count_3y >= 1 AND green_amount_3y >= 1000)
