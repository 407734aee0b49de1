SELECT
    p.donor_id,
    CASE WHEN d.first_cart_is_teacher_referred THEN 'Yes' ELSE 'No' END AS teacher_referred,
    CASE WHEN d.is_teacher THEN 'Yes' ELSE 'No' END AS is_teacher,
    coalesce(sum(p.amount), 0)::DOUBLE AS greendollars_total_amount,
    count(DISTINCT coalesce(p.donation_id, p.gift_purchase_id)) AS payment_green_count,
    (
        SELECT coalesce(sum(r.amount), 0)::DOUBLE
        FROM recurring_payments r
        WHERE r.donor_id = p.donor_id AND r.event_type IN (0, 1)
    ) AS monthly_total_amount
FROM (SELECT DISTINCT * FROM payments) p
JOIN persons d ON d.person_id = p.donor_id
LEFT JOIN projects j ON j.project_id = coalesce(p.project_id, p.intended_project_id)
WHERE p.is_green
    AND timezone('America/New_York', timezone('UTC', p.received_at))::DATE >= DATE '2023-01-01'
    AND NOT coalesce(d.grant_account, false)
    AND NOT coalesce(j.government_sponsored, false)
GROUP BY p.donor_id, d.first_cart_is_teacher_referred, d.is_teacher
