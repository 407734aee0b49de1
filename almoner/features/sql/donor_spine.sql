SELECT donor_id, (g.donor_id IS NOT NULL)::INT AS by_gift, (m.donor_id IS NOT NULL)::INT AS by_subscription
FROM (SELECT DISTINCT donor_id FROM gifts WHERE payment_date >= DATE '2023-11-26' - INTERVAL 24 MONTHS AND payment_date < DATE '2023-11-26') g
FULL JOIN (
    SELECT DISTINCT donor_id
    FROM ${member_charges}
    WHERE joined < DATE '2023-11-26' AND coalesce(retired >= DATE '2023-11-26' - INTERVAL 24 MONTHS, true)
) m USING (donor_id)
