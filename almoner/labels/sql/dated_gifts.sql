SELECT
    g.*,
    d.distance_mi,
    payment_date - DATE '2023-11-26' AS ahead,
    ahead BETWEEN 0 AND 364 AS in_year,
    ahead >= 0 AND row_number() OVER (
        PARTITION BY g.donor_id, payment_date >= DATE '2023-11-26' ORDER BY payment_date, gift_id
    ) = 1 AS is_next
FROM gifts g
JOIN ${gift_distances} d USING (gift_id)
