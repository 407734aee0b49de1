SELECT
    g.*,
    d.distance_mi,
    payment_date >= DATE '2023-11-26' - INTERVAL 3 MONTHS AS in_3m,
    payment_date >= DATE '2023-11-26' - INTERVAL 12 MONTHS AS in_12m,
    payment_date >= DATE '2023-11-26' - INTERVAL 36 MONTHS AS in_36m,
    row_number() OVER (PARTITION BY g.donor_id ORDER BY payment_date DESC, gift_id DESC) AS age_rank
FROM gifts g
JOIN ${gift_distances} d USING (gift_id)
WHERE payment_date < DATE '2023-11-26'
