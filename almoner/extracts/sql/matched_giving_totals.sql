WITH paid AS (
    SELECT DISTINCT m.matching_id, p.payment_id, p.donor_id, p.amount, p.is_green
    FROM match_events m
    JOIN payments p USING (donation_id)
),
totals AS (
    SELECT
        matching_id,
        count(*) AS payment_count,
        count(DISTINCT donor_id) AS donor_count,
        sum(amount) AS amount,
        sum(amount) FILTER (is_green) AS green_amount
    FROM paid
    GROUP BY matching_id
),
balances AS (
    SELECT matching_id, sum(available_balance) AS balance
    FROM (SELECT DISTINCT matching_id, donor_id FROM paid)
    JOIN persons ON person_id = donor_id
    GROUP BY matching_id
)
SELECT
    m.matching_id,
    count(*) AS match_event_count,
    coalesce(t.payment_count, 0) AS payment_count,
    coalesce(t.donor_count, 0) AS donor_count,
    coalesce(t.amount, 0)::DOUBLE AS payment_amount,
    coalesce(t.green_amount, 0)::DOUBLE AS green_payment_amount,
    coalesce(b.balance, 0)::DOUBLE AS account_credit_balance
FROM match_events m
LEFT JOIN totals t ON t.matching_id IS NOT DISTINCT FROM m.matching_id
LEFT JOIN balances b ON b.matching_id IS NOT DISTINCT FROM m.matching_id
GROUP BY ALL
