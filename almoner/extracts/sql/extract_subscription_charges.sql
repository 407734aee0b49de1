SELECT
    r.donor_id,
    r.created_at::DATE AS monthly_subscription_payment_date,
    max(coalesce(r.is_active, false)::INT) AS monthly_subscription_active,
    p.longest_month_streak AS monthly_subscription_longest_streak,
    timezone('America/New_York', timezone('UTC', p.first_joined_at))::DATE AS monthly_subscription_joined_date,
    timezone('America/New_York', timezone('UTC', p.last_retired_at))::DATE AS monthly_subscription_retired_date,
    sum(r.amount)::DOUBLE AS monthly_subscription_payment_amount
FROM recurring_payments r
JOIN persons p ON p.person_id = r.donor_id
WHERE r.event_type IN (0, 1)
GROUP BY ALL
HAVING sum(r.amount) > 0
