SELECT
    donor_id,
    monthly_subscription_payment_date AS charged,
    monthly_subscription_payment_amount::DECIMAL(18, 3) AS charge,
    monthly_subscription_joined_date AS joined,
    monthly_subscription_retired_date AS retired,
    monthly_subscription_longest_streak AS streak
FROM ${extract_subscription_charges}
