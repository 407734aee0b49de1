SELECT
    payment_id,
    donor_id,
    timezone('America/New_York', timezone('UTC', received_at))::DATE AS payment_date,
    cart_sequence_number AS donation_n,
    coalesce(is_big_event, false)::INT AS payment_on_big_event,
    coalesce(check_type IN ('DONOR_ADVISED_FUND', 'IRA', 'CHARIOT_DAF'), false)::INT AS daf_payment,
    coalesce(donation_sequence = 1, false)::INT AS gift_is_projects_first,
    coalesce(donation_reverse_sequence = 1, false)::INT AS gift_is_projects_last,
    coalesce(donation_type <> 'donation', false)::INT AS gift_card_purchase,
    coalesce(anonymous, false)::INT AS donation_is_anonymous,
    CASE
        WHEN feedback_required = 'Y' THEN 'Opted in'
        WHEN feedback_required IS NOT NULL AND is_sty_offered THEN 'Opted out'
        WHEN is_sty_eligible = false THEN 'Not eligible'
    END AS sty_status,
    optional_donation_rate,
    CASE
        WHEN p.referral_source IS NULL THEN 'unattributed'
        WHEN p.referral_source ILIKE 'dc' THEN 'sharetools'
        WHEN referral_medium ILIKE 'email' THEN 'email'
        WHEN referral_medium ILIKE 'ad' THEN 'ad'
        ELSE 'other'
    END AS referral_source,
    referral_medium,
    CASE
        WHEN regexp_full_match(
            payment_type_detailed, 'cc-(amex|visa|mastercard|discover|google|diners|jcb|unionpay|legacy)'
        ) THEN 'credit'
        WHEN payment_type_detailed = 'debit' THEN 'giftcard'
        WHEN payment_type_detailed IN ('amazon', 'paypal', 'check') THEN payment_type_detailed
        ELSE 'OTHER'
    END AS payment_type,
    is_green AS is_green_payment
FROM (SELECT DISTINCT * FROM payments) p
