WITH latest AS (
    SELECT donor_id, arg_min(COLUMNS(* EXCLUDE (donor_id)), age_rank) FROM ${past_gifts} GROUP BY donor_id
)
SELECT
    donor_id,
    CASE WHEN is_green_payment THEN payment_amount ELSE 0 END AS latest_gift_amount_green,
    CASE WHEN is_green_payment THEN 0 ELSE payment_amount END AS latest_gift_amount_nongreen,
    match_xyi_multiplier AS latest_match_xyi_multiplier,
    project_total_cost AS latest_project_total_cost,
    project_got_fully_funded AS latest_project_got_fully_funded,
    teacher_lifetime_projects_fully_funded AS latest_teacher_lifetime_projects_fully_funded,
    gift_is_projects_first AS latest_donation_is_projects_first,
    gift_is_projects_last AS latest_donation_is_projects_last,
    coalesce(is_green_payment, false)::INT AS latest_payment_type_is_green,
    optional_donation_rate AS latest_optional_donation_percent,
    gift_card_purchase AS latest_is_giftcard_purchase,
    project_grade AS latest_project_grade,
    project_category AS latest_project_category,
    CASE
        WHEN referral_medium IN (
            'email', 'directlink', 'facebook', 'nextdoor', 'sharetray', 'mobilesharetray', 'page', 'ig', 'sendfriend'
        ) THEN referral_medium
        WHEN referral_source IN ('dc', 'google') THEN referral_source
        ELSE 'Oth'
    END AS latest_referral_channel,
    distance_mi AS latest_distance_mi,
    EXISTS (
        SELECT 1
        FROM ${extract_share_months} s
        WHERE s.donor_id = latest.donor_id AND s.share_sent_month = strftime(latest.payment_date, '%Y-%m')
    )::INT AS latest_shared_any
FROM latest
