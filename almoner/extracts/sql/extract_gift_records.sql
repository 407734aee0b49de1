WITH described AS (
    SELECT DISTINCT
        a.*,
        d.* EXCLUDE (donor_id),
        r.* EXCLUDE (payment_id),
        CASE WHEN m.matching_type = 3 THEN m.impact_multiple END AS match_xyi_multiplier,
        coalesce(p.amount, 0) AS amount,
        coalesce(person.available_balance, 0) AS balance
    FROM payments p
    JOIN ${payment_attributes} a ON a.payment_id = p.payment_id
    JOIN ${payment_recipients} r ON r.payment_id = p.payment_id
    JOIN ${donor_attributes} d ON d.donor_id = p.donor_id
    JOIN persons person ON person.person_id = p.donor_id
    LEFT JOIN projects j ON j.project_id = coalesce(p.project_id, p.intended_project_id)
    LEFT JOIN match_events m ON m.donation_id = p.donation_id
    WHERE p.donor_id IN (SELECT donor_id FROM ${extract_eligible_donors})
        AND NOT coalesce(j.government_sponsored, false)
)
SELECT
    donor_id, payment_date, donation_n, payment_on_big_event, subscribed_to_marketing_emails,
    is_teacher_referred, is_teacher, is_monthly_donor, major_gift_donor, daf_payment, teacher_id, school_id,
    school_zip, school_lat_long, donor_zip, donor_lat_long, project_category, gift_is_projects_first,
    gift_is_projects_last, gift_card_purchase, sty_status, optional_donation_rate, match_xyi_multiplier,
    project_grade, referral_source, referral_medium, teacher_lifetime_projects_fully_funded,
    teacher_lifetime_donations, project_got_fully_funded, project_total_cost, is_classroom_essentials_list,
    donation_is_anonymous, payment_type, is_green_payment,
    sum(amount)::DOUBLE AS payment_amount,
    sum(CASE WHEN is_green_payment THEN amount ELSE 0 END)::DOUBLE AS green_payment_amount,
    max(balance)::DOUBLE AS account_credit_balance
FROM described
GROUP BY ALL
