SELECT
    person_id AS donor_id,
    coalesce(
        p.subscribed_to_marketing_emails = 1
        AND NOT coalesce(top_donor_unsubscribe, false)
        AND NOT coalesce(do_not_contact, false)
        AND coalesce(lower(major_gift_prospect_status), '') NOT IN ('converted to major donor', 'outreach initiated'),
        false
    )::INT AS subscribed_to_marketing_emails,
    coalesce(first_cart_is_teacher_referred, false)::INT AS is_teacher_referred,
    coalesce(p.is_teacher, false)::INT AS is_teacher,
    coalesce(has_recurring_donation, false)::INT AS is_monthly_donor,
    coalesce(lower(major_gift_prospect_status) = 'converted to major donor', false)::INT AS major_gift_donor,
    substring(zip, 1, 5) AS donor_zip,
    z.latitude::VARCHAR || ',' || z.longitude::VARCHAR AS donor_lat_long
FROM persons p
LEFT JOIN zip_areas z ON z.zip5 = substring(p.zip, 1, 5) AND regexp_full_match(z.zip5, '[0-9]{5}')
