SELECT
    donor_id,
    coalesce(label_will_give_next_30d, 0) AS label_will_give_next_30d,
    coalesce(label_will_give_next_90d, 0) AS label_will_give_next_90d,
    coalesce(label_will_give_next_365d, 0) AS label_will_give_next_365d,
    coalesce(label_will_not_give_next_30d, 1) AS label_will_not_give_next_30d,
    coalesce(label_will_not_give_next_90d, 1) AS label_will_not_give_next_90d,
    coalesce(label_will_not_give_next_365d, 1) AS label_will_not_give_next_365d,
    coalesce(label_num_gifts_next_365d, 0) AS label_num_gifts_next_365d,
    coalesce(label_num_green_gifts_next_365d, 0) AS label_num_green_gifts_next_365d,
    coalesce(label_will_give_2plus_times_next_365d, 0) AS label_will_give_2plus_times_next_365d,
    coalesce(label_time_to_next_gift_days, 366) AS label_time_to_next_gift_days,
    coalesce(label_will_make_big_event_gift_next_365d, 0) AS label_will_make_big_event_gift_next_365d,
    coalesce(label_green_revenue_next_365d, 0) AS label_green_revenue_next_365d,
    coalesce(label_project_revenue_next_365d, 0) AS label_project_revenue_next_365d,
    coalesce(charged_dollars, 0) AS label_monthly_revenue_next_365d,
    grand_dollars AS label_grand_revenue_next_365d,
    coalesce(label_max_single_gift_next_365d, 0) AS label_max_single_gift_next_365d,
    coalesce(label_revenue_growth_ratio_next_year, 1) AS label_revenue_growth_ratio_next_year,
    (round(grand_dollars, 2) >= 1000)::DOUBLE AS label_will_cross_midlevel_threshold_next_12m,
    (round(grand_dollars, 2) >= 10000)::DOUBLE AS label_will_cross_tiptop_threshold_next_12m,
    coalesce(label_will_start_monthly_next_90d, 0) AS label_will_start_monthly_next_90d,
    coalesce(label_will_start_monthly_next_365d, 0) AS label_will_start_monthly_next_365d,
    coalesce(label_will_churn_monthly_next_6m, 0) AS label_will_churn_monthly_next_6m,
    coalesce(label_monthly_amt_next_6m, 0) AS label_monthly_amt_next_6m,
    coalesce(label_will_upgrade_monthly_next_6m, 0) AS label_will_upgrade_monthly_next_6m,
    coalesce(label_will_downgrade_monthly_next_6m, 0) AS label_will_downgrade_monthly_next_6m,
    coalesce(label_daf_revenue_next_365d, 0) AS label_daf_revenue_next_365d,
    coalesce(label_will_make_daf_gift_next_365d, 0) AS label_will_make_daf_gift_next_365d,
    coalesce(label_will_shift_to_daf_heavy_next_12m, 0) AS label_will_shift_to_daf_heavy_next_12m,
    coalesce(label_will_be_midlevel_grand_next_12m, 0) AS label_will_be_midlevel_grand_next_12m,
    coalesce(label_will_make_large_single_gift_next_365d, 0) AS label_will_make_large_single_gift_next_365d,
    coalesce(label_email_open_rate_next_90d, 0) AS label_email_open_rate_next_90d,
    coalesce(label_email_click_rate_next_90d, 0) AS label_email_click_rate_next_90d,
    coalesce(label_will_open_next_campaign_email, 0) AS label_will_open_next_campaign_email,
    coalesce(label_will_click_next_campaign_email, 0) AS label_will_click_next_campaign_email,
    coalesce(label_will_unsubscribe_next_90d, 0) AS label_will_unsubscribe_next_90d,
    coalesce(label_will_visit_site_next_30d, 0) AS label_will_visit_site_next_30d,
    coalesce(label_num_sessions_next_90d, 0) AS label_num_sessions_next_90d,
    coalesce(label_project_page_views_next_90d, 0) AS label_project_page_views_next_90d,
    coalesce(label_will_login_next_30d, 0) AS label_will_login_next_30d,
    coalesce(label_next_gift_category, 'NONE') AS label_next_gift_category,
    coalesce(label_next_gift_grade_band, 'NONE') AS label_next_gift_grade_band,
    coalesce(label_will_give_local_next_365d, 0) AS label_will_give_local_next_365d,
    coalesce(label_pct_future_dollars_to_top_category_next_365d, 0)
        AS label_pct_future_dollars_to_top_category_next_365d,
    coalesce(label_will_give_to_teacher_previously_supported_next_365d, 0)
        AS label_will_give_to_teacher_previously_supported_next_365d,
    coalesce(label_will_give_to_new_schools_next_365d, 0) AS label_will_give_to_new_schools_next_365d,
    coalesce(label_will_give_in_back_to_school_season, 0) AS label_will_give_in_back_to_school_season,
    coalesce(label_will_give_during_eoy, 0) AS label_will_give_during_eoy,
    coalesce(label_will_give_during_giving_tuesday, 0) AS label_will_give_during_giving_tuesday,
    coalesce(label_will_be_event_responsive_next_12m, 0) AS label_will_be_event_responsive_next_12m,
    coalesce(label_quarter_of_max_future_giving_next_12m, 'NONE') AS label_quarter_of_max_future_giving_next_12m,
    coalesce(label_will_use_account_credit_next_90d, 0) AS label_will_use_account_credit_next_90d,
    coalesce(label_optional_donation_rate_on_next_gift, 0) AS label_optional_donation_rate_on_next_gift,
    coalesce(label_will_make_gift_card_purchase_next_12m, 0) AS label_will_make_gift_card_purchase_next_12m
FROM ${donor_spine}
LEFT JOIN ${labels_propensity} USING (donor_id)
LEFT JOIN ${labels_revenue} USING (donor_id)
LEFT JOIN ${labels_monthly} USING (donor_id)
LEFT JOIN ${labels_major_giving} USING (donor_id)
LEFT JOIN ${labels_email} USING (donor_id)
LEFT JOIN ${labels_site} USING (donor_id)
LEFT JOIN ${labels_preference} USING (donor_id)
LEFT JOIN ${labels_seasonality} USING (donor_id)
LEFT JOIN ${labels_mechanism} USING (donor_id)
LEFT JOIN (
    SELECT donor_id, sum(charge)::DOUBLE AS charged_dollars
    FROM ${member_charges}
    WHERE charged - DATE '2023-11-26' BETWEEN 0 AND 364
    GROUP BY donor_id
) USING (donor_id),
LATERAL (SELECT coalesce(label_project_revenue_next_365d, 0) + coalesce(charged_dollars, 0) AS grand_dollars)
