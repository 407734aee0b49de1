"""Schemas for the warehouse tables and the extracts used in feature building."""

from collections.abc import Mapping

from almoner.functions.sql import quoted

Columns = Mapping[str, str]


def _parse_columns(ddl: str) -> dict[str, str]:
    tokens = [token.rstrip(",") for token in ddl.split()]
    return dict(zip(tokens[::2], tokens[1::2], strict=True))


def to_ddl(columns: Columns) -> str:
    return ", ".join(f"{quoted(name)} {dtype}" for name, dtype in columns.items())


EXTRACT_SCHEMAS = {
    "donor_aggregates": _parse_columns("""
        donor_id bigint, teacher_referred string, is_teacher string, greendollars_total_amount double,
        payment_green_count bigint, monthly_total_amount double"""),
    "gift_records": _parse_columns("""
        donor_id bigint, payment_date date, donation_n int, payment_on_big_event int,
        subscribed_to_marketing_emails int, is_teacher_referred int, is_teacher int, is_monthly_donor int,
        major_gift_donor int, daf_payment int, teacher_id bigint, school_id bigint, school_zip string,
        school_lat_long string, donor_zip string, donor_lat_long string, project_category string,
        gift_is_projects_first int, gift_is_projects_last int, gift_card_purchase int, sty_status string,
        optional_donation_rate double, match_xyi_multiplier double, project_grade string,
        referral_source string, referral_medium string, teacher_lifetime_projects_fully_funded bigint,
        teacher_lifetime_donations bigint, project_got_fully_funded int, project_total_cost double,
        is_classroom_essentials_list int, donation_is_anonymous int, payment_type string,
        is_green_payment boolean, payment_amount double, green_payment_amount double,
        account_credit_balance double"""),
    "email_months": _parse_columns("""
        donor_id bigint, email_type string, email_sent_month string, email_sent_count bigint,
        email_open_count bigint, email_click_count bigint"""),
    "subscription_charges": _parse_columns(
        """
        donor_id bigint, monthly_subscription_payment_date date, monthly_subscription_active int,
        monthly_subscription_longest_streak int, monthly_subscription_joined_date date,
        monthly_subscription_retired_date date, monthly_subscription_payment_amount double"""
    ),
    "project_dates": _parse_columns("""
        school_id bigint, teacher_id bigint, project_id bigint, project_last_posted_date date,
        project_funded_date date, project_expiration_date date"""),
    "share_months": _parse_columns(
        "donor_id bigint, share_sent_month string, share_event_count bigint"
    ),
    "site_days": _parse_columns("""
        donor_id bigint, activity_date date, tenure_days int, region string, city string,
        sessions_day bigint, duration_sum_min double, time_to_checkout_sum_min double,
        share_unattributed double, share_sharetools double, share_email double, share_ad double,
        share_other double, device_type string, project_page_visits_day bigint,
        teacher_page_visits_day bigint, search_visits_day bigint, cart_visits_day bigint,
        came_from_campaign int"""),
}

# Columns that are absent from our own extracts but may appear in externally supplied ones.
OPTIONAL_COLUMNS = {
    "email_months": _parse_columns("""
        send_datetime timestamp_ntz, is_campaign_email int, opened_flag int, clicked_flag int,
        event_type string, unsubscribe_datetime timestamp_ntz"""),
    "site_days": _parse_columns("session_id string, is_login_event int"),
    "subscription_charges": _parse_columns("donor_zip string"),
}

WAREHOUSE_SCHEMAS = {
    "gifts": {
        "gift_id": "bigint",
        **EXTRACT_SCHEMAS["gift_records"],
        "account_credit_amount": "double",
    },
    "payments": _parse_columns("""
        payment_id bigint, donor_id bigint, received_at timestamp_ntz, amount decimal(12,2),
        is_green boolean, payment_type_detailed string, donation_type string, donation_id bigint,
        gift_purchase_id bigint, project_id bigint, intended_project_id bigint, list_teacher_id bigint,
        batch_name string, cart_sequence_number int, check_type string, is_big_event boolean,
        donation_sequence int, donation_reverse_sequence int, feedback_required string,
        is_sty_offered boolean, is_sty_eligible boolean, optional_donation_rate double,
        anonymous boolean, referral_source string, referral_medium string"""),
    "match_events": _parse_columns("""
        match_event_id bigint, donation_id bigint, matching_id bigint, matching_type int,
        impact_multiple double"""),
    "persons": _parse_columns("""
        person_id bigint, zip string, is_teacher boolean, subscribed_to_marketing_emails int,
        top_donor_unsubscribe boolean, do_not_contact boolean, major_gift_prospect_status string,
        grant_account boolean, first_cart_is_teacher_referred boolean, has_recurring_donation boolean,
        available_balance decimal(12,2), first_joined_at timestamp_ntz, last_retired_at timestamp_ntz,
        longest_month_streak int, teacher_lifetime_projects_fully_funded bigint,
        teacher_lifetime_donations bigint"""),
    "projects": _parse_columns("""
        project_id bigint, teacher_id bigint, school_id bigint, school_state string, school_zip string,
        school_latitude decimal(9,6), school_longitude decimal(9,6), project_category string,
        grade string, total_cost decimal(12,2), is_essentials_list boolean, essentials_list_id bigint,
        government_sponsored boolean, approved_at timestamp_ntz, funded_at timestamp_ntz,
        expired_at timestamp_ntz"""),
    "recurring_payments": _parse_columns("""
        recurring_payment_id bigint, subscription_id bigint, donor_id bigint, is_active boolean,
        event_type int, created_at timestamp_ntz, amount decimal(12,2)"""),
    "emails": _parse_columns("""
        email_id bigint, user_id bigint, email_type string, is_campaign_email boolean,
        sent_at timestamp_ntz, last_opened_at timestamp_ntz, last_clicked_at timestamp_ntz,
        unsubscribed_at timestamp_ntz, loaded_at timestamp_ntz"""),
    "share_events": _parse_columns(
        "event_id bigint, user_id bigint, project_id bigint, event_at timestamp_ntz"
    ),
    "web_sessions": _parse_columns("""
        session_id bigint, web_user_id bigint, start_time string, duration_in_minutes string,
        time_to_checkout_in_minutes string, utm_medium string, utm_source string, utm_campaign string,
        referrer string, landing_page string, device_type string, region string, city string,
        is_login_event int"""),
    "web_users": _parse_columns(
        "web_user_id bigint, person_id bigint, joined_at string"
    ),
    "model_scores": _parse_columns("""
        donor_id bigint, task string, cohort string, model string, split string, actual double,
        predicted double"""),
    "zip_areas": _parse_columns("""
        zip5 string, latitude decimal(9,6), longitude decimal(9,6), pct_households_with_children double,
        pct_in_labor_force double, unemployment_rate double, pct_single_parent double,
        pct_minority double, avg_household_size double, median_age double, median_home_value double,
        total_population bigint"""),
}
