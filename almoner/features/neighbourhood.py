"""Demographic features for each donor's earliest known postal code."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from almoner.features.timeline import GIFT_ORDER, SPINE_KEY, Dates, expand_as_of_dates
from almoner.functions.aggregates import first_non_null
from almoner.functions.dates import local_date
from almoner.functions.parsing import postal_number
from almoner.functions.sql import alias_expressions
from almoner.operators.frames import summarize

FIRST_POSTAL_CODE = {"gift_zip": first_non_null("donor_zip", GIFT_ORDER)}

AREA_FEATURES = {
    "zip_pct_households_with_children": "pct_households_with_children",
    "zip_pct_in_labor_force": "pct_in_labor_force",
    "zip_unemployment_rate": "unemployment_rate",
    "zip_pct_single_parent": "pct_single_parent",
    "zip_pct_minority": "pct_minority",
    "zip_avg_household_size": "avg_household_size",
    "zip_median_age": "median_age",
    "zip_median_home_value": "median_home_value",
    "zip_log_total_population": "log1p(total_population)",
}


def get_member_postal_codes(persons: DataFrame, dates: Dates) -> DataFrame:
    """Return `member_zip` for everyone who joined the monthly program before each as-of date."""
    members = persons.filter("first_joined_at IS NOT NULL").selectExpr(
        "person_id AS donor_id",
        f"{local_date('first_joined_at')} AS joined",
        "left(zip, 5) AS member_zip",
    )
    return (
        expand_as_of_dates(members, dates)
        .filter("joined < as_of")
        .selectExpr(*SPINE_KEY, "member_zip")
    )


def get_postal_codes_from_charges(charges: DataFrame, dates: Dates) -> DataFrame:
    """Return `member_zip` per as-of date and member, using the earliest non-null `donor_zip` in the charge extract."""
    member_charges = expand_as_of_dates(
        charges.filter("donor_zip IS NOT NULL"), dates
    ).filter("monthly_subscription_joined_date < as_of")
    return summarize(
        member_charges,
        SPINE_KEY,
        {
            "member_zip": first_non_null(
                "donor_zip", "monthly_subscription_payment_date"
            )
        },
    )


def with_area_features(donors: DataFrame, zip_areas: DataFrame) -> DataFrame:
    """Replace `gift_zip` and `member_zip` with `donor_zip5` and add the `AREA_FEATURES` columns."""
    # Safe to broadcast: one row per code of up to five digits caps the lookup at about 100,000 rows.
    area_lookup = zip_areas.selectExpr(
        f"{postal_number('zip5')} AS area", *alias_expressions(AREA_FEATURES)
    ).filter("area IS NOT NULL")
    donors_with_zip = donors.selectExpr(
        "*", f"{postal_number('coalesce(gift_zip, member_zip)')} AS donor_zip5"
    )
    return donors_with_zip.join(
        broadcast(area_lookup), expr("donor_zip5 = area"), "left"
    ).drop("area", "gift_zip", "member_zip")
