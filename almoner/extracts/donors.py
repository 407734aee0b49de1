"""Donor attributes, eligibility and giving totals.

To keep join fan-out from inflating totals, each fact table is deduplicated and aggregated per
donor before it is joined to another.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from almoner.extracts.payments import PAYMENT_PROJECT_ID
from almoner.extracts.projects import IN_EXCLUDED_STATE
from almoner.extracts.subscriptions import IS_MONETARY_EVENT
from almoner.functions.dates import local_midnight, utc_midnight
from almoner.functions.geo import format_point
from almoner.functions.parsing import full_match
from almoner.functions.sql import flag, alias_expressions
from almoner.operators.frames import summarize
from almoner.operators.salting import Salting

LOOKBACK_YEARS = 3

# (minimum cash gifts, minimum cash dollars): a donor who meets both thresholds of any tier is eligible.
GIVING_TIERS = ((8, 100), (4, 200), (2, 500), (1, 1000))

# Lowercase prospect statuses of people contacted by the major gifts team instead of marketing.
MAJOR_DONOR_STATUS = "converted to major donor"
OUTREACH_STATUS = "outreach initiated"

DONOR_ATTRIBUTES = {
    "subscribed_to_marketing_emails": flag(
        f"""
        subscribed_to_marketing_emails = 1
        AND top_donor_unsubscribe IS NOT TRUE
        AND do_not_contact IS NOT TRUE
        AND (lower(major_gift_prospect_status) IN ('{MAJOR_DONOR_STATUS}', '{OUTREACH_STATUS}')) IS NOT TRUE"""
    ),
    "is_teacher_referred": flag("first_cart_is_teacher_referred"),
    "is_teacher": flag("is_teacher"),
    "is_monthly_donor": flag("has_recurring_donation"),
    "major_gift_donor": flag(
        f"lower(major_gift_prospect_status) = '{MAJOR_DONOR_STATUS}'"
    ),
    "donor_zip": "left(zip, 5)",
}


def build_donor_attributes(
    persons: DataFrame, zip_areas: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Return each person's marketing consent, donor flags, ZIP code and coordinates."""
    # Safe to broadcast: one row per five-digit ZIP code means at most 100,000 narrow rows.
    zip_coordinates = zip_areas.filter(full_match("zip5", "[0-9]{5}")).selectExpr(
        "zip5", f"{format_point('latitude', 'longitude')} AS donor_lat_long"
    )
    donors = persons.selectExpr(
        "person_id AS donor_id", *alias_expressions(DONOR_ATTRIBUTES), *keep
    )
    return donors.join(
        broadcast(zip_coordinates), expr("donor_zip = zip5"), "left"
    ).drop("zip5")


def select_eligible_donors(
    payments: DataFrame,
    persons: DataFrame,
    projects: DataFrame,
    run_date: date,
    tiers: Sequence[tuple[int, int]] = GIVING_TIERS,
) -> DataFrame:
    """Return private donors whose cash giving meets a tier, using a three-year lookback from `run_date`."""
    recent_payments = payments.filter(
        f"received_at >= {utc_midnight(run_date, LOOKBACK_YEARS)}"
    )
    return (
        _aggregate_cash_giving(
            recent_payments,
            projects.filter(f"government_sponsored OR {IN_EXCLUDED_STATE}"),
        )
        .filter(
            " OR ".join(
                f"(gift_count >= {min_gifts} AND amount >= {min_amount})"
                for min_gifts, min_amount in tiers
            )
        )
        .join(filter_private_donors(persons), "donor_id", "left_semi")
        .selectExpr(
            "donor_id",
            "gift_count AS green_count_3y",
            "double(amount) AS green_amount_3y",
        )
    )


def donor_aggregates(
    payments: DataFrame,
    persons: DataFrame,
    projects: DataFrame,
    recurring_payments: DataFrame,
    run_date: date,
) -> DataFrame:
    """Return one summary row per private donor with a cash payment in the last three years (local time)."""
    recent_payments = payments.filter(
        f"received_at >= {local_midnight(run_date, LOOKBACK_YEARS)}"
    )
    recurring_totals = summarize(
        recurring_payments.filter(IS_MONETARY_EVENT),
        ["donor_id"],
        {"monthly_amount": "sum(amount)"},
    )
    return (
        _aggregate_cash_giving(recent_payments, projects.filter("government_sponsored"))
        .join(filter_private_donors(persons), "donor_id")
        .join(recurring_totals, "donor_id", "left")
        .selectExpr(
            "donor_id",
            "IF(first_cart_is_teacher_referred, 'Yes', 'No') AS teacher_referred",
            "IF(is_teacher, 'Yes', 'No') AS is_teacher",
            "double(amount) AS greendollars_total_amount",
            "gift_count AS payment_green_count",
            "double(coalesce(monthly_amount, 0)) AS monthly_total_amount",
        )
    )


def filter_private_donors(persons: DataFrame) -> DataFrame:
    """Exclude grant accounts and rename `person_id` to `donor_id`."""
    return persons.filter("grant_account IS NOT TRUE").withColumnRenamed(
        "person_id", "donor_id"
    )


def _aggregate_cash_giving(
    payments: DataFrame, excluded_projects: DataFrame
) -> DataFrame:
    """Compute the exact cash total and distinct gift count per donor; one gift may span two payments."""
    cash_payments = payments.filter("is_green AND donor_id IS NOT NULL").selectExpr(
        "payment_id",
        "donor_id",
        "amount",
        "coalesce(donation_id, gift_purchase_id) AS gift",
        f"{PAYMENT_PROJECT_ID} AS project_id",
    )
    salting = Salting.of(cash_payments, ["project_id"], "payment_id")
    cash_payments = (
        salting.join(cash_payments, excluded_projects, "project_id", "left_anti")
        .drop("project_id")
        .distinct()
    )
    return summarize(
        cash_payments,
        ["donor_id"],
        {"gift_count": "count(DISTINCT gift)", "amount": "coalesce(sum(amount), 0)"},
    )
