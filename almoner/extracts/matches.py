"""Donation multipliers and giving totals for sponsor match offers."""

from dataclasses import replace

from pyspark.sql import DataFrame

from almoner.operators.frames import summarize, union_all
from almoner.operators.salting import Salting

# The `matching_type` code for offers that multiply a gift.
MULTIPLIER_MATCH_TYPE = 3


def get_donation_multipliers(match_events: DataFrame) -> DataFrame:
    """Return the distinct multipliers of each matched donation, with null for other offer types."""
    multiplier = f"IF(matching_type = {MULTIPLIER_MATCH_TYPE}, impact_multiple, NULL)"
    return match_events.selectExpr(
        "donation_id", f"{multiplier} AS match_xyi_multiplier"
    ).distinct()


def compute_offer_totals(
    match_events: DataFrame, payments: DataFrame, persons: DataFrame
) -> DataFrame:
    """Aggregate payments, donors and donor balances per offer without double counting.

    A donation can have many events and a donor many donations. Each side is reduced to its own
    grain before joining to avoid fan-out, so a plain sum is correct at each step.
    """
    offer_donations = match_events.select("matching_id", "donation_id").distinct()
    donation_totals = summarize(
        payments.selectExpr(
            "payment_id", "donation_id", "donor_id", "amount", "is_green"
        ).distinct(),
        ["donation_id", "donor_id"],
        {
            "payments": "count(1)",
            "amount": "sum(amount)",
            "green_amount": "sum(IF(is_green, amount, 0))",
        },
    )
    salting = Salting.of(payments, ["donation_id", "donor_id"], "donor_id")
    donor_totals = summarize(
        salting.join(donation_totals, offer_donations, "donation_id", "inner"),
        ["matching_id", "donor_id"],
        {name: f"sum({name})" for name in ("payments", "amount", "green_amount")},
    )
    balances = persons.selectExpr("person_id AS donor_id", "available_balance")
    donor_totals = replace(salting, row_id="matching_id").join(
        donor_totals, balances, "donor_id", "left"
    )
    return summarize(
        union_all(
            [donor_totals, match_events.selectExpr("matching_id", "1 AS events")]
        ),
        ["matching_id"],
        {
            "match_event_count": "count(events)",
            "payment_count": "coalesce(sum(payments), 0)",
            "donor_count": "count(donor_id)",
            "payment_amount": "double(coalesce(sum(amount), 0))",
            "green_payment_amount": "double(coalesce(sum(green_amount), 0))",
            "account_credit_balance": "double(coalesce(sum(available_balance), 0))",
        },
    )
