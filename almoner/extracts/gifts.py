"""Denormalized gift fact table with the full payment history of eligible donors."""

from datetime import date

from pyspark.sql import DataFrame

from almoner.extracts.donors import (
    build_donor_attributes,
    select_eligible_donors,
    filter_private_donors,
)
from almoner.extracts.matches import get_donation_multipliers
from almoner.extracts.payments import (
    PAYMENT_ATTRIBUTES,
    RECIPIENT_KEYS,
    with_recipients,
)
from almoner.functions.sql import alias_expressions
from almoner.operators.frames import with_expressions, summarize
from almoner.operators.salting import Salting
from almoner.sources.schemas import EXTRACT_SCHEMAS

_AMOUNT_SUM = "double(coalesce(sum(amount), 0))"
_AMOUNT_AGGREGATES = {
    "payment_amount": _AMOUNT_SUM,
    "green_payment_amount": f"IF(is_green_payment, {_AMOUNT_SUM}, 0D)",
}


def gift_records(
    payments: DataFrame,
    persons: DataFrame,
    projects: DataFrame,
    match_events: DataFrame,
    zip_areas: DataFrame,
    run_date: date | None,
) -> DataFrame:
    """Return one row per donor, day and gift type, with donor, project, school, teacher and match details.

    A payment with two distinct match multipliers counts in full in both rows, but only once per row.
    Includes the donors eligible on `run_date`, or all private donors if `run_date` is None.
    """
    eligible_donors = (
        select_eligible_donors(payments, persons, projects, run_date)
        if run_date
        else filter_private_donors(persons)
    )
    donors = with_expressions(
        build_donor_attributes(persons, zip_areas, keep=["available_balance"]).join(
            eligible_donors, "donor_id", "left_semi"
        ),
        {"account_credit_balance": "double(coalesce(available_balance, 0))"},
    )
    gift_payments = payments.selectExpr(
        "payment_id",
        "donor_id",
        "donation_id",
        "amount",
        *alias_expressions(PAYMENT_ATTRIBUTES | RECIPIENT_KEYS),
    )
    salting = Salting.of(
        gift_payments, ["donor_id", "donation_id", *RECIPIENT_KEYS], "payment_id"
    )
    gift_payments = salting.join(gift_payments.distinct(), donors, "donor_id", "inner")
    gift_payments = salting.join(
        gift_payments, get_donation_multipliers(match_events), "donation_id", "left"
    )
    gift_payments = with_recipients(gift_payments, projects, persons, salting).filter(
        "government_sponsored IS NOT TRUE"
    )
    columns = EXTRACT_SCHEMAS["gift_records"]
    return summarize(
        gift_payments,
        [name for name in columns if name not in _AMOUNT_AGGREGATES],
        _AMOUNT_AGGREGATES,
    ).selectExpr(*columns)
