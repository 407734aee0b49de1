"""Daily charges for the monthly giving program."""

from pyspark.sql import DataFrame

from almoner.functions.aggregates import flag_any
from almoner.functions.dates import local_date
from almoner.operators.frames import summarize

# Monetary billing events: the initial charge and renewals.
IS_MONETARY_EVENT = "event_type IN (0, 1)"


def subscription_charges(
    recurring_payments: DataFrame, persons: DataFrame
) -> DataFrame:
    """Return one row per member and UTC day where charges exceed refunds, with membership dates."""
    daily_charges = summarize(
        recurring_payments.filter(IS_MONETARY_EVENT).selectExpr(
            "*", "CAST(created_at AS DATE) AS day"
        ),
        ["donor_id", "day"],
        {"active": flag_any("is_active"), "amount": "sum(amount)"},
    )
    members = persons.selectExpr(
        "person_id AS donor_id",
        "longest_month_streak",
        f"{local_date('first_joined_at')} AS joined",
        f"{local_date('last_retired_at')} AS retired",
    )
    return (
        daily_charges.filter("amount > 0")
        .join(members, "donor_id")
        .selectExpr(
            "donor_id",
            "day AS monthly_subscription_payment_date",
            "active AS monthly_subscription_active",
            "longest_month_streak AS monthly_subscription_longest_streak",
            "joined AS monthly_subscription_joined_date",
            "retired AS monthly_subscription_retired_date",
            "double(amount) AS monthly_subscription_payment_amount",
        )
    )
