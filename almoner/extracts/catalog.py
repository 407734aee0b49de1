"""Catalog of the seven extracts used to build features, and their source tables."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame

from almoner.extracts import (
    donors,
    emails,
    gifts,
    projects,
    shares,
    site,
    subscriptions,
)
from almoner.sources.warehouse import Warehouse

SOURCE_TABLES = (
    "payments",
    "persons",
    "projects",
    "match_events",
    "zip_areas",
    "recurring_payments",
    "emails",
    "share_events",
    "web_sessions",
    "web_users",
)


def get_extract_builders(
    warehouse: Warehouse, run_date: date, full_history: bool = False
) -> dict[str, Callable[[], DataFrame]]:
    """Map each extract name to a builder function; nothing is read until a builder is called.

    By default, extracts cover the donors eligible on the run date, three years of emails and recent
    site days. Using them for an earlier as-of date would leak future giving into donor selection
    and truncate history. Set `full_history` to include all donors and all history instead.
    """
    read = warehouse.read
    return {
        "donor_aggregates": lambda: donors.donor_aggregates(
            *read("payments", "persons", "projects", "recurring_payments"), run_date
        ),
        "gift_records": lambda: gifts.gift_records(
            *read("payments", "persons", "projects", "match_events", "zip_areas"),
            None if full_history else run_date
        ),
        "email_months": lambda: (
            emails.aggregate_known_recipient_months(*read("emails", "persons"))
            if full_history
            else emails.email_months(*read("emails", "persons"), run_date)
        ),
        "subscription_charges": lambda: subscriptions.subscription_charges(
            *read("recurring_payments", "persons")
        ),
        "project_dates": lambda: projects.project_dates(*read("projects", "persons")),
        "share_months": lambda: shares.share_months(warehouse["share_events"]),
        "site_days": lambda: site.site_days(
            site.session_rows(
                *read("web_sessions", "web_users", "persons"),
                None if full_history else site.FIRST_TRACKED_DAY
            )
        ),
    }
