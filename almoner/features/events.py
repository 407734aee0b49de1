"""Event tables used to build features and labels."""

from collections.abc import Mapping
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from almoner.extracts import emails, projects, shares, site, subscriptions
from almoner.features.timeline import Dates
from almoner.functions.dates import in_months_starting_before
from almoner.operators.concurrency import run_concurrently
from almoner.operators.frames import with_expressions, add_missing_columns
from almoner.sources.schemas import EXTRACT_SCHEMAS, OPTIONAL_COLUMNS, WAREHOUSE_SCHEMAS
from almoner.sources.warehouse import Warehouse

# Pre-aggregated tables with at most a few rows per donor and day.
ROLLUPS = ("subscription_charges", "email_months", "site_days", "share_months")

SOURCE_TABLES = (
    "gifts",
    "persons",
    "projects",
    "recurring_payments",
    "emails",
    "share_events",
    "web_sessions",
    "web_users",
    "zip_areas",
)


@dataclass(frozen=True)
class DonorEvents:
    """Container for the extracts, the postal area lookup and optional detail-level tables.

    Delivered extracts have no detail-level tables. Member postal codes and the email and site labels
    are then derived from the rollups, depending on which `OPTIONAL_COLUMNS` are present.
    """

    gifts: DataFrame
    subscription_charges: DataFrame
    email_months: DataFrame
    site_days: DataFrame
    share_months: DataFrame
    project_dates: DataFrame
    zip_areas: DataFrame
    persons: DataFrame | None = None
    emails: DataFrame | None = None
    session_rows: DataFrame | None = None

    @classmethod
    def from_warehouse(cls, warehouse: Warehouse, dates: Dates) -> "DonorEvents":
        """Load the delivered gift table, rollups up to the latest as-of date, and detail rows from the earliest onward."""
        warehouse.check(*SOURCE_TABLES)
        persons, raw_emails, share_events = warehouse.read(
            "persons", "emails", "share_events"
        )
        tracking_tables = (*warehouse.read("web_sessions", "web_users"), persons)
        max_as_of = max(dates)
        historical_emails = raw_emails.filter(
            in_months_starting_before("sent_at", max_as_of)
        )
        # Run concurrently because each call eagerly scans its tables for hot keys.
        historical_sessions, label_sessions, project_dates = run_concurrently(
            warehouse.spark,
            lambda: site.session_rows(*tracking_tables, before=max_as_of),
            lambda: site.session_rows(*tracking_tables, first_day=min(dates)),
            lambda: projects.project_dates(warehouse["projects"], persons),
        )
        return cls(
            gifts=warehouse["gifts"],
            subscription_charges=subscriptions.subscription_charges(
                warehouse["recurring_payments"], persons
            ),
            email_months=emails.aggregate_known_recipient_months(
                historical_emails, persons
            ),
            site_days=site.site_days(historical_sessions),
            share_months=shares.share_months(
                share_events.filter(in_months_starting_before("event_at", max_as_of))
            ),
            project_dates=project_dates,
            zip_areas=warehouse["zip_areas"],
            persons=persons,
            emails=raw_emails,
            session_rows=label_sessions,
        )

    @classmethod
    def from_extracts(
        cls, extracts: Mapping[str, DataFrame], zip_areas: DataFrame
    ) -> "DonorEvents":
        """Build the event tables from delivered extracts, keyed by name."""
        tables = {
            name: add_missing_columns(extracts[name], OPTIONAL_COLUMNS.get(name, {}))
            for name in (*ROLLUPS, "project_dates")
        }
        return cls(
            gifts=conform_to_gift_schema(extracts["gift_records"]),
            zip_areas=zip_areas,
            **tables,
        )

    def of_donors(self, donors: DataFrame) -> "DonorEvents":
        """Return a copy with the rollups filtered to the given donors. Gifts are filtered by `GiftTimeline`."""
        return replace(
            self,
            **{
                name: getattr(self, name).join(donors, "donor_id", "left_semi")
                for name in ROLLUPS
            },
        )


def conform_to_gift_schema(gift_records: DataFrame) -> DataFrame:
    """Conform records with a payment date to the gift schema, adding missing columns as typed nulls.

    A missing gift ID defaults to a hash of the record, so all features order same-day gifts
    consistently. A missing green amount defaults to the full amount for green payments.
    """
    gifts = add_missing_columns(
        gift_records.filter("payment_date IS NOT NULL"), WAREHOUSE_SCHEMAS["gifts"]
    )
    fallback_exprs = {
        "gift_id": f"coalesce(gift_id, xxhash64({', '.join(EXTRACT_SCHEMAS['gift_records'])}))",
        "green_payment_amount": "coalesce(green_payment_amount, int(is_green_payment) * payment_amount)",
    }
    return with_expressions(gifts, fallback_exprs).select(*WAREHOUSE_SCHEMAS["gifts"])
