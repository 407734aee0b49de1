from datetime import date, datetime
from decimal import Decimal

import pytest

from almoner.extracts import queries
from almoner.extracts.email_refresh import get_email_rollup_table
from almoner.plain_sql import load_sql
from almoner.plans.export import extracts_export_run
from almoner.sources.schemas import EXTRACT_SCHEMAS
from almoner.sources.tables import CsvTable, Table
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    index_by_key,
    stopping_before_commit,
    write_warehouse,
)


def make_payment_row(payment_id: int, donor_id: int, amount: str, **overrides) -> dict:
    base_row = {
        "payment_id": payment_id,
        "donation_id": payment_id,
        "donor_id": donor_id,
        "amount": Decimal(amount),
    }
    return (
        base_row
        | {"is_green": True, "received_at": datetime(2024, 5, 1, 12)}
        | overrides
    )


def make_person_rows(*person_ids: int, **overrides) -> list[dict]:
    return [{"person_id": person_id} | overrides for person_id in person_ids]


def test_eligibility_tier_requires_both_count_and_amount_thresholds(spark, tmp_path):
    payments = [
        make_payment_row(1, 1, "1000.00"),
        make_payment_row(2, 2, "999.99"),
        *(make_payment_row(payment_id, 3, "250.00") for payment_id in (3, 4)),
        *(
            make_payment_row(payment_id, 4, "250.00", donation_id=5)
            for payment_id in (5, 6)
        ),
        *[make_payment_row(7, 5, "600.00")] * 2,
        make_payment_row(8, 6, "1000.00", received_at=datetime(2022, 12, 31, 23, 59)),
    ]
    warehouse_dir = write_warehouse(
        tmp_path, payments=payments, persons=make_person_rows(*range(1, 7))
    )
    assert_same_rows(
        queries.extract_eligible_donors(spark, warehouse_dir).collect(),
        [(1, 1, 1000.0), (3, 2, 500.0)],
    )
    assert set(
        index_by_key(
            queries.extract_eligible_donors(spark, warehouse_dir, date(2025, 12, 31)),
            "donor_id",
        )
    ) == {1, 3, 6}


def test_join_fan_out_does_not_inflate_aggregates(spark, tmp_path):
    match_event = {
        "donation_id": 1,
        "matching_id": 9,
        "matching_type": 3,
        "impact_multiple": 2.0,
    }
    charge = {"donor_id": 1, "subscription_id": 1, "event_type": 1}
    charge |= {"created_at": datetime(2020, 1, 1), "amount": Decimal(10)}
    warehouse_dir = write_warehouse(
        tmp_path,
        persons=make_person_rows(1, available_balance=Decimal(7)),
        payments=[
            make_payment_row(1, 1, "600"),
            make_payment_row(1, 1, "600"),
            make_payment_row(2, 1, "600", donation_id=1),
        ],
        match_events=[
            match_event | {"match_event_id": 1},
            match_event | {"match_event_id": 2},
            match_event | {"match_event_id": 3, "matching_type": 1},
        ],
        recurring_payments=[
            charge | {"recurring_payment_id": payment_id} for payment_id in range(3)
        ],
    )
    assert queries.extract_donor_aggregates(spark, warehouse_dir).collect() == [
        (1, "No", "No", 1200.0, 1, 30.0)
    ]
    assert queries.matched_giving_totals(spark, warehouse_dir).collect() == [
        (9, 3, 2, 1, 1200.0, 1200.0, 7.0)
    ]
    columns = ["match_xyi_multiplier", "payment_amount", "account_credit_balance"]
    gifts_df = queries.extract_gift_records(spark, warehouse_dir).select(columns)
    assert_same_rows(gifts_df.collect(), [(2.0, 1200.0, 7.0), (None, 1200.0, 7.0)])


def test_rerun_overwrites_stored_extract(spark, awkward, tmp_path):
    queries.extract_email_months(spark, awkward, str(tmp_path), date(2024, 1, 1))
    queries.extract_email_months(spark, awkward, str(tmp_path))
    assert_matches_sql(
        Table(spark, str(tmp_path / "email_months")).read(),
        load_sql("extract_email_months"),
        awkward,
    )


def test_resumed_export_writes_only_missing_extracts(spark, awkward, tmp_path):
    with stopping_before_commit("site_days"):
        extracts_export_run(spark, awkward, str(tmp_path))
    assert_matches_sql(
        extracts_export_run(spark, awkward, str(tmp_path)),
        load_sql("extracts_export_run"),
        awkward,
    )
    for name in EXTRACT_SCHEMAS:
        table = CsvTable(spark, str(tmp_path / name))
        assert table.current()["version"] == (
            "v00000002" if name == "site_days" else "v00000001"
        )
        assert_matches_sql(table.read(), load_sql(f"extract_{name}"), awkward)


def test_export_reports_missing_table_before_writing(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="payments"):
        extracts_export_run(spark, str(tmp_path), str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_merge_is_resumable_and_idempotent(spark, awkward, tmp_path):
    table = get_email_rollup_table(spark, str(tmp_path / "email_rollup"))
    with stopping_before_commit("email_rollup", after=1):
        queries.merge_email_months(spark, awkward, str(tmp_path))
    changes_df = queries.merge_email_months(spark, awkward, str(tmp_path))
    assert_matches_sql(changes_df, load_sql("merge_email_months"), awkward)
    partitions_before = table.periods()
    assert {
        row.change
        for row in queries.merge_email_months(spark, awkward, str(tmp_path)).collect()
    } == {"unchanged"}
    assert table.periods() == partitions_before
    assert_matches_sql(table.read(), load_sql("extract_email_months"), awkward)


def test_merge_rewrites_only_changed_partitions(spark, tmp_path):
    def make_email_row(email_id, sent_at, loaded_at=None, **overrides):
        return {
            "email_id": email_id,
            "user_id": 1,
            "sent_at": sent_at,
            "loaded_at": loaded_at or sent_at,
        } | overrides

    late_load_time = datetime(2025, 12, 9)
    emails = [
        make_email_row(1, datetime(2022, 12, 9)),
        make_email_row(2, datetime(2024, 5, 9)),
        make_email_row(3, datetime(2025, 11, 9)),
    ]
    emails += [
        make_email_row(
            3, datetime(2025, 11, 9), late_load_time, last_opened_at=late_load_time
        ),
        make_email_row(4, late_load_time),
    ]
    warehouse_dir = write_warehouse(
        tmp_path / "tables", emails=emails, persons=make_person_rows(1)
    )
    columns = ["email_sent_month", "change", "email_sent_count"]
    changes_df = queries.merge_email_months(spark, warehouse_dir, str(tmp_path)).select(
        columns
    )
    expected = [
        ("2022-12", "deleted", None),
        ("2024-05", "unchanged", 1),
        ("2025-11", "updated", 1),
        ("2025-12", "inserted", 1),
    ]
    assert_same_rows(changes_df.collect(), expected)
    assert (
        get_email_rollup_table(spark, str(tmp_path / "email_rollup"))
        .periods()["2024-05"]
        .startswith("v00000001")
    )
