from datetime import date, datetime, timedelta
from decimal import Decimal

import numpy as np
import pytest

from almoner.defaults import AS_OF
from almoner.features import queries as features
from almoner.features.assembly import FEATURES, GIFT_MEASURES
from almoner.features.events import conform_to_gift_schema
from almoner.features.latest_gift import LATEST_GIFT_MEASURES
from almoner.features.preferences import diversity_profile
from almoner.features.timeline import GiftTimeline
from almoner.labels import queries as labels
from almoner.labels.assembly import LABELS
from almoner.labels.giving import HORIZON_LABELS
from almoner.plain_sql import load_sql
from almoner.plans.cohort_datasets import cohort_datasets_build
from almoner.plans.feature_store import Population, StoreConfig, feature_store_build
from almoner.plans.snapshots import MONTH_STARTS, snapshot_backfill
from almoner.sources.tables import PartitionedTable, Table
from almoner.sources.warehouse import Warehouse
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    index_by_key,
    connect_duckdb,
    make_gift_rows,
    stopping_before_commit,
    write_warehouse,
)


def day(offset: int) -> date:
    return AS_OF + timedelta(days=offset)


def build_all_labels(spark, warehouse_dir, config):
    population = Population.of(config.events(spark, warehouse_dir), config)
    return population.with_labels(population.spine)


def test_gifts_on_or_after_as_of_date_do_not_leak_into_features(spark, awkward):
    gifts_df = Warehouse(spark, awkward)["gifts"]
    full_timeline = GiftTimeline(gifts_df, [AS_OF, day(365)])
    truncated_timeline = GiftTimeline(
        gifts_df.filter(f"payment_date < '{AS_OF}'"), [AS_OF]
    )
    for build in (lambda timeline: timeline.profile(GIFT_MEASURES), diversity_profile):
        assert_same_rows(
            build(full_timeline).filter(f"as_of = '{AS_OF}'").collect(),
            build(truncated_timeline).collect(),
        )


def test_lookback_windows_include_start_date_and_exclude_as_of_date(spark, tmp_path):
    as_of = date(2024, 5, 31)
    gifts = make_gift_rows(
        (1, date(2024, 2, 28), 1.0),
        (1, date(2024, 2, 29), 10.0),
        (1, date(2024, 5, 30), 20.0),
        (1, as_of, 400.0),
    )
    warehouse_dir = write_warehouse(tmp_path, gifts=gifts)
    row = features.features_windowed(spark, warehouse_dir, as_of).first()
    assert (
        row.gift_count_3m,
        row.gift_amount_3m,
        row.median_gift_amount_3m,
        row.gift_amount_12m,
    ) == (2, 30, 15, 31)
    assert (
        row.days_since_last_gift,
        row.days_since_second_to_last_gift,
        row.gift_count_green_3m,
    ) == (1, 92, None)
    assert labels.horizon_labels(
        spark, warehouse_dir, as_of, horizon_days=1
    ).collect() == [(1, 1, 1, 400.0, 400.0)]


def test_gap_features_count_same_day_gifts_as_zero_day_gaps(spark, tmp_path):
    gifts = make_gift_rows(
        *((1, day(offset), 5.0) for offset in (-731, -40, -40, -10)), (2, day(-3), 5.0)
    )
    rows = index_by_key(
        features.features_lifetime(spark, write_warehouse(tmp_path, gifts=gifts)),
        "donor_id",
    )
    assert rows[1].mean_gap_between_gifts_days_last2yr == 15
    assert rows[1].cv_gap_between_gifts_days_last2yr == pytest.approx(
        np.std([0, 30], ddof=1) / 15
    )
    assert (
        rows[2].mean_gap_between_gifts_days_last2yr,
        rows[2].lifetime_cv_gift_amount,
    ) == (None, None)


def test_latest_gift_ignores_nulls_but_next_gift_does_not(spark, tmp_path):
    gifts = make_gift_rows(
        (1, day(-5), 1.0, {"project_category": "Older", "is_green_payment": True}),
        (1, day(-5), 2.0, {"project_category": "Art"}),
        (1, day(-1), 3.0),
        (1, day(400), 4.0),
        (1, day(400), 5.0, {"project_category": "Music"}),
    )
    warehouse_dir = write_warehouse(tmp_path, gifts=gifts)
    latest_non_null = features.features_latest_gift(spark, warehouse_dir).first()
    assert (
        latest_non_null.latest_project_category,
        latest_non_null.latest_gift_amount_green,
    ) == ("Art", 3)
    latest_row = features.features_latest_gift(
        spark, warehouse_dir, whole_row=True
    ).first()
    assert (
        latest_row.latest_project_category,
        latest_row.latest_gift_amount_nongreen,
    ) == (None, 3)
    assert (
        labels.labels_preference(spark, warehouse_dir).first().label_next_gift_category
        == "NONE"
    )
    assert (
        labels.labels_propensity(spark, warehouse_dir)
        .first()
        .label_time_to_next_gift_days
        == 400
    )


@pytest.mark.parametrize(
    ("corrected", "expected"),
    [
        (
            False,
            [
                (1, 1, 500, 1, 0),
                (2, 1, 366, 1, 30),
                (3, 1, 900, 1, 30),
                (4, 1, 366, 1, 30),
            ],
        ),
        (
            True,
            [
                (1, 1, 366, 0, 0),
                (2, 1, 366, 1, 30),
                (3, 1, 366, 1, 30),
                (4, 1, 366, 1, 30),
            ],
        ),
    ],
)
def test_labels_for_lapsed_donors_and_members_without_gifts(
    spark, tmp_path, corrected, expected
):
    """Check labels for donors with no gifts in the label horizon.

    Donor 1 lapses for over a year. Donors 2-4 are members with recurring payments: 2 has no gifts,
    3 gives 900 days after the as-of date, and 4 gave 900 days before it.
    """
    charge = {
        "subscription_id": 1,
        "event_type": 1,
        "created_at": datetime(2024, 1, 1),
        "amount": Decimal(30),
    }
    warehouse_dir = write_warehouse(
        tmp_path,
        gifts=make_gift_rows(
            (1, day(-5), 10.0),
            (1, day(500), 10.0),
            (3, day(900), 10.0),
            (4, day(-900), 10.0),
        ),
        persons=[
            {"person_id": donor_id, "first_joined_at": datetime(2020, 1, 1)}
            for donor_id in (2, 3, 4)
        ],
        recurring_payments=[
            charge | {"recurring_payment_id": donor_id, "donor_id": donor_id}
            for donor_id in (2, 3, 4)
        ],
    )
    labels_df = build_all_labels(
        spark, warehouse_dir, StoreConfig({"train": AS_OF}, corrected_labels=corrected)
    ).select(
        "donor_id",
        "label_will_not_give_next_90d",
        "label_time_to_next_gift_days",
        "label_revenue_growth_ratio_next_year",
        "label_grand_revenue_next_365d",
    )
    assert sorted(labels_df.collect()) == expected


def test_campaign_calendar_can_be_extended(spark, tmp_path):
    warehouse_dir = write_warehouse(
        tmp_path,
        gifts=make_gift_rows((1, date(2026, 6, 1), 5.0), (1, date(2026, 12, 2), 5.0)),
    )
    as_of = date(2026, 11, 24)
    calendar = [date(2026, 12, 1)]
    extended_labels_df = build_all_labels(
        spark, warehouse_dir, StoreConfig({"train": as_of}, giving_tuesdays=calendar)
    )
    assert extended_labels_df.select(
        "label_will_give_during_giving_tuesday"
    ).collect() == [(1,)]
    default_labels_df = build_all_labels(
        spark, warehouse_dir, StoreConfig({"train": as_of})
    )
    assert "label_will_give_during_giving_tuesday" not in default_labels_df.columns
    seasonality_row = features.features_seasonality(
        spark, warehouse_dir, date(2027, 1, 1), calendar
    ).first()
    assert seasonality_row.has_given_during_giving_tuesday_before == 1


def test_latest_gift_does_not_mix_fields_from_same_day_records_without_ids(spark):
    stack_expr = "stack(2, 10D, true, 'Music', 99D, false, 'Art') AS (payment_amount, is_green_payment, project_category)"
    gifts_df = spark.range(20).selectExpr(
        "id AS donor_id", f"DATE '{day(-1)}' AS payment_date", stack_expr
    )
    latest_df = GiftTimeline(conform_to_gift_schema(gifts_df), [AS_OF]).profile(
        LATEST_GIFT_MEASURES
    )
    result = latest_df.select(
        "latest_gift_amount_green",
        "latest_gift_amount_nongreen",
        "latest_project_category",
    )
    assert set(result.collect()) == {(10, 0, "Music"), (0, 99, "Art")}


def test_feature_store_supports_custom_label_horizon(spark, tmp_path):
    gifts = make_gift_rows(
        (1, day(-1), 1.0), (1, day(13), 5.0), (1, day(14), 9.0), (2, day(-1), 1.0)
    )
    config = StoreConfig({"train": AS_OF}, horizon_days=14, horizon_labels=True)
    store_df = feature_store_build(
        spark, write_warehouse(tmp_path, gifts=gifts), config=config
    )
    assert sorted(store_df.select("donor_id", *HORIZON_LABELS).collect()) == [
        (1, 1, 1, 5, 5),
        (2, 0, 0, 0, 0),
    ]


def test_eligibility_window_is_configurable(spark, tmp_path):
    warehouse_dir = write_warehouse(
        tmp_path,
        gifts=make_gift_rows((1, day(-20), 1.0), (2, day(-200), 1.0), (3, day(0), 1.0)),
    )
    donor_ids_by_window = {
        months: set(
            index_by_key(
                features.donor_spine(spark, warehouse_dir, AS_OF, months), "donor_id"
            )
        )
        for months in (1, 12, None)
    }
    assert donor_ids_by_window == {1: {1}, 12: {1, 2}, None: {1, 2, 3}}


@pytest.mark.parametrize("tables", ["awkward", "medium"])
def test_approximate_aggregates_are_within_error_bounds(spark, request, tables):
    warehouse_dir = request.getfixturevalue(tables)
    approx_medians = index_by_key(
        features.approx_gift_medians(spark, warehouse_dir), "donor_id"
    )
    approx_counts = index_by_key(
        features.approx_recipient_counts(spark, warehouse_dir), "donor_id"
    )
    exact_rows = connect_duckdb(warehouse_dir).execute(f"""
        SELECT donor_id, list(payment_amount), list(payment_amount) FILTER (in_12m),
            [count(DISTINCT teacher_id), count(DISTINCT school_id), count(DISTINCT school_zip)]
        FROM ({load_sql("past_gifts")}) GROUP BY donor_id""").fetchall()
    assert len(exact_rows) == len(approx_medians) == len(approx_counts)
    for donor_id, amounts_lifetime, amounts_12m, distinct_counts in exact_rows:
        _, *gift_counts, median_lifetime, median_12m = approx_medians[donor_id]
        assert gift_counts == [len(amounts_lifetime), amounts_12m and len(amounts_12m)]
        assert (median_12m is None) == (amounts_12m is None)
        for amounts, estimate in [(amounts_lifetime, median_lifetime)] + (
            [(amounts_12m, median_12m)] if amounts_12m else []
        ):
            assert (
                max(
                    np.mean(np.array(amounts) < estimate),
                    np.mean(np.array(amounts) > estimate),
                )
                <= 0.51
            )
        for estimate, exact_count in zip(
            approx_counts[donor_id][2:], distinct_counts, strict=True
        ):
            assert abs(estimate - exact_count) <= 0.1 * exact_count


def test_resumed_backfill_builds_only_missing_partitions(spark, awkward, tmp_path):
    table = PartitionedTable(spark, str(tmp_path / "snapshots"), "as_of")
    with stopping_before_commit("snapshots", after=1):
        snapshot_backfill(spark, awkward, str(tmp_path), dates_per_pass=1)
    committed_partitions = table.periods()
    assert list(committed_partitions) == ["2023-01-01"]
    assert_matches_sql(
        snapshot_backfill(spark, awkward, str(tmp_path)),
        load_sql("snapshot_backfill"),
        awkward,
    )
    assert committed_partitions.items() <= table.periods().items()


def test_snapshot_rebuild_overwrites_only_its_partition(
    spark, awkward, empty, tmp_path
):
    rows_before = snapshot_backfill(
        spark, awkward, str(tmp_path), MONTH_STARTS[:2]
    ).collect()
    snapshot_backfill(spark, empty, str(tmp_path), MONTH_STARTS[:1], rebuild=True)
    rows_after = (
        PartitionedTable(spark, str(tmp_path / "snapshots"), "as_of").read().collect()
    )
    assert_same_rows(
        rows_after, [row for row in rows_before if row.as_of == MONTH_STARTS[1]]
    )


def test_label_prefix_distinguishes_labels_from_features():
    assert all(name.startswith("label_") for name in LABELS)
    assert not any(name.startswith("label_") for name in FEATURES)
    assert len({*FEATURES, *LABELS}) == len(FEATURES) + len(LABELS)
