import math
from datetime import UTC, date, datetime
from zoneinfo import ZoneInfo

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from almoner.functions import dates, geo, parsing
from almoner.functions.sql import ceil_div, literal, quoted, safe_divide


def evaluate_expressions(spark, *expressions):
    return list(spark.range(1).selectExpr(*expressions).first())


def applied(spark, build_expr, values):
    return evaluate_expressions(
        spark, *(build_expr(literal(value)) for value in values)
    )


@settings(max_examples=15, deadline=None, database=None)
@given(
    st.lists(
        st.text()
        | st.floats(allow_nan=False)
        | st.integers(-(2**63), 2**63 - 1)
        | st.booleans(),
        max_size=30,
    )
)
def test_literals_round_trip(spark, values):
    values = [*values, "it's", "\\n", "${spark.app.name}", "100\\%", None]
    values += [date(2024, 2, 29), datetime(2024, 3, 10, 2, 30)]
    assert evaluate_expressions(spark, *map(literal, values)) == values


def test_quoted_identifiers_support_special_characters(spark):
    name = "a `b`.c"
    assert spark.range(1).toDF(name).selectExpr(quoted(name)).columns == [name]


def test_division_by_zero_returns_null_and_ceil_div_is_exact(spark):
    large_int = 10**17
    assert evaluate_expressions(spark, safe_divide("1", "0")) == [None]
    assert evaluate_expressions(
        spark, ceil_div(f"{3 * large_int + 1}", "3"), ceil_div("0", "5")
    ) == [large_int + 1, 0]


def test_parses_only_plain_ascii_numbers(spark):
    invalid_inputs = ["", "1e3", "1,5", " 4", "5.", ".5", "+1", "NaN", "٣", "6\n"]
    numbers = applied(spark, parsing.readable_number, ["007", "-2.50", *invalid_inputs])
    assert numbers == [7, -2.5] + [None] * len(invalid_inputs)


def test_parses_only_complete_valid_timestamps(spark):
    invalid_inputs = ["2024-07-02", "2023-02-29 10:00:00", "2024-01-01 24:00:00"]
    invalid_inputs += ["2024-01-01 10:00:00Z", "0000-01-01 00:00:00"]
    timestamps = applied(
        spark, parsing.readable_time, ["2024-03-10T02:30:00.25", *invalid_inputs]
    )
    assert timestamps == [datetime(2024, 3, 10, 2, 30, 0, 250000)] + [None] * len(
        invalid_inputs
    )


def test_postal_codes_ignore_leading_zeros(spark):
    codes = ["01138", "1138", "123456", "１２３", ""]
    assert applied(spark, parsing.postal_number, codes) == [
        1138,
        1138,
        None,
        None,
        None,
    ]


def test_local_dates_follow_daylight_saving(spark):
    timestamps = [datetime(2024, 1, 15, 4, 59), datetime(2024, 1, 15, 5)]
    timestamps += [datetime(2024, 7, 15, 3, 59), datetime(2024, 7, 15, 4)]
    assert [
        local_date.day for local_date in applied(spark, dates.local_date, timestamps)
    ] == [14, 15, 14, 15]


@settings(max_examples=10, deadline=None, database=None)
@given(st.lists(st.datetimes(datetime(1900, 1, 1), datetime(2100, 1, 1)), max_size=30))
def test_local_dates_match_zoneinfo(spark, timestamps):
    timestamps = [
        *timestamps,
        datetime(1960, 1, 15, 4, 59, 59, 999999),
        datetime(1960, 1, 15, 5),
    ]
    expected = [
        ts.replace(tzinfo=UTC).astimezone(ZoneInfo(dates.LOCAL_ZONE)).date()
        for ts in timestamps
    ]
    assert applied(spark, dates.local_date, timestamps) == expected


def test_haversine_matches_known_distances(spark):
    def build_distance_expr(a, b):
        return geo.haversine_miles(
            parsing.parse_point(literal(a)), parsing.parse_point(literal(b))
        )

    same_point, equator_to_pole, antipodal, invalid = evaluate_expressions(
        spark,
        build_distance_expr("40.7,-74", "40.7,-74"),
        build_distance_expr("0,10", "90,0"),
        build_distance_expr("40.7,-74", "-40.7,106"),
        build_distance_expr("40.7", "0,0"),
    )
    assert (same_point, invalid) == (0, None)
    assert (equator_to_pole, antipodal) == pytest.approx(
        (math.pi / 2 * 3958.8, math.pi * 3958.8)
    )
