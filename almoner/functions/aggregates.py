"""Aggregate expressions whose state stays small regardless of group size.

`where` filters the input of a single aggregate, so multiple windows can share one pass over the data.
"""

from almoner.functions.sql import flag, safe_divide

# Added to denominators so that an empty or zero denominator yields 0 instead of an error.
SMOOTHING = 1e-6
FINE_SMOOTHING = 1e-9


class ComplexAggregate(str):
    """Marker for an aggregate whose buffer holds a struct or a set instead of a few numeric values.

    A single one disables fast hash aggregation for the entire group-by, so wide aggregations
    compute these separately.
    """


def filtered_agg(aggregate: str, where: str | None) -> str:
    return f"({aggregate} FILTER (WHERE {where}))" if where else aggregate


def sum_where(value: str, where: str | None = None) -> str:
    """Sum `value` over matching rows; null if no rows match."""
    return filtered_agg(f"sum({value})", where)


def count_where(where: str | None = None) -> str:
    """Count matching rows; null, not 0, if no rows match."""
    return sum_where("1", where)


def flag_any(condition: str) -> str:
    """Return 1 if any row meets the condition, otherwise 0."""
    return f"max({flag(condition)})"


def fraction_where(value: str, condition: str, where: str | None = None) -> str:
    """Compute the smoothed fraction of total `value` contributed by rows that meet the condition."""
    return safe_divide(
        sum_where(f"IF({condition}, {value}, 0)", where),
        sum_where(value, where),
        SMOOTHING,
    )


def coefficient_of_variation(value: str) -> str:
    """Compute the coefficient of variation; null with fewer than two values."""
    return safe_divide(f"stddev_samp({value})", f"avg({value})", FINE_SMOOTHING)


def first_value(
    value: str, order_by: str, where: str | None = None
) -> ComplexAggregate:
    """Return `value` from the first row sorted by `order_by`, even if null. Ties are broken by `value`."""
    return ComplexAggregate(
        filtered_agg(f"min(struct({order_by}, {value} AS value))", where) + ".value"
    )


def last_value(value: str, order_by: str, where: str | None = None) -> ComplexAggregate:
    """Return `value` from the last row sorted by `order_by`, even if null. Ties are broken by `value`."""
    return ComplexAggregate(
        filtered_agg(f"max(struct({order_by}, {value} AS value))", where) + ".value"
    )


def first_non_null(value: str, order_by: str) -> ComplexAggregate:
    """Return the first non-null value when sorted by `order_by`."""
    return first_value(value, order_by, f"{value} IS NOT NULL")


def last_non_null(value: str, order_by: str) -> ComplexAggregate:
    """Return the last non-null value when sorted by `order_by`."""
    return last_value(value, order_by, f"{value} IS NOT NULL")


def entropy_term(count: str, total: str) -> str:
    """Compute the entropy contribution, in nats, of a value that occurs `count` times in `total` rows."""
    return f"(-({count} / {total}) * ln({count} / {total} + {FINE_SMOOTHING!r}D))"


def mean_gap_days(date_col: str, where: str | None = None) -> str:
    """Compute the mean days between consecutive rows. The gaps sum to the date span, so no sort is needed."""
    return safe_divide(_span_days(date_col, where), f"{count_where(where)} - 1")


def gap_days_cv(
    date_col: str, smoothing: float, where: str | None = None
) -> ComplexAggregate:
    """Compute the coefficient of variation of days between consecutive rows; null with fewer than two gaps.

    Same-day rows add zero-length gaps, so the distinct dates and the row count are sufficient.
    Aggregation state is therefore bounded by the number of distinct dates, not the number of rows.
    """
    sum_of_squares = f"""aggregate(
        sort_array({filtered_agg(f"collect_set({date_col})", where)}),
        named_struct('previous', CAST(NULL AS DATE), 'squares', 0D),
        (seen, this_day) -> named_struct(
            'previous', this_day,
            'squares', seen.squares + coalesce(pow(datediff(this_day, seen.previous), 2), 0)),
        seen -> seen.squares)"""
    gap_count = f"double({count_where(where)} - 1)"
    variance = safe_divide(
        f"{gap_count} * {sum_of_squares} - pow({_span_days(date_col, where)}, 2)",
        f"{gap_count} * ({gap_count} - 1)",
    )
    return ComplexAggregate(
        safe_divide(f"sqrt({variance})", mean_gap_days(date_col, where), smoothing)
    )


def _span_days(date_col: str, where: str | None) -> str:
    return f"datediff({filtered_agg(f'max({date_col})', where)}, {filtered_agg(f'min({date_col})', where)})"
