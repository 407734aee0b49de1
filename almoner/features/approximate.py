"""Approximate medians and distinct counts, using sketches to keep per-donor aggregation state small."""

from pyspark.sql import DataFrame

from almoner.features.giving import LIFETIME_MEASURES, WINDOWED_MEASURES
from almoner.features.timeline import GiftTimeline
from almoner.functions.aggregates import filtered_agg

# The median's rank error is at most 1 / PERCENTILE_ACCURACY of the donor's gift count.
PERCENTILE_ACCURACY = 1000

# Distinct counts use up to 2 ** SKETCH_BITS HyperLogLog buckets, for a standard error of 1.6%. The sketch
# starts as a short exact list, so the many donors with few gifts need only a few bytes each.
SKETCH_BITS = 12


def estimate_gift_medians(timeline: GiftTimeline) -> DataFrame:
    """Estimate each donor's median gift amount over their lifetime and the last 12 months."""
    median_expr = f"percentile_approx(payment_amount, 0.5, {PERCENTILE_ACCURACY})"
    return timeline.profile(
        {
            "lifetime_gift_count": LIFETIME_MEASURES["lifetime_gift_count"],
            "gift_count_12m": WINDOWED_MEASURES["gift_count_12m"],
            "approx_median_lifetime": median_expr,
            "approx_median_12m": filtered_agg(median_expr, "in_12m"),
        }
    )


def estimate_recipient_counts(timeline: GiftTimeline) -> DataFrame:
    """Estimate the number of distinct teachers, schools and school postal codes each donor has supported."""
    columns = {
        "teachers": "teacher_id",
        "schools": "school_id",
        "school_zips": "school_zip",
    }
    # Hash values first because the sketch ignores empty strings, which are valid values here.
    sketches = {
        name: filtered_agg(
            f"hll_sketch_agg(xxhash64({column}), {SKETCH_BITS})",
            f"{column} IS NOT NULL",
        )
        for name, column in columns.items()
    }
    return timeline.profile(
        {"lifetime_gift_count": LIFETIME_MEASURES["lifetime_gift_count"]}
        | {
            f"approx_unique_{name}": f"hll_sketch_estimate({sketch})"
            for name, sketch in sketches.items()
        }
    )
