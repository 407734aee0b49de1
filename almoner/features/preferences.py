"""Donor preference features: giving diversity, project choice and top recipient availability."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from almoner.features.timeline import SPINE_KEY, GiftTimeline
from almoner.functions.aggregates import FINE_SMOOTHING, fraction_where
from almoner.functions.sql import sql_literals, alias_expressions, safe_divide
from almoner.operators.diversity import large_group_diversity, small_group_diversity
from almoner.operators.frames import with_expressions
from almoner.operators.salting import Salting

RECIPIENTS = {"school": "school_id", "teacher": "teacher_id"}
DIMENSIONS = {
    "teacher": "teacher_id",
    "school": "school_id",
    "category": "project_category",
    "grade": "project_grade",
    "zip": "school_zip",
}

# Evaluated on donor rows with the `diversity_profile` columns, `lifetime_gift_count` and `lifetime_amount`.
DIVERSITY_FEATURES = {
    "num_unique_teachers": "teacher_values",
    "num_unique_schools": "school_values",
    "num_unique_categories": "category_values",
    "num_unique_grades": "grade_values",
    "num_unique_school_zips": "zip_values",
    **{
        f"entropy_{name}": f"IF(lifetime_gift_count > 1, {name}_entropy, NULL)"
        for name in DIMENSIONS
    },
    **{
        f"pct_amount_to_top_{name}": safe_divide(
            f"{name}_top_amount", "lifetime_amount", FINE_SMOOTHING
        )
        for name in ("teacher", "school", "category", "grade")
    },
}

# Aggregates over past gifts: teacher track record and the share of gifts that were a project's first or last.
PROJECT_CHOICE_MEASURES = {
    "mean_teacher_lifetime_projects_fully_funded": "avg(teacher_lifetime_projects_fully_funded)",
    "mean_teacher_lifetime_donations": "avg(teacher_lifetime_donations)",
    "pct_gifts_first_project": fraction_where("1", "gift_is_projects_first = 1"),
    "pct_amount_first_project": fraction_where(
        "payment_amount", "gift_is_projects_first = 1"
    ),
    "pct_gifts_last_project": fraction_where("1", "gift_is_projects_last = 1"),
    "pct_amount_last_project": fraction_where(
        "payment_amount", "gift_is_projects_last = 1"
    ),
}

AVAILABILITY_FEATURES = tuple(
    f"{name}_still_available_during_range" for name in RECIPIENTS
)


def diversity_profile(
    timeline: GiftTimeline, dimensions: Mapping[str, str] = DIMENSIONS
) -> DataFrame:
    """Compute diversity metrics, with one row per as-of date and donor with past gifts."""
    return timeline.by_donor_size(
        lambda gifts: small_group_diversity(
            timeline.past(gifts), SPINE_KEY, dimensions, "payment_amount"
        ),
        lambda gifts: large_group_diversity(
            timeline.past(gifts), SPINE_KEY, dimensions, "payment_amount"
        ),
    )


def with_availability(
    profile: DataFrame,
    timeline: GiftTimeline,
    project_dates: DataFrame,
    horizon_days: int,
) -> DataFrame:
    """Add flags to a `diversity_profile` for whether the top school and teacher have an open project in the horizon.

    This intentionally uses data after the as-of date, because it describes the campaign rather than the donor.
    """
    projects_by_date = project_dates.selectExpr(
        f"explode(array({sql_literals(sorted(set(timeline.dates)))})) AS as_of", "*"
    )
    open_projects = projects_by_date.filter(f"""
        project_last_posted_date <= date_add(as_of, {horizon_days})
        AND least(project_funded_date, project_expiration_date) >= as_of""")
    join_keys = {f"{name}_top_id": column for name, column in RECIPIENTS.items()}
    # Detect skewed keys in the gift table: it is cheaper to scan, and common top recipients are frequent there too.
    salting = Salting.of(
        timeline.gifts.selectExpr(*alias_expressions(join_keys)),
        list(join_keys),
        "donor_id",
    )
    for (key, column), feature in zip(
        join_keys.items(), AVAILABILITY_FEATURES, strict=True
    ):
        available_recipients = open_projects.selectExpr(
            "as_of", f"{column} AS {key}", f"1 AS {feature}"
        ).distinct()
        profile = salting.join(
            profile, available_recipients, key, "left", also_on=["as_of"]
        )
    return with_expressions(
        profile,
        {feature: f"coalesce({feature}, 0)" for feature in AVAILABILITY_FEATURES},
    )
