"""Derive payment attributes and resolve each payment's project, school and teacher."""

from pyspark.sql import DataFrame

from almoner.functions.dates import local_date
from almoner.functions.geo import format_point
from almoner.functions.parsing import full_match
from almoner.functions.sql import flag, sql_literals, alias_expressions
from almoner.operators.frames import with_expressions
from almoner.operators.salting import Salting

# A gift card has no project yet, so fall back to its intended project.
PAYMENT_PROJECT_ID = "coalesce(project_id, intended_project_id)"

# Warehouse codes for donor-advised fund (DAF) checks, card payments, other payment methods and grades.
DAF_CHECK_TYPES = ("DONOR_ADVISED_FUND", "IRA", "CHARIOT_DAF")
CARD_TYPES = (
    "cc-amex",
    "cc-visa",
    "cc-mastercard",
    "cc-discover",
    "cc-google",
    "cc-diners",
    "cc-jcb",
    "cc-unionpay",
    "cc-legacy",
)
PLAIN_PAYMENT_TYPES = ("amazon", "paypal", "check")
GRADES = ("Grades PreK-2", "Grades 3-5", "Grades 6-8", "Grades 9-12")

# The referral source of the site's share buttons, and the batch name prefix for teacher gift cards.
SHARE_TOOLS_SOURCE = "dc"
TEACHER_BATCH_PREFIX = "DCGIFTCERTIFICATE_TEACH_"

PAYMENT_ATTRIBUTES = {
    "payment_date": local_date("received_at"),
    "donation_n": "cart_sequence_number",
    "payment_on_big_event": flag("is_big_event"),
    "daf_payment": flag(f"check_type IN ({sql_literals(DAF_CHECK_TYPES)})"),
    "gift_is_projects_first": flag("donation_sequence = 1"),
    "gift_is_projects_last": flag("donation_reverse_sequence = 1"),
    "gift_card_purchase": flag("donation_type <> 'donation'"),
    "donation_is_anonymous": flag("anonymous"),
    "sty_status": """CASE
        WHEN feedback_required = 'Y' THEN 'Opted in'
        WHEN feedback_required IS NOT NULL AND is_sty_offered THEN 'Opted out'
        WHEN NOT is_sty_eligible THEN 'Not eligible' END""",
    "optional_donation_rate": "optional_donation_rate",
    "referral_source": f"""CASE
        WHEN referral_source IS NULL THEN 'unattributed'
        WHEN lower(referral_source) = '{SHARE_TOOLS_SOURCE}' THEN 'sharetools'
        WHEN lower(referral_medium) IN ('email', 'ad') THEN lower(referral_medium)
        ELSE 'other' END""",
    "referral_medium": "referral_medium",
    "payment_type": f"""CASE
        WHEN payment_type_detailed IN ({sql_literals(CARD_TYPES)}) THEN 'credit'
        WHEN payment_type_detailed = 'debit' THEN 'giftcard'
        WHEN payment_type_detailed IN ({sql_literals(PLAIN_PAYMENT_TYPES)}) THEN payment_type_detailed
        ELSE 'OTHER' END""",
    "is_green_payment": "is_green",
}

_BATCH_TEACHER_ID = f"""IF(
    {full_match("batch_name", TEACHER_BATCH_PREFIX + "[0-9]+")},
    try_cast(substring(batch_name, {len(TEACHER_BATCH_PREFIX) + 1}) AS BIGINT), NULL)"""

# Payment join keys required by `with_recipients`.
RECIPIENT_KEYS = {
    "project_id": PAYMENT_PROJECT_ID,
    "card_teacher_id": f"coalesce(list_teacher_id, {_BATCH_TEACHER_ID})",
}

_TEACHER_COUNTERS = (
    "teacher_lifetime_projects_fully_funded",
    "teacher_lifetime_donations",
)


def _resolve_teacher_column(column: str) -> str:
    """Return SQL for the project teacher's `column`, or the gift card teacher's if `teacher_id` is null."""
    return f"IF(teacher_id IS NULL, card_teacher.{column}, project_teacher.{column})"


RECIPIENT_ATTRIBUTES = {
    "teacher_id": _resolve_teacher_column("person_id"),
    "school_id": "school_id",
    "school_zip": "left(school_zip, 5)",
    "school_lat_long": "school_lat_long",
    "project_category": "project_category",
    "project_grade": f"IF(grade NOT IN ({sql_literals(GRADES)}), 'unknown', coalesce(grade, ''))",
    **{name: _resolve_teacher_column(name) for name in _TEACHER_COUNTERS},
    "project_got_fully_funded": flag("funded_at IS NOT NULL OR is_essentials_list"),
    "project_total_cost": "double(total_cost)",
    "is_classroom_essentials_list": flag("essentials_list_id IS NOT NULL"),
}


def build_payment_attributes(payments: DataFrame) -> DataFrame:
    """Return one row per payment with its local date, fund type, thank-you status, referral channel and method."""
    return payments.selectExpr(
        "payment_id", "donor_id", *alias_expressions(PAYMENT_ATTRIBUTES)
    ).distinct()


def resolve_recipients(
    payments: DataFrame, projects: DataFrame, persons: DataFrame
) -> DataFrame:
    """Return one row per payment with its project, school and teacher."""
    payment_keys = payments.selectExpr("payment_id", *alias_expressions(RECIPIENT_KEYS))
    salting = Salting.of(payment_keys, list(RECIPIENT_KEYS), "payment_id")
    enriched_payments = with_recipients(
        payment_keys.distinct(), projects, persons, salting
    )
    return enriched_payments.selectExpr("payment_id", *RECIPIENT_ATTRIBUTES)


def with_recipients(
    df: DataFrame, projects: DataFrame, persons: DataFrame, salting: Salting
) -> DataFrame:
    """Join on `RECIPIENT_KEYS` to add the `RECIPIENT_ATTRIBUTES` columns and `government_sponsored`."""

    def build_teacher_lookup(join_key: str, alias: str) -> DataFrame:
        return persons.selectExpr(
            f"person_id AS {join_key}",
            f"struct(person_id, {', '.join(_TEACHER_COUNTERS)}) AS {alias}",
        )

    projects_with_location = with_expressions(
        projects,
        {"school_lat_long": format_point("school_latitude", "school_longitude")},
    )
    teacher_salting = Salting.of(projects, ["teacher_id"], "project_id")
    enriched_projects = teacher_salting.join(
        projects_with_location,
        build_teacher_lookup("teacher_id", "project_teacher"),
        "teacher_id",
        "left",
    )
    with_card_teacher = salting.join(
        df,
        build_teacher_lookup("card_teacher_id", "card_teacher"),
        "card_teacher_id",
        "left",
    )
    return salting.join(
        with_card_teacher, enriched_projects, "project_id", "left"
    ).selectExpr(
        *df.columns, *alias_expressions(RECIPIENT_ATTRIBUTES), "government_sponsored"
    )
