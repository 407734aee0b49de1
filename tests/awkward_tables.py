"""Generate a small warehouse of edge cases: boundary dates, ties, nulls, duplicates and malformed strings.

All data is synthetic, including the deliberately corrupted values. Values are sampled from small
pools so that rows often collide, and the data is skewed: donor 1 has about a third of the rows.
"""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from almoner.defaults import AS_OF
from almoner.sources.schemas import WAREHOUSE_SCHEMAS

PERSON_IDS = list(range(1, 61))
DONOR_IDS = [1] * 32 + PERSON_IDS + [900, 901]
BOOLEANS = [True, False, None]
RARELY_TRUE = [True, None] + [False] * 8

DAYS_FROM_AS_OF = [
    -1096,
    -1095,
    -731,
    -730,
    -366,
    -365,
    -181,
    -180,
    -93,
    -92,
    -1,
    0,
    1,
    2,
    7,
    8,
    29,
    30,
]
DAYS_FROM_AS_OF += [89, 90, 179, 180, 218, 269, 270, 307, 308, 364, 365, 583, 729, 730]
DAYS = [AS_OF + timedelta(days=days) for days in DAYS_FROM_AS_OF]
DAYS += [
    date(2021, 7, 1),
    date(2022, 11, 30),
    date(2022, 12, 1),
    date(2022, 12, 24),
    date(2023, 1, 1),
]
DAYS += [date(2024, 12, 2), date(2024, 12, 5)]
DAYS += [
    date(2023, 11, 5),
    date(2024, 3, 10),
    date(2024, 6, 30),
    date(2025, 12, 1),
    date(2025, 12, 31),
]

# Covers midnight UTC and both sides of local midnight in daylight saving and standard time.
TIMESTAMPS = [
    datetime(day.year, day.month, day.day)
    + timedelta(hours=hours, microseconds=microseconds)
    for day in DAYS
    for hours, microseconds in [
        (0, 0),
        (0, -1),
        (4, -1),
        (4, 0),
        (5, -1),
        (5, 0),
        (15, 0),
    ]
]
TIMESTAMP_STRINGS = [
    f"{day}{time_part}"
    for day in DAYS
    for time_part in (" 00:00:00", "T23:59:59.999999", " 12:00:00.5")
]
INVALID_TIMESTAMP_STRINGS = [
    None,
    "",
    "undefined",
    "2024-07-02",
    "2025-02-30 10:00:00",
    "2024-08-01 24:00:00",
]
INVALID_TIMESTAMP_STRINGS += [
    " 2024-08-01 10:00:00",
    *(f"2024-08-01 10:00:00{suffix}" for suffix in ("\n", "Z", ".1234567")),
]
MINUTES = [
    "1",
    "2.5",
    "-3.25",
    "007",
    None,
    "",
    "1e3",
    "1,5",
    " 4",
    "5.",
    ".5",
    "NaN",
    "+1",
    "٣",
    "6\n",
]
COORDINATES = ["40.7,-74.0", "40.8,-74.1", "40.95,-74.2", "-40.7,106.0", "34,-118"]
COORDINATES += [None, "40.7", "40.7, -74.0", "1,2,3", "1,2\n"]
LANDING_PAGES = [
    "/PROJECT/1/classroom/",
    "/donors/searchXhtml",
    "/donors/search.html",
    "/donors/GIVINGcart.html",
    None,
]
ZIPS = [
    "01138",
    "1138",
    "10001",
    "10001-1234",
    "99999",
    "",
    None,
    "K1A 0B1",
    "１２３４５",
    " 1138",
    "00000",
]
CATEGORIES = ["Art", "art", "Art ", 'Café "Lab", 2', "it's ${x}\\", "", "missing", None]
DOLLARS = [0.0, 0.1, 0.2, 10.0, 10.0, 25.5, 250.0, 499.99, 500.0, 1000.0, 10000.0]
DECIMAL_AMOUNTS = [
    Decimal(text)
    for text in ("0", "10.10", "10.20", "10.30", "-10.10", "100", "400", "1000")
] + [None]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    rng = random.Random(seed)

    def generate_rows(table: str, count: int, **choices: list) -> list[dict]:
        """Generate rows with sequential ids, sampling columns from `choices` or from defaults for their type."""
        defaults = {
            "boolean": BOOLEANS,
            "int": [0, 1],
            "bigint": [1, 2, 3, None],
            "double": [0.15, 1.0, 2.5, None],
        }
        defaults["timestamp_ntz"] = TIMESTAMPS + [None] * 100
        key, *columns = WAREHOUSE_SCHEMAS[table]
        pools = {
            name: defaults.get(WAREHOUSE_SCHEMAS[table][name], [None])
            for name in columns
        } | choices
        return [
            {key: n + 1} | {name: rng.choice(pool) for name, pool in pools.items()}
            for n in range(count)
        ]

    def add_duplicates(rows: list[dict]) -> list[dict]:
        return rows + rng.choices(rows, k=len(rows) // 8)

    return {
        "persons": generate_rows(
            "persons",
            len(PERSON_IDS),
            zip=ZIPS,
            subscribed_to_marketing_emails=[1, 1, 0, 2, None],
            major_gift_prospect_status=[
                None,
                "CONVERTED to Major Donor",
                "Outreach Initiated",
                "Outreach Initiated ",
            ],
            grant_account=RARELY_TRUE,
            available_balance=DECIMAL_AMOUNTS,
            longest_month_streak=[1, 14, None],
        ),
        "zip_areas": [
            area | {"zip5": zip_code}
            for area, zip_code in zip(
                generate_rows(
                    "zip_areas",
                    4,
                    latitude=[Decimal("0"), Decimal("-0.5")],
                    longitude=[Decimal("-74.000001"), Decimal("0.000001"), None],
                    total_population=[0, 5000, None],
                ),
                ["01138", "10001", "00000", "12345"],
                strict=True,
            )
        ],
        "projects": [
            project | {"project_id": project["project_id"] - 3}
            for project in generate_rows(
                "projects",
                60,
                teacher_id=[*range(1, 13), 900, None, None, None],
                school_id=[*range(1, 13), None],
                school_state=["NY"] * 6 + ["PR", "pr", "PR ", None],
                school_zip=ZIPS,
                school_latitude=[Decimal("40.7"), Decimal("0"), None],
                school_longitude=[Decimal("-74"), None],
                project_category=CATEGORIES,
                grade=["Grades 3-5", "grades 3-5", "", None],
                total_cost=DECIMAL_AMOUNTS,
                is_essentials_list=RARELY_TRUE,
                government_sponsored=RARELY_TRUE,
            )
        ],
        "gifts": generate_rows(
            "gifts",
            600,
            donor_id=DONOR_IDS + list(range(100, 160)) + [1] * 30,
            payment_date=DAYS * 4 + [date(1920, 1, 1)],
            donation_n=[1, 3, 4, None],
            teacher_id=[*range(1, 9), None, None],
            school_id=[*range(1, 9), None, None],
            school_zip=ZIPS,
            donor_zip=ZIPS,
            school_lat_long=COORDINATES[:3] * 4 + COORDINATES,
            donor_lat_long=COORDINATES[:3] * 4 + COORDINATES,
            project_category=CATEGORIES,
            project_grade=["Grades 3-5", "unknown", "", None],
            sty_status=["two\nlines", "a\r\nb", "c\rd", " padded ", "#1", '"', None],
            referral_source=["dc", "google", "Google", "other"],
            referral_medium=["email", "Email", "ig", "flyer", None, None],
            payment_type=["credit"],
            payment_amount=DOLLARS,
            green_payment_amount=DOLLARS,
            account_credit_balance=[0.0, 0.0, 5.0],
            account_credit_amount=[0.0, 5.0, None],
        ),
        "payments": add_duplicates(
            generate_rows(
                "payments",
                700,
                donor_id=DONOR_IDS + [None],
                amount=DECIMAL_AMOUNTS,
                is_green=[True, True, *BOOLEANS],
                payment_type_detailed=[
                    "cc-visa",
                    "CC-VISA",
                    "cc-other",
                    "debit",
                    "paypal",
                    "",
                    None,
                ],
                donation_type=["donation", "Donation", "card", None],
                donation_id=[*range(1, 200), *[None] * 60],
                gift_purchase_id=[*range(1, 20), *[None] * 10],
                project_id=[*range(-2, 65), *[None] * 40],
                intended_project_id=[*range(1, 10), *[None] * 10],
                list_teacher_id=[5, 900, None, None, None],
                batch_name=[
                    f"DCGIFTCERTIFICATE_TEACH_{suffix}"
                    for suffix in (
                        "7",
                        "0" * 30 + "8",
                        "9" * 25,
                        "",
                        "7\n",
                        "7_8",
                        "-7",
                    )
                ]
                + ["DCGIFTCERTIFICATExTEACH_7", None],
                check_type=["IRA", "ira", "CHARIOT_DAF", None],
                feedback_required=["Y", "y", "", None],
                referral_source=["dc", "DC", "dc ", "", None],
                referral_medium=["EMAIL", "ad", "email ", "", 'a,"b"\r\nc', None],
            )
        ),
        "match_events": generate_rows(
            "match_events",
            200,
            donation_id=[*range(1, 120), 999, None],
            matching_id=[*range(1, 50), None],
            matching_type=[3, 3, 1, None],
        ),
        "recurring_payments": generate_rows(
            "recurring_payments",
            700,
            subscription_id=[1, 2],
            donor_id=DONOR_IDS + [None],
            event_type=[0, 1, 1, 2, None],
            created_at=TIMESTAMPS,
            amount=DECIMAL_AMOUNTS,
        ),
        "emails": add_duplicates(
            generate_rows(
                "emails",
                1500,
                email_id=list(range(1, 12)),
                user_id=DONOR_IDS + [None] * 5,
                email_type=["news", "News", "", None],
                sent_at=TIMESTAMPS[2::3] + [None] * 5,
            )
        ),
        "share_events": add_duplicates(
            generate_rows(
                "share_events", 300, user_id=DONOR_IDS + [None], event_at=TIMESTAMPS
            )
        ),
        "web_users": generate_rows(
            "web_users",
            40,
            person_id=[*range(1, 15), 900, None],
            joined_at=TIMESTAMP_STRINGS[:9] + INVALID_TIMESTAMP_STRINGS,
        ),
        "web_sessions": add_duplicates(
            generate_rows(
                "web_sessions",
                1800,
                session_id=[1, 2, 3],
                web_user_id=[1] * 20 + list(range(1, 43)),
                start_time=TIMESTAMP_STRINGS + INVALID_TIMESTAMP_STRINGS,
                duration_in_minutes=MINUTES,
                time_to_checkout_in_minutes=MINUTES,
                utm_medium=["Email", "AD", "ad ", "", None],
                utm_source=["DC", "news", " ", "", "", None, None],
                utm_campaign=["spring", " ", "", "", None, None],
                landing_page=LANDING_PAGES,
                device_type=["Mobile", "mobile", "Desktop", "Tablet", "", None],
                region=["Ohio", "Île", "ohio", "", None],
                city=["Akron", " ", "", "", None, None],
            )
        ),
        "model_scores": _generate_scores(rng),
    }


def _generate_scores(rng: random.Random) -> list[dict]:
    """Generate cohorts of 1 to 90 donors covering tied, constant and extreme scores, a single class and a single split."""
    scorers = {
        "logreg": lambda actual, noise: 0.3 * actual + 0.7 * noise,
        "twin": lambda actual, noise: (0.3 * actual + 0.7 * noise) ** 2,
        "boosted": lambda actual, noise: rng.choice(
            [0.0, 0.0, 0.0, 0.0, 0.01, 0.1, 0.3, 0.7, 0.99, 1.0]
        ),
        "constant": lambda actual, noise: 0.25,
        "perfect": lambda actual, noise: actual,
    }
    all_splits = ["train", "oot"]
    cohort_specs = [
        (
            "classification",
            "large",
            90,
            [0.0, 0.0, 1.0],
            ["logreg", "boosted", "constant", "perfect"],
            all_splits,
        ),
        ("classification", "alike", 41, [0.0, 1.0], ["logreg", "twin"], all_splits),
        ("classification", "few", 7, [0.0, 1.0], ["logreg", "twin"], all_splits),
        ("classification", "few", 7, [0.0, 1.0], ["boosted"], ["train"]),
        ("classification", "single", 1, [1.0], ["logreg"], all_splits),
        ("classification", "silent", 25, [0.0], ["logreg", "boosted"], all_splits),
        ("classification", "untrained", 21, [0.0, 1.0], ["boosted"], ["oot"]),
        (
            "regression",
            "large",
            50,
            [0.0, 0.0, 25.0, 900.5],
            ["logreg", "constant", "perfect"],
            all_splits,
        ),
        ("regression", "flat", 5, [0.1], ["constant", "perfect"], all_splits),
        ("regression", "single", 1, [0.0], ["perfect"], all_splits),
    ]
    scores = []
    for task, cohort, size, outcomes, models, splits in cohort_specs:
        for split in splits:
            for donor_id in range(size):
                actual, noise = rng.choice(outcomes), rng.random()
                base_row = {
                    "donor_id": donor_id,
                    "task": task,
                    "cohort": cohort,
                    "split": split,
                    "actual": actual,
                }
                donor_models = (
                    models[:1] if (donor_id, split) == (3, "train") else models
                )
                scores += [
                    base_row
                    | {"model": name, "predicted": scorers[name](actual, noise)}
                    for name in donor_models
                ]
    return scores
