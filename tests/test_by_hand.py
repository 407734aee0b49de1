"""Check each job family against hand-computed results on a few synthetic rows. The as-of date is 2023-11-26."""

from datetime import date, datetime
from decimal import Decimal

from almoner.extracts.queries import extract_site_days
from almoner.features.queries import features_availability
from almoner.labels.queries import labels_email, labels_monthly
from tests.support import assert_same_rows, make_gift_rows, write_warehouse


def test_email_labels(spark, tmp_path):
    engaged_at = datetime(2024, 6, 1)
    emails = [
        # Sent before the as-of date: still 25 November in New York.
        {
            "email_id": 1,
            "sent_at": datetime(2023, 11, 26, 4),
            "last_clicked_at": engaged_at,
            "is_campaign_email": True,
        },
        # The next campaign email has duplicate rows, from before and after it was opened.
        {"email_id": 2, "sent_at": datetime(2023, 12, 1), "is_campaign_email": True},
        {
            "email_id": 2,
            "sent_at": datetime(2023, 12, 1),
            "is_campaign_email": True,
            "last_opened_at": engaged_at,
        },
        {
            "email_id": 3,
            "sent_at": datetime(2023, 12, 2),
            "last_opened_at": engaged_at,
            "last_clicked_at": engaged_at,
        },
        {
            "email_id": 4,
            "sent_at": datetime(2023, 12, 3),
            "unsubscribed_at": datetime(2024, 2, 24, 4),
        },
        # Boundary cases: the last hour of the 90-day window and the first hour after it.
        {"email_id": 5, "sent_at": datetime(2024, 2, 24, 4)},
        {
            "email_id": 6,
            "sent_at": datetime(2024, 2, 24, 5),
            "last_opened_at": engaged_at,
        },
    ]
    emails = [email | {"user_id": 1} for email in emails] + [
        emails[0] | {"user_id": 2},
        emails[1] | {"user_id": 9},
    ]
    folder = write_warehouse(
        tmp_path, emails=emails, persons=[{"person_id": 1}, {"person_id": 2}]
    )
    assert sorted(labels_email(spark, folder).collect()) == [
        (1, 2 / 4, 1 / 4, 1, 0, 1),
        (2, 0, 0, 0, 0, 0),
    ]


def test_monthly_labels(spark, tmp_path):
    persons = [
        {
            "person_id": 1,
            "first_joined_at": datetime(2023, 1, 5),
            "last_retired_at": datetime(2024, 3, 5),
        },
        {"person_id": 2, "first_joined_at": datetime(2024, 4, 5, 12)},
    ]
    charges = [
        (1, 2023, 10, 10),
        (1, 2023, 11, 10),
        (1, 2023, 12, 15),
        (1, 2024, 1, 25),
    ]
    charges += [(2, 2024, 4, 8), (2, 2024, 6, 8)]
    payments = [
        {
            "donor_id": donor_id,
            "event_type": 1,
            "created_at": datetime(year, month, 5, 12),
            "amount": Decimal(amount),
        }
        for donor_id, year, month, amount in charges
    ]
    result_df = labels_monthly(
        spark, write_warehouse(tmp_path, persons=persons, recurring_payments=payments)
    )
    # Labels: started within 90 days, started within 365 days, churned, six-month dollar total, upgraded, downgraded.
    assert sorted(result_df.collect()) == [
        (1, 0, 0, 1, 40, 1, 0),
        (2, 0, 1, 0, 8, 0, 0),
    ]


def test_site_days(spark, tmp_path):
    columns = "session_id start_time duration_in_minutes utm_source utm_medium device_type city landing_page".split()
    rows = [
        (
            1,
            "2024-08-01 09:00:00",
            "2.5",
            "news",
            "email",
            "Desktop",
            "Albany",
            "/Project/7",
        ),
        (
            1,
            "2024-08-01T09:05:00",
            "soon",
            None,
            None,
            "Desktop",
            "Troy",
            "/donors/givingCart.html",
        ),
        (2, "2024-08-01 23:00:00", "4", None, None, "Mobile", "", "/project/8"),
        (3, "yesterday", "9", None, None, "Tablet", "Rome", "/project/9"),
        (4, "2024-06-30 23:59:59", "9", None, None, "Tablet", "Rome", "/project/9"),
    ]
    folder = write_warehouse(
        tmp_path,
        web_sessions=[dict(zip(columns, row), web_user_id=5) for row in rows],
        web_users=[
            {"web_user_id": 5, "person_id": 1, "joined_at": "2024-07-22 10:00:00"}
        ],
        persons=[{"person_id": 1}],
    )
    expected = {
        "activity_date": date(2024, 8, 1),
        "tenure_days": 10,
        "city": "Troy",
        "sessions_day": 2,
    }
    expected |= {
        "duration_sum_min": 6.5,
        "share_email": 0.5,
        "share_unattributed": 0.5,
        "device_type": "Mobile",
    }
    expected |= {
        "project_page_visits_day": 2,
        "cart_visits_day": 1,
        "came_from_campaign": 0,
    }
    assert [
        row.asDict()
        for row in extract_site_days(spark, folder).select(*expected).collect()
    ] == [expected]


def test_availability(spark, tmp_path):
    def make_recipient_fields(recipient_id):
        return {"school_id": recipient_id, "teacher_id": recipient_id}

    def make_project(school_id, teacher_id, approved_month_day, funded_month_day):
        dates = {
            "approved_at": datetime(2023, *approved_month_day, 12),
            "funded_at": datetime(2023, *funded_month_day, 12),
        }
        return {
            "project_id": school_id,
            "school_id": school_id,
            "teacher_id": teacher_id,
        } | dates

    gift_date = date(2023, 1, 1)
    folder = write_warehouse(
        tmp_path,
        gifts=make_gift_rows(
            (1, gift_date, 9.0, make_recipient_fields(7)),
            (1, gift_date, 5.0, make_recipient_fields(8)),
            (2, gift_date, 5.0, make_recipient_fields(8)),
            (3, gift_date, 5.0),
        ),
        persons=[
            {"person_id": teacher_id, "is_teacher": True} for teacher_id in (7, 8)
        ],
        # Boundary cases: open on the last day of the horizon, approved the day after it ends, funded the day before it starts.
        projects=[
            make_project(7, 8, (12, 3), (12, 9)),
            make_project(8, 7, (12, 4), (12, 9)),
            make_project(9, 7, (1, 1), (11, 25)),
        ],
    )
    assert_same_rows(
        features_availability(spark, folder).collect(),
        [(1, 1, 0), (2, 0, 1), (3, 0, 0)],
    )
