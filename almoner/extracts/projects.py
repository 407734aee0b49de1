"""Lifecycle dates of standard classroom projects."""

from datetime import date

from pyspark.sql import DataFrame

from almoner.functions.dates import local_date, utc_midnight
from almoner.operators.salting import Salting

MIN_POSTED_DATE = date(2021, 7, 1)

# Schools in Puerto Rico are outside the programme that is modelled.
IN_EXCLUDED_STATE = "upper(school_state) = 'PR'"


def project_dates(
    projects: DataFrame, persons: DataFrame, min_posted_date: date = MIN_POSTED_DATE
) -> DataFrame:
    """Return local posted, funded and expiration dates, excluding placeholder projects and essentials lists."""
    standard_projects = projects.filter(f"""
        project_id > 0
        AND approved_at >= {utc_midnight(min_posted_date)}
        AND is_essentials_list IS NOT TRUE
        AND ({IN_EXCLUDED_STATE}) IS NOT TRUE""")
    teachers = persons.filter("is_teacher").selectExpr(
        "person_id AS teacher_id", "person_id"
    )
    salting = Salting.of(standard_projects, ["teacher_id"], "project_id")
    return salting.join(standard_projects, teachers, "teacher_id", "left").selectExpr(
        "school_id",
        "person_id AS teacher_id",
        "project_id",
        f"{local_date('approved_at')} AS project_last_posted_date",
        f"{local_date('funded_at')} AS project_funded_date",
        f"{local_date('expired_at')} AS project_expiration_date",
    )
