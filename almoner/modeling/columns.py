"""Identify which columns of a donor table can be used as model features."""

from collections.abc import Sequence
from fnmatch import fnmatchcase

from pyspark.sql import DataFrame

from almoner.labels.imputation import LABEL_PREFIX

KEY_COLUMNS = ("split", "as_of", "donor_id")
NUMERIC, CATEGORICAL = "numeric", "categorical"

# Email volume reflects past campaign targeting more than donor behavior.
EMAIL_VOLUME_FEATURES = ("days_since_last_email_sent", "emails_*", "email_click_rate_*")


def column_roles(donors: DataFrame, excluded: Sequence[str] = ()) -> dict[str, str]:
    """Classify each column as key, label, date, excluded, categorical or numeric. Exclusions may use `*` wildcards."""

    def get_role(name: str, dtype: str) -> str:
        if name in KEY_COLUMNS:
            return "key"
        if name.startswith(LABEL_PREFIX):
            return "label"
        if dtype.startswith(("date", "timestamp")):
            return "date"
        if any(fnmatchcase(name, pattern) for pattern in excluded):
            return "excluded"
        return CATEGORICAL if dtype == "string" else NUMERIC

    return {name: get_role(name, dtype) for name, dtype in donors.dtypes}


def feature_columns(donors: DataFrame, excluded: Sequence[str] = ()) -> list[str]:
    """Return the numeric and categorical columns. All labels are excluded because they leak future information."""
    return [
        name
        for name, role in column_roles(donors, excluded).items()
        if role in (NUMERIC, CATEGORICAL)
    ]


def split_by_type(
    donors: DataFrame, features: Sequence[str]
) -> tuple[list[str], list[str]]:
    """Split `features` into numeric and categorical lists, preserving order."""
    dtypes = dict(donors.dtypes)
    categorical = [name for name in features if dtypes[name] == "string"]
    return [name for name in features if name not in categorical], categorical
