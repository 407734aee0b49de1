"""Helpers for building small synthetic corpora."""

import random
import string

from almoner.operators.frames import create_small_frame
from almoner.settings import BROADCAST_ROWS_SETTING, HOT_ROWS_SETTING

ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

# Column names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "row",
    "words",
    "key",
    "band",
    "start",
    "data",
    "text_hash",
    "score",
    "kept",
    "n_lines",
    "_salt",
    "a.b",
)

# Force small inputs through the code paths used for large tables.
LARGE_DATA_SETTINGS = {
    BROADCAST_ROWS_SETTING: -1,
    HOT_ROWS_SETTING: 8,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n",
    "\n\n",
    "one",
    "ÉÉ É é İ Σ. 😀\x00x",
    "12 34 !!",
)


def words(seed: object, count: int) -> list[str]:
    rng = random.Random(str(seed))
    return [
        "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 7)))
        for _ in range(count)
    ]


def generate_text(seed: object, count: int) -> str:
    return " ".join(words(seed, count))


def with_conflicting_columns(df):
    return df.selectExpr("*", *(f"'extra' AS `{name}`" for name in CONFLICTING_COLUMNS))


def documents(spark, rows, partitions: int = 3):
    """Build a DataFrame from `(doc_id, text)` pairs, with extra columns to expose name collisions."""
    return with_conflicting_columns(
        create_small_frame(spark, rows, "doc_id long, text string").repartition(
            partitions
        )
    )


def to_sorted_tuples(rows) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)
