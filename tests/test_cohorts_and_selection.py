from dataclasses import replace
from datetime import date

import numpy as np
import pandas as pd
import pytest
from almoner.modeling.columns import EMAIL_VOLUME_FEATURES, column_roles
from almoner.operators.frames import create_small_frame


@pytest.fixture(scope="module")
def donors(spark):
    rows = [
        ("train", 1, 0.1 + 0.2, "Art"),
        ("train", 2, 0.304, "it's"),
        ("train", 3, 5.0, None),
        ("oot", 4, None, "Art"),
    ]
    return create_small_frame(
        spark, rows, "split string, donor_id int, amount double, topic string"
    )


@pytest.fixture(scope="module")
def planted(spark):
    """Build a synthetic dataset whose label depends on `signal`, `faint` and `topic`.

    `echo` is collinear with `signal`, and `faint` has low variance.
    """
    rng = np.random.default_rng(1)
    signal = rng.normal(size=600)
    faint = rng.normal(size=600)
    topic = rng.choice(["a", "b"], 600)
    pdf = pd.DataFrame(
        {
            "signal": signal,
            "echo": 1 - 2 * signal,
            "faint": faint / 100,
            "flat": 3.0,
            "topic": topic,
        }
    )
    labels = (signal + faint + 2 * (topic == "a") > 1).astype(float)
    return spark.createDataFrame(pdf.assign(donor_id=range(600), label_gives=labels))


def test_column_roles_separate_keys_labels_and_dates_from_features(spark):
    schema = "as_of date, joined date, label_x double, emails_sent_3m int, email_open_rate_3m double, topic string"
    df = create_small_frame(spark, [(date.today(), None, 1.0, 1, 1.0, "a")], schema)
    expected_roles = ["key", "date", "label", "excluded", "numeric", "categorical"]
    assert list(column_roles(df, EMAIL_VOLUME_FEATURES).values()) == expected_roles
