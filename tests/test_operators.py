import tracemalloc

import numpy as np
import pandas as pd
import pytest
from almoner.operators.diversity import large_group_diversity, small_group_diversity
from almoner.operators.frames import (
    left_join_all,
    left_join_wide,
    materialize_lookup,
    create_small_frame,
    summarize,
)
from almoner.operators.hot_keys import (
    HotKeys,
    OrderStatistic,
    find_hot_keys,
    median,
    summarize_large_groups,
    summarize_small_groups,
)
from almoner.operators.isotonic import apply_isotonic, fit_isotonic
from almoner.operators.ordering import (
    distribution,
    with_positions,
    quantile_position,
    with_running_totals,
    value_at,
)
from almoner.operators.salting import Salting
from almoner.settings import BROADCAST_ROWS_SETTING, HOT_ROWS_SETTING
from tests import brute_force
from tests.support import NO_COALESCE_CONF, assert_same_rows, index_by_key, settings

SMALL_ARROW_BATCH_CONF = {"spark.sql.execution.arrow.maxRecordsPerBatch": 17}


@pytest.fixture(scope="module")
def table() -> pd.DataFrame:
    """Build skewed data with many ties: group 0 has most rows, group 8 only nulls and group 9 a single row."""
    rng = np.random.default_rng(3)
    groups = np.concatenate([rng.choice(4, 500, p=[0.7, 0.2, 0.07, 0.03]), [8, 8, 9]])
    values = np.where(
        (rng.random(len(groups)) < 0.1) | (groups == 8),
        np.nan,
        rng.integers(-20, 60, len(groups)) / 4,
    )
    values[-1] = 2.5
    return pd.DataFrame(
        {
            "id": np.arange(len(groups)),
            "g": groups,
            "value": values,
            "w": rng.integers(0, 5, len(groups)),
        }
    )


@pytest.fixture(scope="module")
def rows(spark, table):
    return (
        spark.createDataFrame(table)
        .selectExpr("id", "g", "nanvl(value, NULL) AS value", "w")
        .repartition(5)
    )


@pytest.fixture(autouse=True)
def many_slices(spark):
    with settings(spark, NO_COALESCE_CONF):
        yield


def test_running_totals_accumulate_across_partitions(rows, table):
    result = (
        with_running_totals(rows, ["g"], ["0 - id"], ["w"])
        .toPandas()
        .set_index("id")
        .sort_index()
    )
    assert (
        result.w_upto.tolist()
        == table[::-1].groupby("g").w.cumsum().sort_index().tolist()
    )
    assert result.w_total.tolist() == table.groupby("g").w.transform("sum").tolist()


def test_ranking_distributes_large_group_evenly_across_partitions(spark):
    ranked_df = with_positions(
        spark.range(40_000).selectExpr("0 AS g", "id"), ["g"], ["id"]
    )
    ranked_pdf = ranked_df.selectExpr(
        "id", "position", "spark_partition_id() AS task"
    ).toPandas()
    assert ranked_pdf.position.equals(ranked_pdf.id)
    assert ranked_pdf.task.value_counts(normalize=True).max() < 0.2


def test_positions_treat_null_keys_as_one_group(rows, table):
    ranked_pdf = (
        with_positions(rows.selectExpr("id", "nullif(g, 0) AS g"), ["g"], ["id"])
        .toPandas()
        .sort_values("id")
    )
    assert ranked_pdf.position.tolist() == table.groupby("g").cumcount().tolist()
    assert (
        ranked_pdf.group_size.tolist()
        == table.groupby("g").id.transform("size").tolist()
    )


def test_computes_quantiles_of_multiple_subsets_from_one_sort(rows, table):
    distribution_df = distribution(
        rows, ["g"], {"n": "count(1)", "heavy": "count_if(w > 3)"}
    )
    aliases = {
        (count_col, q): f"{count_col}_{int(q * 100)}"
        for count_col in ("n", "heavy")
        for q in (0.0, 0.25, 0.5, 1.0)
    }
    quantile_exprs = {
        name: value_at(quantile_position(q), count_col)
        for (count_col, q), name in aliases.items()
    }
    result = index_by_key(summarize(distribution_df, ["g"], quantile_exprs), "g")
    assert set(result) == {0, 1, 2, 3, 9}
    for (count_col, q), name in aliases.items():
        for group, row in result.items():
            expected = table[
                (table.g == group) & ((table.w > 3) | (count_col == "n"))
            ].value.quantile(q)
            assert row[name] == (None if np.isnan(expected) else expected)


@pytest.mark.parametrize(
    "hot", [None, "(g IN (0, 8))", "(g IS NOT NULL)"], ids=["none", "some", "all"]
)
def test_order_statistics_are_independent_of_hot_key_split(rows, table, hot):
    measures = {
        "middle": median("value"),
        "n": "count(1)",
        "second": OrderStatistic("w", "1", "int"),
    }
    non_hot_df, hot_df = HotKeys("g", hot).split(rows)
    result = summarize_small_groups(non_hot_df, ["g"], measures)
    if hot:
        result = result.unionByName(summarize_large_groups(hot_df, ["g"], measures))
    assert result.dtypes == [
        ("g", "bigint"),
        ("middle", "double"),
        ("n", "bigint"),
        ("second", "int"),
    ]
    expected = {
        g: (
            g,
            None if g == 8 else group_pdf.value.median(),
            len(group_pdf),
            None if g == 9 else sorted(group_pdf.w)[1],
        )
        for g, group_pdf in table.groupby("g")
    }
    assert {g: tuple(row) for g, row in index_by_key(result, "g").items()} == expected


def test_hot_keys_are_detected_by_row_count(spark, rows):
    assert find_hot_keys(rows, "g") == HotKeys("g", None)
    with settings(spark, {HOT_ROWS_SETTING: 60}):
        assert find_hot_keys(rows, "g") == HotKeys("g", "(g IN (0, 1))")


@pytest.mark.parametrize("broadcast_rows", [0, 1_000_000])
def test_split_preserves_non_hot_keys_when_hot_keys_exceed_in_list_limit(
    spark, broadcast_rows
):
    df = spark.range(36_100).selectExpr("IF(id < 36000, id DIV 3, id) AS g", "id")
    with settings(spark, {HOT_ROWS_SETTING: 2, BROADCAST_ROWS_SETTING: broadcast_rows}):
        non_hot_df, hot_df = find_hot_keys(df, "g").split(df)
        assert (
            non_hot_df.count(),
            hot_df.count(),
            non_hot_df.columns,
            hot_df.columns,
        ) == (100, 36_000, df.columns, df.columns)


def test_gather_spreads_only_hot_keys_across_partitions(rows):
    result = (
        HotKeys("g", "(g IN (0))")
        .gather(rows, "id")
        .selectExpr("g", "spark_partition_id() AS task")
        .toPandas()
    )
    assert result.groupby("g").task.nunique().to_dict() == {
        0: 8,
        1: 1,
        2: 1,
        3: 1,
        8: 1,
        9: 1,
    }


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, rows, how):
    facts_df = rows.selectExpr("nullif(g, 1) AS g", "id")
    lookup_df = create_small_frame(
        spark,
        [(0, "a"), (0, "b"), (2, "c"), (7, "d"), (None, "e")],
        "g bigint, name string",
    )
    manual_salting = Salting({"g": {0: 4, 2: 2}}, "id")
    for salting in (
        Salting.of(facts_df, ["g"], "id"),
        manual_salting,
        Salting.of(facts_df.limit(0), ["g"], "id"),
    ):
        assert_same_rows(
            salting.join(facts_df, lookup_df, "g", how).collect(),
            facts_df.join(lookup_df, "g", how).collect(),
        )


@pytest.mark.parametrize(
    ("key", "row"),
    [("7", "id"), ("NULL", "id"), ("7", "0")],
    ids=["value", "null", "copies"],
)
def test_salted_join_distributes_skewed_key_across_partitions(spark, key, row):
    facts_df = spark.range(0, 30_000, 1, 40).selectExpr(
        f"IF(id % 3 = 0, {key}, id) AS k", f"{row} AS row"
    )
    with settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.shuffle.partitions": 16,
        },
    ):
        joined_df = Salting.of(facts_df, ["k"], "row").join(
            facts_df, spark.range(100).toDF("k"), "k", "left"
        )
        partition_ids = (
            joined_df.selectExpr("spark_partition_id() AS task").toPandas().task
        )
    assert len(partition_ids) == 30_000
    assert partition_ids.value_counts(normalize=True).max() < 0.15


def test_keys_are_salted_by_row_count_not_relative_frequency(spark):
    key_expr = "CASE WHEN id < 5000 THEN -1 WHEN id < 100000 THEN -2 ELSE id END"
    facts_df = spark.range(1_000_000).selectExpr(f"{key_expr} AS k", "id")
    with settings(spark, {HOT_ROWS_SETTING: 2000, "spark.sql.shuffle.partitions": 20}):
        salts = Salting.of(facts_df, ["k", "id"], "id").salts
    assert salts == {"k": {-1: 4, -2: 64}, "id": {}}


def test_left_join_wide_flattens_structs_to_match_left_join_all(spark):
    base_df = spark.range(4).selectExpr("id", "id * 2 AS `a.b`")
    right_dfs = [
        spark.range(2).selectExpr("id", "'x' AS text"),
        spark.range(1, 9).selectExpr("id", "1D AS c", "2 AS d"),
    ]
    actual_df = left_join_wide(base_df, ["id"], *right_dfs)
    expected_df = left_join_all(base_df, ["id"], *right_dfs)
    assert actual_df.dtypes == expected_df.dtypes
    assert_same_rows(actual_df.collect(), expected_df.collect())


def test_entropy_is_numerically_stable_for_high_cardinality_groups(spark):
    df = spark.range(200_000).selectExpr(
        "0 AS donor", "IF(id < 50000, 0, id) AS school", "1D AS amount"
    )
    probabilities = np.array([0.25] + [1 / 200_000] * 150_000)
    for diversity in (small_group_diversity, large_group_diversity):
        entropy = (
            diversity(df, ["donor"], {"school": "school"}, "amount")
            .first()
            .school_entropy
        )
        assert entropy == pytest.approx(
            -(probabilities * np.log(probabilities + 1e-9)).sum(), abs=1e-10
        )


@pytest.mark.parametrize("diversity", [small_group_diversity, large_group_diversity])
def test_diversity_computes_distinct_counts_entropy_and_top_value(spark, diversity):
    gifts = [
        (1, 7, "a", 0.1),
        (1, 7, "a", 0.2),
        (1, 5, "", 0.3),
        (1, None, None, 9.0),
        (2, None, None, 1.0),
    ]
    df = create_small_frame(
        spark, gifts, "donor int, school bigint, topic string, amount double"
    )
    result = index_by_key(
        diversity(df, ["donor"], {"school": "school", "topic": "topic"}, "amount"),
        "donor",
    )
    assert (
        result[1].school_values,
        result[1].topic_values,
        result[1].school_top_id,
    ) == (2, 2, 5)
    assert result[1].topic_entropy == pytest.approx(np.log(3) - 2 / 3 * np.log(2))
    assert (
        result[2].school_values,
        result[2].school_entropy,
        result[2].school_top_amount,
    ) == (0, None, None)


def test_isotonic_regression_matches_max_min_formula(spark):
    rng = np.random.default_rng(8)
    predicted = np.concatenate(
        [rng.random(300), rng.integers(0, 5, 60) / 4, [0.5] * 10, rng.random(20)]
    )
    groups = np.repeat(["smooth", "tied", "flat", "backwards"], [300, 60, 10, 20])
    train_pdf = pd.DataFrame({"g": groups, "predicted": predicted})
    probabilities = np.where(train_pdf.g == "backwards", 1 - predicted, predicted)
    train_pdf["actual"] = (rng.random(len(train_pdf)) < probabilities).astype(float)
    grid = np.linspace(-0.1, 1.1, 241)
    eval_pdf = pd.concat(
        [
            train_pdf,
            *(
                pd.DataFrame({"g": g, "predicted": grid})
                for g in [*set(train_pdf.g), "new"]
            ),
        ]
    )
    with settings(spark, SMALL_ARROW_BATCH_CONF):
        blocks = fit_isotonic(spark.createDataFrame(train_pdf), ["g"])
        result = apply_isotonic(
            spark.createDataFrame(eval_pdf[["g", "predicted"]]), blocks, ["g"]
        ).toPandas()
    assert len(result) == len(eval_pdf)
    assert result[result.g == "new"].calibrated.isna().all()
    for group, group_pdf in train_pdf.groupby("g"):
        calibrated_pdf = result[result.g == group]
        expected = np.interp(
            calibrated_pdf.predicted,
            *brute_force.isotonic(group_pdf.predicted, group_pdf.actual),
        )
        assert calibrated_pdf.calibrated.to_numpy() == pytest.approx(expected)


def test_lookup_is_broadcast_only_within_row_limit(spark, rows):
    def has_broadcast_hint(lookup_df):
        return "ResolvedHint" in str(lookup_df._jdf.queryExecution().analyzed())

    with settings(spark, {BROADCAST_ROWS_SETTING: 503}):
        assert has_broadcast_hint(materialize_lookup(rows))
    with settings(spark, {BROADCAST_ROWS_SETTING: 502}):
        assert not has_broadcast_hint(materialize_lookup(rows))
