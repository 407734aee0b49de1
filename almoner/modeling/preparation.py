"""Feature preprocessing: impute and standardise numeric columns, and one-hot encode categorical ones.

MLlib's built-in stages use approximate medians and sample standard deviations, and scan the data once
per stage and fold. This module computes exact statistics for all columns and folds with a single sort.

Each row stores one index per categorical column, regardless of cardinality. Only the model and
the preprocessor grow with the number of categories.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from functools import cached_property
from itertools import accumulate

from pyspark.ml.feature import OneHotEncoder, StringIndexerModel, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from almoner.functions.sql import literal, sql_literals, quoted
from almoner.modeling.columns import split_by_type
from almoner.operators.concurrency import run_concurrently
from almoner.operators.frames import with_expressions, melt, require_columns, summarize
from almoner.operators.ordering import distribution, quantile_position, value_at

MISSING_CATEGORY = "missing"

# Features are stored in two forms: arrays of numeric values and category indices, and a single vector for MLlib.
PREPARED_COLUMNS = ("input_numbers", "input_places", "features")


@dataclass(frozen=True)
class Scaling:
    """The median used to impute a numeric column, and the column's mean and scale after imputation."""

    median: float
    mean: float
    scale: float


@dataclass(frozen=True)
class ModelInput:
    name: str
    training_mean: float
    scale: float | None


@dataclass(frozen=True)
class Preparation:
    """A fitted preprocessor holding the scaling parameters and relative category frequencies of the training data."""

    scalings: Mapping[str, Scaling]
    categories: Mapping[str, Mapping[str, float]]

    @cached_property
    def inputs(self) -> list[ModelInput]:
        """The encoded features in vector order. A category unseen in training is encoded as all zeros."""
        return [
            ModelInput(f"num__{name}", 0.0, scaling.scale)
            for name, scaling in self.scalings.items()
        ] + [
            ModelInput(f"cat__{name}_{value}", frequency, None)
            for name, frequencies in self.categories.items()
            for value, frequency in frequencies.items()
        ]

    def with_vector(self, donors: DataFrame) -> DataFrame:
        """Add `PREPARED_COLUMNS`. Features are resolved by name, and unseen categories get index -1."""
        require_columns(
            donors.columns, [*self.scalings, *self.categories], "the model's input"
        )
        scaled_values = ", ".join(
            f"(coalesce({_numeric_expr(name)}, {literal(s.median)}) - {literal(s.mean)}) * {literal(1 / s.scale)}"
            for name, s in self.scalings.items()
        )
        known_categories = {
            name: list(frequencies)
            for name, frequencies in self.categories.items()
            if frequencies
        }
        indexed_df, code_cols = with_category_codes(donors, known_categories)
        sizes = dict(zip(code_cols, map(len, known_categories.values()), strict=True))
        offsets = accumulate(sizes.values(), initial=len(self.scalings))
        indices = ", ".join(
            f"IF({col} < {sizes[col]}, {offset} + {col}, -1)"
            for col, offset in zip(code_cols, offsets)
        )
        df = indexed_df.selectExpr(
            "*",
            f"CAST(array({scaled_values}) AS ARRAY<DOUBLE>) AS input_numbers",
            f"CAST(array({indices}) AS ARRAY<INT>) AS input_places",
        )
        keep_cols = [quoted(name) for name in donors.columns if name != "features"]
        # Replace the ML attribute metadata so that MLlib's trees treat every feature as continuous.
        vector = F.col("_vector").alias("features", metadata={"prepared": True})
        return _with_sparse_vector(df, len(self.scalings), sizes).select(
            *keep_cols, *PREPARED_COLUMNS[:2], vector
        )

    def with_values(self, donors: DataFrame) -> DataFrame:
        """Add all encoded features as the array column `input_values`."""
        return (
            self.with_vector(donors)
            .withColumn("input_values", vector_to_array(F.col("features")))
            .drop(*PREPARED_COLUMNS)
        )

    def long_values(self, donors: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
        """Unpivot the encoded features to long format, with one (`feature`, `value`) row per donor row and feature."""
        names = f"CAST(array({sql_literals(model_input.name for model_input in self.inputs)}) AS ARRAY<STRING>)"
        exploded_df = self.with_values(donors).selectExpr(
            *keep_cols, "posexplode(input_values) AS (input, value)"
        )
        return exploded_df.selectExpr(*keep_cols, f"{names}[input] AS feature", "value")

    def to_json(self) -> dict:
        return asdict(self)

    @classmethod
    def from_json(cls, content: Mapping) -> "Preparation":
        return cls(
            {name: Scaling(**scaling) for name, scaling in content["scalings"].items()},
            content["categories"],
        )


def with_category_codes(
    df: DataFrame, categories: Mapping[str, Sequence[str]]
) -> tuple[DataFrame, list[str]]:
    """Index each categorical column and return the DataFrame and the new column names.

    Unseen values get an index equal to the column's number of categories.
    """
    if not categories:
        return df, []
    text_cols, code_cols = (
        [f"_{kind}_{index}" for index in range(len(categories))]
        for kind in ("text", "code")
    )
    imputed_df = df.selectExpr(
        "*",
        *(
            f"{_category_expr(name)} AS {col}"
            for name, col in zip(categories, text_cols)
        ),
    )
    indexer = StringIndexerModel.from_arrays_of_labels(
        list(map(list, categories.values())), text_cols, code_cols, "keep"
    )
    # MLlib pads all label lists to the longest and indexes unseen values after the padding, so clamp the codes.
    clamped_codes = {
        col: f"least({col}, {len(values)})"
        for col, values in zip(code_cols, categories.values())
    }
    return (
        with_expressions(indexer.transform(imputed_df), clamped_codes).drop(*text_cols),
        code_cols,
    )


def _with_sparse_vector(
    df: DataFrame, num_dense: int, cardinalities: Mapping[str, int]
) -> DataFrame:
    """Add `_vector`, containing `input_numbers` followed by the one-hot encoding of each category code column."""
    dense = array_to_vector(F.col("input_numbers"))
    if not cardinalities:
        return df.withColumn("_vector", dense)
    # Size metadata saves MLlib's stages a scan of the data. `dropLast` drops the code for unseen values.
    annotated_df = df.select(
        "*",
        dense.alias("_dense", metadata={"ml_attr": {"num_attrs": num_dense}}),
        *(
            F.col(col).alias(
                f"{col}_sized",
                metadata={"ml_attr": {"type": "nominal", "num_vals": size + 1}},
            )
            for col, size in cardinalities.items()
        ),
    )
    ohe_cols = [f"{col}_flags" for col in cardinalities]
    encoder = OneHotEncoder(
        inputCols=[f"{col}_sized" for col in cardinalities],
        outputCols=ohe_cols,
        dropLast=True,
    )
    assembler = VectorAssembler(
        inputCols=["_dense"] * bool(num_dense) + ohe_cols,
        outputCol="_vector",
        handleInvalid="keep",
    )
    return assembler.transform(encoder.fit(annotated_df).transform(annotated_df))


def fit_preprocessor(train_df: DataFrame, features: Sequence[str]) -> Preparation:
    return fit_preprocessors(train_df, features, ["true"])[0]


def fit_preprocessors(
    train_df: DataFrame, features: Sequence[str], predicates: Sequence[str]
) -> list[Preparation]:
    """Fit one preprocessor per SQL predicate, using only the rows that match it."""
    numeric, categorical = split_by_type(train_df, features)
    flags = [f"_in_{index}" for index in range(len(predicates))]
    flagged_df = train_df.selectExpr(
        "*",
        *(f"{expr} AS {name}" for expr, name in zip(predicates, flags, strict=True)),
    )
    scalings, categories = run_concurrently(
        train_df.sparkSession,
        lambda: _fit_scalings(flagged_df, numeric, flags),
        lambda: compute_category_frequencies(flagged_df, categorical, flags),
    )
    return [Preparation(scalings[subset], categories[subset]) for subset in flags]


def compute_category_frequencies(
    df: DataFrame, columns: Sequence[str], subsets: Sequence[str]
) -> dict[str, dict[str, dict[str, float]]]:
    """Return relative frequencies, sorted by category, for each boolean subset column and categorical column."""
    counts = []
    if columns:
        stack_args = ", ".join(
            f"{literal(name)}, {_category_expr(name)}" for name in columns
        )
        long_df = df.selectExpr(
            *subsets, f"stack({len(columns)}, {stack_args}) AS (feature, category)"
        )
        count_exprs = {subset: f"count_if({subset})" for subset in subsets}
        counts = summarize(long_df, ["feature", "category"], count_exprs).collect()

    def get_frequencies(subset: str, name: str) -> dict[str, float]:
        category_counts = {
            row.category: row[subset]
            for row in counts
            if row.feature == name and row[subset]
        }
        total = sum(category_counts.values())
        return {
            category: category_counts[category] / total
            for category in sorted(category_counts)
        }

    return {
        subset: {name: get_frequencies(subset, name) for name in columns}
        for subset in subsets
    }


def _fit_scalings(
    df: DataFrame, columns: Sequence[str], subsets: Sequence[str]
) -> dict[str, dict[str, Scaling]]:
    """Compute scaling parameters for each subset, skipping columns that are entirely null in that subset."""
    if not columns:
        return {subset: {} for subset in subsets}
    long_df = melt(df, subsets, dict(enumerate(map(_numeric_expr, columns))), "feature")

    def aggregate_by_feature(
        source_df: DataFrame, aggregates: Mapping[str, str]
    ) -> dict:
        return {
            row.feature: row
            for row in summarize(source_df, ["feature"], aggregates).collect()
        }

    def moments_expr(subset: str) -> str:
        value = f"IF({subset}, value, NULL)"
        return f"""struct(
            count_if({subset}) AS size, count({value}) AS known, avg({value}) AS mean, var_pop({value}) AS variance)"""

    medians, moments = run_concurrently(
        df.sparkSession,
        lambda: aggregate_by_feature(
            distribution(
                long_df,
                ["feature"],
                {subset: f"count_if({subset})" for subset in subsets},
            ),
            {subset: value_at(quantile_position(0.5), subset) for subset in subsets},
        ),
        lambda: aggregate_by_feature(
            long_df, {subset: moments_expr(subset) for subset in subsets}
        ),
    )
    return {
        subset: {
            name: _compute_imputed_scaling(
                medians[index][subset], *moments[index][subset]
            )
            for index, name in enumerate(columns)
            if index in medians and medians[index][subset] is not None
        }
        for subset in subsets
    }


def _compute_imputed_scaling(
    median: float, num_rows: int, num_non_null: int, mean: float, variance: float
) -> Scaling:
    """Derive the mean and scale after median imputation from the statistics of the non-null values."""
    null_fraction = 1 - num_non_null / num_rows
    imputed_mean = mean + null_fraction * (median - mean)
    stddev = math.sqrt(
        (1 - null_fraction) * (variance + null_fraction * (median - mean) ** 2)
    )
    is_constant = stddev <= 1e-13 * abs(imputed_mean)
    return Scaling(median, imputed_mean, 1.0 if is_constant else stddev)


def _numeric_expr(column: str) -> str:
    return f"nanvl(double({quoted(column)}), NULL)"


def _category_expr(column: str) -> str:
    return f"coalesce({quoted(column)}, '{MISSING_CATEGORY}')"
