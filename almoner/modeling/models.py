"""Fitted models: training, calibrating, blending, scoring, saving and loading."""

from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace

from pyspark.ml import Model
from pyspark.sql import DataFrame, SparkSession

from almoner.functions.sql import literal, quoted
from almoner.modeling.calibration import ISOTONIC, Calibration
from almoner.modeling.learners import LEARNERS, Learner
from almoner.modeling.preparation import PREPARED_COLUMNS, Preparation
from almoner.modeling.training_data import TrainingData, TrainingSet, actual
from almoner.operators.concurrency import map_concurrently
from almoner.operators.frames import require_columns
from almoner.sources.folders import join_path
from almoner.sources.tables import VersionedFolder


@dataclass(frozen=True)
class EnsembleMember:
    """A fitted model with its preprocessor and optional calibration."""

    learner: Learner
    preparation: Preparation
    model: Model
    calibration: Calibration | None = None
    weight: float = 1.0

    def score_prepared(
        self, prepared_df: DataFrame, output_col: str = "predicted"
    ) -> DataFrame:
        """Score preprocessed rows, replacing `PREPARED_COLUMNS` with the prediction column."""
        scored = self.model.transform(prepared_df).withColumn(
            "_score", self.learner.predicted()
        )
        if self.calibration is not None:
            scored = self.calibration.apply(scored, "_score")
        return scored.drop(
            *PREPARED_COLUMNS, "rawPrediction", "probability", "prediction"
        ).withColumnRenamed("_score", output_col)


@dataclass(frozen=True)
class FittedModel:
    """A weighted-average ensemble. Predicts null if it has no members, e.g. when training data was insufficient."""

    features: Sequence[str]
    members: Sequence[EnsembleMember] = ()

    def score(self, donors: DataFrame, *keep_exprs: str) -> DataFrame:
        """Return `keep_exprs` and `predicted` for each row, in a single scan without a shuffle."""
        require_columns(donors.columns, self.features, "the table to score")
        keep_cols = donors.selectExpr(*keep_exprs).columns if keep_exprs else []
        donors = donors.selectExpr(
            *keep_exprs,
            *(quoted(name) for name in self.features if name not in keep_cols),
        )
        terms = []
        for index, member in enumerate(self.members):
            donors = member.score_prepared(
                member.preparation.with_vector(donors), f"_member_{index}"
            )
            terms.append(f"{literal(member.weight)} * _member_{index}")
        total_weight = " + ".join(literal(member.weight) for member in self.members)
        prediction_expr = (
            f"({' + '.join(terms)}) / ({total_weight})"
            if terms
            else "CAST(NULL AS DOUBLE)"
        )
        return donors.selectExpr(
            *map(quoted, keep_cols), f"{prediction_expr} AS predicted"
        )

    def predictions(self, donors: DataFrame, label: str) -> DataFrame:
        return self.score(donors, "split", "donor_id", actual(label))

    def save(self, spark: SparkSession, folder: str, **notes: object) -> None:
        """Save the model, feature list and notes. The previous version stays current until the write completes."""
        versions = VersionedFolder(spark, folder)
        version, models_by_path = versions.next_name(), {}
        for index, member in enumerate(self.members):
            models_by_path[join_path(folder, version, f"model_{index}")] = member.model
            if member.calibration:
                models_by_path[join_path(folder, version, f"calibration_{index}")] = (
                    member.calibration.model
                )
        map_concurrently(
            spark,
            lambda path: models_by_path[path].write().session(spark).save(path),
            models_by_path,
        )
        member_metadata = [
            {
                "learner": member.learner.kind,
                "settings": asdict(member.learner),
                "calibration": member.calibration and member.calibration.method,
                "weight": member.weight,
                "preparation": member.preparation.to_json(),
            }
            for member in self.members
        ]
        versions.commit(
            version, features=list(self.features), members=member_metadata, notes=notes
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "FittedModel":
        metadata = VersionedFolder(spark, folder).current()

        def load_member(index: int) -> EnsembleMember:
            entry = metadata["members"][index]
            path = join_path(folder, metadata["version"])
            learner = LEARNERS[entry["learner"]](**entry["settings"])
            return EnsembleMember(
                learner,
                Preparation.from_json(entry["preparation"]),
                learner.model_class.load(join_path(path, f"model_{index}")),
                entry["calibration"]
                and Calibration.load(
                    join_path(path, f"calibration_{index}"), entry["calibration"]
                ),
                entry["weight"],
            )

        return cls(
            metadata["features"],
            map_concurrently(spark, load_member, range(len(metadata["members"]))),
        )


def fit_member(learner: Learner, data: TrainingSet) -> EnsembleMember:
    return EnsembleMember(learner, data.preparation, learner.fit(data))


def train(learner: Learner, data: TrainingData) -> FittedModel:
    """Fit one model on all training rows."""
    return FittedModel(
        data.features,
        [fit_member(learner, data.whole)] if learner.can_learn_from(data.whole) else [],
    )


def train_calibrated(
    learner: Learner, data: TrainingData, method: str = ISOTONIC
) -> FittedModel:
    """Fit an averaging ensemble with one member per fold, trained on the other folds and calibrated on that one.

    Every fold needs both classes, so the ensemble is empty if either class has fewer rows than there are folds.
    """
    full_set = data.whole
    if min(full_set.positives, full_set.size - full_set.positives) < len(data.folds):
        return FittedModel(data.features)

    def fit_calibrated_member(fold: TrainingSet) -> EnsembleMember:
        member = fit_member(learner, fold)
        return replace(
            member,
            calibration=Calibration.fit(member.score_prepared(fold.held_out), method),
        )

    return FittedModel(
        data.features,
        map_concurrently(full_set.rows.sparkSession, fit_calibrated_member, data.folds),
    )


def blend(models: Sequence[FittedModel], weights: Sequence[float]) -> FittedModel:
    """Combine models into a weighted-average ensemble that can be scored and saved like any other model."""
    members = [
        replace(
            member,
            weight=weight
            * member.weight
            / sum(other.weight for other in model.members),
        )
        for model, weight in zip(models, weights, strict=True)
        for member in model.members
    ]
    return FittedModel(
        list(dict.fromkeys(name for model in models for name in model.features)),
        members,
    )
