"""Build one modelling dataset per donor cohort, with labels for a configurable campaign horizon."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from almoner.defaults import CAMPAIGN_AS_OF, CAMPAIGN_DAYS
from almoner.features.timeline import with_split
from almoner.modeling.cohorts import (
    CAMPAIGN_COHORTS,
    Cohorts,
    assign_cohorts,
    check_cohorts,
    count_cohorts,
    pick_cohorts,
)
from almoner.modeling.tasks import label_columns
from almoner.plans.feature_store import Population, StoreConfig
from almoner.sources.folders import checkpoint, join_path, resolve_output_folder
from almoner.sources.tables import Table, publish
from almoner.sources.warehouse import Source

CAMPAIGN_STORE_CONFIG = StoreConfig(
    splits={
        "train": CAMPAIGN_AS_OF,
        "oot": CAMPAIGN_AS_OF.replace(year=CAMPAIGN_AS_OF.year + 1),
    },
    eligibility_months=12,
    horizon_days=CAMPAIGN_DAYS,
)
DATASET_COHORTS = (
    "all_donors",
    "teachers_active",
    "high_ltv_mid_tenure",
    "monthly_only_subscribers",
)
OVERVIEW_FEATURES = (
    "is_teacher",
    "is_monthly_only_donor",
    "lifetime_gift_count",
    "lifetime_amount",
    "tenure_years",
)


def cohort_datasets_build(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    config: StoreConfig = CAMPAIGN_STORE_CONFIG,
    cohorts: Sequence[str] | None = DATASET_COHORTS,
    definitions: Cohorts = CAMPAIGN_COHORTS,
) -> DataFrame:
    """Write all features and horizon labels, partitioned by cohort and split, and publish the cohort sizes.

    Returns the cohort members with a few overview features and their labels. Labels are null for
    donors who did not give within the horizon.
    """
    output = resolve_output_folder(spark, output)
    selected_cohorts = pick_cohorts(cohorts, definitions)
    population = Population.of(config.events(spark, source), config)
    features_df = population.features()
    check_cohorts(features_df, selected_cohorts)

    donors_df = checkpoint(
        with_split(population.with_horizon_labels(features_df), config.splits)
    )
    members_df = assign_cohorts(donors_df, selected_cohorts)
    datasets_df = Table(spark, join_path(output, "cohort_datasets")).replace(
        members_df, ["cohort", "split"]
    )
    publish(count_cohorts(donors_df, selected_cohorts), output, "cohort_sizes")
    return datasets_df.select(
        "cohort", "split", "donor_id", *OVERVIEW_FEATURES, *label_columns(datasets_df)
    )
