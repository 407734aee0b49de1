"""Export warehouse extracts as CSV for feature building."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from almoner.defaults import RUN_DATE
from almoner.extracts.catalog import SOURCE_TABLES, get_extract_builders
from almoner.functions.sql import literal, alias_expressions
from almoner.operators.concurrency import map_concurrently
from almoner.operators.frames import union_all
from almoner.sources.folders import join_path, resolve_output_folder
from almoner.sources.schemas import EXTRACT_SCHEMAS
from almoner.sources.tables import CsvTable
from almoner.sources.warehouse import Source, Warehouse


def export_extracts(
    warehouse: Warehouse, folder: str, run_date: date, unabridged: bool = False
) -> dict[str, CsvTable]:
    """Write each extract to `folder`, skipping those already exported for this source and run date."""
    spark = warehouse.spark
    warehouse.check(*SOURCE_TABLES)
    builders = get_extract_builders(warehouse, run_date, unabridged)
    tables = {
        name: CsvTable(spark, join_path(folder, name)) for name in EXTRACT_SCHEMAS
    }

    def export_extract(name: str) -> None:
        metadata = {
            "source": warehouse.identity,
            "run_date": str(run_date),
            "unabridged": str(unabridged),
        }
        tables[name].build_once(
            lambda: builders[name]().selectExpr(*EXTRACT_SCHEMAS[name]), **metadata
        )

    map_concurrently(spark, export_extract, tables)
    return tables


def extracts_export_run(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Export all seven extracts as CSV and return the row and donor counts read back from each."""
    tables = export_extracts(
        Warehouse.at(spark, source), resolve_output_folder(spark, output), run_date
    )

    def count_rows_and_donors(name: str) -> DataFrame:
        donor_count_expr = (
            "count(DISTINCT donor_id)"
            if "donor_id" in EXTRACT_SCHEMAS[name]
            else "CAST(NULL AS BIGINT)"
        )
        summary_exprs = {
            "extract_name": literal(name),
            "row_count": "count(1)",
            "donor_count": donor_count_expr,
        }
        return tables[name].read().selectExpr(*alias_expressions(summary_exprs))

    return union_all(map(count_rows_and_donors, tables))
