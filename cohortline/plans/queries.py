"""Jobs that build the model from input files and write it to `output_dir` or a temp directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cohortline.deliveries.lines import read_lines
from cohortline.model.relations import Model
from cohortline.model.staging import register_staging_views
from cohortline.plans import outputs, refresh
from cohortline.plans.incremental import IncrementalModel
from cohortline.plans.live_model import LiveModel
from cohortline.sources.inputs import read_inputs
from cohortline.sources.schemas import MODEL_SOURCES
from cohortline.storage.warehouse import Warehouse


def table_row_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the model's views and stored tables, and return the row count of each table."""
    inputs = read_inputs(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    register_staging_views(inputs, MODEL_SOURCES)
    IncrementalModel(warehouse).rebuild_from(inputs)
    outputs.register_tables(warehouse)
    return outputs.row_counts({name: spark.table(name) for name in outputs.TABLES})


def export_reports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the four cohort tables as sorted CSV files and read them back as one DataFrame."""
    warehouse = Warehouse(spark, output_dir)
    LiveModel(warehouse).replace_cohorts(Model.read(spark, data_dir).cohorts("daily"))
    outputs.export_cohorts(warehouse)
    return outputs.read_exports(warehouse)


def refresh_incremental(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    since: date | None = None,
) -> DataFrame:
    """Initialize the stored model if needed, apply the deliveries and return the daily cohorts.

    Applying a delivery is idempotent. Pass `since` to avoid reprocessing earlier delivery dates.
    """
    model = IncrementalModel(Warehouse(spark, output_dir))
    model.start(read_inputs(spark, data_dir))
    model.apply_deliveries(read_lines(spark, data_dir, since))
    return model.cohorts("daily")


def maintain_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, batches: int = 2
) -> DataFrame:
    """Run a full refresh, then apply deliveries in batches, compacting and exporting after each.

    Returns the final control totals (row count, LTV and spend) of every table and export.
    """
    warehouse = Warehouse(spark, output_dir)
    refresh.rebuild(read_inputs(spark, data_dir), warehouse)
    for batch_lines in read_lines(spark, data_dir).in_batches(batches):
        IncrementalModel(warehouse).apply_deliveries(batch_lines)
        refresh.maintain(warehouse)
    return outputs.compute_control_totals(warehouse)
