"""Jobs that process the landing table of delivered CSV lines.

Staging queries drop malformed lines and log their count; with `strict` they raise an error
instead. Jobs that take an `output_dir` write their tables there, or to a temporary directory.
"""

from pyspark.sql import DataFrame, SparkSession

from cohortline.deliveries import loading, merging
from cohortline.deliveries.lateness import compute_lateness
from cohortline.deliveries.lines import read_lines
from cohortline.deliveries.preflight import check_deliveries
from cohortline.deliveries.restatement import compute_restatement
from cohortline.deliveries.upserts import CampaignSpend, UserDimension
from cohortline.plans.incremental import IncrementalModel
from cohortline.session import cached
from cohortline.sources.inputs import read_inputs, read_table
from cohortline.sources.schemas import (
    AD_SPEND,
    LANDING,
    LISTINGS,
    PREDICTIONS,
    RESERVATIONS,
    USERS,
    Source,
)
from cohortline.storage.warehouse import Warehouse


def preflight_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each daily delivery has all five required files with their columns."""
    return check_deliveries(read_table(spark, data_dir, LANDING))


def stg_users(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Stage delivered user snapshots, cleaning the acquisition channel."""
    return read_lines(spark, data_dir).stage(USERS, strict)


def stg_listings(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Stage delivered listing snapshots, preserving quoted city names."""
    return read_lines(spark, data_dir).stage(LISTINGS, strict)


def stg_predictions(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Stage delivered predictions with decimal amounts and timezone-naive timestamps."""
    return read_lines(spark, data_dir).stage(PREDICTIONS, strict)


def stg_ad_spend(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Stage delivered campaign spend, dropping the campaign name."""
    return read_lines(spark, data_dir).stage(AD_SPEND, strict)


def stg_reservations(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Stage delivered reservations."""
    return read_lines(spark, data_dir).stage(RESERVATIONS, strict)


def load_deliveries(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the lines into five typed tables and a quarantine, and return the quarantine."""
    warehouse = Warehouse(spark, output_dir)
    loading.load(read_lines(spark, data_dir), warehouse)
    return loading.read_quarantine(warehouse)


def ad_spend_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert late and restated spend into the stored table, initializing it if needed."""
    table = CampaignSpend(Warehouse(spark, output_dir))
    _merge_deliveries(table, AD_SPEND, data_dir)
    return table.read().drop("delivery_date")


def dim_users_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge late snapshots into the stored user dimension, initializing it if needed."""
    table = UserDimension(Warehouse(spark, output_dir))
    _merge_deliveries(table, USERS, data_dir)
    return table.outcomes_since(0)


def cohort_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which monthly cohorts the deliveries change, and by how much."""
    return compute_restatement(
        read_inputs(spark, data_dir), read_lines(spark, data_dir), "monthly"
    )


def delivery_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the arrival delay in days of each input's new, corrected and duplicate rows."""
    return compute_lateness(read_inputs(spark, data_dir), read_lines(spark, data_dir))


def _merge_deliveries(
    table: CampaignSpend | UserDimension, source: Source, data_dir: str
) -> None:
    """Merge one input's lines. If `table` is part of a stored model, update the whole model."""
    lines = read_lines(table.spark, data_dir).of_file(source)
    model = IncrementalModel(table.warehouse)
    if model.last_batch() >= 0:
        model.apply_deliveries(lines)
        return
    if table.next_batch() == 0:
        table.merge(
            merging.with_null_provenance(read_table(table.spark, data_dir, source)), 0
        )
    incoming = merging.filter_usable_lines(lines, source)
    with cached(incoming):
        table.merge(incoming, table.next_batch())
