"""Read and export the stored model's outputs: seven tables and four CSV exports."""

import logging
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit

from cohortline.functions.measures import money_sum
from cohortline.functions.periods import GRAINS
from cohortline.model.cohorts import COHORT_SCHEMA, cohort_table_name
from cohortline.operators.rows import union_with_source_name, pad_with_labels
from cohortline.plans.live_model import LiveModel
from cohortline.session import run_concurrently
from cohortline.storage.csv_export import read_numbered_csv, write_sorted_csv
from cohortline.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

TABLES = (
    "dim_users",
    "fct_listing_ltv",
    "fct_ad_spend_daily",
    *map(cohort_table_name, GRAINS),
)
EXPORTS = {grain: f"ltv_cac_{grain}" for grain in GRAINS}

# Maps each monetary output column to its control total.
_CONTROL_TOTAL_COLUMNS = {
    "host_ltv": "ltv",
    "total_ltv": "ltv",
    "total_spend": "spend",
    "total_cac": "spend",
}


def read_table(warehouse: Warehouse, name: str) -> DataFrame:
    """Read one of the seven stored tables, including deliveries applied since the full refresh."""
    return LiveModel(warehouse).table(name)


def export_cohorts(warehouse: Warehouse) -> dict[str, int]:
    """Overwrite the CSV export of each cohort table and return the row count per file."""

    def export_grain(grain: str) -> int:
        cohorts_df = read_cohort_table(warehouse, grain)
        write_sorted_csv(cohorts_df, _export_path(warehouse, grain), "cohort_period")
        return read_export(warehouse, grain).count()

    export_counts = run_concurrently(
        warehouse.spark, {EXPORTS[g]: partial(export_grain, g) for g in GRAINS}
    )
    log.info("exported rows: %s", export_counts)
    return export_counts


def register_tables(warehouse: Warehouse) -> None:
    """Register the seven stored tables as temp views, even if another session wrote them."""
    for name in TABLES:
        read_table(warehouse, name).createOrReplaceTempView(name)


def read_cohort_table(warehouse: Warehouse, grain: str) -> DataFrame:
    """Read the stored cohort table for `grain`."""
    return read_table(warehouse, cohort_table_name(grain))


def read_export(warehouse: Warehouse, grain: str) -> DataFrame:
    """Read the CSV export for `grain`, adding a `line_no` column."""
    return read_numbered_csv(
        warehouse.spark, _export_path(warehouse, grain), COHORT_SCHEMA
    )


def read_cohort_tables(warehouse: Warehouse) -> DataFrame:
    """Union the four stored cohort tables, adding a `grain` column."""
    return union_with_source_name(
        {grain: read_cohort_table(warehouse, grain) for grain in GRAINS}, "grain"
    )


def read_exports(warehouse: Warehouse) -> DataFrame:
    """Union the four CSV exports, adding a `grain` column."""
    return union_with_source_name(
        {grain: read_export(warehouse, grain) for grain in GRAINS}, "grain"
    )


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute the `row_count` of each named table in a single pass."""
    combined_df = union_with_source_name(
        {name: df.select() for name, df in tables.items()}, "table_name"
    )
    padded_df = pad_with_labels(
        combined_df.withColumn("stored", lit(True)), "table_name", list(tables)
    )
    return padded_df.groupBy("table_name").agg(count("stored").alias("row_count"))


def compute_control_totals(warehouse: Warehouse) -> DataFrame:
    """Compute the row count, total LTV and total spend per table and export for reconciliation."""
    outputs = {name: read_table(warehouse, name) for name in TABLES}
    outputs |= {name: read_export(warehouse, grain) for grain, name in EXPORTS.items()}

    def select_amounts(df: DataFrame) -> DataFrame:
        amount_cols = [
            col(c).alias(_CONTROL_TOTAL_COLUMNS[c])
            for c in df.columns
            if c in _CONTROL_TOTAL_COLUMNS
        ]
        return df.select(lit(True).alias("stored"), *amount_cols)

    combined_df = union_with_source_name(
        {name: select_amounts(df) for name, df in outputs.items()}, "output_name"
    )
    return (
        pad_with_labels(combined_df, "output_name", list(outputs))
        .groupBy("output_name")
        .agg(
            count("stored").alias("row_count"),
            money_sum("ltv").alias("ltv_sum"),
            money_sum("spend").alias("spend_sum"),
        )
    )


def _export_path(warehouse: Warehouse, grain: str) -> str:
    return warehouse.path(f"{EXPORTS[grain]}.csv")
