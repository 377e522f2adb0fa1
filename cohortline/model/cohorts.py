"""Attribute lifetime value and acquisition cost to signup cohorts.

Predictions are aggregated by listing, then host, then signup cell, so each join has one row per key
on both sides and cannot be skewed by any listing, host or day. A *cell* is a (join date, channel)
pair. Each user belongs to one cell and each listing has one host, so cells roll up exactly to any
coarser cohort without distinct counts.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, lit, zeroifnull
from pyspark.sql.types import DecimalType, LongType

from cohortline.functions.measures import MONEY, count_total, money_total, ratio
from cohortline.functions.periods import explode_grains, period_start

CELL_KEY = ["join_date", "acquisition_channel"]
VALUE_MEASURES = ["user_count", "host_count", "listing_count", "total_ltv"]
MEASURES = [*VALUE_MEASURES, "total_cac"]
COHORT_SCHEMA = (
    "cohort_period date, user_count bigint, host_count bigint, listing_count bigint, "
    "total_ltv decimal(38,2), total_cac decimal(38,2), ltv_cac_ratio double"
)

_CHANGE_COLUMNS = {
    "user_change": ("user_count", "bigint"),
    "host_change": ("host_count", "bigint"),
    "listing_change": ("listing_count", "bigint"),
    "ltv_change": ("total_ltv", MONEY),
    "cac_change": ("total_cac", MONEY),
}


def cohort_table_name(grain: str) -> str:
    return f"fct_ltv_cac_{grain}"


def sum_ltv_by_listing(predictions: DataFrame) -> DataFrame:
    """Sum each listing's predictions, including re-runs, as `total_ltv`."""
    return predictions.groupBy("listing_id").agg(F.sum("host_ltv").alias("total_ltv"))


def listing_values(origins: DataFrame, predictions: DataFrame) -> DataFrame:
    """Add `total_ltv` to `origins`, dropping listings that have no prediction."""
    return origins.join(sum_ltv_by_listing(predictions), "listing_id")


def host_values(
    listings: DataFrame, amount_columns: Sequence[str] = ("total_ltv",)
) -> DataFrame:
    """Aggregate listing values per host, keyed by `user_id`."""
    return listings.groupBy(col("host_user_id").alias("user_id")).agg(
        lit(1).cast("bigint").alias("host_count"),
        count("*").alias("listing_count"),
        *(F.sum(name).alias(name) for name in amount_columns),
    )


def signup_cells(users: DataFrame, *user_measures: DataFrame) -> DataFrame:
    """Count users per cell and sum any `user_measures` tables, each with one row per `user_id`.

    A host's entire value is attributed to their join date, regardless of when they listed.
    """
    rows = users.select(
        "user_id",
        *CELL_KEY,
        col("user_id").isNotNull().cast("bigint").alias("user_count"),
    )
    for measures in user_measures:
        rows = rows.join(measures, "user_id", "left")
    return roll_up(rows, *CELL_KEY)


def rekey_spend_by_cell(daily_spend: DataFrame) -> DataFrame:
    """Return the daily spend fact keyed by `CELL_KEY`, with the spend as `total_cac`."""
    return daily_spend.select(
        col("date").alias("join_date"),
        col("channel").alias("acquisition_channel"),
        col("total_spend").alias("total_cac"),
    )


def attribute_spend(cells: DataFrame, daily_spend: DataFrame) -> DataFrame:
    """Add `total_cac`, attributing the full spend for each date and channel once to its paid cell.

    Spend for a date and channel with no signups is left unattributed.
    """
    return cells.join(rekey_spend_by_cell(daily_spend), CELL_KEY, "left")


def get_paid_cells(users: DataFrame) -> DataFrame:
    """Return the `date`, `channel` and `user_count` of each cell with an acquisition channel."""
    cells = signup_cells(users.filter(col("acquisition_channel").isNotNull()))
    return cells.withColumnsRenamed(
        {"join_date": "date", "acquisition_channel": "channel"}
    )


def roll_up(df: DataFrame, *group_by: Column | str) -> DataFrame:
    """Sum every count (bigint) and amount (decimal) column per group, defaulting to 0."""
    aggregators = {LongType: count_total, DecimalType: money_total}
    totals = [
        aggregators[type(field.dataType)](field.name).alias(field.name)
        for field in df.schema
        if type(field.dataType) in aggregators
    ]
    return df.groupBy(*group_by).agg(*totals)


def with_ltv_cac_ratio(cohorts: DataFrame) -> DataFrame:
    """Add the blended ratio: the LTV of all users, paid or organic, divided by attributed spend."""
    return cohorts.withColumn("ltv_cac_ratio", ratio("total_ltv", "total_cac"))


def build_cohort_table(
    daily_df: DataFrame, grain: str, date_column: str = "join_date"
) -> DataFrame:
    """Roll up cells with attributed spend, or daily cohorts, to one row per period with signups."""
    return with_ltv_cac_ratio(
        roll_up(daily_df, period_start(date_column, grain).alias("cohort_period"))
    )


def roll_up_all_grains(cells: DataFrame) -> DataFrame:
    """Aggregate cells by `grain` and `cohort_period` for all four grains in one pass."""
    periods = cells.select("*", explode_grains("join_date", "cohort_period"))
    return roll_up(periods, "grain", "cohort_period")


def diff_cohorts(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the periods that differ between two versions of a cohort table, with their deltas."""
    changes = [
        (zeroifnull(f"after.{measure}") - zeroifnull(f"before.{measure}"))
        .cast(dtype)
        .alias(name)
        for name, (measure, dtype) in _CHANGE_COLUMNS.items()
    ]
    compared = (
        before.alias("before")
        .join(after.alias("after"), "cohort_period", "full")
        .select(
            "cohort_period",
            *changes,
            col("before.ltv_cac_ratio").alias("ratio_before"),
            col("after.ltv_cac_ratio").alias("ratio_after"),
        )
    )
    return compared.filter(greatest(*(col(name) != 0 for name in _CHANGE_COLUMNS)))
