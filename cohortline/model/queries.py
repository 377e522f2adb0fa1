"""Queries that compute the model's tables and reports from an input directory.

Queries that take an `output_dir` write their table there, overwriting any existing one. If it is
omitted, they write to a scratch directory.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cohortline.model import cohorts, reports
from cohortline.model.relations import Model
from cohortline.storage.warehouse import Warehouse


def dim_users(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one row per user as of the signup date, with unpaid channels set to null."""
    return Warehouse(spark, output_dir).replace(
        "dim_users", Model.read(spark, data_dir).dim_users
    )


def fct_listing_ltv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each LTV prediction with its listing's original host and location."""
    df = Model.read(spark, data_dir).fct_listing_ltv
    return Warehouse(spark, output_dir).replace("fct_listing_ltv", df)


def fct_ad_spend_daily(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write spend and impressions per day and channel."""
    df = Model.read(spark, data_dir).fct_ad_spend_daily
    return Warehouse(spark, output_dir).replace("fct_ad_spend_daily", df)


def cohort_ltv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return users, hosts, listings and predicted LTV per signup cohort, at all four grains."""
    return cohorts.roll_up_all_grains(Model.read(spark, data_dir).value_cells)


def cohort_cac(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the spend attributed to each cohort that has a paid signup, at all four grains."""
    paid_df = Model.read(spark, data_dir).cost_cells.filter(
        col("acquisition_channel").isNotNull()
    )
    return cohorts.roll_up_all_grains(paid_df.drop("user_count"))


def fct_ltv_cac_daily(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write LTV and CAC per signup day."""
    return _write_cohort_table(spark, data_dir, output_dir, "daily")


def fct_ltv_cac_weekly(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write LTV and CAC per signup week, Monday to Sunday."""
    return _write_cohort_table(spark, data_dir, output_dir, "weekly")


def fct_ltv_cac_monthly(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write LTV and CAC per signup month."""
    return _write_cohort_table(spark, data_dir, output_dir, "monthly")


def fct_ltv_cac_yearly(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write LTV and CAC per signup year."""
    return _write_cohort_table(spark, data_dir, output_dir, "yearly")


def report_daily(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the daily cohort table and return its rounded, sorted report."""
    return reports.report(fct_ltv_cac_daily(spark, data_dir, output_dir), "daily")


def report_weekly(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the weekly cohort table and return its rounded, sorted report."""
    return reports.report(fct_ltv_cac_weekly(spark, data_dir, output_dir), "weekly")


def report_monthly(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the monthly cohort table and return its rounded, sorted report."""
    return reports.report(fct_ltv_cac_monthly(spark, data_dir, output_dir), "monthly")


def report_yearly(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the yearly cohort table and return its rounded, sorted report."""
    return reports.report(fct_ltv_cac_yearly(spark, data_dir, output_dir), "yearly")


def summary_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return overall totals for users, hosts, predicted LTV and all ad spend."""
    model = Model.read(spark, data_dir)
    return reports.totals(model.dim_users, model.host_values, model.fct_ad_spend_daily)


def summary_yearly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an overview by signup year."""
    return reports.build_yearly_overview(Model.read(spark, data_dir).cohorts("yearly"))


def summary_monthly_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a preview of the six earliest monthly cohorts."""
    return reports.preview_earliest_months(
        Model.read(spark, data_dir).cohorts("monthly")
    )


def _write_cohort_table(
    spark: SparkSession, data_dir: str, output_dir: str | None, grain: str
) -> DataFrame:
    df = Model.read(spark, data_dir).cohorts(grain)
    return Warehouse(spark, output_dir).replace(cohorts.cohort_table_name(grain), df)
