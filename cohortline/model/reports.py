"""Cohort tables formatted for reporting: labelled, rounded and sorted."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, year

from cohortline.functions.measures import money_sum, round_half_away
from cohortline.model.cohorts import MEASURES
from cohortline.operators.rows import union_by_name

PERIOD_LABELS = {
    "daily": "cohort_period",
    "weekly": "week_start",
    "monthly": "month_start",
    "yearly": "join_year",
}
RATIO_DECIMAL_PLACES = 4


def report(cohorts_df: DataFrame, grain: str) -> DataFrame:
    """Sort the `grain` cohort table by period and round its ratio. Money is already rounded."""
    label = PERIOD_LABELS[grain]
    period = (
        year("cohort_period").cast("bigint")
        if grain == "yearly"
        else col("cohort_period")
    )
    rounded_ratio = round_half_away("ltv_cac_ratio", RATIO_DECIMAL_PLACES).alias(
        "ltv_cac_ratio"
    )
    return cohorts_df.select(period.alias(label), *MEASURES, rounded_ratio).orderBy(
        label
    )


def totals(
    users_df: DataFrame, hosts_df: DataFrame, daily_spend_df: DataFrame
) -> DataFrame:
    """Return one row of overall totals. `total_spend` includes unattributed spend."""
    user_ltv_df = users_df.select("user_id").join(hosts_df, "user_id", "left")
    return union_by_name([user_ltv_df, daily_spend_df.select("total_spend")]).agg(
        count("user_id").alias("total_users"),
        count("host_count").alias("total_hosts"),
        money_sum("total_ltv").alias("total_ltv"),
        money_sum("total_spend").alias("total_spend"),
    )


def build_yearly_overview(yearly_cohorts_df: DataFrame) -> DataFrame:
    """Return the yearly report without listing counts."""
    return report(yearly_cohorts_df, "yearly").drop("listing_count")


def preview_earliest_months(
    monthly_cohorts_df: DataFrame, num_months: int = 6
) -> DataFrame:
    """Return the earliest monthly cohorts, with `month_start` cast to string."""
    preview_df = (
        report(monthly_cohorts_df, "monthly").drop("listing_count").limit(num_months)
    )
    return preview_df.withColumn("month_start", col("month_start").cast("string"))
