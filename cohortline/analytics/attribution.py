"""Monthly LTV/CAC under alternative attribution rules."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, isnotnull, when, zeroifnull

from cohortline.analytics.predictions import latest_prediction
from cohortline.functions.measures import money_total, ratio
from cohortline.functions.periods import month_start
from cohortline.model import cohorts
from cohortline.operators.series import cumulative_window


def by_channel(cells: DataFrame) -> DataFrame:
    """Compute monthly LTV/CAC and CAC per user by channel. A null channel means unpaid."""
    month = month_start("join_date").alias("cohort_month")
    totals = cohorts.with_ltv_cac_ratio(
        cohorts.roll_up(cells, month, "acquisition_channel")
    )
    return totals.withColumn("cac_per_user", ratio("total_cac", "user_count"))


def ltv_cac_with_latest_predictions(
    users: DataFrame, origins: DataFrame, predictions: DataFrame, daily_spend: DataFrame
) -> DataFrame:
    """Build the monthly cohort table using only the latest prediction per listing.

    `surplus_ltv` is the additional LTV counted when all prediction runs are summed.
    """
    latest_ltv = zeroifnull(latest_prediction("host_ltv")["host_ltv"])
    listing_ltv = predictions.groupBy("listing_id").agg(
        latest_ltv.alias("total_ltv"),
        (F.sum("host_ltv") - latest_ltv).alias("surplus_ltv"),
    )
    hosts = cohorts.host_values(
        origins.join(listing_ltv, "listing_id"), ["total_ltv", "surplus_ltv"]
    )
    cells = cohorts.attribute_spend(cohorts.signup_cells(users, hosts), daily_spend)
    monthly = cohorts.build_cohort_table(cells, "monthly")
    return monthly.select(
        "cohort_period", *cohorts.MEASURES, "ltv_cac_ratio", "surplus_ltv"
    )


def ltv_cac_with_spend_carried_forward(
    value_cells: DataFrame, daily_spend: DataFrame
) -> DataFrame:
    """Compute monthly LTV/CAC, carrying unmatched spend to the channel's next signup day."""
    spend = cohorts.rekey_spend_by_cell(daily_spend).dropna(subset=cohorts.CELL_KEY)
    daily = value_cells.join(spend, cohorts.CELL_KEY, "full")
    has_signup = isnotnull("user_count")
    forward_window = cumulative_window(desc("join_date"), "acquisition_channel")
    next_signup_date = F.min(when(has_signup, col("join_date"))).over(forward_window)
    monthly = (
        daily.withColumn("cohort_period", month_start(next_signup_date))
        .filter(isnotnull("cohort_period"))
        .groupBy("cohort_period")
        .agg(
            money_total("total_ltv").alias("total_ltv"),
            money_total(when(has_signup, col("total_cac"))).alias("same_day_cac"),
            money_total(when(~has_signup, col("total_cac"))).alias("carried_cac"),
        )
    )
    total_cac = col("same_day_cac") + col("carried_cac")
    return monthly.withColumn("ltv_cac_ratio", ratio("total_ltv", total_cac))
