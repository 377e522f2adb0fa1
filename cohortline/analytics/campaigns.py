"""Ad spend analyses by campaign.

Windows run over daily aggregates, so partition size is bounded by the number of days.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_max,
    array_min,
    array_size,
    col,
    collect_list,
    collect_set,
    date_add,
    get,
    greatest,
    isnotnull,
    isnull,
    lit,
    shiftright,
    sort_array,
    struct,
    transform,
    unix_date,
    when,
)

from cohortline.functions.measures import MONEY, count_total, money_total, ratio
from cohortline.model.cohorts import get_paid_cells
from cohortline.operators.joins import lookup_join
from cohortline.operators.rows import select_evaluated_once
from cohortline.operators.series import with_decayed_sum


def summarize_performance(ad_spend: DataFrame, users: DataFrame) -> DataFrame:
    """Summarize each campaign's active dates, spend, impressions and reported signups.

    `charged_spend` is the spend attributed to cohorts. A flight is a run of consecutive days with
    a spend row.
    """
    campaign_spend = ad_spend.filter(isnotnull("campaign_id"))
    joined = lookup_join(
        campaign_spend, get_paid_cells(users), ["date", "channel"], "left"
    )
    name_sort_key = struct(isnull("date"), -unix_date("date"), "campaign_name")
    campaigns = joined.groupBy("campaign_id").agg(
        F.min(when(isnotnull("campaign_name"), name_sort_key)).alias("newest"),
        collect_set("date").alias("days"),
        money_total("spend_amount").alias("total_spend"),
        money_total(when(col("user_count") > 0, col("spend_amount"))).alias(
            "charged_spend"
        ),
        count_total("impressions").alias("impressions"),
        count_total("attributed_signups").alias("reported_signups"),
    )
    flight_starts = array_except(
        "days", transform("days", lambda day: date_add(day, 1))
    )
    return campaigns.select(
        "campaign_id",
        "newest.campaign_name",
        array_min("days").alias("first_date"),
        array_max("days").alias("last_date"),
        array_size("days").alias("active_days"),
        array_size(flight_starts).alias("flights"),
        "total_spend",
        "charged_spend",
        "impressions",
        "reported_signups",
        _cost_per("impressions", 1000).alias("cost_per_thousand"),
        _cost_per("reported_signups", 1).alias("cost_per_signup"),
    )


def detect_anomalies(
    ad_spend: DataFrame, lookback_days: int, min_days: int, factor: float
) -> DataFrame:
    """Return campaign days whose spend exceeds `factor` times the trailing median.

    The median must be positive and based on at least `min_days` of the preceding `lookback_days`.
    """
    daily = (
        ad_spend.dropna(subset=["campaign_id", "date", "spend_amount"])
        .groupBy("campaign_id", "date")
        .agg(F.sum("spend_amount").alias("spend"))
    )
    campaign_window = Window.partitionBy("campaign_id").orderBy(unix_date("date"))
    cents = (col("spend") * 100).cast(
        "double"
    )  # Doubles hold whole cents exactly and sort fast.
    recent = collect_list(cents).over(campaign_window.rangeBetween(-lookback_days, -1))
    with_history = select_evaluated_once(
        daily.withColumn("recent", recent),
        sort_array("recent").alias("recent"),
        keep=daily.columns,
    )
    count = array_size("recent")
    median = sum(get("recent", shiftright(n, 1)) for n in (count - 1, count)) / 2
    return with_history.filter(
        (count >= min_days) & (median > 0) & (cents > median * factor)
    ).select(
        "campaign_id",
        "date",
        col("spend").cast(MONEY),
        (median / 100).alias("baseline"),
        count.alias("baseline_days"),
    )


def compute_ad_stock(ad_spend: DataFrame, daily_rate: float) -> DataFrame:
    """Compute daily `ad_stock` per campaign: the day's spend plus all earlier spend, decayed."""
    daily = (
        ad_spend.dropna(subset=["campaign_id", "date"])
        .groupBy("campaign_id", "date")
        .agg(greatest(F.sum("spend_amount"), lit(0)).cast(MONEY).alias("spend"))
    )
    return with_decayed_sum(
        daily, "campaign_id", "date", "spend", daily_rate, "ad_stock"
    )


def _cost_per(count_col: str, units: int) -> Column:
    return when(col(count_col) > 0, ratio(col("total_spend") * units, count_col))
