"""Daily spend and signups by paid channel."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, collect_list, count, explode, lit, posexplode

from cohortline.domain import FIRST_DAY, LAST_DAY, PAID_CHANNELS
from cohortline.functions.measures import correlation, count_total, money_total
from cohortline.model.cohorts import CELL_KEY
from cohortline.operators.rows import union_by_name
from cohortline.operators.series import calendar


def channel_days(
    cells: DataFrame,
    ad_spend: DataFrame,
    first_day: date = FIRST_DAY,
    last_day: date = LAST_DAY,
    channels: Sequence[str] = PAID_CHANNELS,
) -> DataFrame:
    """Return `spend` and `signups` for every `channel` and `date`, filling gaps with 0.

    The result has one row per channel and day, regardless of input size.
    """
    date_spine = calendar(cells.sparkSession, first_day, last_day, "date")
    grid = date_spine.withColumn("channel", explode(lit(list(channels))))
    signups = cells.select(*CELL_KEY, "user_count").toDF(
        "date", "channel", "user_count"
    )
    return (
        union_by_name(
            [grid, signups, ad_spend.select("date", "channel", "spend_amount")]
        )
        .filter(
            col("channel").isin(*channels) & col("date").between(first_day, last_day)
        )
        .groupBy("channel", "date")
        .agg(
            money_total("spend_amount").cast("double").alias("spend"),
            count_total("user_count").alias("signups"),
        )
    )


def compute_lag_correlations(daily: DataFrame, max_lag: int) -> DataFrame:
    """Correlate each channel's daily spend with its signups 0 to `max_lag` days later."""
    window = Window.partitionBy("channel").orderBy("date")
    future_signups = collect_list("signups").over(
        window.rowsBetween(Window.currentRow, max_lag)
    )
    pairs = daily.withColumn("ahead", future_signups).select(
        "channel", "spend", posexplode("ahead").alias("lag_days", "later_signups")
    )
    return pairs.groupBy("channel", "lag_days").agg(
        count("*").cast("int").alias("day_pairs"),
        correlation("spend", "later_signups").alias("correlation"),
    )
