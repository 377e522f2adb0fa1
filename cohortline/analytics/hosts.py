"""Predicted LTV by location, and its concentration among hosts."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    desc,
    explode,
    greatest,
    inline,
    least,
    lit,
    row_number,
    sequence,
    struct,
    zeroifnull,
)

from cohortline.functions.measures import (
    MONEY,
    count_total,
    money_total,
    integer_divide,
    ratio,
)
from cohortline.functions.periods import month_start
from cohortline.operators.ordering import rank_amounts
from cohortline.operators.rows import pad_with_labels
from cohortline.operators.series import cumulative_window


def get_known_hosts(users: DataFrame, host_values: DataFrame) -> DataFrame:
    """Return hosts that belong to a cohort, with their `join_date`. Null LTV becomes 0."""
    hosts = users.select("user_id", "join_date").join(host_values, "user_id")
    return hosts.withColumn("total_ltv", zeroifnull("total_ltv").cast(MONEY))


def aggregate_by_location(listing_values: DataFrame) -> DataFrame:
    """Aggregate listing count, distinct host count and LTV by city, by state and overall."""
    hosts = listing_values.groupBy("state", "city", "host_user_id").agg(
        count("*").alias("listings"), F.sum("total_ltv").alias("value")
    )

    def area(level: str, state: Column, city: Column) -> Column:
        return struct(
            lit(level).alias("area_level"), state.alias("state"), city.alias("city")
        )

    state = col("state")
    city = col("city")
    null = lit(None).cast("string")
    areas = array(
        area("city", state, city), area("state", state, null), area("all", null, null)
    )
    hosts_by_area = hosts.select("host_user_id", "listings", "value", inline(areas))
    return (
        pad_with_labels(hosts_by_area, "area_level", ["all"])
        .groupBy("area_level", "state", "city")
        .agg(
            count_total("listings").alias("listing_count"),
            count_distinct("host_user_id").alias("host_count"),
            money_total("value").alias("total_ltv"),
        )
    )


def rank_top_per_cohort(hosts: DataFrame, places: int) -> DataFrame:
    """Return the top `places` hosts by LTV per monthly cohort, with their share of cohort LTV.

    Each task keeps only its local top `places` rows per month before the shuffle. Cohort totals
    are aggregated separately because a window would move all of a month's hosts into one task.
    """
    hosts = hosts.withColumn("cohort_month", month_start("join_date"))
    rank_window = Window.partitionBy("cohort_month").orderBy(
        desc("total_ltv"), "user_id"
    )
    ranked = hosts.withColumn("host_rank", row_number().over(rank_window))
    top_hosts = ranked.filter(col("host_rank") <= places)
    totals = hosts.groupBy("cohort_month").agg(F.sum("total_ltv").alias("cohort_ltv"))
    share = ratio("total_ltv", "cohort_ltv").alias("ltv_share")
    return top_hosts.join(totals, "cohort_month").select(
        "cohort_month", "host_rank", "user_id", "listing_count", "total_ltv", share
    )


def compute_deciles(hosts: DataFrame) -> DataFrame:
    """Compute exact host deciles by descending LTV, with the cumulative share of LTV.

    Hosts with equal LTV are interchangeable here, so each group of ties is split across deciles
    arithmetically instead of being ranked row by row.
    """
    start = col("ahead")
    end = col("ahead") + col("tied")
    total_hosts = col("ranked")

    def decile_at(position: Column) -> Column:
        return (integer_divide(position * 10, total_hosts) + 1).cast("int")

    def decile_end(decile: Column) -> Column:
        return integer_divide(decile * total_hosts + 9, lit(10))

    ties = rank_amounts(hosts, "total_ltv")
    splits = ties.withColumn(
        "decile", explode(sequence(decile_at(start), decile_at(end - 1)))
    )
    decile = col("decile")
    host_count = least(end, decile_end(decile)) - greatest(
        start, decile_end(decile - 1)
    )
    deciles = (
        splits.filter(host_count > 0)
        .groupBy("decile")
        .agg(
            F.sum(host_count).alias("host_count"),
            F.min("total_ltv").alias("min_ltv"),
            F.max("total_ltv").alias("max_ltv"),
            money_total(col("total_ltv") * host_count).alias("total_ltv"),
        )
    )
    running_window = cumulative_window("decile")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ltv = F.sum("total_ltv")
    return deciles.withColumn(
        "cumulative_share", ratio(ltv.over(running_window), ltv.over(full_window))
    )
