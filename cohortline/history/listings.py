"""Active periods and daily supply of listings."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    create_map,
    datediff,
    explode,
    greatest,
    isnotnull,
    lag,
    lead,
    lit,
    row_number,
    struct,
    when,
    zeroifnull,
)

from cohortline.domain import FIRST_DAY, LAST_DAY
from cohortline.functions.measures import MONEY
from cohortline.operators.rows import union_by_name
from cohortline.operators.series import calendar, cumulative_window
from cohortline.operators.snapshots import get_daily_states, snapshot_window

_SUPPLY_COLUMNS = ("known_listings", "active_listings", "active_hosts", "active_price")


def find_active_periods(
    listing_snapshots: DataFrame, last_day: date = LAST_DAY
) -> DataFrame:
    """Find each listing's contiguous active periods. Open periods count through `last_day`."""
    window = snapshot_window("listing_id")
    day = col("snapshot_date")
    is_active = col("status").eqNullSafe("active")
    states = get_daily_states(
        listing_snapshots.filter(day <= last_day), "listing_id", ["status"]
    )
    flagged = states.withColumn(
        "switched", is_active != lag(is_active, 1, False).over(window)
    )

    # Transitions alternate, activation first: lead is this period's end, lag the previous one's.
    transitions = flagged.filter("switched").select(
        "listing_id",
        is_active.alias("on"),
        ceil(row_number().over(window) / 2).cast("int").alias("spell_no"),
        day.alias("start_date"),
        lead(day).over(window).alias("end_date"),
        datediff(day, lag(day).over(window)).alias("pause_days"),
    )
    exclusive_end = coalesce("end_date", lit(last_day + timedelta(1)))
    active_days = datediff(exclusive_end, "start_date").alias("active_days")
    return transitions.filter(col("on")).select(
        "listing_id", "spell_no", "start_date", "end_date", active_days, "pause_days"
    )


def compute_daily_supply(
    listing_snapshots: DataFrame, first_day: date = FIRST_DAY, last_day: date = LAST_DAY
) -> DataFrame:
    """Compute known and active listings, active hosts and total active price per calendar day.

    To avoid exploding listings to one row per day, deltas are aggregated by day and then summed
    cumulatively. That running total is the only step that runs in a single task.
    """
    snapshots = listing_snapshots.filter(col("snapshot_date") <= last_day)
    deltas = _host_deltas(_listing_deltas(snapshots, first_day))
    date_spine = calendar(snapshots.sparkSession, first_day, last_day, "calendar_date")
    delta_sums = [zeroifnull(F.sum(name)).alias(name) for name in _SUPPLY_COLUMNS]
    running_totals = {
        name: F.sum(name).over(cumulative_window("calendar_date"))
        for name in _SUPPLY_COLUMNS
    }
    supply = (
        union_by_name([deltas, date_spine])
        .groupBy("calendar_date")
        .agg(*delta_sums)
        .withColumns(running_totals)
    )
    return supply.withColumn("active_price", col("active_price").cast(MONEY))


def _listing_deltas(listing_snapshots: DataFrame, first_day: date) -> DataFrame:
    """Emit signed deltas that retract a listing's previous offer and add its current one."""
    window = snapshot_window("listing_id")
    attributes = ["host_user_id", "status", "monthly_price"]
    offer = when(col("status") == "active", struct("host_user_id", "monthly_price"))
    transitions = get_daily_states(listing_snapshots, "listing_id", attributes).select(
        greatest("snapshot_date", lit(first_day)).alias("calendar_date"),
        lag("snapshot_date").over(window).isNull().alias("is_first"),
        lag(offer).over(window).alias("withdrawn"),
        offer.alias("added"),
    )
    offers_by_sign = create_map(lit(-1), "withdrawn", lit(1), "added")
    signed_offers = transitions.filter(
        col("is_first") | ~col("added").eqNullSafe(col("withdrawn"))
    ).select(
        "calendar_date", "is_first", explode(offers_by_sign).alias("sign", "offer")
    )
    return signed_offers.select(
        "calendar_date",
        "offer.host_user_id",
        when(col("is_first") & (col("sign") == 1), 1).alias("known_listings"),
        when(isnotnull("offer"), col("sign")).otherwise(0).alias("active_listings"),
        when(col("sign") == 1, col("offer.monthly_price"))
        .otherwise(-col("offer.monthly_price"))
        .alias("active_price"),
    )


def _host_deltas(listing_deltas: DataFrame) -> DataFrame:
    """Sum deltas per host and day; `active_hosts` is +1 on activation and -1 on deactivation."""
    delta_sums = [
        F.sum(name).alias(name) for name in _SUPPLY_COLUMNS if name != "active_hosts"
    ]
    daily_deltas = listing_deltas.groupBy("host_user_id", "calendar_date").agg(
        *delta_sums
    )
    current_count = F.sum("active_listings").over(
        cumulative_window("calendar_date", "host_user_id")
    )
    previous_count = current_count - col("active_listings")
    host_delta = (current_count > 0).cast("int") - (previous_count > 0).cast("int")
    return daily_deltas.withColumn(
        "active_hosts", when(isnotnull("host_user_id"), host_delta)
    )
