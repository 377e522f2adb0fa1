"""User change history, attribute transitions and marketplace roles."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    inline,
    isnotnull,
    lag,
    lead,
    lit,
    row_number,
    struct,
    when,
    zeroifnull,
)

from cohortline.functions.periods import month_start
from cohortline.operators.snapshots import get_daily_states, snapshot_window

TRACKED_COLUMNS = ("state", "status")


def build_scd2_history(
    user_snapshots: DataFrame, tracked_columns: Sequence[str] = TRACKED_COLUMNS
) -> DataFrame:
    """Build SCD Type 2 history, one version per tracked change. `valid_to` is exclusive."""
    window = snapshot_window("user_id")
    current = struct(*tracked_columns)
    states = get_daily_states(user_snapshots, "user_id", tracked_columns)
    flagged = states.withColumn(
        "changed", ~current.eqNullSafe(lag(current).over(window))
    )
    return flagged.filter("changed").select(
        "user_id",
        row_number().over(window).alias("version_no"),
        *tracked_columns,
        col("snapshot_date").alias("valid_from"),
        lead("snapshot_date").over(window).alias("valid_to"),
    )


def count_transitions(
    user_snapshots: DataFrame, tracked_columns: Sequence[str] = TRACKED_COLUMNS
) -> DataFrame:
    """Count transitions and distinct users per month, tracked column and from/to value pair."""
    states = get_daily_states(user_snapshots, "user_id", tracked_columns)
    with_previous = states.withColumn(
        "before", lag(struct(*tracked_columns)).over(snapshot_window("user_id"))
    )
    transitions = [
        struct(
            lit(name).alias("attribute"),
            col(f"before.{name}").alias("from_value"),
            col(name).alias("to_value"),
        )
        for name in tracked_columns
    ]
    return (
        with_previous.filter(isnotnull("before"))
        .select("user_id", "snapshot_date", inline(array(*transitions)))
        .filter(~col("from_value").eqNullSafe(col("to_value")))
        .withColumn("change_month", month_start("snapshot_date"))
        .groupBy("change_month", "attribute", "from_value", "to_value")
        .agg(
            count("*").alias("change_count"),
            count_distinct("user_id").alias("user_count"),
        )
    )


def assign_roles(
    users: DataFrame, listing_snapshots: DataFrame, reservations: DataFrame
) -> DataFrame:
    """Classify each user as host (in any listing snapshot), renter, both or neither."""
    listing_counts = listing_snapshots.groupBy(
        col("host_user_id").alias("user_id")
    ).agg(count_distinct("listing_id").alias("listing_count"))
    reservation_counts = reservations.groupBy("user_id").agg(
        count("*").alias("reservation_count")
    )
    is_host = isnotnull("listing_count")
    is_renter = isnotnull("reservation_count")
    role = (
        when(is_host & is_renter, "both")
        .when(is_host, "host")
        .when(is_renter, "renter")
    )
    return (
        users.select("user_id")
        .join(listing_counts, "user_id", "left")
        .join(reservation_counts, "user_id", "left")
        .select(
            "user_id",
            role.otherwise("neither").alias("user_role"),
            zeroifnull("listing_count").alias("listing_count"),
            zeroifnull("reservation_count").alias("reservation_count"),
        )
    )
