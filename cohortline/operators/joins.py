"""Lookup and as-of joins that tolerate skewed join keys."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    isnull,
    last,
    lit,
    pmod,
    spark_partition_id,
    struct,
    xxhash64,
)

from cohortline.operators.picks import get_tiebreak_columns
from cohortline.operators.rows import estimate_sort_partitions, union_by_name
from cohortline.operators.series import cumulative_window
from cohortline.operators.snapshots import SNAPSHOT_DATE


def lookup_join(
    fact_df: DataFrame, dim_df: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a many-to-one join that lets Spark split hot keys across tasks.

    Adaptive query execution splits a skewed join partition only if both sides come directly from a
    shuffle. A dimension just aggregated by `join_keys` does not, so a hot key would stay in one
    task. Adding the key's hash to the join forces a new shuffle on both sides. A dimension that
    turns out to be small is still broadcast.
    """
    key_hash = xxhash64(*join_keys)
    left_df, right_df = (
        df.withColumn("key_hash", key_hash) for df in (fact_df, dim_df)
    )
    return left_df.join(right_df, ["key_hash", *join_keys], how).drop("key_hash")


def matching(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Left semi join `rows` to the distinct `keys`, on all columns of `keys`."""
    return lookup_join(rows, keys, keys.columns, "left_semi").select(rows.columns)


def as_of_join(
    fact_df: DataFrame,
    snapshots_df: DataFrame,
    key: str,
    date_col: str,
    aliases: Mapping[str, str],
) -> DataFrame:
    """Join each fact to its entity's attributes as of `date_col`, or nulls if it had none yet.

    `aliases` maps snapshot columns to their output names.
    """
    return lookup_join(
        fact_df,
        lookup_states_as_of(fact_df, snapshots_df, key, date_col, aliases),
        [key, date_col],
        "left",
    )


def lookup_states_as_of(
    fact_df: DataFrame,
    snapshots_df: DataFrame,
    key: str,
    date_col: str,
    aliases: Mapping[str, str],
) -> DataFrame:
    """Return one row per distinct key and date in `fact_df` that has a snapshot on or before it.

    Snapshots and requested dates are unioned and aggregated to one row per entity and day, then the
    last known state is forward-filled. Facts are never joined to candidate snapshots, and an
    entity's timeline is bounded by the number of days.

    The aggregation is sort-based, so it runs after the shuffle: each task sorts one partition
    rather than a whole input split. The `lane` column salts the key by input split to spread hot
    keys. Both inputs are counted eagerly, so that more rows produce more partitions rather than
    larger ones.
    """
    tiebreak_order = [
        name for name in snapshots_df.columns if name not in (key, SNAPSHOT_DATE)
    ]
    tiebreak_cols = get_tiebreak_columns([SNAPSHOT_DATE, *tiebreak_order], aliases)
    # Nulls sort first in a struct, so precede each value with an is-null flag to sort them last.
    state = struct(
        *(field for name in tiebreak_cols for field in (isnull(name), col(name)))
    )
    states_df = snapshots_df.select(
        key, col(SNAPSHOT_DATE).alias(date_col), state.alias("state")
    )
    requested_df = fact_df.select(key, date_col, lit(True).alias("asked"))
    agg_exprs = [F.min("state").alias("state"), bool_or("asked").alias("asked")]
    timelines_df = union_by_name([states_df, requested_df])
    num_partitions = estimate_sort_partitions(timelines_df)
    salted_partition_id = pmod(
        F.hash(key).cast("long") + spark_partition_id(), lit(num_partitions)
    )
    daily_df = (
        timelines_df.dropna(subset=[key, date_col])
        .withColumn("lane", salted_partition_id.cast("int"))
        .repartitionById(num_partitions, "lane")
        .groupBy(key, date_col, "lane")
        .agg(*agg_exprs)
        .repartition(num_partitions, key)
        .groupBy(key, date_col)
        .agg(*agg_exprs)
    )
    filled_df = daily_df.withColumn(
        "state", last("state", True).over(cumulative_window(date_col, key))
    )
    output_cols = (col("state")[name].alias(alias) for name, alias in aliases.items())
    return filled_df.filter(col("asked") & col("state").isNotNull()).select(
        key, date_col, *output_cols
    )
