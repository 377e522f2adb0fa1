"""Order-dependent operators for groups too large for a single window partition."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    floor,
    lag,
    log1p,
    signum,
    spark_partition_id,
    struct,
)

from cohortline.operators.series import cumulative_window
from cohortline.storage.warehouse import materialize

# Bands per unit of log amount. Each is 0.4% wide, so 38-digit amounts need fewer than 45,000.
_BANDS_PER_LOG = 256


def with_previous_value(
    df: DataFrame, key: str, sort_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Add `previous`: `value_col` from the key's preceding row by `sort_cols`, null for the first.

    `key` and `value_col` must be non-null. Unlike a plain `lag`, this does not force a whole key
    into one task. Rows are range-partitioned, so a hot key spans many partitions. The lag is
    computed within each partition, and only its last row is carried across the boundary.
    """
    repartitioned_df = df.repartitionByRange(key, *sort_cols)
    blocks_df = materialize(repartitioned_df.withColumn("block", spark_partition_id()))
    last_row = F.max(struct(key, *sort_cols, col(value_col).alias("bridge")))
    last_rows_df = blocks_df.groupBy("block").agg(last_row.alias("end"))
    prev_block_end = lag("end").over(Window.orderBy("block"))
    boundaries_df = last_rows_df.select(
        "block",
        prev_block_end[key].alias(key),
        prev_block_end["bridge"].alias("bridge"),
    )
    prev_in_block = lag(value_col).over(
        Window.partitionBy(key, "block").orderBy(*sort_cols)
    )
    joined_df = blocks_df.join(boundaries_df, [key, "block"], "left")
    return joined_df.select(
        *df.columns, coalesce(prev_in_block, "bridge").alias("previous")
    )


def rank_amounts(df: DataFrame, amount_col: str) -> DataFrame:
    """Compute the exact descending ranking of a decimal column, with one row per distinct amount.

    `tied` counts the rows with that amount, `ahead` those with a greater one and `ranked` all rows.
    Amounts are ranked within narrow log-scale bands, so only the band totals go through a
    single-partition window.
    """
    value = col(amount_col).cast("double")
    band = (signum(value) * floor(log1p(F.abs(value)) * _BANDS_PER_LOG)).cast("int")
    counts_df = (
        df.groupBy(amount_col).agg(count("*").alias("tied")).withColumn("band", band)
    )
    bands_df = counts_df.groupBy("band").agg(F.sum("tied").alias("size"))
    running_window = cumulative_window(desc("band"))
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets_df = bands_df.select(
        "band",
        (F.sum("size").over(running_window) - col("size")).alias("band_offset"),
        F.sum("size").over(full_window).alias("ranked"),
    )
    offset_in_band = F.sum("tied").over(
        cumulative_window(desc(amount_col), "band")
    ) - col("tied")
    return counts_df.join(broadcast(offsets_df), "band", "left").select(
        amount_col,
        "tied",
        (col("band_offset") + offset_in_band).alias("ahead"),
        "ranked",
    )
