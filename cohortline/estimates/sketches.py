"""Approximate distinct counts, quantiles and heavy hitters from fixed-size, mergeable sketches."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    count_if,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    isnull,
    lit,
    percentile_approx,
    pmod,
    spark_partition_id,
    struct,
    trunc,
    when,
    xxhash64,
)

from cohortline.functions.measures import count_total
from cohortline.functions.periods import explode_grains
from cohortline.operators.rows import union_with_source_name
from cohortline.sources.inputs import Inputs
from cohortline.sources.schemas import SOURCES

# 2^14 HyperLogLog registers: at most 16 kB per sketch, for a standard error of 0.8%.
_REGISTER_BITS = 14

# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 10_000
QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}

# Table-wide sketches are pre-aggregated into this many groups, so the final task merges a bounded
# number of sketches instead of one per input partition.
_MERGE_GROUPS = 256


def profile_inputs(inputs: Inputs) -> DataFrame:
    """Compute row, null and approximate distinct counts per input column, in one scan per table."""
    return union_with_source_name(
        {s.name: _profile_table(inputs[s]) for s in SOURCES}, "table_name"
    )


def daily_renters(reservations: DataFrame) -> DataFrame:
    """Return the reservation count and a HyperLogLog sketch of renters for each day."""
    valid_reservations = reservations.dropna(subset=["user_id", "reservation_date"])
    return valid_reservations.groupBy("reservation_date").agg(
        count("*").alias("reservation_count"),
        _distinct_sketch("user_id").alias("renters"),
    )


def estimate_renters_by_grain(daily_sketches: DataFrame) -> DataFrame:
    """Estimate distinct renters per day, week, month and year by merging the daily sketches."""
    periods = daily_sketches.select(
        "*", explode_grains("reservation_date", "period_start")
    )
    return periods.groupBy("grain", "period_start").agg(
        F.sum("reservation_count").alias("reservation_count"),
        hll_sketch_estimate(hll_union_agg("renters")).alias("approx_renters"),
    )


def estimate_value_quantiles(predictions: DataFrame) -> DataFrame:
    """Estimate predicted LTV quantiles per model version and quarter."""
    cents = (col("host_ltv") * 100).cast("bigint")
    quarter = trunc(col("predicted_at").cast("date"), "quarter").alias("quarter_start")
    quarterly_stats = (
        predictions.filter(isnotnull("host_ltv"))
        .groupBy("model_version", quarter)
        .agg(
            count("*").alias("prediction_count"),
            percentile_approx(
                cents, list(QUANTILES.values()), _QUANTILE_ACCURACY
            ).alias("cents"),
        )
    )
    quantile_columns = {
        name: (get("cents", index).cast("decimal(14,0)") / 100).cast("decimal(14,2)")
        for index, name in enumerate(QUANTILES)
    }
    return quarterly_stats.withColumns(quantile_columns).drop("cents")


def find_heavy_hitters(
    df: DataFrame, group_key: str, column: str, share: float
) -> DataFrame:
    """Find the values of `column` that make up at least `share` of each group's non-null rows.

    There are no false negatives, and no value below half of `share` is reported. Counts are within
    `share` / 4 times the row count, as the sketch's error is at most 3.5 * row count / capacity.
    """
    capacity = lit(round(20 / share))
    top_k = lit(round(2 / share))
    partial_sketch = call_function("approx_top_k_accumulate", column, capacity)
    merged_sketch = call_function("approx_top_k_combine", "sketch", capacity)
    frequent_items = inline(call_function("approx_top_k_estimate", "sketch", top_k))
    return (
        df.filter(isnotnull(column))
        .select(group_key, column, _merge_group())
        .groupBy(group_key, "merge_group")
        .agg(count("*").alias("rows"), partial_sketch.alias("sketch"))
        .groupBy(group_key)
        .agg(F.sum("rows").alias("total_rows"), merged_sketch.alias("sketch"))
        .select(group_key, frequent_items.alias(column, "approx_rows"), "total_rows")
        .filter(col("approx_rows") >= 0.75 * share * col("total_rows"))
    )


def find_dominant_accounts(inputs: Inputs, share: float) -> DataFrame:
    """Find the hosts, renters and listings that each account for at least `share` of activity."""
    ids_by_kind = {
        "host": inputs.listings.select("host_user_id"),
        "renter": inputs.reservations.select("user_id"),
        "listing": inputs.reservations.select("listing_id"),
    }
    accounts = union_with_source_name(
        {kind: ids.toDF("account_id") for kind, ids in ids_by_kind.items()}, "kind"
    )
    return find_heavy_hitters(accounts, "kind", "account_id", share)


def _profile_table(df: DataFrame) -> DataFrame:
    partial_stats = (
        df.select("*", _merge_group())
        .groupBy("merge_group")
        .agg(
            count("*").alias("rows"),
            *(count_if(isnull(name)).alias(f"{name}_nulls") for name in df.columns),
            *(_distinct_sketch(name).alias(f"{name}_sketch") for name in df.columns),
        )
    )
    column_stats = [
        struct(
            lit(name).alias("column_name"),
            count_total("rows").alias("row_count"),
            count_total(f"{name}_nulls").alias("null_count"),
            hll_sketch_estimate(hll_union_agg(f"{name}_sketch")).alias(
                "approx_distinct"
            ),
        )
        for name in df.columns
    ]
    return partial_stats.agg(array(*column_stats).alias("columns")).select(
        inline("columns")
    )


def _distinct_sketch(column: str) -> Column:
    # Hash first to support every data type and to count empty strings, which the sketch skips.
    return hll_sketch_agg(when(isnotnull(column), xxhash64(column)), _REGISTER_BITS)


def _merge_group() -> Column:
    return pmod(spark_partition_id(), lit(_MERGE_GROUPS)).alias("merge_group")
