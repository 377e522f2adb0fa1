"""Deduplication helpers that select one row per key."""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col


def first_per_key(
    df: DataFrame, keys: Sequence[str], sort_cols: Sequence[Column]
) -> DataFrame:
    """Return the first row for each key, ordered by `sort_cols`.

    Spark also applies the window group limit before the shuffle, so each task emits one row per
    key regardless of skew.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*sort_cols))
    return (
        df.withColumn("position", row_number)
        .filter(col("position") == 1)
        .drop("position")
    )


def ascending_nulls_last(columns: Sequence[str]) -> list[Column]:
    """Return the standard tiebreak ordering: ascending, strings by code point, nulls last."""
    return [asc_nulls_last(name) for name in columns]


def get_tiebreak_columns(
    tiebreak_order: Sequence[str], required_cols: Collection[str]
) -> list[str]:
    """Return the shortest prefix of `tiebreak_order` that contains all `required_cols`.

    Later columns only break ties between rows with the same required values, so they can be pruned.
    """
    return list(tiebreak_order[: max(map(tiebreak_order.index, required_cols)) + 1])
