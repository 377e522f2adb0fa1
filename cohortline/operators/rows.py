"""Utilities for creating, combining and partitioning DataFrames."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from math import ceil

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, explode, inline, lit, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_TARGET_ROWS_PER_SORT_TASK = 500_000
_MAX_ROWS_PER_SORT_TASK = 4_000_000
# By default Spark streams shuffle writes up to this many partitions; above it, tasks buffer output.
_STREAMED_PARTITIONS = 200


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union `dfs` by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_source_name(dfs: Mapping[str, DataFrame], source_col: str) -> DataFrame:
    """Union `dfs` by column name, adding each DataFrame's name as a leading `source_col`."""
    return union_by_name(
        df.select(lit(name).alias(source_col), "*") for name, df in dfs.items()
    )


def pad_with_labels(df: DataFrame, label_col: str, labels: Sequence[str]) -> DataFrame:
    """Add an otherwise null row per label, so that grouping by `label_col` includes every label."""
    exploded_labels = explode(array(*map(lit, labels))).alias(label_col)
    return union_by_name(
        [df, create_single_row_df(df.sparkSession).select(exploded_labels)]
    )


def create_single_row_df(spark: SparkSession) -> DataFrame:
    """Create a DataFrame with one row and no columns, for selecting generators and literals."""
    return spark.range(1, numPartitions=1).select()


def create_small_df(
    spark: SparkSession, records: Iterable[Sequence], schema_ddl: str
) -> DataFrame:
    """Create a DataFrame of known size from a few Python records, such as model coefficients."""
    schema = StructType.fromDDL(schema_ddl)
    row_dicts = [dict(zip(schema.names, record, strict=True)) for record in records]
    return spark.createDataFrame(
        pa.Table.from_pylist(row_dicts, to_arrow_schema(schema)), schema
    )


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def estimate_sort_partitions(df: DataFrame) -> int:
    """Return a partition count that keeps per-task sorts small. Triggers a count of `df`.

    The result is at least `spark.sql.shuffle.partitions`. Rows per task may grow up to a limit
    before the partition count crosses the threshold at which shuffle writes are buffered.
    """
    row_count = df.count()
    target_partitions = min(
        ceil(row_count / _TARGET_ROWS_PER_SORT_TASK), _STREAMED_PARTITIONS
    )
    return max(
        get_shuffle_partitions(df),
        target_partitions,
        ceil(row_count / _MAX_ROWS_PER_SORT_TASK),
    )


def select_evaluated_once(
    df: DataFrame, *columns: Column | str, keep: Sequence[str] = ()
) -> DataFrame:
    """Select `columns`, evaluating each exactly once per row.

    After a plain `select`, Spark inlines an expression into each filter that uses it and prunes it
    if it is unused. Neither suits expensive parsing that also serves as validation, and neither
    optimisation applies to the output of a generator.
    """
    return df.select(*keep, inline(array(struct(*columns))))
