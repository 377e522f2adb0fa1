"""Measure arrival delays, which determine how long published cohorts remain subject to change."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count,
    datediff,
    left,
    lit,
    percentile,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructField, TimestampNTZType

from cohortline.deliveries.lines import DeliveredLines
from cohortline.deliveries.merging import with_null_provenance
from cohortline.operators.picks import first_per_key
from cohortline.operators.rows import union_by_name, union_with_source_name
from cohortline.sources.inputs import Inputs
from cohortline.sources.schemas import SOURCES, Source
from cohortline.storage.warehouse import Warehouse


def compute_lateness(inputs: Inputs, lines: DeliveredLines) -> DataFrame:
    """Compute exact quantiles of the days from event date to delivery, per input and `kind`.

    A line is a `repeat` if it duplicates an input row or an earlier line, a `correction` if only
    its key was seen before, and otherwise `new`. Repeats do not indicate how late data arrives.
    The percentile aggregate stores a count per distinct delay, not the individual rows.
    """
    accepted = {source.name: lines.accepted(source) for source in SOURCES}
    stored = Warehouse(lines.landing.sparkSession).replace_all(accepted)
    matched = {
        s.name: _filter_by_delivered_keys(s, inputs[s], stored[s.name]) for s in SOURCES
    }
    existing = Warehouse(lines.landing.sparkSession).replace_all(matched)
    delays = {
        s.name: _compute_delays(s, existing[s.name], stored[s.name]) for s in SOURCES
    }
    return (
        union_with_source_name(delays, "table_name")
        .groupBy("table_name", "kind")
        .agg(
            count("*").alias("dated_lines"),
            percentile("days", 0.5).alias("median_days_late"),
            percentile("days", 0.9).alias("p90_days_late"),
            F.max("days").alias("max_days_late"),
        )
    )


def _filter_by_delivered_keys(
    source: Source, df: DataFrame, delivered: DataFrame
) -> DataFrame:
    """Keep rows whose key hash matches a delivered line. Other rows cannot affect its `kind`.

    Delivery volume grows with the inputs, so the delivered keys are not broadcast.
    """
    key_hash = xxhash64(*source.key)
    delivered_hashes = (
        delivered.select(*source.key).distinct().select(key_hash.alias("wanted"))
    )
    return df.join(
        delivered_hashes.hint("merge"), key_hash == col("wanted"), "left_semi"
    )


def _compute_delays(
    source: Source, existing: DataFrame, delivered: DataFrame
) -> DataFrame:
    """Return the `kind` and the delay in `days` of each line that has an event date."""
    dedup_keys = {
        "key": struct(*source.key),
        "row": struct(*map(_truncate_to_delivery_precision, source.schema)),
    }
    incoming = delivered.withColumns(dedup_keys)
    versions = union_by_name(
        [incoming, with_null_provenance(existing).withColumns(dedup_keys)]
    )
    for name in dedup_keys:
        earliest = first_per_key(
            versions, [name], [asc("delivery_date"), asc("line_id")]
        )
        first_seen_flags = earliest.select(
            "line_id", lit(True).alias(f"first_of_{name}")
        )
        incoming = incoming.join(first_seen_flags, "line_id", "left")
    kind = when(col("first_of_key"), "new").when(col("first_of_row"), "correction")
    days = datediff("delivery_date", col(source.dated_by).cast("date"))
    return incoming.select(
        kind.otherwise("repeat").alias("kind"), days.alias("days")
    ).dropna()


def _truncate_to_delivery_precision(field: StructField) -> Column:
    """Return the column at the precision of delivered lines, truncating timestamps to seconds."""
    if isinstance(field.dataType, TimestampNTZType):
        return left(col(field.name).cast("string"), lit(19)).alias(field.name)
    return col(field.name)
