"""Merge delivered lines into the inputs.

Snapshot lines are appended. Prediction and spend lines are upserted: the latest delivered line
replaces all rows with its key. Lines with a null id are skipped. Each rule selects a minimum or
maximum row, so the outcome is unaffected by processing order or replays.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import desc_nulls_last, lit

from cohortline.deliveries.lines import DeliveredLines
from cohortline.operators.joins import lookup_join
from cohortline.operators.picks import first_per_key
from cohortline.operators.snapshots import SNAPSHOT_DATE
from cohortline.sources.inputs import Inputs
from cohortline.sources.schemas import Source


def latest_delivered_first() -> list[Column]:
    """Return the sort order within a key: latest delivery first, rows without provenance last."""
    return [desc_nulls_last("delivery_date"), desc_nulls_last("line_id")]


def with_null_provenance(df: DataFrame) -> DataFrame:
    """Add null provenance columns to an input table, so any delivered line takes precedence."""
    return df.withColumns(
        {"line_id": lit(None).cast("bigint"), "delivery_date": lit(None).cast("date")}
    )


def filter_usable_lines(lines: DeliveredLines, source: Source) -> DataFrame:
    """Return the accepted lines of `source` with non-null keys. The snapshot date may be null."""
    return lines.accepted(source).dropna(
        subset=[c for c in source.key if c != SNAPSHOT_DATE]
    )


def merge_rows(source: Source, existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Merge the usable `incoming` lines of `source` into its `existing` rows."""
    if SNAPSHOT_DATE not in source.key:
        incoming = first_per_key(incoming, source.key, latest_delivered_first())
        existing = lookup_join(
            existing, incoming.select(*source.key), source.key, "left_anti"
        )
    return existing.unionByName(incoming.select(source.columns))


def merge_inputs(inputs: Inputs, lines: DeliveredLines) -> Inputs:
    """Return `inputs` with all `lines` merged in, as a full rebuild would read them."""
    return Inputs(
        lambda source: merge_rows(
            source, inputs[source], filter_usable_lines(lines, source)
        )
    )
