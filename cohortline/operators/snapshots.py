"""Queries on sparse snapshot tables, where a row is valid from its `snapshot_date` until the next.

Rows with a null date are ignored. If an entity has several rows on one day, the first is kept,
sorting ascending by the columns in schema order. `attributes` lists the columns to return and
defaults to all of them.

Every function first deduplicates the history to at most one row per entity and day. A per-entity
window is then bounded by the number of days, regardless of how many raw rows the entity has.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import col, desc, explode, isnull, lead, lit

from cohortline.functions.periods import month_start, next_closing_day
from cohortline.operators.picks import (
    get_tiebreak_columns,
    first_per_key,
    ascending_nulls_last,
)

SNAPSHOT_DATE = "snapshot_date"


def snapshot_window(key: str) -> WindowSpec:
    """Return a per-entity window ordered oldest to newest, for use on this module's results."""
    return Window.partitionBy(key).orderBy(SNAPSHOT_DATE)


def latest_first_order(tiebreak_order: Sequence[str]) -> list[Column]:
    """Return the sort order that puts an entity's latest snapshot first."""
    return [desc(SNAPSHOT_DATE), *ascending_nulls_last(tiebreak_order)]


def snapshot_as_of(
    snapshots_df: DataFrame,
    key: str,
    as_of_date: date,
    attributes: Sequence[str] | None = None,
) -> DataFrame:
    """Return each entity's latest snapshot on or before `as_of_date`."""
    return _get_latest_per_period(
        snapshots_df.filter(col(SNAPSHOT_DATE) <= as_of_date), key, {}, attributes
    )


def get_daily_states(
    snapshots_df: DataFrame, key: str, attributes: Sequence[str] | None = None
) -> DataFrame:
    """Deduplicate snapshots to one row per entity and snapshot date."""
    return _get_latest_per_period(
        snapshots_df, key, {SNAPSHOT_DATE: col(SNAPSHOT_DATE)}, attributes
    )


def get_month_end_states(
    snapshots_df: DataFrame, key: str, attributes: Sequence[str] | None = None
) -> DataFrame:
    """Return each entity's latest snapshot for every `month` in which it has one."""
    return _get_latest_per_period(
        snapshots_df, key, {"month": month_start(SNAPSHOT_DATE)}, attributes
    )


def snapshots_as_of_dates(
    snapshots_df: DataFrame,
    key: str,
    as_of_dates: Sequence[date],
    attributes: Sequence[str] | None = None,
) -> DataFrame:
    """Compute `snapshot_as_of` for several dates (`as_of_date`) in one pass over the history."""
    dates = sorted(set(as_of_dates))
    history_df = snapshots_df.filter(col(SNAPSHOT_DATE) <= dates[-1])
    period_cols = {"first_closing": next_closing_day(col(SNAPSHOT_DATE), dates)}
    latest_df = _get_latest_per_period(history_df, key, period_cols, attributes)
    intervals_df = latest_df.withColumn(
        "replaced_at", lead("first_closing").over(snapshot_window(key))
    )
    as_of = col("as_of_date")
    not_superseded = isnull("replaced_at") | (as_of < col("replaced_at"))
    return (
        intervals_df.select(explode(lit(dates)).alias("as_of_date"), "*")
        .filter((as_of >= col("first_closing")) & not_superseded)
        .drop("first_closing", "replaced_at")
    )


def _get_latest_per_period(
    snapshots_df: DataFrame,
    key: str,
    period_cols: dict[str, Column],
    attributes: Sequence[str] | None,
) -> DataFrame:
    tiebreak_order = [
        name for name in snapshots_df.columns if name not in (key, SNAPSHOT_DATE)
    ]
    attributes = attributes or tiebreak_order
    tiebreak_cols = get_tiebreak_columns(tiebreak_order, attributes)
    dated_df = snapshots_df.filter(col(SNAPSHOT_DATE).isNotNull()).select(
        key, *tiebreak_cols, SNAPSHOT_DATE
    )
    latest_df = first_per_key(
        dated_df.withColumns(period_cols),
        [key, *period_cols],
        latest_first_order(tiebreak_cols),
    )
    return latest_df.drop(*(name for name in tiebreak_cols if name not in attributes))
