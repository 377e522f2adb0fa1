"""User status projection using a monthly Markov chain."""

from datetime import date

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    isnotnull,
    lead,
    lit,
    when,
)

from cohortline.domain import USER_STATUSES
from cohortline.functions.periods import calendar_months_between
from cohortline.operators.rows import create_small_df
from cohortline.operators.snapshots import snapshot_window, get_month_end_states


def project_statuses(
    user_snapshots: DataFrame,
    first_month_end: date,
    last_month_end: date,
    months_ahead: int,
) -> DataFrame:
    """Project user counts by status from `last_month_end`, assuming past transition rates hold.

    Spark aggregates the history to at most twelve rows of counts; the transition matrix is 3x3.
    """
    index_of = USER_STATUSES.index
    transition_counts, user_counts = np.zeros((len(USER_STATUSES),) * 2), np.zeros(
        len(USER_STATUSES)
    )
    for row in _count_status_transitions(
        user_snapshots, first_month_end, last_month_end
    ).collect():
        transition_counts[
            index_of(row.status), index_of(row.status)
        ] += row.months_stayed
        user_counts[index_of(row.status)] += row.still_open
        if row.next_status:
            transition_counts[
                index_of(row.status), index_of(row.next_status)
            ] += row.stays
    transition_counts += np.diag(transition_counts.sum(axis=1) == 0)
    transition_matrix = transition_counts / transition_counts.sum(axis=1, keepdims=True)

    projections = []
    for month in range(months_ahead + 1):
        projections += [
            (month, status, float(user_counts[index_of(status)]))
            for status in USER_STATUSES
        ]
        user_counts = user_counts @ transition_matrix
    schema = "months_ahead int, status string, expected_users double"
    return create_small_df(user_snapshots.sparkSession, projections, schema)


def _count_status_transitions(
    user_snapshots: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Count intervals by status and next status, without exploding to one row per user and month.

    An interval spanning n month ends has n - 1 self-transitions, then one to the next status.
    """
    window = snapshot_window("user_id")
    snapshots = user_snapshots.filter(col("snapshot_date") <= last_day)
    status = when(col("status").isin(*USER_STATUSES), col("status"))
    start = greatest(calendar_months_between(lit(first_day), "month"), lit(0))
    end = lead(start).over(window)
    intervals = get_month_end_states(snapshots, "user_id", ["status"]).select(
        status.alias("status"),
        lead(status).over(window).alias("next_status"),
        (
            coalesce(end, calendar_months_between(lit(first_day), lit(last_day)) + 1)
            - start
        ).alias("month_ends"),
        end.isNull().alias("open"),
    )
    return (
        intervals.filter(isnotnull("status") & (col("month_ends") > 0))
        .groupBy("status", "next_status")
        .agg(
            count("*").alias("stays"),
            F.sum(col("month_ends") - 1).alias("months_stayed"),
            count_if("open").alias("still_open"),
        )
    )
