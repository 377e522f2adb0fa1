"""Tests for task memory usage and shuffle volume. All test data is synthetic."""

import pytest
from pyspark.sql import DataFrame

from cohortline import Inputs
from cohortline.audit import rules
from cohortline.catalog import get_package_queries
from cohortline.deliveries.lateness import compute_lateness
from cohortline.deliveries.lines import read_lines
from cohortline.operators.rows import estimate_sort_partitions
from cohortline.session import session_settings
from cohortline.sources.schemas import LISTINGS, RESERVATIONS
from tests.task_metrics import Task, measured_tasks

NO_BROADCAST_SETTINGS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def collect_task_metrics(df: DataFrame) -> list[Task]:
    """Execute `df` with automatic broadcast joins disabled and return its task metrics."""
    spark = df.sparkSession
    with session_settings(spark, NO_BROADCAST_SETTINGS), measured_tasks(spark) as tasks:
        df.write.format("noop").mode("append").save()
    return tasks


def test_as_of_join_does_not_buffer_input_splits(spark, tangled_dir):
    tasks = collect_task_metrics(
        get_package_queries("history")["as_of_join"](spark, tangled_dir)
    )
    assert {task.peak_memory for task in tasks if task.rows_scanned} == {0}


def test_amount_audit_does_not_buffer_input_splits(spark, tangled_dir):
    tasks = collect_task_metrics(
        get_package_queries("audit")["audit_reservation_amounts"](spark, tangled_dir)
    )
    assert {task.peak_memory for task in tasks if task.rows_scanned} == {0}


def test_amount_audit_increases_sort_parallelism_for_large_history(spark):
    row_count = 1_200_000
    df = spark.range(row_count, numPartitions=4).selectExpr(
        "id AS reservation_id",
        "hex(id DIV 4) AS listing_id",
        "date_from_unix_date(int(id % 4)) AS snapshot_date",
        "date_from_unix_date(2) AS reservation_date",
        "id % 4 AS monthly_price",
        "5 AS duration_months",
        "11 AS amount",
    )
    tables = {LISTINGS: df, RESERVATIONS: df.filter("reservation_id % 1000 = 0")}
    inputs = Inputs(lambda source: tables[source].to(source.schema))
    single_partition_settings = NO_BROADCAST_SETTINGS | {
        "spark.sql.shuffle.partitions": "1"
    }
    with session_settings(spark, single_partition_settings), measured_tasks(
        spark
    ) as tasks:
        actual = rules.reservation_amounts(inputs).collect()
    assert [(row.monthly_price, row.difference) for row in actual] == [(2, 1)] * (
        row_count // 1000
    )
    assert max(task.rows_received for task in tasks) < row_count / 2


@pytest.mark.parametrize(
    ("size", "partitions"),
    [(0, 8), (10_000_001, 21), (300_000_000, 200), (1_000_000_000, 250)],
)
def test_sort_partitions_scale_with_row_count(spark, size, partitions):
    assert estimate_sort_partitions(spark.range(size)) == partitions


def test_lateness_shuffles_existing_rows_once(spark, tangled_dir):
    row_count = 20_000
    ids = [
        f"md5(hex(id)) AS {name}_id"
        for name in ("user", "listing", "campaign", "reservation")
    ]
    df = spark.range(row_count).selectExpr(*ids)
    inputs = Inputs(lambda source: df.to(source.schema))
    with session_settings(spark, NO_BROADCAST_SETTINGS), measured_tasks(spark) as tasks:
        assert compute_lateness(inputs, read_lines(spark, tangled_dir)).collect()
    assert sum(task.rows_received for task in tasks) < 1.5 * 5 * row_count
