"""Collect task metrics for a block of code from the test Spark session's event log."""

import json
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from typing import NamedTuple

from pyspark.sql import SparkSession


class Task(NamedTuple):
    """Task metrics: input rows (files or cache), shuffle read/write rows and peak memory bytes."""

    rows_scanned: int
    rows_received: int
    rows_sent: int
    peak_memory: int


def event_log_settings(folder: Path) -> dict[str, str]:
    """Return the Spark session settings required by `measured_tasks`."""
    return {
        "spark.eventLog.enabled": "true",
        "spark.eventLog.dir": str(folder),
        "spark.eventLog.compress": "false",
        "spark.eventLog.rolling.enabled": "false",
        "spark.eventLog.includeTaskMetricsAccumulators": "false",
        "spark.eventLog.excludedPatterns": (
            "org.apache.spark.sql.execution.ui.SparkListenerSQLExecutionStart,"
            "org.apache.spark.sql.execution.ui.SparkListenerSQLAdaptiveExecutionUpdate,"
            "SparkListenerJobStart,SparkListenerStageSubmitted,SparkListenerStageCompleted,"
            "SparkListenerTaskStart"
        ),
    }


@contextmanager
def measured_tasks(spark: SparkSession) -> Iterator[list[Task]]:
    """Yield a list that is populated on exit with metrics for the tasks run in the block."""
    sc, tasks = spark.sparkContext, []
    (log_path,) = Path(sc.getConf().get("spark.eventLog.dir")).glob("*.inprogress")
    drain_listener_bus = sc._jsc.sc().listenerBus().waitUntilEmpty
    drain_listener_bus()
    start_offset = log_path.stat().st_size
    yield tasks
    drain_listener_bus()
    with log_path.open("rb") as events:
        events.seek(start_offset)
        for line in events:
            if line.startswith(b'{"Event":"SparkListenerTaskEnd"') and line.endswith(
                b"\n"
            ):
                if metrics := json.loads(line).get("Task Metrics"):
                    shuffle_read_rows = metrics["Shuffle Read Metrics"][
                        "Total Records Read"
                    ]
                    input_rows = metrics["Input Metrics"]["Records Read"]
                    shuffle_write_rows = metrics["Shuffle Write Metrics"][
                        "Shuffle Records Written"
                    ]
                    tasks.append(
                        Task(
                            input_rows,
                            shuffle_read_rows,
                            shuffle_write_rows,
                            metrics["Peak Execution Memory"],
                        )
                    )
