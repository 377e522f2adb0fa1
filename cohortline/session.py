"""Spark session helpers for setup, config overrides, concurrent actions and caching."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Name = TypeVar("Name")
Result = TypeVar("Result")


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. `master` defaults to the one set by `spark-submit`.

    Results do not depend on session settings. Adaptive query execution handles skewed join keys.
    """
    defaults = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        # One batch of the live model compiles more classes than the default codegen cache holds.
        "spark.sql.codegen.cache.maxEntries": "5000",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.ui.enabled": "false",
    }
    builder = SparkSession.builder.appName("cohortline").config(
        map=defaults | dict(settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply `settings`, restoring the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in reversed(previous_settings.items()):
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def run_concurrently(
    spark: SparkSession, jobs: Mapping[Name, Callable[[], Result]]
) -> dict[Name, Result]:
    """Run independent Spark actions concurrently to improve cluster utilization.

    Every job runs to completion even if another fails. The first failure in `jobs` order is then
    raised.
    """
    with ThreadPoolExecutor(max(len(jobs), 1)) as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(job))
            for name, job in jobs.items()
        }
    return {name: future.result() for name, future in futures.items()}


@contextmanager
def cached(*frames: DataFrame) -> Iterator[None]:
    """Eagerly cache `frames` for reuse within the block, and unpersist them on exit.

    Materializing the cache also gives the planner accurate size statistics, so it broadcasts them
    exactly when they are small. Lineage is preserved, so blocks are recomputed on executor loss.
    """
    cache_jobs = [
        df.persist().write.format("noop").mode("append").save for df in frames
    ]
    try:
        run_concurrently(frames[0].sparkSession, dict(enumerate(cache_jobs)))
        yield
    finally:
        for df in frames:
            df.unpersist()
