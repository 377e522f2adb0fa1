"""Tests that streaming jobs match their batch results regardless of arrival order or failures."""

import random
from datetime import date
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    date_sub,
    explode,
    sequence,
    weekday,
    zeroifnull,
)

from cohortline import Inputs, Model, Warehouse
from cohortline.deliveries import loading
from cohortline.deliveries.lines import DeliveredLines
from cohortline.errors import CohortlineError
from cohortline.operators.snapshots import snapshot_as_of
from cohortline.sources.schemas import AD_SPEND, LANDING
from cohortline.streaming.base import StreamJob, read_streams
from cohortline.streaming.entities import (
    CurrentListings,
    DailyCohorts,
    ListingLtv,
    Signups,
)
from cohortline.streaming.ingestion import DeliveryIngestion
from cohortline.streaming.totals import BookingWindows, DailySpend
from tests import tangled_tables
from tests.support import assert_same_rows

TABLES = tangled_tables.generate_tables(seed=1)


def loaded_at_once(model: Model) -> DataFrame:
    landing_df = model.inputs[LANDING]
    warehouse = Warehouse(landing_df.sparkSession)
    loading.load(DeliveredLines(landing_df), warehouse)
    return loading.count_stored_lines(warehouse)


def matched_predictions(model: Model) -> DataFrame:
    origins_df = model.listing_origins("listed_date", "city", "state")
    matched_df = model.inputs.predictions.join(origins_df, "listing_id")
    return matched_df.select(
        "prediction_id", *origins_df.columns, "host_ltv", "model_version"
    )


def windows_by_trying_every_start(model: Model) -> DataFrame:
    start_dates = explode(
        sequence(date_sub("reservation_date", 27), "reservation_date")
    )
    return (
        model.inputs.reservations.join(
            model.listing_origins("state"), "listing_id", "left"
        )
        .withColumn("window_start", start_dates)
        .filter(weekday("window_start") == 0)
        .groupBy("window_start", "state")
        .agg(count("*"), zeroifnull(F.sum("amount")))
    )


EXPECTED_BATCH_RESULTS = {
    DeliveryIngestion: loaded_at_once,
    DailySpend: lambda model: model.fct_ad_spend_daily,
    Signups: lambda model: model.signups,
    ListingLtv: matched_predictions,
    DailyCohorts: lambda model: model.cohorts("daily"),
    CurrentListings: lambda model: snapshot_as_of(
        model.inputs.listings, "listing_id", date.max
    ),
    BookingWindows: windows_by_trying_every_start,
}


def make_job(kind: type, warehouse: Warehouse, inputs: Inputs) -> StreamJob:
    return (
        kind(warehouse, inputs.listings) if kind is BookingWindows else kind(warehouse)
    )


def deliver(spark, inbox: Path, kind: type, waves: int, wave: int) -> Inputs:
    """Write one of `waves` random splits of the job's inputs to `inbox` and return the streams."""
    for source in kind.sources:
        rows = random.Random(7).sample(TABLES[source], len(TABLES[source]))[wave::waves]
        tangled_tables.write_rows(inbox / source.name / f"{wave}.parquet", source, rows)
    return read_streams(spark, str(inbox))


def crash_before_commit(job: StreamJob, streams: Inputs) -> None:
    """Simulate a crash after the tables are written but before Spark commits the micro-batch."""

    def store_then_crash(batch_df: DataFrame, batch_id: int) -> None:
        type(job).store(job, batch_df, batch_id)
        raise OSError("power lost")

    job.store = store_then_crash
    with pytest.raises(StreamingQueryException, match="power lost"):
        job.catch_up(streams)


@pytest.mark.parametrize("kind", EXPECTED_BATCH_RESULTS)
def test_exactly_once_across_batches_and_crash(
    spark, tangled, tmp_path, warehouse, kind
):
    deliver_split = partial(deliver, spark, tmp_path / "inbox", kind, 3)
    make_job(kind, warehouse, tangled).catch_up(deliver_split(0))
    crash_before_commit(make_job(kind, warehouse, tangled), deliver_split(1))

    resumed_job = make_job(kind, warehouse, tangled)
    resumed_job.catch_up(deliver_split(2))
    expected = EXPECTED_BATCH_RESULTS[kind](Model(tangled)).collect()
    assert_same_rows(resumed_job.result(), expected)

    resumed_job.compact()
    assert_same_rows(resumed_job.result(), expected)
    change_files = Path(warehouse.root).glob("*/_changes/*/*.parquet")
    assert not any(pq.read_metadata(path).num_rows for path in change_files)


def test_job_resumes_after_crash_and_compaction(spark, tangled, tmp_path, warehouse):
    deliver_split = partial(deliver, spark, tmp_path / "inbox", Signups, 4)
    job = Signups(warehouse)
    job.compact()
    for wave in range(3):
        job.catch_up(deliver_split(wave))
    streams = deliver_split(3)
    crash_before_commit(Signups(warehouse), streams)

    job.compact()
    with pytest.raises(CohortlineError, match="was its checkpoint lost"):
        job.store(tangled.users, 0)
    job.catch_up(streams)
    assert_same_rows(job.result(), Model(tangled).signups)


def test_cohorts_include_ltv_and_spend_arriving_before_users(
    spark, tangled, tmp_path, warehouse
):
    for source in DailyCohorts.sources:
        (tmp_path / source.name).mkdir()
    job = DailyCohorts(warehouse)
    for source in reversed(DailyCohorts.sources):
        assert job.result().isEmpty()
        tangled_tables.write_rows(
            tmp_path / source.name / "all.parquet", source, TABLES[source]
        )
        job.catch_up(read_streams(spark, str(tmp_path)))
    assert_same_rows(job.result(), Model(tangled).cohorts("daily"))


def test_running_job_processes_files_on_arrival(spark, tangled, tmp_path, warehouse):
    (tmp_path / AD_SPEND.name).mkdir()
    job = DailySpend(warehouse)
    query = job.start(
        read_streams(spark, str(tmp_path), files_per_batch=1), every="0 seconds"
    )
    try:
        for part in range(4):
            staging_path = tmp_path / f"{part}.parquet"
            tangled_tables.write_rows(staging_path, AD_SPEND, TABLES[AD_SPEND][part::4])
            staging_path.rename(tmp_path / AD_SPEND.name / staging_path.name)
        query.processAllAvailable()
    finally:
        query.stop()
    assert job.table.next_batch() == 4
    assert_same_rows(job.result(), Model(tangled).fct_ad_spend_daily)
