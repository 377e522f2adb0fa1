"""Base classes and helpers for streaming jobs.

No job sets a watermark. Rows can arrive years late and must still be counted, so state is either
bounded by the number of calendar periods or kept in stored tables. Spark's checkpoint replays a
batch with the same ID and rows, and every sink overwrites only that batch's output, which gives
exactly-once semantics.
"""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from cohortline.operators.rows import union_with_source_name
from cohortline.session import cached, run_concurrently
from cohortline.sources.inputs import Inputs
from cohortline.sources.schemas import Source
from cohortline.storage import files
from cohortline.storage.keyed_table import KeyedTable
from cohortline.storage.warehouse import Warehouse


def read_streams(
    spark: SparkSession, input_dir: str, files_per_batch: int | None = None
) -> Inputs:
    """Read each input as a stream of the Parquet files under `<input_dir>/<name>`."""

    def open_stream(source: Source) -> DataFrame:
        reader = spark.readStream.schema(source.schema).option(
            "recursiveFileLookup", True
        )
        # By default, Spark skips files last modified more than a week before the newest file.
        reader = reader.option("maxFileAge", "36500d")
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        return reader.parquet(f"{input_dir}/{source.name}")

    return Inputs(open_stream)


class StreamJob(ABC):
    """A streaming query and its output tables. Each job needs its own warehouse."""

    sources: tuple[Source, ...]
    # Upsert targets, in which each batch supersedes earlier rows.
    tables: Sequence[KeyedTable] = ()

    def __init__(self, warehouse: Warehouse) -> None:
        self.warehouse = warehouse

    @abstractmethod
    def transform(self, streams: Inputs) -> DataFrame:
        """Build the streaming DataFrame whose micro-batches are passed to `store`."""

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write a micro-batch to the tables. Must be idempotent, as batches can be replayed."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output stored so far."""

    def start(self, streams: Inputs, every: str | None = None) -> StreamingQuery:
        """Start or resume the query with trigger interval `every`, or `availableNow` if unset."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            self.transform(streams)
            .writeStream.outputMode("update")
            .foreachBatch(self.store)
            .option("checkpointLocation", self.warehouse.path("_checkpoint"))
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, streams: Inputs) -> None:
        """Process everything that has arrived since the last run, then stop."""
        self.start(streams).awaitTermination()

    def compact(self) -> None:
        """Compact the job's tables to remove superseded rows. The job must be stopped.

        Only batches committed in the checkpoint are included. An interrupted batch is rolled
        back, and Spark replays it when the job resumes.
        """
        spark = self.warehouse.spark
        commits = files.list_folder(spark, self.warehouse.path("_checkpoint/commits"))
        last_committed = max(map(int, filter(str.isdigit, commits)), default=0)

        def compact_table(table: KeyedTable) -> None:
            table.compact(last_committed)
            # An empty batch preserves the batch ID, so a lost checkpoint is still detected.
            table.upsert(table.read().limit(0), last_committed)

        if last_committed:
            run_concurrently(
                spark, {table: partial(compact_table, table) for table in self.tables}
            )


class MultiStreamJob(StreamJob):
    """A job that unions several inputs into one stream, so its tables have a single writer."""

    @abstractmethod
    def needed(self, streams: Inputs) -> dict[Source, DataFrame]:
        """Return each input pruned to the rows and columns that the job uses."""

    @abstractmethod
    def merge(self, source_dfs: dict[Source, DataFrame], batch_id: int) -> None:
        """Like `store`, but with one DataFrame per source. Columns pruned by `needed` are null."""

    def transform(self, streams: Inputs) -> DataFrame:
        return union_with_source_name(
            {s.name: df for s, df in self.needed(streams).items()}, "source"
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            source_dfs = {
                s: batch_df.filter(col("source") == s.name).to(s.schema)
                for s in self.sources
            }
            self.merge(source_dfs, batch_id)
