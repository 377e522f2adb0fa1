"""A common interface to the five input tables, independent of storage format."""

from collections.abc import Callable
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession

from cohortline.errors import MissingInputError
from cohortline.sources.csv_files import read_csv
from cohortline.sources.schemas import (
    AD_SPEND,
    LISTINGS,
    PREDICTIONS,
    RESERVATIONS,
    SOURCES,
    USERS,
    Source,
)
from cohortline.storage import files


class Inputs:
    """Typed input tables, loaded lazily so that a job requires only those it reads.

    `open_source` may return any DataFrame with the source's columns, for example
    `Inputs(lambda source: spark.table(f"raw.{source.name}"))`.
    """

    def __init__(self, open_source: Callable[[Source], DataFrame]) -> None:
        # Jobs rely on the declared types, and break ties in the declared column order.
        self._open = cache(lambda s: open_source(s).select(s.columns).to(s.schema))

    def __getitem__(self, source: Source) -> DataFrame:
        return self._open(source)

    @property
    def users(self) -> DataFrame:
        return self[USERS]

    @property
    def listings(self) -> DataFrame:
        return self[LISTINGS]

    @property
    def predictions(self) -> DataFrame:
        return self[PREDICTIONS]

    @property
    def ad_spend(self) -> DataFrame:
        return self[AD_SPEND]

    @property
    def reservations(self) -> DataFrame:
        return self[RESERVATIONS]


def read_table(spark: SparkSession, data_dir: str, source: Source) -> DataFrame:
    """Read the file or directory `<data_dir>/<name>.parquet`.

    The five inputs fall back to `<name>.csv` if the Parquet path does not exist.
    """
    parquet_path = f"{data_dir}/{source.name}.parquet"
    if source in SOURCES and not files.exists(spark, parquet_path):
        return read_csv_inputs(spark, data_dir)[source]
    return spark.read.schema(source.schema).parquet(parquet_path)


def read_inputs(spark: SparkSession, data_dir: str) -> Inputs:
    """Read the Parquet or CSV inputs in `data_dir`."""
    return Inputs(partial(read_table, spark, data_dir))


def read_csv_inputs(spark: SparkSession, input_dir: str) -> Inputs:
    """Read the inputs from `<name>.csv` files or directories. All five must exist."""
    paths = {source: f"{input_dir}/{source.file_name}" for source in SOURCES}
    missing = [
        source.file_name for source in SOURCES if not files.exists(spark, paths[source])
    ]
    if missing:
        raise MissingInputError(f"{input_dir} lacks {', '.join(missing)}")
    return Inputs(lambda source: read_csv(spark, paths[source], source))
