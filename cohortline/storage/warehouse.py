"""A directory of named Parquet tables."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cohortline.errors import MissingInputError
from cohortline.session import run_concurrently
from cohortline.storage import files

_SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}


class Warehouse:
    """Parquet tables stored at `<root>/<name>`.

    If `root` is omitted, tables are written to a new scratch directory under
    `spark.checkpoint.dir`, which is deleted when the application exits.
    """

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        self.spark = spark
        self.root = str(root) if root else files.make_scratch_folder(spark)
        self._schemas: dict[str, StructType] = {}

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def holds(self, name: str) -> bool:
        """Return whether the table exists and was fully written."""
        has_success_marker = files.exists(self.spark, self.path(f"{name}/_SUCCESS"))
        return has_success_marker and files.has_glob_match(
            self.spark, self.path(name), "*.parquet"
        )

    def read(self, name: str, schema: StructType | str | None = None) -> DataFrame:
        """Read a table, raising `MissingInputError` if it is missing or incomplete.

        Pass `schema` to skip schema inference.
        """
        if not self.holds(name):
            raise MissingInputError(
                f"{self.root} holds no table {name} that is complete"
            )
        schema = schema or self._schemas.get(name)
        reader = self.spark.read.schema(schema) if schema else self.spark.read
        return reader.parquet(self.path(name))

    def read_partitions(self, name: str, schema: StructType) -> DataFrame:
        """Read a partitioned table. The result is empty if no partition has been written yet."""
        paths = [self.path(name)] if files.exists(self.spark, self.path(name)) else []
        return self.spark.read.schema(schema).parquet(*paths).select(schema.names)

    def replace(self, name: str, rows: DataFrame, **options: str) -> DataFrame:
        """Overwrite the table with `rows` and return the stored rows."""
        writer = rows.write.mode("overwrite").option("compression", "zstd")
        writer.options(**_SUCCESS_MARKER_OPTIONS, **options).parquet(self.path(name))
        self._schemas[name] = rows.schema
        return self.spark.read.schema(rows.schema).parquet(self.path(name))

    def replace_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Run `replace` concurrently for several independent tables."""
        writes = {
            name: partial(self.replace, name, rows) for name, rows in tables.items()
        }
        return run_concurrently(self.spark, writes)

    def replace_partitions(
        self, name: str, rows: DataFrame, partitions: DataFrame
    ) -> None:
        """Overwrite the given partitions with `rows`, leaving the others unchanged.

        `partitions` is a small DataFrame with one row per partition, whose values must not need
        path escaping. Listed partitions with no data in `rows` are truncated.
        """
        columns = partitions.columns
        if files.exists(self.spark, self.path(name)):
            for partition in partitions.subtract(
                rows.select(columns).distinct()
            ).collect():
                folder = "/".join(
                    [name, *(f"{column}={partition[column]}" for column in columns)]
                )
                if files.exists(self.spark, self.path(folder)):
                    self.replace(folder, rows.drop(*columns).limit(0))
        writer = rows.write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.partitionBy(*columns).parquet(self.path(name))

    @contextmanager
    def drafts(self) -> Iterator["Warehouse"]:
        """Yield a nested warehouse for staging tables and delete it on exit."""
        with files.draft_folder(self.spark, self.root) as folder:
            yield Warehouse(self.spark, folder)

    @contextmanager
    def safety_copy(self, name: str, rows: DataFrame) -> Iterator[DataFrame]:
        """Yield a backup of `rows` stored as `name`. It is deleted unless the block raises."""
        yield self.replace(name, rows)
        files.delete_folder(self.spark, self.path(name))


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize `rows` in scratch storage to truncate lineage and survive executor loss."""
    return Warehouse(rows.sparkSession).replace("rows", rows)
