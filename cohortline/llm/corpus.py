"""Shared helpers for corpus operators: document keys and intermediate table storage.

A documents table has an integer `doc_id`, a string `text` and optional additional columns.
"""

import os
import pickle
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, lower, lpad, struct, xxhash64

from cohortline.errors import MissingInputError
from cohortline.session import session_settings
from cohortline.storage.files import draft_folder, make_scratch_folder

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table `name` from `data_dir`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in `folder`, which defaults to $TOKENIZER_DIR."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise MissingInputError(
            f"name the folder that holds {name}, or set TOKENIZER_DIR"
        )
    return os.path.join(folder, name)


def to_hex(value: Column) -> Column:
    """Format a 64-bit integer as 16 lowercase hexadecimal digits."""
    return lpad(lower(F.hex(value)), 16, "0")


def text_or_empty(column: str = "text") -> Column:
    """Return `column` with nulls replaced by empty strings."""
    return coalesce(col(column), lit(""))


def document_key() -> Column:
    """Build a non-null join `key` that works even when document ids are null or duplicated."""
    doc_id = col("doc_id").cast("long")
    text_hash = xxhash64(text_or_empty())
    return struct(doc_id.alias("doc_id"), text_hash.alias("text_hash")).alias("key")


def with_document_key(documents_df: DataFrame) -> DataFrame:
    """Add the join `key` and nest each row in a `document` struct to avoid name collisions."""
    return documents_df.select(document_key(), struct("*").alias("document"))


def stored(rows: DataFrame) -> DataFrame:
    """Materialize `rows` in the shared scratch folder so the result survives executor loss.

    Upstream shuffle files are deleted immediately rather than at a later garbage collection,
    so a multi-step job only needs enough disk space for its largest step.
    """
    return _materialize_to_parquet(rows, make_scratch_folder(rows.sparkSession))


@contextmanager
def stored_for_now(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize a large table like `stored`, but only for the duration of the `with` block."""
    spark = rows.sparkSession
    with draft_folder(spark, make_scratch_folder(spark)) as folder:
        yield _materialize_to_parquet(rows, folder)


def broadcast(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object from this package with its class definition, which executors may lack."""
    return spark.sparkContext.broadcast(_PickleByValue(value))


def _materialize_to_parquet(rows: DataFrame, folder: str) -> DataFrame:
    spark = rows.sparkSession
    with session_settings(spark, _SHUFFLE_CLEANUP_CONF):
        rows.write.parquet(f"{folder}/rows", compression="zstd")
    return spark.read.schema(rows.schema).parquet(f"{folder}/rows")


class _PickleByValue:
    """Wrapper that unpickles to its value. Spark would otherwise pickle the class by reference."""

    def __init__(self, value: object) -> None:
        self._value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self._value),)
