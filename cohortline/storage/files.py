"""File utilities for any Hadoop-compatible file system that Spark can write to."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from cohortline.errors import CohortlineError


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    file_system, hadoop_path = _resolve_path(spark, path)
    return file_system.exists(hadoop_path)


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in `folder`, or an empty list if it does not exist."""
    file_system, hadoop_path = _resolve_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        entry.getPath().getName() for entry in file_system.listStatus(hadoop_path)
    )


def has_glob_match(spark: SparkSession, folder: str, pattern: str) -> bool:
    """Return whether any entry in `folder` matches the glob `pattern`. `folder` must exist."""
    file_system, hadoop_path = _resolve_path(spark, folder)
    name_filter = _get_hadoop_class(spark, "GlobFilter")(pattern)
    return len(file_system.listStatus(hadoop_path, name_filter)) > 0


def make_folder(spark: SparkSession, path: str) -> str:
    """Create the directory if it is missing and return its fully qualified path."""
    file_system, hadoop_path = _resolve_path(spark, path)
    file_system.mkdirs(hadoop_path)
    return file_system.makeQualified(hadoop_path).toString()


def read_text(spark: SparkSession, path: str) -> str | None:
    """Return the contents of a small control file, or None if it does not exist."""
    file_system, hadoop_path = _resolve_path(spark, path)
    if not file_system.exists(hadoop_path):
        return None
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8")
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small control file via a staging file, so readers never see a partial write."""
    staging_path = f"{path}.{uuid.uuid4().hex}.draft"
    file_system, hadoop_path = _resolve_path(spark, staging_path)
    stream = file_system.create(hadoop_path)
    try:
        stream.write(text.encode("utf-8"))
    finally:
        stream.close()
    publish(spark, staging_path, path)


def publish(spark: SparkSession, staging_path: str, path: str) -> None:
    """Rename a staged file to its final path, atomically if the file system supports it."""
    hadoop = spark._jvm.org.apache.hadoop.fs
    file_system, target = _resolve_path(spark, path)
    options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    options[0] = hadoop.Options.Rename.OVERWRITE
    context = hadoop.FileContext.getFileContext(
        file_system.getUri(), file_system.getConf()
    )
    context.rename(hadoop.Path(staging_path), target, options)


@contextmanager
def draft_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a new hidden staging directory under `parent` and delete it on exit."""
    path = f"{parent}/_draft-{uuid.uuid4().hex}"
    file_system, hadoop_path = _resolve_path(spark, path)
    file_system.mkdirs(hadoop_path)
    try:
        yield path
    finally:
        delete_folder(spark, path)


def delete_folder(spark: SparkSession, path: str) -> None:
    """Recursively delete a working directory. Only use this on one the caller just wrote."""
    file_system, hadoop_path = _resolve_path(spark, path)
    file_system.delete(hadoop_path, True)


def make_scratch_folder(spark: SparkSession) -> str:
    """Create a scratch directory that all executors share and that is deleted at shutdown."""
    path = f"{_get_scratch_root(spark)}/cohortline-{uuid.uuid4().hex}"
    file_system, hadoop_path = _resolve_path(spark, path)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    return path


def _get_scratch_root(spark: SparkSession) -> str:
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not context.master.startswith("local"):
        raise CohortlineError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return f"file:{tempfile.gettempdir()}"


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = _get_hadoop_class(spark, "Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _get_hadoop_class(spark: SparkSession, name: str):
    # Resolving the fully qualified name takes one JVM call instead of one per package.
    return getattr(spark._jvm, f"org.apache.hadoop.fs.{name}")
