"""Load delivered lines into five typed tables and a quarantine table."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, count_if, isnull, lit, md5
from pyspark.sql.types import StructType

from cohortline.deliveries.lines import (
    PROVENANCE_COLUMNS,
    REJECT_REASONS,
    DeliveredLines,
)
from cohortline.operators.rows import union_by_name
from cohortline.session import run_concurrently
from cohortline.sources.schemas import LANDING, SOURCES, Source
from cohortline.storage.warehouse import Warehouse

QUARANTINE_TABLE = "quarantine"


def route_lines(
    lines: DeliveredLines, write: Callable[[str, DataFrame], object]
) -> None:
    """Route each line to one of the six tables, calling `write` with each table's name and rows."""

    def write_accepted(source: Source) -> None:
        write(source.name, lines.accepted(source))

    tasks = {source.name: partial(write_accepted, source) for source in SOURCES}
    tasks[QUARANTINE_TABLE] = lambda: write(QUARANTINE_TABLE, lines.rejected())
    with lines.parsed_once():
        run_concurrently(lines.landing.sparkSession, tasks)


def load(lines: DeliveredLines, warehouse: Warehouse) -> None:
    """Load whole files, overwriting only the partitions for their delivery dates and file names.

    This makes reloads idempotent and lets a missing file be backfilled on its own.
    """
    file_names = {source.name: source.file_name for source in SOURCES}

    def overwrite_partitions(table: str, df: DataFrame) -> None:
        if table == QUARANTINE_TABLE:
            quarantine(lines, warehouse)
        else:
            file_lines = lines.landing.filter(col("file_name") == file_names[table])
            warehouse.replace_partitions(
                table, df, file_lines.select("delivery_date").distinct()
            )

    route_lines(lines, overwrite_partitions)


def quarantine(lines: DeliveredLines, warehouse: Warehouse) -> None:
    """Write rejected lines, overwriting the partitions for the same delivery dates and files."""
    # Unknown files can have arbitrary names, so partition by a hash of the name.
    file_hash = concat(lit("md5-"), md5("file_name")).alias("file")
    partitions = lines.landing.select("delivery_date", file_hash).distinct()
    warehouse.replace_partitions(
        QUARANTINE_TABLE, lines.rejected().select("*", file_hash), partitions
    )


def read_loaded(warehouse: Warehouse, source: Source) -> DataFrame:
    """Read the typed rows loaded for `source`."""
    schema = StructType(
        [*(LANDING.schema[name] for name in PROVENANCE_COLUMNS), *source.schema]
    )
    return warehouse.read_partitions(source.name, schema)


def read_quarantine(warehouse: Warehouse) -> DataFrame:
    """Read the rejected lines from the quarantine table."""
    fields = [field for field in LANDING.schema if field.name != "header_line"]
    return warehouse.read_partitions(
        QUARANTINE_TABLE, StructType(fields).add("reason", "string")
    )


def count_stored_lines(warehouse: Warehouse) -> DataFrame:
    """Count loaded lines, and rejected lines by reason, per delivery date and file."""
    loaded = [
        read_loaded(warehouse, s).select(
            "delivery_date", lit(s.file_name).alias("file_name")
        )
        for s in SOURCES
    ]
    rejected = read_quarantine(warehouse).select("delivery_date", "file_name", "reason")
    return (
        union_by_name([rejected, *loaded])
        .groupBy("delivery_date", "file_name")
        .agg(
            count_if(isnull("reason")).alias("loaded_lines"),
            *(
                count_if(col("reason") == reason).alias(reason)
                for reason in REJECT_REASONS
            ),
        )
    )
