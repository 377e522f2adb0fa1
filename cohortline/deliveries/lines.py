"""Parse and validate delivered lines. Lines are processed independently, without a shuffle."""

import logging
from contextlib import AbstractContextManager
from datetime import date
from functools import partial, reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_size,
    coalesce,
    col,
    get,
    isnotnull,
    isnull,
    lit,
    sort_array,
    transform,
    when,
)
from pyspark.sql.types import StringType

from cohortline.errors import MalformedInputError
from cohortline.functions.csv_text import parse_record, parse_value
from cohortline.model.staging import stage_source
from cohortline.operators.rows import select_evaluated_once, union_by_name
from cohortline.session import cached, run_concurrently
from cohortline.sources.inputs import read_table
from cohortline.sources.schemas import LANDING, SOURCES, Source

log = logging.getLogger(__name__)

# Rejection reasons in order of precedence. Only the first match is reported.
REJECT_REASONS = ("unknown_file", "bad_header", "bad_fields", "bad_value")

PROVENANCE_COLUMNS = ["line_id", "delivery_date"]
_RAW_LINE_COLUMNS = [*PROVENANCE_COLUMNS, "file_name", "raw_line"]


class DeliveredLines:
    """Landing table rows, split into typed rows for the five inputs and rejected lines."""

    def __init__(self, landing: DataFrame) -> None:
        self.landing = landing
        self._parsed: dict[Source, DataFrame] = {}

    def of_file(self, source: Source) -> "DeliveredLines":
        """Return the lines whose file name matches `source`."""
        return DeliveredLines(self.landing.filter(col("file_name") == source.file_name))

    def in_batches(self, count: int) -> list["DeliveredLines"]:
        """Split the lines into up to `count` batches of whole delivery days, oldest first."""
        days = sorted(
            day for (day,) in self.landing.select("delivery_date").distinct().collect()
        )
        batches = (
            days[len(days) * n // count : len(days) * (n + 1) // count]
            for n in range(count)
        )
        delivery_date = col("delivery_date")
        return [
            DeliveredLines(self.landing.filter(delivery_date.isin(batch)))
            for batch in batches
            if batch
        ]

    def accepted(self, source: Source) -> DataFrame:
        """Return the valid lines of `source` as typed rows with `line_id` and `delivery_date`."""
        lines = self._parse(source).filter(col("reason").isNull())
        return lines.select(*PROVENANCE_COLUMNS, *source.columns)

    def malformed(self, source: Source) -> DataFrame:
        """Return the malformed raw lines of `source` with their rejection `reason`."""
        lines = self._parse(source).filter(col("reason").isNotNull())
        return lines.select(*_RAW_LINE_COLUMNS, "reason")

    def rejected(self) -> DataFrame:
        """Return all raw lines that are malformed or from unknown files, with their `reason`."""
        unmatched = self.landing.filter(
            ~col("file_name").isin([s.file_name for s in SOURCES])
        )
        unknown = unmatched.select(
            *_RAW_LINE_COLUMNS, lit("unknown_file").alias("reason")
        )
        return union_by_name([unknown, *map(self.malformed, SOURCES)])

    def stage(self, source: Source, strict: bool = False) -> DataFrame:
        """Stage the rows of `source`. Malformed lines log a warning, or raise if `strict`."""
        malformed_count = self.malformed(source).count()
        message = f"{source.file_name}: {malformed_count} malformed lines"
        if malformed_count and strict:
            raise MalformedInputError(message)
        log.log(logging.WARNING if malformed_count else logging.INFO, message)
        return stage_source(source, self.accepted(source)).drop("delivery_date")

    def parsed_once(self) -> AbstractContextManager[None]:
        """Return a context manager that caches the parsed lines to avoid reparsing them."""
        tasks = {source: partial(self._parse, source) for source in SOURCES}
        return cached(*run_concurrently(self.landing.sparkSession, tasks).values())

    def _parse(self, source: Source) -> DataFrame:
        if source not in self._parsed:
            lines = self.of_file(source).landing
            self._parsed[source] = _cast_fields(_align_fields(lines, source), source)
        return self._parsed[source]


def read_lines(
    spark: SparkSession, data_dir: str, since: date | None = None
) -> DeliveredLines:
    """Read the landing table in `data_dir`, optionally only lines delivered on or after `since`."""
    landing = read_table(spark, data_dir, LANDING)
    return DeliveredLines(
        landing.filter(col("delivery_date") >= since) if since else landing
    )


def _align_fields(lines: DataFrame, source: Source) -> DataFrame:
    """Split each line into `texts` in the column order of `source`, and flag any `layout_fault`."""
    split = lines.select(
        *_RAW_LINE_COLUMNS,
        (col("header_line") == ",".join(source.columns)).alias("usual_header"),
        F.split("header_line", ",").alias("header"),
        parse_record(col("raw_line")).alias("fields"),
    )
    # Fast path: most headers match the schema exactly, so the lookup by column name is skipped.
    exact_match = col("usual_header")
    known_columns = sort_array(
        F.filter("header", lambda name: name.isin(source.columns))
    )
    header_ok = (
        exact_match | (known_columns == lit(sorted(source.columns)))
    ).eqNullSafe(True)
    fields_ok = array_size("fields").eqNullSafe(array_size("header"))
    reordered = transform(
        lit(source.columns),
        lambda name: get("fields", array_position("header", name).cast("int") - 1),
    )
    return split.select(
        *_RAW_LINE_COLUMNS,
        when(~header_ok, "bad_header")
        .when(~fields_ok, "bad_fields")
        .alias("layout_fault"),
        when(exact_match, col("fields")).otherwise(reordered).alias("texts"),
    )


def _cast_fields(aligned: DataFrame, source: Source) -> DataFrame:
    """Cast fields to the `source` schema. Only rejected lines have a `reason` and `raw_line`."""
    values = [
        parse_value(get("texts", index), field.dataType).alias(field.name)
        for index, field in enumerate(source.schema)
    ]
    cast_errors = [
        isnull(field.name) & (get("texts", index) != "")
        for index, field in enumerate(source.schema)
        if field.dataType != StringType()
    ]
    reason = coalesce(
        "layout_fault", when(reduce(or_, cast_errors), "bad_value")
    ).alias("reason")
    typed = select_evaluated_once(
        aligned.select("*", *values), reason, *source.columns, keep=_RAW_LINE_COLUMNS
    )
    return typed.withColumn("raw_line", when(isnotnull("reason"), col("raw_line")))
