"""Strict reader for UTF-8 CSV input files with headers."""

import csv

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    concat,
    get,
    is_valid_utf8,
    left,
    lit,
    raise_error,
    when,
)
from pyspark.sql.types import StringType, StructField

from cohortline.errors import MalformedInputError, MissingInputError
from cohortline.functions.csv_text import EXPORT_FORMATS, parse_record, parse_value
from cohortline.operators.rows import select_evaluated_once, union_by_name
from cohortline.sources.csv_records import read_records_by_header
from cohortline.sources.schemas import Source

_MAX_ERROR_EXCERPT_CHARS = 200


def read_csv(spark: SparkSession, path: str, source: Source) -> DataFrame:
    """Read a CSV file or directory into the source schema, mapping columns by each file's header.

    Supports any RFC 4180 file, including quoted line breaks and LF or CRLF line endings. Large
    files are split across tasks. Empty fields, quoted or not, are null. A malformed record or value
    fails the job that reads it, even in a row or column that the job does not use.
    """
    header_groups = read_records_by_header(spark, path, source.key[-1])
    parsed_dfs = [
        _parse_records(records_df, _parse_header(header, source), source)
        for header, records_df in header_groups
    ]
    if not parsed_dfs:
        raise MissingInputError(
            f"{source.file_name} is empty; it needs at least a header"
        )
    return union_by_name(parsed_dfs)


def _parse_header(header: str, source: Source) -> list[str]:
    try:
        (column_names,) = csv.reader([header], strict=True)
    except csv.Error as exc:
        raise MalformedInputError(
            f"malformed header in {source.file_name}: {exc}"
        ) from exc
    if missing := [name for name in source.columns if name not in column_names]:
        raise MissingInputError(
            f"{source.file_name} lacks the columns {', '.join(missing)}"
        )
    if duplicates := [name for name in source.columns if column_names.count(name) > 1]:
        raise MalformedInputError(
            f"{source.file_name} repeats the columns {', '.join(duplicates)}"
        )
    return column_names


def _parse_records(
    records_df: DataFrame, column_names: list[str], source: Source
) -> DataFrame:
    record = col("record")
    tokenized_df = records_df.withColumn("fields", parse_record(record))
    is_well_formed = (array_size("fields") == len(column_names)) & is_valid_utf8(record)
    fields = when(is_well_formed, col("fields")).otherwise(
        _raise_parse_error("record", record, source)
    )
    validated_df = select_evaluated_once(tokenized_df, fields.alias("fields"))
    raw_values = {
        field: get("fields", column_names.index(field.name)) for field in source.schema
    }
    return select_evaluated_once(
        validated_df,
        *(_cast_field(text, field, source) for field, text in raw_values.items()),
    )


def _cast_field(text: Column, field: StructField, source: Source) -> Column:
    value = parse_value(text, field.dataType, EXPORT_FORMATS)
    if not isinstance(field.dataType, StringType):
        value = when(
            text != "", coalesce(value, _raise_parse_error(field.name, text, source))
        )
    return value.alias(field.name)


def _raise_parse_error(label: str, text: Column, source: Source) -> Column:
    message_prefix = lit(f"malformed {label} in {source.file_name}: ")
    return raise_error(
        concat(message_prefix, left(text, lit(_MAX_ERROR_EXCERPT_CHARS)))
    )
