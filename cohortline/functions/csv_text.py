"""Strict parsing of CSV records and fields in string columns.

Spark's `from_csv` repairs malformed quoting and maps fields by position, and its casts accept text
such as `2023-1` or ` 7 `. Deliveries with these defects must be rejected.
"""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    transform,
    when,
)
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    StringType,
    TimestampNTZType,
)

# One RFC 4180 field. Possessive quantifiers keep matching linear and prevent stack overflows.
_FIELD = r'"[^"]*+(?:""[^"]*+)*+"|[^",\r\n]*+'
_RECORD = rf"\A(?:{_FIELD})(?:,(?:{_FIELD}))*+\z"

_DAY = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME = r"[0-9]{2}:[0-9]{2}:[0-9]{2}"

# The documented text format of each data type.
STRICT_FORMATS = {
    DateType: _DAY,
    TimestampNTZType: f"{_DAY}T{_TIME}",
    IntegerType: r"-?[0-9]++",
    DecimalType: r"-?[0-9]++(?:\.[0-9]++)?",
}

# Timestamps in database exports may also use a space separator and fractional seconds.
EXPORT_FORMATS = STRICT_FORMATS | {
    TimestampNTZType: rf"{_DAY}[T ]{_TIME}(?:\.[0-9]{{1,9}})?"
}


def parse_record(line: Column) -> Column:
    """Split a CSV record into unquoted fields, or return null if `line` is null or malformed."""
    raw_fields = regexp_extract_all(concat(line, lit(",")), lit(f"({_FIELD}),"))
    is_simple = ~(line.contains('"') | line.contains("\n") | line.contains("\r"))
    return when(is_simple, split(line, ",")).when(
        line.rlike(_RECORD), transform(raw_fields, _unquote)
    )


def parse_value(
    text: Column, data_type: DataType, formats: Mapping[type, str] = STRICT_FORMATS
) -> Column:
    """Parse `text` as `data_type`; return null if it is empty, malformed, invalid or out of range.

    Monetary amounts are cast directly to decimal and rounded to cents, half away from zero.
    """
    if isinstance(data_type, StringType):
        return when(text != "", text)
    return when(
        text.rlike(rf"\A{formats[type(data_type)]}\z"), text.try_cast(data_type)
    )


def _unquote(field: Column) -> Column:
    content = field.substr(lit(2), length(field) - 2)
    unescaped = replace(content, lit('""'), lit('"'))
    return when(field.startswith('"'), unescaped).otherwise(field)
