"""String cleaning and normalization."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, lower, nullif, regexp_replace

# The lookbehind avoids quadratic scanning of long runs of interior spaces.
_OUTER_SPACES = r"\A\p{Zs}++|(?<!\p{Zs})\p{Zs}++\z"


def trim_spaces(text: Column | str) -> Column:
    """Trim Unicode space separators from both ends, including no-break spaces but not tabs."""
    return regexp_replace(text, _OUTER_SPACES, "")


def null_if_empty(text: Column | str) -> Column:
    """Replace empty strings with null."""
    return nullif(text, lit(""))


def normalize_name(name: Column | str) -> Column:
    """Remove whitespace from `name` and convert it to lowercase."""
    return lower(regexp_replace(name, r"[\t\r\n\p{Zs}]", ""))
