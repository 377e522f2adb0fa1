"""Detect record boundaries in RFC 4180 files that are split across tasks.

Files are read as text lines, so Spark can split them anywhere. A line with an odd number of quotes
opens or closes a multiline field. A line is therefore part of a multiline record if it is an
odd-quote line or follows an odd number of them. A first pass counts odd-quote lines per split and
captures each file's header. Files with no such lines are then read without a shuffle. For the rest,
cumulative counts carry the quote state across splits, and only multiline records are shuffled.
"""

from collections import defaultdict
from collections.abc import Iterator
from itertools import accumulate, groupby, pairwise
from operator import attrgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    ceil,
    col,
    collect_list,
    count_if,
    left,
    length,
    lit,
    min_by,
    monotonically_increasing_id,
    octet_length,
    replace,
    sort_array,
    struct,
    when,
)

from cohortline.errors import MalformedInputError
from cohortline.operators.rows import create_small_df

_SPLIT_KEY = ["file", "split"]


def read_records_by_header(
    spark: SparkSession, path: str, column_name: str
) -> Iterator[tuple[str, DataFrame]]:
    """Yield each header found at `path` with a DataFrame of its files' raw `record` strings.

    Headers are expected to contain `column_name`. Blank lines and repeated headers are skipped.
    Raises `MalformedInputError` if a file ends inside a quoted field.
    """
    lines_df = spark.read.text(path, lineSep="\n").select(
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("split"),
        col("value").alias("line"),
    )
    # Safe to collect: one row per split, as much as the driver already holds to plan the scan.
    splits = sorted(
        _summarize_splits(lines_df, column_name).collect(), key=attrgetter(*_SPLIT_KEY)
    )
    groups, odd_line_count = defaultdict(list), 0
    for file, file_splits in groupby(splits, attrgetter("file")):
        file_splits = list(file_splits)
        *prior_counts, odd_line_count = accumulate(
            (split.odd_lines for split in file_splits), initial=odd_line_count
        )
        if odd_line_count % 2:
            raise MalformedInputError(
                f"malformed record in {file}: a quote is never closed"
            )
        split_states = [
            (file, split.split, count)
            for split, count in zip(file_splits, prior_counts, strict=True)
        ]
        groups[
            _read_header(lines_df, file_splits), odd_line_count > prior_counts[0]
        ] += split_states

    for (header, has_multiline), split_states in groups.items():
        file_filter = col("file").isin({file for file, _, _ in split_states})
        group_df = lines_df.filter(file_filter) if len(groups) > 1 else lines_df
        merged_df = (
            _merge_multiline_records(group_df, split_states)
            if has_multiline
            else group_df
        )
        records_df = merged_df.select(
            _strip_carriage_return(col("line")).alias("record")
        )
        yield header, records_df.filter(~col("record").isin("", header))


def _has_odd_quote_count() -> Column:
    line = col("line")
    return (octet_length(line) - octet_length(replace(line, lit('"')))) % 2 == 1


def _strip_carriage_return(line: Column) -> Column:
    return when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(line)


def _summarize_splits(lines_df: DataFrame, column_name: str) -> DataFrame:
    """Count odd-quote lines per split, and capture its `first_line` if it could be a header."""
    header_candidate = when(col("line").contains(column_name), col("line"))
    partial_counts_df = (
        lines_df.withColumn("number", monotonically_increasing_id())
        .groupBy(*_SPLIT_KEY, when(col("split") == 0, header_candidate).alias("text"))
        .agg(
            F.min("number").alias("number"),
            count_if(_has_odd_quote_count()).alias("odd_lines"),
        )
    )
    return partial_counts_df.groupBy(_SPLIT_KEY).agg(
        min_by("text", "number").alias("first_line"),
        F.sum("odd_lines").alias("odd_lines"),
    )


def _read_header(lines_df: DataFrame, splits: list[Row]) -> str:
    header = splits[0].first_line
    if header is None or header.count('"') % 2:
        file_rows = (
            lines_df.filter(col("file") == splits[0].file)
            .select("line")
            .toLocalIterator()
        )
        prefixes = accumulate((row.line for row in file_rows), "{}\n{}".format)
        header = next(text for text in prefixes if text.count('"') % 2 == 0)
    return header.removesuffix("\r")


def _merge_multiline_records(
    lines_df: DataFrame, split_states: list[tuple]
) -> DataFrame:
    """Merge the lines of each multiline record into one row, passing other lines through."""
    numbered_df = _number_lines(lines_df, split_states)
    line = col("line").cast("string").alias("line")
    # The n-th multiline record spans odd-quote lines 2n - 1 through 2n.
    is_multiline = col("odd") | (col("so_far") % 2 == 1)
    fragments_df = numbered_df.filter(is_multiline).withColumn(
        "record", ceil(col("so_far") / 2)
    )
    sorted_lines = sort_array(collect_list(struct("place", "number", line)))["line"]
    grouped_fragments = fragments_df.repartition("record").groupBy("record")
    merged_df = grouped_fragments.agg(array_join(sorted_lines, "\n").alias("line"))
    return (
        numbered_df.filter(~is_multiline).select(line).union(merged_df.select("line"))
    )


def _number_lines(lines_df: DataFrame, split_states: list[tuple]) -> DataFrame:
    """Number the lines within each split and compute a running count of odd-quote lines.

    Returns each `line` as bytes, with its split index (`place`), line number (`number`) and running
    count (`so_far`). A task reads a split's lines in order and counts them in a single pass, which
    avoids the shuffle and sort that a window function would need.
    """

    def add_running_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        split_index = line_number = odd_line_count = None
        for batch in batches:
            boundaries = np.flatnonzero(
                np.diff(batch["place"].to_numpy(), prepend=-1, append=-1)
            )
            for chunk in (batch[start:end] for start, end in pairwise(boundaries)):
                if chunk["place"][0].as_py() != split_index:
                    split_index = chunk["place"][0].as_py()
                    line_number = 0
                    odd_line_count = chunk["carried"][0].as_py()
                line_numbers = line_number + np.arange(1, len(chunk) + 1)
                running_counts = odd_line_count + np.cumsum(
                    chunk["odd"].to_numpy(zero_copy_only=False)
                )
                line_number = line_numbers[-1]
                odd_line_count = running_counts[-1]
                passthrough_cols = {
                    name: chunk[name] for name in ("line", "odd", "place")
                }
                yield pa.record_batch(
                    passthrough_cols
                    | {"number": line_numbers, "so_far": running_counts}
                )

    indexed_splits = [
        (*split, split_index) for split_index, split in enumerate(split_states)
    ]
    schema = "file string, split long, carried long, place int"
    # Broadcast the small split lookup table so that the join preserves line order.
    joined_df = lines_df.join(
        broadcast(create_small_df(lines_df.sparkSession, indexed_splits, schema)),
        _SPLIT_KEY,
    )
    binary_df = joined_df.select(
        col("line").cast("binary"),
        _has_odd_quote_count().alias("odd"),
        "place",
        "carried",
    )
    return binary_df.mapInArrow(
        add_running_counts,
        "line binary, odd boolean, place int, number long, so_far long",
    )
