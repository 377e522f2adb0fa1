"""Cutting repeated spans out of texts."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    octet_length,
    size,
    when,
)

from cohortline.llm.corpus import with_document_key, text_or_empty
from cohortline.llm.repeats.spans import SPANS_TYPE, find_repeated_spans


def remove_repeats(documents: DataFrame, min_bytes: int = 50) -> DataFrame:
    """For every row its `doc_id`, `n_bytes`, removed `spans` and the `kept` bytes between them.

    A byte of the UTF-8 text is removed if it lies in a string of `min_bytes` that a document with
    a smaller id holds too. All strings are judged on the input, and repeats within a document
    stay. Spans are maximal and run from `start` up to `end`.

    Null is the empty text. Rows that share an id take nothing from each other, and each is
    returned. A row with a null id is neither earlier nor later than any, and is kept whole.
    """
    text = text_or_empty("document.text")
    return _with_spans(documents.select("doc_id", "text"), min_bytes).select(
        "document.doc_id",
        octet_length(text).cast("long").alias("n_bytes"),
        "spans",
        arrow_udf(_remove_spans_as_bytes, "binary")(text, "spans").alias("kept"),
    )


def drop_repeated_passages(documents: DataFrame, min_bytes: int = 50) -> DataFrame:
    """The rows with what `remove_repeats` finds cut out of their `text`; other columns stay.

    A character that loses any of its bytes goes entirely. A row goes if the cuts leave nothing of
    it. Texts without repeats, null and empty ones included, are unchanged.
    """
    # Declared non-deterministic, the function is not run a second time for the filter below.
    kept_text = arrow_udf(_remove_spans_as_text, "string").asNondeterministic()
    rest = kept_text(text_or_empty("document.text"), "spans")
    cut = _with_spans(documents, min_bytes).withColumn("rest", rest)
    untouched = size("spans") == 0
    text = when(untouched, col("document.text")).otherwise(col("rest"))
    left = cut.filter(untouched | (col("rest") != ""))
    return left.select(col("document").withField("text", text).alias("row")).select(
        "row.*"
    )


def _with_spans(documents: DataFrame, min_bytes: int) -> DataFrame:
    joined = with_document_key(documents).join(
        find_repeated_spans(documents, min_bytes), "key", "left"
    )
    return joined.select(
        "document", coalesce("spans", array().cast(SPANS_TYPE)).alias("spans")
    )


def _remove_spans_as_bytes(texts: pa.Array, spans: pa.Array) -> pa.Array:
    return pa.array(map(b"".join, _iter_retained_segments(texts, spans)), pa.binary())


def _remove_spans_as_text(texts: pa.Array, spans: pa.Array) -> pa.Array:
    kept = (
        "".join(piece.decode(errors="ignore") for piece in pieces)
        for pieces in _iter_retained_segments(texts, spans)
    )
    return pa.array(kept, pa.string())


def _iter_retained_segments(texts: pa.Array, spans: pa.Array) -> Iterator[list[bytes]]:
    starts, ends = (side.to_numpy().tolist() for side in spans.flatten().flatten())
    first = 0
    for text, count in zip(
        texts.cast(pa.large_binary()), spans.value_lengths(), strict=True
    ):
        data, own = text.as_py(), slice(first, first + count.as_py())
        gaps = zip([0, *ends[own]], [*starts[own], len(data)], strict=True)
        yield [data[start:end] for start, end in gaps]
        first = own.stop
