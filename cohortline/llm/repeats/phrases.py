"""Extraction of shared segments from their texts, and pruning before suffix sorting.

Most phrases fall inside a duplicated passage. Later documents repeat such a phrase in full, and its
first occurrence shares no window with a different phrase, so neither needs sorting. Phrases are
packed into arrays up to this stage; only those that survive pruning become individual rows.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, size, zeroifnull

from cohortline.llm import arrays
from cohortline.llm.repeats.anchors import (
    compute_phrase_anchors,
    assign_shards,
    hash_windows,
)

_PHRASES_PER_GROUP = 2**17
_LOCATION_COLUMNS = ("doc_id", "holder", "start", "windows", "frequent")
_GROUPED_SEGMENTS_SCHEMA = (
    "lot long, doc_id array<long>, holder array<long>, start array<int>, "
    "windows array<tinyint>, frequent array<boolean>, bytes binary"
)
_PRUNED_SCHEMA = (
    "doc_id long, holder long, start int, end int, anchor long, phrase binary"
)


def prune_phrases(
    texts: DataFrame, segments: DataFrame, length: int, num_shards: int
) -> DataFrame:
    """Reduce `segments` to duplicate and candidate byte ranges [`start`, `end`) of text `holder`.

    A row with a null `phrase` is a full duplicate. The other rows carry their bytes and `anchor`,
    and include the first text that contains each of their windows.
    """
    num_segments = segments.agg(zeroifnull(F.sum(size("windows")))).first()[0]
    num_groups = max(math.ceil(num_segments / _PHRASES_PER_GROUP), num_shards)
    shard = assign_shards(col("holder"), num_shards).alias("shelf")
    texts_by_shard = texts.select(shard, "holder", "doc_id", "text").groupBy("shelf")
    cogrouped = texts_by_shard.cogroup(segments.groupBy("shelf"))
    packed_segments = cogrouped.applyInArrow(
        lambda left, right: _extract_segment_bytes(left, right, length, num_groups),
        _GROUPED_SEGMENTS_SCHEMA,
    )
    return packed_segments.groupBy("lot").applyInArrow(
        lambda group: _prune_group(group, length), _PRUNED_SCHEMA
    )


def _extract_segment_bytes(
    texts: pa.Table, segments: pa.Table, length: int, num_groups: int
) -> pa.Table:
    """Return a shard's segments with their `bytes`, one row per group (`lot`) of anchor buckets."""
    offsets, data = arrays.offsets_and_bytes(texts["text"].combine_chunks())
    locations = {
        name: pc.list_flatten(segments[name]).to_numpy()
        for name in _LOCATION_COLUMNS[1:]
    }
    row_indices = pc.index_in(locations["holder"], texts["holder"]).to_numpy()
    counts = pc.list_value_length(segments["holder"]).to_numpy()
    group_ids = np.repeat(segments["bucket"].to_numpy() % num_groups, counts)
    locations = {"doc_id": texts["doc_id"].to_numpy()[row_indices], **locations}
    packed_segments = arrays.group_into_lists(
        "lot", group_ids, locations | {"at": offsets[row_indices] + locations["start"]}
    )

    width = length + int(locations["windows"].max(initial=0))
    suffixes = sliding_window_view(np.pad(data, (0, width)), width)
    last_window = np.arange(width) - (length - 1)
    compress = zstandard.ZstdCompressor(level=1).compress
    payloads = [
        compress(
            suffixes[starts.values.to_numpy()][
                last_window < windows.values.to_numpy()[:, None]
            ]
        )
        for starts, windows in zip(
            packed_segments["at"], packed_segments["windows"], strict=True
        )
    ]
    packed_segments = packed_segments.drop_columns("at").append_column(
        "bytes", pa.array(payloads, pa.binary())
    )
    return pa.Table.from_batches([packed_segments])


def _prune_group(packed_segments: pa.Table, length: int) -> pa.Table:
    doc_id, text_id, start, windows, is_frequent = (
        pc.list_flatten(packed_segments[name]).to_numpy() for name in _LOCATION_COLUMNS
    )
    sizes = windows.astype(np.int64) + (length - 1)
    data = b"".join(
        map(
            zstandard.ZstdDecompressor().decompress,
            packed_segments["bytes"].to_pylist(),
        )
    )
    offsets = arrays.sizes_to_offsets(sizes)
    phrases = arrays.to_binary_array(offsets, data).dictionary_encode()
    phrase_indices = phrases.indices.to_numpy()
    first_doc = np.full(len(phrases.dictionary), doc_id.max())
    np.minimum.at(first_doc, phrase_indices, doc_id)
    is_duplicate = doc_id > first_doc[phrase_indices]

    span_starts, span_ends = (
        bound[phrase_indices]
        for bound in _find_candidate_spans(phrases.dictionary, length)
    )
    # A frequent anchor's phrases are salted across all groups, so no window is known to be unique.
    keep_full_span = is_duplicate | is_frequent
    span_starts[keep_full_span], span_ends[keep_full_span] = 0, sizes[keep_full_span]
    candidate_indices = np.flatnonzero(~is_duplicate & (span_starts < span_ends))
    bounds = zip(
        *(
            (offsets[:-1] + bound)[candidate_indices].tolist()
            for bound in (span_starts, span_ends)
        ),
        strict=True
    )
    candidate_phrases = pa.array(
        [data[begin:end] for begin, end in bounds], pa.binary()
    )
    rows = np.concatenate([candidate_indices, np.flatnonzero(is_duplicate)])

    def pad_with_nulls(values: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [values, pa.nulls(len(rows) - len(values), values.type)]
        )

    return pa.table(
        {
            "doc_id": doc_id[rows],
            "holder": text_id[rows],
            "start": (start + span_starts)[rows].astype(np.int32),
            "end": (start + span_ends)[rows].astype(np.int32),
            "anchor": pad_with_nulls(
                pa.array(compute_phrase_anchors(candidate_phrases, length))
            ),
            "phrase": pad_with_nulls(candidate_phrases),
        }
    )


def _find_candidate_spans(
    phrases: pa.Array, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """For each distinct phrase, return the byte range covering its windows with non-unique hashes."""
    offsets, data = arrays.offsets_and_bytes(phrases)
    sizes = np.diff(offsets)
    phrase_indices, positions = arrays.enumerate_runs(sizes - (length - 1))
    hashes = hash_windows(data, offsets[phrase_indices] + positions, length)
    order = np.argsort(hashes)
    adjacent_matches = np.flatnonzero(np.diff(hashes[order]) == 0)
    tied_indices = order[np.concatenate([adjacent_matches, adjacent_matches + 1])]
    span_starts = sizes.copy()
    span_ends = np.zeros_like(sizes)
    np.minimum.at(span_starts, phrase_indices[tied_indices], positions[tied_indices])
    np.maximum.at(
        span_ends, phrase_indices[tied_indices], positions[tied_indices] + length
    )
    return span_starts, span_ends
