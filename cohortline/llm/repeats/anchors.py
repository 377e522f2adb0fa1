"""Minimizer-based filtering of provably unique suffixes before sorting.

A window is the first `length` bytes of a suffix. Its anchor, or minimizer, is the minimum hash of
its shorter substrings (Roberts et al., "Reducing storage requirements for biological sequence
comparison", 2004). Equal windows have equal anchors, so if an anchor is unique to one document, so
are its windows. Adjacent windows usually share an anchor and are processed as one segment. Hash
collisions can cause false positives, but never false negatives.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from cohortline.llm.arrays import (
    enumerate_runs,
    offsets_and_bytes,
    group_into_lists,
    split_text_batches,
    slice_by_bytes,
)
from cohortline.operators.rows import get_shuffle_partitions

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SLICE_BYTES, _BLOCK_WINDOWS = 2**23, 2**15
_TEXT_BYTES_PER_BUCKET = 2**23
# Buckets are hash-partitioned, so the load is only balanced if each task gets many of them.
_BUCKETS_PER_TASK = 16
# Each batch emits one row of arrays per bucket, so smaller buckets would get nearly empty rows.
_MIN_TEXT_BYTES_PER_BUCKET = 2**17
_TALLY_SLOTS, _FREQUENT = 2**21, 12
_TEXT_BYTES_PER_SHELF = 2**24
_LEAST_TEXT_BYTES_PER_SHELF = 2**21
_PRIME, _SCATTER = 2**31 - 1, 950_706_376
_SEGMENTS_SCHEMA = "holder array<long>, start array<int>, windows array<tinyint>, frequent array<boolean>"


def find_shared_segments(
    texts: DataFrame, length: int, total_bytes: int, num_shards: int
) -> DataFrame:
    """Return the segments of `texts` whose `anchor` may also occur in another document.

    `texts` has a unique numeric id `holder` and a `text` of at least `length` bytes, about
    `total_bytes` in total. A segment is a run of fewer than `length` `windows` from byte `start`.
    Segments are shuffled as arrays grouped by anchor bucket, which is much cheaper than one row per
    segment. The result has one row per `bucket` and text shard (`shelf`). An anchor's segments are
    either all in the same bucket or all flagged as `frequent`.
    """
    min_buckets = math.ceil(total_bytes / _TEXT_BYTES_PER_BUCKET)
    max_useful_buckets = total_bytes // _MIN_TEXT_BYTES_PER_BUCKET + 1
    buckets = max(
        min_buckets,
        min(_BUCKETS_PER_TASK * get_shuffle_partitions(texts), max_useful_buckets),
    )
    packed_segments = texts.select("holder", "text").mapInArrow(
        partial(_group_segments_by_bucket, length=length, buckets=buckets),
        f"bucket long, anchor array<long>, {_SEGMENTS_SCHEMA}",
    )
    schema = f"shelf long, {_SEGMENTS_SCHEMA}, bucket long"
    return packed_segments.groupBy("bucket").applyInArrow(
        lambda group: _shared(group, num_shards), schema
    )


def choose_shard_count(texts: DataFrame, total_bytes: int) -> int:
    """Choose a shard count for `texts` so that each shard fits in a task's memory."""
    max_useful_shards = total_bytes // _LEAST_TEXT_BYTES_PER_SHELF + 1
    min_shards = math.ceil(total_bytes / _TEXT_BYTES_PER_SHELF)
    return max(min_shards, min(get_shuffle_partitions(texts), max_useful_shards))


def assign_shards(
    text_ids: Column | np.ndarray, num_shards: int
) -> Column | np.ndarray:
    """Map text ids to shards with an overflow-safe hash that is identical in Spark and NumPy."""
    return (text_ids % _PRIME + _PRIME) * _SCATTER % _PRIME % num_shards


def compute_phrase_anchors(phrases: pa.Array, length: int) -> np.ndarray:
    """Return the anchor of each phrase's first window."""
    anchors = np.empty(len(phrases), np.uint64)
    for row_slice in slice_by_bytes(phrases, _BLOCK_WINDOWS):
        offsets, data = offsets_and_bytes(pa.concat_arrays([phrases[row_slice]]))
        anchors[row_slice] = _compute_anchors(
            data, length, _anchor_candidate_count(length)
        )[offsets[:-1]]
    return anchors.view(np.int64)


def hash_windows(data: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Hash the `length`-byte window of `data` at each offset in `starts`."""
    words = np.ndarray(len(data) - 7, "<u8", data, strides=1)
    hashes = np.zeros(len(starts), np.uint64)
    for begin in range(0, len(starts), _BLOCK_WINDOWS):
        block_hashes, block_starts = (
            values[begin : begin + _BLOCK_WINDOWS] for values in (hashes, starts)
        )
        for shift in (*range(0, length - 8, 8), length - 8):
            block_hashes ^= words[shift:][block_starts]
            block_hashes *= _MULTIPLIER
            block_hashes ^= block_hashes >> 32
    return hashes


def _group_segments_by_bucket(
    batches: Iterator[pa.RecordBatch], length: int, buckets: int
) -> Iterator[pa.RecordBatch]:
    for batch in split_text_batches(batches, _SLICE_BYTES):
        segments = _split_into_segments(batch, length)
        bucket_ids, segments["frequent"] = _assign_buckets(segments["anchor"], buckets)
        yield group_into_lists("bucket", bucket_ids, segments)


def _assign_buckets(anchors: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each segment's bucket and whether its anchor is frequent within this batch.

    A frequent anchor is assumed to be shared. One of its segments goes to the anchor's bucket to
    flag it, and the rest are salted across buckets so that a very common passage causes no skew.
    """
    # The high bits of a minimum hash are mostly zero, so use the middle bits.
    hash_keys = (anchors >> 20) & (2**36 - 1)
    slot = hash_keys & (_TALLY_SLOTS - 1)
    is_frequent = np.bincount(slot)[slot] >= _FREQUENT
    frequent_indices = np.flatnonzero(is_frequent)
    salted_indices = np.delete(
        frequent_indices, np.unique(anchors[frequent_indices], return_index=True)[1]
    )
    hash_keys[salted_indices] += salted_indices + hash_keys[0]
    return hash_keys % buckets, is_frequent


def _shared(packed_segments: pa.Table, num_shards: int) -> pa.Table:
    names = ("anchor", "holder", "start", "windows", "frequent")
    segments = {
        name: pc.list_flatten(packed_segments[name]).to_numpy() for name in names
    }
    text_ids = segments["holder"]
    distinct_anchors, anchor_indices = np.unique(
        segments.pop("anchor"), return_inverse=True
    )
    representative_ids = np.empty(len(distinct_anchors), np.int64)
    representative_ids[anchor_indices] = text_ids
    is_shared = np.zeros(len(distinct_anchors), bool)
    is_shared[anchor_indices[segments["frequent"]]] = True
    segments["frequent"] = is_shared[anchor_indices]
    is_shared[anchor_indices[text_ids != representative_ids[anchor_indices]]] = True
    shared_indices = np.flatnonzero(is_shared[anchor_indices])
    columns = {name: values[shared_indices] for name, values in segments.items()}
    segments_by_shard = group_into_lists(
        "shelf", assign_shards(text_ids[shared_indices], num_shards), columns
    )
    bucket = pa.repeat(packed_segments["bucket"][0], len(segments_by_shard))
    return pa.Table.from_batches([segments_by_shard.append_column("bucket", bucket)])


def _split_into_segments(batch: pa.RecordBatch, length: int) -> dict[str, np.ndarray]:
    """Split the batch's texts into segments that cover every window exactly once."""
    offsets, data = offsets_and_bytes(batch["text"])
    past_last_window = offsets[1:] - length + 1
    num_candidates = _anchor_candidate_count(length)
    is_boundary = np.zeros(len(data), bool)
    is_boundary[offsets[:-1]] = is_boundary[past_last_window] = is_boundary[
        ::_BLOCK_WINDOWS
    ] = True
    anchors = []
    for begin in range(0, past_last_window[-1], _BLOCK_WINDOWS):
        block_anchors = _compute_anchors(
            data[begin : begin + _BLOCK_WINDOWS + length - 1], length, num_candidates
        )
        block_mask = is_boundary[begin : begin + len(block_anchors)]
        block_mask[1:] |= block_anchors[1:] != block_anchors[:-1]
        anchors.append(block_anchors[block_mask])
    boundaries = np.flatnonzero(is_boundary[: past_last_window[-1] + 1])

    # Split runs that keep one anchor for over `num_candidates` windows; only periodic text does so.
    run_indices, split_indices = enumerate_runs(
        -(-np.diff(boundaries) // num_candidates)
    )
    starts = boundaries[run_indices] + split_indices * num_candidates
    windows = np.diff(starts, append=boundaries[-1])
    row_indices = np.repeat(
        np.arange(len(batch)), np.diff(np.searchsorted(starts, offsets))
    )
    in_bounds = starts < past_last_window[row_indices]
    return {
        "anchor": np.concatenate(anchors)[run_indices[in_bounds]].view(np.int64),
        "holder": batch["holder"].to_numpy()[row_indices[in_bounds]],
        "start": (starts - offsets[row_indices])[in_bounds].astype(np.int32),
        "windows": windows[in_bounds].astype(np.int8),
    }


def _anchor_candidate_count(length: int) -> int:
    return min(length * 2 // 5, 127)


def _compute_anchors(data: np.ndarray, length: int, num_candidates: int) -> np.ndarray:
    """Return the minimum hash over each window's `num_candidates` equal-length substrings."""
    substring_length = length - num_candidates + 1
    words = np.ndarray(len(data) - 7, "<u8", data, strides=1) * _MULTIPLIER
    words ^= words >> 32
    hashes = np.zeros(len(data) - substring_length + 1, np.uint64)
    for shift in range(0, substring_length - 8, 8):
        hashes += words[shift : shift + len(hashes)]
        hashes *= _MULTIPLIER
    hashes += words[substring_length - 8 :]
    covered = 1
    while covered < num_candidates:
        step = min(covered, num_candidates - covered)
        hashes = np.minimum(hashes[:-step], hashes[step:])
        covered += step
    return hashes
