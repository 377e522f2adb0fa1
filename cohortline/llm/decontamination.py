"""Detect benchmark items in documents using size-partitioned MinHash containment search.

MinHash estimates Jaccard similarity, which is near zero between a short item and a long document
that fully contains it. A containment threshold only converts to a usable Jaccard threshold when
both set sizes are bounded (Zhu et al., "LSH Ensemble", 2016). Items are therefore partitioned by
shingle count, and each partition scans documents with its own window size.

If a document contains a fraction t of an item's q shingles, at any positions, a hash function gives
the item and some window of w shingles the same MinHash with probability at least t q / (q + w).
Each partition uses enough hash functions to keep the false negative rate below `miss_rate`.
Candidates are then verified by exact shingle comparison against the whole document.

Boilerplate, such as a common question prefix, would make every item that uses it a candidate for
every document that uses it. High-frequency shingles are therefore excluded when hashing items, and
t is lowered by their maximum possible contribution, so the exclusion loses no matches.

The corpus is never shuffled. The benchmark is split into blocks of bounded size, which Spark tasks
index in parallel. The indexes are then collected and broadcast one at a time.
"""

import math
import pickle
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    floor,
    length,
    spark_partition_id,
    struct,
)

from cohortline.llm.arrays import sizes_to_offsets, split_text_batches
from cohortline.llm.corpus import document_key, with_document_key, stored, text_or_empty
from cohortline.operators.rows import create_small_df, union_by_name
from cohortline.operators.series import cumulative_window

_WORD = re.compile(r"\w+")
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SLICE_BYTES = 2**19
_SCREEN_BITS = 24
# A shingle that occurs in more than this many items of a block is treated as boilerplate.
_COMMON_SHINGLE_ITEMS = 8
# Index overhead per item, in characters, in addition to its text.
_ITEM_OVERHEAD = 256
_INDEX_CHUNK_SCHEMA = "block long, start long, piece binary"
_MATCH_SCHEMA = "key struct<doc_id:long,text_hash:long>, item_id long, shared_shingles long, item_shingles long"


@dataclass(frozen=True)
class SearchConfig:
    """Match thresholds and block size for the contamination search.

    A document is contaminated if it contains at least `min_containment` of an item's distinct
    shingles of `shingle_words` words. `miss_rate` bounds the false negative probability per pair.
    The corpus is scanned once for every `block_chars` characters of benchmark data.
    """

    shingle_words: int = 5
    min_containment: float = 0.8
    miss_rate: float = 1e-6
    block_chars: int = 2**25

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not (
            0 < self.min_containment <= 1 and 0 < self.miss_rate < 1
        ):
            raise ValueError(
                "need shingle_words >= 1, 0 < min_containment <= 1, 0 < miss_rate < 1"
            )


def find_contamination(
    documents_df: DataFrame,
    benchmark_df: DataFrame,
    config: SearchConfig = SearchConfig(),
) -> DataFrame:
    """Return the (`doc_id`, `item_id`) pairs where a document contains a benchmark item.

    Each pair has exact `shared_shingles` and `item_shingles` counts and their ratio, `containment`.
    Words are alphanumeric sequences; case, punctuation and line breaks are ignored. An item shorter
    than one shingle must appear in full. Texts that are null or have no words never match. Items
    are deduplicated, but duplicate documents are each reported. Null ids are reported as null.
    """
    return _find_matches(documents_df, benchmark_df, config).select(
        "key.doc_id",
        "item_id",
        "shared_shingles",
        "item_shingles",
        (col("shared_shingles") / col("item_shingles")).alias("containment"),
    )


def drop_contaminated(
    documents_df: DataFrame,
    benchmark_df: DataFrame,
    config: SearchConfig = SearchConfig(),
) -> DataFrame:
    """Drop the documents matched by `find_contamination`, leaving all other rows unchanged."""
    matched_keys_df = _find_matches(documents_df, benchmark_df, config).select("key")
    return (
        with_document_key(documents_df)
        .join(matched_keys_df, "key", "left_anti")
        .select("document.*")
    )


def _find_matches(
    documents_df: DataFrame, benchmark_df: DataFrame, config: SearchConfig
) -> DataFrame:
    spark = documents_df.sparkSession
    texts_df = documents_df.select(document_key(), text_or_empty().alias("text"))
    indexes_df = stored(
        _build_indexes(_assign_item_blocks(benchmark_df, config.block_chars), config)
    )

    def find_block_matches(block: int) -> DataFrame:
        chunks = sorted(indexes_df.filter(col("block") == block).collect())
        index_broadcast = spark.sparkContext.broadcast(
            b"".join(row.piece for row in chunks)
        )

        def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            return map(
                pickle.loads(index_broadcast.value).matches,
                split_text_batches(batches, _SLICE_BYTES),
            )

        matches_df = stored(texts_df.mapInArrow(scan, _MATCH_SCHEMA))
        index_broadcast.destroy()
        return matches_df

    blocks = [
        row.block for row in indexes_df.filter("start = 0").select("block").collect()
    ]
    return (
        union_by_name(map(find_block_matches, blocks))
        if blocks
        else create_small_df(spark, [], _MATCH_SCHEMA)
    )


def _assign_item_blocks(benchmark_df: DataFrame, block_chars: int) -> DataFrame:
    """Deduplicate items and assign them to blocks that exceed `block_chars` by at most one item."""
    distinct_df = benchmark_df.select(
        "item_id", text_or_empty().alias("text")
    ).distinct()
    items_df = stored(distinct_df.withColumn("shard", spark_partition_id()))
    item_size = length("text").cast("long") + _ITEM_OVERHEAD
    shard_sizes_df = items_df.groupBy("shard").agg(F.sum(item_size).alias("cost"))
    shard_offset = F.sum("cost").over(cumulative_window("shard")) - col("cost")
    joined_df = items_df.join(
        broadcast(shard_sizes_df.select("shard", shard_offset.alias("before"))), "shard"
    )
    end_offset = col("before") + F.sum(item_size).over(
        cumulative_window(struct("item_id", "text"), "shard")
    )
    return joined_df.select(
        floor((end_offset - item_size) / block_chars).alias("block"), "item_id", "text"
    )


def _build_indexes(items_df: DataFrame, config: SearchConfig) -> DataFrame:
    """Build a pickled index per `block`, with one row per chunk (`piece`) and `start` offset."""

    def build_index(block: pa.Table) -> pa.Table:
        items = zip(
            block["item_id"].to_pylist(), block["text"].to_pylist(), strict=True
        )
        pickled = cloudpickle.dumps(_ItemIndex(list(items), config))
        starts = list(range(0, len(pickled), _SLICE_BYTES))
        chunks = [pickled[start : start + _SLICE_BYTES] for start in starts]
        block_ids = pa.repeat(block["block"][0], len(chunks))
        return pa.table({"block": block_ids, "start": starts, "piece": chunks})

    return items_df.groupBy("block").applyInArrow(build_index, _INDEX_CHUNK_SCHEMA)


class _Probe(NamedTuple):
    """The `shingles` used to hash an item. A matching document contains at least `held` of them."""

    shingles: np.ndarray
    held: float


def _build_probe(
    shingles: np.ndarray, frequencies: np.ndarray, min_containment: float
) -> _Probe:
    """Drop boilerplate shingles, most frequent first, lowering the threshold by at most half."""
    min_overlap = min_containment * len(shingles)
    max_dropped = math.ceil(min_overlap / (2 - min_containment)) - 1
    num_dropped = min(
        np.count_nonzero(frequencies > _COMMON_SHINGLE_ITEMS), max_dropped
    )
    rarest_idx = np.argsort(frequencies, kind="stable")[: len(shingles) - num_dropped]
    return _Probe(shingles[rarest_idx], min_overlap - num_dropped)


class _ItemIndex:
    """Index of one block of items, partitioned by shingle width and power-of-two probe size."""

    def __init__(self, items: list[tuple], config: SearchConfig) -> None:
        self.items, self.search = items, config
        shingle_sets = {}
        for item_idx, (_, text) in enumerate(items):
            if words := _split_words(text):
                width = min(config.shingle_words, len(words))
                shingle_sets[item_idx, width] = np.unique(
                    _shingle_hashes(_word_hashes(words), width)
                )
        all_shingles = np.concatenate([np.empty(0, np.uint64), *shingle_sets.values()])
        unique_shingles, frequencies = np.unique(all_shingles, return_counts=True)
        probes_by_shape = defaultdict(dict)
        for (item_idx, width), shingles in shingle_sets.items():
            probe = _build_probe(
                shingles,
                frequencies[unique_shingles.searchsorted(shingles)],
                config.min_containment,
            )
            probes_by_shape[width, 2 ** math.ceil(math.log2(len(probe.shingles)))][
                item_idx
            ] = probe
        self.partitions = [
            _IndexPartition(*shape, probes, config)
            for shape, probes in probes_by_shape.items()
        ]

    def matches(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        """Return the verified matches for a batch of documents."""
        texts = [_split_words(text) for text in batch["text"].to_pylist()]
        verified = [
            (row_idx, *match)
            for row_idx, candidates in self.candidates(texts).items()
            for match in self._verified(texts[row_idx], candidates)
        ]
        row_indices, *match_cols = (
            pa.array([match[i] for match in verified], pa.int64()) for i in range(4)
        )
        names = ["key", "item_id", "shared_shingles", "item_shingles"]
        return pa.record_batch([batch["key"].take(row_indices), *match_cols], names)

    def candidates(self, texts: list[list[str]]) -> dict[int, set[int]]:
        """Return candidate items per text. A window's hits apply to every text it overlaps."""
        hashes = _word_hashes(chain.from_iterable(texts))
        text_offsets = sizes_to_offsets([len(words) for words in texts])[:-1]
        candidates = defaultdict(set)
        for partition in self.partitions:
            for start, item_indices in partition.collisions(hashes):
                first, last = text_offsets.searchsorted(
                    [start, start + partition.window - 1], "right"
                )
                for row_idx in range(first - 1, last):
                    candidates[row_idx].update(item_indices)
        return candidates

    def _verified(self, words: list[str], candidates: set[int]) -> Iterator[tuple]:
        doc_shingles_by_width: dict[int, set[tuple]] = {}
        for item_idx in candidates:
            item_id, text = self.items[item_idx]
            item_words = _split_words(text)
            width = min(self.search.shingle_words, len(item_words))
            if width not in doc_shingles_by_width:
                doc_shingles_by_width[width] = _shingles(words, width)
            item_shingles = _shingles(item_words, width)
            num_shared = len(item_shingles & doc_shingles_by_width[width])
            if num_shared / len(item_shingles) >= self.search.min_containment:
                yield item_id, num_shared, len(item_shingles)


class _IndexPartition:
    """MinHash index of probes that have at most `window` shingles of `width` words."""

    def __init__(
        self, width: int, window: int, probes: dict[int, _Probe], config: SearchConfig
    ):
        self.width, self.window = width, window
        jaccard = min(
            min_overlap / (len(shingles) + window)
            for shingles, min_overlap in probes.values()
        )
        num_hashes = math.ceil(math.log(config.miss_rate) / math.log(1 - jaccard))
        self.factors = (
            np.random.default_rng(0).integers(2**64, size=num_hashes, dtype=np.uint64)
            | 1
        )
        probe_hashes = (
            np.outer(probe.shingles, self.factors) for probe in probes.values()
        )
        minhashes = np.concatenate([hashes.min(axis=0) for hashes in probe_hashes])
        order = np.argsort(minhashes)
        self.minima = minhashes[order]
        self.owners = np.repeat(np.array(list(probes), np.int32), num_hashes)[order]
        # This prefilter rejects nearly all windows with one lookup, avoiding a binary search.
        self.screen = np.zeros(
            2 ** min(len(minhashes).bit_length() + 6, _SCREEN_BITS), bool
        )
        self.screen[self._slots(minhashes)] = True

    def collisions(self, word_hashes: np.ndarray) -> Iterator[tuple[int, list[int]]]:
        """Yield the window start offset and item indices for each MinHash collision."""
        shingles = _shingle_hashes(word_hashes, self.width)
        if not len(shingles):
            return
        padded = np.pad(shingles, (0, -len(shingles) % self.window), mode="edge")
        windows = np.ascontiguousarray(padded.reshape(-1, self.window).T)
        minhashes = np.concatenate(
            [(windows * factor).min(axis=0) for factor in self.factors]
        )
        candidate_idx = np.flatnonzero(self.screen[self._slots(minhashes)])
        low, high = (
            np.searchsorted(self.minima, minhashes[candidate_idx], side)
            for side in ("left", "right")
        )
        for hit in np.flatnonzero(low < high):
            start = candidate_idx[hit] % windows.shape[1] * self.window
            yield start, self.owners[low[hit] : high[hit]].tolist()

    def _slots(self, minhashes: np.ndarray) -> np.ndarray:
        return minhashes.view(np.int64) & (len(self.screen) - 1)


def _split_words(text: str) -> list[str]:
    return _WORD.findall(text.casefold())


def _shingles(words: list[str], width: int) -> set[tuple]:
    return set(zip(*(words[shift:] for shift in range(width)), strict=False))


def _word_hashes(words: Iterable[str]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, map(str.encode, words)), np.uint64)


def _shingle_hashes(word_hashes: np.ndarray, width: int) -> np.ndarray:
    hashes = np.zeros(max(len(word_hashes) - width + 1, 0), np.uint64)
    for shift in range(width):
        hashes = hashes * _MULTIPLIER + word_hashes[shift : shift + len(hashes)]
    return hashes ^ (hashes >> 32)
