"""Detect near-duplicate documents with SimHash.

Similar texts get 64-bit fingerprints with a small Hamming distance (Charikar, "Similarity
estimation techniques from rounding algorithms", 2002). Groups are the connected components of the
graph that links close fingerprints. Exact duplicates share a fingerprint, which is searched once.
"""

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, asc, asc_nulls_last, coalesce, col

from cohortline.llm.corpus import document_key, with_document_key, stored, text_or_empty
from cohortline.llm.popcount_grid import find_spanning_edges
from cohortline.operators.components import find_component_roots
from cohortline.operators.joins import lookup_join
from cohortline.operators.picks import first_per_key

_SEED = 42
_SHINGLE_BATCH_SIZE = 2**16


def fingerprint(shingle_words: int = 3) -> Column:
    """Return the SimHash of a row's full `text` as a signed 64-bit integer.

    ASCII letters are lowercased and words are split on ASCII whitespace. Each shingle of
    `shingle_words` words, or of all words if there are fewer, is hashed with XXH64. A bit is set if
    it is set in more than half of the hashes. Null texts and texts without words return 0.
    """

    @arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        values = [
            _compute_simhash(text.as_py(), shingle_words)
            for text in texts.cast(pa.large_binary())
        ]
        return pa.array(values, pa.int64())

    return simhash(text_or_empty())


def find_near_duplicate_groups(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id` (the smallest id in its group).

    Fingerprints are linked if their Hamming distance is at most `max_distance`. Texts without words
    have fingerprint 0 and are linked like any other. Duplicate rows are preserved. Rows with a null
    id are grouped too; `component_id` is null only if every id in the group is null.
    """
    groups = _assign_groups(documents, shingle_words, max_distance)
    return groups.select(
        "key.doc_id", "fingerprint", col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep the row with the smallest id, unchanged, from each `find_near_duplicate_groups` group.

    Null ids sort last. If several rows share the smallest id, exactly one is kept.
    """
    groups = _assign_groups(documents, shingle_words, max_distance)
    canonical_keys = stored(
        groups.filter(col("key") == col("leader")).groupBy("key").count()
    )

    def filter_by_keys(keys: DataFrame) -> DataFrame:
        return with_document_key(documents).join(keys, "key", "left_semi")

    # Nearly every document is canonical, so these keys must not be broadcast through the driver.
    unique_rows = filter_by_keys(canonical_keys.filter(col("count") == 1).hint("merge"))
    deduplicated = filter_by_keys(
        stored(canonical_keys.filter(col("count") > 1))
    ).dropDuplicates(["key"])
    return unique_rows.unionByName(deduplicated).select("document.*")


def _assign_groups(
    documents: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's `key`, `fingerprint` and `leader` (the first key in its group).

    Tables with one row per document use sort-merge joins, never broadcast joins: their files are
    small enough to be auto-broadcast, but their hash tables take many times that on the driver.
    """
    rows = stored(
        documents.select(
            document_key(), fingerprint(shingle_words).alias("fingerprint")
        )
    )
    order = [asc_nulls_last("key.doc_id"), asc("key.text_hash")]
    distinct_fingerprints = stored(first_per_key(rows, ["fingerprint"], order))
    roots = find_component_roots(
        find_spanning_edges(distinct_fingerprints, max_distance)
    )
    nodes = roots.withColumnRenamed("node", "fingerprint")
    linked = stored(distinct_fingerprints.hint("merge").join(nodes, "fingerprint"))
    first_keys = first_per_key(linked, ["root"], order).select(
        "root", col("key").alias("first")
    )
    linked_keys = lookup_join(linked, first_keys, ["root"]).select(
        "fingerprint", "first"
    )
    canonical_keys = distinct_fingerprints.join(
        linked_keys, "fingerprint", "left"
    ).select("fingerprint", coalesce("first", "key").alias("leader"))
    return lookup_join(rows.hint("merge"), canonical_keys, ["fingerprint"])


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = zip(
        *(islice(words, shift, None) for shift in range(width)), strict=False
    )
    hashes = map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED))
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    while len(batch := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), "<u8")):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint32)
        )
        num_shingles += len(batch)
    return int(np.packbits(2 * bit_counts > num_shingles).view("<i8")[0])
