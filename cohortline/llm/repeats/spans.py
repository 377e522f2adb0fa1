"""Find every byte covered by a window that also occurs in an earlier document.

A suffix array of the raw corpus would need one row per byte in every sort. As in prefix-free
parsing (Boucher et al., "Prefix-free parsing for building big BWTs", 2019), the suffixes of a
phrase dictionary are sorted instead, and the results are mapped back to the documents:

1. Exact duplicate texts are represented by their first occurrence.
2. Suffixes with a unique anchor are filtered out. The rest form short, overlapping phrases.
3. Identical phrases are deduplicated into one dictionary entry that records the first document
   containing it. Suffixes whose full-window hash is unique are pruned from the entries.
4. The dictionary's suffixes are sorted by prefix doubling until they are unique or reach the
   length threshold. If an anchor has only one entry, that entry's suffixes are already unique.
5. A window is a repeat wherever it occurs in a document later than the first of its tie group.

Duplicate texts and frequent phrases are partially aggregated, so their copies are never all
shuffled to a single task.
"""

from contextlib import ExitStack

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    collect_list,
    count,
    explode,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    octet_length,
    sequence,
    sha2,
    struct,
    substring,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from cohortline.llm.arrays import to_list_array, enumerate_runs
from cohortline.llm.corpus import document_key, stored, stored_for_now
from cohortline.llm.repeats.anchors import find_shared_segments, choose_shard_count
from cohortline.llm.repeats.doubling import SUFFIX_COLUMNS, find_tied_windows
from cohortline.llm.repeats.phrases import prune_phrases
from cohortline.operators.joins import lookup_join
from cohortline.operators.rows import get_shuffle_partitions

SPANS_TYPE = "array<struct<start:int,end:int>>"
MIN_REPEAT_BYTES = 12
# Floor for the default skew threshold: a task handles this many phrases easily at any corpus size.
_MAX_PHRASES_PER_ANCHOR = 1024


def find_repeated_spans(
    documents: DataFrame, min_bytes: int, max_rivals: int | None = None
) -> DataFrame:
    """Return the `key` and the sorted, maximal byte `spans` of every document with repeats.

    An anchor shared by more than `max_rivals` distinct phrases would make its sort task a
    straggler. Its windows are matched by an aggregation instead, with the same result. By default
    this applies only to anchors that have more phrases than an average shuffle partition.
    """
    if min_bytes < MIN_REPEAT_BYTES:
        raise ValueError(f"min_bytes must be at least {MIN_REPEAT_BYTES}")
    size = octet_length("text")
    digest = unhex(sha2("text", 256)).alias("digest")
    eligible = documents.filter(col("doc_id").isNotNull() & (size >= min_bytes))
    texts = eligible.select(document_key(), "text").select("key.*", "text")
    digests = stored(texts.select("doc_id", "text_hash", size.alias("size"), digest))
    duplicates = stored(_find_exact_duplicate_spans(digests))
    duplicate_ids = stored(digests.groupBy("doc_id").count().filter(col("count") > 1))
    keys = _assign_holder_ids(digests.select("doc_id", "text_hash"), duplicate_ids)
    texts = _assign_holder_ids(texts, duplicate_ids)
    originals = texts.join(duplicates, ["doc_id", "text_hash"], "left_anti")
    total_bytes = digests.agg(zeroifnull(F.sum("size"))).first()[0]
    num_shards = choose_shard_count(texts, total_bytes)

    with ExitStack() as stack:
        with stored_for_now(
            find_shared_segments(originals, min_bytes, total_bytes, num_shards)
        ) as segments:
            pruned = prune_phrases(texts, segments, min_bytes, num_shards)
            phrases = stack.enter_context(stored_for_now(pruned))
        resolved = phrases.filter(isnull("anchor")).select("holder", "start", "end")
        occurrences = phrases.filter(isnotnull("anchor")).drop("end")
        dictionary = stack.enter_context(
            stored_for_now(_build_phrase_dictionary(occurrences))
        )
        phrase_ranges = _find_repeated_phrase_ranges(dictionary, min_bytes, max_rivals)
        spans = resolved.unionByName(
            _locate_repeated_spans(occurrences, dictionary, phrase_ranges)
        )
        partial_matches = _collect_spans_by_holder(spans).join(
            keys.hint("merge"), "holder"
        )
        key = struct("doc_id", "text_hash").alias("key")
        full_matches = duplicates.select(
            key, array(struct("start", "end")).alias("spans")
        )
        return stored(partial_matches.select(key, "spans").unionByName(full_matches))


def _find_exact_duplicate_spans(digests: DataFrame) -> DataFrame:
    """Return one full-length span for each text that also occurs under a smaller id."""
    first_docs = digests.groupBy("digest").agg(F.min("doc_id").alias("first_doc"))
    duplicates = lookup_join(digests, first_docs, ["digest"]).filter(
        col("doc_id") > col("first_doc")
    )
    spans = duplicates.select(
        "doc_id", "text_hash", lit(0).alias("start"), col("size").alias("end")
    )
    return spans.distinct()


def _assign_holder_ids(texts: DataFrame, duplicate_ids: DataFrame) -> DataFrame:
    """Return the distinct `texts` with a surrogate key `holder`: the id, or a hash if not unique.

    Joining on a duplicated id would match each of its rows to the segments of all of them.
    """
    keyed = texts.withColumn("holder", col("doc_id"))
    if duplicate_ids.isEmpty():
        return keyed
    duplicate_id_rows = texts.join(duplicate_ids, "doc_id", "left_semi").distinct()
    rekeyed = duplicate_id_rows.withColumn("holder", xxhash64("doc_id", "text_hash"))
    return keyed.join(duplicate_ids, "doc_id", "left_anti").unionByName(rekeyed)


def _build_phrase_dictionary(occurrences: DataFrame) -> DataFrame:
    entries = occurrences.groupBy("anchor", "phrase").agg(
        F.min("doc_id").alias("first_doc"), F.max("doc_id").alias("last_doc")
    )
    return entries.withColumn("phrase_id", monotonically_increasing_id())


def _find_repeated_phrase_ranges(
    dictionary: DataFrame, length: int, max_rivals: int | None
) -> DataFrame:
    """Return each `phrase_id`'s byte range [`low`, `high`) that is a repeat in its first document.

    All windows of a phrase overlap, so the repeated bytes form one contiguous range.
    """
    anchor_counts = (
        dictionary.groupBy("anchor")
        .agg(count("*").alias("rivals"))
        .filter("rivals > 1")
    )
    with stored_for_now(
        lookup_join(dictionary, anchor_counts, ["anchor"])
    ) as candidates:
        default_threshold = max(
            candidates.count() // get_shuffle_partitions(candidates),
            _MAX_PHRASES_PER_ANCHOR,
        )
        is_skewed = col("rivals") > (max_rivals or default_threshold)
        windows = find_tied_windows(candidates.filter(~is_skewed), length).unionByName(
            _find_skewed_anchor_windows(candidates.filter(is_skewed), length)
        )
        repeats = windows.filter(col("owner") < col("first_doc")).groupBy("phrase_id")
        low = F.min("position")
        high = F.max("position") + length
        return stored(repeats.agg(low.alias("low"), high.alias("high")))


def _find_skewed_anchor_windows(phrases: DataFrame, length: int) -> DataFrame:
    """Match windows like `find_tied_windows`, without shuffling an anchor's phrases to one task."""
    positions = sequence(lit(0), octet_length("phrase") - length)
    windows = phrases.withColumn("position", explode(positions)).select(
        *SUFFIX_COLUMNS,
        substring("phrase", col("position") + 1, length).alias("window"),
    )
    first_docs = windows.groupBy("window").agg(F.min("first_doc").alias("owner"))
    return lookup_join(windows, first_docs, ["window"]).select(*SUFFIX_COLUMNS, "owner")


def _locate_repeated_spans(
    occurrences: DataFrame, dictionary: DataFrame, phrase_ranges: DataFrame
) -> DataFrame:
    """Return each occurrence's repeated span: the whole phrase, except in its first document.

    The join key is the first 128 bits of the phrase's SHA-256, which avoids shuffling phrases.
    """
    phrase_hash = substring(unhex(sha2("phrase", 256)), 1, 16).alias("name")
    hashed = dictionary.select("*", phrase_hash, octet_length("phrase").alias("size"))
    entries = hashed.join(phrase_ranges, "phrase_id", "left")
    repeated = entries.filter(
        (col("last_doc") > col("first_doc")) | col("low").isNotNull()
    )
    is_later_doc = col("doc_id") > col("first_doc")
    low = when(is_later_doc, 0).otherwise(col("low"))
    high = when(is_later_doc, col("size")).otherwise(col("high"))
    matched = (
        occurrences.select("*", phrase_hash)
        .join(repeated, "name")
        .filter(low.isNotNull())
    )
    start = col("start") + low
    end = col("start") + high
    return matched.select("holder", start.alias("start"), end.alias("end"))


def _collect_spans_by_holder(pieces: DataFrame) -> DataFrame:
    spans = arrow_udf(_merge_spans, SPANS_TYPE)(collect_list(struct("start", "end")))
    return pieces.repartition("holder").groupBy("holder").agg(spans.alias("spans"))


def _merge_spans(pieces: pa.Array) -> pa.Array:
    """Sort each list of spans and merge those that overlap or are adjacent."""
    row_indices, _ = enumerate_runs(pieces.value_lengths().to_numpy())
    # Pack the row index into the high bits to process all lists at once without mixing rows.
    starts, ends = (
        np.sort((row_indices << 32) + bounds.to_numpy())
        for bounds in pieces.flatten().flatten()
    )
    has_gap = starts[1:] > ends[:-1]
    starts = starts[np.append(True, has_gap)]
    ends = ends[np.append(has_gap, True)]
    spans = pa.StructArray.from_arrays(
        [starts.astype(np.int32), ends.astype(np.int32)], ["start", "end"]
    )
    return to_list_array(
        np.searchsorted(starts >> 32, np.arange(len(pieces) + 1)), spans
    )
