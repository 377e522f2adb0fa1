"""I-Match document fingerprinting using only built-in DataFrame functions.

Very common terms are uninformative and very rare ones are mostly noise, so the lexicon is limited
to terms within an inverse document frequency (IDF) range. A signature is the hash of a document's
sorted distinct lexicon terms (Chowdhury et al., "Collection statistics for fast duplicate document
detection", 2002). Changing a single term changes the signature, so additional signatures are
computed over random subsets of the lexicon (Kolcz et al., "Improved robustness of signature-based
near-replica detection via lexicon randomization", 2004). Subset sizes vary widely, so small edits
leave many signatures unchanged and heavy edits of long texts still preserve a few.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_distinct,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    explode,
    flatten,
    isnull,
    lit,
    log,
    lower,
    pmod,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    transform,
    when,
    xxhash64,
    zip_with,
)

from cohortline.llm.corpus import to_hex, stored, text_or_empty
from cohortline.operators.joins import lookup_join
from cohortline.operators.rows import select_evaluated_once

# The default range keeps terms with a document frequency between 1/10,000 and 1/2. Near-duplicates
# making up a third of the corpus thus retain any term found in up to a quarter of the rest.
MIN_IDF, MAX_IDF = math.log(2), math.log(10_000)
# Sampling fractions for the random lexicon subsets, and the number of subsets per fraction.
SAMPLE_FRACTIONS = tuple(1 / 12 / 3**step for step in range(6))
SUBSETS_PER_FRACTION = 8
_TERM = r"[\p{L}\p{M}\p{N}]+"
_SEPARATOR = ":"


def build_lexicon(
    documents: DataFrame, min_idf: float = MIN_IDF, max_idf: float = MAX_IDF
) -> DataFrame:
    """Return each `term` whose `idf`, ln(total documents / document frequency), is within range.

    Terms are lowercased sequences of letters and digits. IDF is computed over distinct texts so
    that duplicates do not inflate document frequencies. If that value is out of range, the IDF over
    all rows is tried instead, since deduplication makes the terms of duplicated texts rarer and all
    others more common. Null text is treated as empty. Empty input produces an empty lexicon.
    """
    text_counts = documents.groupBy(text_or_empty().alias("text")).count()
    # Append a null sentinel term to every text so that its counts give the corpus totals.
    exploded_term = explode(array_append(_distinct_terms(), lit(None).cast("string")))
    by_term = text_counts.select("count", exploded_term.alias("term")).groupBy("term")
    doc_freqs = stored(
        by_term.agg(count("*").alias("texts"), F.sum("count").alias("rows"))
    )
    totals = doc_freqs.filter(isnull("term")).first() or {"texts": 0, "rows": 0}

    def idf_if_in_range(count_col: str) -> Column:
        idf = log(totals[count_col] / col(count_col))
        return when(idf.between(min_idf, max_idf), idf)

    term_idfs = doc_freqs.select(
        "term", coalesce(idf_if_in_range("texts"), idf_if_in_range("rows")).alias("idf")
    )
    return stored(term_idfs.dropna())


def compute_fingerprints(
    documents: DataFrame,
    lexicon: DataFrame,
    keys: Sequence[str] = ("doc_id",),
    fractions: Sequence[float] = SAMPLE_FRACTIONS,
    seed: int = 0,
    max_broadcast_terms: int = 1_000_000,
) -> DataFrame:
    """Return the `keys` and a `fingerprint` of colon-separated signatures for each document.

    The first signature covers the full lexicon and the rest cover random subsets sized by
    `fractions`. A signature is empty if the text has no terms in that subset. A text with no
    lexicon terms is hashed on all its terms instead, to avoid false matches between such texts.
    Null text is treated as empty. Rows with equal keys (null-safe) and terms are deduplicated.

    Lexicons larger than `max_broadcast_terms` use a shuffle join, which gives the same result.
    """
    lexicon_hashes = lexicon.select(
        xxhash64("term").alias("term"), lit(True).alias("known")
    )
    key_cols = [f"key_{i}" for i in range(len(keys))]
    texts = documents.select(*keys, "text").toDF(*key_cols, "text")
    term_hashes = sort_array(transform(_distinct_terms(), lambda term: xxhash64(term)))
    tokenized = select_evaluated_once(texts, term_hashes.alias("terms"), keep=key_cols)
    hashed = select_evaluated_once(
        tokenized, "terms", xxhash64("terms").alias("all_terms"), keep=key_cols
    )
    # Append a null sentinel term so that texts with no lexicon terms are not dropped.
    exploded_term = explode(array_append("terms", lit(None).cast("long")))
    terms = hashed.select(*key_cols, "all_terms", exploded_term.alias("term"))
    if lexicon.count() <= max_broadcast_terms:
        joined = terms.join(broadcast(lexicon_hashes), "term", "left")
    else:
        joined = lookup_join(terms, lexicon_hashes, ["term"], "left")

    filtered = joined.filter(col("known") | col("term").isNull())
    doc_terms = filtered.groupBy(*key_cols, "all_terms").agg(
        sort_array(collect_set(when(col("known"), col("term")))).alias("terms")
    )
    doc_terms = select_evaluated_once(doc_terms, "all_terms", "terms", keep=key_cols)
    return doc_terms.select(*key_cols, _fingerprint(fractions, seed)).toDF(
        *keys, "fingerprint"
    )


def fingerprint_similarity(left: Column | str, right: Column | str) -> Column:
    """Return the fraction of matching signatures, ignoring positions where both are empty."""
    matches = zip_with(
        split(left, _SEPARATOR),
        split(right, _SEPARATOR),
        lambda a, b: when((a != "") | (b != ""), a == b),
    )
    return size(F.filter(matches, lambda is_match: is_match)) / size(
        array_compact(matches)
    )


def _distinct_terms() -> Column:
    return array_distinct(regexp_extract_all(lower(text_or_empty()), lit(_TERM), 0))


def _fingerprint(fractions: Sequence[float], seed: int) -> Column:
    """Build a fingerprint from the sorted term hashes in `terms`."""
    full_hash = when(size("terms") > 0, xxhash64("terms")).otherwise(col("all_terms"))
    subset_signatures = (
        _signatures(fraction, seed * len(fractions) + i)
        for i, fraction in enumerate(fractions)
    )
    return concat_ws(_SEPARATOR, to_hex(full_hash), *subset_signatures)


def _signatures(fraction: float, seed: int) -> Column:
    """Return signatures for the first few hash buckets, each covering `fraction` of the lexicon."""

    def bucket_id(term: Column) -> Column:
        return pmod(xxhash64(term, lit(seed)), lit(round(1 / fraction)))

    def hash_subsets(sampled: Column) -> Column:
        def hash_subset(terms: Column) -> Column:
            return when(size(terms) > 0, to_hex(xxhash64(terms))).otherwise("")

        buckets = sequence(lit(0), lit(SUBSETS_PER_FRACTION - 1))
        subsets = transform(
            buckets, lambda i: F.filter(sampled, lambda term: bucket_id(term) == i)
        )
        return transform(subsets, hash_subset)

    # Wrap the sampled terms in a single-element array so the filter runs once for all subsets.
    sampled = array(
        F.filter("terms", lambda term: bucket_id(term) < SUBSETS_PER_FRACTION)
    )
    return flatten(transform(sampled, hash_subsets))
