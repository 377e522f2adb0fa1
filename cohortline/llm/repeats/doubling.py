"""Suffix sorting by prefix doubling, using Spark's sort for every step.

A suffix's rank orders it by its first h bytes. Sorting by the pair of its own rank and the rank up
to h bytes ahead orders it by up to 2h bytes (Manber and Myers, "Suffix arrays", 1993). After each
sort the suffixes are reranked, and those with a unique rank are discarded (Dementiev et al.,
"Better external memory suffix array construction", 2008). Suffixes that are still tied at the
length threshold start with the same window.

Equal windows have the same anchor, so ranks only need to be comparable within an anchor. Phrases
are repartitioned by anchor once, and every step then sorts within partitions.
"""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    concat,
    count,
    dense_rank,
    explode,
    lit,
    octet_length,
    sequence,
    substring,
)

from cohortline.operators.rows import get_shuffle_partitions

# Prefixes up to this length are used directly as ranks in the first sort.
_SEED_BYTES = 16
SUFFIX_COLUMNS = ("anchor", "phrase_id", "first_doc", "position")


def find_tied_windows(phrases: DataFrame, length: int) -> DataFrame:
    """Return the suffixes of `phrases` whose first `length` bytes may tie, with their `owner`.

    `phrases` has `anchor`, `phrase_id`, the binary `phrase` and the `first_doc` containing it. The
    result drops `phrase` and adds `position` and `owner`, the minimum `first_doc` among the ties.
    """
    seed_width, steps = _plan_doubling_steps(length)
    pairs = _seed_pairs(phrases, length, seed_width, steps)
    for step in steps[1:]:
        pairs = _with_next_rank(_rerank(pairs), step)
    tie_window = Window.partitionBy("anchor", "rank", "next_rank")
    return pairs.select(
        *SUFFIX_COLUMNS, F.min("first_doc").over(tie_window).alias("owner")
    )


def _plan_doubling_steps(length: int) -> tuple[int, list[int]]:
    """Return a seed width and growing offsets that sum to `length`, each at most doubling the sum."""
    width, steps = length, []
    while width > _SEED_BYTES or not steps:
        steps.insert(0, width // 2)
        width = math.ceil(width / 2)
    return width, steps


def _seed_pairs(
    phrases: DataFrame, length: int, seed_width: int, steps: list[int]
) -> DataFrame:
    """Build the rank pairs for the first sort, at only the positions that later steps need."""
    shifts = {0}
    for step in steps[1:]:
        shifts |= {shift + step for shift in shifts}
    last_window = octet_length("phrase") - length
    positions = concat(
        *(sequence(lit(shift), last_window + shift) for shift in sorted(shifts))
    )
    # An explicit partition count stops AQE from coalescing partitions that are about to grow.
    repartitioned = phrases.repartition(get_shuffle_partitions(phrases), "anchor")
    suffixes = repartitioned.withColumn("position", explode(array_distinct(positions)))
    return suffixes.select(
        *SUFFIX_COLUMNS,
        substring("phrase", col("position") + 1, seed_width).alias("rank"),
        substring("phrase", col("position") + 1 + steps[0], seed_width).alias(
            "next_rank"
        ),
    )


def _rerank(pairs: DataFrame) -> DataFrame:
    """Sort by rank pair, assign each distinct pair a new `rank`, and drop pairs that occur once."""
    rank_window = Window.partitionBy("anchor").orderBy("rank", "next_rank")
    tie_count = count("*").over(
        rank_window.rangeBetween(Window.currentRow, Window.currentRow)
    )
    ranked = pairs.select(
        *SUFFIX_COLUMNS,
        dense_rank().over(rank_window).alias("rank"),
        tie_count.alias("tied"),
    )
    return ranked.filter(col("tied") > 1).drop("tied")


def _with_next_rank(ranked: DataFrame, step: int) -> DataFrame:
    """Add `next_rank` from `step` bytes ahead. If that suffix was unique, drop this one as unique."""
    lookahead_window = (
        Window.partitionBy("phrase_id", "anchor")
        .orderBy("position")
        .rangeBetween(step, step)
    )
    paired = ranked.withColumn("next_rank", F.max("rank").over(lookahead_window))
    return paired.filter(col("next_rank").isNotNull())
