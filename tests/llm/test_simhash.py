"""Tests for SimHash grouping and the grid join against a brute-force all-pairs comparison."""

import random
from collections.abc import Iterable
from itertools import combinations

import pytest
import xxhash

from cohortline.llm import queries
from cohortline.llm.corpus import stored
from cohortline.llm.popcount_grid import find_spanning_edges
from cohortline.llm.simhash import drop_near_duplicates, find_near_duplicate_groups
from cohortline.operators.rows import create_small_df
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    documents,
    make_edge_case_rows,
    generate_text,
    read_sample_rows,
)
from tests.support import assert_same_rows, data_dir, get_physical_plan


def to_signed_int64(value: int) -> int:
    return (value + 2**63) % 2**64 - 2**63


def reference_simhash(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = [
        f"{xxhash.xxh64_intdigest(b' '.join(shingle), 42):064b}" for shingle in shingles
    ]
    majority_bits = (
        "01"[2 * bits.count("1") > len(bits)] for bits in zip(*hashes, strict=True)
    )
    return to_signed_int64(int("".join(majority_bits) or "0", 2))


def find_close_pairs(values: Iterable[int], distance: int) -> list[tuple]:
    pairs = combinations(set(values), 2)
    return [(a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= distance]


def reference_components(
    values: Iterable[int], edges: Iterable[tuple]
) -> dict[int, frozenset]:
    components = {value: frozenset([value]) for value in values}
    for a, b in edges:
        if components[a] is not components[b]:
            components |= dict.fromkeys(merged := components[a] | components[b], merged)
    return components


def reference_duplicate_groups(rows: list[tuple]) -> list[tuple]:
    fingerprints = [(doc_id, reference_simhash(text)) for doc_id, text in rows]
    values = [value for _, value in fingerprints]
    components = reference_components(values, find_close_pairs(values, 3))
    rows_with_ids = sorted(
        (row for row in fingerprints if row[0] is not None), reverse=True
    )
    min_id_by_component = {components[value]: doc_id for doc_id, value in rows_with_ids}
    return [
        (doc_id, value, min_id_by_component.get(components[value]))
        for doc_id, value in fingerprints
    ]


def collect_spanning_links(spark, values: set[int], *args) -> list[tuple]:
    fingerprints_df = create_small_df(
        spark, [(value,) for value in values], "fingerprint long"
    )
    return [tuple(row) for row in find_spanning_edges(fingerprints_df, *args).collect()]


@pytest.mark.parametrize(
    ("distance", "segment_bits", "tile_side"),
    [(3, 2, 512), (3, 8, 4), (1, 2, 3), (6, 4, 512)],
)
def test_grid_join_components_match_brute_force(
    spark, distance, segment_bits, tile_side
):
    rng = random.Random(distance)
    values = {0, -1, 1, -2, 2**63 - 1, -(2**63)}
    for _ in range(150):
        fingerprint = rng.getrandbits(64)
        for _ in range(5):
            fingerprint ^= sum(
                2**bit for bit in rng.sample(range(64), rng.randint(1, distance + 1))
            )
            values.add(to_signed_int64(fingerprint))
    edges = collect_spanning_links(spark, values, distance, segment_bits, tile_side)
    assert reference_components(values, edges) == reference_components(
        values, find_close_pairs(values, distance)
    )


def test_dense_near_duplicate_group_is_not_expanded_to_all_pairs(spark):
    values = set(range(2**11))
    edges = collect_spanning_links(spark, values, 3)
    assert len(set(reference_components(values, edges).values())) == 1
    assert len(edges) < len(find_close_pairs(values, 3)) / 10


def test_edge_case_rows_match_brute_force(spark):
    near_duplicates = [
        (300 + n, f"{generate_text(1, 900)} {generate_text(n, 1)}".upper())
        for n in range(12)
    ]
    rows = [
        *make_edge_case_rows(),
        (299, generate_text(1, 900)),
        *near_duplicates,
        (400, "one two"),
        (401, "ONE\ttwo "),
    ]
    expected = reference_duplicate_groups(rows)
    assert_same_rows(find_near_duplicate_groups(documents(spark, rows)), expected)
    assert {group for doc_id, _, group in expected if doc_id in range(299, 402)} == {
        299,
        400,
    }


def test_keeps_one_unchanged_row_per_group(spark):
    first = generate_text(1, 900)
    second = generate_text(2, 40)
    third = generate_text(3, 40)
    unique_rows = [(1, first), (5, second), (None, third), (7, None)]
    duplicate_rows = [
        (2, f"{first} more"),
        (None, first),
        (5, second),
        (5, second.upper()),
        (8, ""),
    ]
    docs_df = documents(spark, [*duplicate_rows, *unique_rows, (None, third)])
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    lowercased_rows = [
        (row[0], row[1] and row[1].lower(), *row[2:])
        for row in deduplicated_df.collect()
    ]
    assert_same_rows(
        lowercased_rows, [(*row, *CONFLICTING_COLUMNS) for row in unique_rows]
    )


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_groups(documents(spark, [])).collect() == []


def test_sample_documents_match_brute_force(spark):
    results = reference_duplicate_groups(
        read_sample_rows("documents", "doc_id", "text")
    )
    expected = [
        (doc_id, f"{value % 2**64:016x}", group) for doc_id, value, group in results
    ]
    assert_same_rows(queries.near_duplicates(spark, data_dir("sf0.01")), expected)


def test_probes_of_materialized_fingerprints_are_not_broadcast(spark):
    fingerprints_df = stored(
        spark.range(2_000).selectExpr("xxhash64(id) AS fingerprint")
    )
    assert "BroadcastExchange" not in get_physical_plan(
        find_spanning_edges(fingerprints_df, 3)
    )


def test_group_assignment_uses_sort_merge_join(spark):
    groups_df = find_near_duplicate_groups(
        documents(spark, [(n, generate_text(n, 9)) for n in range(20)])
    )
    last_join = next(
        line for line in get_physical_plan(groups_df).splitlines() if "Join" in line
    )
    assert "SortMergeJoin" in last_join
