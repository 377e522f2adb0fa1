"""An exact Hamming-distance self-join of 64-bit fingerprints, using segment popcounts.

Each fingerprint is split into segments and mapped to a point whose coordinates are their popcounts.
Flipping one bit changes one coordinate by 1, so the Manhattan distance between two points is a
lower bound on the Hamming distance between their fingerprints.

The axes are partitioned across `max_distance // 2 + 1` grids of unit cells. Points within
`max_distance` cannot be two steps apart in every grid, so in at least one grid they fall in the
same or adjacent cells. Each point therefore probes its own cell and the next cell along each axis.
Candidate pairs are filtered by the Manhattan bound over all axes, then by exact Hamming distance.

To handle skew, large cells are split into tiles that are compared in separate tasks. Each task
emits only enough edges to preserve its connected components, so a large cluster of near-duplicates
is never expanded into all of its pairs.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    ceil,
    col,
    collect_list,
    concat,
    count_if,
    explode,
    inline,
    lit,
    pmod,
    sequence,
    shiftrightunsigned,
    struct,
    transform,
    when,
    xxhash64,
)

from cohortline.llm.arrays import enumerate_runs, slice_by_weight, sizes_to_offsets
from cohortline.operators.joins import lookup_join

_MAX_PAIRS_PER_BATCH = 2**20


def find_spanning_edges(
    fingerprints: DataFrame,
    max_distance: int,
    segment_bits: int = 2,
    tile_size: int = 512,
) -> DataFrame:
    """Return edges `a`, `b` with the same connected components as all pairs within `max_distance`.

    `fingerprints` must have a `fingerprint` column of distinct, non-null values. `segment_bits` and
    `tile_size` affect performance but not the result: narrower segments give a finer grid.
    """
    if segment_bits not in (2, 4, 8, 16) or not 0 <= max_distance < 2 * (
        64 // segment_bits
    ):
        raise ValueError(
            "need segments of 2, 4, 8 or 16 bits, more than max_distance / 2 of them"
        )
    tiles = _build_tiles(
        _generate_probes(fingerprints, max_distance // 2 + 1, segment_bits), tile_size
    )
    find_edges = partial(
        _find_tile_edges, max_distance=max_distance, segment_bits=segment_bits
    )
    return tiles.mapInArrow(find_edges, "a long, b long")


def _generate_probes(
    fingerprints: DataFrame, num_grids: int, segment_bits: int
) -> DataFrame:
    """Return each `grid` and `cell` a fingerprint probes, with `resident` marking its own cell."""
    segments = (
        shiftrightunsigned("fingerprint", shift) for shift in range(0, 64, segment_bits)
    )
    popcounts = [
        bit_count(segment.bitwiseAND(2**segment_bits - 1)) for segment in segments
    ]

    def locate_cell(grid: int) -> Column:
        """Encode the point's `cell` with one digit per axis, and list the `steps` to probe."""
        axes = [
            (count, lit((segment_bits + 1) ** axis).cast("long"))
            for axis, count in enumerate(popcounts[grid::num_grids])
        ]
        steps = (when(count < segment_bits, stride) for count, stride in axes)
        return struct(
            lit(grid).alias("grid"),
            sum(count * stride for count, stride in axes).alias("cell"),
            array(lit(0), *steps).alias("steps"),
        )

    cells = fingerprints.select(
        "fingerprint", inline(array(*map(locate_cell, range(num_grids))))
    )
    steps = cells.withColumn("step", explode("steps")).filter(col("step").isNotNull())
    cell = col("cell") + col("step")
    is_resident = col("step") == 0
    return steps.select(
        "fingerprint", "grid", cell.alias("cell"), is_resident.alias("resident")
    )


def _build_tiles(probes: DataFrame, tile_size: int) -> DataFrame:
    """Build `residents` and `probers` lists to compare, each up to roughly `tile_size` long."""
    cell_counts = probes.groupBy("grid", "cell").agg(
        count_if("resident").alias("residents"), F.count("*").alias("probers")
    )
    candidate_cells = cell_counts.filter(
        (col("residents") > 0) & (col("probers") > 1)
    ).select(
        "grid",
        "cell",
        ceil(col("residents") / tile_size).alias("rows"),
        ceil(col("probers") / tile_size).alias("columns"),
    )

    def hash_to_index(count_col: str) -> Column:
        return pmod(xxhash64("fingerprint"), col(count_col))

    def list_indices(count_col: str) -> Column:
        return sequence(lit(0), col(count_col) - 1)

    def assign_tile(row: Column, column: Column, is_probe: bool) -> Column:
        return struct(
            row.alias("row"), column.alias("column"), lit(is_probe).alias("probing")
        )

    probe_tiles = transform(
        list_indices("rows"),
        lambda row: assign_tile(row, hash_to_index("columns"), True),
    )
    resident_tiles = transform(
        list_indices("columns"),
        lambda column: assign_tile(hash_to_index("rows"), column, False),
    )
    assignments = when(col("resident"), concat(probe_tiles, resident_tiles)).otherwise(
        probe_tiles
    )
    # The planner estimates probe size from the far fewer fingerprints and would broadcast the probes.
    joined = lookup_join(probes.hint("merge"), candidate_cells, ["grid", "cell"])
    exploded = joined.select("grid", "cell", "fingerprint", inline(assignments))
    tiles = exploded.groupBy("cell", "grid", "row", "column").agg(
        collect_list(when(~col("probing"), col("fingerprint"))).alias("residents"),
        collect_list(when(col("probing"), col("fingerprint"))).alias("probers"),
    )
    return tiles.select("residents", "probers")


def _find_tile_edges(
    batches: Iterator[pa.RecordBatch], max_distance: int, segment_bits: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        heights, widths = (
            np.array(column.value_lengths(), np.int64) for column in batch.columns
        )
        for tile_slice in slice_by_weight(heights * widths, _MAX_PAIRS_PER_BATCH):
            residents, probers = (
                column.flatten().to_numpy() for column in batch[tile_slice].columns
            )
            left, right = _pair_indices(heights[tile_slice], widths[tile_slice])
            unary_diff = (
                _encode_unary(residents, segment_bits)[left]
                ^ _encode_unary(probers, segment_bits)[right]
            )
            is_candidate = np.bitwise_count(unary_diff) <= max_distance
            a = residents[left[is_candidate]]
            b = probers[right[is_candidate]]
            is_match = (a != b) & (
                np.bitwise_count((a ^ b).view(np.uint64)) <= max_distance
            )
            yield pa.record_batch(
                list(_to_star_edges(a[is_match], b[is_match])), ["a", "b"]
            )


def _pair_indices(
    heights: np.ndarray, widths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return indices into the flattened tiles for every resident-prober pair within a tile."""
    tile, position = enumerate_runs(heights * widths)
    row, column = np.divmod(position, widths[tile])
    return (
        sizes_to_offsets(heights)[tile] + row,
        sizes_to_offsets(widths)[tile] + column,
    )


def _encode_unary(fingerprints: np.ndarray, segment_bits: int) -> np.ndarray:
    """Encode segment popcounts in unary, so the codes' Hamming distance is Manhattan distance."""
    shifts = np.arange(0, 64, segment_bits, dtype=np.uint64)
    segments = (fingerprints.view(np.uint64)[:, None] >> shifts) & (2**segment_bits - 1)
    unary_counts = (np.uint64(1) << np.bitwise_count(segments)) - 1
    return np.bitwise_or.reduce(unary_counts << shifts, axis=1)


def _to_star_edges(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Replace edges `a`, `b` with an edge from each non-root node to its component's minimum."""
    nodes, edges = np.unique(np.stack([a, b]), return_inverse=True)
    parent = np.arange(len(nodes))
    while (edges := edges[:, edges[0] != edges[1]]).size:
        np.minimum.at(parent, edges.max(axis=0), edges.min(axis=0))
        while (parent[parent] != parent).any():
            parent = parent[parent]
        edges = parent[edges]
    is_non_root = parent != np.arange(len(nodes))
    return nodes[is_non_root], nodes[parent[is_non_root]]
