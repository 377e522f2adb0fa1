"""Connected components by randomised contraction.

In each pass every node merges into the member of its neighbourhood with the smallest hash, and the
resulting self-loops are dropped. Regardless of topology, including long chains, the graph shrinks
by a constant fraction per pass in expectation (Bögeholz, Brand and Todor, "In-database connected
component analysis", ICDE 2020). Passes repeat until no edges remain. Each is written to the shared
scratch directory, which truncates the lineage and survives executor loss.
"""

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from cohortline.operators.joins import lookup_join
from cohortline.storage.warehouse import Warehouse


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Find the connected components of an undirected edge list with non-null columns `a` and `b`.

    Returns each `node` connected to another, with its `component` (the smallest node in it), that
    component's `size` and the node's `degree`.
    """
    nodes_df = find_component_roots(edges_df)
    components_df = nodes_df.groupBy("root").agg(
        F.min("node").alias("component"), count("*").alias("size")
    )
    return lookup_join(nodes_df, components_df, ["root"]).select(
        "node", "component", "size", "degree"
    )


def find_component_roots(edges_df: DataFrame) -> DataFrame:
    """Return each `node` in `edges_df` with its `degree` and the `root` of its component."""
    warehouse = Warehouse(edges_df.sparkSession)
    with warehouse.drafts() as scratch:
        *merge_dfs, last_merge_df = _run_contraction_passes(edges_df, scratch)
        # Resolve roots in reverse so that each join is bounded by the size of its pass.
        roots_df = last_merge_df.select("node", "degree", col("target").alias("root"))
        for merge_df in reversed(merge_dfs):
            target_roots_df = roots_df.select(col("node").alias("target"), "root")
            joined_df = lookup_join(merge_df, target_roots_df, ["target"], "left")
            roots_df = joined_df.select(
                "node", "degree", coalesce("root", "target").alias("root")
            )
        return warehouse.replace("nodes", roots_df)


def _run_contraction_passes(
    raw_edges_df: DataFrame, scratch: Warehouse
) -> list[DataFrame]:
    """Return one DataFrame per pass, mapping each `node` with edges left to its merge `target`."""
    edges_df = scratch.replace("edges_0", _normalize_edges(raw_edges_df))
    merge_dfs: list[DataFrame] = []
    while True:
        step = len(merge_dfs) + 1
        observation = Observation()
        merge_dfs.append(
            scratch.replace(
                f"merges_{step}", _select_merge_targets(edges_df, seed=step)
            )
        )
        contracted_df = _contract_edges(edges_df, merge_dfs[-1]).observe(
            observation, count("*").alias("edges")
        )
        edges_df = scratch.replace(f"edges_{step}", contracted_df)
        if not observation.get["edges"]:
            return merge_dfs


def _normalize_edges(edges_df: DataFrame) -> DataFrame:
    non_loop_df = edges_df.filter(col("a") != col("b"))
    return non_loop_df.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    ).distinct()


def _select_merge_targets(edges_df: DataFrame, seed: int) -> DataFrame:
    hash_a, hash_b = (xxhash64(lit(seed), endpoint) for endpoint in ("a", "b"))
    candidates_df = edges_df.select(
        explode(array("a", "b")).alias("node"),
        when(hash_a <= hash_b, col("a")).otherwise(col("b")).alias("offer"),
        least(hash_a, hash_b).alias("priority"),
    )
    return candidates_df.groupBy("node").agg(
        min_by("offer", "priority").alias("target"), count("*").alias("degree")
    )


def _contract_edges(edges_df: DataFrame, merge_df: DataFrame) -> DataFrame:
    for endpoint in ("a", "b"):
        targets_df = merge_df.select(col("node").alias(endpoint), "target")
        edges_df = (
            lookup_join(edges_df, targets_df, [endpoint])
            .withColumn(endpoint, col("target"))
            .drop("target")
        )
    return _normalize_edges(edges_df)
