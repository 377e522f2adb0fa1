"""Tests that estimates stay within their documented error bounds of the exact results."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, rand, when

from cohortline.estimates import queries
from cohortline.estimates.bootstrap import poisson_thresholds
from cohortline.estimates.sketches import QUANTILES, find_heavy_hitters
from cohortline.session import session_settings
from cohortline.sources.schemas import SOURCES
from tests.support import data_dir, fetch_rows, collect_sorted_rows


def assert_close_count(estimate: int, exact: int) -> None:
    assert abs(estimate - exact) <= (max(0.05 * exact, 2) if exact else 0)


def assert_heavy_hitters(
    estimated: dict[str, int], exact: dict[str, int], min_share: float
) -> None:
    total_rows = sum(exact.values())
    assert {
        key for key, count in exact.items() if count >= min_share * total_rows
    } <= estimated.keys()
    for key, estimate in estimated.items():
        assert exact[key] >= min_share * total_rows / 2
        assert abs(estimate - exact[key]) <= min_share * total_rows / 4


def test_profile_has_exact_row_and_null_counts_and_approx_distinct_counts(
    spark, folder
):
    profile = {
        tuple(row[:2]): row[2:]
        for row in queries.source_profile(spark, folder).collect()
    }
    assert list(profile) and set(profile) == {
        (s.name, c) for s in SOURCES for c in s.columns
    }
    for (table, column), (row_count, null_count, distinct_count) in profile.items():
        count_exprs = f"count(*), count(*) - count({column}), count(DISTINCT {column})"
        (exact,) = fetch_rows(folder, f"SELECT {count_exprs} FROM {table}")
        assert (row_count, null_count) == exact[:2]
        assert_close_count(distinct_count, exact[2])


def test_approx_distinct_renters_are_within_tolerance_at_every_grain(spark, folder):
    exact = fetch_rows(
        folder,
        """-- uses: grains
        SELECT grain, date_trunc(unit, reservation_date)::DATE, count(*), count(DISTINCT user_id)
        FROM reservations, grains WHERE user_id NOTNULL AND reservation_date NOTNULL
        GROUP BY ALL""",
    )
    estimated = collect_sorted_rows(queries.approx_distinct_renters(spark, folder))
    for estimated_row, exact_row in zip(
        estimated, collect_sorted_rows(exact), strict=True
    ):
        assert estimated_row[:3] == exact_row[:3]
        assert_close_count(estimated_row[3], exact_row[3])


def test_approx_quantiles_are_group_values_within_rank_error(spark, folder):
    exact = fetch_rows(
        folder,
        """SELECT model_version, date_trunc('quarter', predicted_at)::DATE,
               list_sort(list(host_ltv))
        FROM listing_predictions WHERE host_ltv NOTNULL GROUP BY ALL""",
    )
    estimated = collect_sorted_rows(queries.approx_ltv_quantiles(spark, folder))
    for estimated_row, (version, quarter, values) in zip(
        estimated, collect_sorted_rows(exact), strict=True
    ):
        assert estimated_row[:3] == (version, quarter, len(values))
        assert list(estimated_row[3:]) == sorted(estimated_row[3:])
        for value, quantile in zip(estimated_row[3:], QUANTILES.values(), strict=True):
            ranks = range(
                bisect_left(values, value) + 1, bisect_right(values, value) + 1
            )
            assert (
                min(abs(rank - quantile * len(values)) for rank in ranks)
                <= 0.002 * len(values) + 1
            )


def test_finds_all_dominant_accounts(spark, folder):
    accounts = queries.dominant_accounts(spark, folder).collect()
    id_sql_by_kind = {
        "host": "host_user_id FROM listings_daily_snapshot",
        "renter": "user_id FROM reservations",
        "listing": "listing_id FROM reservations",
    }
    for kind, id_sql in id_sql_by_kind.items():
        exact = Counter(
            key for (key,) in fetch_rows(folder, f"SELECT {id_sql}") if key is not None
        )
        rows = [row for row in accounts if row.kind == kind]
        assert all(row.total_rows == exact.total() for row in rows)
        assert_heavy_hitters(
            {row.account_id: row.approx_rows for row in rows}, exact, 0.002
        )


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    row_id = col("id")
    key = when(row_id % 3 == 0, floor(F.pow(rand(1), 4) * 300)).otherwise(row_id + 300)
    keys_df = spark.range(300_000, numPartitions=300).select(
        key.cast("string").alias("key")
    )
    heavy_hitters_df = find_heavy_hitters(
        keys_df.withColumn("kind", lit("all")), "kind", "key", 0.002
    )
    exact = Counter(keys_df.toArrow()["key"].to_pylist())
    assert_heavy_hitters(
        dict(heavy_hitters_df.select("key", "approx_rows").collect()), exact, 0.002
    )


def test_confidence_intervals_depend_on_seed_not_partitioning(spark):
    folder = data_dir("sf0.001")
    baseline = collect_sorted_rows(queries.ltv_cac_interval(spark, folder))
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        assert collect_sorted_rows(queries.ltv_cac_interval(spark, folder)) == baseline
    assert (
        collect_sorted_rows(queries.ltv_cac_interval(spark, folder, seed=1)) != baseline
    )


def test_resampling_weights_match_poisson_distribution_at_64_bit_resolution():
    bucket_widths = [
        high - low for low, high in pairwise([-(2**63), *poisson_thresholds(), 2**63])
    ]
    exact = [
        2**64 / math.e / math.factorial(weight)
        for weight in range(len(bucket_widths) + 1)
    ]
    assert [*bucket_widths, 0] == pytest.approx(exact, rel=1e-12, abs=1)
