"""Tests for the analytics functions, using hand-computed results and non-default parameters."""

from datetime import date

import pytest

from cohortline.analytics import (
    attribution,
    bookings,
    campaigns,
    hosts,
    lifecycle,
    trends,
)
from cohortline.history import listings
from cohortline.operators.rows import create_small_df
from cohortline.sources.schemas import AD_SPEND, LISTINGS, RESERVATIONS
from tests import samples
from tests.support import assert_lines


def test_unattributed_spend_carries_forward_to_next_channel_signup_if_any(
    spark, sample
):
    spend_rows = [
        (date(2022, 6, 1), "instagram", 7),
        (date(2023, 2, 2), "instagram", 9),
    ]
    daily_spend_df = create_small_df(
        spark, spend_rows, "date date, channel string, total_spend decimal(38,2)"
    )
    monthly_df = attribution.ltv_cac_with_spend_carried_forward(
        sample.value_cells, daily_spend_df
    )
    assert_lines(
        monthly_df.select("cohort_period", "carried_cac"),
        "2022-12-01,0\n2023-01-01,0\n2023-02-01,7",
    )


def test_rolling_window_includes_days_before_start_date(sample):
    windows_df = trends.rolling(sample.cells, 2, date(2023, 1, 1), date(2023, 1, 5))
    assert_lines(
        windows_df.select("window_end", "user_count", "total_cac"),
        """
        2023-01-01,4,190
        2023-01-02,4,40
        2023-01-03,3,0
        2023-01-04,1,0
        2023-01-05,0,0
        """,
    )
    with pytest.raises(ValueError, match="at least 1"):
        trends.rolling(sample.cells, 0)


def test_closed_month_cac_stays_constant_while_ltv_grows(sample):
    as_of_dates = [
        date(2024, 6, 1),
        date(2022, 12, 30),
        date(2022, 12, 31),
        date(2023, 1, 5),
    ]
    december_df = trends.ltv_cac_as_of(sample, as_of_dates).filter(
        "cohort_period = '2022-12-01'"
    )
    assert_lines(
        december_df.select("as_of_date", "listing_count", "total_ltv", "total_cac"),
        """
        2022-12-31,0,0,150
        2023-01-05,1,1000,150
        2024-06-01,2,1500.50,150
        """,
    )


def test_top_host_share_is_relative_to_whole_cohort(sample):
    top_hosts_df = hosts.rank_top_per_cohort(
        hosts.get_known_hosts(sample.dim_users, sample.host_values), places=1
    )
    assert_lines(
        top_hosts_df, "2022-12-01,1,U01,2,1500.50,1\n2023-01-01,1,U04,1,300,0.6"
    )


def test_tied_hosts_are_split_across_deciles(spark):
    ltv_df = create_small_df(spark, [(100,)] + [(10,)] * 12, "total_ltv decimal(38,2)")
    deciles = hosts.compute_deciles(ltv_df).orderBy("decile").collect()
    assert [row.host_count for row in deciles] == [2, 1, 1, 2, 1, 1, 2, 1, 1, 1]
    assert tuple(deciles[0])[2:] == (10, 100, 110, 0.5)


def test_spend_anomaly_threshold_is_exclusive(spark):
    spend_csv = """
        2023-01-01,C1,,,10.00,,
        2023-01-02,C1,,,10.01,,
        2023-01-03,C1,,,20.01,,
        2023-01-05,C1,,,30.03,,
        2023-01-08,C1,,,999.00,,
    """
    anomalies_df = campaigns.detect_anomalies(
        samples.table(spark, AD_SPEND, spend_csv), 3, min_days=2, factor=2
    )
    assert_lines(anomalies_df, "C1,2023-01-05,30.03,15.01,2")


def test_last_instalment_includes_rounding_remainder(spark):
    reservations_df = samples.table(
        spark, RESERVATIONS, "B1,,,2023-01-31,3,100.00\nB2,,,2023-03-01,2,-0.03"
    )
    assert_lines(
        bookings.build_revenue_schedule(reservations_df),
        """
        2023-01-01,1,33.33,100.00,66.67
        2023-02-01,1,33.33,0,33.34
        2023-03-01,2,33.33,-0.03,-0.02
        2023-04-01,1,-0.02,0,0
        """,
    )


def test_adjacent_reservations_do_not_overlap(spark):
    reservations_df = samples.table(
        spark, RESERVATIONS, "B1,,L1,2023-01-31,1,\nB2,,L1,2023-02-28,1,"
    )
    assert_lines(bookings.compute_occupancy(reservations_df), "L1,2,56,0,1,2023-01-31")


def test_host_stays_active_until_last_listing_is_deactivated_or_reassigned(spark):
    history_csv = """
        L1,U1,active,,,10.00,,2022-01-01
        L2,U1,active,,,5.00,,2023-01-02
        L1,U1,inactive,,,10.00,,2023-01-03
        L2,,active,,,,,2023-01-04
    """
    snapshots_df = samples.table(spark, LISTINGS, history_csv)
    assert_lines(
        listings.compute_daily_supply(snapshots_df, date(2023, 1, 1), date(2023, 1, 4)),
        """
        2023-01-01,1,1,1,10
        2023-01-02,2,2,1,15
        2023-01-03,2,1,1,5
        2023-01-04,2,1,0,0
        """,
    )


def test_retention_tracks_cohort_through_end_date(sample):
    retention_df = lifecycle.retention(
        sample.dim_users, sample.inputs.users, date(2023, 2, 1)
    )
    december_df = retention_df.filter("cohort_month = '2022-12-01'").drop(
        "cohort_month"
    )
    assert_lines(december_df, "0,2,2,0,0,0,1\n1,2,2,0,0,0,1\n2,2,1,1,0,0,0.5")
