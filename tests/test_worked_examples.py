"""Test queries against hand-computed results on synthetic data with nulls, ties and boundary dates.

Users A and B sign up at the end of 2024, C and D at the start of 2025. E has no join-date snapshot
and F has no dated snapshot. The December cohort has an LTV of 400.00 and spend of 500.00. The
January cohort has an LTV of 40.00 and no attributed spend, because D's channel is misspelled.
"""

import math
from datetime import date

import pytest

from cohortline.catalog import get_all_queries
from cohortline.sources.schemas import (
    AD_SPEND,
    LANDING,
    LISTINGS,
    PREDICTIONS,
    RESERVATIONS,
    USERS,
)
from tests import samples, tangled_tables
from tests.support import assert_lines, assert_same_rows

MARKETPLACE_LINES = {
    USERS: """
        A,2024-12-30,CA,active,facebook,2024-12-30
        A,2024-12-30,,active,facebook,2024-12-31
        A,2024-12-30,TX,paused,facebook,2024-12-31
        A,2024-12-30,TX,churned,facebook,2025-01-01
        A,2024-12-30,TX,churned,facebook,2026-05-25
        B,2024-12-31,NY,active,facebook,2024-12-31
        B,2024-12-31,NY,active,facebook,2024-12-31
        B,2024-12-31,NY,churned,facebook,2026-05-26
        C,2025-01-01,,active,organic,2025-01-01
        C,2025-01-01,WA,churned,organic,2026-05-25
        D,2025-01-04,WA,,TikTok,2025-01-04
        E,2025-01-02,OR,active,tiktok,2025-01-03
        F,2025-01-01,OR,active,tiktok,
    """,
    LISTINGS: """
        L1,A,active,Ava,CA,10.00,2024-12-30,2024-12-30
        L1,E,active,Ava,CA,10.00,2024-12-30,2024-12-31
        L1,A,inactive,Ava,CA,10.00,2024-12-30,2024-12-31
        L1,A,active,Ava,CA,12.00,2024-12-30,2026-05-25
        L2,A,active,,CA,20.00,2025-01-01,2025-01-01
        L2,A,,,CA,20.00,2025-01-01,2025-01-11
        L3,C,active,Ava,WA,30.00,2024-12-31,2026-01-01
        L4,E,inactive,Bend,OR,5.00,2025-01-05,
        L5,,inactive,Bend,,5.00,,2026-05-26
        L6,Z,active,Ava,CA,5.00,2026-06-01,2026-06-01
    """,
    PREDICTIONS: """
        P1,L1,100.00,v1,2024-12-31T23:59:59
        P3,L1,120.00,v2,2025-01-01T00:00:00
        P2,L1,130.00,v2,2025-01-01T00:00:00
        P4,L2,50.00,,
        P5,L3,40.00,v1,2024-12-31T00:00:00
        P6,L3,,v2,2025-02-01T00:00:00
        P7,L4,7.00,v1,2025-01-01T00:00:00
        P8,L5,8.00,v1,2025-01-01T00:00:00
        P9,L6,9.00,v1,2025-01-01T00:00:00
        PA,,1.00,v1,2025-01-01T00:00:00
    """,
    AD_SPEND: """
        2024-12-30,C1,Old,facebook,100.00,1000,2
        2024-12-31,C1,Beta,facebook,200.00,1000,
        2024-12-31,C1,Beta,facebook,200.00,1000,
        2025-01-02,C1,Zed,facebook,30.00,,1
        2025-01-02,C1,New,facebook,,2000,1
        2025-01-02,C2,,tiktok,11.00,0,-1
        2025-01-04,C2,,tiktok,13.00,0,0
        ,C2,Late,tiktok,1.00,0,0
        2025-01-05,,Stray,,2.00,5,5
    """,
    RESERVATIONS: """
        R2,B,L1,2024-12-30,1,60.00
        R1,B,L1,2024-12-30,1,60.00
        R3,A,L3,2025-01-10,1,40.00
        R4,,L2,,1,
        R5,E,L2,2024-12-31,,
        R6,E,L2,2024-12-31,,
    """,
}

# (day of May 2026, source, CSV line). The `run` fixture removes the header from the second-to-last
# entry and gives the last one an invalid file name.
DELIVERED_LINES = [
    (26, USERS, "E,2025-01-02,OR,active,tiktok,2025-01-02"),
    (26, USERS, "B,2024-12-31,NY,active,facebook,2024-12-31"),
    (26, LISTINGS, "L2,A,active,,CA,20.00,2025-01-01,2026-05-26"),
    (26, PREDICTIONS, "P1,L1,110.00,v1,2024-12-31T23:59:59"),
    (26, PREDICTIONS, "P1,L1,105.00,v1,2024-12-31T23:59:59"),
    (26, AD_SPEND, "2024-12-31,C1,Beta,facebook,150.00,1000,"),
    (26, RESERVATIONS, "R9,A,L1,,1,1.00"),
    (27, USERS, "E,2025-01-02,OR,active,tiktok,2025-01-02"),
    (27, AD_SPEND, "2024-12-30,C1,Old,facebook,0.00,0,0"),
    (27, RESERVATIONS, "R9,A,L1,2025-01-01,1,1.00"),
]

EXPECTED = {
    "snapshot_as_of": """
        A,2024-12-30,TX,paused,facebook,2024-12-31
        B,2024-12-31,NY,active,facebook,2024-12-31
    """,
    "signup_gap": """
        2024-12-30,facebook,2,1,1
        2024-12-31,facebook,0,1,-1
        2025-01-02,facebook,2,0,2
        2025-01-02,tiktok,-1,0,-1
        2025-01-04,tiktok,0,0,0
        2025-01-04,TikTok,0,1,-1
    """,
    "pick_prediction": """
        L1,first,P1,100.00,v1,2024-12-31T23:59:59
        L1,latest,P3,120.00,v2,2025-01-01T00:00:00
        L2,first,P4,50.00,,
        L2,latest,P4,50.00,,
        L3,first,P5,40.00,v1,2024-12-31T00:00:00
        L3,latest,P6,,v2,2025-02-01T00:00:00
        L4,first,P7,7.00,v1,2025-01-01T00:00:00
        L4,latest,P7,7.00,v1,2025-01-01T00:00:00
        L5,first,P8,8.00,v1,2025-01-01T00:00:00
        L5,latest,P8,8.00,v1,2025-01-01T00:00:00
        L6,first,P9,9.00,v1,2025-01-01T00:00:00
        L6,latest,P9,9.00,v1,2025-01-01T00:00:00
    """,
    "user_roles": """
        A,both,2,1
        B,renter,0,2
        C,host,1,0
        D,neither,0,0
    """,
    "delivery_lateness": """
        users_daily_snapshot,new,1,509,509,509
        users_daily_snapshot,repeat,2,510.5,510.9,511
        listings_daily_snapshot,new,1,0,0,0
        listing_predictions,correction,2,511,511,511
        ad_spend_daily,correction,1,511,511,511
    """,
    "double_submissions": """
        B,L1,2024-12-30,1,60.00,R1,1,60.00
        E,L2,2024-12-31,,,R5,1,
    """,
    "signup_outages": """
        2025-01-02,2025-01-03,2,41.00
        2025-01-05,2025-01-05,1,2.00
    """,
    "input_repair_impact": """
        2024-12-01,0,0,0,0.00,-200.00,0.8,1.3333333333
        2025-01-01,2,1,1,7.00,24.00,,1.9583333333
    """,
    "ltv_cac_by_channel": """
        2024-12-01,facebook,2,1,2,400.00,500.00,0.8,250
        2025-01-01,,1,1,1,40.00,0.00,,0
        2025-01-01,TikTok,1,0,0,0.00,0.00,,0
    """,
    "ltv_cac_latest_prediction": """
        2024-12-01,2,1,2,170.00,500.00,0.34,230.00
        2025-01-01,2,1,1,0.00,0.00,,40.00
    """,
    "ltv_by_location": """
        city,CA,Ava,2,2,359.00
        city,CA,,1,1,50.00
        city,WA,Ava,1,1,40.00
        city,OR,Bend,1,1,7.00
        city,,Bend,1,0,8.00
        state,CA,,3,2,409.00
        state,WA,,1,1,40.00
        state,OR,,1,1,7.00
        state,,,1,0,8.00
        all,,,6,4,464.00
    """,
    "campaign_performance": """
        C1,New,2024-12-30,2025-01-02,3,2,530.00,500.00,5000,4,106,132.5
        C2,Late,2025-01-02,2025-01-04,2,2,25.00,0.00,0,-1,,
    """,
    "activation_funnel": """
        2024-12-01,facebook,2,1,1,0,0
        2025-01-01,,1,0,0,,
        2025-01-01,TikTok,1,0,0,,
    """,
    "churn_survival": """
        facebook,2,2,1,0.5
        ,509,1,1,0
    """,
    "cohort_bookings_cac": """
        2024-12-01,400.00,500.00,2,160.00,120.00,0.24
        2025-01-01,40.00,0.00,0,0.00,40.00,
    """,
    "predicted_vs_booked": """
        v1,2024,2,0,1,140.00,160.00,1
        v1,2025,3,3,0,24.00,0.00,
        ,,1,0,0,50.00,0.00,
    """,
    "prediction_revisions": """
        v1,v2,1,1,0,30.00,30.00
        v2,v2,1,0,1,-10.00,10.00
    """,
    "user_history": """
        A,1,CA,active,2024-12-30,2024-12-31
        A,2,TX,paused,2024-12-31,2025-01-01
        A,3,TX,churned,2025-01-01,
        B,1,NY,active,2024-12-31,2026-05-26
        B,2,NY,churned,2026-05-26,
        C,1,,active,2025-01-01,2026-05-25
        C,2,WA,churned,2026-05-25,
        D,1,WA,,2025-01-04,
        E,1,OR,active,2025-01-03,
    """,
    "user_change_flows": """
        2024-12-01,state,CA,TX,1,1
        2024-12-01,status,active,paused,1,1
        2025-01-01,status,paused,churned,1,1
        2026-05-01,status,active,churned,2,2
        2026-05-01,state,,WA,1,1
    """,
    "listing_active_spells": """
        L1,1,2024-12-30,2024-12-31,1,
        L1,2,2026-05-25,,1,510
        L2,1,2025-01-01,2025-01-11,10,
        L3,1,2026-01-01,,145,
    """,
    "listings_at_year_ends": """
        2024-12-31,L1,A,inactive,Ava,CA,10.00,2024-12-30,2024-12-31
        2025-12-31,L1,A,inactive,Ava,CA,10.00,2024-12-30,2024-12-31
        2025-12-31,L2,A,,,CA,20.00,2025-01-01,2025-01-11
    """,
    "ltv_reconciliation": """
        no_listing,1,0,1.00
        no_host,1,1,8.00
        unknown_host,1,1,9.00
        no_join_day_row,1,1,7.00
        reported,6,3,440.00
    """,
    "preflight_deliveries": f"""
        2026-05-26,users_daily_snapshot.csv,2,,ok,true
        2026-05-26,listings_daily_snapshot.csv,1,,ok,true
        2026-05-26,listing_predictions.csv,2,,ok,true
        2026-05-26,ad_spend_daily.csv,1,,ok,true
        2026-05-26,reservations.csv,1,,ok,true
        2026-05-27,users_daily_snapshot.csv,1,,ok,false
        2026-05-27,listings_daily_snapshot.csv,0,,missing,false
        2026-05-27,listing_predictions.csv,0,,missing,false
        2026-05-27,ad_spend_daily.csv,1,"{",".join(sorted(AD_SPEND.columns))}",bad_header,false
        2026-05-27,reservations.csv,0,,missing,false
    """,
    "cohort_restatement": """
        2024-12-01,0,0,0,5.00,-250.00,0.8,1.62
        2025-01-01,1,1,1,7.00,11.00,,4.2727272727
    """,
}


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    """Return a function that runs a named query on the synthetic marketplace data."""
    tables = {
        s: [
            dict(zip(s.columns, row, strict=True))
            for row in samples.records(s.schema, lines)
        ]
        for s, lines in MARKETPLACE_LINES.items()
    }
    landing_rows = [
        (
            line_number,
            date(2026, 5, day),
            source.file_name,
            ",".join(source.columns),
            line,
        )
        for line_number, (day, source, line) in enumerate(DELIVERED_LINES)
    ]
    tables[LANDING] = [
        dict(zip(LANDING.columns, row, strict=True)) for row in landing_rows
    ]
    tables[LANDING][-2]["header_line"] = None
    tables[LANDING][-1]["file_name"] = "Reservations.csv"
    input_dir = tangled_tables.write(tmp_path_factory.mktemp("market"), tables)
    return lambda name, **options: get_all_queries()[name](spark, input_dir, **options)


@pytest.mark.parametrize("name", EXPECTED)
def test_query_returns_expected_rows(run, name):
    assert_lines(run(name), EXPECTED[name])


def test_ltv_of_pre_signup_listing_counts_at_age_zero(run):
    assert_lines(
        run("cohort_payback_curve").filter("age_months NOT BETWEEN 2 AND 15"),
        """
        2024-12-01,0,350.00,350.00,500.00,false
        2024-12-01,1,50.00,400.00,500.00,false
        2024-12-01,16,0.00,400.00,500.00,false
        2024-12-01,17,0.00,400.00,500.00,false
        2025-01-01,0,40.00,40.00,0.00,true
        2025-01-01,1,0.00,40.00,0.00,true
        2025-01-01,16,0.00,40.00,0.00,true
        """,
    )


def test_ltv_projection_applies_older_cohort_growth_to_latest_cohort(run):
    assert_lines(
        run("cohort_ltv_projection", closing_day=date(2025, 1, 31)),
        """
        2024-12-01,1,400.00,500.00,1,400,0.8
        2025-01-01,0,40.00,0.00,1.1428571429,45.714285714,
        """,
    )


def test_spend_signup_lag_matches_pearson_correlation(run):
    def facebook_row(lag: int, sum_xy: float) -> tuple:
        days = 1827 - lag
        denominator = math.sqrt(
            (days * (100**2 + 400**2 + 30**2) - 530**2) * (days * 2 - 2**2)
        )
        return "facebook", lag, days, (days * sum_xy - 530 * 2) / denominator

    predicate = "channel IN ('facebook', 'tiktok') AND lag_days IN (0, 1, 14)"
    no_signup_rows = [("tiktok", lag, 1827 - lag, None) for lag in (0, 1, 14)]
    expected = [
        facebook_row(0, 500),
        facebook_row(1, 100),
        facebook_row(14, 0),
        *no_signup_rows,
    ]
    assert_same_rows(run("spend_signup_lag").filter(predicate), expected)
