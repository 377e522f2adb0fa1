"""Tests for the attribution rules, using a sample with hand-calculated results."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.functions import col

from cohortline import Inputs, Model
from cohortline.audit import reconciliation
from cohortline.functions.measures import round_half_away
from cohortline.functions.periods import GRAINS, period_ends
from cohortline.functions.text import trim_spaces
from cohortline.history.reservations import enrich_reservations
from cohortline.model import cohorts, reports
from cohortline.operators.rows import create_small_df
from cohortline.sources.schemas import LISTINGS, PREDICTIONS, USERS, Source
from tests import samples
from tests.support import assert_lines, assert_same_rows

EXPECTED_REPORTS = {
    "daily": """
        2022-12-31,2,1,2,1500.50,150.00,10.0033
        2023-01-01,2,1,1,300.00,40.00,7.5
        2023-01-02,2,1,1,200.00,0.00,
        2023-01-03,1,0,0,0.00,0.00,
        2023-02-01,1,0,0,0.00,10.00,0.0
        2023-02-02,1,0,0,0.00,0.00,
    """,
    "weekly": """
        2022-12-26,4,2,3,1800.50,190.00,9.4763
        2023-01-02,3,1,1,200.00,0.00,
        2023-01-30,2,0,0,0.00,10.00,0.0
    """,
    "monthly": """
        2022-12-01,2,1,2,1500.50,150.00,10.0033
        2023-01-01,5,2,2,500.00,40.00,12.5
        2023-02-01,2,0,0,0.00,10.00,0.0
    """,
    "yearly": """
        2022,2,1,2,1500.50,150.00,10.0033
        2023,7,2,2,500.00,50.00,10.0
    """,
}


def with_extra_rows(model: Model, source: Source, lines: str) -> Model:
    df = model.inputs[source].union(
        samples.table(model.dim_users.sparkSession, source, lines)
    )
    return Model(
        Inputs(lambda requested: df if requested is source else model.inputs[requested])
    )


@pytest.mark.parametrize("grain", GRAINS)
def test_reports_match_expected_rows_in_order(sample, grain):
    report = reports.report(sample.cohorts(grain), grain)
    assert list(map(tuple, report.collect())) == samples.records(
        report.schema, EXPECTED_REPORTS[grain]
    )


def test_dim_users_uses_join_date_snapshot_and_nulls_unpaid_channels(sample):
    assert_lines(
        sample.dim_users,
        """
        U01,2022-12-31,facebook,CA
        U02,2022-12-31,facebook,TX
        U03,2023-01-01,tiktok,UT
        U04,2023-01-01,,CA
        U05,2023-01-02,,NY
        U06,2023-01-02,,NY
        U07,2023-01-03,google_search,WA
        U08,2023-02-01,instagram,WA
        U10,2023-02-02,Organic,OR
        """,
    )


def test_unpaid_channels_are_configurable(sample):
    users = Model(sample.inputs, unpaid_channels=["facebook"]).dim_users
    assert_lines(
        users.filter("acquisition_channel is null").select("user_id"), "U01\nU02\nU06"
    )


def test_listing_ltv_uses_first_host_and_requires_prediction(sample):
    assert_lines(
        sample.fct_listing_ltv.select("listing_id", "host_user_id"),
        "L1,U01\nL2,U01\nL3,U04\nL4,U05\nL6,U09",
    )


def test_second_prediction_increases_ltv_but_not_listing_count(sample):
    model = with_extra_rows(sample, PREDICTIONS, "P10,L1,100.00,v2,2023-06-01T00:00:00")
    first_day = model.cohorts("daily").orderBy("cohort_period").first()
    assert (first_day.listing_count, first_day.total_ltv) == (2, Decimal("1600.50"))


def test_extra_signup_on_same_date_and_channel_does_not_increase_cac(sample):
    model = with_extra_rows(
        sample, USERS, "U11,2022-12-31,CA,active,facebook,2022-12-31"
    )
    first_day = model.cohorts("daily").orderBy("cohort_period").first()
    assert (first_day.user_count, first_day.total_cac) == (3, Decimal("150.00"))


def test_signup_with_null_id_increases_cac_but_not_user_count(sample):
    model = with_extra_rows(sample, USERS, ",2023-01-02,CA,active,tiktok,2023-01-02")
    day = model.cohorts("daily").filter("cohort_period = '2023-01-02'").first()
    assert (day.user_count, day.total_cac) == (2, Decimal("25.00"))


def test_totals_include_unattributed_spend(sample):
    totals = reports.totals(
        sample.dim_users, sample.host_values, sample.fct_ad_spend_daily
    )
    assert_lines(totals, "9,3,2000.50,300.00")
    reconciled_df = reconciliation.spend(sample.dim_users, sample.fct_ad_spend_daily)
    assert_lines(cohorts.roll_up(reconciled_df), "200.00,100.00,300.00")


def test_reservations_join_renter_as_of_reservation_date(sample):
    inputs = sample.inputs
    enriched_df = enrich_reservations(
        inputs.reservations, inputs.users, inputs.listings
    )
    assert_lines(
        enriched_df.select("reservation_id", "renter_state"), "B1,CA\nB2,TX\nB3,"
    )


def test_totals_match_across_grains(tangled):
    periods = cohorts.roll_up_all_grains(Model(tangled).cells)
    totals = cohorts.roll_up(periods, "grain").drop("grain").collect()
    assert len(totals) == len(GRAINS) and len(set(totals)) == 1
    assert periods.filter("host_count > least(user_count, listing_count)").isEmpty()


def test_cohorts_are_invariant_to_row_order_partitioning_and_duplicate_snapshots(
    tangled,
):
    def perturb_input(source: Source):
        df = tangled[source]
        return (df.union(df) if source in (USERS, LISTINGS) else df).repartition(7)

    assert_same_rows(
        Model(Inputs(perturb_input)).cohorts("daily"), Model(tangled).cohorts("daily")
    )


def test_external_inputs_are_conformed_to_declared_schema(spark):
    columns = "amount double, duration_months short, reservation_date date, note string"
    ids = "listing_id bigint, user_id bigint, reservation_id bigint"
    df = create_small_df(
        spark, [(9.5, 2, date(2023, 1, 1), "unused", 3, 2, 1)], f"{columns}, {ids}"
    )
    assert_lines(Inputs(lambda source: df).reservations, "1,2,3,2023-01-01,2,9.50")


def test_unknown_grain_is_rejected(sample):
    with pytest.raises(ValueError, match="unknown grain 'day'"):
        sample.cohorts("day")


def test_period_ends_stay_within_date_range():
    ends = period_ends(date(2023, 3, 31), date(2023, 12, 30), months=3)
    assert ends == [date(2023, 3, 31), date(2023, 6, 30), date(2023, 9, 30)]


def test_ratios_round_half_away_from_zero_in_double_precision(spark):
    ratios = create_small_df(
        spark, [(3 / 20000,), (0.00025,), (-0.00025,)], "ratio double"
    )
    assert [row[0] for row in ratios.select(round_half_away("ratio", 4)).collect()] == [
        1e-4,
        3e-4,
        -3e-4,
    ]


def test_trimming_removes_space_separators_only(spark):
    cases = {"  a b　": "a b", "\ta\t": "\ta\t", "a \n": "a \n", "  ": ""}
    df = create_small_df(spark, [(text,) for text in cases], "text string")
    assert dict(df.select("text", trim_spaces(col("text"))).collect()) == cases
