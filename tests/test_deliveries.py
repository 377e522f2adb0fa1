"""Tests for parsing, loading and merging delivered lines. Corrupt lines are synthetic."""

import csv
import io
import logging
from datetime import date, datetime
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col
from pyspark.sql.types import DateType, DecimalType, IntegerType, TimestampNTZType

from cohortline.deliveries import loading, queries
from cohortline.deliveries.lines import DeliveredLines, read_lines
from cohortline.deliveries.merging import with_null_provenance, filter_usable_lines
from cohortline.errors import MalformedInputError
from cohortline.functions.csv_text import parse_record, parse_value
from cohortline.operators.rows import create_small_df
from cohortline.sources.schemas import LANDING, SOURCES
from tests import tangled_tables
from tests.support import assert_lines, assert_same_rows, split_by_delivery_date

FIELD_TEXT = st.text(alphabet='ab,"\\ \t\n\ré\U0001f3e0', max_size=6)

TYPE_PARSING_CASES = {
    DateType(): {
        "2024-02-29": date(2024, 2, 29),
        **dict.fromkeys(
            ["2023-02-29", "2023-1-5", "2023", "2023-01-05 ", "2023-01-05\n", ""]
        ),
    },
    TimestampNTZType(): {
        "2023-03-12T02:30:00": datetime(2023, 3, 12, 2, 30),
        **dict.fromkeys(["2023-03-12", "2023-03-12T24:00:00", "2023-03-12T02:30:00Z"]),
    },
    IntegerType(): {
        "-2147483648": -(2**31),
        "0000000000007": 7,
        **dict.fromkeys(["2147483648", "3.0", "+3", " 3", "٣"]),
    },
    DecimalType(12, 2): {
        "1.005": Decimal("1.01"),
        "-1.005": Decimal("-1.01"),
        "1.004" + "9" * 50: Decimal("1.00"),
        "0" * 50 + "7": Decimal("7.00"),
        "9999999999.994": Decimal("9999999999.99"),
        **dict.fromkeys(["9999999999.995", "9" * 50, "1e3", ".5", "5.", "NaN"]),
    },
}


def parse_fields(spark, lines: list[str | None]) -> list[list[str] | None]:
    lines_df = create_small_df(spark, [(line,) for line in lines], "line string")
    return [row[0] for row in lines_df.select(parse_record(col("line"))).collect()]


@settings(max_examples=20, deadline=None, database=None)
@given(st.lists(st.lists(FIELD_TEXT, min_size=1, max_size=5), min_size=20, max_size=40))
def test_csv_writer_records_round_trip(spark, records):
    def to_csv_line(record: list[str]) -> str:
        buffer = io.StringIO()
        csv.writer(buffer).writerow(record)
        return buffer.getvalue().removesuffix("\r\n")

    assert parse_fields(spark, list(map(to_csv_line, records))) == records


def test_malformed_quoting_parses_to_null(spark):
    malformed_lines = ['"open', 'a"b', '"a"b', ' "a"', '"a" ,b', '"a""', "a\nb", None]
    assert parse_fields(spark, malformed_lines) == [None] * len(malformed_lines)


def test_long_records_are_not_truncated(spark):
    text = 'say "when", ' * 50_000
    quoted = '"' + text.replace('"', '""') + '"'
    assert parse_fields(spark, [quoted + "," * 50_000]) == [[text] + [""] * 50_000]


@pytest.mark.parametrize("data_type", TYPE_PARSING_CASES, ids=str)
def test_parse_value_accepts_only_documented_formats(spark, data_type):
    texts_df = create_small_df(
        spark, [(text,) for text in TYPE_PARSING_CASES[data_type]], "text string"
    )
    parsed_df = texts_df.select("text", parse_value(col("text"), data_type))
    assert dict(parsed_df.collect()) == TYPE_PARSING_CASES[data_type]


def test_staging_warns_on_malformed_lines_and_raises_in_strict_mode(
    spark, tangled_dir, caplog
):
    landing_df = spark.read.parquet(f"{tangled_dir}/csv_landing.parquet")
    delivered_count = landing_df.filter("file_name = 'reservations.csv'").count()
    with caplog.at_level(logging.WARNING):
        staged_count = queries.stg_reservations(spark, tangled_dir).count()
    expected_message = (
        f"reservations.csv: {delivered_count - staged_count} malformed lines"
    )
    assert expected_message in caplog.text
    with pytest.raises(MalformedInputError, match=expected_message):
        queries.stg_reservations(spark, tangled_dir, strict=True)


def test_strict_staging_accepts_clean_input(spark, empty_dir):
    assert queries.stg_users(spark, empty_dir, strict=True).isEmpty()


def test_since_filters_out_earlier_deliveries(spark, tangled_dir):
    recent_df = read_lines(spark, tangled_dir, since=date(2026, 5, 27)).landing
    assert_lines(recent_df.select("delivery_date").distinct(), "2026-05-27\n2026-05-28")


def test_reloading_delivery_is_idempotent(tangled, warehouse):
    landing_df = tangled[LANDING]
    loading.load(DeliveredLines(landing_df), warehouse)
    loading.load(split_by_delivery_date(landing_df)[1], warehouse)
    stored_ids_df = loading.read_quarantine(warehouse).select("line_id")
    for source in SOURCES:
        loaded_df = loading.read_loaded(warehouse, source)
        assert_same_rows(loaded_df, DeliveredLines(landing_df).accepted(source))
        stored_ids_df = stored_ids_df.union(loaded_df.select("line_id"))
    assert_same_rows(stored_ids_df, landing_df.select("line_id"))


def test_late_arriving_file_can_be_loaded_separately(tangled, warehouse):
    all_lines = DeliveredLines(tangled[LANDING])
    is_late = col("file_name") == "reservations.csv"
    for file_filter in (~is_late, is_late, is_late):
        loading.load(DeliveredLines(tangled[LANDING].filter(file_filter)), warehouse)
    assert_same_rows(loading.read_quarantine(warehouse), all_lines.rejected())
    for source in SOURCES:
        assert_same_rows(
            loading.read_loaded(warehouse, source), all_lines.accepted(source)
        )


def test_corrected_redelivery_clears_its_quarantined_lines(tangled, warehouse):
    loading.load(DeliveredLines(tangled[LANDING]), warehouse)
    original_delivery = split_by_delivery_date(tangled[LANDING])[0]
    corrected_df = original_delivery.landing.join(
        original_delivery.rejected(), "line_id", "left_anti"
    )
    loading.load(DeliveredLines(corrected_df), warehouse)
    quarantined_df = loading.read_quarantine(warehouse).filter(
        "delivery_date = '2026-05-26'"
    )
    # Files with unknown names were not redelivered, so only their lines remain quarantined.
    assert_same_rows(
        quarantined_df, original_delivery.rejected().filter("reason = 'unknown_file'")
    )


def test_no_cohort_is_restated_without_deliveries(spark, tmp_path):
    folder = tangled_tables.write(
        tmp_path, tangled_tables.generate_tables(seed=2) | {LANDING: []}
    )
    assert queries.cohort_restatement(spark, folder).isEmpty()
