"""Synthetic tables covering the edge cases allowed in the inputs.

Low-cardinality IDs and dates produce duplicate keys, and nullable columns often contain nulls.
Some dates fall outside the reporting window, amounts reach the limits of their types, and some
delivered lines are deliberately corrupted.
"""

import csv
import io
import random
from datetime import date, datetime, time, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from cohortline.sources.schemas import (
    AD_SPEND,
    LANDING,
    LISTINGS,
    PREDICTIONS,
    RESERVATIONS,
    SOURCES,
    USERS,
    Source,
)

Tables = dict[Source, list[dict]]

_EDGE_DAYS = """2019-12-31 2021-04-30 2021-05-24 2021-05-25 2021-06-30 2021-07-01 2022-12-31
    2023-01-01 2023-01-02 2024-01-31 2024-02-29 2024-12-31 2025-01-01 2025-05-25 2026-03-31
    2026-04-30 2026-05-25 2026-05-26 2026-07-04"""
_DAYS = [
    *map(date.fromisoformat, _EDGE_DAYS.split()),
    *(date(2023, 9, 20) + timedelta(offset) for offset in range(18)),
]
_CHANNELS = [
    *("facebook", "tiktok", "google_search") * 4,
    *("organic", "referral", "", " ", "Organic", " facebook ", " organic", "tiktok\t"),
]
_STATES = ["CA", "CA", "TX", "NY", "ca", " FL", "CA\n", "～", "\U0001f3e0"]
_CITIES = ["Ava", "ava", "Ava, Old", 'The "Ava"', "Avé", "Avé", "back\\", "two\nlines"]
_CORRUPT_FIELDS = [
    *(
        "2023-02-30",
        "2023-1-5",
        "2023-01-05T24:00:00",
        "2023-01-05 08:00:00",
        "0000-01-01",
    ),
    *(
        "1.005",
        "-0.005",
        "1e3",
        " 7",
        "+7",
        "7.",
        ".7",
        "٧",
        "2147483648",
        "9999999999.995",
    ),
]
_NON_NULL_COLUMNS = {
    USERS: "user_id",
    LISTINGS: "listing_id",
    PREDICTIONS: "prediction_id",
    RESERVATIONS: "reservation_id",
}


def generate_tables(seed: int, num_rows: int = 300) -> Tables:
    """Generate about `num_rows` rows per source, and a similar number of landing lines for each."""
    rng = random.Random(seed)
    tables = {
        source: [
            _generate_row(rng, source, row_index, _NON_NULL_COLUMNS.get(source))
            for row_index in range(num_rows)
        ]
        for source in SOURCES
    }
    for source in (USERS, LISTINGS, AD_SPEND):
        tables[source] += rng.sample(tables[source], num_rows // 10)
    line_ids = rng.sample(range(10 * num_rows), 3 * num_rows)
    return tables | {
        LANDING: [
            _generate_landing_line(rng, line_id, num_rows) for line_id in line_ids
        ]
    }


def write(folder: Path, tables: Tables) -> str:
    """Write all six tables to `folder`; those not in `tables` are empty."""
    for source in (*SOURCES, LANDING):
        write_rows(folder / f"{source.name}.parquet", source, tables.get(source, []))
    return str(folder)


def write_rows(path: Path, source: Source, rows: list[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, to_arrow_schema(source.schema)), path)


def _generate_row(
    rng: random.Random, source: Source, row_index: int, non_null_column: str | None
) -> dict:
    def generate_skewed_id(prefix: str, cardinality: int) -> str:
        return f"{prefix}{0 if rng.random() < 0.25 else rng.randrange(cardinality)}"

    def generate_amount(precision: int) -> Decimal:
        typical_cents = [rng.randrange(5_000, 20_000) for _ in range(12)]
        return (
            Decimal(
                rng.choice(
                    [0, -1001, 10_000, 10_000, 10**precision - 1, *typical_cents]
                )
            )
            / 100
        )

    day = rng.choice(_DAYS)
    values = {
        "user_id": generate_skewed_id("U", 90),
        "host_user_id": generate_skewed_id("U", 100),
        "listing_id": generate_skewed_id("L", 110),
        "campaign_id": generate_skewed_id("C", 5),
        "prediction_id": f"P{row_index}",
        "reservation_id": f"R{row_index}",
        "snapshot_date": day if rng.random() < 0.5 else rng.choice(_DAYS),
        "predicted_at": datetime.combine(day, rng.choice([time.min, time(23, 59, 59)])),
        "status": rng.choice(
            ["active"] * 4 + ["paused", "churned", "inactive", "Active"]
        ),
        "state": rng.choice(_STATES),
        "model_version": rng.choice(["v1", "v2"]),
        "duration_months": rng.choice([1, 1, 2, 3, 7, 13, 120, 121, 0, -1, 2**31 - 1]),
        "impressions": rng.choice([0, 1000, 2**31 - 1]),
        "attributed_signups": rng.choice([0, 1, -2]),
        **dict.fromkeys(["join_date", "listed_date", "date", "reservation_date"], day),
        **dict.fromkeys(["acquisition_channel", "channel"], rng.choice(_CHANNELS)),
        **dict.fromkeys(["city", "campaign_name"], rng.choice(_CITIES)),
        **dict.fromkeys(["monthly_price", "spend_amount"], generate_amount(12)),
        **dict.fromkeys(["host_ltv", "amount"], generate_amount(14)),
    }
    return {
        name: values[name] if name == non_null_column or rng.random() > 0.08 else None
        for name in source.columns
    }


def _generate_landing_line(rng: random.Random, line_id: int, num_rows: int) -> dict:
    source = rng.choice(SOURCES)
    row = _generate_row(rng, source, rng.randrange(num_rows // 2, num_rows + 30), None)
    fields = {
        name: value.isoformat() if isinstance(value, date) else value
        for name, value in row.items()
    }
    columns = source.columns
    if rng.random() < 0.3:
        columns = rng.sample([*columns, "note"], len(columns) + 1)
    if rng.random() < 0.25:
        fields[rng.choice(columns)] = rng.choice(_CORRUPT_FIELDS)
    if rng.random() < 0.04:
        columns = rng.choice(
            [columns[1:], [*columns, columns[0]], [name.upper() for name in columns]]
        )

    buffer = io.StringIO()
    quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
    csv.writer(buffer, quoting=quoting).writerow(map(fields.get, columns))
    header = ",".join(columns)
    line = buffer.getvalue().removesuffix("\r\n")
    if rng.random() < 0.08:
        line = rng.choice(
            [None, "", header, line + ",", line + '"', '"' + line, 'x"y"' + line]
        )
    return {
        "line_id": line_id,
        "delivery_date": date(2026, 5, 26) + timedelta(rng.randrange(3)),
        "file_name": (
            source.file_name if rng.random() > 0.02 else source.file_name.upper()
        ),
        "header_line": header if rng.random() > 0.01 else None,
        "raw_line": line,
    }
