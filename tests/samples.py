"""Synthetic marketplace data, small enough to verify by hand, covering each attribution rule."""

import csv
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cohortline.operators.rows import create_small_df
from cohortline.sources.schemas import (
    AD_SPEND,
    LISTINGS,
    PREDICTIONS,
    RESERVATIONS,
    USERS,
    Source,
)

SAMPLE_LINES = {
    USERS: """
        U01,2022-12-31,TX,paused,facebook,2023-02-01
        U01,2022-12-31,CA,active,facebook,2022-12-31
        U02,2022-12-31,TX,active," facebook ",2022-12-31
        U03,2023-01-01,UT,active,tiktok,2023-01-01
        U03,2023-01-01,UT,active,tiktok,2023-01-01
        U04,2023-01-01,CA,active,organic,2023-01-01
        U05,2023-01-02,NY,active,referral,2023-01-02
        U06,2023-01-02,NY,active,,2023-01-02
        U07,2023-01-03,WA,active,google_search,2023-01-03
        U08,2023-02-01,WA,active,instagram,2023-02-01
        U09,2023-02-01,OR,active,facebook,2023-02-02
        U10,2023-02-02,OR,active,Organic,2023-02-02
    """,
    LISTINGS: """
        L1,U02,inactive,Fresno,CA,100.00,2023-01-05,2023-03-01
        L1,U01,active,Fresno,CA,100.00,2023-01-05,2023-01-05
        L2,U01,active,Austin,TX,80.00,2024-06-01,2024-06-01
        L3,U04,active,Davis,CA,50.00,2023-01-10,2023-01-12
        L4,U05,inactive,Albany,NY,60.00,2023-01-02,2023-01-02
        L5,U03,active,Provo,UT,70.00,2023-01-04,2023-01-04
        L6,U09,active,Salem,OR,90.00,2023-02-03,2023-02-03
    """,
    PREDICTIONS: """
        P1,L1,1000.00,v1,2023-01-05T08:00:00
        P2,L2,500.50,v2,2024-06-01T09:30:00
        P3,L3,300.00,v1,2023-01-10T00:00:00
        P4,L4,200.00,v1,2023-01-02T23:59:59
        P6,L6,900.00,v1,2023-02-03T12:00:00
        P9,L9,777.00,v1,2023-02-04T12:00:00
    """,
    AD_SPEND: """
        2022-12-31,C1,"Winter, broad",facebook,100.00,1000,9
        2022-12-31,C2,"The ""big, bold"" one",facebook,50.00,500,0
        2023-01-01,C3,Clips,tiktok,40.00,400,1
        2023-01-01,C1,"Winter, broad",facebook,70.00,700,3
        2023-01-02,C3,Clips,tiktok,25.00,250,2
        2023-02-01,C4,Stories,instagram,10.00,100,0
        2023-02-01,C1,"Winter, broad",facebook,5.00,50,1
    """,
    RESERVATIONS: """
        B1,U01,L3,2023-01-31,2,100.00
        B2,U01,L4,2023-02-01,3,180.00
        B3,U09,L1,2023-02-01,1,99.00
    """,
}

_TYPE_PARSERS = {
    "string": str,
    "date": date.fromisoformat,
    "timestamp_ntz": datetime.fromisoformat,
    "decimal": Decimal,
    "integer": int,
    "long": int,
    "double": float,
    "boolean": lambda text: text == "true",
}


def records(schema: StructType, lines: str) -> list[tuple]:
    """Parse indented CSV `lines` into typed tuples, treating empty fields as null."""
    parsers = [_TYPE_PARSERS[field.dataType.typeName()] for field in schema]
    return [
        tuple(
            parse(text) if text else None
            for parse, text in zip(parsers, fields, strict=True)
        )
        for fields in csv.reader(_strip_lines(lines))
    ]


def table(spark: SparkSession, source: Source, lines: str | None = None) -> DataFrame:
    """Create a DataFrame for `source` from CSV `lines`, defaulting to the sample data."""
    rows = records(source.schema, SAMPLE_LINES[source] if lines is None else lines)
    return create_small_df(spark, rows, source.schema.toDDL())


def write_csv(folder: Path, extra_text: dict[Source, str] | None = None) -> str:
    """Write the sample data to five CSV files in `folder`, appending any `extra_text`."""
    folder.mkdir(exist_ok=True)
    for source, lines in SAMPLE_LINES.items():
        text = "\n".join([",".join(source.columns), *_strip_lines(lines), ""])
        (folder / source.file_name).write_text(
            text + (extra_text or {}).get(source, ""), "utf-8"
        )
    return str(folder)


def _strip_lines(lines: str) -> list[str]:
    return [line.strip() for line in lines.strip().splitlines()]
