"""Small test corpora. All text defined here is synthetic."""

import random
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from cohortline.operators.rows import create_small_df
from tests.support import data_dir

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "key document key_hash text_hash spans rest row score lang_pred fingerprint count term terms "
    "key_0 ids size shard offset content original license part speaker a.b"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\t\r\x0b\x0c",
    "a",
    "  two  spaces   and three ",
    "nul\x00inside",
    "ÉCOLE Straße İstanbul ΟΔΟΣ ﬁn",
    "é and ́ combining no-break line",
    "日本語のテキスト、空白なし。",
    "\U0001f3e0\U0001f469‍\U0001f467 emoji",
    "it's 12,345.67 -- isn't it?!...",
    "▁marker ▁▁in▁the text▁",
    "<s> </s> <unk> <|endoftext|> a<|startoftext|>b",
    "x" * 3_000,
]


def generate_text(seed: int, num_words: int, vocab_size: int = 5_000) -> str:
    """Generate text by sampling from a synthetic vocabulary that is the same for every seed."""
    rng = random.Random(seed)
    return " ".join(_word(rng.randrange(vocab_size)) for _ in range(num_words))


def make_edge_case_rows() -> list[tuple]:
    """Return rows covering text and ID edge cases.

    Includes unusual texts, a very long text, a duplicate row, a duplicate ID, and null, negative
    and very large IDs.
    """
    return [
        *enumerate(EDGE_CASE_TEXTS),
        (100, generate_text(100, 150_000)),
        *[(101, generate_text(101, 30))] * 2,
        (102, generate_text(102, 30)),
        (102, generate_text(103, 30)),
        (None, generate_text(101, 30)),
        (None, generate_text(104, 30)),
        (None, None),
        (-5, generate_text(105, 30)),
        (2**62, generate_text(105, 30)),
    ]


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a multi-partition DataFrame of (ID, text) rows, with extra conflicting columns."""
    return with_conflicting_columns(
        create_small_df(spark, rows, "doc_id long, text string")
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add any `CONFLICTING_COLUMNS` missing from `df` and split it into several partitions."""
    extra_cols = (
        lit(name).alias(name) for name in CONFLICTING_COLUMNS if name not in df.columns
    )
    return df.select("*", *extra_cols).repartition(3)


def read_sample_rows(table: str, *columns: str, scale: str = "sf0.01") -> list[tuple]:
    """Read the given columns of a sample table as tuples, without using Spark."""
    arrow_table = pq.read_table(
        f"{data_dir(scale)}/{table}.parquet", columns=list(columns)
    )
    return list(zip(*arrow_table.to_pydict().values(), strict=True))


def _word(word_id: int) -> str:
    letters, remaining = "", word_id * 7_919 + 31
    while remaining:
        remaining, letter_index = divmod(remaining, 26)
        letters += chr(ord("a") + letter_index)
    return letters
