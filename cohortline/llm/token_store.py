"""Store a tokenised corpus as ORC files that support per-stripe reads and document lookups.

`shards` has one row per document, sorted by ascending `doc_id` within and across its files. ORC
stores ids and list lengths with integer run-length encoding. Each stripe can be read by a separate
task and has a row index and a Bloom filter on `doc_id`, so lookups use metadata to skip files,
stripes and row groups. `starts` holds each shard's offset in the corpus-wide token sequence. It is
written last, so its presence marks the folder as complete.
"""

import math
import zlib
from collections.abc import Collection
from dataclasses import dataclass
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, spark_partition_id, xxhash64

from cohortline.llm import token_ids
from cohortline.operators.series import cumulative_window

_SHARD_SCHEMA = "doc_id long, shard int, offset long, n_tokens long, ids array<int>"
_SHARD_STARTS_SCHEMA = "shard int, shard_start long"


@dataclass(frozen=True)
class ShardLayout:
    """ORC sizing options: documents per file, bytes per stripe and rows per index entry."""

    shard_documents: int = 10_000
    stripe_bytes: int = 2**23
    index_stride: int = 1_000

    def orc_options(self) -> dict[str, str | int]:
        return {
            "compression": "zstd",
            "orc.write.format": "0.12",
            "orc.stripe.size": self.stripe_bytes,
            "orc.rows.between.memory.checks": self.index_stride,
            "orc.create.index": "true",
            "orc.row.index.stride": self.index_stride,
            "orc.bloom.filter.columns": "doc_id",
            "orc.bloom.filter.fpp": "0.01",
        }


def write_tokens(
    documents: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    layout: ShardLayout = ShardLayout(),
) -> None:
    """Encode each text in full, append `end_id` and write the ids to a new `folder`.

    A null or empty text is stored as just the end id. All rows are written: null ids sort first,
    and rows that share an id are ordered by text hash. Empty input produces an empty store.
    """
    spark = documents.sparkSession
    min_shards = math.ceil(documents.count() / layout.shard_documents)
    num_shards = max(min_shards, spark.sparkContext.defaultParallelism)
    sort_keys = ("doc_id", xxhash64("text"))
    partitioned = documents.select("doc_id", "text").repartitionByRange(
        num_shards, *sort_keys
    )
    encoded = token_ids.encode(
        partitioned.sortWithinPartitions(*sort_keys), tokenizer_path, end_id
    )
    rows = encoded.withColumn("shard", spark_partition_id())
    rows.write.options(**layout.orc_options()).orc(f"{folder}/shards")

    shard_sizes = (
        _read_shards(spark, folder)
        .groupBy("shard")
        .agg(F.sum("n_tokens").alias("size"))
    )
    shard_start = F.sum("size").over(cumulative_window("shard")) - col("size")
    shard_sizes.select("shard", shard_start.alias("shard_start")).write.orc(
        f"{folder}/starts"
    )


def read_tokens(
    spark: SparkSession, folder: str, doc_ids: Collection[int] | None = None
) -> DataFrame:
    """Read each document's `doc_id`, `start`, `n_tokens` and `ids`, filtered to `doc_ids` if given.

    `start` is the total number of tokens in all preceding documents of the corpus.
    """
    rows = _read_shards(spark, folder)
    if doc_ids is not None:
        rows = rows.filter(col("doc_id").isin(list(doc_ids)))
    joined = rows.join(
        spark.read.schema(_SHARD_STARTS_SCHEMA).orc(f"{folder}/starts"), "shard"
    )
    start = col("shard_start") + col("offset")
    return joined.select("doc_id", start.alias("start"), "n_tokens", "ids")


def checksum(ids: Column | str) -> Column:
    """Return the unsigned CRC-32 of a list of ids encoded as little-endian uint32 values."""
    return arrow_udf(_crc32, "long")(ids)


def _read_shards(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(_SHARD_SCHEMA).orc(f"{folder}/shards")


def _crc32(lists: pa.Array) -> pa.Array:
    ids = lists.values.to_numpy().astype("<i4", copy=False)
    checksums = [
        zlib.crc32(ids[start:end]) for start, end in pairwise(lists.offsets.to_pylist())
    ]
    return pa.array(checksums, pa.int64())
