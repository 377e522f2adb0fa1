"""SentencePiece encoding using a lookup table of distinct chunks, and decoding.

SentencePiece represents whitespace with the marker U+2581. If no piece has a marker after another
character, no piece can cross a word boundary. A text's token ids are then the concatenated ids of
its chunks, where a chunk is a word with its leading markers. Each distinct chunk in the corpus is
therefore tokenized once, and its ids are joined back to the positions where it occurs.

Shuffling one row per position would be too expensive. Instead, texts are chunked once, in blocks of
a few megabytes, and each block deduplicates its chunks and sends one lookup request per hash
bucket. A bounded number of the most frequent chunks are broadcast; the ids of the rest are shuffled
back to the blocks that requested them.
"""

import math
import re
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    isnotnull,
    isnull,
    octet_length,
    shiftleft,
    spark_partition_id,
    when,
    zeroifnull,
)
from sentencepiece import SentencePieceProcessor

from cohortline.llm import arrays
from cohortline.llm.corpus import broadcast, stored, text_or_empty
from cohortline.operators.rows import get_shuffle_partitions
from cohortline.storage import files

WORD_START_MARKER = "▁"
# Appending this normalizer_spec to a serialized model disables normalization: an empty character
# map, no dummy prefix and no removal of extra whitespace. Chunks are already normalized.
_NO_NORMALISATION = b"\x1a\x06\x12\x00\x18\x00\x20\x00"
_MAX_FREQUENT_BYTES = 48
_BLOCK_BYTES = 2**23
_CHUNKS_AT_ONCE = 2**14
_POSITIONS_AT_ONCE = 2**17
_TEXT_BYTES_PER_BUCKET = 2**25
_LEAST_TEXT_BYTES_PER_BUCKET = 2**21
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_IDS_TYPE = pa.list_(pa.int32())
# Each block has one layout row and one row per request; columns that do not apply are null.
_LAYOUT_COLUMNS = ("doc_ids", "lengths", "entries", "buckets")
_REQUEST_COLUMNS = ("chunks", "sizes", "occurrences")
_RESPONSE_COLUMNS = ("numbers", "sizes", "ids")


class SentencePieceCodec:
    """Encodes and decodes text with the SentencePiece model in the local file `model_path`.

    Raises ValueError if the model has a piece that can cross a word boundary.
    """

    def __init__(self, spark: SparkSession, model_path: str) -> None:
        model_proto = Path(model_path).read_bytes()
        pieces = _WorkerModel(model_proto).pieces
        if WORD_START_MARKER not in pieces or any(
            re.search(f"[^{WORD_START_MARKER}]{WORD_START_MARKER}", p) for p in pieces
        ):
            raise ValueError(
                f"the pieces of {model_path} can cross white-space markers"
            )
        self._shared = spark.sparkContext.broadcast(model_proto)

    def chunk_table(self, documents: DataFrame) -> DataFrame:
        """Return each distinct `chunk` with its number of `occurrences` and its token `ids`."""
        model_broadcast = self._shared

        def aggregate_bucket(requests: pa.Table) -> pa.Table:
            return _build_bucket_table(requests, model_broadcast.value)[0]

        requests = self._blocks(documents, _bucket_count(documents)).filter(
            isnotnull("bucket")
        )
        schema = "chunk string, occurrences long, ids array<int>"
        return requests.groupBy("bucket").applyInArrow(aggregate_bucket, schema)

    def encode(
        self, documents: DataFrame, decoded: bool = False, broadcast_chunks: int = 2**19
    ) -> DataFrame:
        """Return each row's `doc_id` and the token `ids` of its full text, without BOS or EOS ids.

        Null and empty texts produce no ids. Rows with a null or duplicate `doc_id` are encoded too.
        `decoded` adds a column of that name with the `decode` output, in the same Python worker.
        `broadcast_chunks` limits how many short chunks are broadcast; it does not affect results.
        """
        buckets = _bucket_count(documents)
        with _materialize_layouts_and_requests(self._blocks(documents, buckets)) as (
            layouts,
            requests,
        ):
            responses = stored(self._answers(requests, broadcast_chunks // buckets))
        broadcast_rows = responses.filter(isnull("block")).toArrow().sort_by("bucket")
        frequent_ids = broadcast(
            documents.sparkSession, _frequent_ids(broadcast_rows, buckets)
        )
        return self._assembled(
            layouts, responses.filter(isnotnull("block")), frequent_ids, decoded
        )

    def decode(self, ids: Column | str) -> Column:
        """Decode a column of token id arrays to text, preserving nulls."""
        model_broadcast = self._shared

        @arrow_udf("string")
        def decoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return map(_WorkerModel(model_broadcast.value).decoded, batches)

        return decoded(ids)

    def _blocks(self, documents: DataFrame, buckets: int) -> DataFrame:
        """Split the texts into blocks with unique ids and return the `_block_rows` of each."""
        model_broadcast = self._shared

        def split_into_blocks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            model = _WorkerModel(model_broadcast.value)
            for block_index, batch in enumerate(
                arrays.split_text_batches(batches, _BLOCK_BYTES)
            ):
                chunks = model.chunks(batch["text"].to_pylist())
                rows = _block_rows(batch["doc_id"], chunks, buckets)
                indexed_rows = [row | {"block": block_index} for row in rows]
                yield from _to_arrow_table(
                    indexed_rows, _LAYOUT_COLUMNS + _REQUEST_COLUMNS
                ).to_batches()

        texts = documents.select(
            col("doc_id").cast("long"), text_or_empty().alias("text")
        )
        blocks = texts.mapInArrow(
            split_into_blocks, _build_schema(_LAYOUT_COLUMNS + _REQUEST_COLUMNS)
        )
        partition_offset = shiftleft(spark_partition_id().cast("long"), 32)
        return blocks.withColumn("block", partition_offset + col("block"))

    def _answers(self, requests: DataFrame, max_frequent_per_bucket: int) -> DataFrame:
        """Resolve each request to 1-based `numbers` for frequent chunks and token ids for the rest.

        Each bucket also emits one row with a null block, containing the ids of its frequent chunks.
        """
        model_broadcast = self._shared

        def build_responses(bucket_requests: pa.Table) -> pa.Table:
            table, request_indices = _build_bucket_table(
                bucket_requests, model_broadcast.value
            )
            ids = table["ids"].combine_chunks()
            frequent_indices = _most_frequent(table, request_indices)
            frequent_indices = frequent_indices[:max_frequent_per_bucket]
            ranks = np.zeros(len(table), np.int64)
            ranks[frequent_indices] = np.arange(len(frequent_indices)) + 1
            rows = [_pack_ids(ids.take(frequent_indices))]
            for block, indices in zip(
                bucket_requests["block"].to_pylist(), request_indices, strict=True
            ):
                rare_ids = _pack_ids(ids.take(indices[ranks[indices] == 0]))
                rows.append(
                    {"block": block, "numbers": _pack_ints(ranks[indices]), **rare_ids}
                )
            return _to_arrow_table(
                [
                    row | {"bucket": bucket_requests["bucket"][0].as_py()}
                    for row in rows
                ],
                _RESPONSE_COLUMNS,
            )

        return requests.groupBy("bucket").applyInArrow(
            build_responses, _build_schema(_RESPONSE_COLUMNS)
        )

    def _assembled(
        self,
        layouts: DataFrame,
        responses: DataFrame,
        frequent_ids: Broadcast,
        decoded: bool,
    ) -> DataFrame:
        """Assemble each document's token ids from `frequent_ids`, falling back to `responses`."""
        model_broadcast = self._shared

        def assemble_block(layout: pa.Table, block_responses: pa.Table) -> pa.Table:
            model, (block,) = _WorkerModel(model_broadcast.value), layout.to_pylist()
            ids_by_chunk = _block_ids(
                block_responses, _unpack_ints(block["buckets"]), *frequent_ids.value
            )
            indices = _unpack_ints(block["entries"]) - 1
            indices[indices < 0] = np.arange(len(ids_by_chunk))
            lengths = _unpack_ints(block["lengths"])
            indices_by_doc = arrays.to_list_array(
                arrays.sizes_to_offsets(lengths), indices
            )
            doc_ids = pa.ipc.read_record_batch(
                block["doc_ids"], pa.schema({"doc_id": pa.int64()})
            )
            batches = []
            for doc_slice in arrays.slice_by_weight(lengths, _POSITIONS_AT_ONCE):
                ids_by_position = ids_by_chunk.take(indices_by_doc[doc_slice].flatten())
                ids = arrays.concatenate_lists(
                    ids_by_position, arrays.sizes_to_offsets(lengths[doc_slice])
                )
                batch = doc_ids[doc_slice].append_column("ids", ids)
                if decoded:
                    batch = batch.append_column("decoded", model.decoded(ids))
                batches.append(batch)
            return pa.Table.from_batches(batches)

        schema = "doc_id long, ids array<int>" + (", decoded string" if decoded else "")
        # An explicit partition count stops AQE from coalescing partitions that are about to grow.
        left, right = (
            df.repartition(get_shuffle_partitions(df), "block").groupBy("block")
            for df in (layouts, responses)
        )
        return left.cogroup(right).applyInArrow(assemble_block, schema)


def _bucket_count(documents: DataFrame) -> int:
    """Choose a bucket count so each bucket fits in a task and large inputs use every core."""
    total_bytes = documents.agg(zeroifnull(F.sum(octet_length("text")))).first()[0]
    max_useful_buckets = total_bytes // _LEAST_TEXT_BYTES_PER_BUCKET + 1
    target_parallelism = 4 * documents.sparkSession.sparkContext.defaultParallelism
    return max(
        math.ceil(total_bytes / _TEXT_BYTES_PER_BUCKET),
        min(target_parallelism, max_useful_buckets),
    )


@contextmanager
def _materialize_layouts_and_requests(
    blocks: DataFrame,
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Materialize `blocks` once and yield its layouts and requests. Delete the requests on exit."""
    spark = blocks.sparkSession
    folder = f"{files.make_scratch_folder(spark)}/rows"
    tagged = blocks.withColumn(
        "part", when(isnull("bucket"), "layout").otherwise("parcel")
    )
    # Min/max statistics are useless for packed binary columns and would duplicate entire values.
    writer = tagged.write.option("parquet.column.statistics.enabled", False)
    writer = writer.option("parquet.page.size.row.check.min", 1)
    writer = writer.option("parquet.block.size", _BLOCK_BYTES)
    writer.parquet(folder, partitionBy="part", compression="none")
    rows = spark.read.schema(tagged.schema).parquet(folder)
    try:
        yield (
            rows.filter(col("part") == "layout").select("block", *_LAYOUT_COLUMNS),
            rows.filter(col("part") == "parcel").select(
                "block", "bucket", *_REQUEST_COLUMNS
            ),
        )
    finally:
        files.delete_folder(spark, f"{folder}/part=parcel")


def _block_rows(
    doc_ids: pa.Array, chunks: pa.ListArray, buckets: int
) -> Iterator[dict]:
    """Yield a block's layout row, then one request row of distinct chunks per bucket.

    Distinct chunks are indexed from 1 in order of first occurrence. The layout stores each chunk's
    bucket and, in `entries`, the chunk index at each position, or 0 for a first occurrence.
    """
    encoded = chunks.values.dictionary_encode()
    indices = encoded.indices.to_numpy()
    bucket_ids = _assign_buckets(encoded.dictionary, buckets)
    is_first_occurrence = np.diff(np.maximum.accumulate(indices), prepend=-1) > 0
    yield {
        "doc_ids": pa.record_batch({"doc_id": doc_ids}).serialize().to_pybytes(),
        "lengths": _pack_ints(chunks.value_lengths()),
        "entries": _pack_ints(np.where(is_first_occurrence, 0, indices + 1)),
        "buckets": _pack_ints(bucket_ids),
    }
    columns = {"chunks": encoded.dictionary, "occurrences": np.bincount(indices)}
    requests = arrays.group_into_lists("bucket", bucket_ids, columns)
    offsets, data = arrays.offsets_and_bytes(requests["chunks"].values)
    sizes = np.diff(offsets)
    occurrences = requests["occurrences"].values.to_numpy()
    boundaries = requests["chunks"].offsets.to_pylist()
    for bucket_id, (start, end) in zip(
        requests["bucket"].to_pylist(), pairwise(boundaries), strict=True
    ):
        yield {
            "bucket": bucket_id,
            "chunks": zstandard.compress(data[offsets[start] : offsets[end]], 1),
            "sizes": _pack_ints(sizes[start:end]),
            "occurrences": _pack_ints(occurrences[start:end]),
        }


def _assign_buckets(chunks: pa.Array, buckets: int) -> np.ndarray:
    offsets, data = arrays.offsets_and_bytes(chunks)
    _, byte_positions = arrays.enumerate_runs(np.diff(offsets))
    mixed = (byte_positions << 8 | data).view(np.uint64) * _MULTIPLIER
    mixed ^= mixed >> 29
    hashes = np.add.reduceat(mixed, offsets[:-1]) * _MULTIPLIER >> 32
    return hashes.view(np.int64) % buckets


def _build_bucket_table(
    requests: pa.Table, model_proto: bytes
) -> tuple[pa.Table, list[np.ndarray]]:
    """Return the chunk table for one bucket and the row indices that each request refers to."""
    sizes, counts = (
        list(map(_unpack_ints, requests[name].to_pylist()))
        for name in _REQUEST_COLUMNS[1:]
    )
    data = b"".join(map(zstandard.decompress, requests["chunks"].to_pylist()))
    encoded = arrays.to_binary_array(
        arrays.sizes_to_offsets(np.concatenate(sizes)), data
    ).dictionary_encode()
    indices = encoded.indices.to_numpy()
    chunks = encoded.dictionary.cast(pa.string())
    processor = SentencePieceProcessor(model_proto=model_proto + _NO_NORMALISATION)
    batches = (
        chunks.slice(start, _CHUNKS_AT_ONCE)
        for start in range(0, len(chunks), _CHUNKS_AT_ONCE)
    )
    ids = [
        pa.array(processor.encode(batch.to_pylist(), num_threads=1), _IDS_TYPE)
        for batch in batches
    ]
    occurrences = np.bincount(indices, np.concatenate(counts)).astype(np.int64)
    table = pa.table(
        {"chunk": chunks, "occurrences": occurrences, "ids": pa.concat_arrays(ids)}
    )
    return table, np.split(indices, np.cumsum(list(map(len, sizes)))[:-1])


def _most_frequent(table: pa.Table, request_indices: list[np.ndarray]) -> np.ndarray:
    """Return the row indices of short chunks, sorted by descending number of requesting blocks."""
    short_indices = np.flatnonzero(
        pc.binary_length(table["chunk"]).to_numpy() <= _MAX_FREQUENT_BYTES
    )
    return short_indices[
        np.argsort(
            -np.bincount(np.concatenate(request_indices))[short_indices], kind="stable"
        )
    ]


def _frequent_ids(responses: pa.Table, buckets: int) -> tuple[pa.ListArray, np.ndarray]:
    """Return the token ids of all frequent chunks in one array, and each bucket's start offset."""
    id_lists = list(map(_unpack_ids, responses.to_pylist()))
    counts = np.zeros(buckets, np.int64)
    counts[responses["bucket"].to_numpy()] = list(map(len, id_lists))
    return pa.concat_arrays(
        [pa.array([], _IDS_TYPE), *id_lists]
    ), arrays.sizes_to_offsets(counts)


def _block_ids(
    responses: pa.Table,
    bucket_ids: np.ndarray,
    frequent_ids: pa.ListArray,
    bucket_offsets: np.ndarray,
) -> pa.ListArray:
    """Look up the token ids of a block's distinct chunks, given the bucket of each chunk."""
    rows = responses.sort_by("bucket").to_pylist()
    if not rows:
        return frequent_ids[:0]
    request_order = np.argsort(
        bucket_ids.astype(np.min_scalar_type(len(bucket_offsets))), kind="stable"
    )
    ranks = np.concatenate([_unpack_ints(row["numbers"]) for row in rows])
    indices = np.empty_like(request_order)
    indices[request_order] = bucket_offsets[bucket_ids[request_order]] + ranks - 1
    indices[request_order[ranks == 0]] = len(frequent_ids) + np.arange(
        np.count_nonzero(ranks == 0)
    )
    return pa.concat_arrays([frequent_ids, *map(_unpack_ids, rows)]).take(indices)


def _build_schema(packed: tuple[str, ...]) -> str:
    return "block long, bucket long, " + ", ".join(f"{name} binary" for name in packed)


def _to_arrow_table(rows: list[dict], packed: tuple[str, ...]) -> pa.Table:
    types = {
        "block": pa.int64(),
        "bucket": pa.int64(),
        **dict.fromkeys(packed, pa.binary()),
    }
    return pa.Table.from_pylist(rows, pa.schema(types))


def _pack_ids(id_lists: pa.ListArray) -> dict[str, bytes]:
    return {
        "sizes": _pack_ints(id_lists.value_lengths()),
        "ids": _pack_ints(id_lists.flatten()),
    }


def _unpack_ids(row: dict[str, bytes]) -> pa.ListArray:
    return arrays.to_list_array(
        arrays.sizes_to_offsets(_unpack_ints(row["sizes"])), _unpack_ints(row["ids"])
    )


def _pack_ints(values: np.ndarray | pa.Array) -> bytes:
    """Compress int32 values with byte stream split and zstd. Spark's shuffle codec saves little."""
    byte_matrix = np.ascontiguousarray(values, "<i4").view(np.uint8).reshape(-1, 4)
    return zstandard.compress(byte_matrix.T.tobytes(), 1)


def _unpack_ints(packed: bytes) -> np.ndarray:
    byte_streams = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(4, -1)
    return np.stack(byte_streams, axis=1).reshape(-1).view("<i4")


class _WorkerModel:
    """A task-local wrapper around a SentencePiece model."""

    def __init__(self, model_proto: bytes) -> None:
        self._processor = SentencePieceProcessor(model_proto=model_proto)
        self.pieces = self._processor.id_to_piece(
            list(range(self._processor.vocab_size()))
        )
        self._lone_line_breaks = "<0x0A>" in self.pieces and "\n" not in "".join(
            self.pieces
        )

    def chunks(self, texts: list[str]) -> pa.ListArray:
        """Normalize each text and split it before every marker that follows a non-marker.

        Newlines become separate chunks if the model only encodes them as bytes, which never merge.
        """
        normalized = pa.array(map(self._processor.normalize, texts), pa.string())
        offsets, data = arrays.offsets_and_bytes(normalized)
        first_byte, second_byte, third_byte = WORD_START_MARKER.encode()
        markers = np.flatnonzero(data == first_byte)
        markers = markers[
            (data[markers + 1] == second_byte) & (data[markers + 2] == third_byte)
        ]
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[markers] = True
        is_boundary[markers + 3] = False
        is_boundary[offsets] = True
        if self._lone_line_breaks:
            newlines = np.flatnonzero(data == ord("\n"))
            is_boundary[newlines] = is_boundary[newlines + 1] = True
        boundaries = np.flatnonzero(is_boundary)
        chunks = pa.StringArray.from_buffers(
            len(boundaries) - 1,
            pa.py_buffer(boundaries.astype(np.int32)),
            pa.py_buffer(data),
        )
        return arrays.to_list_array(np.searchsorted(boundaries, offsets), chunks)

    def decoded(self, id_lists: pa.Array) -> pa.Array:
        texts = (
            (
                (self._processor.decode(row.values.to_numpy().tolist()) or "")
                if row.is_valid
                else None
            )
            for row in id_lists
        )
        return pa.array(texts, pa.string())
