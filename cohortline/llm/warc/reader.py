"""Read gzipped WARC files in parallel splits, without an index.

Each task is assigned a byte range (split). It scans for the gzip magic bytes and validates each
candidate by decompressing it and parsing its WARC headers, then reads sequentially from the first
valid member. A record belongs to the split it starts in, regardless of where it ends.

A payload may itself be a gzipped archive, which deflate stores verbatim, so its nested records look
valid. However, a stored block is at most 65,535 bytes long. A candidate is therefore accepted only
if consecutive valid records extend from it beyond that distance, or exactly to the end of the file.
"""

import io
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit, sequence, struct
from pyspark.sql.pandas.types import from_arrow_schema

from cohortline.llm.corpus import stored
from cohortline.llm.warc import records
from cohortline.operators.joins import lookup_join

_GZIP_MAGIC = b"\x1f\x8b\x08"
_MAX_STORED_BLOCK_BYTES = 65_535
_READ_BYTES = 2**13
_BUFFER_BYTES = 2**20
_BATCH_BYTES = 2**23
# Estimated bytes that a record adds to a batch in addition to its payload.
_RECORD_OVERHEAD = 2**10
_RECORD_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "refers_to": pa.string(),
        "url": pa.string(),
        "headers": pa.map_(pa.string(), pa.string()),
        "http_head": pa.binary(),
        "payload": pa.binary(),
        "payload_bytes": pa.int64(),
        "payload_sha1": pa.string(),
    }
)


class _GzipMember(NamedTuple):
    start: int
    end: int
    headers: dict[str, str]
    block: bytes


def read_records(spark: SparkSession, path: str, split_bytes: int = 2**25) -> DataFrame:
    """Read all records from the `.warc.gz` files at `path`, in splits of `split_bytes`.

    Each row has the file `path`, the record's `offset`, `record_type`, `record_id`, `refers_to`,
    `url`, all `headers` keyed by lowercase name, `http_head` if present, and the raw `payload` with
    its `payload_bytes` and Base32 `payload_sha1`. Empty files and folders produce no rows. Corrupt
    or truncated records raise an error and are never skipped. Executors open the files through
    `pyarrow.fs`.
    """
    if split_bytes < 1:
        raise ValueError("split_bytes must be positive")
    listing = (
        spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.gz").load(path)
    )
    starts = sequence(lit(0), col("length") - 1, lit(split_bytes))
    non_empty_files = listing.where(col("length") > 0)
    splits = stored(
        non_empty_files.select("path", "length", explode(starts).alias("start"))
    )

    def read_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for split in batch.to_pylist():
                end = min(split["start"] + split_bytes, split["length"])
                members = _read_split_members(
                    split["path"], split["length"], split["start"], end
                )
                yield from _members_to_batches(split["path"], members)

    repartitioned = splits.repartition(max(splits.count(), 1))
    return repartitioned.mapInArrow(read_splits, from_arrow_schema(_RECORD_SCHEMA))


def resolve_revisits(archive: DataFrame) -> DataFrame:
    """Return the responses and revisits in `archive`, with the payload in a `response` struct.

    `archive` is any projection of `read_records` that includes `record_type`, `record_id` and
    `refers_to`; it is scanned more than once. A response resolves to itself. A revisit resolves to
    the response it refers to, or to null if that record is not in `archive`.
    """
    responses = archive.where(col("record_type") == "response")
    responses = responses.withColumn("response", struct("*"))
    revisits = archive.where(col("record_type") == "revisit")
    targets = responses.select(col("record_id").alias("refers_to"), "response")
    referenced = targets.join(
        revisits.select("refers_to").distinct(), "refers_to", "left_semi"
    )
    resolved = lookup_join(
        revisits, referenced.dropDuplicates(["refers_to"]), ["refers_to"], "left"
    )
    return responses.unionByName(resolved)


def _read_split_members(
    path: str, file_size: int, start: int, end: int
) -> Iterator[_GzipMember]:
    file_system, location = records.resolve_path(path)
    with io.BufferedReader(
        file_system.open_input_file(location), _BUFFER_BYTES
    ) as file:
        boundaries = (
            pos
            for pos in _find_magic_offsets(file, start, end)
            if _is_member_boundary(file, pos, file_size)
        )
        offset = next(boundaries, None) if start else 0
        if offset is None:
            return
        while offset < end:
            try:
                member = _read_member(file, offset)
            except (ValueError, zlib.error) as error:
                raise ValueError(
                    f"{path} is damaged at byte {offset}: {error}"
                ) from error
            yield member
            offset = member.end
        # The next task would skip a valid record just before a corrupt one as a false positive.
        if not _is_member_boundary(file, offset, file_size):
            raise ValueError(f"{path} is damaged soon after byte {offset}")


def _find_magic_offsets(file: io.BufferedReader, start: int, end: int) -> Iterator[int]:
    for chunk_start in range(start, end, _READ_BYTES):
        file.seek(chunk_start)
        data = file.read(min(_READ_BYTES, end - chunk_start) + len(_GZIP_MAGIC) - 1)
        match_index = -1
        while (match_index := data.find(_GZIP_MAGIC, match_index + 1)) >= 0:
            yield chunk_start + match_index


def _is_member_boundary(file: io.BufferedReader, offset: int, file_size: int) -> bool:
    lookahead_end = min(offset + _MAX_STORED_BLOCK_BYTES + 1, file_size)
    try:
        while offset < lookahead_end:
            offset = _read_member(file, offset).end
    except (ValueError, zlib.error):
        return False
    return True


def _read_member(file: io.BufferedReader, offset: int) -> _GzipMember:
    file.seek(offset)
    decompressor = zlib.decompressobj(16 + zlib.MAX_WBITS)
    record = bytearray()
    while not decompressor.eof:
        if not (data := file.read(_READ_BYTES)):
            raise ValueError("the file ends inside a record")
        record += decompressor.decompress(data)
        if not records.VERSION_PREFIX.startswith(record[: len(records.VERSION_PREFIX)]):
            raise ValueError("the gzip member is no WARC record")
    return _GzipMember(
        offset,
        file.tell() - len(decompressor.unused_data),
        *records.parse(bytes(record)),
    )


def _members_to_batches(
    path: str, members: Iterator[_GzipMember]
) -> Iterator[pa.RecordBatch]:
    rows, batch_bytes = [], 0
    for member in members:
        rows.append(_member_to_row(path, member))
        batch_bytes += len(member.block) + _RECORD_OVERHEAD
        if batch_bytes >= _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
            rows, batch_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)


def _member_to_row(path: str, member: _GzipMember) -> dict:
    http_head, payload = None, member.block
    if member.headers.get("content-type", "").lower().startswith("application/http"):
        http_head, _, payload = member.block.partition(records.BLANK_LINE)
    return {
        "path": path,
        "offset": member.start,
        "record_type": member.headers["warc-type"],
        "record_id": member.headers["warc-record-id"],
        "refers_to": member.headers.get("warc-refers-to"),
        "url": member.headers.get("warc-target-uri"),
        "headers": member.headers,
        "http_head": http_head,
        "payload": payload,
        "payload_bytes": len(payload),
        "payload_sha1": records.sha1_base32(payload),
    }
