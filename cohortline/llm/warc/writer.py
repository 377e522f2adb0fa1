"""Write pages to WARC files, deduplicating identical payloads."""

import gzip
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from functools import partial
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, octet_length, sha2, unhex

from cohortline.llm.arrays import split_text_batches
from cohortline.llm.corpus import stored, text_or_empty
from cohortline.llm.warc import records
from cohortline.operators.joins import lookup_join
from cohortline.storage import files

PAGE_ID_HEADER = "WARC-Page-ID"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_URL_PUNCTUATION = "%/:?#[]@!$&'()*+,;="
_SLICE_BYTES = 2**22
_GZIP_LEVEL = 4


def write_pages(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write one record per row of `pages` (`page_id`, `url`, `html`) to a new or empty `folder`.

    Among pages with identical payloads of at least `min_revisit_bytes`, the one with the largest id
    is written as a response and the others as revisits that refer to it. Returns each archive's
    `path` and number of `records`. Empty input produces no archives.

    Null html is written as an empty payload and a null URL as `about:blank`. Rows that share the
    largest id are all responses. A page with a null id is written as a revisit if it has a
    duplicate with a non-null id.

    Each archive is written to a temporary file and renamed once complete. Task retries use the same
    final name, so readers never see partial or duplicate archives after an executor is lost.
    """
    spark = pages.sparkSession
    if files.list_folder(spark, folder):
        raise FileExistsError(f"{folder} is not empty")
    rows = pages.select("page_id", "url", text_or_empty("html").alias("text"))
    rows = rows.withColumn("content", unhex(sha2("text", 256)))
    groups = rows.filter(octet_length("text") >= min_revisit_bytes).groupBy("content")
    originals = groups.agg(
        F.max("page_id").alias("original"), count("*").alias("pages")
    )
    duplicate_payloads = stored(originals.filter(col("pages") > 1).drop("pages"))
    with_originals = lookup_join(rows, duplicate_payloads, ["content"], "left").drop(
        "content"
    )

    capture_time = (captured_at or datetime.now(timezone.utc)).astimezone(timezone.utc)
    write_partition = partial(
        _write_archive,
        folder=files.make_folder(spark, folder),
        date=f"{capture_time:%Y-%m-%dT%H:%M:%SZ}",
    )
    return stored(
        with_originals.mapInArrow(write_partition, "path string, records long")
    )


def _write_archive(
    batches: Iterator[pa.RecordBatch], folder: str, date: str
) -> Iterator[pa.RecordBatch]:
    pages = (
        page
        for batch in split_text_batches(batches, _SLICE_BYTES)
        for page in batch.to_pylist()
    )
    if (first_page := next(pages, None)) is None:
        return
    file_name = f"pages-{TaskContext.get().partitionId():05d}.warc.gz"
    file_system, output_dir = records.resolve_path(folder)
    temp_path = f"{output_dir}/_draft-{uuid.uuid4().hex}"
    record_count = 0
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=2**20
    ) as archive:
        for page in chain([first_page], pages):
            archive.write(
                gzip.compress(_build_record(date=date, **page), _GZIP_LEVEL, mtime=0)
            )
            record_count += 1
    file_system.move(temp_path, f"{output_dir}/{file_name}")
    yield pa.record_batch(
        {"path": [f"{folder}/{file_name}"], "records": [record_count]}
    )


def _build_record(
    page_id: int | None, url: str | None, text: str, original: int | None, date: str
) -> bytes:
    payload = text.encode()
    digest = records.sha1_base32(payload)
    is_revisit = original is not None and original != page_id
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _make_record_id(page_id, digest, date),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or "about:blank", safe=_URL_PUNCTUATION),
        PAGE_ID_HEADER: page_id,
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Profile": _REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": (
            _make_record_id(original, digest, date) if is_revisit else None
        ),
        "Content-Type": "application/http; msgtype=response",
    }
    http_head = (
        "HTTP/1.1 200 OK\r\n"
        "Content-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {len(payload)}\r\n\r\n"
    )
    return records.serialise(
        headers, http_head.encode() + (b"" if is_revisit else payload)
    )


def _make_record_id(page_id: int | None, digest: str, date: str) -> str:
    """Build a deterministic id, so a revisit can derive its response's id without a lookup."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{date}/{page_id}/{digest}').urn}>"
