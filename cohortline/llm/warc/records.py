"""Serialise and parse WARC records, and resolve file paths on executors."""

import base64
import hashlib
import re
from collections.abc import Mapping
from urllib.parse import quote

from pyarrow.fs import FileSystem

VERSION_PREFIX = b"WARC/"
BLANK_LINE = b"\r\n\r\n"
# Header fields that ISO 28500 requires in every record.
_REQUIRED_HEADERS = frozenset(
    {"warc-type", "warc-record-id", "warc-date", "content-length"}
)


def serialise(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialise a WARC record, adding Content-Length and omitting `headers` whose value is None."""
    fields = {**headers, "Content-Length": len(block)}
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    return "\r\n".join(["WARC/1.1", *lines]).encode() + BLANK_LINE + block + BLANK_LINE


def parse(record: bytes) -> tuple[dict[str, str], bytes]:
    """Parse a record into its headers, keyed by lowercase name, and its content block.

    Raises `ValueError` unless the input is exactly one well-formed record.
    """
    head, _, body = record.partition(BLANK_LINE)
    version, *lines = re.sub(r"\r\n[ \t]+", " ", head.decode(errors="replace")).split(
        "\r\n"
    )
    fields = (line.split(":", 1) for line in lines)
    headers = {name.lower(): value.strip(" \t") for name, value in fields}
    if (
        not re.fullmatch(r"WARC/\d+\.\d+", version)
        or not _REQUIRED_HEADERS <= headers.keys()
    ):
        raise ValueError("the WARC version line or a mandatory field is missing")
    length = int(headers["content-length"])
    if length < 0 or body[length:] != BLANK_LINE:
        raise ValueError("the block does not end where Content-Length says")
    return headers, body[:length]


def sha1_base32(payload: bytes) -> str:
    """Return the Base32 SHA-1 digest of `payload` as used in WARC, without the algorithm prefix."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def resolve_path(path: str) -> tuple[FileSystem, str]:
    """Resolve a fully qualified Hadoop path to an Arrow file system and path."""
    return FileSystem.from_uri(quote(re.sub(r"^s3[an]:", "s3:", path), safe="/:@"))
