"""Web archives (WARC 1.1) with one gzip member per record: a writer and a splittable reader."""

from cohortline.llm.warc.reader import read_records, resolve_revisits
from cohortline.llm.warc.writer import PAGE_ID_HEADER, write_pages

__all__ = ["PAGE_ID_HEADER", "read_records", "resolve_revisits", "write_pages"]
