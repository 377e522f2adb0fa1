"""Queries that run the corpus operators on a folder of Parquet tables with production settings.

For operators with large outputs, the query returns the size and digest instead.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array_join,
    col,
    crc32,
    lit,
    sha2,
    size,
    try_element_at,
    when,
)

from cohortline.llm import (
    chat,
    decontamination,
    language,
    repeats,
    simhash,
    token_store,
    warc,
)
from cohortline.llm.corpus import to_hex, read_table, stored, tokenizer_file
from cohortline.llm.pieces import SentencePieceCodec
from cohortline.storage.files import make_scratch_folder

PIECE_MODEL = "piece_bpe_32k.model"
WORD_TOKENIZER, END_ID = "word_bpe_49k.json", 2
FOLDS = 5


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings that occur in earlier documents and return per-document stats."""
    deduplicated = repeats.remove_repeats(
        read_table(spark, data_dir, "documents"), min_bytes=50
    )
    removed_bytes = aggregate(
        "spans", lit(0), lambda acc, span: acc + span["end"] - span["start"]
    )
    return deduplicated.select(
        "doc_id",
        "n_bytes",
        removed_bytes.cast("long").alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def chat_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a masked training sample of every conversation from each participant's perspective."""
    return chat.rotate_perspectives(read_table(spark, data_dir, "conversations"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find documents that contain at least 80% of a benchmark item's five-word shingles."""
    documents, benchmark_items = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.find_contamination(documents, benchmark_items)


def stored_tokens(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write token ids to ORC, then read back each document's offset, token count and checksum."""
    folder = output_dir or make_scratch_folder(spark)
    tokenizer_path = tokenizer_file(WORD_TOKENIZER, tokenizer_dir)
    token_store.write_tokens(
        read_table(spark, data_dir, "documents"), folder, tokenizer_path, END_ID
    )
    checksum = token_store.checksum("ids").alias("ids_crc32")
    return token_store.read_tokens(spark, folder).select(
        "doc_id", "start", "n_tokens", checksum
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using a model trained with a 20% holdout."""
    documents = read_table(spark, data_dir, "documents")
    is_held_out = crc32(col("doc_id").cast("string")) % FOLDS == 0
    model = language.train(documents.filter(~is_held_out))
    predicted = language.prediction(spark, model).alias("predicted")
    predictions = documents.select("doc_id", is_held_out.alias("held_out"), predicted)
    return predictions.select("doc_id", "held_out", "predicted.*")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and near-duplicate group, linking at Hamming distance <= 3."""
    documents = read_table(spark, data_dir, "documents")
    groups = simhash.find_near_duplicate_groups(
        documents, shingle_words=3, max_distance=3
    )
    return groups.withColumn("fingerprint", to_hex(col("fingerprint")))


def piece_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece token count and digests of its ids and decoded text."""
    codec = SentencePieceCodec(spark, tokenizer_file(PIECE_MODEL, tokenizer_dir))
    return codec.encode(read_table(spark, data_dir, "documents"), decoded=True).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC with deduplicated payloads, then read back the record metadata."""
    folder = output_dir or make_scratch_folder(spark)
    warc.write_pages(read_table(spark, data_dir, "pages"), folder, min_revisit_bytes=0)
    page_id = try_element_at("headers", lit(warc.PAGE_ID_HEADER.lower())).cast("long")
    index = warc.read_records(spark, folder).select(
        page_id.alias("page_id"),
        "record_type",
        "record_id",
        "refers_to",
        "payload_bytes",
        "payload_sha1",
    )
    return warc.resolve_revisits(stored(index)).select(
        "page_id",
        "response.payload_bytes",
        col("response.payload_sha1").alias("payload_digest"),
        "record_type",
        when(col("record_type") == "revisit", col("response.page_id")).alias(
            "refers_to"
        ),
    )
