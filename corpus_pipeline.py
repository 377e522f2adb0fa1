"""Convert raw documents to token IDs: filter by language, deduplicate, decontaminate, encode.

Each stage takes a Spark session, the previous stage's output and the input table directory. All
stages except the last preserve their input columns. See each underlying operator for how it handles
nulls, empty text and duplicate rows. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, size

from cohortline.llm import decontamination, language, repeats, simhash
from cohortline.llm.corpus import read_table, stored, tokenizer_file
from cohortline.llm.pieces import SentencePieceCodec
from cohortline.llm.queries import PIECE_MODEL


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a language classifier on the labelled documents and drop low-confidence documents."""
    return language.filter_by_language_score(docs, language.train(docs), min_score=0.5)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each group of SimHash near duplicates."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def drop_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove substrings of 50+ bytes that occur in an earlier document, and update `n_chars`."""
    deduped = repeats.drop_repeated_passages(docs, min_bytes=50)
    if "n_chars" not in docs.columns:
        return deduped
    return deduped.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop the documents that contain a benchmark item."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize with SentencePiece, returning `doc_id`, `ids`, `n_tokens` and the `decoded` text."""
    codec = SentencePieceCodec(spark, tokenizer_file(PIECE_MODEL))
    encoded = codec.encode(docs, decoded=True)
    return encoded.select(
        "doc_id", "ids", size("ids").cast("long").alias("n_tokens"), "decoded"
    )


STAGES = [
    ("language_id", identify_language),
    ("simhash_near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", drop_repeated_passages),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
