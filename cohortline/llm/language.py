"""Language identification using multinomial naive Bayes over hashed character n-grams.

Each task computes partial n-gram counts for the labelled texts, which Spark then aggregates. The
model is a (buckets x languages) matrix of log probabilities whose size is independent of the
corpus size. It is broadcast, and each batch of texts is scored with a sparse-dense matrix product.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col

from cohortline.llm.arrays import slice_by_bytes
from cohortline.llm.corpus import broadcast, text_or_empty

UNDETERMINED = "und"
# Size limit for the matrix that is collected and broadcast (128 MB of float32 values).
MAX_MATRIX_CELLS = 2**25
_SLICE_BYTES, _BLOCK_CHARS = 2**20, 2**15
_SPACE, _TEXT_END = ord(" "), 0
_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class NgramHasher:
    """Hashes character n-grams of length 1 to `longest` into 2 ** `bits` buckets."""

    longest: int = 4
    bits: int = 18

    @property
    def buckets(self) -> int:
        return 2**self.bits

    def sparse_blocks(
        self, texts: pa.Array
    ) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """Yield small CSR-style blocks that sum to the (texts x buckets) count matrix.

        Each block is a tuple of (row slice, row start offsets, bucket index per n-gram). N-grams
        that cross a text boundary are assigned to an extra sentinel bucket at the end.
        """
        for rows in slice_by_bytes(texts, _SLICE_BYTES):
            codes = _normalize_code_points(texts[rows], self.longest)
            first_row = rows.start
            for offset in range(0, len(codes) - self.longest + 1, _BLOCK_CHARS):
                block = codes[offset : offset + _BLOCK_CHARS + self.longest - 1]
                size = len(block) - self.longest + 1
                ends = np.flatnonzero(block[:size] == _TEXT_END) + 1
                starts = np.concatenate([[0], ends[ends < size]])
                for buckets in self._buckets_by_length(block, size):
                    yield slice(first_row, first_row + len(starts)), starts, buckets
                first_row += len(ends)

    def _buckets_by_length(self, codes: np.ndarray, size: int) -> Iterator[np.ndarray]:
        hashes = np.zeros(size, np.uint32)
        crosses_boundary = np.zeros(size, bool)
        for shift in range(self.longest):
            last_codes = codes[shift : shift + size]
            hashes = ((hashes ^ (hashes >> 15)) + last_codes) * _MULTIPLIER
            crosses_boundary |= last_codes == _TEXT_END
            yield np.where(crosses_boundary, self.buckets, hashes >> (32 - self.bits))


@dataclass(frozen=True)
class LanguageModel:
    """Naive Bayes model with sorted `languages`, each with a log prior and log probability column."""

    hasher: NgramHasher
    languages: list[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's most likely language (`lang_pred`) and its posterior (`score`)."""
        labels = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        valid_rows = np.flatnonzero(pc.match_substring_regex(texts, r"\pL"))
        if self.languages and len(valid_rows):
            log_joint = np.tile(self.log_priors, (len(texts), 1))
            for rows, starts, buckets in self.hasher.sparse_blocks(texts):
                ngram_log_probs = self.log_probabilities.take(buckets, axis=0)
                log_joint[rows] += np.add.reduceat(
                    ngram_log_probs, starts, dtype=np.float64
                )
            log_joint = log_joint[valid_rows]
            labels[valid_rows] = np.array(self.languages, object)[
                log_joint.argmax(axis=1)
            ]
            scores[valid_rows] = 1 / np.exp(
                log_joint - log_joint.max(axis=1)[:, None]
            ).sum(axis=1)
        columns = [pa.array(labels, pa.string()), pa.array(scores)]
        return pa.StructArray.from_arrays(columns, ["lang_pred", "score"])


def train(
    documents: DataFrame, hasher: NgramHasher = NgramHasher(), smoothing: float = 0.1
) -> LanguageModel:
    """Train on the full `text` of every row with a non-null `lang` and at least one letter.

    Duplicate rows are counted each time. If no rows qualify, the model has no languages.
    """
    examples = documents.select("lang", "text").filter(
        col("lang").isNotNull() & _has_letter()
    )
    max_languages = MAX_MATRIX_CELLS // hasher.buckets
    doc_counts = dict(examples.groupBy("lang").count().take(max_languages + 1))
    if len(doc_counts) > max_languages:
        raise ValueError(
            f"more than {max_languages} languages need a hasher with fewer bits"
        )
    languages = sorted(doc_counts)

    counts = _count_ngrams(examples, languages, hasher) + smoothing
    log_probabilities = np.zeros((hasher.buckets + 1, len(languages)), np.float32)
    log_probabilities[:-1] = np.log(counts / counts.sum(axis=0))
    priors = np.array(
        [doc_counts[language] / sum(doc_counts.values()) for language in languages]
    )
    return LanguageModel(hasher, languages, np.log(priors), log_probabilities)


def prediction(spark: SparkSession, model: LanguageModel) -> Column:
    """Return a struct column of `lang_pred` and `score`, computed from each row's full `text`.

    The result is `und` with score 0 if the text is null or has no letters, or if the model has no
    languages. Ties go to the first language in code point order.
    """
    broadcast_model = broadcast(spark, model)

    @arrow_udf("lang_pred string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        return broadcast_model.value.predict(texts)

    return predict(text_or_empty())


def filter_by_language_score(
    documents: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Keep rows whose text contains a letter and has a language score of at least `min_score`.

    Rows are returned unchanged. The score check is skipped if the model has no languages.
    """
    with_letters = documents.filter(_has_letter())
    if not model.languages:
        return with_letters
    return with_letters.filter(
        prediction(documents.sparkSession, model)["score"] >= min_score
    )


def _has_letter() -> Column:
    return text_or_empty().rlike(r"\p{L}")


def _count_ngrams(
    examples: DataFrame, languages: list[str], hasher: NgramHasher
) -> np.ndarray:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for language in batch["lang"].unique():
                texts = batch["text"].filter(pc.equal(batch["lang"], language))
                counts = np.zeros(hasher.buckets + 1, np.int64)
                for _, _, buckets in hasher.sparse_blocks(texts):
                    np.add.at(counts, buckets, 1)
                nonzero_buckets = np.flatnonzero(counts[:-1])
                flat_indices = nonzero_buckets * len(languages) + languages.index(
                    language.as_py()
                )
                yield pa.record_batch(
                    {"cell": flat_indices, "ngrams": counts[nonzero_buckets]}
                )

    partial_counts = examples.mapInArrow(count_partition, "cell long, ngrams long")
    totals = (
        partial_counts.groupBy("cell").agg(F.sum("ngrams").alias("ngrams")).toArrow()
    )
    matrix = np.zeros((hasher.buckets, len(languages)))
    matrix.flat[totals["cell"].to_numpy()] = totals["ngrams"].to_numpy()
    return matrix


def _normalize_code_points(texts: pa.Array, padding: int) -> np.ndarray:
    """Convert `texts` to lowercase code points, padding each text with spaces and a terminator.

    Consecutive ASCII digits, punctuation and whitespace are collapsed to a single space. The final
    terminator is repeated to a length of `padding`.
    """
    padded = (" " + text.lower().replace("\0", " ") + " " for text in texts.to_pylist())
    codes = np.frombuffer(
        ("\0".join(padded) + "\0" * padding).encode("utf-32-le"), np.uint32
    )
    is_separator = (
        (codes != _TEXT_END) & (codes < 128) & ((codes < ord("a")) | (codes > ord("z")))
    )
    is_repeated = np.concatenate([[False], is_separator[1:] & is_separator[:-1]])
    return np.where(is_separator, _SPACE, codes)[~is_repeated]
