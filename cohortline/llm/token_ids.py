"""Encode texts as token ids with the `tokenizers` library.

Any tokenizer is supported. A lowercasing word-level BPE never merges across word boundaries, so for
that kind each distinct word is encoded once and cached, giving the same ids several times faster.
"""

import json
import re
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from cohortline.llm import arrays
from cohortline.llm.corpus import broadcast, text_or_empty

# Preprocessing settings of a lowercasing word-level BPE, as they appear in its tokenizer file.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
# Latin-1 letters plus trailing punctuation: preprocessing only lowercases and splits the two.
_PLAIN_WORD = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,;:!?]*)")
_REMEMBERED_WORDS, _LONGEST_REMEMBERED = 2**19, 64
_WORD_SLICE_BYTES = 2**22
_TEXT_SLICE_BYTES = 2**19


def encode(documents: DataFrame, tokenizer_path: str, end_id: int) -> DataFrame:
    """Return each row's `doc_id` and the token `ids` of its full text, followed by `end_id`.

    Row order and partitioning are preserved. `n_tokens` is the number of ids in the row, and
    `offset` is the number in the partition's preceding rows. No special tokens are added, and
    truncation or padding settings in the local file `tokenizer_path` are ignored. A null or empty
    text produces only the end id.
    """
    broadcast_encoder = broadcast(
        documents.sparkSession, _CachedEncoder(Path(tokenizer_path).read_text("utf-8"))
    )

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, token_offset = broadcast_encoder.value, 0
        for batch in arrays.split_text_batches(batches, encoder.slice_bytes):
            ids = _append_end_id(encoder.ids_of(batch["text"]), end_id)
            offsets = token_offset + ids.offsets.to_numpy().astype(np.int64)
            counts = {"offset": offsets[:-1], "n_tokens": np.diff(offsets)}
            yield pa.record_batch({"doc_id": batch["doc_id"], **counts, "ids": ids})
            token_offset = offsets[-1]

    texts = documents.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
    schema = "doc_id long, offset long, n_tokens long, ids array<int>"
    return texts.mapInArrow(encode_batches, schema)


class _CachedEncoder:
    """A tokenizer built lazily once per worker, so its cache is reused across that worker's tasks."""

    def __init__(self, tokenizer_json: str) -> None:
        self._recipe = tokenizer_json
        self._by_word = _supports_word_encoding(json.loads(tokenizer_json))
        self.slice_bytes = _WORD_SLICE_BYTES if self._by_word else _TEXT_SLICE_BYTES
        self._encode = None

    def ids_of(self, texts: pa.Array) -> pa.ListArray:
        self._encode = self._encode or self._build()
        return self._encode(texts)

    def _build(self) -> Callable[[pa.Array], pa.ListArray]:
        tokenizer = Tokenizer.from_str(self._recipe)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return (
            _WordEncoder(tokenizer).encode
            if self._by_word
            else partial(_encode_texts, tokenizer)
        )


def _append_end_id(ids: pa.ListArray, end_id: int) -> pa.ListArray:
    offsets = ids.offsets.to_numpy()
    values = np.insert(ids.values.to_numpy(), offsets[1:], end_id)
    return arrays.to_list_array(offsets + np.arange(len(offsets)), values)


def _supports_word_encoding(config: dict) -> bool:
    return (
        (config["normalizer"] or {}).get("normalizers") == _WORD_NORMALIZERS
        and (config["pre_tokenizer"] or {}).get("pretokenizers") == _WORD_PRE_TOKENIZERS
        and not config["model"].get("dropout")
        and all(
            re.fullmatch(r"<\|\w+\|>", token["content"])
            for token in config["added_tokens"]
        )
    )


def _encode_texts(tokenizer: Tokenizer, texts: pa.Array) -> pa.ListArray:
    encode_text = partial(tokenizer.encode, add_special_tokens=False)
    return pa.array(
        [encode_text(text).ids for text in texts.to_pylist()], pa.list_(pa.int32())
    )


class _WordEncoder:
    """Encodes texts word by word. Ids are packed as 32-bit integers for cheap concatenation."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        tokenize = tokenizer.model.tokenize
        byte_alphabet = _build_byte_alphabet()

        def encode_word(word: str) -> bytes:
            return array(
                "i", tokenizer.encode(word, add_special_tokens=False).ids
            ).tobytes()

        def encode_letters(word: str) -> bytes:
            if not word.isascii():
                word = word.encode().decode("latin-1").translate(byte_alphabet)
            return array("i", [token.id for token in tokenize(word)]).tobytes()

        self._long_word = encode_word
        self._short_word = lru_cache(_REMEMBERED_WORDS // 4)(encode_word)
        self._letters = lru_cache(_REMEMBERED_WORDS)(encode_letters)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        words = pc.ascii_split_whitespace(texts)
        dict_encoded = words.values.dictionary_encode()
        packed_ids = map(
            self._word, dict_encoded.dictionary.to_numpy(zero_copy_only=False)
        )
        offsets, data = arrays.offsets_and_bytes(
            pa.array(packed_ids, pa.large_binary())
        )
        ids_per_word = arrays.to_list_array(offsets // 4, data.view(np.int32)).take(
            dict_encoded.indices
        )
        return arrays.concatenate_lists(ids_per_word, words.offsets.to_numpy())

    def _word(self, word: str) -> bytes:
        if len(word) > _LONGEST_REMEMBERED:
            return self._long_word(word)
        if match := _PLAIN_WORD.fullmatch(word):
            return self._letters(match[1].lower()) + self._short_word(match[2])
        return self._short_word(word)


def _build_byte_alphabet() -> list[int]:
    """Build the byte-level BPE alphabet, mapping unprintable bytes to code points from 256 up."""
    unprintable = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
    return [
        256 + unprintable.index(byte) if byte in unprintable else byte
        for byte in range(256)
    ]
