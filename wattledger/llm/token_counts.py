"""Exact token counts from pre-token lookups, without encoding every text.

Byte-level BPE never merges across pre-tokens, so a text's token count is the sum over its
pre-tokens. Each task checks a broadcast table of frequent pre-tokens, then a per-worker cache that
the tokenizer fills on a miss. No shuffle is needed. Pre-tokens are keyed by a 64-bit hash.
"""

from __future__ import annotations

import json
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, octet_length
from tokenizers import Tokenizer

from wattledger.llm.arrays import KeyIndex, distinct, counts_to_offsets
from wattledger.llm.batches import make_text_udf
from wattledger.llm.steps import sample_texts
from wattledger.llm.vocabularies import cache_per_worker, read_vocabulary
from wattledger.llm.words import hash_spans, to_utf8_buffer

TOKENIZER_FILE = "byte_bpe_50k.json"

_SAMPLE_CHARACTERS = 2000
_ENCODE_BATCH_SIZE = 2048


def count_tokens(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    limit: int = 1024,
    table_size: int = 1 << 16,
    sample_docs: int = 4000,
    cache_slots: int = 1 << 22,
) -> DataFrame:
    """Add ``n_bytes``, ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens) to every row.

    Counts match the tokenizers library on the full text, without added tokens, truncation or
    padding. A special token inside a text counts as one token. The broadcast table holds the
    ``table_size`` most frequent pre-tokens in excerpts of ``sample_docs`` documents, and each
    worker's cache has ``cache_slots`` 12-byte entries. These affect performance, never the counts.

    A null or empty text has 0 bytes and 0 tokens. Returns one row per input row, including
    duplicates, so empty input gives empty output.
    """
    spark = docs.sparkSession
    tokenizer_json = read_vocabulary(tokenizer_file, TOKENIZER_FILE)
    sample = sample_texts(docs, sample_docs, _SAMPLE_CHARACTERS)
    lookup_table = spark.sparkContext.broadcast(
        _PreTokenizer(tokenizer_json).most_frequent(sample, table_size)
    )
    get_counter = cache_per_worker(
        spark,
        tokenizer_json,
        lambda content: _CachedTokenCounter(
            _PreTokenizer(content), *lookup_table.value, cache_slots
        ),
    )

    def token_count(texts: pa.Array) -> pa.Array:
        return pa.array(get_counter().count(texts))

    return (
        docs.withColumn("n_bytes", coalesce(octet_length("text"), lit(0)).cast("long"))
        .withColumn("n_tokens", make_text_udf(token_count, "long")("text"))
        .withColumn("over_limit", col("n_tokens") > limit)
    )


def find_definite_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes guaranteed to start a pre-token, using only ASCII rules.

    The span between two boundaries is almost always one pre-token. If it contains several, such as
    around non-ASCII punctuation, the tokenizer splits it further when it is first encoded.
    """
    padded = np.concatenate([np.zeros(2, np.uint8), data, np.zeros(1, np.uint8)])
    is_graphic = (padded > 0x20) & (padded < 0x7F)
    is_alnum = ((padded | 0x20) - ord("a") < 26) | (padded - ord("0") < 10)
    is_space = padded == ord(" ")
    is_newline = padded == ord("\n")
    # Non-ASCII whitespace starts with one of the UTF-8 lead bytes C2, E1, E2 or E3.
    is_non_whitespace = is_graphic | (
        (padded > 0xC2) & ((padded < 0xE1) | (padded > 0xE3))
    )
    before_previous, previous, current, following = (
        slice(i, i + len(data)) for i in range(4)
    )
    return (
        (is_space[current] & is_non_whitespace[following])
        | (is_graphic[previous] & (is_space[current] | is_newline[current]))
        | (is_alnum[previous] & is_graphic[current] & ~is_alnum[current])
        | (
            is_graphic[before_previous]
            & is_newline[previous]
            & is_non_whitespace[current]
        )
    )


class _PreTokenizer:
    """Splits UTF-8 bytes into pre-tokens and computes their token counts with the tokenizer."""

    def __init__(self, tokenizer_json: bytes):
        config = json.loads(tokenizer_json)
        pre_tokenizer_config = config["pre_tokenizer"] or {}
        added_tokens = config["added_tokens"]
        if (
            pre_tokenizer_config.get("type") != "ByteLevel"
            or pre_tokenizer_config["add_prefix_space"]
            or not pre_tokenizer_config.get("use_regex", True)
            or config["normalizer"]
            or any(
                token["lstrip"] or token["rstrip"] or token["single_word"]
                for token in added_tokens
            )
        ):
            raise ValueError("counting by pre-token needs a plain byte-level tokenizer")
        self._specials = [
            re.compile(re.escape(token["content"].encode())) for token in added_tokens
        ]
        self._tokenizer = Tokenizer.from_buffer(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def spans(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        is_boundary = np.append(find_definite_boundaries(data), [False, False])
        for pattern in self._specials:
            for match in pattern.finditer(data):
                is_boundary[max(match.start() - 1, 0) : match.end()] = False
        # Discard boundaries next to the start of a text: they depend on the adjacent text's bytes.
        is_boundary[offsets - 1] = is_boundary[offsets + 1] = False
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return boundaries[:-1], boundaries[1:]

    def lengths(
        self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        content = data.tobytes()
        pre_tokens = [
            content[start:end].decode()
            for start, end in zip(starts.tolist(), ends.tolist())
        ]
        lengths = np.empty(len(pre_tokens), np.int32)
        for offset in range(0, len(pre_tokens), _ENCODE_BATCH_SIZE):
            batch = pre_tokens[offset : offset + _ENCODE_BATCH_SIZE]
            encoded = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            lengths[offset : offset + len(batch)] = np.bincount(
                encoded.word_ids, minlength=len(batch)
            )
        return lengths

    def most_frequent(
        self, texts: pa.Array, top_k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes and token counts of the ``top_k`` most frequent pre-tokens."""
        data, offsets = to_utf8_buffer(texts)
        starts, ends = self.spans(data, offsets)
        keys, first_indices, counts = np.unique(
            hash_spans(data, starts, ends), return_index=True, return_counts=True
        )
        top = np.argsort(-counts, kind="stable")[:top_k]
        return keys[top], self.lengths(
            data, starts[first_indices[top]], ends[first_indices[top]]
        )


class _CachedTokenCounter:
    """Per-worker token counter backed by a lookup table and a fixed-size, direct-mapped cache."""

    def __init__(
        self,
        pre_tokenizer: _PreTokenizer,
        keys: np.ndarray,
        lengths: np.ndarray,
        cache_slots: int,
    ):
        self._splitter = pre_tokenizer
        self._frequent = KeyIndex(keys)
        self._frequent_lengths = np.append(lengths, 0)
        self._cache = np.zeros(cache_slots, [("key", np.uint64), ("length", np.int32)])

    def count(self, texts: pa.Array) -> np.ndarray:
        data, offsets = to_utf8_buffer(texts)
        starts, ends = self._splitter.spans(data, offsets)
        keys = hash_spans(data, starts, ends)
        lengths = self._frequent_lengths[self._frequent.find(keys)]
        misses = np.flatnonzero(lengths == 0)
        lengths[misses] = self._through_cache(
            data, starts[misses], ends[misses], keys[misses]
        )
        return np.diff(counts_to_offsets(lengths)[np.searchsorted(starts, offsets)])

    def _through_cache(
        self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, keys: np.ndarray
    ) -> np.ndarray:
        unique_indices, inverse = distinct(keys)
        slots = keys[unique_indices] % np.uint64(len(self._cache))
        entries = self._cache[slots]
        is_miss = (entries["key"] != keys[unique_indices]) | (entries["length"] == 0)
        misses = unique_indices[is_miss]
        entries["key"][is_miss] = keys[misses]
        entries["length"][is_miss] = self._splitter.lengths(
            data, starts[misses], ends[misses]
        )
        self._cache[slots[is_miss]] = entries[is_miss]
        return entries["length"][inverse]
