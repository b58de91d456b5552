"""Byte-level BPE encoding and decoding with tiktoken and a local rank file.

Both are narrow transformations and need no shuffle. Token IDs are packed into one binary value of
little-endian unsigned 32-bit integers, the layout that training data loaders memory-map.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, expr

from wattledger.llm.arrays import to_struct_array
from wattledger.llm.batches import make_text_udf, sanitize_utf8
from wattledger.llm.steps import with_struct_fields
from wattledger.llm.vocabularies import cache_per_worker, read_vocabulary

RANK_FILE = "byte_bpe_50k.tiktoken"
MAX_CHUNK_CHARACTERS = 1 << 15

# The pre-tokenization pattern for the rank files. Each match is encoded separately.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Splitting where whitespace follows non-whitespace is safe: no match or lookahead crosses it.
_SAFE_BOUNDARY = regex.compile(r"(?<=\S)[ \t\r\n]", regex.REVERSE)
_PRE_TOKEN = regex.compile(SPLIT_PATTERN)


def encode(
    docs: DataFrame,
    rank_file: str | None = None,
    piece_characters: int = MAX_CHUNK_CHARACTERS,
) -> DataFrame:
    """Tokenize the full ``text`` of every row, adding ``token_ids`` and ``n_tokens``.

    Special token strings are encoded as ordinary text. A null or empty text has no tokens. A text
    longer than ``piece_characters`` is encoded in chunks, split only where the IDs are unaffected.
    Returns one row per input row, including duplicates; empty input gives an empty result.
    """
    get_encoder = cache_per_worker(
        docs.sparkSession, read_vocabulary(rank_file, RANK_FILE), _Encoder
    )

    @arrow_udf("binary")
    def encode_texts(texts: pa.Array) -> pa.Array:
        to_ids = get_encoder().ids
        return pa.array(
            (to_ids(text.as_py() or "", piece_characters) for text in texts),
            pa.binary(),
        )

    # Mark as nondeterministic so that columns derived from the IDs do not each re-encode the text.
    encoded = docs.withColumn(
        "token_ids", encode_texts.asNondeterministic()(sanitize_utf8())
    )
    return encoded.withColumn("n_tokens", expr("octet_length(token_ids) div 4"))


def decode(encoded: DataFrame, rank_file: str | None = None) -> DataFrame:
    """Decode ``token_ids`` into a ``decoded`` column of raw bytes.

    The bytes are not interpreted as UTF-8, since a token sequence may start or end mid-character.
    An empty sequence gives empty bytes. Null, truncated or out-of-vocabulary IDs give null.
    """
    get_encoder = cache_per_worker(
        encoded.sparkSession, read_vocabulary(rank_file, RANK_FILE), _Encoder
    )

    @arrow_udf("binary")
    def decode_ids(packed_ids: pa.Array) -> pa.Array:
        to_bytes = get_encoder().raw_bytes
        return pa.array((to_bytes(ids.as_py()) for ids in packed_ids), pa.binary())

    return encoded.withColumn("decoded", decode_ids("token_ids"))


def round_trip(
    docs: DataFrame,
    rank_file: str | None = None,
    piece_characters: int = MAX_CHUNK_CHARACTERS,
) -> DataFrame:
    """Encode and then decode in a single UDF, using one Python worker per task instead of two."""
    get_encoder = cache_per_worker(
        docs.sparkSession, read_vocabulary(rank_file, RANK_FILE), _Encoder
    )

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        encoder = get_encoder()
        ids = [encoder.ids(text or "", piece_characters) for text in texts.to_pylist()]
        return to_struct_array(
            token_ids=pa.array(ids, pa.binary()),
            n_tokens=pa.array([len(packed_ids) // 4 for packed_ids in ids]),
            decoded=pa.array(map(encoder.raw_bytes, ids), pa.binary()),
        )

    result_schema = "token_ids binary, n_tokens long, decoded binary"
    return with_struct_fields(
        docs, make_text_udf(encode_and_decode, result_schema)("text")
    )


def split_at_safe_boundaries(text: str, max_chars: int) -> Iterator[tuple[str, bool]]:
    """Split a text at pre-token boundaries, yielding ``(chunk, is_pre_token)`` pairs.

    Chunks end at the last safe boundary within ``max_chars`` characters. A span without one is
    split into single pre-tokens, since its long runs would overflow tiktoken's regex backtracking.
    """
    start = 0
    while len(text) - start > max_chars:
        stop = start + max_chars
        if boundary := _SAFE_BOUNDARY.search(text, start + 1, stop + 1):
            yield text[start : boundary.start()], False
            start = boundary.start()
            continue
        for match in _PRE_TOKEN.finditer(text, start):
            yield match[0], True
            if (start := match.end()) >= stop:
                break
    yield text[start:], False


class _Encoder:
    def __init__(self, rank_file: bytes):
        lines = (line.split() for line in rank_file.splitlines() if line)
        self._ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        self._encodings: dict[bool, tiktoken.Encoding] = {}

    def ids(self, text: str, max_chars: int) -> bytes:
        encoded_chunks = (
            self._encoding(is_pre_token).encode_to_numpy(chunk, disallowed_special=())
            for chunk, is_pre_token in split_at_safe_boundaries(text, max_chars)
            if chunk
        )
        return b"".join(
            ids.astype("<u4", copy=False).tobytes() for ids in encoded_chunks
        )

    def raw_bytes(self, packed_ids: bytes | None) -> bytes | None:
        if packed_ids is None or len(packed_ids) % 4:
            return None
        try:
            return self._encoding(False).decode_bytes(
                np.frombuffer(packed_ids, "<u4").tolist()
            )
        except KeyError:
            return None

    def _encoding(self, is_pre_token: bool) -> tiktoken.Encoding:
        if is_pre_token not in self._encodings:
            pattern = r"(?s).+" if is_pre_token else SPLIT_PATTERN
            self._encodings[is_pre_token] = tiktoken.Encoding(
                "local", pat_str=pattern, mergeable_ranks=self._ranks, special_tokens={}
            )
        return self._encodings[is_pre_token]
