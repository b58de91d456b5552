"""Vectorised word tokenization and hashing for text batches, without a Python object per word."""

from __future__ import annotations

import unicodedata
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash

from wattledger.llm.arrays import GOLDEN_GAMMA, mix64

WHITE_SPACE = " \t\n\v\f\r"

_SPACE = 0x20
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_LONGEST_VECTORISED_SPAN = 64

# A folding function maps a character to its normalized form, or to a space if it is a delimiter.
Folding = Callable[[str], str]


def as_written(character: str) -> str:
    """Treat ASCII whitespace as a delimiter and leave other characters unchanged."""
    return " " if character in WHITE_SPACE else character


def ascii_lower(character: str) -> str:
    """Like ``as_written``, but also lowercase ASCII letters."""
    return as_written(character.lower() if character.isascii() else character)


def lower(character: str) -> str:
    """Treat Unicode whitespace as a delimiter and lowercase other characters."""
    return " " if character.isspace() else character.lower()


def letters(character: str) -> str:
    """Lowercase letters, keep combining marks and treat everything else as a delimiter."""
    return character.lower() if unicodedata.category(character)[0] in "LM" else " "


def letters_and_digits(character: str) -> str:
    return character if character.isdigit() else letters(character)


@dataclass(frozen=True)
class Words:
    """A batch of tokenized texts, stored in flat arrays.

    Word ``i`` is ``folded[starts[i]:ends[i]]``, and the same byte offsets apply to the original
    texts. Text ``t`` has the words ``bounds[t]:bounds[t + 1]`` and starts at byte ``offsets[t]``.
    """

    folded: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    hashes: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, folding: Folding) -> Words:
        """Tokenize ``texts``. A null text produces no words."""
        data, offsets = to_utf8_buffer(texts)
        folded = _fold_characters(data, folding)
        in_word = np.concatenate([[False], folded != _SPACE, [False]])
        same_word = in_word[1:] & in_word[:-1]
        same_word[offsets] = False
        starts = np.flatnonzero(in_word[1:] ^ same_word)
        ends = np.flatnonzero(in_word[:-1] ^ same_word)
        bounds = np.searchsorted(starts, offsets)
        return cls(
            folded, offsets, starts, ends, bounds, hash_spans(folded, starts, ends)
        )

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)


def to_utf8_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes and the offsets of each text's start and the buffer end."""
    _, offsets, data = (texts := texts.fill_null("").cast(pa.large_string())).buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def uint64_windows(data: np.ndarray) -> np.ndarray:
    """Return the zero-padded 8-byte window at each offset as a little-endian uint64."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


def keep_first_bytes(windows: np.ndarray, byte_counts: np.ndarray | int) -> np.ndarray:
    """Mask each value from ``uint64_windows`` to its first ``byte_counts`` bytes."""
    return windows & _LOW_BYTE_MASKS.take(byte_counts, mode="clip")


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash over all bytes of each span."""
    windows = uint64_windows(data)
    lengths = ends - starts
    hashes = mix64(
        keep_first_bytes(windows[starts], lengths)
        + lengths.view(np.uint64) * GOLDEN_GAMMA
    )
    pending = np.flatnonzero(lengths > 8)
    for offset in range(8, _LONGEST_VECTORISED_SPAN, 8):
        bytes_left = lengths[pending] - offset
        hashes[pending] = mix64(
            hashes[pending]
            ^ keep_first_bytes(windows[starts[pending] + offset], bytes_left)
        )
        pending = pending[bytes_left > 8]
    for span in pending:
        hashes[span] = xxhash.xxh3_64_intdigest(data[starts[span] : ends[span]])
    return hashes


def _fold_characters(data: np.ndarray, folding: Folding) -> np.ndarray:
    """Fold each character, skipping the few whose UTF-8 width would change, to preserve offsets."""
    table = "".join(folding(chr(code)) for code in range(128)).encode() + bytes(
        range(128, 256)
    )
    folded = np.frombuffer(bytearray(data).translate(table), np.uint8)
    if folding in (as_written, ascii_lower):
        return folded
    lead_offsets = np.flatnonzero(data >= 0xC0)
    widths = 2 + (data[lead_offsets] >= 0xE0) + (data[lead_offsets] >= 0xF0)
    codes, uniques = pd.factorize(
        keep_first_bytes(uint64_windows(data)[lead_offsets], widths)
    )
    replacements = np.array(
        [_fold_multibyte_char(packed, folding) for packed in uniques.tolist()],
        np.uint64,
    )
    changed = np.flatnonzero((replacements != uniques)[codes])
    for byte in range(4):
        changed = changed[widths[changed] > byte]
        folded[lead_offsets[changed] + byte] = replacements[
            codes[changed]
        ] >> np.uint64(8 * byte)
    return folded


def _fold_multibyte_char(packed_char: int, folding: Folding) -> int:
    encoded = packed_char.to_bytes(4, "little").rstrip(b"\0")
    folded = folding(encoded.decode(errors="replace")[0]).encode()
    if folded == b" ":
        folded *= len(encoded)
    return (
        int.from_bytes(folded, "little") if len(folded) == len(encoded) else packed_char
    )
