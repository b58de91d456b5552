"""Tests that the vectorized array helpers match plain Python equivalents."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from wattledger.llm import words
from wattledger.llm.arrays import KeyIndex, PackedSequences
from wattledger.llm.batches import slice_bounds

NORMALIZERS = [
    words.as_written,
    words.ascii_lower,
    words.lower,
    words.letters_and_digits,
]
TEXTS = st.lists(st.none() | st.text("aAbß \n\x00.Éİ7漢　𐐀🙂", max_size=90), max_size=6)


def reference_split_words(text, normalizer):
    def normalize(char):
        normalized = normalizer(char)
        can_replace = normalized == " " or len(normalized.encode()) == len(
            char.encode()
        )
        return normalized if can_replace else char

    return [word for word in "".join(map(normalize, text or "")).split(" ") if word]


@pytest.mark.parametrize("folding", NORMALIZERS)
@given(texts=TEXTS)
@settings(deadline=None, max_examples=60)
def test_words_match_reference_and_map_one_to_one_to_hashes(folding, texts):
    actual = words.Words.of(pa.array(["skipped", *texts], pa.string())[1:], folding)
    expected = [reference_split_words(text, folding) for text in texts]
    decoded = [
        actual.folded[start:end].tobytes().decode()
        for start, end in zip(actual.starts, actual.ends)
    ]
    assert decoded == sum(expected, []) and actual.counts.tolist() == list(
        map(len, expected)
    )
    assert (
        len(set(decoded))
        == len(set(actual.hashes))
        == len(set(zip(decoded, actual.hashes)))
    )


def test_hash_depends_on_every_byte_of_long_words():
    texts = [
        "a" * i + "b" + "a" * (size - i)
        for size in (8, 63, 64, 200)
        for i in range(size)
    ]
    assert len(set(words.Words.of(pa.array(texts), words.as_written).hashes)) == len(
        texts
    )


@pytest.mark.parametrize("size", [0, 1, 500])
def test_key_index_finds_colliding_keys(size):
    keys = np.arange(2 * size + 1, dtype=np.uint64) << np.uint64(32)
    assert KeyIndex(keys[:size]).find(keys).tolist() == [
        *range(size),
        *[-1] * (size + 1),
    ]


def test_packing_puts_longest_sequence_first_in_every_step():
    packing = PackedSequences.of(np.array([1, 0, 3, 2]))
    letters = np.array(list("axyzmn"))
    assert ("".join(packing.pack(letters)), packing.bounds) == ("xmaynz", [0, 3, 5, 6])
    assert "".join(packing.unpack(packing.pack(letters))) == "axyzmn"


def test_slices_cover_all_rows_including_oversized_ones():
    assert slice_bounds(np.array([4, 4, 4, 99, 1]), 8) == [(0, 2), (2, 4), (4, 5)]
