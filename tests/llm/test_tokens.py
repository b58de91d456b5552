"""Tests that BPE encoding and token counts match the tokenizer libraries run on whole texts."""

import base64
import os
import random

import numpy as np
import pytest
import regex
import tiktoken
from tokenizers import Tokenizer

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_documents_df,
    create_df,
    add_conflicting_columns,
)
from tests.support.compare import values
from wattledger.llm import byte_bpe
from wattledger.llm.token_counts import TOKENIZER_FILE, count_tokens

TEXT_FRAGMENTS = [
    *"ab1 \n\t\r.'!é漢🙂  　\x85\x1c\x00",
    "  ",
    "'s",
    "'ll",
    " the",
    "<|endoftext|>",
]


def vocabulary(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(0)
    random_texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(0, 40))) for _ in range(3000)
    ]
    return [*EDGE_CASE_ROWS, *enumerate(random_texts, start=100)]


@pytest.fixture(scope="module")
def encoding():
    with open(vocabulary(byte_bpe.RANK_FILE), "rb") as lines:
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, lines)
        }
    pattern = byte_bpe.SPLIT_PATTERN
    return tiktoken.Encoding(
        "whole", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.mark.parametrize("limit", [1, 2, 7])
def test_splitting_at_safe_boundaries_preserves_pattern_matches(rows, limit):
    for _, text in rows[len(EDGE_CASE_ROWS) :]:
        pieces = byte_bpe.split_at_safe_boundaries(text, limit)
        find_matches = regex.compile(byte_bpe.SPLIT_PATTERN).findall
        actual = [
            [piece] if is_single_match else find_matches(piece)
            for piece, is_single_match in pieces
        ]
        assert sum(actual, []) == find_matches(text)


@pytest.mark.parametrize(
    "coding",
    [
        byte_bpe.round_trip,
        lambda df: byte_bpe.decode(byte_bpe.encode(df, piece_characters=9)),
    ],
    ids=["in one step", "in short pieces"],
)
def test_token_ids_match_tiktoken_and_round_trip(spark, rows, encoding, coding):
    actual = coding(add_conflicting_columns(create_df(spark, rows))).collect()
    assert len(actual) == len(rows)
    for row in actual:
        expected_ids = encoding.encode_ordinary(row.text or "")
        assert np.frombuffer(row.token_ids, "<u4").tolist() == expected_ids
        assert (row.n_tokens, row.decoded) == (
            len(expected_ids),
            (row.text or "").encode(),
        )
        assert row.score == "extra"


def test_round_trips_millions_of_consecutive_spaces(spark):
    result_df = byte_bpe.round_trip(
        create_documents_df(spark, ["a" + " " * 2_000_000 + "b"])
    )
    assert values(result_df.selectExpr("decoded = binary(text)", "n_tokens")) == [
        (True, 2_000_001)
    ]


def test_decode_returns_raw_bytes_and_null_for_invalid_ids(spark, encoding):
    partial_emoji = np.uint32(encoding.encode_ordinary("🙂")[:1]).tobytes()
    packed_rows = list(enumerate([partial_emoji, b"", None, b"\1\0", b"\xff" * 4]))
    df = create_df(spark, packed_rows, "at int, token_ids binary")
    actual = values(byte_bpe.decode(df), "at", "decoded")
    assert [decoded for _, decoded in actual] == [b"\xf0\x9f", b"", None, None, None]


@pytest.mark.parametrize("tiers", [{}, {"table_size": 0, "cache_slots": 7}])
def test_token_counts_match_tokenizer_regardless_of_cache_sizes(spark, rows, tiers):
    tokenizer = Tokenizer.from_file(vocabulary(TOKENIZER_FILE))
    actual = count_tokens(
        add_conflicting_columns(create_df(spark, rows)), limit=20, **tiers
    ).collect()
    assert len(actual) == len(rows)
    for row in actual:
        text = row.text or ""
        expected_count = len(tokenizer.encode(text, add_special_tokens=False))
        assert (row.n_tokens, row.over_limit) == (expected_count, expected_count > 20)
        assert row.n_bytes == len(text.encode())


def test_count_tokens_rejects_unsupported_pre_tokenizer(spark):
    with pytest.raises(ValueError, match="plain byte-level"):
        count_tokens(create_documents_df(spark, []), vocabulary("word_bpe_49k.json"))


@pytest.mark.parametrize(
    "operator", [byte_bpe.encode, byte_bpe.round_trip, count_tokens]
)
def test_handles_empty_input_and_invalid_utf8_without_shuffle(spark, capsys, operator):
    assert operator(create_documents_df(spark, [])).isEmpty()
    result_df = operator(
        spark.range(1).selectExpr("id AS doc_id", "string(X'61FF') AS text")
    )
    result_df.explain()
    assert (
        values(result_df, "n_tokens") == [(2,)]
        and "Exchange" not in capsys.readouterr().out
    )
