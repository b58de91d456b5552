"""Tests that chunking is shift-resistant and passage removal matches a brute-force search."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_documents_df,
    create_edge_case_documents_df,
    generate_text,
    words,
)
from tests.support.compare import values
from wattledger.llm import chunking, joins
from wattledger.llm.chunking import Chunks, gear_hashes
from wattledger.llm.repeated_passages import (
    deduplicate_passages,
    remove_repeated_passages,
)
from wattledger.llm.words import Words, as_written
from wattledger.storage import Workspace, exists


def digests(*texts):
    chunks = Chunks.of(Words.of(pa.array(texts, pa.string()), as_written))
    return [part.tolist() for part in np.split(chunks.digests, chunks.bounds[1:-1])]


def reference_remove_passages(texts, window_size=50):
    seen = set()
    for tokens in map(str.split, texts):
        windows = [
            tuple(tokens[i : i + window_size])
            for i in range(len(tokens) - window_size + 1)
        ]
        removed = {
            i + offset
            for i, window in enumerate(windows)
            if window in seen
            for offset in range(window_size)
        }
        seen.update(windows)
        yield [token for i, token in enumerate(tokens) if i not in removed]


def test_gear_hashes_match_rolling_hash():
    data = np.frombuffer(generate_text(0, 50, "ди").encode(), np.uint8)
    expected = [0]
    for byte in data:
        expected.append(((expected[-1] << 1) + int(chunking._GEAR[byte])) & 0xFFFF)
    assert gear_hashes(data).tolist() == expected[1:]


def test_insertion_changes_only_adjacent_chunks():
    head = generate_text(1, 500)
    tail = generate_text(2, 500)
    before, after = digests(f"{head} {tail}", f"{head} an insertion {tail}")
    assert len(before) > 80 and len(set(before) - set(after)) <= 3


@given(
    st.lists(st.sampled_from("abc"), min_size=48, max_size=48),
    st.text("xy "),
    st.text("xy "),
)
@settings(deadline=None)
def test_48_word_passage_shares_a_chunk_at_any_offset(passage, prefix, suffix):
    standalone, embedded = digests(
        " ".join(passage), " ".join([prefix, *passage, suffix])
    )
    assert set(standalone) & set(embedded)


def test_chunks_are_independent_of_other_texts_in_batch():
    texts = [None, "", *(generate_text(i, i) for i in range(80))]
    assert digests(*texts) == [digests(text)[0] for text in texts]


def test_removes_only_long_passages_seen_in_earlier_documents(spark, as_if_large):
    rng = random.Random(0)
    passages = [
        generate_text(f"passage {i}", rng.choice([30, 49, 50, 51, 200]))
        for i in range(120)
    ]
    texts = [
        f"{generate_text(i, rng.randrange(30))} a{i} {rng.choice(passages)}\n"
        f"b{i} {generate_text(-i, 20, 'ди')} c{i} {passages[i % 3]}"
        for i in range(300)
    ]
    actual = values(remove_repeated_passages(create_documents_df(spark, texts)))
    assert [text.split() for _, text, *_ in actual] == list(
        reference_remove_passages(texts)
    )
    assert sum(row[2] > 0 for row in actual) > 100
    for original, (_, text, removed_words, spans) in zip(texts, actual):
        content = bytearray(original.encode())
        for span in reversed(spans):
            del content[span["start"] : span["end"]]
        assert content.decode() == text and removed_words == len(
            original.split()
        ) - len(text.split())


@pytest.mark.parametrize("batch_rows", [3, 10_000])
def test_removes_full_passage_when_earliest_documents_contain_only_excerpts(
    spark, as_if_large, setting, batch_rows
):
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", str(batch_rows))
    parts = []
    for passage_index in range(44):
        passage = words(f"passage {passage_index}", 55)
        excerpt = passage[passage_index % 11 :][:45]
        parts += [
            excerpt,
            excerpt[-20:],
            [*excerpt, "then", *passage],
            passage,
            passage,
        ]
    texts = [
        f"{generate_text(i, i % 30)} a{i} {' '.join(part)} b{i} {generate_text(i, i % 23, 'ди')}"
        for i, part in enumerate(parts)
    ]
    actual = values(remove_repeated_passages(create_documents_df(spark, texts)))
    assert [row[2] for row in actual] == [0, 0, 0, 55, 55] * 44
    assert [text.split() for _, text, *_ in actual] == list(
        reference_remove_passages(texts)
    )


def make_texts_with_shared_passages():
    """Build texts with one passage common to all of them and one shared by each pair."""
    return [
        f"{generate_text('all', 60)} a{i} {generate_text(i // 2, 70)} b{i}"
        for i in range(20)
    ]


def test_shuffle_count_is_equal_for_small_and_large_corpora(
    spark, request, monkeypatch, setting
):
    shuffle_counts = []
    materialize = Workspace.materialize

    def materialize_spy(workspace, df):
        plan = df._jdf.queryExecution().executedPlan().toString()
        shuffle_counts[-1] += len(re.findall(r"Exchange \w+partitioning", plan))
        return materialize(workspace, df)

    monkeypatch.setattr(Workspace, "materialize", materialize_spy)
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    shuffle_counts.append(0)
    small = values(
        remove_repeated_passages(
            create_documents_df(spark, make_texts_with_shared_passages())
        )
    )
    request.getfixturevalue("as_if_large")
    shuffle_counts.append(0)
    large = values(
        remove_repeated_passages(
            create_documents_df(spark, make_texts_with_shared_passages())
        )
    )
    assert large == small and shuffle_counts[1] == shuffle_counts[0] > 0


def test_chunk_table_is_deleted_before_texts_are_shuffled(spark, monkeypatch):
    root_by_column = {}
    chunk_table_exists = {}
    materialize = Workspace.materialize

    def materialize_spy(workspace, df):
        root_by_column.update(dict.fromkeys(df.columns, workspace.root))
        chunk_table_exists.update(
            dict.fromkeys(df.columns, exists(spark, root_by_column["chunks"]))
        )
        return materialize(workspace, df)

    monkeypatch.setattr(Workspace, "materialize", materialize_spy)
    remove_repeated_passages(
        create_documents_df(spark, make_texts_with_shared_passages())
    )
    assert chunk_table_exists["digest"] and not chunk_table_exists["context"]


def test_removes_frequent_chunks_beyond_broadcast_limit(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(joins, "_MOST_FREQUENT_KEYS", 1)
    actual = values(
        remove_repeated_passages(
            create_documents_df(spark, texts := make_texts_with_shared_passages())
        )
    )
    assert [text.split() for _, text, *_ in actual] == list(
        reference_remove_passages(texts)
    )


def test_edge_case_rows_are_unchanged_except_later_duplicate(spark):
    docs_df = create_edge_case_documents_df(spark)
    actual = (
        remove_repeated_passages(docs_df)
        .select("doc_id", "text", "removed_words")
        .collect()
    )
    expected = [
        (6, "", 80) if doc_id == 6 else (doc_id, text, 0)
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert sorted(map(tuple, actual), key=str) == sorted(expected, key=str)


def test_deduplicate_passages_drops_emptied_documents_and_updates_lengths(spark):
    passage = generate_text(0, 60)
    docs_df = create_documents_df(
        spark, [passage, passage, f"é {passage}", ""]
    ).selectExpr("*", "-1 AS n_chars")
    assert values(deduplicate_passages(docs_df)) == [
        (0, passage, -1),
        (2, "é ", 2),
        (3, "", -1),
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(create_documents_df(spark, [])).isEmpty()
