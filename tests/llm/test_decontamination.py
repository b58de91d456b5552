"""Test SVD and LCS against exact references, and detection of leaks injected into clean text."""

import random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import (
    create_documents_df,
    create_df,
    create_edge_case_documents_df,
    generate_text,
    add_conflicting_columns,
    words,
)
from tests.support.compare import values
from wattledger.llm.benchmark_items import (
    ItemSegments,
    common_subsequence_lengths,
    has_common_run,
)
from wattledger.llm.decontamination import RetrievalConfig, decontaminate, find_leaks
from wattledger.llm.latent import SparseMatrix, make_gaussian_matrix, randomised_svd
from wattledger.llm.words import Words, letters_and_digits

ITEM_SCHEMA = "item_id long, text string"


def reference_lcs_length(x, y):
    row = [0] * (len(y) + 1)
    for x_token in x:
        prev_row, row = row, [0]
        for j, y_token in enumerate(y):
            row.append(
                prev_row[j] + 1 if x_token == y_token else max(row[j], prev_row[j + 1])
            )
    return row[-1]


def test_randomised_svd_of_sparse_matrix_approximates_exact_svd():
    rng = np.random.default_rng(0)
    dense = rng.random((700, 60)) * (rng.random((700, 60)) < 0.1) * 0.8 ** np.arange(60)
    sparse = SparseMatrix(
        *dense.nonzero(), dense[dense.nonzero()].astype(np.float32), len(dense)
    )

    def multiply_by_gram(matrix):
        sparse.add_gram_times(matrix, product := np.zeros_like(matrix))
        return product

    singular_values, basis = randomised_svd(
        multiply_by_gram, make_gaussian_matrix(60, 6), rank=6, passes=3
    )
    exact_svd = np.linalg.svd(dense, full_matrices=False)
    assert np.allclose(singular_values, exact_svd.S[:6], rtol=1e-3)
    assert np.allclose(np.abs(exact_svd.Vh[:6] @ basis), np.eye(6), atol=0.01)


@pytest.mark.parametrize("size", [1, 7, 63, 64])
def test_bit_parallel_lcs_and_common_runs_match_reference(size):
    rng = random.Random(size)
    item, *texts = (
        "".join(rng.choices("abc", k=length)) for length in [size, *[90] * 30]
    )
    items = pa.table({"item_id": [1], "text": [" ".join(item)], "answer": [""]})
    windows = Words.of(
        pa.array(map(" ".join, texts)), letters_and_digits
    ).hashes.reshape(30, 90)
    masks = ItemSegments.of(items, 1).match_masks(
        np.zeros(30, int), np.pad(windows, [(0, 0), (0, 3)])
    )
    expected_lengths = [reference_lcs_length(item, text) for text in texts]
    assert common_subsequence_lengths(masks).tolist() == expected_lengths
    expected_has_run = [
        any(text[i : i + 7] in item for i in range(84)) for text in texts
    ]
    assert has_common_run(masks, 7).tolist() == expected_has_run


@pytest.mark.parametrize(
    "rules, recall",
    [
        (RetrievalConfig(), 1),
        (RetrievalConfig(block_bytes=20_000), 1),
        (RetrievalConfig(rank=40), 0.97),
    ],
    ids=["default", "in blocks", "far fewer dimensions than items"],
)
def test_detects_quotes_and_paraphrases_without_false_positives(spark, rules, recall):
    rng = random.Random(0)
    items = [words(f"item {i}", rng.choice([14, 30, 59, 150])) for i in range(90)]
    texts = [generate_text(i, rng.randrange(400)) for i in range(300)]
    expected = set()
    for item_id, item in enumerate(items):
        paraphrase = [
            word if i % 5 != 2 else "put another way" for i, word in enumerate(item)
        ]
        for leak in (", ".join(item).upper(), " ".join(paraphrase)):
            expected.add((len(texts), item_id))
            texts.append(
                f"{generate_text(leak, rng.randrange(300))} {leak} {generate_text(item_id, item_id % 40)}"
            )
    benchmark = create_df(
        spark, [(i, " ".join(item)) for i, item in enumerate(items)], ITEM_SCHEMA
    )
    actual = set(
        values(
            find_leaks(create_documents_df(spark, texts), benchmark, rules),
            "doc_id",
            "item_id",
        )
    )
    assert actual <= expected and len(actual) >= recall * len(expected)


@pytest.mark.parametrize("size, copies", [(20, True), (20, False), (13, False)])
def test_detects_quote_with_high_document_frequency(spark, size, copies):
    item = words("item", 59)
    quote = " ".join(item[10 : 10 + size])
    seeds = [0] * 100 if copies else range(100)
    texts = [
        f"{generate_text(f'a{seed}', 30 + seed)} {quote} {generate_text(f'b{seed}', seed % 50)}"
        for seed in seeds
    ]
    texts += [f"{generate_text(i, 90)} {' '.join(item[i : i + 2])}" for i in range(200)]
    leaks_df = find_leaks(
        create_documents_df(spark, texts),
        create_df(spark, [(7, " ".join(item))], ITEM_SCHEMA),
    )
    assert values(leaks_df, "doc_id", "item_id") == [
        (doc_id, 7) for doc_id in range(100)
    ]


def test_detects_quote_at_any_offset_in_long_item(spark):
    items = {size: words(f"item {size}", size) for size in (64, 65, 116, 117, 200)}
    quotes = [
        (size, item[i : i + 13])
        for size, item in items.items()
        for i in range(size - 12)
    ]
    texts = [" ".join(quote[:length]) for length in (13, 12) for _, quote in quotes]
    benchmark = create_df(
        spark, [(size, " ".join(item)) for size, item in items.items()], ITEM_SCHEMA
    )
    actual = values(
        find_leaks(create_documents_df(spark, texts), benchmark), "doc_id", "item_id"
    )
    assert actual == [(doc_id, size) for doc_id, (size, _) in enumerate(quotes)]


def test_detects_duplicated_paraphrase(spark):
    item = words("item", 50)
    paraphrase = " ".join([*item[22:32], "or", *item[32:41], "rather", *item[41:]])
    clean_texts = [
        f"{generate_text(i, 90)} {' '.join(item[i : i + 2])}" for i in range(200)
    ]
    docs = create_documents_df(spark, [paraphrase] * 100 + clean_texts)
    leaks_df = find_leaks(docs, create_df(spark, [(7, " ".join(item))], ITEM_SCHEMA))
    assert values(leaks_df, "doc_id", "item_id") == [
        (doc_id, 7) for doc_id in range(100)
    ]


def test_flags_loose_paraphrase_only_when_answer_is_present(spark):
    question = "Which long river flows through the old capital of the northern kingdom of Tarn?"
    paraphrase = (
        "Name the river that flows through the former capital in the kingdom of Tarn."
    )
    texts = [
        f"{generate_text(1, 90)} {paraphrase} {suffix}"
        for suffix in ("It is the grey Oss.", "Nobody knows.")
    ]
    benchmark = create_df(
        spark, [(7, question, "The Grey Oss")], f"{ITEM_SCHEMA}, answer string"
    )
    leaks_df = find_leaks(
        create_documents_df(spark, [*texts, "the grey oss"]), benchmark
    )
    assert values(leaks_df.drop("cosine")) == [(0, 7, 9 / 14, True)]


def test_handles_edge_cases_in_documents_and_benchmark(spark):
    long_doc_suffix = " ".join(words("long", 30_000)[-20:])
    items = [
        (1, None),
        (2, ""),
        (3, "12 34"),
        (4, generate_text("repeated", 20)),
        (None, long_doc_suffix),
    ]
    items += [(4, generate_text("repeated", 20)), (5, generate_text("no id", 20))]
    docs = create_edge_case_documents_df(spark)
    benchmark = add_conflicting_columns(create_df(spark, items, ITEM_SCHEMA))
    expected = [(None, 5), (5, 4), (6, 4), (7, None)]
    assert values(find_leaks(docs, benchmark), "doc_id", "item_id") == expected
    assert values(decontaminate(docs, benchmark)) == values(
        docs.filter("doc_id NOT IN (5, 6, 7)")
    )


def test_finds_no_leaks_when_either_table_is_empty(spark):
    docs = create_documents_df(spark, [generate_text(0, 20)])
    benchmark = create_df(spark, [(0, generate_text(0, 20))], ITEM_SCHEMA)
    assert find_leaks(create_documents_df(spark, []), benchmark).isEmpty()
    assert values(decontaminate(docs, create_df(spark, [], ITEM_SCHEMA))) == values(
        docs
    )
