"""Test near-duplicate clustering against brute-force pairwise comparison."""

import collections
import itertools
import random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import (
    create_documents_df,
    create_df,
    create_edge_case_documents_df,
    generate_text,
    words,
)
from tests.support.compare import values
from wattledger.llm import near_duplicates
from wattledger.llm.components import find_connected_components
from wattledger.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from wattledger.llm.prob_minhash import (
    Shingles,
    probability_jaccard,
    compute_signatures,
)


def count_shingles(text, width=5):
    tokens = text.lower().split()
    return collections.Counter(
        tuple(tokens[i : i + width]) for i in range(max(len(tokens) - width + 1, 1))
    )


def reference_similarity(x, y):
    count_pairs = collections.Counter((x[shingle], y[shingle]) for shingle in x | y)
    return sum(
        freq
        / sum(
            other_freq * max(c / a, d / b) for (c, d), other_freq in count_pairs.items()
        )
        for (a, b), freq in count_pairs.items()
        if a and b
    )


def reference_connected_components(num_nodes, edges):
    labels = list(range(num_nodes))
    for a, b in edges:
        low, high = sorted((labels[a], labels[b]))
        labels = [low if label == high else label for label in labels]
    return labels


def apply_random_edits(tokens, num_edits, rng):
    tokens = list(tokens)
    for _ in range(num_edits):
        tokens[rng.randrange(len(tokens))] = f"edit{rng.randrange(3)}"
    return tokens


@pytest.mark.parametrize("other", ["a a a a b c", "a b b d d d e", "a b c", "z"])
def test_signature_match_rate_approximates_probability_jaccard(other):
    texts = ["a b b c c c", other]
    x, y = (count_shingles(text, 1) for text in texts)
    shared_weights = [
        np.array([counts[shingle] / counts.total() for shingle in x & y])
        for counts in (x, y)
    ]
    x_signature, y_signature = compute_signatures(Shingles.of(pa.array(texts), 1), 8192)
    assert probability_jaccard(*shared_weights) == pytest.approx(
        reference_similarity(x, y)
    )
    assert np.mean(x_signature == y_signature) == pytest.approx(
        reference_similarity(x, y), abs=0.02
    )


def test_signature_is_independent_of_other_texts_in_batch():
    texts = pa.array([generate_text(1, 3000), None, "two words", generate_text(2, 40)])
    unbatched = [
        compute_signatures(Shingles.of(texts[i : i + 1], 5), 125)[0]
        for i in range(len(texts))
    ]
    assert np.array_equal(compute_signatures(Shingles.of(texts, 5), 125), unbatched)


def test_connected_components_of_long_path_and_random_edges(spark, space):
    rng = random.Random(0)
    edges = list(itertools.pairwise(rng.sample(range(30), 30)))
    edges += [(rng.randrange(30, 130), rng.randrange(30, 130)) for _ in range(60)]
    expected = [
        (node, root)
        for node, root in enumerate(reference_connected_components(130, edges))
        if node != root
    ]
    assert (
        values(
            find_connected_components(space, create_df(spark, edges, "a long, b long"))
        )
        == expected
    )


@pytest.mark.parametrize("crowded", [False, True])
def test_clusters_match_brute_force(request, spark, monkeypatch, crowded):
    config = (
        SimilarityConfig(bands=8, band_registers=1) if crowded else SimilarityConfig()
    )
    if crowded:
        request.getfixturevalue("as_if_large")
    monkeypatch.setattr(near_duplicates, "_MEMBERS_PER_PART", 16)
    monkeypatch.setattr(near_duplicates, "_TILE_SIDE_BYTES", 4000)
    monkeypatch.setattr(near_duplicates, "_PIVOT_GROWTH", 12)
    rng = random.Random(0)
    edit_chain = [words("drift", 80)]
    for _ in range(10):
        edit_chain.append(apply_random_edits(edit_chain[-1], 1, rng))
    variants = [
        apply_random_edits(words("crowd", 100), rng.randint(1, 4), rng)
        for _ in range(90)
    ]
    texts = [" ".join(tokens) for tokens in edit_chain + variants]
    texts += [
        f"{generate_text('boilerplate', 60)} {generate_text(i, 3 + i)}"
        for i in range(25)
    ]
    texts += [
        generate_text("own", 49),
        generate_text("own", 40),
        generate_text("other", 50),
        generate_text("other", 40),
    ]
    texts += [
        f"{generate_text('verse', 60)} {(generate_text('chorus', 6) + ' ') * repeats}"
        for repeats in (2, 3, 30)
    ]
    texts += [
        "Two  WORDS",
        "two words",
        "two others",
        *[generate_text("copy", 20)] * 40,
    ]
    rng.shuffle(texts)
    counts = [count_shingles(text) for text in texts]
    pairs = itertools.combinations(range(len(texts)), 2)
    edges = [
        (a, b)
        for a, b in pairs
        if reference_similarity(counts[a], counts[b]) >= 0.8 - 1e-9
    ]
    clusters_df = cluster_near_duplicates(create_documents_df(spark, texts), config)
    assert values(clusters_df, "doc_id", "class_id") == list(
        enumerate(reference_connected_components(len(texts), edges))
    )


def test_assigns_cluster_to_every_edge_case_row(spark):
    actual = values(
        cluster_near_duplicates(create_edge_case_documents_df(spark)),
        "doc_id",
        "class_id",
    )
    assert [label for _, label in actual] == [
        None,
        -(2**63),
        1,
        1,
        1,
        4,
        5,
        5,
        5,
        7,
        8,
        9,
    ]


def test_keeps_one_unmodified_row_per_cluster(spark):
    docs = create_edge_case_documents_df(spark).selectExpr("7 AS ahead", "*")
    expected = docs.filter("doc_id IS NULL OR doc_id NOT IN (2, 3, 6)").distinct()
    assert values(drop_near_duplicates(docs)) == values(expected)


def test_empty_input_produces_no_clusters(spark):
    assert cluster_near_duplicates(create_documents_df(spark, [])).isEmpty()
