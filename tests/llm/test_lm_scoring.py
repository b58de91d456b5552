"""Test the GRU against a reference implementation and finite differences, and on unseen text."""

import collections
import math
import re
from dataclasses import replace

import numpy as np
import pytest

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_documents_df,
    create_edge_case_documents_df,
    words,
)
from tests.support.compare import values
from wattledger.llm import gru
from wattledger.llm.gru import EOS_ID, Gru
from wattledger.llm.lm_scoring import (
    TrainingConfig,
    fit_language_model,
    score_documents,
)

DOCUMENTS = [[3, 8, 1, EOS_ID], [EOS_ID], [5, 5, 2, 7, 8, 4, EOS_ID]]


@pytest.fixture
def network():
    untrained = Gru.from_counts(
        np.array([90.0, 9, 8, 4, 3, 2, 1, 1, 1]), hidden=3, classes=3
    )
    return replace(
        untrained, flat=np.random.default_rng(0).normal(size=len(untrained.flat))
    )


def reference_log_probabilities(network, document):
    weights = network.named(network.flat)
    state = np.zeros(network.hidden)
    for prev_symbol, symbol in zip([EOS_ID, *document], document):
        input_proj = (
            weights.embedding[prev_symbol] @ weights.from_input
            + weights.gate_bias[:, 0]
        )
        hidden_proj = state @ weights.from_state
        update, reset = 1 / (1 + np.exp(-input_proj[:2] - hidden_proj[:2]))
        state = update * state + (1 - update) * np.tanh(
            input_proj[2] + reset * hidden_proj[2]
        )
        class_id = np.searchsorted(network.class_bounds, symbol, "right") - 1
        class_scores = np.exp(weights.class_weights @ state + weights.class_bias[:, 0])
        symbol_scores = np.exp(
            weights.symbol_weights @ state + weights.symbol_bias[:, 0]
        )
        in_class_scores = symbol_scores[
            slice(*network.class_bounds[class_id : class_id + 2])
        ]
        yield math.log(
            class_scores[class_id]
            / class_scores.sum()
            * symbol_scores[symbol]
            / in_class_scores.sum()
        )


def reference_tokenize(text):
    return [*re.findall(rb"[^\x20\x09-\x0d]+", (text or "").encode().lower()), b""]


def test_hidden_state_persists_across_windows_and_resets_between_documents(
    network, monkeypatch
):
    monkeypatch.setattr(gru, "_SCORED_TOGETHER", 2)
    actual = network.log_probabilities(np.concatenate(DOCUMENTS), np.array([4, 1, 7]))
    expected = [
        score
        for doc in DOCUMENTS
        for score in reference_log_probabilities(network, doc)
    ]
    assert np.allclose(actual, expected, atol=1e-5)


def test_backpropagation_matches_finite_differences(network):
    def compute_loss(delta):
        perturbed = replace(network, flat=network.flat + delta)
        return -sum(
            sum(reference_log_probabilities(perturbed, doc)) for doc in DOCUMENTS
        )

    symbols = np.concatenate(DOCUMENTS + DOCUMENTS[::-1])
    inputs, targets = (seq.reshape(2, -1).T for seq in (np.roll(symbols, 1), symbols))
    actual, _ = network.window_gradient(inputs, targets, np.ones((2, network.hidden)))
    expected = [
        (compute_loss(step) - compute_loss(-step)) / 1e-6
        for step in np.eye(len(actual)) * 1e-6
    ]
    assert np.allclose(actual, expected, atol=1e-5)


def test_unseen_text_in_training_order_outscores_baseline_and_reversed_text(spark):
    cycle = sorted(set(words(0, 40)))
    texts = [" ".join((cycle * 9)[i % 30 : 200 + i % 50]) for i in range(300)]
    model = fit_language_model(create_documents_df(spark, texts))
    unseen_df = create_documents_df(
        spark, [" ".join(cycle * 3), " ".join(cycle[::-1] * 3)]
    )
    ordered_row, reversed_row = (
        score_documents(unseen_df, model).orderBy("doc_id").collect()
    )
    assert ordered_row.base_score == pytest.approx(reversed_row.base_score)
    assert reversed_row.score < ordered_row.base_score < 3 * ordered_row.score < 0


@pytest.mark.parametrize(
    "head", [TrainingConfig.head, 20], ids=["all counts sent", "most counts joined"]
)
def test_token_counts_and_base_scores_for_edge_case_rows(spark, head):
    docs = create_edge_case_documents_df(spark)
    model = fit_language_model(docs.filter("doc_id < 8"), TrainingConfig(head=head))
    train_texts = [
        text for doc_id, text in EDGE_CASE_ROWS if doc_id is not None and doc_id < 8
    ]
    counts = collections.Counter(
        token for text in train_texts for token in reference_tokenize(text)
    )
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    scored_rows = score_documents(docs, model).collect()
    assert (
        len(scored_rows) == len(EDGE_CASE_ROWS)
        and model.vocabulary.tokens == counts.total()
    )
    for row in scored_rows:
        token_counts = [
            counts[token]
            for token in reference_tokenize(dict(EDGE_CASE_ROWS)[row.doc_id])
        ]
        assert (row.n_tokens, row.n_known) == (
            len(token_counts),
            np.count_nonzero(token_counts),
        )
        assert row.base_score == pytest.approx(
            sum(math.log10((c + 0.1) / smoothed_total) for c in token_counts)
        )
        assert -math.inf < row.score < 0


def test_scores_are_independent_of_vocabulary_head_size(spark):
    docs = create_documents_df(
        spark, [" ".join(words(i, 200)) for i in range(20)]
    ).coalesce(1)
    models = [
        fit_language_model(docs, TrainingConfig(shortlist=5, head=head))
        for head in (20, 10_000)
    ]
    assert len(models[0].vocabulary.head) < 22 < len(models[1].vocabulary.head)
    assert np.allclose(*(values(score_documents(docs, model)) for model in models))


def test_model_trained_on_empty_table_treats_all_tokens_as_unknown(spark):
    model = fit_language_model(create_documents_df(spark, []))
    row = score_documents(create_documents_df(spark, ["two words"]), model).first()
    assert (row.n_tokens, row.n_known, row.base_score) == (3, 0, 0) and row.score < 0
    assert score_documents(create_documents_df(spark, []), model).isEmpty()
