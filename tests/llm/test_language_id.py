"""Test the CRF against brute-force enumeration, and language identification on unseen text."""

import itertools

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    SYLLABLES,
    create_documents_df,
    create_df,
    create_edge_case_documents_df,
    generate_text,
)
from tests.support.compare import values
from wattledger.llm.crf import Crf
from wattledger.llm.language_id import (
    fit_language_id_model,
    identify_languages,
    filter_by_language,
)


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (i, generate_text(i, 100, lang), lang)
        for i, lang in enumerate([*SYLLABLES] * 20)
    ]
    rows += [
        (60, None, "silent"),
        (61, "1 2 3", "digits"),
        (None, generate_text(0, 9), None),
    ]
    return fit_language_id_model(
        create_df(spark, rows, "doc_id long, text string, lang string")
    )


def test_forward_backward_gradients_match_brute_force():
    rng, crf = np.random.default_rng(0), Crf(3)
    crf.transitions[:] = rng.normal(size=(3, 3))
    scores = rng.normal(size=(8, 3))
    labels = rng.integers(3, size=8)
    emission_grad = np.eye(3)[labels]
    transition_grad = np.zeros((3, 3))
    for positions in (np.arange(3), np.arange(3, 4), np.arange(4, 8)):
        paths = np.array(list(itertools.product(range(3), repeat=len(positions))))
        weights = np.exp(
            scores[positions, paths].sum(1)
            + crf.transitions[paths[:, :-1], paths[:, 1:]].sum(1)
        )
        np.add.at(transition_grad, (labels[positions][:-1], labels[positions][1:]), 1)
        for path, probability in zip(paths, weights / weights.sum()):
            emission_grad[positions, path] -= probability
            np.add.at(transition_grad, (path[:-1], path[1:]), -probability)
    actual = crf.gradients(scores, labels, np.array([3, 0, 1, 4]))
    assert np.allclose(actual[0], emission_grad, atol=1e-5) and np.allclose(
        actual[1], transition_grad, atol=1e-5
    )


def test_learned_transitions_favour_same_language(model):
    assert model.languages == tuple(sorted(SYLLABLES))
    assert model.field.transitions.argmax(axis=1).tolist() == [0, 1, 2]


def test_identifies_language_of_unseen_documents(spark, model):
    langs = [*SYLLABLES] * 30
    texts = [
        generate_text(f"unseen {i}", 3 + i, lang).title()
        for i, lang in enumerate(langs)
    ]
    predictions_df = identify_languages(create_documents_df(spark, texts), model)
    actual = values(predictions_df, "doc_id", "lang_pred", "score")
    assert [lang for _, lang, _ in actual] == langs
    assert all(0.9 < score <= 1 for *_, score in actual)


def test_detects_word_level_code_switching_throughout_long_text(spark, model):
    segments = [
        ("ka", generate_text(1, 9000)),
        ("ди", generate_text(2, 2996, "ди")),
        ("zö", generate_text(3, 4, "zö")),
    ]
    text = ", ".join(segment for _, segment in segments)
    row = identify_languages(create_documents_df(spark, [text]), model).first()
    spans = [
        (span.lang, text.encode()[span.start : span.end].decode())
        for span in row.lang_spans
    ]
    assert spans == segments
    assert (row.lang_pred, row.score) == ("ka", pytest.approx(0.75, abs=0.01))


def test_returns_prediction_for_every_edge_case_row(spark, model):
    predictions_df = identify_languages(create_edge_case_documents_df(spark), model)
    assert (
        predictions_df.count() == len(EDGE_CASE_ROWS)
        and predictions_df.columns.count("score") == 1
    )
    undetermined = values(
        predictions_df.filter("lang_pred = 'und'"), "doc_id", "score", "lang_spans"
    )
    assert undetermined == [(doc_id, 0.0, []) for doc_id in (1, 2, 3, 4)]


def test_filter_drops_undetermined_mixed_and_unwanted_languages(spark, model):
    mixed_text = f"{generate_text(1, 30)} {generate_text(2, 30, 'zö')}"
    docs = create_documents_df(
        spark,
        [generate_text(3, 30), generate_text(4, 30, "zö"), mixed_text, "404", None],
    )
    assert values(filter_by_language(docs, model)) == values(docs)[:2]
    assert values(filter_by_language(docs, model, wanted=["zö"])) == values(docs)[1:2]


def test_predicts_undetermined_when_training_data_is_unlabelled_or_empty(spark):
    unlabelled_df = create_documents_df(spark, ["words", "404"]).withColumn(
        "lang", lit(None)
    )
    for train_df in (unlabelled_df, unlabelled_df.limit(0)):
        empty_model = fit_language_id_model(train_df)
        assert (
            values(identify_languages(unlabelled_df, empty_model), "lang_pred")
            == [("und",)] * 2
        )
        assert values(filter_by_language(unlabelled_df, empty_model), "text") == [
            ("words",)
        ]
    assert identify_languages(create_documents_df(spark, []), empty_model).isEmpty()
