"""Word-level language identification that supports code-switched text.

A conditional random field (CRF) labels every word, and each document is assigned its dominant
language. Corpora only have document-level labels, so the CRF is trained on synthetic sequences of
word spans from labelled documents. Prediction runs in the scan task and needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, lit, map_from_arrays, try_element_at

from wattledger.llm.arrays import (
    KeyIndex,
    distinct,
    expand_counts,
    to_list_array,
    mix64,
    to_struct_array,
)
from wattledger.llm.batches import make_text_udf
from wattledger.llm.crf import Crf, Features, Lexicon, exponentiate, forward_backward
from wattledger.llm.steps import excerpt, uniform, temp_column_name, with_struct_fields
from wattledger.llm.words import Words, letters

UNDETERMINED = "und"

_PREDICTION_SCHEMA = "lang_pred string, score double, lang_spans array<struct<start: long, end: long, lang: string>>"
_LEXICON_WORDS = 1000
_RUNS_PER_SEQUENCE = 3
_MEAN_RUN_WORDS = 12
_SEQUENCES_PER_STEP = 128
# Memory per slice scales with the number of words times the number of languages.
_SLICE_BYTES_BY_LANGUAGES = 8 << 20


@dataclass(frozen=True)
class LanguageModel:
    """A fitted CRF. Uses about 0.5 MB per language, regardless of corpus size."""

    languages: tuple[str, ...]
    lexicon: Lexicon
    field: Crf

    def posteriors(self, words: Words) -> np.ndarray:
        """Return each word's language probabilities, conditioned on its whole text."""
        unique_idx, inverse = distinct(words.hashes)
        scores = Features.of(words, unique_idx, self.lexicon).scores(self.field.weights)
        potentials = exponentiate(scores).take(inverse, axis=0)
        return forward_backward(
            potentials, np.exp(self.field.transitions), words.counts
        )[0]

    def predict(self, texts: pa.Array) -> pa.Array:
        can_predict = pc.and_(
            pc.match_substring_regex(texts, r"\pL"), bool(self.languages)
        )
        words = Words.of(pc.if_else(can_predict, texts, None), letters)
        posteriors = self.posteriors(words)
        text_idx = words.owners
        totals = np.stack(
            [np.bincount(text_idx, probs, len(texts)) for probs in posteriors.T], 1
        )
        names = pa.array([*self.languages, UNDETERMINED])

        labels = posteriors.argmax(axis=1)
        span_keys = text_idx * len(names) + labels
        first = np.flatnonzero(np.diff(span_keys, prepend=-1))
        last = np.flatnonzero(np.diff(span_keys, append=-1))
        spans = to_struct_array(
            start=words.starts[first] - words.offsets[text_idx[first]],
            end=words.ends[last] - words.offsets[text_idx[last]],
            lang=names.take(labels[first]),
        )
        return to_struct_array(
            lang_pred=names.take(
                np.where(words.counts, totals.argmax(axis=1), len(names) - 1)
            ),
            score=np.minimum(totals.max(axis=1) / np.maximum(words.counts, 1), 1.0),
            lang_spans=to_list_array(
                np.bincount(text_idx[first], minlength=len(texts)), spans
            ),
        )

    def prediction(self, text: Column | str = "text") -> Column:
        max_bytes = _SLICE_BYTES_BY_LANGUAGES // max(len(self.languages), 4)
        return make_text_udf(
            self.predict, _PREDICTION_SCHEMA, max_bytes, by_length=True
        )(text)


def fit_language_id_model(
    labelled_df: DataFrame,
    sample_docs: int = 4000,
    sample_characters: int = 1500,
    max_languages: int = 200,
    steps_per_language: int = 25,
) -> LanguageModel:
    """Fit a model on the ``text`` and ``lang`` of a bounded sample of documents.

    The sample has at most ``sample_docs`` excerpts of ``sample_characters``, stratified evenly over
    the ``max_languages`` most frequent labels. Rows with a null label or no letters are ignored.
    If no rows remain, the model predicts every text as undetermined.
    """
    sample = _sample_documents(
        labelled_df, sample_docs, sample_characters, max_languages
    )
    words = Words.of(sample["text"].combine_chunks(), letters)
    non_empty = np.flatnonzero(words.counts)
    languages, labels = np.unique(
        sample["lang"].to_numpy()[non_empty], return_inverse=True
    )
    word_labels = labels.repeat(words.counts[non_empty])
    lexicon = _build_lexicon(words.hashes, word_labels, len(languages))
    batches = (
        (Features.of(words, indices, lexicon), word_labels[indices], lengths)
        for indices, lengths in _iter_code_switched_batches(
            word_labels, steps_per_language * len(languages)
        )
    )
    return LanguageModel(
        tuple(languages), lexicon, Crf(max(len(languages), 1)).fit(batches)
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``lang_spans``, predicted from the full ``text`` only.

    The score is the expected fraction of words in the predicted language; ties go to the name that
    sorts first. Spans are byte ranges of consecutive words in the same language. Text that is null
    or has no letters gets ``und``, score 0 and no spans. Returns one row per input row, including
    duplicates, so empty input gives empty output.
    """
    return with_struct_fields(docs, model.prediction())


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    wanted: Collection[str] | None = None,
    min_score: float = 0.65,
) -> DataFrame:
    """Return the rows in a ``wanted`` language that score at least ``min_score``, unchanged.

    ``wanted`` defaults to all the model's languages, which drops only undetermined or heavily mixed
    text. With that default, a model trained on no labels drops only text without letters.
    """
    if wanted is None and not model.languages:
        return docs.filter(col("text").rlike(r"\p{L}"))
    prediction = col(temp_col := temp_column_name())
    is_wanted = prediction["lang_pred"].isin(
        list(model.languages if wanted is None else wanted)
    )
    predicted_df = docs.withColumn(temp_col, model.prediction())
    return predicted_df.filter(is_wanted & (prediction["score"] >= min_score)).drop(
        temp_col
    )


def _sample_documents(
    docs: DataFrame, max_docs: int, max_chars: int, max_languages: int
) -> pa.Table:
    labelled_df = docs.filter("lang IS NOT NULL").withColumn(
        "lang", col("lang").cast("string")
    )
    sizes = (
        labelled_df.groupBy("lang")
        .count()
        .orderBy(desc("count"), "lang")
        .take(max_languages)
    )
    fractions = map_from_arrays(
        lit([lang for lang, _ in sizes]).cast("array<string>"),
        lit([max_docs / len(sizes) / size for _, size in sizes]).cast("array<double>"),
    )
    sample_key = uniform("doc_id") / try_element_at(fractions, col("lang"))
    sampled_df = labelled_df.filter(sample_key < 1).select(
        sample_key.alias("draw"), "lang", excerpt(max_chars).alias("text")
    )
    return sampled_df.orderBy("draw", "lang", "text").limit(max_docs).toArrow()


def _build_lexicon(
    hashes: np.ndarray, labels: np.ndarray, num_languages: int
) -> Lexicon:
    memberships: dict[int, int] = {}
    for label, lang_hash in enumerate(
        mix64(np.arange(1, num_languages + 1, dtype=np.uint64)).tolist()
    ):
        words, counts = np.unique(hashes[labels == label], return_counts=True)
        frequent = np.argsort(-counts, kind="stable")[:_LEXICON_WORDS]
        # Skip words seen once: they would match only their own training example and leak its label.
        for word in words[frequent[counts[frequent] > 1]].tolist():
            memberships[word] = memberships.get(word, 0) ^ lang_hash
    word_hashes = np.fromiter(memberships, np.uint64)
    return Lexicon(KeyIndex(word_hashes), np.fromiter(memberships.values(), np.uint64))


def _iter_code_switched_batches(
    labels: np.ndarray, steps: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of synthetic code-switched sequences as (word indices, sequence lengths).

    Languages are sampled in proportion to their word counts. With uniform sampling, a rare
    incorrect label would capture some of the predictions for its texts' true language.
    """
    rng = np.random.default_rng(0)
    by_language = np.argsort(labels, kind="stable")
    sizes = np.bincount(labels)
    starts = np.cumsum(sizes) - sizes
    for _ in range(steps):
        languages = rng.choice(labels, _SEQUENCES_PER_STEP * _RUNS_PER_SEQUENCE)
        lengths = rng.geometric(1 / _MEAN_RUN_WORDS, len(languages))
        runs, positions = expand_counts(lengths)
        offsets = (rng.integers(sizes[languages])[runs] + positions) % sizes[
            languages[runs]
        ]
        indices = by_language[starts[languages[runs]] + offsets]
        yield indices, lengths.reshape(-1, _RUNS_PER_SEQUENCE).sum(axis=1)
