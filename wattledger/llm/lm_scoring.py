"""Document scoring with a recurrent language model trained on the corpus.

Text is split on ASCII whitespace, A to Z are lowercased, and each document ends with an
end-of-sequence (EOS) token. Frequent words have their own symbols in the network; other words share
one symbol per suffix bucket. The probability of such a word is that of its bucket times its share
of the bucket's counts, so the model is a distribution over the full vocabulary, whatever its size.

All training documents are used for counting and training: each partition trains a replica from the
same initial weights, and the replicas are averaged. Only the counts of the most frequent words are
sent to tasks; the rest stay in a table and are joined. Words are identified by hash.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    floor,
    lit,
    log10,
    log2,
    monotonically_increasing_id,
    shiftrightunsigned,
)

from wattledger.llm.arrays import (
    GOLDEN_GAMMA,
    KeyIndex,
    to_list_array,
    counts_to_offsets,
    to_struct_array,
)
from wattledger.llm.batches import make_text_udf, iter_text_slices, sanitize_utf8
from wattledger.llm.gru import EOS_ID, Gru, Trainer
from wattledger.llm.steps import (
    select_id_and_text,
    sample_texts,
    save,
    sum_over_partitions,
    with_struct_fields,
)
from wattledger.llm.words import Words, ascii_lower, uint64_windows, keep_first_bytes
from wattledger.storage import Workspace, scratch_space

SMOOTHING = 0.1

_SUFFIX_BITS = 8
_WORD_BITS = 64 - _SUFFIX_BITS
_SLICE_BYTES = 3 << 20
_COUNT_BATCH_SIZE = 4_000_000
_WARM_UP_CHARACTERS = 2000
_PARTIAL_SCORE_SCHEMA = (
    "n_tokens long, n_known long, log_counts double, score double, rare array<long>"
)


@dataclass(frozen=True)
class TrainingConfig:
    """Model size and training hyperparameters.

    The top ``shortlist`` words have their own symbols, and the counts of up to ``head`` words are
    sent to tasks. The initial weights come from a warm-up pass over excerpts of ``warm_up_docs``
    documents. Training then runs ``epochs`` passes over all documents, averaging after each.
    """

    hidden: int = 16
    classes: int = 40
    shortlist: int = 1024
    head: int = 1 << 18
    warm_up_docs: int = 2000
    epochs: int = 1
    warm_up_rate: float = 0.02
    rate: float = 0.003


@dataclass(frozen=True)
class Vocabulary:
    """Corpus totals and the vocabulary ``head``: EOS, then the top words by descending count."""

    head: KeyIndex
    head_counts: np.ndarray
    shortlist: int
    ending_masses: np.ndarray
    tokens: int
    distinct: int

    def symbols(self, keys: np.ndarray, ranks: np.ndarray | None = None) -> np.ndarray:
        ranks = self.head.find(keys) if ranks is None else ranks
        in_shortlist = (ranks >= 0) & (ranks < self.shortlist)
        return np.where(in_shortlist, ranks, self.shortlist + _suffix_hashes(keys))


@dataclass(frozen=True)
class RecurrentModel:
    """A trained ``network``, its ``vocabulary``, and the table of all training ``counts``."""

    network: Gru
    vocabulary: Vocabulary
    counts: DataFrame


def fit_language_model(
    docs: DataFrame, config: TrainingConfig = TrainingConfig()
) -> RecurrentModel:
    """Count tokens and train a model on the full ``text`` of every row, treating null as empty.

    Rows are not deduplicated. Empty input produces a model with no known words.
    """
    texts = docs.select(sanitize_utf8().alias("text"))
    partial_counts = texts.mapInArrow(_count_tokens, "token long, count long")
    total_counts = partial_counts.groupBy("token").agg(F.sum("count").alias("count"))
    counts = save(Workspace.fresh(docs.sparkSession, "word_counts"), total_counts)
    vocabulary = _build_vocabulary(counts, config)

    shortlist_masses = vocabulary.head_counts[: vocabulary.shortlist] + SMOOTHING
    symbol_masses = np.append(shortlist_masses, vocabulary.ending_masses)
    initial_network = Gru.from_counts(symbol_masses, config.hidden, config.classes)
    trainer = Trainer(initial_network, config.warm_up_rate, lanes=128)
    sample = sample_texts(docs, config.warm_up_docs, _WARM_UP_CHARACTERS)
    trainer.learn(vocabulary.symbols(tokenize(sample)[0]))
    network = trainer.model
    for _ in range(config.epochs if vocabulary.tokens else 0):
        network = _train_averaged_epoch(texts, network, vocabulary, config.rate)
    return RecurrentModel(network, vocabulary, counts)


def score_documents(docs: DataFrame, model: RecurrentModel) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` for each row.

    ``score`` is the model's log10 probability of the full text, including EOS. ``base_score`` is
    the same under a unigram model with additive smoothing of 0.1. ``n_known`` counts the tokens
    seen in training. Null or empty text is scored as a single EOS token. There is exactly one
    output row per input row, even if its ``doc_id`` is null or duplicated.
    """
    spark = docs.sparkSession
    network = model.network
    vocabulary = model.vocabulary

    def score_batch(texts: pa.Array) -> pa.Array:
        return _compute_partial_scores(texts, network, vocabulary)

    score_udf = make_text_udf(
        score_batch, _PARTIAL_SCORE_SCHEMA, _SLICE_BYTES, by_length=True
    )
    total_mass = vocabulary.tokens + SMOOTHING * (vocabulary.distinct + 1)
    with scratch_space(spark) as scratch:
        scored = with_struct_fields(select_id_and_text(docs), score_udf("text")).drop(
            "text"
        )
        scored = save(scratch, scored.withColumn("row", monotonically_increasing_id()))
        # Words outside the head were scored as unseen. Correct those that have a training count.
        correction = log10(1 + col("count") / SMOOTHING)
        corrections = (
            scored.select("row", explode("rare").alias("token"))
            .join(model.counts, "token")
            .groupBy("row")
            .agg(count("*").alias("seen"), F.sum(correction).alias("gain"))
        )
        joined = (
            scored.drop("rare")
            .join(corrections, "row", "left")
            .fillna(0, ["seen", "gain"])
        )
        base_score = (
            col("log_counts") + col("gain") - col("n_tokens") * log10(lit(total_mass))
        )
        result = joined.select(
            "doc_id",
            "n_tokens",
            expr("n_known + seen AS n_known"),
            base_score.alias("base_score"),
            expr("score + gain AS score"),
        )
        return save(Workspace.fresh(spark, "lm_scores"), result)


def tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a key for each token and the number of tokens in each text.

    The top bits of a key are a hash of the token's last two bytes.
    """
    words = Words.of(texts, ascii_lower)
    sizes = np.minimum(words.ends - words.starts, 2)
    suffixes = (
        keep_first_bytes(uint64_windows(words.folded)[words.ends - sizes], sizes)
        * GOLDEN_GAMMA
    )
    word_mask = np.uint64((1 << _WORD_BITS) - 1)
    keys = (suffixes & ~word_mask) | (words.hashes & word_mask)
    return np.insert(keys, words.bounds[1:], EOS_ID), words.counts + 1


def _suffix_hashes(keys: np.ndarray) -> np.ndarray:
    return (keys >> np.uint64(_WORD_BITS)).view(np.int64)


def _count_tokens(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def count_keys(chunks: list[np.ndarray]) -> pa.RecordBatch:
        keys, counts = np.unique(np.concatenate(chunks), return_counts=True)
        return pa.record_batch({"token": keys.view(np.int64), "count": counts})

    buffer = []
    for batch in iter_text_slices(batches):
        buffer.append(tokenize(batch["text"])[0])
        if sum(map(len, buffer)) >= _COUNT_BATCH_SIZE:
            yield count_keys(buffer)
            buffer = []
    if buffer:
        yield count_keys(buffer)


def _build_vocabulary(counts: DataFrame, config: TrainingConfig) -> Vocabulary:
    is_eos = col("token") == EOS_ID
    by_suffix = counts.groupBy(shiftrightunsigned("token", _WORD_BITS), is_eos)
    n_tokens = np.zeros(1 << _SUFFIX_BITS, np.int64)
    n_types = np.zeros(1 << _SUFFIX_BITS)
    n_eos = 0
    for suffix, is_eos_row, total, n_distinct in by_suffix.agg(
        F.sum("count"), count("*")
    ).collect():
        if is_eos_row:
            n_eos = total
        else:
            n_tokens[suffix], n_types[suffix] = total, n_distinct

    # Find the head's count cutoff from a histogram so that no task has to sort the vocabulary.
    words = counts.filter(~is_eos)
    count_bin = floor(8 * log2("count"))
    histogram = np.array(
        sorted(words.groupBy(count_bin).count().collect(), reverse=True)
    ).reshape(-1, 2)
    tail_bins = histogram[histogram[:, 1].cumsum() > config.head, 0]
    head = words.filter(count_bin > int(tail_bins.max(initial=-1))).toArrow()
    head = head.sort_by([("count", "descending"), ("token", "ascending")])
    keys = np.append(EOS_ID, head["token"].to_numpy()).view(np.uint64)
    head_counts = np.append(n_eos, head["count"].to_numpy())

    shortlist = min(config.shortlist, len(keys))
    masses = n_tokens + SMOOTHING * (n_types + 1)
    np.subtract.at(
        masses, _suffix_hashes(keys[1:shortlist]), head_counts[1:shortlist] + SMOOTHING
    )
    totals = int(n_tokens.sum()) + n_eos, int(n_types.sum()) + bool(n_eos)
    masses = np.maximum(masses, SMOOTHING)
    return Vocabulary(KeyIndex(keys), head_counts, shortlist, masses, *totals)


def _train_averaged_epoch(
    texts: DataFrame, network: Gru, vocabulary: Vocabulary, learning_rate: float
) -> Gru:
    def compute_weighted_delta(batches: Iterable[pa.RecordBatch]) -> np.ndarray | None:
        trainer = Trainer(network, learning_rate)
        n_tokens = 0
        for batch in iter_text_slices(batches, _SLICE_BYTES):
            trainer.learn(symbols := vocabulary.symbols(tokenize(batch["text"])[0]))
            n_tokens += len(symbols)
        partition_weight = n_tokens / vocabulary.tokens
        return (
            (trainer.model.flat - network.flat) * partition_weight if n_tokens else None
        )

    delta = sum_over_partitions(texts, compute_weighted_delta, len(network.flat))
    return replace(network, flat=network.flat + delta)


def _compute_partial_scores(
    texts: pa.Array, network: Gru, vocabulary: Vocabulary
) -> pa.Array:
    """Sum token scores per text, treating the ``rare`` tokens outside the head as unseen."""
    keys, lengths = tokenize(texts)
    ranks = vocabulary.head.find(keys)
    symbols = vocabulary.symbols(keys, ranks)
    counts = np.append(vocabulary.head_counts, 0)[ranks]
    log_counts = np.log10(counts + SMOOTHING)
    log_prob_given_suffix = (
        log_counts - np.log10(vocabulary.ending_masses)[_suffix_hashes(keys)]
    )
    scores = network.log_probabilities(symbols, lengths) / np.log(10)
    scores += log_prob_given_suffix * (symbols >= vocabulary.shortlist)
    starts = counts_to_offsets(lengths)[:-1]
    is_rare = ranks < 0
    return to_struct_array(
        n_tokens=lengths,
        n_known=np.add.reduceat(counts > 0, starts, dtype=np.int64),
        log_counts=np.add.reduceat(log_counts, starts),
        score=np.add.reduceat(scores, starts),
        rare=to_list_array(
            np.add.reduceat(is_rare, starts, dtype=np.int64),
            keys[is_rare].view(np.int64),
        ),
    )
