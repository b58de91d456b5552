"""Detect verbatim or paraphrased benchmark items in a corpus using latent semantic retrieval.

1. Split each document into overlapping passages and build TF-IDF vectors over the benchmark's
   unigrams and bigrams. Document frequencies are counted over deduplicated corpus passages.
2. Fit the latent space with a randomised SVD of all passages. The items are also rows of that
   matrix, with the same total weight as the corpus, so that the space can distinguish them.
3. In each task, project the passages and compute their cosine similarity to every item.
4. Verify candidate pairs by word-level longest common subsequence (LCS) and by the item's answer.
   Exact n-gram matches are always verified, regardless of cosine similarity.

Text is never shuffled: each step is a scan that emits only term IDs, partial sums or matches.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    lit,
    octet_length,
    pmod,
    struct,
    xxhash64,
)

from wattledger.llm.arrays import (
    GOLDEN_GAMMA,
    KeyIndex,
    expand_counts,
    to_list_array,
    mix64,
)
from wattledger.llm.batches import iter_text_slices, sanitize_utf8
from wattledger.llm.benchmark_items import (
    SEGMENT_WORDS,
    ItemSegments,
    NgramIndex,
    common_subsequence_lengths,
    has_common_run,
)
from wattledger.llm.joins import broadcast_if_small
from wattledger.llm.latent import SparseMatrix, make_gaussian_matrix, randomised_svd
from wattledger.llm.steps import select_id_and_text, save, sum_over_partitions
from wattledger.llm.words import Words, letters_and_digits
from wattledger.storage import Workspace

# A passage spans two strides, so each word appears in up to two passages.
STRIDE_WORDS = 24

_MAX_COLUMNS = 1 << 14
_MIN_COMMON_WORD_CUTOFF = 50
_NOISE_FRACTION = 0.01
_ANSWER_WINDOW_WORDS = 64
_COMPARISON_BATCH_SIZE = 1024
_LEAK_SCHEMA = "doc_id long, row_key long, item_id long, cosine double, lcs_share double, answer_found boolean"


@dataclass(frozen=True)
class RetrievalConfig:
    """Settings for candidate retrieval and leak verification.

    The SVD keeps ``rank`` dimensions after ``passes`` scans. A word in more than ``common_share``
    of the distinct passages is a stop word, unless it is in the rarer half of some item's terms.
    Bigrams are kept however common they are.

    A candidate is a leak if it contains ``copy_share`` of the item's words in order, or
    ``paraphrase_share`` of them plus the answer, or ``quote_words`` consecutive words. Items
    shorter than ``min_item_words`` are skipped because they would match by chance. The benchmark
    is processed in blocks of about ``block_bytes`` to bound the data sent to tasks.
    """

    rank: int = 256
    passes: int = 1
    common_share: float = 0.01
    min_cosine: float = 0.3
    copy_share: float = 0.7
    paraphrase_share: float = 0.5
    quote_words: int = 13
    min_item_words: int = 6
    block_bytes: int = 2 << 20


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, config: RetrievalConfig = RetrievalConfig()
) -> DataFrame:
    """Return the best match for each leaked (``doc_id``, ``item_id``) pair.

    Each row has ``lcs_share`` (the fraction of the item's words matched), ``answer_found`` and the
    latent ``cosine``. ``benchmark`` has ``item_id``, ``text`` and optionally ``answer``. Matching
    ignores case and punctuation. An item of over 64 words counts as leaked if any of its
    overlapping segments matches.

    Null and empty texts never match, on either side. Null IDs are reported as null, duplicate rows
    are reported once, and items with identical text are reported separately. The result is empty
    if either input is empty.
    """
    best = F.max(struct("lcs_share", "answer_found", "cosine")).alias("best")
    matches = _find_matches(docs, benchmark, config)
    return (
        matches.groupBy("doc_id", "item_id")
        .agg(best)
        .select("doc_id", "item_id", "best.*")
    )


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, config: RetrievalConfig = RetrievalConfig()
) -> DataFrame:
    """Drop rows whose text is flagged by ``find_leaks`` and return the rest unchanged."""
    leaked_keys = broadcast_if_small(
        _find_matches(docs, benchmark, config).select("row_key")
    )
    row_key = xxhash64(docs["doc_id"].cast("long"), docs["text"].cast("string"))
    return docs.join(leaked_keys, row_key == leaked_keys["row_key"], "left_anti")


def _find_matches(
    docs: DataFrame, benchmark: DataFrame, config: RetrievalConfig
) -> DataFrame:
    spark = docs.sparkSession
    workspace = Workspace.fresh(spark, "leaks")
    corpus = select_id_and_text(docs).select(
        "doc_id",
        xxhash64("doc_id", "text").alias("row_key"),
        sanitize_utf8().alias("text"),
    )
    answer = sanitize_utf8("answer" if "answer" in benchmark.columns else lit(None))
    items = benchmark.select(
        col("item_id").cast("long"),
        sanitize_utf8().alias("text"),
        answer.alias("answer"),
    ).distinct()
    total_bytes = items.agg(
        F.sum(octet_length(concat_ws(" ", *items.columns)))
    ).first()[0]
    num_blocks = (total_bytes or 0) // config.block_bytes + 1
    overlap = min(config.quote_words, SEGMENT_WORDS) - 1
    matches = []
    for block in range(num_blocks):
        block_df = items.filter(
            pmod(xxhash64("item_id", "text"), lit(num_blocks)) == block
        )
        sort_keys = [(name, "ascending") for name in items.columns]
        segments = ItemSegments.of(
            block_df.toArrow().sort_by(sort_keys), config.min_item_words, overlap
        )
        if index := _LatentIndex.fit(corpus.select("text"), segments, config):
            matches.append(
                save(workspace, corpus.mapInArrow(index.search, _LEAK_SCHEMA))
            )
    return (
        reduce(DataFrame.union, matches)
        if matches
        else spark.createDataFrame([], _LEAK_SCHEMA)
    )


def _term_keys(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return word ``i``'s unigram key at ``2i`` and bigram key at ``2i + 1`` (0 at end of text)."""
    keys = np.zeros((len(hashes), 2), np.uint64)
    keys[:, 0] = hashes
    keys[:-1, 1] = mix64(hashes[:-1] * GOLDEN_GAMMA + hashes[1:])
    keys[bounds[bounds > 0] - 1, 1] = 0
    return keys.ravel()


@dataclass(frozen=True)
class _Passages:
    """Overlapping passages, each with its text index, start offset and sparse term counts."""

    texts: np.ndarray
    starts: np.ndarray
    rows: np.ndarray
    terms: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(
        cls, hashes: np.ndarray, bounds: np.ndarray, vocab: KeyIndex, stride: int
    ) -> _Passages:
        strides = -(-np.diff(bounds) // stride)
        passage_counts = np.where(strides > 1, strides - 1, strides)
        text_idx, ordinals = expand_counts(passage_counts)
        starts = bounds[text_idx] + ordinals * stride
        terms = vocab.find(_term_keys(hashes, bounds))
        positions = np.flatnonzero(terms >= 0)
        rows = np.arange(len(starts)).repeat(np.diff(starts, append=len(hashes)))[
            positions >> 1
        ]
        entries = (rows << 32) | terms[positions]
        overlaps = entries[ordinals[rows] > 0] - (1 << 32)
        # The last passage of a text also covers the final stride, which no other passage overlaps.
        overlaps = overlaps[
            ((positions >> 1) - starts[rows] < stride)[ordinals[rows] > 0]
        ]
        entries, counts = np.unique(np.append(entries, overlaps), return_counts=True)
        return cls(text_idx, starts, entries >> 32, entries & 0xFFFFFFFF, counts)

    def digests(self, words: Words) -> np.ndarray:
        """Hash each passage's unigrams and bigrams, including out-of-vocabulary terms."""
        prefix_sums = np.append(
            np.uint64(0), _term_keys(words.hashes, words.bounds)
        ).cumsum()
        stops = np.minimum(self.starts + 2 * STRIDE_WORDS, words.bounds[self.texts + 1])
        return (prefix_sums[2 * stops - 1] - prefix_sums[2 * self.starts]).view(
            np.int64
        )


@dataclass(frozen=True)
class _IdfWeights:
    """The vocabulary and its IDF weights. Terms share columns if there are more than ``width``."""

    terms: KeyIndex
    idf: np.ndarray
    passages: int

    @classmethod
    def count(
        cls, corpus: DataFrame, segments: ItemSegments, common_share: float
    ) -> _IdfWeights:
        keys = np.setdiff1d(_term_keys(*segments.end_to_end()), np.uint64(0))
        vocab = KeyIndex(keys)

        def extract_terms(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in iter_text_slices(batches):
                words = Words.of(batch["text"], letters_and_digits)
                passages = _Passages.of(words.hashes, words.bounds, vocab, STRIDE_WORDS)
                counts = np.bincount(passages.rows, minlength=len(passages.starts))
                terms = to_list_array(counts, np.int32(passages.terms))
                yield pa.record_batch(
                    {"digest": passages.digests(words), "terms": terms}
                )

        def count_terms(batches: Iterable[pa.RecordBatch]) -> np.ndarray:
            total = np.zeros(len(vocab) + 2)
            for batch in batches:
                np.add.at(total, batch["terms"].flatten().to_numpy(), 1.0)
                total[-2:] += len(batch), batch["count"].to_numpy().sum()
            return total

        passages_df = corpus.mapInArrow(extract_terms, "digest long, terms array<int>")
        deduped_df = passages_df.groupBy("digest", "terms").count()
        *_, num_distinct, num_passages = totals = sum_over_partitions(
            deduped_df, count_terms, len(keys) + 2
        )
        doc_freq = totals[:-2]
        is_common = doc_freq > max(common_share * num_distinct, _MIN_COMMON_WORD_CUTOFF)
        keep = (doc_freq > 0) & ~(is_common & np.isin(keys, segments.words))
        item_passages = _Passages.of(
            *segments.end_to_end(), vocab, segments.words.shape[1]
        )
        for terms in np.split(
            item_passages.terms, np.flatnonzero(np.diff(item_passages.rows)) + 1
        ):
            if len(seen := terms[doc_freq[terms] > 0]):
                keep[seen[doc_freq[seen] <= np.median(doc_freq[seen])]] = True
        return cls(
            KeyIndex(keys[keep]),
            1 + np.log(num_distinct / doc_freq[keep]),
            int(num_passages),
        )

    @property
    def width(self) -> int:
        return min(len(self.terms), _MAX_COLUMNS)

    def vectors(
        self, hashes: np.ndarray, bounds: np.ndarray, stride: int = STRIDE_WORDS
    ) -> tuple[_Passages, SparseMatrix]:
        """Split words into passages and return them with their L2-normalised TF-IDF vectors."""
        passages = _Passages.of(hashes, bounds, self.terms, stride)
        values = (1 + np.log(passages.counts, dtype=np.float32)) * self.idf[
            passages.terms
        ]
        values /= np.sqrt(np.bincount(passages.rows, values**2))[passages.rows]
        return passages, SparseMatrix(
            passages.rows, passages.terms % self.width, values, len(passages.starts)
        )


@dataclass(frozen=True)
class _LatentIndex:
    """Index of one benchmark block: the latent ``basis`` and segment embeddings (``targets``)."""

    pieces: ItemSegments
    quotes: NgramIndex
    weighting: _IdfWeights
    basis: np.ndarray
    targets: np.ndarray
    rules: RetrievalConfig

    @classmethod
    def fit(
        cls, corpus: DataFrame, segments: ItemSegments, config: RetrievalConfig
    ) -> _LatentIndex | None:
        """Build the index, or return None if the corpus shares no words with the segments."""
        idf_weights = _IdfWeights.count(corpus, segments, config.common_share)
        if not idf_weights.width:
            return None
        _, item_vectors = idf_weights.vectors(
            *segments.end_to_end(), segments.words.shape[1]
        )

        def multiply_gram(dense: np.ndarray) -> np.ndarray:
            def multiply_partition(
                batches: Iterable[pa.RecordBatch],
            ) -> np.ndarray | None:
                total = np.zeros_like(dense)
                for batch in iter_text_slices(batches):
                    words = Words.of(batch["text"], letters_and_digits)
                    idf_weights.vectors(words.hashes, words.bounds)[1].add_gram_times(
                        dense, total
                    )
                return total if total.any() else None

            total = sum_over_partitions(corpus, multiply_partition, dense.size).reshape(
                dense.shape
            )
            total = total * np.float32(item_vectors.height / idf_weights.passages)
            item_vectors.add_gram_times(dense, total)
            return total

        # Warm-start with a power iteration on the items alone, which needs no corpus scan.
        noise = make_gaussian_matrix(idf_weights.width, config.rank)
        item_vectors.add_gram_times(noise, initial := noise * _NOISE_FRACTION)
        _, basis = randomised_svd(multiply_gram, initial, config.rank, config.passes)
        # Rescale so a passage identical to an item scores 1, however lossy the projection is.
        targets = item_vectors.times(basis)
        targets /= np.maximum((targets**2).sum(axis=1, keepdims=True), 1e-6)
        return cls(
            segments,
            NgramIndex.of(segments, config.quote_words),
            idf_weights,
            basis,
            targets,
            config,
        )

    def search(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_slices(batches):
            words = Words.of(batch["text"], letters_and_digits)
            passages, vectors = self.weighting.vectors(words.hashes, words.bounds)
            positions, exact_segments = self.quotes.find(words.hashes)
            exact_rows = np.searchsorted(passages.starts, positions, "right") - 1
            latent = vectors.times(self.basis)
            for rows, segment_idx, cosines in self._candidates(
                latent, exact_rows, exact_segments
            ):
                text_idx = passages.texts[rows]
                lcs_shares, has_answer, is_leak = self._check(
                    words, text_idx, passages.starts[rows], segment_idx
                )
                columns = {
                    "doc_id": batch["doc_id"].take(text_idx),
                    "row_key": batch["row_key"].take(text_idx),
                    "item_id": self.pieces.item_ids.take(segment_idx),
                    "cosine": np.minimum(cosines, 1, dtype=np.float64),
                    "lcs_share": lcs_shares,
                    "answer_found": has_answer,
                }
                yield pa.record_batch(columns).filter(is_leak)

    def _candidates(
        self, latent: np.ndarray, exact_rows: np.ndarray, exact_segments: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield batches of (passage, segment, cosine) candidates that meet ``min_cosine``.

        Exact n-gram matches, given by ``exact_rows`` and ``exact_segments``, are always included.
        """
        for offset in range(0, len(self.targets), _COMPARISON_BATCH_SIZE):
            cosines = latent @ self.targets[offset : offset + _COMPARISON_BATCH_SIZE].T
            is_candidate = cosines >= self.rules.min_cosine
            in_batch = (exact_segments >= offset) & (
                exact_segments < offset + _COMPARISON_BATCH_SIZE
            )
            is_candidate[exact_rows[in_batch], exact_segments[in_batch] - offset] = True
            candidates = np.flatnonzero(is_candidate)
            for start in range(0, len(candidates), _COMPARISON_BATCH_SIZE):
                chunk = candidates[start : start + _COMPARISON_BATCH_SIZE]
                rows, segment_idx = np.unravel_index(chunk, cosines.shape)
                yield rows, offset + segment_idx, cosines[rows, segment_idx]

    def _check(
        self,
        words: Words,
        text_idx: np.ndarray,
        starts: np.ndarray,
        segment_idx: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each candidate's LCS share, whether it has the answer, and whether it leaks."""
        config = self.rules
        lengths = self.pieces.lengths[segment_idx]
        margins = lengths * 2 // 3
        text_ends = words.bounds[text_idx + 1]
        window_starts = np.maximum(starts - margins, words.bounds[text_idx])
        window_stops = np.minimum(starts + 2 * STRIDE_WORDS + margins, text_ends)
        positions = window_starts[:, None] + np.arange(
            (window_stops - window_starts).max()
        )
        windows = words.hashes.take(positions, mode="clip") * (
            positions < window_stops[:, None]
        )
        masks = self.pieces.match_masks(segment_idx, windows)
        lcs_shares = common_subsequence_lengths(masks) / lengths
        has_answer = np.zeros(len(segment_idx), bool)
        for i in np.flatnonzero(lcs_shares >= config.paraphrase_share):
            answer = self.pieces.answers[segment_idx[i]]
            stop = min(
                window_stops[i] + _ANSWER_WINDOW_WORDS + len(answer) // 8, text_ends[i]
            )
            has_answer[i] = answer in words.hashes[window_starts[i] : stop].tobytes()
        has_quote = has_common_run(masks, config.quote_words)
        return (
            lcs_shares,
            has_answer,
            has_answer | has_quote | (lcs_shares >= config.copy_share),
        )
