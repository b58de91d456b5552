"""Cross-document passage deduplication using content-defined chunking.

A chunk is kept in the smallest ``doc_id`` with its digest and is a duplicate in all others. Each
run of duplicate chunks is extended word by word while the context of one of its chunks matches any
earlier document, which recovers the partial chunks at both ends of a passage. Digests are compared
in a window, except for hot keys (passages shared by much of the corpus), which are aggregated and
broadcast instead. Contexts are range-partitioned and sorted, spreading hot keys across many tasks.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    dense_rank,
    explode,
    posexplode,
    struct,
    when,
    xxhash64,
)

from wattledger.llm.arrays import (
    GOLDEN_GAMMA,
    expand_counts,
    to_list_array,
    mix64,
    to_struct_array,
)
from wattledger.llm.batches import make_text_udf
from wattledger.llm.chunking import Chunks
from wattledger.llm.joins import find_frequent_keys, with_key_totals
from wattledger.llm.steps import select_id_and_text, save, temp_column_name
from wattledger.llm.words import Words, as_written
from wattledger.storage import Workspace, scratch_space

# Chunk boundaries align with the source document's within this many words of a passage's ends.
_CONTEXT_WORDS = 32

# The context on one side of a chunk: a key and truncated word hashes, nearest word first. The key
# is the chunk's digest for the right context and its bitwise complement for the left context.
_CONTEXT_DTYPE = np.dtype([("key", np.int64), ("words", np.uint32, _CONTEXT_WORDS)])

_CHUNKS_SCHEMA = "array<struct<digest: long, start: int, end: int>>"
_REMOVAL_SCHEMA = "text string, words long, spans array<struct<start: long, end: long>>"


def remove_repeated_passages(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """Remove spans of at least ``min_words`` words from ``text`` that occur in earlier documents.

    Adds ``removed_words`` and ``removed_spans`` (byte ranges in the original text). Words and
    whitespace must match. Adjacent shorter duplicates, such as consecutive boilerplate lines, count
    as one span. The document with the smallest ``doc_id`` keeps every occurrence of a passage, and
    a later duplicate of an entire text becomes empty. Each end of a span extends to the longest
    match in any earlier document.

    Null and empty texts, texts under ``min_words`` and rows with a null ``doc_id`` are unchanged.
    Rows sharing a ``doc_id`` count as one document and are not deduplicated against each other.
    Returns one row per input row, so empty input gives empty output.
    """
    removal = col(removal_col := temp_column_name())
    new_columns = {"removed_words": removal["words"], "removed_spans": removal["spans"]}
    return (
        _with_passages_removed(docs, removal_col, min_words)
        .withColumns(new_columns)
        .drop(removal_col)
    )


def deduplicate_passages(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """Apply ``remove_repeated_passages`` as a cleaning step, returning only the input columns.

    Drops documents that lose all their words and updates ``n_chars``, if present.
    """
    is_modified = col(removal_col := temp_column_name())["words"] > 0
    deduped = _with_passages_removed(docs, removal_col, min_words).filter(
        ~is_modified | col("text").rlike(r"\S")
    )
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        deduped = deduped.withColumn(
            "n_chars", when(is_modified, length).otherwise(col("n_chars"))
        )
    return deduped.drop(removal_col)


def _with_passages_removed(
    docs: DataFrame, removal_col: str, min_words: int
) -> DataFrame:
    """Remove duplicate passages from ``text`` and record the details in ``removal_col``."""
    spark = docs.sparkSession
    join_key = temp_column_name()
    details = col(removal_col)
    with scratch_space(spark) as scratch:
        matches = _find_duplicate_chunks(
            scratch, select_id_and_text(docs).filter("doc_id IS NOT NULL")
        )
        duplicates = save(Workspace.fresh(spark, "repeated_passages"), matches).toDF(
            join_key, removal_col
        )

    def remove_spans(texts: pa.Array, duplicate_info: pa.Array) -> pa.Array:
        return _remove_duplicate_spans(texts, duplicate_info, min_words)

    removal = make_text_udf(remove_spans, _REMOVAL_SCHEMA)(
        when(details.isNotNull(), col("text")), details
    )
    return (
        docs.join(duplicates, col("doc_id") == col(join_key), "left")
        .withColumn(removal_col, removal)
        .withColumn("text", coalesce(details["text"], "text"))
        .drop(join_key)
    )


def _find_duplicate_chunks(scratch: Workspace, docs: DataFrame) -> DataFrame:
    """Return each document's duplicate digests, context keys and prefix hashes that end a match."""
    with scratch_space(docs.sparkSession) as chunk_scratch:
        chunk_keys = save(scratch, _find_context_chunks(chunk_scratch, docs))
    packed_contexts = make_text_udf(_listed_contexts, "array<binary>")(
        "text", "sides"
    ).alias("around")
    doc_contexts = docs.join(chunk_keys.filter("size(sides) > 0"), "doc_id").select(
        "doc_id", packed_contexts
    )
    contexts = save(
        scratch, doc_contexts.select("doc_id", explode("around").alias("context"))
    )
    stop_prefixes = (
        contexts.orderBy("context", "doc_id")
        .mapInArrow(_find_first_occurrences, "prefix long, doc_id long")
        .groupBy("prefix")
        .agg(F.min("doc_id").alias("doc_id"))
        .groupBy("doc_id")
        .agg(collect_list("prefix").alias("stops"))
    )
    duplicates = chunk_keys.filter("size(digests) > 0").join(
        stop_prefixes, "doc_id", "left"
    )
    return duplicates.select(
        "doc_id", struct("digests", "sides", "stops").alias("copied")
    )


def _find_context_chunks(scratch: Workspace, docs: DataFrame) -> DataFrame:
    """Return each document's duplicate digests and its context keys needed to extend any match."""
    chunked_docs = docs.select(
        "doc_id", make_text_udf(_chunks, _CHUNKS_SCHEMA)("text").alias("chunks")
    )
    chunks = (
        save(scratch, chunked_docs.withColumn("row", xxhash64("chunks.digest")))
        .select("doc_id", "row", posexplode("chunks").alias("place", "chunk"))
        .select("doc_id", "row", "place", "chunk.*")
    )
    hot_keys = find_frequent_keys(scratch, chunks, "digest")
    chunk_stats = with_key_totals(
        scratch, chunks, hot_keys, source=F.min("doc_id"), last=F.max("doc_id")
    )
    shared_chunks = chunk_stats.filter("source < last").withColumn(
        "is_copy", col("doc_id") > col("source")
    )
    boundaries = save(scratch, _flag_run_boundaries(shared_chunks))
    context_flags = with_key_totals(
        scratch, boundaries, hot_keys, before=F.max("opens"), after=F.max("closes")
    )
    left_keys = collect_set(when(col("before"), bitwise_not("digest")))
    right_keys = collect_set(when(col("after"), col("digest")))
    digests = collect_set(when(col("is_copy"), col("digest")))
    # A document's chunks span many tasks, so map-side aggregation would only enlarge the shuffle.
    return (
        context_flags.filter("is_copy OR before OR after")
        .repartition("doc_id")
        .groupBy("doc_id")
        .agg(digests.alias("digests"), concat(left_keys, right_keys).alias("sides"))
    )


def _flag_run_boundaries(shared_chunks: DataFrame) -> DataFrame:
    """Flag chunks whose context crosses a duplicate run's start (``opens``) or end (``closes``).

    The outermost chunk alone is not enough: the longest match may be chunked differently.
    """
    is_duplicate = col("is_copy")
    partition_cols = ("doc_id", "row", "is_copy")
    rank = dense_rank().over(Window.partitionBy(*partition_cols).orderBy("place"))
    run_window = Window.partitionBy(*partition_cols, "run")
    return shared_chunks.withColumn("run", col("place") - rank).select(
        "doc_id",
        "digest",
        is_duplicate,
        (
            is_duplicate
            & (col("start") - F.min("start").over(run_window) < _CONTEXT_WORDS)
        ).alias("opens"),
        (
            is_duplicate & (F.max("end").over(run_window) - col("end") < _CONTEXT_WORDS)
        ).alias("closes"),
    )


def _chunks(texts: pa.Array) -> pa.Array:
    words = Words.of(texts, as_written)
    chunks = Chunks.of(words)
    counts = np.diff(chunks.bounds)
    starts, ends = np.int32(
        [chunks.starts, chunks.ends] - words.bounds[:-1].repeat(counts)
    )
    return to_list_array(
        counts, to_struct_array(digest=chunks.digests, start=starts, end=ends)
    )


def _is_listed(
    keys: np.ndarray, texts: np.ndarray, key_lists: pa.ListArray
) -> np.ndarray:
    """Return whether each key is in its text's list. ``texts`` holds indices into ``key_lists``."""
    text_indices, _ = expand_counts(
        pc.list_value_length(key_lists).fill_null(0).to_numpy()
    )
    known_keys = (
        key_lists.flatten().to_numpy().view(np.uint64)
        + text_indices.view(np.uint64) * GOLDEN_GAMMA
    )
    query_keys = keys.view(np.uint64) + texts.view(np.uint64) * GOLDEN_GAMMA
    return np.asarray(pc.is_in(query_keys.ravel(), pa.array(known_keys)), bool).reshape(
        query_keys.shape
    )


def _extract_contexts(
    words: Words, chunks: Chunks, sides: pa.ListArray
) -> tuple[np.ndarray, ...]:
    """Return the text index, context and word positions for each occurrence of a key in ``sides``.

    Outside the text's bounds, word hashes are padded with 0 and positions with -1.
    """
    chunk_to_text, _ = expand_counts(np.diff(chunks.bounds))
    keys = np.stack([~chunks.digests, chunks.digests], axis=1)
    matches, is_right = np.nonzero(_is_listed(keys, chunk_to_text[:, None], sides))
    text_indices = chunk_to_text[matches]
    starts = np.where(is_right, chunks.ends[matches], chunks.starts[matches] - 1)
    positions = starts[:, None] + (2 * is_right[:, None] - 1) * np.arange(
        _CONTEXT_WORDS
    )
    positions[
        (positions < words.bounds[text_indices, None])
        | (positions >= words.bounds[text_indices + 1, None])
    ] = -1
    contexts = np.empty(len(matches), _CONTEXT_DTYPE)
    contexts["key"], contexts["words"] = keys[matches, is_right], words.hashes[
        positions
    ] * (positions >= 0)
    return text_indices, contexts, positions


def _listed_contexts(texts: pa.Array, sides: pa.ListArray) -> pa.Array:
    words = Words.of(texts, as_written)
    text_indices, contexts, _ = _extract_contexts(words, Chunks.of(words), sides)
    packed = pa.array(
        contexts.view(f"V{_CONTEXT_DTYPE.itemsize}").tolist(), pa.binary()
    )
    return to_list_array(np.bincount(text_indices, minlength=len(texts)), packed)


def _hash_prefixes(contexts: np.ndarray) -> np.ndarray:
    """Hash every prefix of each context's words together with the context key."""
    terms = mix64(
        contexts["words"]
        + np.arange(1, _CONTEXT_WORDS + 1, dtype=np.uint64) * GOLDEN_GAMMA
    )
    return terms.cumsum(axis=1).view(np.int64) + contexts["key"][:, None]


def _find_first_occurrences(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each sorted context's shortest prefix not found in an earlier document of its batch.

    Only prefixes of a batch's first and last rows can occur in other batches. Another batch may
    have them in an earlier document, so all of them are emitted, along with one-word extensions.
    """
    for batch in filter(len, batches):
        contexts = np.frombuffer(b"".join(batch["context"].to_pylist()), _CONTEXT_DTYPE)
        prefixes = np.ascontiguousarray(_hash_prefixes(contexts).T)
        doc_ids = np.tile(batch["doc_id"].to_numpy(), (_CONTEXT_WORDS, 1))
        is_group_start = np.ones(prefixes.shape, bool)
        is_group_start[:, 1:] = prefixes[:, 1:] != prefixes[:, :-1]
        min_doc_ids = np.minimum.reduceat(
            doc_ids.ravel(), np.flatnonzero(is_group_start)
        )
        is_first = doc_ids == min_doc_ids[is_group_start.cumsum() - 1].reshape(
            doc_ids.shape
        )
        on_batch_boundary = (prefixes == prefixes[:, :1]) | (
            prefixes == prefixes[:, -1:]
        )
        is_first[1:] &= ~is_first[:-1] | on_batch_boundary[:-1]
        yield pa.record_batch(
            {"prefix": prefixes[is_first], "doc_id": doc_ids[is_first]}
        )


def _remove_duplicate_spans(
    texts: pa.Array, duplicate_info: pa.StructArray, min_words: int
) -> pa.Array:
    """Return each deduplicated text (null if unchanged), its removed word count and byte ranges."""
    words = Words.of(texts, as_written)
    chunks = Chunks.of(words)
    deduped: list[bytes | None] = [None] * len(texts)
    removed_words, span_counts = np.zeros((2, len(texts)), np.int64)
    word_mask = _duplicate_word_mask(words, chunks, duplicate_info)
    span_offsets = []
    for row in np.flatnonzero(duplicate_info.is_valid()):
        row_mask = word_mask[words.bounds[row] : words.bounds[row + 1]]
        word_spans = np.flatnonzero(
            np.diff(row_mask, prepend=False, append=False)
        ).reshape(-1, 2)
        word_spans = word_spans[word_spans[:, 1] - word_spans[:, 0] >= min_words]
        if len(word_spans):
            content = texts[row].as_buffer().to_pybytes()
            starts = (
                words.starts[words.bounds[row] : words.bounds[row + 1]]
                - words.offsets[row]
            )
            offsets = np.append(starts, len(content))[word_spans.ravel()].tolist()
            retained_ranges = zip([0, *offsets[1::2]], [*offsets[::2], len(content)])
            deduped[row] = b"".join(
                content[start:end] for start, end in retained_ranges
            )
            removed_words[row], span_counts[row] = np.diff(word_spans).sum(), len(
                word_spans
            )
            span_offsets += offsets
    ranges = to_struct_array(
        start=np.int64(span_offsets[::2]), end=np.int64(span_offsets[1::2])
    )
    return to_struct_array(
        text=pa.array(deduped, pa.string()),
        words=removed_words,
        spans=to_list_array(span_counts, ranges),
    )


def _duplicate_word_mask(
    words: Words, chunks: Chunks, duplicate_info: pa.StructArray
) -> np.ndarray:
    """Flag words in a duplicate chunk or in adjacent context that matches an earlier document."""
    digests, context_keys, stop_prefixes = duplicate_info.flatten()
    word_mask = np.zeros(len(words.hashes), bool)
    chunk_to_text, _ = expand_counts(np.diff(chunks.bounds))
    is_duplicate = _is_listed(chunks.digests, chunk_to_text, digests)
    chunk_indices, word_offsets = expand_counts(
        (chunks.ends - chunks.starts) * is_duplicate
    )
    word_mask[chunks.starts[chunk_indices] + word_offsets] = True
    text_indices, contexts, positions = _extract_contexts(words, chunks, context_keys)
    is_new_prefix = _is_listed(
        _hash_prefixes(contexts), text_indices[:, None], stop_prefixes
    )
    word_mask[
        positions[~np.logical_or.accumulate(is_new_prefix, axis=1) & (positions >= 0)]
    ] = True
    return word_mask
