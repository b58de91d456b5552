"""Near-duplicate clustering using ProbMinHash, LSH banding and exact verification.

Two documents are linked if they share a band and the probability Jaccard similarity of their
weighted shingles meets the threshold. A class is a connected component of the resulting graph.
Bucket sizes are not capped, but no bucket is expanded into all its pairs:

1. Exact duplicates are reduced to one representative before banding.
2. Every member of a bucket is verified against its first member, which resolves nearly all cases.
3. If a bucket still spans several classes, members outside its largest class are used as pivots,
   in growing numbers per pass, until every pair is connected, verified or pruned.

Two filters prune pairs inside the join, before they are materialised:

* Odds bound: a document with weight ``u`` in shingles that no other candidate has is given odds of
  ``u / (1 - u)``. The similarity of two documents is at most ``1 / (1 + odds_a + odds_b)``.
* Long signature: it estimates similarity accurately enough that its false negative rate at the
  threshold is lower than that of banding.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    log2,
    octet_length,
    pmod,
    row_number,
    sequence,
    sha2,
    struct,
    unhex,
    xxhash64,
)

from wattledger.llm.arrays import distinct, to_list_array
from wattledger.llm.batches import make_text_udf, iter_text_slices, sanitize_utf8
from wattledger.llm.components import find_connected_components
from wattledger.llm.joins import broadcast_if_small, lookup_join
from wattledger.llm.prob_minhash import (
    Shingles,
    compute_band_keys,
    probability_jaccard,
    compute_signatures,
    pack_two_bit_signatures,
)
from wattledger.llm.steps import select_id_and_text, save, uniform, temp_column_name
from wattledger.storage import Workspace, scratch_space

_PIVOT_GROWTH = 64
_MEMBERS_PER_PART = 512
_TILE_SIZE = 64
_TILE_SIDE_BYTES = 1 << 20
_ROUNDING_TOLERANCE = 1e-9
_LONG_SIGNATURE_REGISTERS = 2048
_LONG_SIGNATURE_SLICE_BYTES = 1 << 15
_STANDARD_ERRORS = 4.5


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold, shingle size and LSH parameters for near-duplicate detection.

    A pair with similarity 0.8 shares at least one of 25 bands of 5 registers with probability
    0.99995.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 25
    band_registers: int = 5


def cluster_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``class_id`` and ``is_duplicate`` for each row of ``docs``.

    ``class_id`` is the smallest ``doc_id`` in the class; all its other documents are duplicates.
    Full texts are compared, ignoring case and spacing. Texts with no words, including null and
    empty ones, form one class. Rows sharing a ``doc_id`` are one document, which can match on any
    of its texts. Rows with a null ``doc_id`` are not compared and get a null class. Empty input
    returns no rows.
    """
    classes = _find_duplicates(docs, config)
    return (
        select_id_and_text(docs)
        .join(classes, "doc_id", "left")
        .select(
            "doc_id",
            coalesce("class_id", "doc_id").alias("class_id"),
            col("class_id").isNotNull().alias("is_duplicate"),
        )
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Deduplicate ``docs``, keeping the row with the smallest ``doc_id`` in each class unchanged.

    If several rows share that id, the one whose text sorts first is kept. Rows with a null id are
    always kept.
    """
    workspace = Workspace.fresh(docs.sparkSession, "repeated_ids")
    id_counts = select_id_and_text(docs).groupBy("doc_id").count()
    repeated_ids = broadcast_if_small(
        save(workspace, id_counts.filter("count > 1").select("doc_id"))
    )
    canonical = docs.join(_find_duplicates(docs, config), "doc_id", "left_anti")
    row_num = row_number().over(
        Window.partitionBy("doc_id").orderBy(asc_nulls_last("text"))
    )
    ranked = canonical.join(repeated_ids, "doc_id", "left_semi").withColumn(
        rank_col := temp_column_name(), row_num
    )
    first_rows = ranked.filter(col(rank_col) == 1).drop(rank_col)
    return (
        canonical.join(repeated_ids, "doc_id", "left_anti")
        .union(first_rows)
        .to(docs.schema)
    )


def _find_duplicates(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return ``doc_id`` and ``class_id`` for every document except the first in each class."""
    spark = docs.sparkSession
    docs = select_id_and_text(docs).filter("doc_id IS NOT NULL")
    with scratch_space(spark) as scratch:
        digest = unhex(sha2(coalesce("text", lit("")), 256)).alias("digest")
        sketches = save(
            scratch, docs.select("doc_id", digest, _tile_size(), _lsh_bands(config))
        )
        n_docs = sketches.count()
        with_first = _join_first_doc(scratch, sketches, "digest", n_docs, "left")
        is_copy = coalesce(col("doc_id") != col("first"), lit(False))
        bands = with_first.filter(~is_copy).selectExpr(
            "doc_id", "side", "explode(bands) AS bucket"
        )
        max_rows = n_docs * config.bands
        members = save(
            scratch,
            _join_first_doc(scratch, bands, "bucket", max_rows, "inner"),
            max_rows,
        )
        search = _DuplicateSearch.among(scratch, docs, members, config)

        pending = members.filter("doc_id <> first")
        pairs = pending.select(
            "doc_id", col("first").alias("pivot"), _assign_tile(lit(0))
        )
        exact_duplicates = with_first.filter(is_copy).select("doc_id", "first")
        classes = find_connected_components(
            scratch, search.verified(pairs).union(exact_duplicates)
        )
        n_pivots = _PIVOT_GROWTH
        while (members := search.choose_pivots(pending, classes, n_pivots)) is not None:
            edges = save(scratch, search.verified(search.pivot_pairs(members)))
            if not edges.isEmpty():
                classes = find_connected_components(scratch, edges.union(classes))
            pending, n_pivots = members.filter("NOT is_pivot"), n_pivots * _PIVOT_GROWTH
        return broadcast_if_small(
            save(Workspace.fresh(spark, "near_duplicates"), classes)
        )


def _lsh_bands(config: SimilarityConfig) -> Column:
    def compute_bands(texts: pa.Array) -> pa.Array:
        shingles = Shingles.of(texts, config.shingle_words)
        signatures = compute_signatures(shingles, config.bands * config.band_registers)
        keys = compute_band_keys(signatures, config.bands)
        return to_list_array(np.full(len(texts), config.bands), keys.ravel())

    return make_text_udf(compute_bands, "array<long>")("text").alias("bands")


def _join_first_doc(
    scratch: Workspace, df: DataFrame, key: str, max_rows: int, how: str
) -> DataFrame:
    """Join each row to its key's ``first`` document and group ``size``, for non-unique keys."""
    groups = df.groupBy(key).agg(
        F.min("doc_id").alias("first"), F.count("*").alias("size")
    )
    shared_keys = save(scratch, groups.filter("size > 1"), max_rows)
    return lookup_join(df, shared_keys, shared_keys.select(key, "size"), "doc_id", how)


def _tile_size() -> Column:
    """Return how many texts of this row's length fit on one side of a tile, as a power of two."""
    exponent = floor(log2(_TILE_SIDE_BYTES / (octet_length("text") + 1.0)))
    return (
        greatest(least(2**exponent, lit(_TILE_SIZE)), lit(1)).cast("int").alias("side")
    )


def _assign_tile(pivot_block: Column) -> Column:
    """Split a bucket's pairs into tiles, limiting the count and bytes of members and pivots."""
    row = pmod(xxhash64("doc_id"), ceil(col("size") / col("side"))).alias("row")
    return struct("bucket", "side", row, pivot_block.alias("column")).alias("tile")


@dataclass(frozen=True)
class _DuplicateSearch:
    """Candidate pair generation and verification for documents that share an LSH bucket.

    ``texts`` holds their texts, and ``bound`` is the total number of bucket memberships.
    """

    scratch: Workspace
    texts: DataFrame
    bound: int
    similarity: SimilarityConfig

    @classmethod
    def among(
        cls,
        scratch: Workspace,
        docs: DataFrame,
        members: DataFrame,
        config: SimilarityConfig,
    ) -> _DuplicateSearch:
        max_rows = members.count()
        ids = broadcast_if_small(
            save(scratch, members.select("doc_id").distinct(), max_rows)
        )
        texts = docs.join(ids, "doc_id", "left_semi").withColumn(
            "text", sanitize_utf8()
        )
        return cls(scratch, save(scratch, texts), max_rows, config)

    @property
    def most_odds(self) -> float:
        return 1 / self.similarity.threshold - 1 + _ROUNDING_TOLERANCE

    def verified(self, pairs: DataFrame) -> DataFrame:
        """Verify candidate ``pairs`` and return enough matches to preserve their connectivity."""
        unique_pairs = pairs.groupBy(
            least("doc_id", "pivot"), greatest("doc_id", "pivot")
        ).agg(F.min(struct("tile", "pivot", "doc_id")).alias("pair"))
        endpoints = unique_pairs.selectExpr(
            "pair.tile",
            "stack(2, pair.pivot, pair.doc_id, pair.doc_id, NULL) AS (doc_id, partner)",
        )
        adjacency = endpoints.groupBy("tile", "doc_id").agg(
            collect_list("partner").alias("partners")
        )
        tiles = (
            adjacency.join(self.texts, "doc_id")
            .groupBy("tile")
            .agg(collect_set(struct("doc_id", "text", "partners")).alias("docs"))
        )
        config = self.similarity

        def verify_tiles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                edges = [
                    edge
                    for tile in batch["docs"]
                    for edge in _find_spanning_edges(tile.values, config)
                ]
                src, dst = np.int64(edges).reshape(-1, 2).T
                yield pa.record_batch({"one": src, "other": dst})

        return tiles.select("docs").mapInArrow(verify_tiles, "one long, other long")

    def choose_pivots(
        self, pending: DataFrame, classes: DataFrame, count: int
    ) -> DataFrame | None:
        """Return members that may still match, marking about ``count`` per bucket as pivots.

        Return None if no bucket spans multiple classes.
        """
        members = pending.select("bucket", "doc_id", "side").join(
            classes, "doc_id", "left"
        )
        members = members.withColumn("class_id", coalesce("class_id", "doc_id"))
        bucket_stats = members.groupBy("bucket").agg(
            expr("min(class_id) < max(class_id) AS mixed"), F.count("*").alias("size")
        )
        mixed_buckets = save(
            self.scratch, bucket_stats.filter("mixed").drop("mixed"), self.bound
        )
        if mixed_buckets.isEmpty():
            return None
        members = lookup_join(
            members, mixed_buckets, mixed_buckets, "doc_id", "left_semi"
        )
        odds = self._lookup(self._private_odds(members))
        members = members.join(odds, "doc_id", "left").fillna({"odds": 0.0})
        members = members.filter(col("odds") <= self.most_odds)
        buckets = (
            members.groupBy("bucket", "class_id")
            .agg(
                F.count("*").alias("size"),
                F.min(struct("odds", "doc_id")).alias("centre"),
            )
            .groupBy("bucket")
            .agg(
                F.sum("size").alias("size"),
                (F.sum("size") - F.max("size")).alias("outsiders"),
                F.max(struct("size", "class_id"))["class_id"].alias("largest"),
                F.min("centre")["odds"].alias("least_odds"),
                F.min("centre")["doc_id"].alias("centre"),
            )
        )
        buckets = save(self.scratch, buckets.filter("outsiders > 0"), self.bound)
        sample_rank = uniform("doc_id", lit(count)) * col("outsiders")
        is_sampled = (col("class_id") != col("largest")) & (sample_rank < count)
        candidates = (
            lookup_join(members, buckets, buckets.select("bucket", "size"), "doc_id")
            .filter(col("odds") + col("least_odds") <= self.most_odds)
            .withColumn("is_pivot", is_sampled | (col("doc_id") == col("centre")))
            .withColumn(
                "block", floor(least(sample_rank, lit(count - 1)) / col("side"))
            )
        )
        return save(self.scratch, candidates, self.bound)

    def pivot_pairs(self, members: DataFrame) -> DataFrame:
        """Pair each pivot with members of other classes that pass the odds and signature filters.

        Large buckets are salted to limit skew, with their pivots replicated to every salt value.
        Similar documents share many buckets, so a pair is emitted only for its lowest bucket key.
        """
        members = members.join(self._long_signatures(members), "doc_id")
        n_salts = ceil(col("size") / _MEMBERS_PER_PART)
        pivot_cols = [
            f"{name} AS pivot_{name}"
            for name in ("class_id", "odds", "bands", "signature")
        ]
        pivots = (
            members.filter("is_pivot")
            .withColumn("part", explode(sequence(lit(0), n_salts - 1)))
            .selectExpr("bucket", "part", "block", "doc_id AS pivot", *pivot_cols)
        )
        mismatches = expr(
            f"""aggregate(zip_with(signature, pivot_signature, (a, b) -> a ^ b), 0,
                (total, bits) -> total + bit_count((bits | bits >> 1) & {int("01" * 32, 2)}))"""
        )
        # Two-bit registers holding different shingles still collide with probability 1/4.
        expected = _LONG_SIGNATURE_REGISTERS * (
            p_mismatch := 0.75 * (1 - self.similarity.threshold)
        )
        return (
            members.drop("block")
            .withColumn("part", pmod(xxhash64("doc_id"), n_salts))
            .join(pivots, ["bucket", "part"])
            .filter("class_id <> pivot_class_id AND (doc_id > pivot OR NOT is_pivot)")
            .filter(col("odds") + col("pivot_odds") <= self.most_odds)
            .filter("bucket = array_min(array_intersect(bands, pivot_bands))")
            .filter(
                mismatches
                <= expected + _STANDARD_ERRORS * (expected * (1 - p_mismatch)) ** 0.5
            )
            .select("doc_id", "pivot", _assign_tile(col("block")))
        )

    def _long_signatures(self, members: DataFrame) -> DataFrame:
        shingle_size = self.similarity.shingle_words

        def compute_long_signatures(texts: pa.Array) -> pa.Array:
            packed = pack_two_bit_signatures(
                compute_signatures(
                    Shingles.of(texts, shingle_size), _LONG_SIGNATURE_REGISTERS
                )
            )
            return to_list_array(np.full(len(texts), packed.shape[1]), packed.ravel())

        signature = make_text_udf(
            compute_long_signatures, "array<long>", _LONG_SIGNATURE_SLICE_BYTES
        )("text")
        columns = "doc_id", _lsh_bands(self.similarity), signature.alias("signature")
        return save(self.scratch, self._texts_of(members).select(*columns))

    def _texts_of(self, members: DataFrame) -> DataFrame:
        ids = self._lookup(members.select("doc_id").distinct())
        return self.texts.join(ids, "doc_id", "left_semi")

    def _private_odds(self, members: DataFrame) -> DataFrame:
        shingle_size = self.similarity.shingle_words

        def explode_shingles(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in iter_text_slices(batches):
                shingles = Shingles.of(batch["text"], shingle_size)
                ids = batch["doc_id"].take(shingles.owners)
                keys = shingles.keys.view(np.int64)
                yield pa.record_batch(
                    {"doc_id": ids, "shingle": keys, "weight": shingles.weights}
                )

        return (
            self._texts_of(members)
            .mapInArrow(explode_shingles, "doc_id long, shingle long, weight double")
            .groupBy("shingle")
            .agg(
                F.count("*").alias("holders"),
                F.min("doc_id").alias("doc_id"),
                F.min("weight").alias("own"),
            )
            .filter("holders = 1")
            .groupBy("doc_id")
            .agg(
                expr(
                    f"sum(own) / greatest(1 - sum(own), {_ROUNDING_TOLERANCE}) AS odds"
                )
            )
            .join(
                self.texts.groupBy("doc_id").count().filter("count > 1"),
                "doc_id",
                "left_anti",
            )
        )

    def _lookup(self, df: DataFrame) -> DataFrame:
        return broadcast_if_small(save(self.scratch, df, self.bound))


def _find_spanning_edges(
    tile: pa.StructArray, config: SimilarityConfig
) -> Iterator[tuple[int, int]]:
    """Yield the edges of a spanning forest over the similar pairs in one tile."""
    ids = tile.field("doc_id").to_numpy()
    shingles = Shingles.of(tile.field("text"), config.shingle_words)
    unique_indices, shingle_ids = distinct(shingles.keys)
    doc_slices = [
        slice(*bounds) for bounds in zip(shingles.bounds, shingles.bounds[1:])
    ]
    is_empty = np.diff(shingles.bounds) == 0
    components = ids.copy()
    threshold = config.threshold - _ROUNDING_TOLERANCE
    for pivot, partners in enumerate(tile.field("partners").to_pylist()):
        if not partners:
            continue
        weight_by_shingle = np.zeros(len(unique_indices))
        weight_by_shingle[shingle_ids[doc_slices[pivot]]] = shingles.weights[
            doc_slices[pivot]
        ]
        pivot_weights = weight_by_shingle[shingle_ids]
        # The shared-shingle weights of the pivot (x) and the other text (y) bound the similarity.
        x_mass = np.bincount(shingles.owners, pivot_weights, len(ids))
        y_mass = np.bincount(
            shingles.owners, shingles.weights * (pivot_weights > 0), len(ids)
        )
        may_match = (x_mass > 0) & (
            x_mass * y_mass >= threshold * (x_mass + y_mass - x_mass * y_mass)
        )
        is_candidate = np.isin(ids, partners) & (
            is_empty if is_empty[pivot] else may_match
        )
        for other in np.flatnonzero(is_candidate):
            if components[other] == components[pivot]:
                continue
            x = pivot_weights[doc_slices[other]]
            y = shingles.weights[doc_slices[other]]
            if is_empty[pivot] or probability_jaccard(x[x > 0], y[x > 0]) >= threshold:
                components[components == components[other]] = components[pivot]
                yield ids[pivot], ids[other]
