"""Approximate nearest neighbour search using cross-polytope LSH, reranked by exact distance.

The index stores each vector with its bucket in every hash table and is never shuffled. Queries are
broadcast in blocks of bounded size, along with the buckets they probe. Each task computes distances
only for rows in those buckets and emits its top k per query. This handles skew: even a bucket or
vector that accounts for a third of the rows is spread across all tasks.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    desc,
    lit,
    pmod,
    posexplode,
    row_number,
    size,
    xxhash64,
)

from wattledger.llm.arrays import expand_counts, to_list_array
from wattledger.llm.batches import slice_bounds
from wattledger.llm.cross_polytope import CrossPolytopeLSH
from wattledger.llm.steps import save, uniform
from wattledger.storage import Workspace, scratch_space

_NEIGHBOURS_SCHEMA = "query_id long, rank int, vec_id long, score double"
_CANDIDATES_SCHEMA = "query_id long, vec_id long, score double"
_VALUES_PER_SLICE = 1 << 18
_PAIRS_PER_SLICE = 1 << 18


@dataclass(frozen=True)
class SearchConfig:
    """Search parameters, including the number of ``neighbours`` and of hash ``tables``.

    The probe count is doubled until a sample of ``tuning_queries`` queries reaches ``recall``
    against brute force. A query block holds about ``block_numbers`` probes and vector components.
    """

    neighbours: int = 10
    tables: int = 24
    recall: float = 0.96
    tuning_queries: int = 64
    block_numbers: int = 4_000_000


@dataclass(frozen=True)
class VectorIndex:
    """Indexed ``rows`` (``vec_id``, ``embedding``, ``buckets``) and their ``hashing`` scheme."""

    rows: DataFrame
    hashing: CrossPolytopeLSH


def find_nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Return approximate neighbours as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and ``embedding`` columns. The score is the Euclidean distance in
    double precision, ties go to the smaller ``vec_id``, and a query never matches its own id.
    Queries whose probes return too few rows fall back to brute force.

    A row is ignored if its id is null, or its vector is null, zero, has a null or non-finite
    component, or does not have the most common dimension. Duplicate ids count once, at their
    minimum distance. The result is empty if either input is empty.
    """
    spark = vectors.sparkSession
    with scratch_space(spark) as scratch:
        if (index := build_index(scratch, vectors, config.tables)) is None:
            return spark.createDataFrame([], _NEIGHBOURS_SCHEMA)
        valid_queries = _filter_valid_vectors(queries).where(
            size("embedding") == len(index.hashing.centre)
        )
        valid_queries = save(scratch, valid_queries.distinct())
        results = _search(
            scratch,
            index,
            valid_queries,
            tune_probes(index, valid_queries, config),
            config,
        )
        complete = results.where(col("rank") == config.neighbours).selectExpr(
            "query_id AS vec_id"
        )
        incomplete = save(scratch, valid_queries.join(complete, "vec_id", "left_anti"))
        if not incomplete.isEmpty():
            results = _rank_candidates(
                results.union(_search(scratch, index, incomplete, None, config)), config
            )
        return save(Workspace.fresh(spark, "neighbours"), results)


def build_index(
    workspace: Workspace, vectors: DataFrame, n_tables: int
) -> VectorIndex | None:
    """Build a mean-centred LSH index of the valid vectors, or return None if there are none."""
    valid_df = _filter_valid_vectors(vectors).withColumn("size", size("embedding"))
    modal_dim = valid_df.groupBy("size").count().orderBy(desc("count"), "size").first()
    if modal_dim is None:
        return None
    valid_df = valid_df.where(col("size") == modal_dim["size"]).drop("size")
    components = valid_df.select(posexplode("embedding"))
    means = (
        components.groupBy("pos").agg(F.sum(col("col") / modal_dim["count"])).collect()
    )
    lsh = CrossPolytopeLSH.around(
        np.array([mean for _, mean in sorted(means)]), n_tables
    )
    chunk_size = max(_VALUES_PER_SLICE // (lsh.axes * n_tables), 1)

    @arrow_udf("array<long>")
    def compute_buckets(embeddings: pa.Array) -> pa.Array:
        chunks = (
            embeddings.slice(start, chunk_size)
            for start in range(0, len(embeddings), chunk_size)
        )
        keys = np.concatenate([lsh.keys(_to_matrix(chunk)) for chunk in chunks])
        return to_list_array(np.full(len(embeddings), n_tables), keys.ravel())

    return VectorIndex(
        save(workspace, valid_df.withColumn("buckets", compute_buckets("embedding"))),
        lsh,
    )


def tune_probes(index: VectorIndex, queries: DataFrame, config: SearchConfig) -> int:
    """Return the fewest probes per table, a power of two, that reach target recall on a sample."""
    sample = (
        queries.orderBy(uniform("vec_id"), "embedding")
        .limit(config.tuning_queries)
        .toArrow()
    )
    if not len(sample):
        return 1
    ground_truth = _rank_candidates(
        _candidates(index, sample, config.neighbours), config
    )
    ground_truth = index.rows.select("vec_id", "buckets").join(
        broadcast(ground_truth), "vec_id"
    )
    expected = (
        ground_truth.groupBy("query_id", "vec_id")
        .agg(F.min("buckets").alias("buckets"))
        .toPandas()
    )
    vectors = dict(
        zip(
            sample["vec_id"].to_pylist(),
            _to_matrix(sample["embedding"].combine_chunks()),
        )
    )
    n_probes = 1
    while n_probes < index.hashing.buckets:
        hits = sum(
            np.isin(np.stack(buckets), index.hashing.probes(vectors[query], n_probes))
            .any(1)
            .sum()
            for query, buckets in expected.groupby("query_id")["buckets"]
        )
        if hits >= config.recall * len(expected):
            break
        n_probes *= 2
    return n_probes


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    return vectors.select(col("vec_id").cast("long"), "embedding").where(
        """vec_id IS NOT NULL AND exists(embedding, x -> x <> 0)
        AND forall(embedding, x -> abs(x) < double('infinity'))"""
    )


def _to_matrix(embeddings: pa.Array) -> np.ndarray:
    return np.asarray(embeddings.flatten(), np.float64).reshape(len(embeddings), -1)


def _search(
    scratch: Workspace,
    index: VectorIndex,
    queries: DataFrame,
    n_probes: int | None,
    config: SearchConfig,
) -> DataFrame:
    """Find and rank neighbours one query block at a time, by brute force if ``n_probes`` is None."""
    values_per_query = len(index.hashing.centre) + index.hashing.tables * (
        n_probes or 0
    )
    n_blocks = queries.count() * values_per_query // config.block_numbers + 1
    path = scratch.path(f"candidates-{n_probes}")
    if n_probes:
        queries = queries.withColumn("probed", _probe_buckets(index.hashing, n_probes))
    for block_id in range(n_blocks):
        block = queries.where(
            pmod(xxhash64("vec_id"), lit(n_blocks)) == block_id
        ).toArrow()
        _candidates(index, block, config.neighbours).write.mode("append").parquet(path)
    return save(
        scratch,
        _rank_candidates(
            scratch.spark.read.schema(_CANDIDATES_SCHEMA).parquet(path), config
        ),
    )


def _probe_buckets(lsh: CrossPolytopeLSH, n_probes: int) -> Column:
    """Return the buckets that each query probes across all hash tables."""

    @arrow_udf("array<long>")
    def compute_probes(embeddings: pa.Array) -> pa.Array:
        buckets = np.stack(
            [lsh.probes(vector, n_probes) for vector in _to_matrix(embeddings)]
        )
        return to_list_array(np.full(len(buckets), buckets.shape[1]), buckets.ravel())

    return compute_probes("embedding")


def _rank_candidates(candidates: DataFrame, config: SearchConfig) -> DataFrame:
    rank_window = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (
        candidates.groupBy("query_id", "vec_id")
        .agg(F.min("score").alias("score"))
        .select(
            "query_id", row_number().over(rank_window).alias("rank"), "vec_id", "score"
        )
        .where(col("rank") <= config.neighbours)
    )


def _candidates(index: VectorIndex, queries: pa.Table, k: int) -> DataFrame:
    """Return the ``k`` nearest rows per partition and query.

    Only the ``probed`` buckets are searched if that column is present; otherwise all rows are.
    """
    if not len(queries):
        return index.rows.sparkSession.createDataFrame([], _CANDIDATES_SCHEMA)
    vectors = _to_matrix(queries["embedding"].combine_chunks())
    probe_keys = None
    if "probed" in queries.column_names:
        buckets = (
            queries["probed"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(len(vectors), -1)
        )
        probe_keys = np.sort(
            buckets * len(vectors) + np.arange(len(vectors))[:, None], axis=None
        )
    block = _QueryBlock(queries["vec_id"].to_numpy(), vectors, probe_keys, k)
    return index.rows.mapInArrow(block.nearest, _CANDIDATES_SCHEMA)


@dataclass(frozen=True)
class _QueryBlock:
    """A block of queries. ``visits`` holds sorted probe keys, ``bucket * n_queries + query``."""

    ids: np.ndarray
    vectors: np.ndarray
    visits: np.ndarray | None
    count: int

    def nearest(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        n_unranked = 0
        kth_distance = np.full(len(self.ids), np.inf)
        for batch in batches:
            ids = batch["vec_id"].to_numpy()
            vectors = _to_matrix(batch["embedding"])
            for pairs in self._meetings(batch):
                rows, queries = np.divmod(pairs, len(self.ids))
                scores = self._distances(vectors, rows, queries)
                is_candidate = (scores <= kth_distance[queries]) & (
                    ids[rows] != self.ids[queries]
                )
                if is_candidate.any():
                    scored_pairs = {
                        "query": queries,
                        "vec_id": ids[rows],
                        "score": scores,
                    }
                    buffer.append(pd.DataFrame(scored_pairs)[is_candidate])
                    n_unranked += len(buffer[-1])
                # Ranking sorts the whole buffer, so wait for a full top-k's worth of new rows.
                if n_unranked >= self.count * len(self.ids):
                    buffer, n_unranked = [top_k := self._best(buffer)], 0
                    kth_nearest = top_k[top_k["place"] == self.count - 1]
                    kth_distance[kth_nearest["query"]] = kth_nearest["score"]
        if buffer:
            top_k = self._best(buffer)
            columns = [
                self.ids[top_k["query"]],
                top_k["vec_id"].to_numpy(),
                top_k["score"].to_numpy(),
            ]
            yield pa.record_batch(columns, names=["query_id", "vec_id", "score"])

    def _meetings(self, batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        """Yield chunks of ``row * n_queries + query`` for queries that probe a row's bucket."""
        n_queries = len(self.ids)
        if self.visits is None:
            for start in range(0, n_pairs := len(batch) * n_queries, _PAIRS_PER_SLICE):
                yield np.arange(start, min(start + _PAIRS_PER_SLICE, n_pairs))
            return
        buckets = (
            batch["buckets"].flatten().to_numpy().reshape(len(batch), -1) * n_queries
        )
        lower, upper = np.searchsorted(self.visits, [buckets, buckets + n_queries])
        query_counts = upper - lower
        for start, stop in slice_bounds(query_counts.sum(axis=1), _PAIRS_PER_SLICE):
            entries, offsets = expand_counts(query_counts[start:stop].ravel())
            queries = (
                self.visits[lower[start:stop].ravel()[entries] + offsets] % n_queries
            )
            yield pd.unique((start + entries // buckets.shape[1]) * n_queries + queries)

    def _distances(
        self, vectors: np.ndarray, rows: np.ndarray, queries: np.ndarray
    ) -> np.ndarray:
        scores = np.empty(len(rows))
        chunk_size = max(_VALUES_PER_SLICE // 4 // vectors.shape[1], 1)
        for start in range(0, len(rows), chunk_size):
            chunk = slice(start, start + chunk_size)
            diffs = vectors.take(rows[chunk], axis=0) - self.vectors.take(
                queries[chunk], axis=0
            )
            scores[chunk] = np.sqrt((diffs * diffs).sum(axis=1))
        return scores

    def _best(self, candidates: list[pd.DataFrame]) -> pd.DataFrame:
        """Return each query's ``count`` nearest ids, with their 0-based rank in ``place``."""
        ranked = pd.concat(candidates, ignore_index=True).sort_values(
            ["score", "vec_id"]
        )
        ranked = ranked.drop_duplicates(["query", "vec_id"])
        ranked = ranked.assign(place=ranked.groupby("query").cumcount())
        return ranked[ranked["place"] < self.count]
