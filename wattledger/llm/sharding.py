"""Size-balanced sharding that co-locates linked documents, using balanced label propagation.

See Ugander and Backstrom, "Balanced label propagation for partitioning massive graphs" (2013).
Linked documents start in random shards, and each iteration proposes moving them to the shard with
most of their links. A move is accepted if it is offset by as many bytes proposed in the opposite
direction, or if the target has spare capacity. Unlinked documents then even out the shard sizes.

All steps are DataFrame joins, aggregates or bounded windows. Only one total per shard is collected.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    crc32,
    desc,
    expr,
    floor,
    greatest,
    least,
    length,
    lit,
    log2,
    pmod,
    size,
    struct,
    when,
    xxhash64,
)

from wattledger.llm.joins import broadcast_if_small, lookup_join
from wattledger.llm.steps import select_id_and_text, save, uniform, temp_column_name
from wattledger.storage import Workspace, scratch_space

ROW_OVERHEAD_BYTES = 16

# Moves are accepted in hash buckets: this many per source, target and level of gain per byte.
_LOTS = 32
# Size class bounds, as multiples of the mean size. Larger unlinked documents are assigned first.
_SIZE_CLASSES = (float("inf"), 2.0, 0.5, 0.0)


def assign_shards(
    docs: DataFrame,
    num_shards: int,
    links: DataFrame | None = None,
    iterations: int = 6,
) -> DataFrame:
    """Return each row's ``doc_id``, ``size``, ``text_crc32``, ``shard`` and dense 0-based ``slot``.

    ``links`` holds undirected edges as ``source``, ``target`` and an optional ``weight``; links to
    null or unknown ids are ignored. By default, identical texts are linked. Balance takes priority:
    a group larger than a shard is split. ``size`` is the text's UTF-8 byte length plus 16. Shard
    sizes differ by at most about one small document, unless a single text exceeds shard capacity.

    A null text has size 16, a null checksum and no links. Rows with the same ``doc_id``, including
    null, are assigned as one document. Ties are broken by a hash of the id, so the result is
    deterministic. Empty input gives empty output.
    """
    spark = docs.sparkSession
    text_bytes = col("text").cast("binary")
    doc_metadata = select_id_and_text(docs).select(
        "doc_id",
        (coalesce(length(text_bytes), lit(0)).cast("long") + ROW_OVERHEAD_BYTES).alias(
            "size"
        ),
        crc32(text_bytes).alias("text_crc32"),
        xxhash64(text_bytes).alias("text_hash"),
    )
    with scratch_space(spark) as scratch:
        rows = save(scratch, doc_metadata)
        row_count, total_bytes = rows.agg(
            F.count("*"), coalesce(F.sum("size"), lit(0))
        ).first()
        partitioner = _ShardPartitioner(scratch, num_shards, row_count, total_bytes)
        nodes = partitioner.keep(
            rows.groupBy("doc_id").agg(F.sum("size").alias("size"))
        )
        edges = _build_edges(partitioner.copy_links(rows) if links is None else links)
        labels = partitioner.propagate(nodes, save(scratch, edges), iterations)
        assignments = partitioner.fill_up(
            labels, nodes.join(partitioner.lookup(labels), "doc_id", "left_anti")
        )
        assignments = partitioner.lookup(
            assignments.selectExpr("doc_id AS placed_id", "shard")
        )
        sharded = partitioner.keep(rows.join(assignments, expr("doc_id <=> placed_id")))
        with_slots = partitioner.with_running_total(
            sharded, ["shard"], lit(1), "slot", "text_hash"
        )
        result = with_slots.select("doc_id", "size", "text_crc32", "shard", "slot")
        return save(Workspace.fresh(spark, "shards"), result, row_count)


def write_shards(docs: DataFrame, assignments: DataFrame, path: str) -> None:
    """Write ``docs`` to a new Parquet directory, partitioned by their shard in ``assignments``."""
    join_key = temp_column_name()
    shard_lookup = assignments.select(col("doc_id").alias(join_key), "shard").distinct()
    sharded = (
        docs.drop("shard")
        .join(shard_lookup, col("doc_id").eqNullSafe(col(join_key)))
        .drop(join_key)
    )
    sharded.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)


def _build_edges(links: DataFrame) -> DataFrame:
    weight_expr = "coalesce(double(weight), 1D)" if "weight" in links.columns else "1D"
    endpoints = {name: col(name).cast("long") for name in ("source", "target")}
    valid_links = links.withColumns(endpoints).filter("source <> target")
    return valid_links.selectExpr(
        "stack(2, source, target, target, source) AS (doc_id, other)",
        f"{weight_expr} AS weight",
    )


class _ShardPartitioner:
    """Partitions ``count`` rows totalling ``total_bytes``. A label is a node with its ``shard``."""

    def __init__(
        self, scratch: Workspace, num_shards: int, count: int, total_bytes: int
    ):
        self.scratch = scratch
        self.shards = num_shards
        self.count = count
        self.total = total_bytes
        self.capacity = total_bytes / num_shards

    def keep(self, rows: DataFrame) -> DataFrame:
        return save(self.scratch, rows, self.count)

    def lookup(self, rows: DataFrame) -> DataFrame:
        return broadcast_if_small(rows, self.count)

    def loads(self, labels: DataFrame) -> list[int]:
        bytes_by_shard = dict(labels.groupBy("shard").agg(F.sum("size")).collect())
        return [bytes_by_shard.get(shard, 0) for shard in range(self.shards)]

    def copy_links(self, rows: DataFrame) -> DataFrame:
        """Link identical texts to their smallest ``doc_id``, with equal total weight per group."""
        fingerprint_cols = ["size", "text_crc32", "text_hash"]
        groups = rows.groupBy(fingerprint_cols).agg(
            F.min("doc_id").alias("target"), F.count("*").alias("copies")
        )
        duplicates = self.keep(groups.filter("copies > 1"))
        members = lookup_join(
            rows, duplicates, duplicates.drop("target"), "doc_id", at_most=self.count
        )
        return members.selectExpr(
            "doc_id AS source", "target", "1 / (copies - 1) AS weight"
        )

    def propagate(
        self, nodes: DataFrame, edges: DataFrame, iterations: int
    ) -> DataFrame:
        """Run label propagation and return labels for linked documents that fit shard capacity."""
        # Neighbours moving in the same iteration would just swap shards. So nodes with a smaller id
        # than all their neighbours, which are never adjacent, alternate iterations with the rest.
        node_stats = edges.groupBy("doc_id").agg(
            expr("int(doc_id < min(other)) AS turn"), F.count("*").alias("degree")
        )
        initial_shard = pmod(xxhash64("doc_id"), lit(self.shards)).cast("int")
        labels = self.keep(
            nodes.join(node_stats, "doc_id").withColumn("shard", initial_shard)
        )
        idle_iterations = 0
        for iteration in range(iterations):
            proposals = self.keep(self._wishes(labels, edges, iteration))
            accepted = self.keep(self._granted(proposals, self.loads(labels)))
            idle_iterations = idle_iterations + 1 if accepted.isEmpty() else 0
            if idle_iterations == 2:
                break
            if not idle_iterations:
                moves = proposals.join(self.lookup(accepted), accepted.columns)[
                    ["doc_id", "target"]
                ]
                updated = labels.join(self.lookup(moves), "doc_id", "left")
                updated = updated.withColumn("shard", coalesce("target", "shard"))
                labels = self.keep(updated.drop("target"))
        labels = labels.drop("turn", "degree")
        if max(self.loads(labels)) <= self.capacity:
            return labels
        with_offsets = self.with_running_total(labels, ["shard"], col("size"), "ahead")
        within_capacity = with_offsets.filter(
            col("ahead") + col("size") <= self.capacity
        )
        return self.keep(within_capacity.select(labels.columns))

    def fill_up(self, labels: DataFrame, unassigned: DataFrame) -> DataFrame:
        """Add labels for ``unassigned`` documents by water-filling the least-loaded shards."""
        mean_size = self.total / max(self.count, 1)
        loads = self.loads(labels)
        unassigned = self.keep(unassigned)
        for upper, lower in zip(_SIZE_CLASSES, _SIZE_CLASSES[1:]):
            class_docs = unassigned.filter(
                (col("size") >= lower * mean_size) & (col("size") / upper < mean_size)
            )
            if class_bytes := class_docs.agg(F.sum("size")).first()[0]:
                bounds = lit(
                    list(accumulate(_allocate_by_water_filling(loads, class_bytes)))[
                        :-1
                    ]
                ).cast("array<double>")
                midpoint = col("ahead") + col("size") / 2
                shard = size(F.filter(bounds, lambda bound: bound <= midpoint)).alias(
                    "shard"
                )
                with_offsets = self.with_running_total(
                    class_docs, [], col("size"), "ahead"
                )
                new_labels = self.keep(with_offsets.select("doc_id", "size", shard))
                labels = labels.unionByName(new_labels)
                loads = self.loads(labels)
        return labels

    def with_running_total(
        self,
        rows: DataFrame,
        group_cols: list[str],
        value: Column,
        name: str,
        *tiebreakers: str,
    ) -> DataFrame:
        """Add an exclusive running sum of ``value`` per group, in a fixed pseudorandom order.

        Rows are bucketed into ranges, so each window covers only one range or the range totals.
        """
        num_partitions = int(
            self.scratch.spark.conf.get("spark.sql.shuffle.partitions")
        )
        num_ranges = 16 * num_partitions // (self.shards if group_cols else 1) + 1
        sort_key = uniform("doc_id", lit(name))
        bucketed = rows.withColumns(
            {"range": floor(sort_key * num_ranges), "value": value}
        )
        range_window = Window.partitionBy(*group_cols or [lit(0)]).orderBy("range")
        range_totals = bucketed.groupBy(*group_cols, "range").agg(
            F.sum("value").alias("value")
        )
        offsets = range_totals.withColumn(
            "base", F.sum("value").over(range_window) - col("value")
        )
        row_window = (
            Window.partitionBy(*group_cols, "range")
            .orderBy(sort_key, "doc_id", *tiebreakers)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        return bucketed.join(
            broadcast(offsets.drop("value")), [*group_cols, "range"]
        ).withColumn(name, col("base") + F.sum("value").over(row_window) - col("value"))

    def _wishes(self, labels: DataFrame, edges: DataFrame, iteration: int) -> DataFrame:
        """Propose moves for this iteration's nodes that link more strongly to another shard."""
        active_nodes = labels.filter(col("turn") == iteration % 2).drop("turn")
        neighbours = labels.selectExpr("doc_id AS other", "shard AS target", "degree")
        for nodes, join_key, other_key in (
            (active_nodes, "doc_id", "other"),
            (neighbours, "other", "doc_id"),
        ):
            degrees = nodes.select(join_key, "degree")
            edges = lookup_join(
                edges, nodes.drop("degree"), degrees, other_key, at_most=self.count
            )
        shard_weights = (
            edges.groupBy("doc_id", "size", "shard", "target")
            .agg(F.sum("weight").cast("float").alias("pull"))
            .withColumn("tie", xxhash64("doc_id", "target"))
        )
        current_weight = F.sum(
            when(col("target") == col("shard"), col("pull")).otherwise(0)
        )
        best_moves = shard_weights.groupBy("doc_id", "size", "shard").agg(
            F.max(struct("pull", "tie", "target"))["target"].alias("target"),
            (F.max("pull") - current_weight).alias("gain"),
        )
        return best_moves.filter("gain > 0").withColumns(
            {
                "level": floor(log2(col("gain") / col("size"))),
                "lot": pmod(xxhash64("doc_id", lit(iteration)), lit(_LOTS)),
            }
        )

    def _granted(self, proposals: DataFrame, loads: Sequence[int]) -> DataFrame:
        """Accept buckets of moves in order of gain per byte, as swaps or into spare capacity."""
        bucket_cols = ["shard", "target", "level", "lot"]
        priority_order = [desc("level"), "size", "lot", "shard"]
        shard_pair = [least("shard", "target"), greatest("shard", "target")]
        pair_window = Window.partitionBy(*shard_pair)
        direction_window = Window.partitionBy(*shard_pair, "shard")
        reverse_bytes = F.sum("size").over(pair_window) - F.sum("size").over(
            direction_window
        )
        is_swap = (
            F.sum("size").over(direction_window.orderBy(*priority_order))
            <= reverse_bytes
        )
        unmatched_bytes = F.sum(when(~col("exchanged"), col("size")))
        target_window = Window.partitionBy("target").orderBy(*priority_order)
        spare_capacity = lit([self.capacity - load for load in loads])[col("target")]
        return (
            proposals.groupBy(bucket_cols)
            .agg(F.sum("size").alias("size"))
            .withColumn("exchanged", is_swap)
            .filter(col("exchanged") | (col("size") <= spare_capacity))
            .withColumn("fits", unmatched_bytes.over(target_window) <= spare_capacity)
            .filter("exchanged OR fits")
            .select(bucket_cols)
        )


def _allocate_by_water_filling(loads: Sequence[int], amount: int) -> list[float]:
    """Return each shard's share of ``amount``, raising the smallest loads to a common level."""
    cumulative_loads = accumulate(sorted(loads))
    level = min(
        (total + amount) / count
        for count, total in enumerate(cumulative_loads, start=1)
    )
    return [max(level - load, 0.0) for load in loads]
