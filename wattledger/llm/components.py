"""Join-based connected components, using Liu and Tarjan's simple concurrent labelling (2019)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, greatest, least, when

from wattledger.llm.joins import broadcast_if_small, lookup_join
from wattledger.llm.steps import save
from wattledger.storage import Workspace


def find_connected_components(scratch: Workspace, edge_list: DataFrame) -> DataFrame:
    """Label each ``doc_id`` with the smallest ID in its connected component, as ``class_id``.

    ``edge_list`` must have two columns. The smallest node of each component is omitted from the
    result. In each iteration, a node's edge to its smallest neighbour is shortcut to that node's
    smallest neighbour, and its other edges move to the smallest neighbours of their endpoints.
    Path lengths halve, the edge count never grows, and no task has to hold a whole component.
    """
    src, dst = edge_list.columns
    oriented = edge_list.select(greatest(src, dst), least(src, dst)).toDF(
        "node", "parent"
    )
    edges = save(scratch, oriented.filter("node <> parent"))
    max_rows, has_changes = edges.count(), True
    while max_rows and has_changes:
        min_parents = save(
            scratch, edges.groupBy("node").agg(F.min("parent").alias("least")), max_rows
        )
        joined = edges.join(broadcast_if_small(min_parents, max_rows), "node")
        child_counts = edges.groupBy("parent").count()
        joined = lookup_join(
            joined,
            min_parents.toDF("parent", "above"),
            child_counts,
            "node",
            "left",
            max_rows,
        )
        new_dst = coalesce("above", "parent")
        new_src = when(col("parent") == col("least"), col("node")).otherwise(
            col("least")
        )
        updated_edges = joined.filter(new_src != new_dst).select(
            greatest(new_src, new_dst).alias("node"),
            least(new_src, new_dst).alias("parent"),
            expr("parent <> least OR above IS NOT NULL").alias("changed"),
        )
        edges = save(scratch, updated_edges, max_rows)
        has_changes = not edges.filter("changed").isEmpty()
    components = edges.select(
        col("node").alias("doc_id"), col("parent").alias("class_id")
    )
    return broadcast_if_small(save(scratch, components.distinct(), max_rows), max_rows)
