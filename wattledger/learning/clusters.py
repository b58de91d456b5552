"""Cluster plants into peer groups by their average daily generation profile."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_min,
    array_size,
    array_sort,
    col,
    collect_list,
    count,
    expr,
    from_json,
    get,
    lit,
    sqrt,
    struct,
    transform,
    zip_with,
)

from wattledger.functions.measures import mean
from wattledger.storage import Workspace

HOURS_PER_DAY = 24

Centroid = Sequence[float]


def compute_daily_profiles(generation: DataFrame) -> DataFrame:
    """Return each plant's mean output by hour of day, normalized by the maximum absolute value.

    Plants that are missing any of the 24 hours or never produced output are excluded.
    """
    max_abs_output = array_max(transform("means", lambda output: F.abs(output)))
    return (
        generation.filter("metered_output IS NOT NULL")
        .groupBy("plant_id", F.hour("interval_start").alias("hour"))
        .agg(count("*").alias("readings"), mean("metered_output").alias("output"))
        .groupBy("plant_id")
        .agg(
            F.sum("readings").alias("readings"),
            array_sort(collect_list(struct("hour", "output")))["output"].alias("means"),
        )
        .withColumn("largest", max_abs_output)
        .filter((array_size("means") == HOURS_PER_DAY) & (col("largest") > 0))
        .withColumn(
            "profile", transform("means", lambda output: output / col("largest"))
        )
        .select("plant_id", "readings", "profile")
    )


def cluster_plants(
    space: Workspace,
    generation: DataFrame,
    num_clusters: int = 4,
    tolerance: float = 0.01,
) -> DataFrame:
    """Run k-means on the daily profiles; return each plant's cluster and distance to its centroid.

    Each iteration is one aggregation that collects only the centroids. Iteration stops when every
    centroid moves less than half the ``tolerance``, so no other centroid can be closer to a plant
    than its own by more than ``tolerance``.
    """
    profiles = space.materialize(compute_daily_profiles(generation))
    centroids: list[Centroid] = []
    while True:
        centroids = _add_farthest_centroids(profiles, centroids, num_clusters)
        new_centroids = _compute_centroids(profiles, centroids)
        if len(new_centroids) == len(centroids) and all(
            math.dist(old, new) < tolerance / 2
            for old, new in zip(centroids, new_centroids)
        ):
            break
        centroids = new_centroids
    return profiles.withColumn("cluster_id", _nearest_centroid(centroids)).select(
        "plant_id",
        "readings",
        "cluster_id",
        get(_distances(new_centroids), "cluster_id").alias("distance"),
    )


def _add_farthest_centroids(
    profiles: DataFrame, centroids: list[Centroid], num_clusters: int
) -> list[Centroid]:
    """Repeatedly add the profile farthest from the existing centroids, up to ``num_clusters``."""
    centroids = list(centroids)
    while len(centroids) < num_clusters:
        min_distance = array_min(_distances(centroids)) if centroids else lit(1.0)
        farthest_expr = F.max(struct(min_distance.alias("gap"), "profile"))
        farthest = profiles.select(farthest_expr).first()[0]
        if farthest is None or math.isclose(farthest.gap, 0, abs_tol=1e-12):
            break
        centroids.append(farthest.profile)
    return centroids


def _compute_centroids(
    profiles: DataFrame, centroids: list[Centroid]
) -> list[Centroid]:
    """Return each non-empty cluster's mean profile. Decimal sums keep the result deterministic."""
    sum_exprs = ", ".join(
        f"sum(cast(profile[{hour}] AS decimal(18, 16)))"
        for hour in range(HOURS_PER_DAY)
    )
    cluster_totals = (
        profiles.groupBy(_nearest_centroid(centroids).alias("cluster_id"))
        .agg(count("*").alias("size"), expr(f"array({sum_exprs})").alias("sums"))
        .collect()
    )
    return [
        [float(value / size) for value in sums]
        for _, size, sums in sorted(cluster_totals)
    ]


def _nearest_centroid(centroids: list[Centroid]) -> Column:
    indexed_distances = transform(
        _distances(centroids), lambda distance, i: struct(distance, i.alias("at"))
    )
    return array_min(indexed_distances)["at"]


def _distances(centroids: list[Centroid]) -> Column:
    def euclidean_distance(centroid: Column) -> Column:
        squared_diffs = zip_with("profile", centroid, lambda x, y: F.pow(x - y, 2))
        return sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))

    return transform(
        from_json(lit(str(centroids)), "array<array<double>>"), euclidean_distance
    )
