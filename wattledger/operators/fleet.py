"""Salted joins that fan results out to plants when many share a node, desk or mail folder.

These joins have small inputs and large outputs, so Spark's skew handling, which is based on input
size, does not split them. Each key is therefore salted in proportion to its number of plants.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    explode,
    lit,
    pmod,
    sequence,
    unix_date,
    xxhash64,
)

_PLANTS_PER_SALT = 256
_SALTS_PER_PLANT = 16


def salted_join_plants(
    shared_df: DataFrame, plants: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Inner join ``plants`` to ``shared_df`` with salting, replicating only rows with hot keys."""
    salt_counts = _compute_salt_counts(plants, keys)
    exploded_salt = explode(sequence(lit(0), col("salts") - 1))
    replicated = (
        shared_df.join(salt_counts, list(keys))
        .withColumn("salt", exploded_salt)
        .drop("salts")
    )
    return (
        _with_salt(plants, salt_counts, keys)
        .join(replicated, [*keys, "salt"])
        .drop("salt")
    )


def group_plant_ids(plants: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Collect the ``plant_ids`` for each key into arrays of at most a few hundred.

    This lets a chain of downstream joins run once per group, with the ids exploded at the end.
    """
    salted = _with_salt(plants, _compute_salt_counts(plants, keys), keys)
    groups = salted.groupBy(*keys, "salt").agg(
        collect_list("plant_id").alias("plant_ids")
    )
    return groups.drop("salt")


def with_plant(rows: DataFrame, plants: DataFrame, *attributes: str) -> DataFrame:
    """Inner join plant ``attributes`` to ``rows``, salting by date to spread a plant over tasks."""
    exploded_salt = explode(sequence(lit(0), lit(_SALTS_PER_PLANT - 1))).alias("salt")
    salted = rows.withColumn(
        "salt", pmod(unix_date("report_date"), lit(_SALTS_PER_PLANT))
    )
    replicated = plants.select("plant_id", *attributes, exploded_salt)
    return salted.join(replicated, ["plant_id", "salt"]).drop("salt")


def _compute_salt_counts(plants: DataFrame, keys: Sequence[str]) -> DataFrame:
    return plants.groupBy(*keys).agg(ceil(count("*") / _PLANTS_PER_SALT).alias("salts"))


def _with_salt(
    plants: DataFrame, salt_counts: DataFrame, keys: Sequence[str]
) -> DataFrame:
    salt = pmod(xxhash64("plant_id"), "salts")
    return plants.join(salt_counts, list(keys)).withColumn("salt", salt).drop("salts")
