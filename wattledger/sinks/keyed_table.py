"""Primary-keyed tables in plain partitioned Parquet, with staging and crash-recoverable upserts."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, expr, lit
from pyspark.sql.types import StructType

from wattledger.operators.keys import require_primary_key, upsert_rows
from wattledger.schemas import STRING, schema
from wattledger.storage import (
    OWNER_MARKER,
    Workspace,
    exists,
    in_progress,
    list_folder,
    rename,
    require_owned_folder,
    touch,
)

PARTITION_COLUMN = "part"


@dataclass(frozen=True)
class TableSpec:
    """Schema, primary key and partitioning of a keyed table.

    ``partition`` is a SQL expression over the key columns, so a row never changes partition. It
    must have low cardinality, such as calendar weeks or hash buckets. If ``version`` columns are
    set, an existing row is replaced only by a row with an equal or higher version.
    """

    name: str
    schema: StructType
    keys: tuple[str, ...]
    partition: str
    version: tuple[str, ...] = ()


def partition_by_week(date_expr: str) -> str:
    """Return a weekly partition expression, so that a daily load rewrites only recent rows."""
    return f"trunc({date_expr}, 'week')"


def partition_by_hash(key: str, num_buckets: int = 32) -> str:
    """Return a hash partition expression, so that loading a few keys rewrites few rows."""
    return f"pmod(xxhash64({key}), {num_buckets})"


def partition_by_utc_week(timestamp_expr: str) -> str:
    """Apply ``partition_by_week`` to a timestamp's UTC date, ignoring the session time zone."""
    return partition_by_week(
        f"date_from_unix_date(int(unix_seconds({timestamp_expr}) div 86400))"
    )


def conform_to_schema(df: DataFrame, target_schema: StructType) -> DataFrame:
    """Select the columns of ``target_schema`` in order and cast them to their declared types."""
    return df.selectExpr(
        *(
            f"CAST(`{f.name}` AS {f.dataType.simpleString()}) AS `{f.name}`"
            for f in target_schema
        )
    )


def overwrite_staging_table(
    workspace: Workspace,
    name: str,
    df: DataFrame,
    target_schema: StructType,
    keys: Sequence[str],
) -> DataFrame:
    """Overwrite a staging table with ``df``, cast to ``target_schema``, and return the staged rows.

    Raises ``PrimaryKeyViolation`` on null or duplicate keys.
    """
    path = workspace.replaceable("staging", name)
    conform_to_schema(df, target_schema).write.mode("overwrite").parquet(path)
    staged_df = workspace.spark.read.schema(target_schema).parquet(path)
    require_primary_key(staged_df, keys)
    return staged_df


class KeyedTable:
    """A persistent table with one row per key, readable by any Parquet reader.

    Until the first write, reads return ``seed``, whose rows count as older than any incoming row.

    An update writes the affected partitions once, to a journal directory, and renames them into
    place. Opening the table completes any interrupted swap, which requires a file system with
    atomic directory renames. Replaced partitions are retained under ``superseded``.
    """

    def __init__(
        self, workspace: Workspace, spec: TableSpec, seed: DataFrame | None = None
    ) -> None:
        self.space, self.layout = workspace, spec
        self.path = workspace.table_path(spec.name)
        self._seed = seed
        self._journal = workspace.replaceable("journal", spec.name)
        self._creating_marker = f"{self._journal}.creating"
        self._swapping_marker = f"{self._journal}.swapping"
        self._partition = expr(spec.partition).cast(STRING)
        if self._is_created():
            require_owned_folder(workspace.spark, self.path)
        if exists(workspace.spark, self._swapping_marker):
            self._swap_in_journal()

    def read(self) -> DataFrame:
        """Return the table's current contents. Call this again after every write."""
        if self._is_created():
            return self._read_partitions().drop(PARTITION_COLUMN)
        null_columns = [
            lit(None).cast(f.dataType).alias(f.name) for f in self.layout.schema
        ]
        empty_df = self.space.spark.range(1).select(null_columns).limit(0)
        if self._seed is None:
            return empty_df
        return empty_df.unionByName(self._seed, allowMissingColumns=True)

    def read_around(self, df: DataFrame) -> DataFrame:
        """Read the partitions that the rows of ``df`` belong to, pruning the rest.

        Before the first write, this returns the entire seed.
        """
        if not self._is_created():
            return self.read()
        partition_values = df.select(collect_set(self._partition)).first()[0]
        existing_df = self._read_partitions()
        return existing_df.filter(col(PARTITION_COLUMN).isin(partition_values)).drop(
            PARTITION_COLUMN
        )

    def stage(self, df: DataFrame) -> DataFrame:
        """Write a batch to the staging table, validate its keys and return the staged rows."""
        spec = self.layout
        return overwrite_staging_table(
            self.space, spec.name, df, spec.schema, spec.keys
        )

    def staged(self) -> DataFrame:
        """Return the most recently staged batch."""
        path = self.space.path("staging", self.layout.name)
        return self.space.spark.read.schema(self.layout.schema).parquet(path)

    def upsert(self, df: DataFrame, *, in_key_order: bool = False) -> None:
        """Upsert ``df``, which must have unique keys. Matching rows are replaced in full.

        ``df`` is evaluated more than once, so stage or materialize it if it is expensive.
        ``in_key_order`` adds further evaluations, but merges and repartitions the table in one
        shuffle instead of two, which pays off when the existing rows are wide.
        """
        keys = self.layout.keys
        version_cols = self.layout.version if self._is_created() else ()
        updates_df = conform_to_schema(df, self.layout.schema)

        def merge(existing_df: DataFrame) -> DataFrame:
            if not in_key_order:
                return upsert_rows(existing_df, updates_df, keys, version_cols)
            target_df = self._with_partition(existing_df)
            source_df = self._with_partition(updates_df)
            return upsert_rows(
                target_df,
                source_df,
                (PARTITION_COLUMN, *keys),
                version_cols,
                in_key_order=True,
            )

        self.rewrite(updates_df, merge, laid_out=in_key_order)

    def rewrite(
        self,
        affected_df: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
        *,
        laid_out: bool = False,
    ) -> None:
        """Rewrite the partitions that ``affected_df`` maps to by applying ``transform`` to them.

        The transform must keep rows within those partitions and leave none of them empty. With
        ``laid_out``, its output must include the partition column and is written without another
        shuffle.
        """
        df = transform(self.read_around(affected_df))
        output_df = (
            df
            if laid_out
            else self._with_partition(df).hint("rebalance", PARTITION_COLUMN)
        )
        if self._is_created():
            _write_partitions(output_df, self._journal)
            self._swap_in_journal()
        else:
            with in_progress(self.space.spark, self._creating_marker):
                _write_partitions(output_df, self.path)
                touch(self.space.spark, f"{self.path}/{OWNER_MARKER}")

    def _with_partition(self, df: DataFrame) -> DataFrame:
        return conform_to_schema(df, self.layout.schema).withColumn(
            PARTITION_COLUMN, self._partition
        )

    def _swap_in_journal(self) -> None:
        spark = self.space.spark
        timestamp = f"{dt.datetime.now(dt.UTC):%Y%m%dT%H%M%S%f}"
        backup_path = self.space.path("superseded", self.layout.name, timestamp)
        existing_names = set(list_folder(spark, self.path))
        with in_progress(spark, self._swapping_marker):
            for name in list_folder(spark, self._journal):
                if name.startswith(f"{PARTITION_COLUMN}="):
                    if name in existing_names:
                        rename(spark, f"{self.path}/{name}", f"{backup_path}/{name}")
                    rename(spark, f"{self._journal}/{name}", f"{self.path}/{name}")

    def _is_created(self) -> bool:
        spark = self.space.spark
        return exists(spark, self.path) and not exists(spark, self._creating_marker)

    def _read_partitions(self) -> DataFrame:
        storage_schema = schema(self.layout.schema, **{PARTITION_COLUMN: STRING})
        return self.space.spark.read.schema(storage_schema).parquet(self.path)


def _write_partitions(df: DataFrame, path: str) -> None:
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.partitionBy(PARTITION_COLUMN).parquet(path)
