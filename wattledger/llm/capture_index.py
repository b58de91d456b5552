"""A globally sorted index of the captures in WARC archives, built by external merge sort.

Each archive produces a run of index lines, sorted within its task and stored in small blocks. A
sample of the blocks' first lines range-partitions the key space into shards of bounded size, even
within the history of one frequently captured URL. Each shard then merges its part of every run with
a loser tree, without re-sorting the lines.
"""

from __future__ import annotations

import bisect
import itertools
import json
import re
import urllib.parse
from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    from_json,
    lag,
    lit,
    row_number,
    struct,
    when,
)

from wattledger.llm.steps import save, uniform
from wattledger.llm.warc import WarcRecord, partition_archive_paths, read_captures
from wattledger.storage import Workspace, scratch_space

_BLOCK_SCHEMA = "run string, block int, lines array<string>"
_MERGED_SCHEMA = "shard int, place long, url_key string, turn long, line string"
_DETAILS_SCHEMA = (
    "page_id long, url string, captured_at timestamp, record_type string, payload_digest string, "
    "payload_bytes long, refers_to long, file_name string, offset long, length long"
)
_LINES_PER_RUN = 250_000
_LINES_PER_BLOCK = 32
_SHARDS_PER_RANGE = 32
_DEFAULT_PORTS = {"http": 80, "https": 443}


def build_capture_histories(
    manifest: DataFrame, captures_per_shard: int = 200_000
) -> DataFrame:
    """Read the archives in ``manifest`` and return one row per capture.

    ``position`` is the 0-based index ordered by ``url_key``, time and ``page_id`` (nulls first),
    and ``capture_number`` is the 1-based index within a key. The other columns hold the record's
    metadata and its location for random access. Captures are not deduplicated, and an empty
    manifest gives an empty result.
    """
    spark = manifest.sparkSession
    with scratch_space(spark) as scratch:
        blocks = save(
            scratch,
            partition_archive_paths(manifest).mapInArrow(
                _iter_sorted_runs, _BLOCK_SCHEMA
            ),
        )
        boundaries = _compute_shard_boundaries(blocks, captures_per_shard)

        def assign_shards(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return (_split_blocks(batch, boundaries) for batch in batches)

        parts = blocks.mapInArrow(assign_shards, f"{_BLOCK_SCHEMA}, shard int")
        merged = parts.groupBy("shard").applyInArrow(_merge_shard, _MERGED_SCHEMA)
        merged = save(Workspace.fresh(spark, "capture_index"), merged)
    prior_captures = when(col("url_key") == col("open_key"), col("carried")).otherwise(
        0
    )
    details = from_json(F.split("line", " ", 4)[3], _DETAILS_SCHEMA)
    return (
        merged.join(_compute_shard_offsets(merged), "shard")
        .withColumn("details", details)
        .select(
            (col("start") + col("place")).alias("position"),
            "url_key",
            (col("turn") + prior_captures).alias("capture_number"),
            "details.*",
        )
    )


def url_key(url: str) -> str:
    """Canonicalize a URL into a SURT-style sort key that groups captures by site and page.

    The host is reversed, the query sorted, and the scheme, ``www``, default port and fragment are
    dropped: ``https://www.Example.org/a?z=1&b=2#top`` gives ``org,example)/a?b=2&z=1``.
    """
    url = re.sub(r"[\x00-\x20]", lambda match: f"%{ord(match[0]):02x}", url.lower())
    try:
        parts = urllib.parse.urlsplit(url)
        port = (
            ""
            if parts.port in (None, _DEFAULT_PORTS.get(parts.scheme))
            else f":{parts.port}"
        )
    except ValueError:
        return url
    if not parts.hostname:
        return url
    host = ",".join(reversed(parts.hostname.removeprefix("www.").split(".")))
    query = "?" + "&".join(sorted(parts.query.split("&"))) if parts.query else ""
    return f"{host}{port}){parts.path or '/'}{query}"


def loser_tree_merge[Line](runs: Sequence[Iterable[Line]]) -> Iterator[Line]:
    """Perform a k-way merge of sorted runs, with one comparison per line per tree level.

    Each internal node stores the loser of its comparison, so the winner's successor is compared
    only with the losers on its path to the root. The merge is stable: ties are broken by run order.
    """
    iterators = [iter(run) for run in runs]

    def next_entry(run: int) -> tuple[bool, Line | None, int]:
        line = next(iterators[run], None)
        return line is None, line, run

    n_runs = len(iterators)
    winners = [None] * n_runs + [next_entry(run) for run in range(n_runs)]
    losers = [None] * n_runs
    for node in reversed(range(1, n_runs)):
        winners[node], losers[node] = sorted(winners[2 * node : 2 * node + 2])
    exhausted, line, run = winners[1] if n_runs else (True, None, 0)
    while not exhausted:
        yield line
        candidate = next_entry(run)
        node = (n_runs + run) // 2
        while node:
            if losers[node] < candidate:
                losers[node], candidate = candidate, losers[node]
            node //= 2
        exhausted, line, run = candidate


def _format_index_line(record: WarcRecord, path: str) -> str:
    """Format the URL key, timestamp and page ID as sortable text, followed by JSON details."""
    page_id = record.number("page-id")
    date = record.headers["warc-date"]
    details = {
        "page_id": page_id,
        "url": record.url,
        "captured_at": date,
        "record_type": record.kind,
        "payload_digest": record.payload_digest,
        "payload_bytes": record.payload_bytes,
        "refers_to": record.number("refers-to-page-id"),
        "file_name": path.rpartition("/")[2],
        "offset": record.offset,
        "length": record.length,
    }
    page_key = "-" if page_id is None else f"{page_id + (1 << 63):016x}"
    return " ".join(
        (url_key(record.url), re.sub(r"\D", "", date), page_key, json.dumps(details))
    )


def _iter_sorted_runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for path in (path for batch in batches for path in batch["path"].to_pylist()):
        lines = (_format_index_line(record, path) for record in read_captures(path))
        for run_idx, run in enumerate(itertools.batched(lines, _LINES_PER_RUN)):
            blocks = list(itertools.batched(sorted(run), _LINES_PER_BLOCK))
            run_ids = pa.repeat(f"{path}#{run_idx}", len(blocks))
            block_ids = pa.array(range(len(blocks)), pa.int32())
            yield pa.record_batch({"run": run_ids, "block": block_ids, "lines": blocks})


def _compute_shard_boundaries(blocks: DataFrame, captures_per_shard: int) -> list[str]:
    """Return the first line of every shard except the first.

    A small sample range-partitions the blocks' first lines. Tasks sort each range and select lines
    at a fixed stride, so shards are balanced and the driver collects only about one line per shard.
    """
    cores = blocks.sparkSession.sparkContext.defaultParallelism
    stride = max(
        min(captures_per_shard // _LINES_PER_BLOCK, -(-blocks.count() // cores)), 1
    )
    first_line = col("lines")[0].alias("line")
    sampled = blocks.filter(uniform("run", "block") * stride * _SHARDS_PER_RANGE < 1)
    bounds = sorted(line for (line,) in sampled.select(first_line).collect())

    @arrow_udf("int")
    def assign_range(lines: pa.Array) -> pa.Array:
        return pa.array(
            [bisect.bisect(bounds, line) for line in lines.to_pylist()], pa.int32()
        )

    partitioned = blocks.select(first_line).withColumn("range", assign_range("line"))
    position = row_number().over(Window.partitionBy("range").orderBy("line")) - 1
    boundaries = partitioned.withColumn("place", position).filter(
        col("place") % stride == 0
    )
    return sorted(line for (line,) in boundaries.select("line").collect())[1:]


def _split_blocks(batch: pa.RecordBatch, boundaries: list[str]) -> pa.RecordBatch:
    source_rows, shards, parts = [], [], []
    for row, lines in enumerate(batch["lines"].to_pylist()):
        for shard, part in itertools.groupby(
            lines, lambda line: bisect.bisect(boundaries, line)
        ):
            source_rows.append(row)
            shards.append(shard)
            parts.append(list(part))
    split = (
        batch.select(["run", "block"])
        .take(source_rows)
        .append_column("lines", pa.array(parts))
    )
    return split.append_column("shard", pa.array(shards, pa.int32()))


def _merge_shard(parts: pa.Table) -> pa.Table:
    parts = parts.sort_by([("run", "ascending"), ("block", "ascending")])
    runs: dict[str, list[str]] = {}
    for run, lines in zip(parts["run"].to_pylist(), parts["lines"].to_pylist()):
        runs.setdefault(run, []).extend(lines)
    lines = list(loser_tree_merge(list(runs.values())))
    keys = [line.partition(" ")[0] for line in lines]
    ranks = [
        rank
        for _, group in itertools.groupby(keys)
        for rank, _ in enumerate(group, start=1)
    ]
    shard = pa.repeat(parts["shard"][0], len(lines))
    positions = pa.array(range(len(lines)))
    return pa.table(
        dict(shard=shard, place=positions, url_key=keys, turn=ranks, line=lines)
    )


def _compute_shard_offsets(merged: DataFrame) -> DataFrame:
    """Return each shard's start offset, the last key before it and that key's running count."""
    by_shard = Window.partitionBy(lit(0)).orderBy("shard")
    shard_stats = merged.groupBy("shard").agg(
        count("*").alias("size"),
        F.max(struct("place", "url_key", "turn")).alias("last"),
    )
    running_count = F.sum("last.turn").over(
        Window.partitionBy("last.url_key").orderBy("shard")
    )
    return shard_stats.withColumn("so_far", running_count).select(
        "shard",
        (F.sum("size").over(by_shard) - col("size")).alias("start"),
        lag("last.url_key").over(by_shard).alias("open_key"),
        lag("so_far").over(by_shard).alias("carried"),
    )
