"""Tests for shard balance, completeness, slot numbering and co-location of linked documents."""

import random
import zlib
from collections import Counter

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_documents_df,
    create_df,
    create_edge_case_documents_df,
    generate_text,
)
from tests.support.compare import values
from wattledger.llm import sharding
from wattledger.llm.sharding import assign_shards, write_shards


def assert_contiguous_slots(assignments):
    for _, slots in assignments.groupby("shard").slot:
        assert sorted(slots) == list(range(len(slots)))


def assert_balanced_and_contiguous(assignments, num_shards):
    shard_sizes = assignments.groupby("shard")["size"].sum()
    assert shard_sizes.index.tolist() == list(range(num_shards))
    assert shard_sizes.max() - shard_sizes.min() <= 2 * assignments["size"].max()
    assert_contiguous_slots(assignments)


def test_colocates_duplicates_up_to_shard_capacity_without_python_udfs(
    spark, monkeypatch
):
    plans, save = [], sharding.save

    def save_spy(workspace, df, *args):
        plans.append(df._jdf.queryExecution().sparkPlan().toString())
        return save(workspace, df, *args)

    monkeypatch.setattr(sharding, "save", save_spy)
    texts = [generate_text(i, 5 + i % 90) for i in range(1000)]
    texts += [generate_text(i % 40, 5 + i % 40) for i in range(100)] + [
        generate_text("hot", 50)
    ] * 550
    assignments = (
        assign_shards(create_documents_df(spark, texts), 8).toArrow().to_pandas()
    )
    assert sorted(assignments.doc_id) == list(range(len(texts)))
    assert_balanced_and_contiguous(assignments, 8)
    shards_per_text = assignments.groupby("text_crc32").shard.nunique()
    assert shards_per_text[shards_per_text > 1].index.tolist() == [
        zlib.crc32(texts[-1].encode())
    ]
    assert not any(
        keyword in plan
        for plan in plans
        for keyword in ("Python", "Pandas", "Arrow", "RDD")
    )


def test_colocates_linked_documents_when_all_shards_are_full(spark, as_if_large):
    rng = random.Random(0)
    links = [
        (i, i // 10 * 10 + rng.randrange(10)) for i in range(1200) for _ in range(3)
    ]
    docs_df = create_documents_df(spark, [f"{i:050}" for i in range(1200)])
    links_df = create_df(
        spark, [*links, (0, None), (0, 99999)], "source long, target long"
    )
    assignments = assign_shards(docs_df, 4, links_df).toArrow().to_pandas()
    assert_balanced_and_contiguous(assignments, 4)
    shard_by_doc = dict(zip(assignments.doc_id, assignments.shard))
    assert sum(shard_by_doc[a] != shard_by_doc[b] for a, b in links) < 0.25 * len(links)


def test_assigns_all_edge_case_rows_independently_of_partitioning(
    spark, setting, tmp_path
):
    docs_df = create_edge_case_documents_df(spark)
    assignments_df = assign_shards(docs_df, 3)
    contents = [
        (doc_id, None if text is None else text.encode())
        for doc_id, text in EDGE_CASE_ROWS
    ]
    expected = [
        (
            (doc_id, 16, None)
            if content is None
            else (doc_id, len(content) + 16, zlib.crc32(content))
        )
        for doc_id, content in contents
    ]
    assert Counter(values(assignments_df, "doc_id", "size", "text_crc32")) == Counter(
        expected
    )
    assert_contiguous_slots(assignments_df.toArrow().to_pandas())
    setting("spark.sql.shuffle.partitions", "3")
    assert values(assign_shards(docs_df.repartition(2), 3)) == values(assignments_df)

    write_shards(docs_df, assignments_df, str(tmp_path / "shards"))
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert values(written_df, "doc_id", "shard") == values(
        assignments_df, "doc_id", "shard"
    )


def test_empty_input_returns_no_rows(spark):
    assert assign_shards(create_documents_df(spark, []), 3).isEmpty()
