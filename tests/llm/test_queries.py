"""Test queries on the sample tables: check schemas and compare rows with SQL or brute force."""

import hashlib
import re
import zlib

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.support.compare import assert_tables_equal, fetch_arrow_table, values
from wattledger.llm import queries, queries_sql


@pytest.fixture(scope="module")
def table(sample_dir):
    return lambda name: pq.read_table(f"{sample_dir}/{name}.parquet").to_pandas()


@pytest.fixture
def run(spark, sample_dir):
    def run_query(query, schema_prefix):
        result_df = query(spark, sample_dir)
        assert ", ".join(map(" ".join, result_df.dtypes)).startswith(schema_prefix)
        return result_df.toArrow()

    return run_query


def assign_folds(doc_ids, num_folds):
    return np.array(
        [zlib.crc32(str(doc_id).encode()) % num_folds for doc_id in doc_ids]
    )


def test_flags_documents_containing_benchmark_items(run, table):
    def normalize_texts(rows):
        return [
            (key, re.sub(r"[\W_]+", " ", f" {text.lower()} ")) for key, text in rows
        ]

    items = normalize_texts(table("benchmark").values)
    docs = normalize_texts(table("documents").values[:, :2])
    expected = {
        (doc_id, item_id)
        for doc_id, text in docs
        for item_id, item in items
        if item in text
    }
    actual = values(
        run(queries.benchmark_leaks, "doc_id bigint, item_id bigint, lcs_share double")
    )
    assert {row[:2] for row in actual if row[2] == 1} >= expected
    assert 0 < len(actual) <= 1.1 * len(expected)


def test_embedding_neighbours_meet_recall_target(run, table):
    schema = "query_id bigint, rank int, vec_id bigint, score double"
    actual = set(
        values(run(queries.embedding_neighbours, schema), "query_id", "vec_id")
    )
    vectors = table("embeddings")
    ids = vectors.vec_id.to_numpy()
    points = np.stack(vectors.embedding)
    expected = {
        (ids[i], neighbour_id)
        for i in np.flatnonzero(ids % 100 == 0)
        for neighbour_id in ids[
            np.linalg.norm(points - points[i], axis=1).argsort()[1:11]
        ]
    }
    assert len(actual) == len(expected) and len(actual & expected) >= 0.9 * len(
        expected
    )


def test_language_id_accuracy_on_held_out_documents(run, table):
    schema = "doc_id bigint, held_out boolean, lang_pred string, score double"
    predictions = (
        run(queries.document_languages, schema).to_pandas().merge(table("documents"))
    )
    assert (predictions.held_out == (assign_folds(predictions.doc_id, 4) == 2)).all()
    assert (predictions.lang == predictions.lang_pred)[
        predictions.held_out
    ].mean() > 0.98


def test_token_counts_match_across_tokenizers_and_ids_round_trip(run, table):
    round_trip = (
        "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string"
    )
    token_counts = "doc_id bigint, n_bytes bigint, n_tokens bigint, over_limit boolean"
    round_trip = run(queries.byte_bpe_round_trip, round_trip)
    token_counts = run(queries.token_counts, token_counts)
    assert values(round_trip, "doc_id", "n_tokens") == values(
        token_counts, "doc_id", "n_tokens"
    )
    texts = table("documents").values[:, :2]
    digests = sorted(
        (doc_id, hashlib.sha256(text.encode()).hexdigest()) for doc_id, text in texts
    )
    assert values(round_trip, "doc_id", "decoded_sha256") == digests


def test_archived_captures_match_reference_sql(run, table):
    schema = "page_id bigint, payload_bytes bigint, payload_digest string, record_type string"
    actual = run(queries.archived_captures, f"{schema}, refers_to bigint")
    with duckdb.connect() as connection:
        expected = fetch_arrow_table(
            connection.register("pages", table("pages")), queries_sql.PAGE_RECORDS
        )
    assert_tables_equal(actual.select(expected.column_names), expected)


def test_produces_forty_balanced_shards(run):
    schema = "doc_id bigint, size bigint, text_crc32 bigint, law string, shard int, slot bigint"
    assignments = run(queries.balanced_shards, f"{schema}, grown_shard int").to_pandas()
    shard_sizes = assignments.groupby("shard")["size"].sum()
    assert len(shard_sizes) == 40 and shard_sizes.max() < 1.05 * shard_sizes.min()


def test_language_model_outperforms_baseline_on_held_out_documents(run):
    count_columns = "n_tokens bigint, n_known bigint, train_tokens bigint"
    schema = f"doc_id bigint, held_out boolean, {count_columns}, base_score double, score double"
    scores = run(queries.language_model_scores, schema).to_pandas()
    assert (scores.held_out == (assign_folds(scores.doc_id, 10) == 0)).all()
    assert set(scores.train_tokens) == {scores.n_tokens[~scores.held_out].sum()}
    assert (
        scores.score[scores.held_out].sum()
        > 0.95 * scores.base_score[scores.held_out].sum()
    )
