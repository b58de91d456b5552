"""Corpus operators exposed as ``(spark, data_dir)`` queries over full Parquet tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, lit, sha2

from wattledger.llm import byte_bpe, language_id, lm_scoring
from wattledger.llm.capture_index import build_capture_histories
from wattledger.llm.decontamination import find_leaks
from wattledger.llm.near_duplicates import cluster_near_duplicates
from wattledger.llm.neighbours import find_nearest_neighbours
from wattledger.llm.repeated_passages import remove_repeated_passages
from wattledger.llm.sharding import assign_shards
from wattledger.llm.steps import use_small_batches
from wattledger.llm.token_counts import count_tokens
from wattledger.llm.warc import write_archives
from wattledger.storage import Workspace

SHARDS = 40


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    use_small_batches(spark)
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match documents to the benchmark items they quote or paraphrase, with match evidence."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_leaks(docs, benchmark)


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten nearest neighbours of every hundredth embedding."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(embeddings, embeddings.filter("vec_id % 100 = 0"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and language spans, holding out 25% from training."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", _in_fold(2, of=4)
    )
    model = language_id.fit_language_id_model(docs.filter("NOT held_out"))
    predictions = language_id.identify_languages(
        docs.select("doc_id", "held_out", "text"), model
    )
    return predictions.drop("text")


def byte_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    return byte_bpe.round_trip(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_tokens",
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def archived_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write pages to new WARC archives and read back each record with its index position."""
    warc_dir = Workspace.fresh(spark, "archives").root
    captures = build_capture_histories(
        write_archives(read_table(spark, data_dir, "pages"), warc_dir)
    )
    record_cols = [
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
    ]
    return captures.select(*record_cols, "url_key", "position", "capture_number")


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 40 shards of near-equal byte size, co-locating identical texts."""
    assignments = assign_shards(read_table(spark, data_dir, "documents"), SHARDS)
    size_metric = lit("bytes").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return assignments.select(
        "doc_id", "size", "text_crc32", size_metric, "shard", "slot", grown_shard
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a cluster of exact and near duplicates."""
    return cluster_near_duplicates(read_table(spark, data_dir, "documents"))


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages that occur in an earlier document and report the removed spans."""
    docs = read_table(spark, data_dir, "documents")
    return remove_repeated_passages(docs.select("doc_id", "text"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability, holding out 10% from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(0, of=10)
    model = lm_scoring.fit_language_model(docs.filter(~held_out))
    return lm_scoring.score_documents(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.vocabulary.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds 1024 tokens."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return count_tokens(docs).drop("text")


def _in_fold(fold: int, of: int) -> Column:
    """Return whether ``doc_id`` hashes to ``fold`` among ``of`` folds. Null ids match no fold."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % of).eqNullSafe(fold)
