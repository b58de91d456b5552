"""Corpus preprocessing pipeline: language filtering, deduplication, decontamination, tokenization.

Each stage takes ``(spark, docs, sf_dir)``. Its output is written to shared storage and read back
by the next stage, so losing an executor only requires rerunning its tasks in the current stage.
All stages except the last preserve the input schema. See each stage's operator for how it handles
null, empty, very long and duplicate texts, and empty tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from wattledger.llm.batches import sanitize_utf8
from wattledger.llm.byte_bpe import round_trip
from wattledger.llm.decontamination import decontaminate
from wattledger.llm.language_id import fit_language_id_model, filter_by_language
from wattledger.llm.near_duplicates import drop_near_duplicates
from wattledger.llm.queries import read_table
from wattledger.llm.repeated_passages import deduplicate_passages
from wattledger.llm.steps import save, use_small_batches
from wattledger.storage import Workspace, scratch_space


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, has no letters, or has no dominant labelled language.

    The model is trained on the labelled rows and applied to all rows, including unlabelled ones.
    """
    use_small_batches(spark)
    return filter_by_language(docs, fit_language_id_model(docs))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop duplicate rows and exact or near-duplicate texts, keeping the lowest id per cluster."""
    use_small_batches(spark)
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep each long passage only in its first document, and drop documents left empty."""
    use_small_batches(spark)
    return deduplicate_passages(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that quote or paraphrase an item from the benchmark table in ``sf_dir``."""
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the text, adding ``token_ids``, ``n_tokens`` and ``round_trips``.

    ``round_trips`` is true if the ids decode back to the text. Null text is treated as empty.
    """
    use_small_batches(spark)
    decoded_df = round_trip(docs)
    original_bytes = coalesce(sanitize_utf8(), lit("")).cast("binary")
    return decoded_df.withColumn("round_trips", col("decoded") == original_bytes).drop(
        "decoded"
    )


STAGES = [
    ("language_id", filter_languages),
    ("near_dedup", drop_copies),
    ("substring_dedup", cut_repeated_passages),
    ("decontamination", drop_benchmark_leaks),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, retaining only the final stage's output."""
    *cleaning_stages, (_, final_stage) = STAGES
    docs = read_table(spark, sf_dir, "documents")
    with scratch_space(spark) as scratch:
        for _, stage in cleaning_stages:
            docs = save(scratch, stage(spark, docs, sf_dir))
        return save(Workspace.fresh(spark, "corpus"), final_stage(spark, docs, sf_dir))
