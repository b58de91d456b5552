"""Test that results are unchanged when tasks fail and are retried, as after executor loss."""

import multiprocessing
import os
from concurrent.futures import ProcessPoolExecutor

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import assert_true, java_method, lit

import corpus_pipeline
from tests.support.compare import assert_tables_equal
from wattledger.llm import queries
from wattledger.session import build_session

SHARED_SETTINGS = ("spark.sql.shuffle.partitions", "spark.driver.extraJavaOptions")


def dying_writer(rows):
    """Return a writer whose tasks fail on their first attempt, as soon as they compute a row."""
    # Spark includes the task index and attempt number in the thread name.
    thread = java_method(lit("java.lang.Thread"), lit("currentThread"))
    is_retry = ~thread.rlike(r"task \d+\.0 in stage")
    return DataFrameWriter(
        rows.filter(assert_true(is_retry, "lost on purpose").isNull())
    )


def run_with_losses(query, folder, settings):
    spark = build_session("local[*,2]", settings)
    spark.sparkContext.setLogLevel("OFF")
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(type(spark.range(0)), "write", property(dying_writer))
        return query(spark, folder).toArrow()


@pytest.fixture(scope="module")
def shared(tmp_path_factory):
    return tmp_path_factory.mktemp("lossy")


@pytest.fixture(scope="module")
def both_ways(spark, shared):
    """Yield a function that runs a query with and without injected task failures.

    Task retries can only be enabled on a new session, so the run with failures uses a subprocess.
    """
    sf_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    settings = {key: spark.conf.get(key) for key in SHARED_SETTINGS}
    settings["spark.checkpoint.dir"] = str(shared)
    with ProcessPoolExecutor(1, multiprocessing.get_context("spawn")) as pool:

        def run_with_and_without_failures(query):
            future = pool.submit(run_with_losses, query, sf_dir, settings)
            baseline = query(spark, sf_dir).toArrow()
            assert len(baseline)
            return future.result(), baseline

        yield run_with_and_without_failures


def test_task_failure_is_fatal_without_retries(spark, tmp_path):
    with pytest.raises(Exception, match="on purpose"):
        dying_writer(spark.range(1)).parquet(f"{tmp_path}/rows")


@pytest.mark.parametrize(
    "query",
    [
        corpus_pipeline.run,
        queries.embedding_neighbours,
        queries.balanced_shards,
        queries.language_model_scores,
    ],
)
def test_results_are_unchanged_after_task_retries(both_ways, query):
    assert_tables_equal(*both_ways(query))


def test_ignores_archives_from_failed_task_attempts(spark, both_ways, shared):
    assert_tables_equal(*both_ways(queries.archived_captures))
    (archive_dir,) = shared.glob("archives-*")
    manifest_count = spark.read.parquet(f"{archive_dir}/manifest").count()
    assert len(list(archive_dir.glob("pages-*.warc.gz"))) == 2 * manifest_count
