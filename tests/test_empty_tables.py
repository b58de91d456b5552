"""Run every query on empty tables, checking its schema and that no plan has a scaling bottleneck."""

import re
import threading
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from tests.support.ahead import computed_ahead
from wattledger.plans.catalog import QUERIES

RESULT_COLUMNS_PATH = Path(__file__).parent / "support" / "result_columns.txt"
EXPECTED_COLUMNS = dict(
    line.split(": ") for line in RESULT_COLUMNS_PATH.read_text().splitlines()
)


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def results(request, spark, empty_dir):
    """Yield futures for each query's result and physical plans, including intermediate writes."""
    thread_state = threading.local()
    original_init = DataFrameWriter.__init__

    def init_and_record_plan(writer, df):
        getattr(thread_state, "plans", []).append(get_physical_plan(df))
        original_init(writer, df)

    def run_query(name):
        thread_state.plans = []
        result_df = QUERIES[name](spark, empty_dir)
        return result_df, [*thread_state.plans, get_physical_plan(result_df)]

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "__init__", init_and_record_plan)
        with computed_ahead(request, run_query) as futures:
            yield futures


@pytest.mark.parametrize("name", QUERIES)
def test_query_on_empty_tables(request, results, name):
    result_df, plans = results[request.node.name].result()
    assert len(plans) > 1 or not name.endswith(("load", "backfill", "run"))
    assert not re.search(
        "SinglePartition|Cartesian|NestedLoop|BatchEvalPython", "".join(plans)
    )
    assert result_df.collect() == []
    if name in EXPECTED_COLUMNS:
        assert ", ".join(map(" ".join, result_df.dtypes)) == EXPECTED_COLUMNS[name]


def test_expected_columns_reference_known_queries():
    assert set(EXPECTED_COLUMNS) <= set(QUERIES)
