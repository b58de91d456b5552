"""Test each stage of the corpus pipeline, including on edge-case rows."""

import numpy as np
import pytest

import corpus_pipeline
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_df,
    generate_text,
    add_conflicting_columns,
)
from tests.support.compare import values

DOCUMENT_SCHEMA = "doc_id long, text string, lang string"
PASSAGE = generate_text("passage", 60)
ITEM = generate_text("item", 20)

# These edge-case rows match none of the training languages, so they may score above or below
# the filter threshold.
UNDETERMINED_LANGUAGE_IDS = {8, 9}

ROWS = [(doc_id, text, None) for doc_id, text in EDGE_CASE_ROWS] + [
    (20, f"{generate_text(20, 60)} {generate_text(20, 60, 'zö')}", None),
    (21, generate_text(21, 200), "ka"),
    (22, generate_text(21, 195), "ka"),
    (23, f"{generate_text(23, 90)} one {PASSAGE}", "ka"),
    (24, f"{generate_text(24, 90)} two {PASSAGE}", "ka"),
    (25, f"{generate_text(25, 90)} {ITEM}", "ka"),
    (26, generate_text(26, 300, "zö"), "zö"),
]


@pytest.fixture
def folder(spark, tmp_path):
    benchmark = create_df(spark, [(1, ITEM)], "item_id long, text string")
    benchmark.write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_stages_drop_expected_rows_and_preserve_schema(spark, space, folder):
    docs = input_df = space.materialize(
        add_conflicting_columns(create_df(spark, ROWS, DOCUMENT_SCHEMA))
    )
    dropped_ids_by_stage = [{1, 2, 3, 4, 20}, {6, 22}, set(), {25}]
    for (_, stage), expected in zip(corpus_pipeline.STAGES, dropped_ids_by_stage):
        previous_df = docs
        docs = space.materialize(stage(spark, docs, folder))
        dropped = set(values(previous_df, "doc_id")) - set(values(docs, "doc_id"))
        assert {doc_id for (doc_id,) in dropped} - UNDETERMINED_LANGUAGE_IDS == expected
        assert docs.dtypes == input_df.dtypes
    encoded = corpus_pipeline.STAGES[-1][1](spark, docs, folder).collect()
    assert all(row.round_trips for row in encoded)
    assert all(
        len(np.frombuffer(row.token_ids, "<u4")) == row.n_tokens > 0 for row in encoded
    )
    text_by_id = {row.doc_id: row.text for row in encoded}
    assert len(text_by_id) == len(encoded)
    assert (
        text_by_id[23].endswith(PASSAGE)
        and text_by_id[24] == f"{generate_text(24, 90)} two "
    )


def test_pipeline_handles_empty_corpus(spark, folder):
    create_df(spark, [], DOCUMENT_SCHEMA).write.parquet(f"{folder}/documents.parquet")
    encoded_df = corpus_pipeline.run(spark, folder)
    assert encoded_df.isEmpty() and "token_ids" in encoded_df.columns
