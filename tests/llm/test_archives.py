"""Test WARC round trips and capture index ordering, using synthetic pages."""

import base64
import collections
import gzip
import hashlib
import io

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import create_df, generate_text, add_conflicting_columns
from tests.support.compare import values
from wattledger.llm import warc
from wattledger.llm.capture_index import (
    build_capture_histories,
    loser_tree_merge,
    url_key,
)

PAGE_SCHEMA = "page_id long, url string, html string"


@given(st.lists(st.lists(st.integers(0, 20)).map(sorted), max_size=11))
@settings(deadline=None)
def test_loser_tree_merges_any_number_of_sorted_runs(runs):
    assert list(loser_tree_merge(runs)) == sorted(sum(runs, []))


@pytest.mark.parametrize(
    "url, key",
    [
        ("https://www.Example.org:443/a?z=1&b=2#top", "org,example)/a?b=2&z=1"),
        ("http://a.example.org:8080", "org,example,a:8080)/"),
        ("http://[broken/a b", "http://[broken/a%20b"),
        ("about:blank", "about:blank"),
    ],
)
def test_url_keys(url, key):
    assert url_key(url) == key


@pytest.mark.parametrize(
    "least, revisits", [(0, {None: 3, 1: 3, 4: 5}), (1, {None: 3, 1: 3})]
)
def test_edge_case_pages_round_trip(spark, tmp_path, least, revisits):
    duplicate_html = "<p>ñ</p>"
    warc_framing = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"
    rows = [
        (1, "http://a.test/\r\nX: y", duplicate_html),
        (3, None, duplicate_html),
        (3, None, duplicate_html),
        (None, "", duplicate_html),
    ]
    rows += [
        (4, "é", None),
        (5, "x", ""),
        (6, "x", warc_framing),
        (-7, "x", generate_text(0, 300_000)),
    ]
    manifest = warc.write_archives(
        add_conflicting_columns(create_df(spark, rows, PAGE_SCHEMA)),
        str(tmp_path),
        least,
    )
    payloads = [(page_id, (html or "").encode()) for page_id, _, html in rows]
    actual = values(warc.read_pages(manifest), "page_id", "payload")
    assert collections.Counter(actual) == collections.Counter(payloads)

    captures = build_capture_histories(manifest).collect()
    assert len(captures) == len(rows)
    for capture in captures:
        payload = dict(payloads)[capture.page_id]
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert (capture.payload_bytes, capture.payload_digest) == (len(payload), digest)
        assert capture.refers_to == revisits.get(capture.page_id)
        assert capture.record_type == (
            "revisit" if capture.page_id in revisits else "response"
        )
        gzip_member = (tmp_path / capture.file_name).read_bytes()[capture.offset :][
            : capture.length
        ]
        expected_body = b"" if capture.page_id in revisits else payload
        assert gzip.decompress(gzip_member).endswith(
            b"\r\n\r\n" + expected_body + b"\r\n\r\n"
        )


def test_histories_are_globally_sorted_when_url_spans_shards(spark, tmp_path):
    pages = spark.range(-100, 2900).selectExpr(
        "id AS page_id",
        "concat('http://www.site', if(id % 3 = 0, 5, pmod(id, 211)), '.test/') AS url",
        "string(id) AS html",
        "timestamp_seconds(pmod(id * 7919, 100) * 86400) AS fetched_at",
    )
    manifest = warc.write_archives(pages, str(tmp_path), file_bytes=50_000)
    assert manifest.count() > 16
    expected = []
    capture_counts = collections.Counter()
    keyed_rows = [
        (url_key(url), *rest)
        for url, *rest in values(pages, "url", "fetched_at", "page_id")
    ]
    for position, (key, fetched_at, page_id) in enumerate(sorted(keyed_rows)):
        capture_counts[key] += 1
        expected.append((position, key, fetched_at, page_id, capture_counts[key]))
    columns = ("position", "url_key", "captured_at", "page_id", "capture_number")
    assert (
        values(build_capture_histories(manifest, captures_per_shard=200), *columns)
        == expected
    )


def test_deduplicates_skewed_payloads(spark, tmp_path, as_if_large):
    pages = spark.range(60).selectExpr(
        "id AS page_id", "'x' AS url", "string(id > 1) AS html"
    )
    manifest = warc.write_archives(pages, str(tmp_path))
    records = [
        record for path, *_ in values(manifest) for record in warc.read_captures(path)
    ]
    assert {
        record.number("page-id") for record in records if record.kind == "response"
    } == {1, 59}
    expected = pages.selectExpr("page_id", "url", "binary(html)")
    assert values(warc.read_pages(manifest)) == values(expected)


def test_truncated_archive_raises():
    with pytest.raises(ValueError, match="ends inside"):
        list(warc._iter_gzip_members(io.BytesIO((gzip.compress(b"record") * 2)[:-3])))


def test_empty_input_produces_no_files_or_captures(spark, tmp_path):
    manifest = warc.write_archives(create_df(spark, [], PAGE_SCHEMA), str(tmp_path))
    assert manifest.isEmpty() and build_capture_histories(manifest).isEmpty()
