"""Tests for WARC archive round trips and global ordering of the capture index."""

from __future__ import annotations

import collections
import datetime as dt
import gzip
import hashlib
import io
import random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from notespan.llm import captures, jobs, warc
from notespan.llm.captures import build_capture_index, merge_runs, url_key
from notespan.llm.cross_check import get_duckdb_query
from notespan.llm.warc import iter_records, write_archives
from notespan.sources.files import HadoopFolder
from tests.llm.support import (
    collect_sorted_tuples,
    create_df,
    read_rows,
    run_duckdb_query,
)

PAGES_SCHEMA = "page_id bigint, url string, html string"
CRAWL_TIMESTAMP = "2024-05-01T00:00:00Z"
ARCHIVE_BYTES = 10_000


@given(st.lists(st.lists(st.integers(0, 9)).map(sorted), max_size=12))
def test_loser_tree_merge_is_stable(runs):
    tagged_runs = [
        [(value, run_index) for value in run] for run_index, run in enumerate(runs)
    ]
    assert list(merge_runs(tagged_runs, lambda item: item[0])) == sorted(
        sum(tagged_runs, [])
    )


@pytest.mark.parametrize(
    "url, key",
    [
        ("https://www.Example.org/a/?y=1&x=2#top", "org,example)/a?x=2&y=1"),
        ("http://someone@example.org:80", "org,example)/"),
        ("https://m.example.org:8443/", "org,example,m:8443)/"),
        ("", ")/"),
    ],
)
def test_url_key_canonicalizes_url(url, key):
    assert url_key(url) == key


@pytest.fixture(scope="module")
def crawl(spark, tmp_path_factory):
    """Archive and index synthetic pages. A third share one URL; some mimic record boundaries."""
    rng = random.Random(12)
    start = dt.datetime(2024, 1, 1, tzinfo=dt.UTC)
    bodies = ["é" * 500, "é" * 499 + "x", "\r\n\r\nWARC/1.1\r\n\x00" * 99, "", None]
    pages = [
        (
            page_id,
            (
                "http://example.org/"
                if page_id % 3 == 0
                else f"https://s{page_id % 7}.example.org/{page_id % 11}"
            ),
            rng.choice([*bodies, f"<p>{page_id}</p>" * 200]),
            start + dt.timedelta(hours=rng.randrange(100)),
        )
        for page_id in range(300)
    ]
    pages += [
        (300, None, "a", None),
        (301, "http://example.org/é \r\nPage-ID: 1", "b", None),
    ]
    pages += [(302, "http://example.org/huge", "z" * (17 << 20), None)]
    path = tmp_path_factory.mktemp("crawl") / "archives"
    pages_df = create_df(spark, pages, f"{PAGES_SCHEMA}, captured_at timestamp")
    write_archives(pages_df, str(path), CRAWL_TIMESTAMP, archive_bytes=ARCHIVE_BYTES)
    index_df = build_capture_index(spark, str(path), captures_per_range=20).orderBy(
        "position"
    )
    return pages, path, index_df.collect()


def test_every_payload_can_be_fetched_by_its_index_entry(crawl):
    pages, path, index = crawl
    entries_by_page_id = {row.page_id: row for row in index}
    assert len(index) == len(entries_by_page_id) == len(pages)
    for page_id, _, html, captured_at in pages:
        payload = (html or "").encode()
        entry = entries_by_page_id[page_id]
        canonical_id = max(
            other_id
            for other_id, _, other_html, _ in pages
            if (other_html or "") == (html or "")
        )
        assert entry.refers_to == (
            canonical_id if len(payload) >= 1000 and canonical_id != page_id else None
        )
        assert entry.record_type == (
            "response" if entry.refers_to is None else "revisit"
        )
        assert entry.payload_digest == hashlib.sha1(payload).hexdigest()
        assert entry.payload_bytes == len(payload)
        assert entry.timestamp == (
            f"{captured_at:%Y%m%d%H%M%S}" if captured_at else "20240501000000"
        )
        response_entry = entries_by_page_id.get(entry.refers_to, entry)
        gzip_member = (path / response_entry.archive).read_bytes()[
            response_entry.offset :
        ][: response_entry.length]
        assert gzip.decompress(gzip_member).endswith(
            b"\r\n\r\n" + payload + b"\r\n\r\n"
        )


def test_captures_are_sorted_and_numbered_across_ranges(crawl):
    _, path, index = crawl
    assert len(list(path.glob("*.warc.gz"))) > 10
    assert [row.position for row in index] == list(range(len(index)))
    sort_keys = [(row.url_key, row.timestamp) for row in index]
    assert sort_keys == sorted(sort_keys)
    visit_counts = collections.Counter()
    for row in index:
        visit_counts[row.url_key] += 1
        assert row.visit == visit_counts[row.url_key]
    assert visit_counts["org,example)/"] == 100


def test_only_single_record_archives_exceed_size_limit(crawl):
    _, path, index = crawl
    sizes = {file.name: file.stat().st_size for file in path.glob("*.warc.gz")}
    assert [row.page_id for row in index if sizes[row.archive] > ARCHIVE_BYTES] == [302]


def test_large_external_archive_is_streamed(spark, crawl, tmp_path, monkeypatch):
    _, path, index = crawl
    monkeypatch.setattr(warc, "_INLINE_BYTES", ARCHIVE_BYTES)
    monkeypatch.setattr(captures, "_RUN_CAPTURES", 40)
    combined_archive = b"".join(file.read_bytes() for file in path.glob("*.warc.gz"))
    (tmp_path / "all in one.warc.gz").write_bytes(combined_archive)
    assert (
        warc.read_archive_files(spark, str(tmp_path), foreign=True).first().content
        is None
    )
    rebuilt_index = (
        build_capture_index(spark, str(tmp_path), foreign=True)
        .orderBy("position")
        .collect()
    )
    assert [row.record_id for row in rebuilt_index] == [row.record_id for row in index]


@pytest.mark.parametrize("failing", ["_WRITTEN", "c001", "_COMPLETE"])
def test_interrupted_write_is_unreadable_until_retry_completes(
    spark, tmp_path, monkeypatch, failing
):
    pages_df = create_df(
        spark, [(page_id, "u", str(page_id)) for page_id in range(250)], PAGES_SCHEMA
    )
    original_move = HadoopFolder.move

    def write_pages():
        write_archives(
            pages_df, f"{tmp_path}/a", CRAWL_TIMESTAMP, archive_bytes=ARCHIVE_BYTES
        )

    def move_or_fail(folder, name, new_name):
        if failing in new_name:
            raise InterruptedError("power cut")
        original_move(folder, name, new_name)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(HadoopFolder, "move", move_or_fail)
        write_pages()
    with pytest.raises(FileNotFoundError, match="not a complete"):
        build_capture_index(spark, f"{tmp_path}/a")
    write_pages()
    index = build_capture_index(spark, f"{tmp_path}/a").collect()
    assert sorted(row.page_id for row in index) == list(range(250))
    with pytest.raises(FileExistsError):
        write_pages()


def test_truncated_or_corrupt_record_raises(crawl):
    _, path, index = crawl
    entry = next(row for row in index if row.page_id == 300)
    gzip_member = (path / entry.archive).read_bytes()[entry.offset :][: entry.length]
    with pytest.raises(ValueError, match="cut off"):
        list(iter_records(io.BytesIO(gzip_member[:-5])))
    # The payload is corrupted on purpose.
    corrupt_member = gzip.compress(
        gzip.decompress(gzip_member).replace(b"\r\n\r\na\r\n", b"\r\n\r\nb\r\n")
    )
    with pytest.raises(ValueError, match="damaged"):
        next(iter_records(io.BytesIO(corrupt_member))).payload_digest()


def test_handles_duplicate_ids_null_ids_and_column_name_collisions(spark, tmp_path):
    rows = [(page_id, "u", "x" * 1000, 0, 0) for page_id in (2, 2, 1, None)]
    write_archives(
        create_df(spark, rows, f"{PAGES_SCHEMA}, content int, page int"),
        f"{tmp_path}/a",
        CRAWL_TIMESTAMP,
    )
    index_df = build_capture_index(spark, f"{tmp_path}/a").select(
        "page_id", "refers_to"
    )
    assert collect_sorted_tuples(index_df) == [(1, 2), (2, None), (2, None), (None, 2)]


def test_empty_input_produces_empty_index(spark, tmp_path):
    write_archives(create_df(spark, [], PAGES_SCHEMA), f"{tmp_path}/a", CRAWL_TIMESTAMP)
    assert build_capture_index(spark, f"{tmp_path}/a").collect() == []


def test_job_matches_python_and_duckdb_references(spark, folder):
    pages = sorted(
        (r["page_id"], (r["html"] or "").encode()) for r in read_rows(folder, "pages")
    )
    canonical_ids = {payload: page_id for page_id, payload in pages}
    expected = []
    for page_id, payload in pages:
        is_revisit = len(payload) >= 1000 and canonical_ids[payload] != page_id
        record_fields = (
            ("revisit", canonical_ids[payload]) if is_revisit else ("response", None)
        )
        expected.append(
            (page_id, len(payload), hashlib.sha1(payload).hexdigest(), *record_fields)
        )
    assert collect_sorted_tuples(jobs.warc_captures(spark, folder)) == sorted(
        expected, key=repr
    )
    assert run_duckdb_query(get_duckdb_query("warc_captures"), folder) == sorted(
        expected, key=repr
    )
