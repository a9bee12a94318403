"""Build a capture index over WARC archives using an external merge sort.

Each archive produces runs of captures sorted by URL key and timestamp. The runs are range
partitioned on sampled splitters, and one task per key range merges its slices with a loser tree.
Splitters use the full sort key, so a heavily crawled URL is spread over several ranges.
"""

from __future__ import annotations

import bisect
import itertools
import math
import re
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from operator import itemgetter
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    lit,
    max_by,
    monotonically_increasing_id,
    pmod,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from notespan.llm import arrays
from notespan.llm.warc import WarcRecord, read_archive_files, open_archive, iter_records
from notespan.operators.joins import lookup
from notespan.sources.scratch import Workspace, materialize

_CAPTURE_TYPE = pa.struct(
    {
        "url_key": pa.string(),
        "timestamp": pa.string(),
        "record_id": pa.string(),
        "archive": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "payload_digest": pa.string(),
        "payload_bytes": pa.int64(),
        "page_id": pa.int64(),
        "refers_to": pa.int64(),
    }
)
_SORT_KEY = ("url_key", "timestamp", "record_id", "archive", "offset")

_RUN_SCHEMA = pa.schema({"captures": pa.list_(_CAPTURE_TYPE)})
_SLICE_SCHEMA = pa.schema(
    {"key_range": pa.int64(), "captures": pa.list_(_CAPTURE_TYPE)}
)
_POSITION_SCHEMA = pa.schema(
    {"key_range": pa.int64(), "position": pa.int64(), "visit": pa.int64()}
)
_MERGED_SCHEMA = pa.schema([*_CAPTURE_TYPE, *_POSITION_SCHEMA])

_RUN_CAPTURES = 20_000

_SAMPLES_PER_RANGE = 16

# Caps the number of splitters sent to each task. Past this limit, ranges get larger instead.
_MAX_RANGES = 200_000

_URL = re.compile(
    r"(?:([a-z][a-z0-9+.-]*)://)?(?:[^/?#@]*@)?([^/?#]*)([^?#]*)(?:\?([^#]*))?"
)
_DEFAULT_PORTS = {"http": ":80", "https": ":443"}


def url_key(url: str) -> str:
    """Return a SURT-style key (lowercased, host reversed) so that a site's pages sort together.

    Drops the scheme, user info, ``www.``, default port, trailing slash and fragment, and sorts the
    query: ``https://www.Example.org/a/?y=1&x=2#top`` becomes ``org,example)/a?x=2&y=1``.
    """
    scheme, authority, path, query = _URL.match(url.lower()).groups()
    host, colon, port = authority.removesuffix(
        _DEFAULT_PORTS.get(scheme, "")
    ).partition(":")
    labels = reversed(host.removeprefix("www.").rstrip(".").split("."))
    sorted_query = "?" + "&".join(sorted(query.split("&"))) if query else ""
    return f"{','.join(labels)}{colon}{port}){path.rstrip('/') or '/'}{sorted_query}"


def merge_runs(runs: Iterable[Iterable], key: Callable[[Any], Any]) -> Iterator:
    """Merge sorted runs with a loser tree. The merge is stable: ties go to the earlier run.

    Each internal node stores the loser of its comparison, so replacing the winner takes one
    comparison per level on the path from its leaf to the root.
    """
    iterators = [iter(run) for run in runs]

    def next_entry(run_index: int) -> tuple:
        for item in iterators[run_index]:
            return False, key(item), run_index, item
        return True, (), run_index, None

    num_runs = len(iterators)
    losers = [()] * num_runs
    winners = [()] * num_runs + [next_entry(i) for i in range(num_runs)]
    for node in reversed(range(1, num_runs)):
        winners[node], losers[node] = sorted(winners[2 * node : 2 * node + 2])

    winner = winners[1] if num_runs else (True,)
    while not winner[0]:
        _, _, run_index, item = winner
        yield item
        winner = next_entry(run_index)
        node = (num_runs + run_index) // 2
        while node:
            if losers[node] < winner:
                winner, losers[node] = losers[node], winner
            node //= 2


def build_capture_index(
    spark: SparkSession,
    path: str,
    captures_per_range: int = 50_000,
    *,
    foreign: bool = False,
) -> DataFrame:
    """Index a directory of archives, breaking ties on URL and timestamp (in seconds) by record id.

    An incomplete directory is rejected unless ``foreign`` is set; see `read_archive_files`. A
    directory with no records produces an empty index.

    Returns:
        One row per response or revisit record. ``position`` is its 0-based rank by ``url_key`` and
        ``timestamp``, and ``visit`` is its 1-based rank among the captures of that URL.
        ``archive``, ``offset`` and ``length`` locate the record. The other columns are
        ``record_id``, ``url``, ``record_type``, ``payload_digest``, ``payload_bytes``, ``page_id``
        and ``refers_to``, the page that holds a revisit's payload.
    """
    with Workspace() as workspace:
        archives = read_archive_files(spark, path, foreign)
        runs = workspace.store(
            archives.mapInArrow(_sorted_runs, from_arrow_schema(_RUN_SCHEMA))
        )
        split_runs = partial(
            _split_runs_by_range,
            splitters=_compute_range_boundaries(runs, captures_per_range),
        )
        slices = runs.mapInArrow(split_runs, from_arrow_schema(_SLICE_SCHEMA))
        merged = slices.groupBy("key_range").applyInArrow(
            _merge_range, from_arrow_schema(_MERGED_SCHEMA)
        )
        return _with_global_positions(materialize(merged))


def _sorted_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, content in zip(batch["path"].to_pylist(), batch["content"]):
            with open_archive(path, content) as archive:
                captures = (
                    _parse_capture(record, path.rpartition("/")[2])
                    for record in iter_records(archive)
                )
                for run in itertools.batched(captures, _RUN_CAPTURES):
                    yield pa.record_batch(
                        [[sorted(run, key=itemgetter(*_SORT_KEY))]], _RUN_SCHEMA
                    )


def _parse_capture(record: WarcRecord, archive: str) -> dict:
    url = record.headers["warc-target-uri"].strip("<>")
    return {
        "url_key": url_key(url),
        "timestamp": re.sub(r"\D", "", record.headers["warc-date"])[:14],
        "record_id": record.headers["warc-record-id"],
        "archive": archive,
        "offset": record.offset,
        "length": record.length,
        "url": url,
        "record_type": record.headers["warc-type"],
        "payload_digest": record.payload_digest(),
        "payload_bytes": record.payload_bytes(),
        "page_id": record.number("page-id"),
        "refers_to": record.number("refers-to-page-id"),
    }


def _sort_keys(captures: pa.StructArray) -> Iterator[tuple]:
    return zip(
        *(captures.field(name).to_numpy(zero_copy_only=False) for name in _SORT_KEY)
    )


def _compute_range_boundaries(runs: DataFrame, captures_per_range: int) -> list[tuple]:
    """Return evenly spaced keys from a sorted sample, to split captures into balanced ranges."""
    keys = runs.selectExpr("inline(captures)").select(*_SORT_KEY)
    range_size = max(captures_per_range, keys.count() / _MAX_RANGES)
    stride = math.ceil(range_size / _SAMPLES_PER_RANGE)
    sample = keys.where(pmod(xxhash64(*_SORT_KEY), stride) == 0).orderBy(*_SORT_KEY)
    boundaries = sample.where(
        monotonically_increasing_id() % math.ceil(range_size / stride) == 0
    )
    return sorted(map(tuple, boundaries.collect()))


def _split_runs_by_range(
    batches: Iterator[pa.RecordBatch], splitters: list[tuple]
) -> Iterator[pa.RecordBatch]:
    for run in (row.values for batch in batches for row in batch["captures"]):
        range_ids = np.array(
            [bisect.bisect(splitters, key) for key in _sort_keys(run)], np.int64
        )
        starts, sizes = arrays.find_runs(range_ids)
        yield pa.record_batch(
            [range_ids[starts], arrays.to_list_array(run, sizes)], _SLICE_SCHEMA
        )


def _merge_range(slices: pa.Table) -> pa.Table:
    """Merge a range's slices using only sort keys and row indices, keeping captures in Arrow."""
    capture_lists = slices["captures"].combine_chunks()
    captures = capture_lists.flatten()
    keys = list(_sort_keys(captures))
    offsets = arrays.sizes_to_offsets(capture_lists.value_lengths().to_numpy())
    merged = captures.take(
        list(merge_runs(map(range, offsets, offsets[1:]), keys.__getitem__))
    )

    starts, sizes = arrays.find_runs(
        merged.field("url_key").to_numpy(zero_copy_only=False)
    )
    key_range = np.full(len(merged), slices["key_range"][0].as_py())
    position_columns = (
        key_range,
        np.arange(len(merged)),
        arrays.concat_ranges(np.ones_like(starts), sizes),
    )
    return pa.table([*merged.flatten(), *position_columns], schema=_MERGED_SCHEMA)


def _with_global_positions(merged: DataFrame) -> DataFrame:
    """Offset each range's positions, and its first URL's visits, by the preceding ranges' counts."""
    range_stats = merged.groupBy("key_range").agg(
        count("*").alias("captures"),
        F.min("url_key").alias("first_url"),
        F.max("url_key").alias("last_url"),
        max_by("visit", "position").alias("last_visits"),
    )
    preceding_ranges = Window.orderBy("key_range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    range_stats = range_stats.withColumns(
        {
            "range_start": coalesce(F.sum("captures").over(preceding_ranges), lit(0)),
            "continues": F.max("last_url")
            .over(preceding_ranges)
            .eqNullSafe(col("first_url")),
        }
    )
    last_url_start = expr(
        "IF(continues AND first_url = last_url, NULL, range_start + captures - last_visits)"
    )
    visit_offset = when(
        col("continues"),
        col("range_start") - F.max(last_url_start).over(preceding_ranges),
    )
    range_stats = materialize(
        range_stats.select(
            "key_range",
            "captures",
            "range_start",
            "first_url",
            visit_offset.alias("carried"),
        )
    )
    counts = range_stats.select("key_range", "captures")
    return lookup(
        merged, range_stats, "key_range", spread_by="position", key_counts=counts
    ).selectExpr(
        "range_start + position AS position",
        "visit + IF(url_key = first_url, coalesce(carried, 0), 0) AS visit",
        *(field.name for field in _CAPTURE_TYPE),
    )
