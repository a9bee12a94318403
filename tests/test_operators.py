"""Test the generic operators against naive, non-scalable equivalents on data with hot keys."""

from __future__ import annotations

import random
from pathlib import Path

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, row_number, spark_partition_id, struct

from notespan.operators import graphs
from notespan.operators.graphs import connected_components, find_roots
from notespan.operators.joins import lookup, bloom_prefilter, bloom_anti_join
from notespan.operators.ranking import latest_per_key, with_rank
from notespan.operators.sequences import with_next_event, with_position, with_previous
from notespan.sources.files import HadoopFolder
from notespan.sources.scratch import Workspace
from tests.support import assert_same_rows


@pytest.fixture
def many_tasks(settings, monkeypatch):
    """Simulate large inputs by keeping small data in many partitions and disabling broadcasts."""
    monkeypatch.setattr("notespan.operators.joins.ROWS_PER_TASK", 50)
    settings(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "24",
        }
    )


def count_tasks_with_rows(df, condition: str) -> int:
    tagged_df = df.withColumn("task", spark_partition_id())
    return tagged_df.where(condition).select("task").distinct().count()


@pytest.mark.parametrize("size", [1, 20, 900])
def test_with_previous_matches_window_lag(spark, many_tasks, size):
    rng = random.Random(size)
    data = [
        (rng.choice([0, None, n % 50]), rng.randrange(3), n, rng.choice([n, None]))
        for n in range(size)
    ]
    df = spark.createDataFrame(data, "key int, time int, id int, value int")
    lag = F.lag(struct("value")).over(Window.partitionBy("key").orderBy("time", "id"))
    assert_same_rows(
        with_previous(df, ["key"], ["time", "id"], ["value"]),
        df.withColumn("previous", lag),
    )


def test_with_position_matches_zero_based_row_number(spark, many_tasks):
    df = spark.range(900).selectExpr(
        "sign(id % 3) * id % 50 AS key", "hash(id) AS time", "id"
    )
    row_index = row_number().over(Window.partitionBy("key").orderBy("time", "id")) - 1
    assert_same_rows(
        with_position(df, "key", ["time", "id"]), df.withColumn("n", row_index)
    )


def test_bloom_prefilter_keeps_all_matches_with_few_false_positives(spark):
    keys_df = spark.range(-5_000, 5_000, 10).selectExpr("int(id) AS id")
    result_ids = {
        row.id
        for row in bloom_prefilter(spark.range(-5_000, 50_000), keys_df, "id").collect()
    }
    assert result_ids >= set(range(-5_000, 5_000, 10)) and len(result_ids) < 1_020


def test_workspace_cleanup_deletes_only_its_own_tables(spark, tmp_path):
    with Workspace() as workspace:
        file, *_ = workspace.store(spark.range(3)).inputFiles()
        assert Path(file.removeprefix("file:")).exists()
    assert not Path(file.removeprefix("file:")).exists()
    with pytest.raises(PermissionError):
        HadoopFolder(spark, str(tmp_path)).discard()


@pytest.mark.parametrize("event_count", [0, 6, 400])
def test_with_next_event_returns_earliest_subsequent_event(
    spark, many_tasks, event_count
):
    rng = random.Random(event_count)
    probes, events = (
        [
            (rng.choice([0, 0, n % 9]), rng.choice([7, rng.randrange(60)]), n)
            for n in range(count)
        ]
        for count in (500, event_count)
    )
    result_df = with_next_event(
        spark.createDataFrame(probes, "key int, day int, id int"),
        spark.createDataFrame(events * 2, "key int, day int, event int"),
        "key",
        "day",
        ["id"],
    )
    expected = [
        (
            *p,
            min((e for e in events if e[0] == p[0] and e[1] > p[1]), default=[None])[
                -1
            ],
        )
        for p in probes
    ]
    assert_same_rows(result_df, expected)


def test_hot_key_with_identical_timestamps_is_distributed_across_tasks(
    spark, many_tasks
):
    df = spark.range(5000).selectExpr("1 AS key", "1 AS day", "id")
    events_df = spark.range(1).selectExpr("1 AS key", "2 AS day", "id AS event")
    lagged_df = with_previous(df, ["key"], ["day", "id"], ["id"])
    assert count_tasks_with_rows(lagged_df, "previous.id >= 0") > 10
    assert (
        count_tasks_with_rows(
            with_next_event(df, events_df, "key", "day", ["id"]), "event = 0"
        )
        > 10
    )


def simulate_shuffle_output_loss(spark) -> int:
    """Simulate executor loss by unregistering every other map output; return the number lost."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    tracker = spark_env.mapOutputTracker()
    block_manager_id = spark_env.blockManager().blockManagerId()
    shuffles = tracker.shuffleStatuses().values().toList().iterator()
    lost_count = 0
    while shuffles.hasNext():
        shuffle = shuffles.next()
        count_before = shuffle.numAvailableMapOutputs()
        for map_index in range(0, len(shuffle.mapStatuses()), 2):
            shuffle.removeMapOutput(map_index, block_manager_id)
        lost_count += count_before - shuffle.numAvailableMapOutputs()
    return lost_count


def test_sequence_operators_are_deterministic_after_shuffle_output_loss(
    spark, many_tasks
):
    df = spark.range(3000).selectExpr("id % 2 AS key", "hash(id) % 90 AS day", "id")
    events_df = df.where("id % 400 < 2").withColumnRenamed("id", "event")
    for result_df in (
        with_previous(df, ["key"], ["day", "id"], ["id"]),
        with_next_event(df, events_df, "key", "day", ["id"]),
    ):
        baseline = result_df.collect()
        assert simulate_shuffle_output_loss(spark) > 24
        assert_same_rows(result_df.collect(), baseline)


def test_lookup_distributes_hot_and_null_keys_and_matches_left_join(spark, many_tasks):
    df = spark.range(3000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 4 WHEN 1 THEN id END AS key"
    )
    lookup_df = spark.range(0, 3000, 2).selectExpr("id AS key", "-id AS value")
    joined_df = lookup(df, lookup_df, "key", spread_by="id")
    assert_same_rows(joined_df, df.join(lookup_df, "key", "left"))
    assert count_tasks_with_rows(joined_df, "value = -4") > 8
    assert count_tasks_with_rows(joined_df, "key IS NULL AND value IS NULL") > 8


def test_latest_per_key_treats_null_keys_as_equal_and_null_values_as_lowest(spark):
    rows = [(None, 1), (None, 2), (None, 2), (1, None), (1, -5), (2, None)]
    latest_df = latest_per_key(
        spark.createDataFrame(rows, "key int, version int"), ["key"], ["version"]
    )
    assert_same_rows(latest_df, [(None, 2), (1, -5), (2, None)])


def test_with_rank_matches_window_rank(spark):
    df = spark.range(300).selectExpr("id", "id % 3 AS key", "id * id % 17 AS score")
    rank = F.rank().over(Window.partitionBy("key").orderBy(desc("score")))
    assert_same_rows(
        with_rank(df, ["key"], "score", "rank"), df.withColumn("rank", rank)
    )


@pytest.fixture(params=["broadcast", "salted"])
def either_join(request):
    if request.param == "salted":
        request.getfixturevalue("many_tasks")


def test_find_roots_resolves_deep_chains_and_returns_null_for_cycles(
    spark, either_join
):
    chain = [(n, n - 1 if n else None) for n in range(300)]
    cyclic_edges = [
        (1000, 1000),
        (1001, 1002),
        (1002, 1003),
        (1003, 1001),
        (1004, 1003),
        (1005, 1000),
    ]
    roots_df = find_roots(
        spark.createDataFrame(chain + cyclic_edges, "node long, parent long")
    )
    assert_same_rows(
        roots_df,
        [(n, 0, n) for n, _ in chain] + [(n, None, None) for n, _ in cyclic_edges],
    )


def test_find_roots_excludes_resolved_nodes_from_later_joins(
    spark, settings, monkeypatch
):
    lookup_sizes = []

    def lookup_spy(df, lookup_df, *args, **kwargs):
        lookup_sizes.append(lookup_df.count())
        return lookup(df, lookup_df, *args, **kwargs)

    settings({"spark.sql.autoBroadcastJoinThreshold": "64k"})
    monkeypatch.setattr(graphs, "lookup", lookup_spy)
    parent_expr = "IF(id BETWEEN 1 AND 99 OR id % 2 = 1, id - 1, NULL) AS parent"
    roots_df = find_roots(
        spark.range(0, 40_000, 1, 2).selectExpr("id AS node", parent_expr)
    )
    pairs = [(n, n - n % 2, n % 2) for n in range(100, 40_000)]
    assert_same_rows(roots_df, [(n, 0, n) for n in range(100)] + pairs)
    assert lookup_sizes[0] == 40_000 and max(lookup_sizes[1:]) <= 100


def test_connected_components_handles_paths_hubs_and_degenerate_edges(
    spark, either_join
):
    path = random.Random(1).sample(range(100), 100)
    hub_edges = [(999, n) for n in range(500, 700)]
    degenerate_edges = [
        (2000, 2000),
        (2001, None),
        (None, None),
        (3001, 3000),
        (3000, 3001),
        (3000, 3001),
    ]
    edges_df = spark.createDataFrame(
        [*zip(path, path[1:]), *hub_edges, *degenerate_edges], "x long, y long"
    )
    components = {0: path, 500: [*range(500, 700), 999], 3000: [3000, 3001]}
    expected = [
        (node, min_node) for min_node, nodes in components.items() for node in nodes
    ]
    assert_same_rows(connected_components(edges_df), expected)


@pytest.mark.parametrize("filter_words", [1, 1 << 20])
def test_bloom_anti_join_is_exact_regardless_of_filter_saturation(
    spark, monkeypatch, filter_words
):
    monkeypatch.setattr("notespan.operators.joins._FILTER_WORDS", filter_words)
    df = spark.range(300).selectExpr(
        "id AS `a.b`", "7 AS _bits", "nullif(id div 2, 3) AS key"
    )
    result_df = bloom_anti_join(df, df.where("key % 3 = 0 OR key IS NULL"), "key")
    assert result_df.columns == df.columns
    assert_same_rows(result_df, df.where("key % 3 != 0 OR key IS NULL"))
