"""Test skew-resistant alternatives to per-key windows and self-joins against brute force."""

import math
import random
from collections import defaultdict
from itertools import combinations, pairwise

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, spark_partition_id

from haulcast.operators import joins, ordered
from haulcast.operators.components import label_components
from haulcast.operators.key_filter import build_bloom_filter, probe_bloom_filter
from haulcast.operators.overlaps import find_overlapping_pairs
from haulcast.operators.quantiles import compute_exact_percentiles
from tests.builders import create_df
from tests.support import override_spark_conf, get_physical_plan, collect_sorted_rows

FORCE_SHUFFLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture(params=["whole keys", "sliced keys"])
def slicing(request, monkeypatch):
    if request.param == "sliced keys":
        monkeypatch.setattr(ordered, "MIN_SLICE_ROWS", 3)


@pytest.fixture
def skewed(spark):
    """Return 90,000 rows, one third with key 0 and one third with a null key."""
    return spark.range(90_000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id DIV 30 END AS key"
    )


def largest_task_share(df, column) -> float:
    partition_stats = (
        df.groupBy(spark_partition_id()).agg(count("*"), F.max(column)).collect()
    )
    return max(row[1] for row in partition_stats) / sum(
        row[1] for row in partition_stats
    )


def test_scan_matches_sequential_scan_per_key(spark, slicing):
    rng = random.Random(3)
    keys = ["hot", "hot", None, *"abcdefgh"]
    times = [None, *range(5)]
    rows = [
        (
            n,
            rng.choice(keys),
            rng.choice(times),
            rng.randrange(9) if rng.random() < 0.1 else None,
        )
        for n in range(900)
    ]
    values_by_key = defaultdict(list)
    running_sums = defaultdict(int)
    last_values = {}
    expected = []
    for _, key, _, value in rows:
        values_by_key[key] += [] if value is None else [value]
    for n, key, _, value in sorted(rows, key=lambda r: (r[2] is not None, r[2], r[0])):
        expected.append(
            (
                n,
                last_values.get(key),
                running_sums[key],
                sum(values_by_key[key]) if values_by_key[key] else None,
            )
        )
        if value is not None:
            last_values[key], running_sums[key] = value, running_sums[key] + value

    value = col("value")
    result_df = ordered.scan_in_order(
        create_df(spark, "n int, key string, time int, value int", rows),
        ["key"],
        ["time", "n"],
        previous={"last": value},
        before={"sum": value},
        total={"total": value},
    )
    assert collect_sorted_rows(result_df, "n", "last", "sum", "total") == sorted(
        expected
    )


def test_scan_distributes_hot_key_across_partitions(spark, skewed, monkeypatch):
    monkeypatch.setattr(ordered, "MIN_SLICE_ROWS", 100)
    with override_spark_conf(spark, FORCE_SHUFFLE_CONF):
        result_df = ordered.scan_in_order(
            skewed, ["key"], ["id"], before={"rank": lit(1)}
        )
        assert largest_task_share(result_df, "rank") < 0.22


def test_salted_join_distributes_hot_key_across_partitions(spark, skewed):
    lookup_df = spark.range(2000).selectExpr("id AS key", "-id AS value")
    hot_keys = joins.find_hot_keys(skewed, "key")
    assert hot_keys == {"key": [0]}
    with override_spark_conf(spark, FORCE_SHUFFLE_CONF):
        joined_df = joins.join_salted(skewed, lookup_df, "key", hot_keys, "id", "left")
        assert largest_task_share(joined_df, "value") < 0.22
        expected_df = skewed.join(lookup_df, "key", "left").select(*joined_df.columns)
        assert (
            joined_df.count() == expected_df.count()
            and joined_df.exceptAll(expected_df).isEmpty()
        )


def test_aqe_splits_skewed_join_with_aggregate(spark, skewed):
    skew_join_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with override_spark_conf(spark, FORCE_SHUFFLE_CONF | skew_join_conf):
        joined_df = joins.join_skewed(skewed, skewed.groupBy("key").count(), "key")
        aggregated_df = joined_df.groupBy("key").agg(F.max("id"), F.max("count"))
        aggregated_df.collect()
        assert "skew=true" in get_physical_plan(aggregated_df)


def test_rejects_mismatched_join_key_types(spark):
    with pytest.raises(
        TypeError, match="id is bigint on the left and int on the right"
    ):
        joins.join_skewed(
            spark.range(5), spark.range(5).selectExpr("int(id) AS id"), "id"
        )


def test_as_of_join_matches_latest_row_at_or_before_timestamp(spark, slicing):
    rng = random.Random(4)
    history = {(rng.choice([1, 1, 2]), rng.randrange(20, 300)): n for n in range(200)}
    left_rows = [
        (n, rng.choice([1, 1, 2, 3, None]), rng.randrange(300)) for n in range(300)
    ]
    expected = [
        (
            n,
            history.get(
                max((h for h in history if h[0] == key and h[1] <= time), default=None)
            ),
        )
        for n, key, time in left_rows
    ]
    joined_df = ordered.join_as_of(
        create_df(spark, "n int, key int, time int", left_rows),
        create_df(
            spark, "key int, time int, value int", [(*h, v) for h, v in history.items()]
        ),
        "key",
        "time",
        ["n"],
        "known",
    )
    assert collect_sorted_rows(joined_df, "n", "known.value") == expected


def test_percentiles_are_exact(spark, slicing):
    rng = random.Random(5)
    groups = {
        size: sorted(rng.randrange(-99, 99) for _ in range(size))
        for size in (1, 2, 20, 601)
    }
    df = create_df(
        spark, "size int, value int", [(n, v) for n in groups for v in groups[n]]
    )
    result_df = compute_exact_percentiles(
        df, ["size"], "value", {"p50": 50, "p95": 95, "top": 100}
    )
    assert collect_sorted_rows(result_df) == [
        (n, *(values[math.ceil(n * percent / 100) - 1] for percent in (50, 95, 100)))
        for n, values in groups.items()
    ]


def test_overlapping_pairs_match_brute_force(spark, slicing):
    rng = random.Random(6)
    starts = [rng.randrange(500) for _ in range(450)]
    lengths = [0, 1, 5, 400]
    intervals = [
        (rng.choice("aab"), n, s, s + rng.choice(lengths)) for n, s in enumerate(starts)
    ]
    expected = [
        (a[0], a[1], b[1], max(a[2], b[2]), min(a[3], b[3]))
        for a, b in combinations(intervals, 2)
        if a[0] == b[0] and max(a[2], b[2]) < min(a[3], b[3])
    ]
    intervals_df = create_df(
        spark, "key string, n int, begins int, ends int", intervals
    )
    assert collect_sorted_rows(
        find_overlapping_pairs(intervals_df, "key", "n")
    ) == sorted(expected)


def test_connected_components_of_chains_star_and_isolated_nodes(spark):
    shuffled = random.Random(7).sample(range(100, 300), 200)
    groups = [range(100), shuffled, range(300, 350), [350], [351]]
    edges = [
        *pairwise(groups[0]),
        *pairwise(shuffled),
        *((349, n) for n in groups[2]),
        (351, 351),
    ]
    components_df = label_components(
        create_df(spark, "node int", [(n,) for n in range(352)]),
        "node",
        create_df(spark, "a int, b int", [*edges, *edges[:9], (350, None)]),
    )
    assert collect_sorted_rows(components_df) == sorted(
        (n, min(g), len(g)) for g in groups for n in g
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    def build_keys(feed):
        return spark.range(40_000).selectExpr(
            f"'{feed}' AS feed", "sha2(string(id), 256) AS key"
        )

    def count_matches(feed, bloom_filter):
        return (
            probe_bloom_filter(build_keys(feed), ["key", "feed"], bloom_filter, "maybe")
            .filter("maybe")
            .count()
        )

    bloom_filter = build_bloom_filter(build_keys("trace"), ["key", "feed"])
    assert bloom_filter.count() <= 40_000 / 16 + 1
    assert count_matches("trace", bloom_filter) == 40_000
    assert count_matches("milestone", bloom_filter) < 40_000 * 0.003
    assert (
        count_matches(
            "trace", build_bloom_filter(build_keys("trace").limit(0), ["key", "feed"])
        )
        == 0
    )
