"""Test skew-handling primitives against brute-force reference implementations."""

import statistics
from fractions import Fraction
from itertools import combinations, groupby
from random import Random

import pytest
from pyspark.sql import functions as F

from tenderlens.scale import groups
from tenderlens.scale.components import connected_components
from tenderlens.scale.containment import containment_join
from tenderlens.scale.overlap import find_overlapping_sets
from tenderlens.scale.sequences import OrderedGroups, compute_medians
from tests.support import assert_same_rows, create_df, to_sorted_tuples, settings


@pytest.fixture(params=["spark", "skew_spark"])
def session(request):
    return request.getfixturevalue(request.param)


def test_lookup_against_aggregate_uses_skew_join(spark, capsys):
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id")).alias("key")
    df = spark.range(60_000, numPartitions=8).select(key, F.sha1(F.expr("string(id)")))
    skew_join_conf = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
    }
    with settings(spark, skew_join_conf):
        joined_df = groups.lookup(df, df.groupBy("key").count(), ["key"])
        assert len(joined_df.collect()) == 60_000
        joined_df.explain()
    assert "skew=true" in capsys.readouterr().out


def test_salting_distributes_hot_key_without_aqe(spark):
    key = F.when(F.col("id") % 3 == 0, None).otherwise(F.col("id")).alias("key")
    df = spark.range(60_000, numPartitions=32).select(key)
    no_aqe_conf = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with settings(spark, no_aqe_conf):
        result_df = groups.SkewAwareGroups.of(df, "key").with_aggregates(
            {"size": F.count("*")}
        )
        assert to_sorted_tuples(result_df.groupBy("size").count()) == [
            (1, 40_000),
            (20_000, 20_000),
        ]
        partition_sizes_df = result_df.groupBy(F.spark_partition_id()).agg(
            F.count("size")
        )
        assert max(size for _, size in to_sorted_tuples(partition_sizes_df)) < 6000


def test_top_per_key_limits_rows_before_shuffle(spark, capsys):
    df = spark.range(1000, numPartitions=4).withColumn("key", F.col("id") % 2)
    top_df = groups.top_per_key(df, ["key"], [F.desc("id")], places=2)
    assert to_sorted_tuples(top_df) == [
        (996, 0, 2),
        (997, 1, 2),
        (998, 0, 1),
        (999, 1, 1),
    ]
    top_df.explain()
    assert "WindowGroupLimit" in capsys.readouterr().out.partition("Exchange")[2]


def test_tiled_join_emits_each_pair_once(spark, monkeypatch):
    monkeypatch.setattr(groups, "ROWS_PER_TILE", 3)
    members = [
        (key, size, member)
        for key, size in enumerate([1, 20])
        for member in range(size)
    ]
    left_df = create_df(spark, "key int, size int, a int", members)
    pairs_df = groups.tiled_join(
        left_df, left_df.toDF("key", "size", "b"), ["key"], "size", "b"
    )
    expected = [(key, a, b) for key, size, a in members for b in range(size)]
    assert to_sorted_tuples(pairs_df, "key", "a", "b") == expected


def test_ordered_groups(session):
    rng = Random(1)
    rows = [
        (rng.choice("aaaaabc"), pos, rng.choice([1, 1, 1, 2])) for pos in range(200)
    ]
    sparse_marker = F.when(F.col("at") % 70 == 0, F.col("at"))
    ordered_groups = (
        OrderedGroups.of(
            create_df(session, "key string, at int, value int", rows), ["key"], ["at"]
        )
        .with_previous("before", sparse_marker)
        .with_next("after", sparse_marker)
        .with_run_number(
            "run", F.col("value"), lambda previous, value: previous != value
        )
    )
    expected = []
    for _, members in groupby(sorted(rows), key=lambda row: row[0]):
        group = list(members)
        markers = [pos for _, pos, _ in group if pos % 70 == 0]
        for run_number, (_, run) in enumerate(
            groupby(group, key=lambda row: row[2]), 1
        ):
            for key, pos, value in run:
                previous_marker = max(
                    (marker for marker in markers if marker < pos), default=None
                )
                next_marker = min(
                    (marker for marker in markers if marker > pos), default=None
                )
                expected.append(
                    (key, pos, value, previous_marker, next_marker, run_number)
                )
    assert to_sorted_tuples(ordered_groups.rows) == expected


def test_skewed_group_is_split_into_balanced_slices(skew_spark):
    df = skew_spark.range(4000).select(
        F.lit("hot").alias("key"), F.lit(0).alias("time"), "id"
    )
    sliced_df = OrderedGroups.of(df, ["key"], ["time", "id"]).sliced
    assert (
        max(size for _, size in to_sorted_tuples(sliced_df.groupBy("_slice").count()))
        < 1000
    )


def test_medians(session):
    rng = Random(2)
    values = {
        size: [float(rng.randrange(9)) for _ in range(size)] for size in (1, 2, 7, 120)
    }
    rows = [(key, value, i) for key in values for i, value in enumerate(values[key])]
    medians_df = compute_medians(
        create_df(session, "key int, value double, id int", rows),
        ["key"],
        "value",
        "id",
    )
    assert to_sorted_tuples(medians_df) == [
        (key, key, statistics.median(values[key])) for key in values
    ]


@pytest.mark.parametrize("direct_limit", [10, 1000])
def test_containment_join(spark, direct_limit):
    rng = Random(3)

    def generate_rows():
        def generate_text():
            length = rng.randint(1, 13)
            return "".join(rng.choices("aé\N{GRINNING FACE}", [8, 1, 1], k=length))

        return {
            (group, generate_text()) for group in rng.choices("xyz", [20, 2, 1], k=90)
        }

    left, right = generate_rows(), generate_rows()
    input_dfs = create_df(spark, "g string, a string", left), create_df(
        spark, "g string, b string", right
    )
    joined_df = containment_join(*input_dfs, "g", "a", "b", direct_limit)
    expected = {
        (g, a, b) for g, a in left for h, b in right if g == h and (a in b or b in a)
    }
    assert set(to_sorted_tuples(joined_df, "g", "a", "b")) == expected


@pytest.mark.parametrize(
    ("min_shared", "min_jaccard", "min_size"),
    [(3, Fraction(0), 1), (2, Fraction(2, 5), 1), (1, Fraction(1, 2), 5)],
)
def test_overlapping_sets(spark, min_shared, min_jaccard, min_size):
    rng = Random(4)
    sets = [
        {0, *rng.sample(range(14), rng.randrange(9)), 100 + n % 50} for n in range(70)
    ]
    members = [
        (owner, element) for owner, elements in enumerate(sets) for element in elements
    ]
    overlaps_df = find_overlapping_sets(
        create_df(spark, "owner int, element int", members),
        min_shared,
        min_jaccard,
        min_size,
    )
    expected = [
        (owner_a, owner_b, len(a & b), len(a & b) / len(a | b))
        for (owner_a, a), (owner_b, b) in combinations(enumerate(sets), 2)
        if min(len(a), len(b)) >= min_size
        if len(a & b) >= max(min_shared, min_jaccard * len(a | b))
    ]
    assert expected
    assert_same_rows(
        to_sorted_tuples(overlaps_df, "owner_a", "owner_b", "shared", "jaccard"),
        expected,
    )


def test_element_in_all_sets_counts_towards_overlap_without_generating_pairs(spark):
    pair_id = F.floor(F.col("id") / 2) * 2
    elements = F.explode(F.array(F.lit(-1), pair_id, pair_id + 1)).alias("element")
    members_df = spark.range(100_000).select(F.col("id").alias("owner"), elements)
    assert to_sorted_tuples(
        find_overlapping_sets(members_df, 3).groupBy("shared").count()
    ) == [(3, 50_000)]


def test_connected_components_of_long_chains(spark):
    rng = Random(5)
    chains = [rng.sample(range(300), 300), rng.sample(range(300, 340), 40), [400, 401]]
    edges = [edge for chain in chains for edge in zip(chain, chain[1:])] + [
        (7, 7),
        (500, 500),
    ]
    components_df = connected_components(
        create_df(spark, "a int, b int", edges), "a", "b"
    )
    assert to_sorted_tuples(components_df) == sorted(
        (node, min(chain)) for chain in chains for node in chain
    )
