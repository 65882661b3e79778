import random

import pytest
from pyspark.sql.functions import expr, spark_partition_id

from cupel.functions.frames import create_small_df
from cupel.llm.components import connected_components
from cupel.llm.joins import skew_join_aggregate
from cupel.session import clone_session
from tests.compare import collect_values


def compute_reference_components(edges):
    parents = {}

    def find_root(node):
        while parents.setdefault(node, node) != node:
            node = parents[node]
        return node

    for src, dst in edges:
        low, high = sorted((find_root(src), find_root(dst)))
        parents[high] = low
    return {node: find_root(node) for node in parents if find_root(node) != node}


def collect_components(spark, edges):
    edges_df = create_small_df(
        spark, [dict(zip("ab", edge)) for edge in edges], "a long, b long"
    )
    rows = connected_components(edges_df).collect()
    assert len(rows) == len(dict(rows))
    return dict(rows)


@pytest.mark.parametrize("shape", ["chain", "hub", "random"])
def test_matches_union_find(spark, shape):
    rng = random.Random(0)
    nodes = rng.sample(range(-100, 100), 200)
    edges = {
        "chain": list(zip(nodes, nodes[1:])),
        "hub": [(nodes[0], node) for node in nodes],
        "random": [(rng.choice(nodes), rng.choice(nodes)) for _ in range(130)],
    }[shape]
    assert collect_components(spark, edges) == compute_reference_components(edges)


def test_ignores_self_loops_duplicate_edges_and_null_endpoints(spark):
    assert collect_components(
        spark, [(1, 1), (2, None), (None, None), (3, 4), (4, 3)]
    ) == {4: 3}
    assert collect_components(spark, []) == {}


def test_skew_join_aggregate_splits_hot_key_across_partitions(spark):
    spark_conf = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.forceOptimizeSkewedJoin": False,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        "spark.sql.shuffle.partitions": 50,
    }
    session = clone_session(spark, spark_conf)
    skewed_df = session.range(90_000, numPartitions=8).selectExpr(
        "id", "if(id % 3 = 0, -1, id) AS key"
    )
    joined_df = skew_join_aggregate(skewed_df, skewed_df.groupBy("key").count(), "key")
    partition_counts_df = joined_df.groupBy(spark_partition_id()).agg(
        expr("count_if(id % 3 = 0 AND count = 30000) AS hot")
    )
    hot_key_counts = collect_values(partition_counts_df, "hot")
    assert sum(hot_key_counts) == 30_000 and max(hot_key_counts) < 10_000
