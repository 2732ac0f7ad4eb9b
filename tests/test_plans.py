"""Tests for the shared query plan helpers: correctness under skew and expected physical plans."""

import math
from collections import Counter
from itertools import pairwise
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from termloom.plans.joins import (
    IterativeLookupJoin,
    SaltingPlan,
    lookup_join,
    tiled_join,
)
from termloom.plans.ranking import pack_blocks, with_prefix_sums, with_sequential_ids
from termloom.plans.sized import (
    BROADCAST_SETTING,
    WAREHOUSE_SETTING,
    checkpoint,
    estimate_size_bytes,
    measure,
    scratch_path,
    ensure_checkpoint_dir,
    store,
)
from termloom.queries import index, pairs, vocabulary
from termloom.session import session_settings
from tests.compare import assert_rows_equal, collect_rows


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def largest_partition_share(df) -> float:
    sizes = Counter(collect_rows(df.select(F.spark_partition_id())))
    return max(sizes.values()) / sizes.total()


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("load", [None, "load"])
def test_salted_lookup_join_matches_plain_join(frame, as_if_huge, how, load):
    df = frame(
        [*(("hot", n % 7) for n in range(40)), ("cold", 1), ("stray", 2), (None, 3)],
        "key string, n int",
    )
    lookup = frame(
        [("hot", 20), ("hot", 21), ("cold", 1), ("unused", 1), (None, 1)],
        "key string, load int",
    )
    assert_rows_equal(
        lookup_join(df, measure(lookup), "key", how, load=load),
        collect_rows(df.join(lookup, "key", how)),
    )


def test_lookup_join_supports_null_safe_matching(frame, as_if_huge):
    df = frame([(None, n) for n in range(9)], "key string, n int")
    lookup = measure(frame([(None, "found")], "key string, note string"))
    assert_rows_equal(
        lookup_join(df, lookup, "key", match_nulls=True),
        [(None, n, "found") for n in range(9)],
    )


@pytest.mark.parametrize("step", [1, 0], ids=["distinct rows", "exact copies"])
def test_hot_key_is_distributed_across_partitions(
    spark, as_if_huge, many_partitions, step
):
    key = F.when(F.col("id") % 2 == 0, -1).otherwise(F.col("id") % 500)
    df = spark.range(6000, numPartitions=40).select(
        key.alias("key"), (F.col("id") * step).alias("n")
    )
    lookup = measure(spark.range(-1, 500).toDF("key"))
    assert largest_partition_share(lookup_join(df, lookup, "key")) < 0.25


def test_salt_count_is_proportional_to_key_load(spark):
    loads = spark.range(1, 41).toDF("key")
    salted = SaltingPlan.for_loads(
        loads, ["key"], F.col("key"), partitions=200
    ).replicate(spark.range(42).toDF("key"))
    expected = [
        (key, math.ceil(key / 820 * 400) if 0 < key < 41 else 1) for key in range(42)
    ]
    assert_rows_equal(salted.groupBy("key").count(), expected)


def test_iterative_join_shuffles_large_side_once(spark, as_if_huge):
    df = store(
        spark.range(300).select((F.col("id") % 2 * F.col("id")).alias("key"), "id")
    ).frame
    with IterativeLookupJoin(df, "key") as iterative_join:
        for iteration in range(2):
            lookup = measure(
                spark.range(100)
                .toDF("key")
                .withColumn("value", F.col("key") + iteration)
            )
            joined = iterative_join.join(lookup)
            assert get_executed_plan(joined).count("ENSURE_REQUIREMENTS") == 1
            assert_rows_equal(joined, collect_rows(df.join(lookup.frame, "key")))
    assert not spark.sparkContext._jsc.getPersistentRDDs()


def test_size_estimate_stays_bounded_over_repeated_self_joins(spark):
    table = checkpoint(spark.range(3).toDF("key"))
    for _ in range(12):
        table = checkpoint(lookup_join(table.frame, table, "key"))
    assert estimate_size_bytes(table.frame) < 10**301


def test_broadcasts_only_tables_measured_below_threshold(spark):
    df = spark.range(10).toDF("key")
    with session_settings(spark, {BROADCAST_SETTING: "10000"}):
        for value, is_small in [
            ("x", True),
            ("x" * 2000, False),
            (["x" * 2000], False),
        ]:
            lookup = checkpoint(df.withColumn("value", F.lit(value)))
            assert (
                "SortMergeJoin" not in get_executed_plan(lookup_join(df, lookup, "key"))
            ) == is_small


def test_tiled_join_distributes_hot_key_without_dropping_rows(
    spark, as_if_huge, many_partitions
):
    def build_join_side(column_name, n_rows):
        df = spark.range(n_rows).select(F.lit("hot"), "id", F.lit(30), F.lit(20))
        return df.toDF("key", column_name, "n_left", "n_right")

    joined = tiled_join(
        build_join_side("a", 30), build_join_side("b", 20), ["key"], "n_left", "n_right"
    )
    assert_rows_equal(joined, [("hot", a, b) for a in range(30) for b in range(20)])
    assert largest_partition_share(joined) < 0.3


def test_prefix_sums_accumulate_across_range_partitions(frame, many_partitions):
    sizes = {"hot": 200, None: 50, "cold": 3, "single": 1}
    df = frame(
        [(group, n) for group, size in sizes.items() for n in range(size)],
        "group string, n int",
    )
    prefix_sums = with_prefix_sums(
        df, ["group"], ["n"], place=F.lit(1), total=F.col("n")
    )
    expected = [
        (group, n, n, sum(range(n)))
        for group, size in sizes.items()
        for n in range(size)
    ]
    assert_rows_equal(prefix_sums, expected)
    assert (
        largest_partition_share(prefix_sums.where(F.col("place") + F.col("total") >= 0))
        < 0.5
    )


def test_blocks_span_range_partitions(spark, many_partitions):
    blocks = pack_blocks(
        spark.range(100).withColumn("term", F.lit("hot")), "term", ["id"], 16
    )
    assert_rows_equal(
        blocks,
        [
            ("hot", b, tuple((n,) for n in range(16 * b, min(16 * b + 16, 100))))
            for b in range(7)
        ],
    )


@pytest.mark.parametrize("keep", [checkpoint, store, measure])
def test_totals_are_computed_while_measuring_size(spark, keep):
    sized = keep(spark.range(5), total=F.sum("id"))
    assert (sized.rows, sized.totals, sized.frame.count()) == (5, {"total": 10}, 5)


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    first = scratch_path(spark, "x")
    second = scratch_path(spark, "x")
    assert first != second and first.startswith(ensure_checkpoint_dir(spark))


def test_rejects_cluster_without_shared_storage():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        ensure_checkpoint_dir(
            SimpleNamespace(
                sparkContext=context, conf={WAREHOUSE_SETTING: "file:/warehouse"}
            )
        )


def test_checkpoint_dir_falls_back_to_shared_warehouse(spark, tmp_path):
    configured_dirs = []
    context = SimpleNamespace(
        master="yarn",
        setCheckpointDir=configured_dirs.append,
        getCheckpointDir=lambda: (configured_dirs or [None])[0],
    )
    conf = {WAREHOUSE_SETTING: str(tmp_path)}
    checkpoint_dir = ensure_checkpoint_dir(
        SimpleNamespace(
            sparkContext=context, conf=conf, _jvm=spark._jvm, _jsc=spark._jsc
        )
    )
    assert (
        [checkpoint_dir]
        == configured_dirs
        == [str(path) for path in tmp_path.iterdir()]
    )


def test_sequential_ids_are_unique_and_ordered_by_key(spark, many_partitions):
    keys = (
        spark.range(500).select(F.col("id").cast("string").alias("key")).repartition(5)
    )
    assert_rows_equal(
        with_sequential_ids(keys, "key", "id"),
        [(key, n) for n, key in enumerate(sorted(map(str, range(500))))],
    )


@pytest.mark.parametrize(
    "query",
    [
        vocabulary.word_count,
        vocabulary.letter_count,
        pairs.relative_frequency,
        index.tfidf_weights,
    ],
)
def test_core_statistics_run_in_jvm_with_partial_aggregation(spark, odd_tables, query):
    plan = get_executed_plan(query(spark, odd_tables))
    plan_nodes = plan.splitlines()
    # Exclude the repartitioning of long-line blocks, which happens before there is anything to aggregate.
    shuffle_inputs = [
        child
        for node, child in pairwise(plan_nodes)
        if "Exchange hashpartitioning" in node and "(_line" not in node
    ]
    assert all("partial_" in child for child in shuffle_inputs)
    for forbidden in (
        "Python",
        "Arrow",
        "Cartesian",
        "NestedLoop",
        "SinglePartition",
        "Window",
    ):
        assert forbidden not in plan


def test_tfidf_does_not_shuffle_postings_when_doc_ids_are_unique(spark, odd_tables):
    assert "hashpartitioning" not in get_executed_plan(
        index.tfidf_weights(spark, odd_tables)
    )


def test_term_marginals_prunes_columns_and_tokenizes_once(spark, odd_tables):
    plan = get_executed_plan(pairs.term_marginals(spark, odd_tables))
    assert "ReadSchema: struct<line:string>" in plan
    assert plan.count("regexp_replace") == 1


def test_top_k_limit_is_applied_before_shuffle(spark, odd_tables):
    assert "row_number(), 5, Partial" in get_executed_plan(
        pairs.top_followers(spark, odd_tables)
    )
