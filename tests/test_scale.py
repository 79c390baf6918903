"""Test query plans for large inputs: pruned scans, salted hot keys and no windows over skewed names."""

import re

import pytest
from pyspark.sql import functions as F

from rallyframe.ml import blocks
from rallyframe.ml.kmeans import PointCloud
from rallyframe.operators.baselines import build_feature_table
from rallyframe.operators.joins import lookup_join, bloom_filter_join
from rallyframe.operators.ordering import with_exclusive_running_sum
from rallyframe.operators.preparation import prepare_features
from rallyframe.operators.profiles import CLUSTER_FEATURES
from rallyframe.operators.quality import find_duplicate_keys
from rallyframe.operators.sizing import is_in_scan_order, ensure_min_parallelism
from rallyframe.operators.training_sets import replicate_rows, win_training_set
from rallyframe.queries import (
    clusters,
    clusters_sql,
    experiments,
    experiments_sql,
    features,
)
from rallyframe.queries.features_sql import PLAYER_MATCH_FEATURES
from rallyframe.schemas import ACE_TRAINING_SCHEMA
from rallyframe.sources.workspace import materialize
from tests.support import (
    assert_same_rows,
    create_matches_df,
    run_sql,
    collect_shuffle_stats,
    create_df,
    collect_sorted_tuples,
)


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def skewed(spark):
    key_expr = "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN NULL ELSE id END AS key"
    df = spark.range(6000, numPartitions=24).selectExpr(key_expr)
    return df, spark.range(3000).selectExpr("int(id) AS key", "1 AS value")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(skewed, nothing_is_small, how):
    df, lookup_df = skewed
    assert_same_rows(
        lookup_join(df, lookup_df, ["key"], how), df.join(lookup_df, "key", how)
    )


@pytest.mark.parametrize("origin", ["one scanned partition", "a shuffle"])
def test_hot_key_rows_are_distributed_across_partitions(
    skewed, nothing_is_small, configure, origin
):
    configure("spark.sql.adaptive.enabled", "false")
    df, lookup_df = skewed
    df = df.repartition(24) if origin == "a shuffle" else materialize(df.coalesce(1))
    assert is_in_scan_order(df) == (origin != "a shuffle")
    joined_df = lookup_join(df, lookup_df, ["key"], "left").withColumn(
        "task", F.spark_partition_id()
    )
    for hot_key_filter in ("key = 0", "key IS NULL"):
        rows_per_partition = [
            count
            for _, count in collect_sorted_tuples(
                joined_df.filter(hot_key_filter).groupBy("task").count()
            )
        ]
        assert sum(rows_per_partition) == 2000 and max(rows_per_partition) < 1000


def test_ensure_min_parallelism_repartitions_only_medium_inputs(spark):
    small_df, medium_df, large_df = [
        spark.range(row_count, numPartitions=1) for row_count in (10, 10**5, 10**12)
    ]
    assert (
        ensure_min_parallelism(small_df) is small_df
        and ensure_min_parallelism(large_df) is large_df
    )
    assert "RoundRobin" in get_executed_plan(ensure_min_parallelism(medium_df))


def test_running_sum_carries_across_range_partitions(
    spark, nothing_is_small, configure
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = spark.range(300).selectExpr("id % 2 AS side", "id")
    totals_df = with_exclusive_running_sum(df, ["side"], "id", F.col("id"), "total")
    assert dict(collect_sorted_tuples(totals_df, "id", "total")) == {
        n: sum(range(n % 2, n, 2)) for n in range(300)
    }


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (features.player_match_features, PLAYER_MATCH_FEATURES),
        (clusters.training_row_funnel, clusters_sql.TRAINING_ROW_FUNNEL),
        (experiments.preprocess_requests, experiments_sql.PREPROCESS_REQUESTS),
    ],
    ids=["features", "funnel", "encoding"],
)
def test_query_matches_reference_sql_without_broadcasts(
    spark, rough_tables, nothing_is_small, query, sql
):
    assert_same_rows(query(spark, rough_tables), run_sql(sql, rough_tables))


def test_player_sides_use_single_column_pruned_scan(spark, tables, configure):
    configure("spark.sql.maxMetadataStringLength", "2000")
    plan = get_executed_plan(features.frequent_players(spark, tables))
    (read_schema,) = re.findall(r"ReadSchema: struct<(.*)>", plan)
    assert read_schema == "tourney_id:string,winner_name:string,loser_name:string"


def test_player_name_filter_is_pushed_down(spark, tables):
    assert "PushedFilters: [Or(EqualTo(winner_name" in get_executed_plan(
        features.player_history(spark, tables)
    )


def test_top_n_limit_is_applied_before_shuffle(spark, tables):
    plan = get_executed_plan(features.standout_performances(spark, tables))
    assert re.search("WindowGroupLimit.*Partial", plan)


def test_input_with_underestimated_size_is_not_broadcast(spark):
    exploded_df = spark.range(100).selectExpr(
        "explode(sequence(id, id + 1000000)) AS id"
    )
    assert "Broadcast" not in get_executed_plan(
        lookup_join(exploded_df, spark.range(10**9), ["id"])
    )
    assert "Broadcast" in get_executed_plan(
        lookup_join(spark.range(100), spark.range(10**9), ["id"])
    )


def test_prepare_features_does_not_shuffle_filter_only_columns(
    spark, nothing_is_small, configure
):
    configure("spark.sql.adaptive.enabled", "false")
    nan_height_match = {"winner_ht": float("nan")}
    matches_df = materialize(
        create_matches_df(spark, {}, {"tourney_name": None}, nan_height_match)
    )
    prepared_df = prepare_features(build_feature_table(matches_df)).select(
        "name", "ace"
    )
    assert not any(
        "tourney_name" in columns for columns, _ in collect_shuffle_stats(prepared_df)
    )
    assert collect_sorted_tuples(prepared_df) == [("A", 5.0), ("B", 3.0), ("B", 3.0)]


def test_rows_with_few_copies_are_replicated_without_shuffle(spark, configure):
    configure("spark.sql.adaptive.enabled", "false")
    replicated_df = replicate_rows(
        spark.range(100).selectExpr("id", "IF(id = 0, 5000L, 2L) AS copies")
    )
    assert [count for _, count in collect_shuffle_stats(replicated_df)] == [2]
    assert replicated_df.count() == 5000 + 99 * 2


def test_full_rows_are_shuffled_only_for_duplicate_keys(
    spark, nothing_is_small, configure
):
    configure("spark.sql.adaptive.enabled", "false")
    unique_matches = [{"match_num": match_num} for match_num in range(200)]
    duplicates_df = find_duplicate_keys(
        materialize(create_matches_df(spark, *unique_matches, {}, {"minutes": 1.0}))
    )
    assert (
        max(
            count
            for columns, count in collect_shuffle_stats(duplicates_df)
            if "score" in columns
        )
        <= 3
    )
    assert collect_sorted_tuples(
        duplicates_df, "match_num", "row_count", "versions"
    ) == [(1, 3, 2)]


def test_saturated_bloom_filter_does_not_change_join_result(
    skewed, nothing_is_small, monkeypatch
):
    monkeypatch.setattr("rallyframe.operators.joins._FILTER_WORDS", 64)
    df, lookup_df = skewed
    assert_same_rows(
        bloom_filter_join(df, lookup_df, ["key"]), df.join(lookup_df, "key")
    )


def test_infrequent_pairs_are_filtered_before_shuffle(
    spark, nothing_is_small, configure
):
    configure("spark.sql.adaptive.enabled", "false")
    rows = [
        {"name": "A", "advers": f"B{n}", "copies": 1 if n else 8} for n in range(200)
    ]
    partnered_df = materialize(
        create_df(spark, {**ACE_TRAINING_SCHEMA, "copies": "bigint"}, rows)
    )
    train_df = win_training_set(partnered_df)
    assert (
        max(
            count
            for columns, count in collect_shuffle_stats(train_df)
            if "surface" in columns
        )
        == 1
    )
    assert collect_sorted_tuples(train_df, "advers", "count") == [("B0", 8)] * 8


def test_clustering_blocks_store_only_features_and_row_weights(spark):
    with PointCloud(
        spark.range(1000).selectExpr(*[f"id AS {name}" for name in CLUSTER_FEATURES])
    ) as point_cloud:
        (payload_bytes,) = point_cloud._blocks.frame.selectExpr(
            "sum(length(payload))"
        ).first()
    assert payload_bytes < 1.05 * 1000 * 8 * (len(CLUSTER_FEATURES) + 1)


def test_block_packing_does_not_shuffle_row_hashes(spark, configure, monkeypatch):
    configure("spark.sql.adaptive.enabled", "false")
    shuffle_stats = []
    original_checkpoint = blocks.checkpoint

    def checkpoint_spy(df):
        shuffle_stats.extend(collect_shuffle_stats(df))
        return original_checkpoint(df)

    monkeypatch.setattr(blocks, "checkpoint", checkpoint_spy)
    with blocks.Blocks(
        spark.range(20_000), 20_000, lambda batch: (batch.num_rows,)
    ) as packed_blocks:
        assert packed_blocks.reduce(lambda block: block) == (20_000,)
    assert shuffle_stats == [(["id", "_block", "_task"], 20_000)]
