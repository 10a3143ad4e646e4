"""Test the physical plan properties that keep jobs fast on large, skewed tables."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, expr, spark_partition_id

from rainshed.analytics import reports
from rainshed.analytics.filters import FactFilter
from rainshed.operators.combine import grid_join, skew_join
from rainshed.plans import outlooks, profiles
from rainshed.plans.inputs import ALL_STAR_COLUMNS, Inputs
from tests.support import get_physical_plan, sample_dir


@pytest.fixture(autouse=True)
def whole_plans(settings):
    settings("spark.sql.maxMetadataStringLength", "2000")


def get_scanned_columns(plan: str) -> list[set[str]]:
    return [
        set(re.findall(r"(\w+):", schema))
        for schema in re.findall(r"ReadSchema: (\S+)", plan)
    ]


def test_slots_are_pruned_filtered_and_partially_deduplicated_before_shuffle(spark):
    plan = get_physical_plan(outlooks.rolling_rainfall(spark, sample_dir("sf0.001")))
    pre_shuffle_plan = plan.rpartition("Exchange")[2]
    assert get_scanned_columns(plan) == [
        {"adm4", "datetime", "run_ts", "slot_id", "tp"}
    ]
    assert re.search(r"PushedFilters: \[.*IsNotNull\(datetime\)", pre_shuffle_plan)
    assert re.search(r"WindowGroupLimit .* Partial", pre_shuffle_plan)


def test_star_queries_use_column_pruning_and_predicate_pushdown(spark):
    star = Inputs(spark, sample_dir("sf0.001")).star(ALL_STAR_COLUMNS)
    ranking_plan = get_physical_plan(reports.hottest(star))
    assert "TakeOrderedAndProject" in ranking_plan
    assert not {"ws", "wd", "provinsi", "lat"} & set().union(
        *get_scanned_columns(ranking_plan)
    )

    filter_plan = get_physical_plan(
        FactFilter(regency="Kota", min_temperature=28).apply(star)
    )
    assert "EqualTo(kabupaten,Kota)" in filter_plan
    assert "GreaterThanOrEqual(t,28.0)" in filter_plan


def test_skew_join_splits_hot_key_when_joined_to_aggregate(spark, settings):
    settings("spark.sql.autoBroadcastJoinThreshold", "-1")
    settings("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k")
    settings("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    skewed_df = spark.range(200_000, numPartitions=8).withColumn(
        "key", expr("if(id % 20 = 0, id, 0)")
    )
    max_ids_df = skewed_df.groupBy("key").agg(F.max("id").alias("newest"))

    def uses_skew_join(joined_df) -> bool:
        count_df = joined_df.agg(count_if(expr("id = newest")))
        assert count_df.collect()[0][0] == 10_000
        return "skew=true" in get_physical_plan(count_df)

    assert uses_skew_join(skew_join(skewed_df, max_ids_df, ["key"]))
    assert not uses_skew_join(skewed_df.join(max_ids_df, "key"))
    with pytest.raises(TypeError):
        skew_join(skewed_df, max_ids_df.selectExpr("int(key) AS key"), ["key"])


def test_latest_snapshots_are_selected_without_sorting_bodies(spark):
    plan = get_physical_plan(profiles.location_master(spark, sample_dir("sf0.001")))
    assert "Window" not in plan and "SortMergeJoin" not in plan
    assert sorted(get_scanned_columns(plan), key=len) == [
        {"object_path"},
        {"object_path", "body"},
    ]


def test_grid_join_distributes_hot_key_across_tasks(spark):
    def make_skewed_df(column_name, count):
        return spark.range(count + 1).selectExpr(
            f"if(id < {count}, 0, id) AS key", f"id AS {column_name}"
        )

    dfs = [
        make_skewed_df("a", 2),
        make_skewed_df("b", 40),
        make_skewed_df("c", 50),
        make_skewed_df("d", 0).limit(0),
    ]
    joined_df = grid_join(dfs, "key", per_cell=100)
    rows = joined_df.withColumn("task", spark_partition_id()).collect()
    expected = [
        (0, a, b, c, None) for a in range(2) for b in range(40) for c in range(50)
    ]
    assert sorted(row[:5] for row in rows) == [*expected, (2, 2, None, None, None)]
    assert max(Counter(row.task for row in rows).values()) < len(rows) / 4
