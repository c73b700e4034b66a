"""Test physical plan properties that cannot be verified from results on small datasets."""

import re

import pytest
from pyspark.sql import functions as F

from reviewlake.operators.joins import null_safe_join
from reviewlake.queries.registry import QUERIES
from tests.support import (
    get_physical_plan,
    get_sample_data_dir,
    settings,
    written_frames,
)

# Makes a few thousand rows behave like a table that is too large to broadcast.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
}


def get_query_plan(spark, query_name: str, mode: str = "simple") -> str:
    return get_physical_plan(
        QUERIES[query_name](spark, get_sample_data_dir("sf0.001")), mode
    )


def get_write_plans(spark, query_name: str) -> list[str]:
    with written_frames() as written_dfs:
        QUERIES[query_name](spark, get_sample_data_dir("sf0.001"))
    return [get_physical_plan(df, "formatted") for df in written_dfs]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_aqe_splits_skewed_partition_in_self_join_with_aggregate(spark, how):
    df = spark.range(60_000, numPartitions=6).selectExpr(
        "nullif(if(id % 3 = 0, 0, id), 1) AS key", "md5(string(id)) AS payload"
    )
    with settings(spark, LARGE_DATA_CONF):
        joined_df = null_safe_join(df, df.groupBy("key").count(), ["key"], how)
        result_df = joined_df.groupBy("key").agg(*map(F.max, joined_df.columns[1:]))
        result_df.collect()
    assert "skew=true" in get_physical_plan(result_df)


def test_summary_pushes_down_filter_and_prunes_columns(spark):
    plan = get_query_plan(spark, "top_products_report", "formatted")
    assert "EqualTo(merchant__identifier,quillmoss-gifts)" in plan
    read_schemas = " ".join(re.findall(r"ReadSchema: (.*)", plan))
    assert (
        "service__id" in read_schemas
        and "review:" not in read_schemas
        and "url:" not in read_schemas
    )


@pytest.mark.parametrize(
    ("name", "column"),
    [
        ("check_no_future_dates", "last_updated_date"),
        ("recent_vs_catalog_rating", "created_at"),
    ],
)
def test_time_filters_are_pushed_down(spark, name, column):
    assert f"GreaterThanOrEqual({column}," in get_query_plan(spark, name, "formatted")


def test_periods_are_exploded_after_last_shuffle(spark):
    with settings(spark, LARGE_DATA_CONF):
        nodes_from_root = re.findall(
            "Generate|Expand|Exchange",
            get_query_plan(spark, "recent_vs_catalog_rating"),
        )
    assert nodes_from_root[0] == "Generate" and set(nodes_from_root[1:]) == {"Exchange"}


def test_lookup_requests_prunes_nested_products_to_sku(spark):
    plan = get_query_plan(spark, "lookup_requests", "formatted")
    assert "products:array<struct<product:struct<sku:string>>>" in plan


@pytest.mark.parametrize("name", ["dedupe_batch", "catalog_rating_as_of"])
def test_unused_nested_review_text_is_pruned(spark, name):
    assert "review:string" not in get_query_plan(spark, name, "formatted")


@pytest.mark.parametrize(
    "name",
    [
        "unwrap_review_pages",
        "source_filter",
        "check_field_types",
        "catalog_sku_collisions",
    ],
)
def test_json_body_is_parsed_once(spark, name):
    assert get_query_plan(spark, name, "formatted").count("parseJson") == 1


@pytest.mark.parametrize(
    "name",
    ["top_products_per_merchant", "most_helpful_reviews", "reliably_best_products"],
)
def test_rankings_apply_window_group_limit_before_shuffle(spark, name):
    assert re.search(r"WindowGroupLimit .*Partial", get_query_plan(spark, name))


@pytest.mark.parametrize(
    ("name", "inputs_parsed"), [("evolve_schema", 1), ("run_end_to_end", 2)]
)
def test_job_parses_inputs_once_and_avoids_cross_joins_and_python_udfs(
    spark, name, inputs_parsed
):
    plans = "".join(get_write_plans(spark, name))
    assert plans.count("parseJson") == inputs_parsed
    assert not re.search("CartesianProduct|NestedLoopJoin|EvalPython", plans)


def test_summary_uses_sort_aggregate_only_after_aggregating_by_title(spark):
    with settings(spark, LARGE_DATA_CONF):
        aggregates = re.findall(
            r"(Sort|Hash)Aggregate", get_query_plan(spark, "top_products_report")
        )
    assert aggregates == ["Sort"] * 2 + ["Hash"] * 4


def test_quality_checks_shuffle_at_most_once_per_key(spark):
    report_plan = get_write_plans(spark, "quality_report")[-1]
    keys = re.findall(r"hashpartitioning\((\w+)#", report_plan)
    assert (keys.count("url"), keys.count("review_id"), keys.count("product_sku")) == (
        1,
        0,
        1,
    )
    assert keys.count("sku") == 1
