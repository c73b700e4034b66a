"""Test sketch-based estimates against exact results."""

import math
from collections import defaultdict
from datetime import date

import pytest

from reviewlake.plans import monitoring
from reviewlake.queries import insights
from reviewlake.queries.common import read_product_reviews
from reviewlake.sources.folder import DataFolder
from tests.support import run_sql, get_sample_data_dir, collect_tuples

EXACT_REACH_SQL = """
    SELECT merchant, month, count(*), count(DISTINCT service__id),
        count(DISTINCT nullif(product__sku, ''))
    FROM (
        SELECT *, coalesce(merchant__identifier, 'unknown') AS merchant,
            date_trunc('month', timezone('UTC', created_at))::DATE AS month
        FROM bronze_review_products JOIN bronze_reviews AS r ON r._row_id = _parent_id
    )
    WHERE month BETWEEN '{first}' AND '{last}'
    GROUP BY GROUPING SETS ((merchant, month), (merchant))
"""
EXACT_SKU_COUNTS_SQL = """
    SELECT scope, product__sku, count(*)
    FROM bronze_review_products, (VALUES ('all'), ('negative')) AS scopes(scope)
    WHERE product__sku <> '' AND (scope = 'all' OR rating__rating <= 2)
    GROUP BY ALL
"""
EXACT_LAGS_SQL = """
    SELECT request_merchant, list_sort(list(epoch(fetched_at - service.created_at) / 3600))
    FROM review_docs WHERE service.created_at IS NOT NULL GROUP BY ALL
"""

all_data_sets = pytest.mark.parametrize(
    "data_dir", ["sf0.1", "awkward", "empty"], indirect=True
)


def assert_close_reach(estimated: dict, exact: dict) -> None:
    assert estimated.keys() == exact.keys()
    for key, (row_count, *distinct_counts) in exact.items():
        assert estimated[key][0] == row_count
        for estimate, count in zip(estimated[key][1:], distinct_counts):
            assert abs(estimate - count) <= (max(2, 0.05 * count) if count else 0)


@all_data_sets
def test_monthly_reach_is_within_tolerance(spark, data_dir):
    exact = collect_tuples(
        run_sql(EXACT_REACH_SQL.format(first=date.min, last=date.max), data_dir)
    )
    estimated = collect_tuples(insights.approx_monthly_reach(spark, data_dir))
    assert_close_reach(
        *({row[:2]: row[2:] for row in rows} for rows in (estimated, exact))
    )


def test_estimates_reach_for_month_range_from_stored_sketches(spark, warehouse):
    data_dir = get_sample_data_dir("sf0.01")
    first_month = date(2024, 3, 1)
    last_month = date(2024, 8, 1)
    sketches_df = monitoring.build_monthly_reach_sketches(
        read_product_reviews(DataFolder(spark, data_dir))
    )
    estimated_df = monitoring.estimate_reach_between(
        warehouse.save("gold.reach", sketches_df), first_month, last_month
    )
    exact = collect_tuples(
        run_sql(EXACT_REACH_SQL.format(first=first_month, last=last_month), data_dir)
    )
    assert_close_reach(
        {row[0]: row[1:] for row in collect_tuples(estimated_df)},
        {row[0]: row[2:] for row in exact if row[1] is None},
    )


@all_data_sets
def test_lag_quantile_rank_error_is_within_half_a_percent(spark, data_dir):
    lags = dict(collect_tuples(run_sql(EXACT_LAGS_SQL, data_dir)))
    estimated = collect_tuples(insights.approx_arrival_lag_quantiles(spark, data_dir))
    assert {row[:2] for row in estimated} == {
        (name, len(hours)) for name, hours in lags.items()
    }
    for merchant, count, *estimates in estimated:
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            lower_bound = lags[merchant][
                max(math.floor((quantile - 0.005) * count), 1) - 1
            ]
            upper_bound = lags[merchant][
                min(math.ceil((quantile + 0.005) * count), count) - 1
            ]
            assert lower_bound - 1e-6 <= estimate <= upper_bound + 1e-6


def assert_heavy_hitter_skus(
    heavy_hitters: list[tuple], exact_rows: list[tuple]
) -> None:
    totals = defaultdict(int)
    for scope, _, row_count in exact_rows:
        totals[scope] += row_count
    estimates = {(scope, sku): estimate for scope, sku, estimate, _ in heavy_hitters}
    assert len(estimates) == len(heavy_hitters)
    assert all(total == totals[scope] for scope, _, _, total in heavy_hitters)
    for scope, sku, row_count in exact_rows:
        max_error = totals[scope] / 1000
        if (scope, sku) in estimates:
            assert (
                row_count >= max_error
                and abs(estimates[scope, sku] - row_count) <= max_error
            )
        else:
            assert row_count < 2 * max_error


@all_data_sets
def test_heavy_hitter_skus_are_within_tolerance(spark, data_dir):
    heavy_hitters = collect_tuples(insights.approx_heavy_skus(spark, data_dir))
    assert_heavy_hitter_skus(
        heavy_hitters, collect_tuples(run_sql(EXACT_SKU_COUNTS_SQL, data_dir))
    )


def test_finds_heavy_hitters_when_sku_cardinality_exceeds_sketch_capacity(spark):
    # 166 SKUs just above 0.2% of rows, 334 just below 0.1%, and 200,000 that occur once.
    sku_expr = "CASE id % 3 WHEN 0 THEN id % 498 WHEN 1 THEN id % 1002 ELSE id END"
    products_df = spark.range(600_000, numPartitions=100).selectExpr(
        f"string({sku_expr}) AS product__sku", "5 AS rating__rating"
    )
    exact_df = products_df.groupBy("product__sku").count().selectExpr("'all'", "*")
    heavy_hitters = collect_tuples(monitoring.find_heavy_hitter_skus(products_df))
    assert len(heavy_hitters) == 166
    assert_heavy_hitter_skus(heavy_hitters, collect_tuples(exact_df))
