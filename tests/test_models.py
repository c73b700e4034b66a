"""Tests for the silver and gold layers, using a hand-computed product summary."""

import re
from hashlib import sha256
from random import Random

import pytest

from reviewlake import names
from reviewlake.plans import bronze, gold, merchant_summaries, quality, running_summary
from reviewlake.plans.ingest import ingest
from reviewlake.plans.options import LoadOptions
from reviewlake.queries.models import (
    publish_layers,
    summary_changes,
    top_products_report,
)
from reviewlake.storage.scratch import materialize
from tests.rows import SHOP, day_timestamp, delivery, page, product, response, review
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    settings,
    shuffled_bytes,
    collect_tuples,
    written_frames,
)

REVIEWS = [
    review(
        "r1", product("A", 5, "love it", day=1), product("A", 4, title="Mug XL", day=2)
    ),
    review(
        "r2",
        product("A", 1, "", day=5),
        product("B", 2, "poor", "Card", day=5),
        rating=2,
    ),
    review(
        "r3",
        product("B", 4, title="Card", day=7),
        product("C", 5, title="Vase", day=8),
        rating=None,
        id=None,
    ),
    review("r4", product("A", 5, day=9), merchant="other"),
    review("r5", product("A", 3, day=9), merchant=None),
    review("r6"),
]
NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture
def loaded(warehouse, inputs):
    pages = inputs.add("review_pages", page(1, *REVIEWS))
    responses = inputs.add(
        "rating_responses", response(1, "A", 4.5), response(2, "B", 3)
    )
    ingest(warehouse, pages, responses, LoadOptions())
    return warehouse


def concat_skus(df):
    return "".join(sku or "-" for (sku,) in collect_tuples(df.select("product_sku")))


def test_builds_product_summary_and_rankings(spark, loaded):
    assert collect_tuples(gold.build_models(loaded, SHOP)) == [
        (
            SHOP,
            "A",
            "Mug XL",
            2,
            3.33,
            4.0,
            4.5,
            -1.17,
            day_timestamp(5),
            day_timestamp(1),
            2,
            1,
            2,
            "positive",
        ),
        (
            SHOP,
            "B",
            "Card",
            1,
            3.0,
            2.0,
            3.0,
            0.0,
            day_timestamp(7),
            day_timestamp(5),
            1,
            1,
            1,
            "neutral",
        ),
        (
            SHOP,
            "C",
            "Vase",
            0,
            5.0,
            None,
            None,
            None,
            day_timestamp(8),
            day_timestamp(8),
            0,
            0,
            1,
            "positive",
        ),
    ]
    assert concat_skus(spark.table(loaded.sql_name(names.RATINGS_SUMMARY))) == "CAB"
    assert concat_skus(spark.table(loaded.sql_name(names.TOP_PRODUCTS))) == "ABC"


def test_null_merchant_defaults_to_unknown(loaded):
    gold.build_models(loaded, "unknown")
    staged_reviews = loaded.published(names.STAGED_REVIEWS)
    assert collect_tuples(
        staged_reviews.select("review_id", *staged_reviews.columns[-7:])
    ) == [("r5", "unknown", 1, 5, "unmoderated", "unverified", 0, "en_GB")]


def test_silver_reflects_bronze_and_duplicate_catalog_rows_fan_out_counts(
    spark, loaded, inputs
):
    gold.build_models(loaded, SHOP)
    pages = inputs.add("review_pages", page(2, review("r7", product("B", 1)), load=2))
    responses = inputs.add("rating_responses", response(3, "B", 2, load=2))
    ingest(loaded, pages, responses, LoadOptions("append", batch_id="2"))
    assert spark.table(loaded.sql_name(names.STAGED_REVIEWS)).count() == 5
    assert spark.table(loaded.sql_name(names.STAGED_RATINGS)).count() == 3

    row = gold.build_models(loaded, SHOP).filter("product_sku = 'B'").first()
    assert (row.review_count, row.avg_product_review_rating, row.catalog_rating) == (
        2,
        2.33,
        3,
    )
    assert (row.reviews_with_text, row.negative_reviews, row.positive_reviews) == (
        2,
        4,
        2,
    )


def test_other_session_sees_silver_update_on_load_and_gold_on_rebuild(spark, inputs):
    inputs.add_bronze(
        review("u", product("A"), product(None)), review("v", merchant="other")
    )
    inputs.add_catalog(("A", 4.0), ("A", 3.0))
    updates = (
        review("u", product("B")),
        review("w", product("B"), product("C")),
        review(None),
    )
    inputs.add("review_docs", *map(delivery, range(3), updates))
    # (row count, distinct key count, review count) before and after the load.
    expected_counts = {
        "bronze.reviews": [(2, 2, None), (3, 3, None)],
        "bronze.reviews__products": [(2, 1, None), (3, 2, None)],
        "bronze.product_ratings": [(2, 1, None), (2, 1, None)],
        "silver.stg_reviews": [(1, 1, None), (2, 2, None)],
        "silver.stg_product_ratings": [(2, 1, None), (2, 1, None)],
        "gold.product_summary": [(2, 1, 2), (2, 2, 3)],
        "gold.product_ratings_summary": [(2, 1, 2), (2, 2, 3)],
        "gold.top_products_by_reviews": [(2, 1, 2), (2, 2, 3)],
    }
    assert_same_rows(
        publish_layers(spark, inputs.location, SHOP),
        [
            (stage, *name.split("."), *counts)
            for name, (old, new) in expected_counts.items()
            for stage, counts in zip(
                ("built", "loaded", "rebuilt"),
                (old, old if "gold" in name else new, new),
            )
        ],
    )


def test_published_files_are_scanned_once_across_stages(spark, inputs):
    inputs.add_bronze(review("u", product("A")), review("v", product("A")))
    inputs.add_catalog(("A", 4.0))
    inputs.add("review_docs", delivery(1, review("u", product("B"))))
    with written_frames() as written_dfs:
        publish_layers(spark, inputs.location, SHOP)
    scanned_keys = []
    for counts_df in (df for df in written_dfs if "row_count" in df.columns):
        counts_df.collect()
        final_plan = get_physical_plan(counts_df).partition("== Initial Plan ==")[0]
        scanned_keys += re.findall(
            r"FileScan parquet \S*\b(product__sku|sku|url)#", final_plan
        )
    # The catalog never changes. Products and both review relations change once, during the load.
    assert [scanned_keys.count(key) for key in ("sku", "product__sku", "url")] == [
        1,
        3,
        6,
    ]


def test_each_stage_reports_point_in_time_counts(spark, inputs, monkeypatch):
    inputs.add_bronze(review("u", product("A")))
    inputs.add_catalog(("A", 4.0))
    inputs.add("review_docs")
    original_build_models = gold.build_models

    def duplicate_catalog_and_build(warehouse, merchant):
        with warehouse.transaction() as tx:
            tx.append(names.CATALOG, tx.read(names.CATALOG))
        return original_build_models(warehouse, merchant)

    monkeypatch.setattr(gold, "build_models", duplicate_catalog_and_build)
    counts_df = publish_layers(spark, inputs.location, SHOP)
    assert_same_rows(
        counts_df.filter("endswith(relation_name, 'product_ratings')").select(
            "stage", "row_count"
        ),
        [("built", 2), ("loaded", 2), ("rebuilt", 4)] * 2,
    )


def test_published_counts_handle_empty_tables_and_null_empty_or_duplicate_keys(
    spark, inputs
):
    inputs.add_bronze(review(""), review(""), review(None))
    inputs.add("bronze_review_products", {"_row_id": "orphan", "_list_idx": 0})
    inputs.add_catalog()
    update = review("", product(""), product(""))
    inputs.add("review_docs", delivery(1, update), delivery(2, update))
    counts_df = publish_layers(spark, inputs.location, SHOP).orderBy("stage")

    def get_counts(relation):
        return [
            row[3:]
            for row in collect_tuples(
                counts_df.filter(counts_df.relation_name == relation)
            )
        ]

    assert (
        get_counts("reviews")
        == get_counts("stg_reviews")
        == [(3, 1, None), (2, 1, None), (2, 1, None)]
    )
    assert get_counts("reviews__products") == [(1, 0, None), (3, 1, None), (3, 1, None)]
    assert (
        get_counts("product_ratings")
        == get_counts("stg_product_ratings")
        == [(0, 0, None)] * 3
    )
    assert get_counts("product_summary") == [(0, 0, 0), (0, 0, 0), (1, 1, 1)]


def test_rankings_break_ties_by_ascending_sku_with_nulls_last(warehouse, inputs):
    ratings = {None: 5, "F": 5, "E": 4, "D": 4, "C": 1, "B": 1, "A": None}
    products = map(product, ratings, ratings.values())
    pages = inputs.add("review_pages", page(1, review("u", *products)))
    ingest(warehouse, pages, None, LoadOptions(include_ratings=False))
    summary = gold.build_models(warehouse, SHOP)
    assert concat_skus(summary) == "ABCDEF-"
    assert concat_skus(warehouse.published(names.TOP_PRODUCTS)) == "ABCDE"
    assert concat_skus(warehouse.published(names.RATINGS_SUMMARY)) == "F-DEBCA"
    assert concat_skus(gold.top_products_report(summary).orderBy("place")) == "F-DEB"


def test_top_products_report_handles_duplicate_reviews_and_missing_values(
    spark, inputs
):
    inputs.add_bronze(
        review(
            "u",
            product("A", 5),
            product("A", 5),
            product("A", 4, title="Vase"),
            id="same",
        ),
        review(
            "v", product("A", 3, title=None), product("", None, title=""), id="same"
        ),
        review("w", product("A", 1, title=None), product(None, 2, title=None), id=None),
        review("x", product("A", None), id=""),
    )
    assert_same_rows(
        top_products_report(spark, inputs.location, SHOP),
        [(1, "A", "Vase", 2, 3.6), (2, "", "", 1, None), (3, None, None, 0, 2.0)],
    )


@pytest.mark.parametrize("only_report", [True, False])
def test_ratings_and_dates_are_not_shuffled_per_service_review(spark, only_report):
    def measure_shuffle_bytes(value_expr):
        df = spark.range(20_000, numPartitions=2).selectExpr(
            f"'{SHOP}' AS merchant_id",
            "'A' AS product_sku",
            "'Mug' AS product_title",
            "string(id) AS service_id",
            f"{value_expr} AS product_review_rating",
            f"{value_expr} AS service_rating",
            f"timestamp_seconds({value_expr}) AS review_created_at",
            "true AS has_text",
        )
        metrics = gold.aggregate_review_metrics(df)
        with shuffled_bytes(spark) as sizes:
            materialize(gold.top_products_report(metrics) if only_report else metrics)
        return sum(sizes)

    # Hashes are incompressible, so shuffling them per review would increase the shuffle size.
    assert measure_shuffle_bytes("abs(hash(id))") < 1.05 * measure_shuffle_bytes("5")


def test_rebuilding_one_merchant_leaves_others_unchanged(warehouse, inputs):
    merchants = [SHOP, SHOP.upper(), "", "a/b=c"]
    responses = inputs.add("rating_responses")

    def add_deliveries(rating):
        reviews = (review(m, product("A", rating), merchant=m) for m in merchants)
        return inputs.add("review_docs", *map(delivery, range(4), reviews))

    initial_files = set(
        merchant_summaries.rebuild(warehouse, add_deliveries(5), responses).inputFiles()
    )
    summary = merchant_summaries.rebuild(warehouse, add_deliveries(1), responses, SHOP)
    assert initial_files < set(summary.inputFiles())
    averages = summary.select("merchant_id", "avg_product_review_rating")
    assert_same_rows(averages, zip(merchants, [1.0, 5.0, 5.0, 5.0]))


def test_running_summary_retracts_superseded_values(loaded, inputs):
    with loaded.transaction() as tx:
        running_summary.rebuild(tx)
    initial_version = loaded.snapshot().version
    initial_summary = loaded.read(names.RUNNING_SUMMARY)
    update = inputs.add(
        "review_docs", delivery(1, review("r3", product("B", 1), product("D")))
    )
    for _ in range(2):
        with loaded.transaction() as tx:
            running_summary.apply_deliveries(tx, update)
        changes = running_summary.diff_summaries(
            initial_summary, loaded.read(names.RUNNING_SUMMARY)
        )
        assert_same_rows(
            changes.select("product_sku", "change", "new_avg_product_review_rating"),
            [("B", "changed", 1.5), ("C", "withdrawn", None), ("D", "new", 5.0)],
        )
    unchanged_df = loaded.read(names.RUNNING_SUMMARY).filter(
        f"refreshed_in = {initial_version}"
    )
    assert concat_skus(unchanged_df) == "AAA"


def test_running_summary_counts_distinct_service_reviews_across_urls(warehouse, inputs):
    def apply_delivery(delivery_id, document):
        with warehouse.transaction() as tx:
            deliveries = inputs.add("review_docs", delivery(delivery_id, document))
            running_summary.apply_deliveries(tx, deliveries)
        columns = (
            "review_count",
            "positive_reviews",
            "product_title",
            "latest_review_date",
        )
        return collect_tuples(warehouse.read(names.RUNNING_SUMMARY).select(*columns))

    assert apply_delivery(1, review("u", product("A"), id="s")) == [
        (1, 1, "Mug", day_timestamp(1))
    ]
    assert apply_delivery(2, review("v", product("A", title="Z", day=2), id="s")) == [
        (1, 2, "Z", day_timestamp(2))
    ]
    assert apply_delivery(3, review("v", product("A", title="Z", day=2), id="t")) == [
        (2, 2, "Z", day_timestamp(2))
    ]
    assert apply_delivery(4, review("v", product("A", 2**63 - 1), id="s")) == [
        (1, 2, "Mug", day_timestamp(1))
    ]
    assert apply_delivery(5, review("v", id="s")) == [(1, 1, "Mug", day_timestamp(1))]
    assert warehouse.read(names.RUNNING_SUMMARY).first().avg_product_review_rating == 5

    other_job_pages = inputs.add("review_pages", page(1, review("w", product("A"))))
    ingest(warehouse, other_job_pages, None, LoadOptions(include_ratings=False))
    assert apply_delivery(6, review("x")) == [(2, 2, "Mug", day_timestamp(1))]


@pytest.fixture
def long_history(inputs):
    """Seed many reviews of product A and a delivery that retracts product B's latest review."""
    urls = (sha256(str(i).encode()).hexdigest() for i in range(20_000))
    product_b_reviews = review("u", product("B", 1)), review("v", product("B", day=2))
    inputs.add_bronze(*(review(url, product("A")) for url in urls), *product_b_reviews)
    inputs.add("review_docs", delivery(1, review("v", product("C"))))
    return inputs


def test_refresh_does_not_shuffle_historical_data(spark, warehouse, long_history):
    bronze.register_existing_tables(warehouse, long_history, with_catalog=False)
    with settings(spark, NO_BROADCAST_CONF):
        with shuffled_bytes(spark) as rebuild_bytes, warehouse.transaction() as tx:
            running_summary.rebuild(tx)
        for _ in range(2):
            with shuffled_bytes(spark) as refresh_bytes, warehouse.transaction() as tx:
                running_summary.apply_deliveries(tx, long_history.read("review_docs"))
            assert sum(refresh_bytes) < sum(rebuild_bytes) / 20
    columns = "product_sku", "review_count", "latest_review_date"
    summary = warehouse.read(names.RUNNING_SUMMARY).select(*columns)
    assert_same_rows(
        summary,
        [
            ("A", 20_000, day_timestamp(1)),
            ("B", 1, day_timestamp(1)),
            ("C", 1, day_timestamp(1)),
        ],
    )


def test_summary_changes_shuffle_size_is_close_to_one_rebuild(
    spark, warehouse, long_history
):
    bronze.register_existing_tables(warehouse, long_history, with_catalog=False)
    with settings(spark, NO_BROADCAST_CONF):
        with shuffled_bytes(spark) as rebuild_bytes, warehouse.transaction() as tx:
            running_summary.rebuild(tx)
        with shuffled_bytes(spark) as diff_bytes:
            changes = materialize(summary_changes(spark, str(long_history.folder)))
    assert sum(diff_bytes) < 1.1 * sum(rebuild_bytes)
    assert_same_rows(
        changes.select("product_sku", "change", "old_review_count", "new_review_count"),
        [("B", "changed", 2, 1), ("C", "new", None, 1)],
    )


@pytest.mark.parametrize("keep_later", [False, True])
def test_refresh_shuffles_full_rows_only_for_conflicting_keys(
    spark, warehouse, inputs, keep_later
):
    # Synthetic review texts that compress poorly.
    texts = [Random(seed).randbytes(2_000).hex() for seed in range(500)]
    unique_reviews = (
        review(f"new-{n}", product("A", text=text)) for n, text in enumerate(texts)
    )
    updates = (
        review("u", product("C")),
        review("u", product("D")),
        review(None, product("E")),
    )
    inputs.add_bronze(review("u", product("B")))
    deliveries = inputs.add(
        "review_docs", *map(delivery, range(503), [*unique_reviews, *updates])
    )
    bronze.register_existing_tables(warehouse, inputs, with_catalog=False)
    with warehouse.transaction() as tx:
        running_summary.rebuild(tx)
    with settings(spark, NO_BROADCAST_CONF):
        with shuffled_bytes(spark) as refresh_bytes, warehouse.transaction() as tx:
            running_summary.apply_deliveries(
                tx, deliveries, LoadOptions(keep_later=keep_later)
            )
    assert sum(refresh_bytes) < sum(map(len, texts)) / 10
    summary = warehouse.read(names.RUNNING_SUMMARY).select(
        "product_sku", "review_count"
    )
    assert_same_rows(summary, [("A", 500), ("D", 1)])


def test_rebuild_does_not_broadcast_full_tables(warehouse, inputs):
    inputs.add_bronze(review("u", product("A")))
    bronze.register_existing_tables(warehouse, inputs, with_catalog=False)
    with written_frames() as written_dfs, warehouse.transaction() as tx:
        running_summary.rebuild(tx)
    assert ["Broadcast" in get_physical_plan(df) for df in written_dfs] == [False]


def test_validation_routes_each_product_row_to_exactly_one_table(loaded, inputs):
    pages = inputs.add(
        "review_pages", page(2, review("r7", product(None, 9), product("A", 9)))
    )
    ingest(loaded, pages, None, LoadOptions(include_ratings=False))
    quality.validate_product_rows(loaded)
    valid_df, quarantined_df = map(
        loaded.read, (names.CLEAN_PRODUCTS, names.QUARANTINED_PRODUCTS)
    )
    assert_same_rows(
        valid_df.union(quarantined_df).drop("reason"), loaded.read(names.PRODUCTS)
    )
    assert_same_rows(quarantined_df.select("reason"), [("null_sku",), ("bad_rating",)])
    assert collect_tuples(
        valid_df.filter("reason = 'no_catalog_row'").select("product__sku")
    ) == [("C",)]
