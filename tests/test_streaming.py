"""Test that streams produce the same tables regardless of batching, order, restarts or replays."""

from random import Random

import pytest

from reviewlake import names
from reviewlake.plans import upkeep
from reviewlake.plans.bronze import register_existing_tables
from reviewlake.queries import streams
from reviewlake.queries.equivalent_sql import equivalent_sql
from reviewlake.queries.registry import QUERIES
from reviewlake.streaming import loads
from tests.awkward_data import EdgeCaseGenerator
from tests.rows import delivery, page, product, response, review
from tests.support import (
    assert_matches_sql,
    expect_crash_after_commit,
    expect_crash_before_commit,
    collect_tuples,
)


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name.startswith("stream_")]
)
def test_stream_handles_late_data_crashes_and_replays(
    spark, warehouse, inputs, monkeypatch, name
):
    monkeypatch.setattr(streams, "scratch_warehouse", lambda _: warehouse)
    monkeypatch.setattr(upkeep, "MAX_FOLDERS", 2)
    generator = EdgeCaseGenerator(seed=2)
    responses = [generator.response(row_id) for row_id in generator.ids(200)]
    rows_by_table = {
        "review_pages": [generator.page(row_id) for row_id in generator.ids(60)],
        "review_docs": [generator.delivery(row_id) for row_id in generator.ids(200)],
        "rating_responses": responses + Random(2).choices(responses, k=100),
    }
    inputs.add("bronze_product_ratings", *map(generator.catalog_row, range(20)))

    def add_batch_and_run(batch_index: int):
        for table, rows in rows_by_table.items():
            inputs.add(table, *rows[batch_index::3])
        return QUERIES[name](spark, inputs.location)

    with expect_crash_after_commit():
        add_batch_and_run(0)
    with expect_crash_before_commit():
        add_batch_and_run(1)
    result_df = add_batch_and_run(2)
    assert not result_df.isEmpty()
    assert_matches_sql(result_df, equivalent_sql()[name], str(inputs.folder))

    version = warehouse.snapshot().version
    QUERIES[name](spark, inputs.location)
    assert warehouse.snapshot().version == version


def test_concurrent_streams_merge_into_registered_existing_tables(warehouse, inputs):
    existing_rows = (
        {"_row_id": url, "_load_id": n, "url": url}
        for url, n in [("old", 1), ("new", 3)]
    )
    inputs.add("bronze_reviews", *existing_rows)
    inputs.add("bronze_review_products")
    inputs.add(
        "bronze_product_ratings",
        {"_row_id": "1", "_load_id": 1, "sku": "A", "rating": 1.0},
    )
    inputs.add("review_pages", page(1, review("old"), review("new"), load=2))
    inputs.add("rating_responses", response(1, "A", 4, load=2))
    register_existing_tables(warehouse, inputs)
    jobs = [
        loads.merge_pages(inputs.stream("review_pages")),
        loads.merge_catalog(inputs.stream("rating_responses")),
    ]
    for query in [job.start(warehouse, availableNow=True) for job in jobs]:
        query.awaitTermination()
    reviews_df = warehouse.read(names.REVIEWS).orderBy("_load_id")
    assert collect_tuples(reviews_df.select("url", "_load_id")) == [
        ("old", 2),
        ("new", 3),
    ]
    assert collect_tuples(warehouse.read(names.CATALOG).select("rating")) == [(4.0,)]


def test_summary_is_up_to_date_after_each_micro_batch(warehouse, inputs):
    inputs.add("review_docs", delivery(2, review("u", product("A"))))
    job = loads.refresh_summary(inputs.stream("review_docs", max_files_per_batch=1))
    query = job.start(warehouse, processingTime="0 seconds")

    def process_and_get_skus():
        query.processAllAvailable()
        return collect_tuples(
            warehouse.read(names.RUNNING_SUMMARY).select("product_sku")
        )

    try:
        assert process_and_get_skus() == [("A",)]
        inputs.add("review_docs", delivery(1, review("u", product("stale"))))
        assert process_and_get_skus() == [("A",)]
        inputs.add("review_docs", delivery(3, review("u", product("B"))))
        assert process_and_get_skus() == [("B",)]
    finally:
        query.stop()
