"""Tests for ingesting landed API responses: write modes, options, quarantine and restarts."""

import itertools
from dataclasses import asdict
from datetime import date

import pytest

from reviewlake import names
from reviewlake.plans import bronze, merges, replay, upkeep
from reviewlake.plans.ingest import ingest, split_responses_by_outcome
from reviewlake.plans.options import WRITE_MODES, LoadOptions
from reviewlake.storage.table import Table
from reviewlake.storage.warehouse import Warehouse
from reviewlake.streaming.loads import merge_pages
from tests.awkward_data import EdgeCaseGenerator
from tests.rows import delivery, page, product, response, review
from tests.support import (
    assert_same_rows,
    snapshot_warehouse,
    expect_crash_before_commit,
    collect_tuples,
)

BRONZE_TABLES = (names.REVIEWS, names.PRODUCTS, names.CATALOG)
NO_RATINGS = LoadOptions(include_ratings=False)


@pytest.fixture
def landed(inputs):
    reviews = review("u", product("A")), review("v", product("B"))
    pages = inputs.add("review_pages", page(1, *reviews))
    return pages, inputs.add(
        "rating_responses", response(1, "A", 4.5), response(2, "B", 2)
    )


def column(warehouse, table, *columns):
    return sorted(collect_tuples(warehouse.read(table).select(*columns)), key=str)


@pytest.mark.parametrize(
    "options",
    [{"mode": "upsert"}, {"mode": "MERGE"}, {"mode": "append"}, {"max_pages": 0}],
)
def test_invalid_options_are_rejected(options):
    with pytest.raises(ValueError):
        LoadOptions(**options)


@pytest.mark.parametrize(
    ("mode", "rows"), [("merge", 2), ("replace", 2), ("append", 4)]
)
def test_reloading_is_idempotent_except_in_append_mode(warehouse, landed, mode, rows):
    ingest(warehouse, *landed, LoadOptions(mode, batch_id="first"))
    first_snapshot = snapshot_warehouse(warehouse)
    ingest(warehouse, *landed, LoadOptions(mode, batch_id="second"))
    for table in BRONZE_TABLES:
        row_ids = column(warehouse, table, "_row_id")
        assert len(row_ids) == len(set(row_ids)) == rows
    assert (snapshot_warehouse(warehouse) == first_snapshot) == (mode != "append")


@pytest.mark.parametrize("mode", WRITE_MODES)
def test_failed_load_commits_nothing_and_retry_is_idempotent(
    warehouse, inputs, landed, mode
):
    initial_pages = inputs.add("review_pages", page(0, review("old", product("A"))))
    ingest(warehouse, initial_pages, None, NO_RATINGS)
    before = snapshot_warehouse(warehouse)
    options = LoadOptions(mode, batch_id="week 2")
    with expect_crash_before_commit():
        ingest(warehouse, *landed, options)
    assert snapshot_warehouse(warehouse) == before
    for _ in range(2):
        ingest(warehouse, *landed, options)
    retained_rows = [] if mode == "replace" else [("old",)]
    assert column(warehouse, names.REVIEWS, "url") == [*retained_rows, ("u",), ("v",)]


def test_merge_replaces_duplicate_reviews_and_their_products(warehouse, inputs):
    original = review("u", product("A"), product("B"))
    initial_pages = inputs.add(
        "review_pages", page(1, original, original, review(None, product("C")))
    )
    ingest(
        warehouse, initial_pages, None, LoadOptions("replace", include_ratings=False)
    )
    updates = page(
        2, review("u", product("X")), review("u", product("B", 1), rating=None), load=2
    )
    ingest(warehouse, inputs.add("review_pages", updates), None, NO_RATINGS)
    ratings = column(warehouse, names.REVIEWS, "url", "service__rating__rating")
    assert ratings == [("u", None), (None, 5)]
    assert column(warehouse, names.PRODUCTS, "product__sku", "rating__rating") == [
        ("B", 1),
        ("C", 5),
    ]


def test_merge_writes_batch_without_rewriting_existing_files(spark, warehouse, inputs):
    for file_index in range(32):
        inputs.add_bronze(
            *(
                review(f"{file_index}-{n}", product("A"), product("B"))
                for n in range(50)
            )
        )
    bronze.register_existing_tables(warehouse, inputs, with_catalog=False)
    updates = (
        delivery(n, review(f"{n % 32}-{n // 32}", product("C"))) for n in range(100)
    )
    with warehouse.transaction() as tx:
        reviews = bronze.prepare_delivered_reviews(inputs.add("review_docs", *updates))
        bronze.merge_reviews(tx, reviews, LoadOptions())

    for table, expected_count in [(names.REVIEWS, 1_600), (names.PRODUCTS, 3_100)]:
        assert set(tx.base.read(table).inputFiles()) < set(tx.read(table).inputFiles())
        assert tx.read(table).count() == expected_count
    written_data = Table(
        reviews.select("_row_id").schema, (f"{warehouse.location}/bronze",)
    )
    assert written_data.read(spark).count() == 3 * 100


def test_load_reports_written_removed_and_quarantined_counts(warehouse, inputs, landed):
    ingest(warehouse, *landed, LoadOptions())
    reviews = (
        review("u", *map(product, "AC")),
        review("w"),
        review(None, *map(product, "DEF")),
    )
    pages = inputs.add("review_pages", page(2, *reviews), page(3, http_status=500))
    responses = inputs.add(
        "rating_responses", response(3, "A", 1, {}, {}), response(4, "C", 2)
    )
    options = LoadOptions(batch_id="second")
    assert_same_rows(
        ingest(warehouse, pages, responses, options).rows(),
        [
            ("reviews", 2, 1, 3, 1, 1),
            ("reviews__products", 2, 1, 3, 3, 1),
            ("product_ratings", 2, 1, 3, 2, 0),
        ],
    )
    rerun_report = ingest(warehouse, pages, responses, options).rows()
    assert collect_tuples(rerun_report.drop("table_name")) == [(0, 0, 3, 0, 0)] * 3


@pytest.mark.parametrize("mode", [*WRITE_MODES, "stream"])
def test_undeclared_fields_are_written_and_deleted_with_parent_rows(
    warehouse, inputs, landed, mode
):
    def read_undeclared():
        return bronze.read_undeclared_values(warehouse.snapshot()).drop(
            "record_kind", "load_id"
        )

    extended_product = product("A") | {
        "media": [{"kind": "photo"}, None, {"sizes": [2, 0.5]}]
    }
    extended_review = review(
        "u", product("B"), extended_product, reply={"resolved": True}
    ) | {"channel": "app"}
    pages = inputs.add("review_pages", page(2, extended_review))
    rating_record = {"sku": "A", "rating": {"count": 7}}
    responses = inputs.add("rating_responses", response(3, "A", rating_record))
    if mode == "stream":
        ingest(warehouse, landed[0], responses, LoadOptions())
        merge_pages(inputs.stream("review_pages")).catch_up(warehouse)
    else:
        ingest(warehouse, pages, responses, LoadOptions(mode, batch_id="rich"))
    expected_rating_row = ("A", "rating__count", "", None, 7.0, None)
    assert_same_rows(
        read_undeclared(),
        [
            expected_rating_row,
            ("u", "channel", "", "app", None, None),
            ("u", "service__reply__resolved", "", None, None, True),
            ("u", "products__media__kind", "1,0", "photo", None, None),
            ("u", "products__media__sizes", "1,2,0", None, 2.0, None),
            ("u", "products__media__sizes", "1,2,1", None, 0.5, None),
        ],
    )
    ingest(warehouse, landed[0], None, NO_RATINGS)
    assert collect_tuples(read_undeclared()) == [expected_rating_row]


def test_replace_with_empty_batch_truncates_bronze_tables(warehouse, inputs, landed):
    ingest(warehouse, *landed, LoadOptions())
    ingest(warehouse, inputs.add("review_pages"), landed[1], LoadOptions("replace"))
    assert all(warehouse.read(table).isEmpty() for table in BRONZE_TABLES)


def test_disabling_ratings_leaves_catalog_unchanged(warehouse, landed):
    ingest(warehouse, *landed, LoadOptions())
    ingest(warehouse, landed[0], None, LoadOptions("replace", include_ratings=False))
    assert column(warehouse, names.CATALOG, "sku") == [("A",), ("B",)]


def test_invalid_records_are_quarantined_once(warehouse, inputs):
    # The truncated JSON body is synthetic.
    pages = inputs.add(
        "review_pages",
        page(1, review(None, *map(product, "ABCD"))),
        page(2, body='{"revi'),
    )
    responses = inputs.add(
        "rating_responses",
        *[response(1, "A", http_status=500), response(2, "B", {"rating": 4})] * 2,
        response(3, "C"),
        response(4, "D", {"sku": "D2", "rating": 1, "average_rating": 4}),
        response(5, "unreviewed", 4),
    )
    for _ in range(2):
        ingest(warehouse, pages, responses, LoadOptions())
    assert column(warehouse, names.QUARANTINED_PAGES, "body", "reason") == [
        ('{"revi', "bad_json")
    ]
    assert column(warehouse, names.QUARANTINED_REVIEWS, "reason") == [("null_url",)]
    assert column(warehouse, names.QUARANTINED_LOOKUPS, "reason") == [
        ("empty",),
        ("http_error",),
    ]
    assert column(warehouse, names.QUARANTINED_ANSWERS, "request_sku") == [("B",)]
    assert column(warehouse, names.CATALOG, "sku", "category") == [("D2", "positive")]

    split_responses_by_outcome(warehouse, responses)
    assert column(warehouse, names.ACCEPTED_LOOKUPS, "response_id") == [
        (2,),
        (4,),
        (5,),
    ]
    assert column(warehouse, names.REJECTED_LOOKUPS, "response_id") == [(1,), (3,)]


def test_load_filters_by_max_pages_date_range_and_period(warehouse, inputs):
    dated_reviews = (
        review(f"day {day}", product(str(day)), day=day) for day in (1.99, 2, 3.99, 4)
    )
    pages = inputs.add(
        "review_pages",
        page(1, total=3),
        page(2, *dated_reviews, review("undated", created_at=None), number=2),
        page(3, review("beyond the cap", day=2), number=3),
    )
    responses = inputs.add(
        "rating_responses",
        response(1, "2", 3, since_period="30days"),
        response(2, "2", 5),
        response(3, "4", 1, since_period="30days"),
    )
    options = LoadOptions(
        max_pages=2, period_days=30, since=date(2024, 1, 2), until=date(2024, 1, 3)
    )
    ingest(warehouse, pages, responses, options)
    assert column(warehouse, names.REVIEWS, "url") == [("day 2",), ("day 3.99",)]
    assert column(warehouse, names.CATALOG, "sku", "rating") == [("2", 3.0)]


def test_merge_deliveries_logs_changes_and_is_idempotent(warehouse, inputs):
    inserts = inputs.add("review_docs", delivery(1, review("u", *map(product, "AAB"))))
    updates = inputs.add("review_docs", delivery(2, review("u", product("B")), load=2))
    assert collect_tuples(merges.merge_deliveries(warehouse, inserts)) == [
        ("u", 1, "insert", 0, 0, 3, 0)
    ]
    assert collect_tuples(merges.merge_deliveries(warehouse, updates)) == [
        ("u", 2, "update", 1, 3, 1, 1)
    ]
    before = snapshot_warehouse(warehouse)
    merges.merge_deliveries(warehouse, updates)
    assert all(
        snapshot_warehouse(warehouse)[table] == before[table]
        for table in BRONZE_TABLES[:2]
    )


def test_incremental_replay_matches_full_replay(warehouse, inputs):
    modes = ["append", "replace", "append", "upsert", "merge", "append"]
    loads = inputs.add(
        "load_runs", *({"load_id": n, "write_mode": m} for n, m in enumerate(modes))
    )
    urls = [
        ["gone"],
        ["a", "b", None],
        ["a"],
        ["refused"],
        ["a", "a", None],
        ["a"],
        ["unlisted"],
    ]
    rows = [
        delivery(10 * load_id + position, review(url, product("A")), load=load_id)
        for load_id, batch in enumerate(urls)
        for position, url in enumerate(batch)
    ]
    deliveries = inputs.add("review_docs", *rows)
    for max_load_id in (0, 2, 6, 6):
        replay.replay_deliveries(
            warehouse, deliveries.filter(f"load_id <= {max_load_id}"), loads
        )
    assert column(warehouse, names.REVIEWS, "_source_id") == [
        (11,),
        (12,),
        (41,),
        (50,),
    ]
    assert column(warehouse, names.PRODUCTS, "_parent_id") == column(
        warehouse, names.REVIEWS, "_row_id"
    )
    assert column(warehouse, names.QUARANTINED_REVIEWS, "_source_id") == [(42,)]
    rejected_loads = warehouse.read(names.REPLAYED_LOADS).filter("NOT applied")
    assert_same_rows(
        rejected_loads.select("load_id", "write_mode"), [(3, "upsert"), (6, None)]
    )


def test_late_registered_load_does_not_overwrite_newer_load(warehouse, inputs):
    rows = (
        delivery(load_id, review(f"u{load_id}"), load=load_id) for load_id in (1, 2, 3)
    )
    deliveries = inputs.add("review_docs", *rows)
    for modes in [{2: "merge"}, {1: "replace", 3: "append"}]:
        inputs.add(
            "load_runs",
            *({"load_id": n, "write_mode": mode} for n, mode in modes.items()),
        )
        replay.replay_deliveries(warehouse, deliveries, inputs.read("load_runs"))
    assert column(warehouse, names.REVIEWS, "url") == [("u2",), ("u3",)]
    load_statuses = column(warehouse, names.REPLAYED_LOADS, "load_id", "applied")
    assert load_statuses == [(1, False), (2, True), (3, True)]


def test_replay_landed_matches_sequential_ingestion(spark, warehouse, inputs, tmp_path):
    options_by_load = {
        1: LoadOptions("merge", max_pages=5),
        2: LoadOptions("replace", max_pages=2, include_ratings=False),
        3: LoadOptions("append", max_pages=5, period_days=30, batch_id="3"),
        4: LoadOptions(
            "merge", max_pages=1, since=date(2024, 12, 25), until=date(2025, 1, 1)
        ),
    }
    generator = EdgeCaseGenerator(seed=3)
    page_keys = itertools.product(options_by_load, range(4), (1, 2, 3))
    pages = inputs.add(
        "review_pages",
        *(
            generator.page(fetch_id)
            | {"load_id": load_id, "listing_id": listing_id, "page": page_number}
            for fetch_id, (load_id, listing_id, page_number) in enumerate(page_keys)
        ),
    )
    responses = inputs.add("rating_responses", *map(generator.response, range(600)))
    loads = inputs.add(
        "load_runs",
        *(
            asdict(opts)
            | {
                "load_id": load_id,
                "write_mode": opts.mode,
                "since_date": opts.since,
                "until_date": opts.until,
            }
            for load_id, opts in options_by_load.items()
        ),
    )
    replay.replay_landed(warehouse, pages, responses, loads)

    sequential_warehouse = Warehouse(spark, str(tmp_path / "one_by_one"))
    for load_id, options in options_by_load.items():
        ingest(
            sequential_warehouse,
            pages.filter(f"load_id = {load_id}"),
            responses,
            options,
        )
    assert set(column(warehouse, names.REVIEWS, "_load_id")) == {(2,), (3,), (4,)}
    assert_same_rows(
        *(
            bronze.build_inventory(wh.snapshot())
            for wh in (warehouse, sequential_warehouse)
        )
    )


def test_compaction_quarantines_appended_duplicates_and_is_idempotent(
    warehouse, landed
):
    for batch_id in "ab":
        ingest(warehouse, *landed, LoadOptions("append", batch_id=batch_id))
    upkeep.compact(warehouse)
    first_snapshot = snapshot_warehouse(warehouse)
    assert bronze.build_inventory(warehouse.snapshot()).count() == 6
    assert column(warehouse, names.COMPACTED_REVIEWS, "reason") == [("superseded",)] * 2
    assert column(warehouse, names.COMPACTED_PRODUCTS, "reason") == [("no_parent",)] * 2
    upkeep.compact(warehouse)
    assert snapshot_warehouse(warehouse) == first_snapshot
