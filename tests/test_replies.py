"""Test decoding of raw review pages and lookup responses. The malformed bodies are synthetic."""

from datetime import timedelta

from reviewlake.functions.json_values import MAX_DEPTH
from reviewlake.plans import archive, quality
from reviewlake.sources import lookups, pages
from reviewlake.sources.folder import DataFolder
from tests.rows import day_timestamp, delivery, page, product, response, review
from tests.support import assert_same_rows, collect_tuples

VALID_BODY = '{"reviews": []}'


def test_decode_pages_requires_valid_json_with_reviews_array(inputs):
    cases = {(200, VALID_BODY): None, (399, f"\n {VALID_BODY}\r\n"): None}
    cases |= {
        (None, VALID_BODY): "transport_error",
        (400, VALID_BODY): "http_error",
        (503, None): "http_error",
    }
    for body in [
        None,
        "",
        "<html>",
        VALID_BODY[:-1],
        VALID_BODY + "x",
        VALID_BODY + VALID_BODY,
        VALID_BODY + "]",
        VALID_BODY + ",0]",
    ]:
        cases[200, body] = "bad_json"
    for body in [
        "{'reviews': []}",
        '{"reviews": [],}',
        '{"reviews": [NaN]}',
        f"{VALID_BODY},{VALID_BODY}",
    ]:
        cases[200, body] = "bad_json"
    for body in [
        "null",
        "7",
        f"[{VALID_BODY}]",
        "{}",
        '{"reviews": null}',
        '{"reviews": {}}',
    ]:
        cases[200, body] = "no_reviews"
    rows = (
        page(i, http_status=status, body=body) for i, (status, body) in enumerate(cases)
    )
    decoded_df = pages.decode_pages(inputs.add("review_pages", *rows))
    actual = collect_tuples(decoded_df.select("http_status", "body", "reason"))
    assert {(status, body): reason for status, body, reason in actual} == cases


def test_duplicate_keys_and_oversized_values_drop_no_reviews_in_new_session(
    spark, inputs
):
    def build_nested_json(depth: int) -> str:
        return '{"a":' * depth + "1" + "}" * depth

    extra_fields = [
        '"x": 1, "x": 22',
        f'"x": "{"s" * 21_000_000}"',
        f'"x": {"9" * 1_001}',
        f'"x": {"[" * 1_001}333{"]" * 1_001}',
        f'"id": {build_nested_json(MAX_DEPTH - 10)}',
    ]
    bodies = (
        '{"reviews": [{"url": "a"}, {"url": "?", "url": "b", %s}]}' % x
        for x in extra_fields
    )
    inputs.add("review_pages", *(page(i, body=body) for i, body in enumerate(bodies)))
    new_session_inputs = DataFolder(spark.newSession(), inputs.location)
    reviews_df = pages.explode_full_reviews(new_session_inputs.read("review_pages"))
    lengths = [2, 21_000_000, len("Infinity"), 3, 1]
    assert_same_rows(
        reviews_df.selectExpr("fetch_id", "url", "length(get(_undeclared, 0).value)"),
        [
            row
            for i, length in enumerate(lengths)
            for row in [(i, "a", None), (i, "b", length)]
        ],
    )


def test_unexpected_nested_values_in_declared_fields_are_undeclared(inputs):
    malformed = {
        "url": {"x": 1},
        "id": ["declared"],
        "merchant": [{"identifier": "declared", "y": 2}],
    }
    documents = [
        malformed | {"products": {"z": 3}, "service": {"rating": {"": 4}}},
        [{"w": 5}],
        "text",
    ]
    reviews_df = pages.explode_full_reviews(
        inputs.add("review_pages", page(1, *documents))
    )
    assert_same_rows(
        reviews_df.selectExpr("inline(_undeclared)").select(
            "path", "positions", "value"
        ),
        [
            (["url", "x"], [], "1"),
            (["merchant", None, "y"], [0], "2"),
            (["products", "z"], [], "3"),
            (["service", "rating", ""], [], "4"),
            ([None, "w"], [0], "5"),
        ],
    )


def test_parses_iso_8601_calendar_timestamp_formats(inputs):
    cases = {
        "2024-01-01T12:00Z": day_timestamp(1.5),
        "2024-01-01T13:00+01:00": day_timestamp(1.5),
        "2024-01-01T12:00:00,5Z": day_timestamp(1.5) + timedelta(seconds=0.5),
        "20240101T120000Z": day_timestamp(1.5),
        "20240101T0630-0530": day_timestamp(1.5),
        "2024-01-01T12Z": day_timestamp(1.5),
        "2024-01-01T12:00": None,
        "20240231T120000Z": None,
    }
    reviews = ({"url": text, "last_updated_date": text} for text in cases)
    pages_df = inputs.add("review_pages", page(1, *reviews))
    assert_same_rows(
        pages.explode_flat_reviews(pages_df).select("url", "last_updated_date"),
        cases.items(),
    )
    assert_same_rows(
        quality.find_type_mismatches(pages_df).select("review_idx"), [(6,), (7,)]
    )


def test_type_mismatch_does_not_affect_other_fields(inputs):
    products = [product("A", 4.5), "junk", None, product(7, 2)]
    malformed = review("u", *products, rating="3", helpful_votes=2) | {
        "merchant": "shop"
    }
    pages_df = inputs.add(
        "review_pages", page(1, malformed, None, review("v") | {"products": {}})
    )
    reviews_df = pages.unwrap_reviews(pages.decode_pages(pages_df)).select(
        "review_idx",
        "url",
        "merchant.identifier",
        "service.rating.rating",
        "service.helpful_votes",
        "products.product.sku",
        "products.rating.rating",
    )
    assert_same_rows(
        reviews_df.toDF(*"abcdefg"),
        [
            (0, "u", None, None, 2, ["A", None, None, None], [None, None, None, 2]),
            (1, None, None, None, None, None, None),
            (2, "v", "shop", 5, None, None, None),
        ],
    )
    assert_same_rows(
        quality.find_type_mismatches(pages_df),
        [
            (1, 0, None, "service__rating__rating", "string"),
            (1, 0, 0, "products__rating__rating", "number"),
        ],
    )


def test_single_conflicting_value_widens_inferred_type(inputs):
    ts = "2024-01-01T00:00:00+01:00"
    first = {
        "whole": 1,
        "real": 1,
        "time": ts,
        "text": ts,
        "mixed": True,
        "never": None,
    }
    second = {
        "whole": 2,
        "real": 1.0,
        "time": ts,
        "text": "n/a",
        "mixed": 1,
        "l": [{"ok": False}],
    }
    pages_df = inputs.add("review_pages", page(1, first), page(2, second, load=2))
    assert_same_rows(
        archive.infer_review_schema(pages_df),
        [
            ("whole", "bigint", 2, 1),
            ("real", "double", 2, 1),
            ("time", "timestamp", 2, 1),
            ("text", "string", 2, 1),
            ("mixed", "string", 2, 1),
            ("l__ok", "boolean", 1, 2),
        ],
    )


def test_pagination_stops_at_total_or_max_pages_and_skips_gaps(inputs):
    def build_listing(listing_id, load_id, total_pages, page_numbers):
        return [
            page(
                10 * listing_id + n,
                review("u"),
                listing=listing_id,
                number=n,
                total=total_pages,
                load=load_id,
            )
            for n in page_numbers
        ]

    pages_df = inputs.add(
        "review_pages",
        *build_listing(1, 1, 9, [0, 1, 3, 4]),
        *build_listing(2, 1, 2, [1, 2, 3]),
        *build_listing(3, 1, None, [1, 2]),
        *build_listing(4, 1, 9, [2]),
        *build_listing(5, 99, 9, [1, 2]),
    )
    loads_df = inputs.add("load_runs", {"load_id": 1, "max_pages": 3})
    assert_same_rows(
        pages.scan_listings(pages_df, loads_df, ["url"]).select("listing_id", "page"),
        [(1, 1), (1, 3), (2, 1), (2, 2), (3, 1), (5, 1)],
    )
    assert_same_rows(
        pages.compute_listing_completeness(pages_df).select(
            "listing_id", "missing_pages", "first_missing_page"
        ),
        [(1, 6, 2), (2, 0, None), (3, 0, None), (4, 8, 1), (5, 7, 3)],
    )


def test_each_non_empty_sku_is_requested_once_per_load_with_load_options(inputs):
    multi_product = review(
        "u", product("A"), product("A"), product("a"), product(None), product(""), {}
    )
    deliveries_df = inputs.add(
        "review_docs",
        delivery(1, multi_product),
        delivery(2, review(None, product("A"), product(" "))),
        delivery(3, review("v")),
        *(
            delivery(10 + load_id, review("w", product("B")), load=load_id)
            for load_id in (2, 3, 4)
        ),
    )
    loads_df = inputs.add(
        "load_runs",
        {"load_id": 1, "include_ratings": True, "period_days": 30},
        {"load_id": 2, "include_ratings": True, "period_days": 0},
        {"load_id": 3, "include_ratings": False},
    )
    assert_same_rows(
        lookups.plan_requests(deliveries_df, loads_df).drop("request_merchant"),
        [
            *((1, sku, "30days") for sku in ("A", "a", " ")),
            (2, "B", None),
            (4, "B", None),
        ],
    )


def test_parses_ratings_from_numbers_or_objects(inputs):
    ratings = [
        4.5,
        4,
        {"rating": 3.5, "count": 2},
        {"rating": "3"},
        "4.5",
        {"count": 2},
        None,
    ]
    responses_df = inputs.add(
        "rating_responses", response(1, "A", *({"rating": r} for r in ratings))
    )
    assert_same_rows(
        lookups.read_answers(responses_df).select("answer_idx", "rating"),
        enumerate([4.5, 4.0, 3.5, None, None, None, None]),
    )


def test_retry_queue_counts_only_failures_since_last_success(inputs):
    deliveries_df = inputs.add(
        "review_docs", delivery(1, review("u", *map(product, "ABCDD")))
    )
    responses_df = inputs.add(
        "rating_responses",
        response(9, "A", http_status=500),
        response(1, "A", 4, load=2),
        response(2, "A", load=2, body="<html>"),
        *[response(3, "A", load=2, http_status=None)] * 2,
        response(4, "B", http_status=500),
        response(5, "B"),
        response(6, "C", 4, http_status=404),
    )
    assert_same_rows(
        lookups.build_retry_queue(deliveries_df, responses_df).drop("request_merchant"),
        [
            ("A", 1, "transport_error", 2),
            ("C", 1, "http_error", 1),
            ("D", 2, "never_asked", 0),
        ],
    )
