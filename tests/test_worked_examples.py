"""Test quality checks and reports on small datasets against hand-computed results."""

from datetime import date, timedelta
from math import log

import pytest

from reviewlake.queries.registry import QUERIES
from tests.rows import SHOP, day_timestamp, delivery, page, product, response, review
from tests.support import assert_same_rows

ONE_MICROSECOND = timedelta(microseconds=1)
NEW_YEAR = day_timestamp(367)


@pytest.fixture
def query(spark, inputs):
    return lambda name, *args: QUERIES[name](spark, inputs.location, *args)


def make_orphan_product(
    row_id: str, parent_id: str | None, sku: str | None, rating: int = 5
) -> dict:
    return {
        "_row_id": row_id,
        "_parent_id": parent_id,
        "product__sku": sku,
        "rating__rating": rating,
    }


def make_complete_review(url: str | None) -> dict:
    """Build a review with all critical fields set, some to empty strings."""
    status_fields = {
        "moderation_status": "",
        "feedback_verification_state": "",
        "helpful_votes": 0,
    }
    document = review(url, **status_fields) | {"locale": ""}
    document["service"]["rating"] |= {"min": 1, "max": 5}
    return document


@pytest.fixture
def defects(inputs):
    inputs.add_bronze(
        review("u", product("A", 0), product("", 6), rating=9),
        review("u", product(None, 6), rating=9, updated=368),
        review(None, product("a", None), rating=0, updated=367.99),
    )
    other_merchant_reviews = (
        review(url, merchant="other", rating=7) for url in ("u", "", "", "U", None)
    )
    inputs.add_bronze(*other_merchant_reviews, load=2)
    inputs.add(
        "bronze_review_products",
        make_orphan_product("p0", None, None),
        make_orphan_product("p1", "gone", "Z", 6),
    )
    inputs.add_catalog(("A", 5.0), ("A", 5.5), (None, 1.0), (None, None))


def test_not_null_check_reports_null_values(defects, query):
    assert_same_rows(
        query("check_not_null"),
        [
            *(("bronze_reviews", "url", row_id) for row_id in ("r2", "r7")),
            *(
                ("bronze_review_products", "product__sku", row_id)
                for row_id in ("r1/0", "p0")
            ),
            ("bronze_review_products", "_parent_id", "p0"),
            *(("bronze_product_ratings", "sku", row_id) for row_id in ("c2", "c3")),
        ],
    )


def test_unique_check_reports_duplicate_keys(defects, query):
    assert_same_rows(
        query("check_unique"),
        [
            ("bronze_reviews", "u", 3, 2),
            ("bronze_reviews", "", 2, 1),
            ("bronze_product_ratings", "A", 2, 1),
        ],
    )


def test_accepted_values_check_reports_out_of_range_ratings(defects, query):
    assert_same_rows(
        query("check_accepted_values", SHOP),
        [
            ("rating__rating", 0, 1),
            ("rating__rating", 6, 3),
            ("service_rating", 9, 2),
            ("service_rating", 0, 1),
        ],
    )


def test_relationships_check_reports_unmatched_foreign_keys(defects, query):
    assert_same_rows(
        query("check_relationships"),
        [
            ("p1", "_parent_id", "error", "gone"),
            ("p1", "product__sku", "warn", "Z"),
            ("r0/1", "product__sku", "warn", ""),
            ("r2/0", "product__sku", "warn", "a"),
        ],
    )


def test_quality_report_counts_failures_per_check(defects, query):
    report_df = query("quality_report", SHOP)
    assert report_df.filter("failures = 0 AND status = 'pass'").count() == 13
    assert_same_rows(
        report_df.filter("status = severity").drop("severity", "status"),
        [
            ("bronze_reviews", "url", "not_null", 2),
            ("bronze_reviews", "url", "unique", 2),
            ("bronze_review_products", "product__sku", "not_null", 2),
            ("bronze_review_products", "product__sku", "relationships", 3),
            ("bronze_review_products", "_parent_id", "not_null", 1),
            ("bronze_review_products", "_parent_id", "relationships", 1),
            ("bronze_review_products", "rating__rating", "accepted_values", 2),
            ("bronze_product_ratings", "sku", "not_null", 2),
            ("bronze_product_ratings", "sku", "unique", 1),
            ("stg_reviews", "review_id", "not_null", 1),
            ("stg_reviews", "review_id", "unique", 1),
            ("stg_reviews", "service_rating", "accepted_values", 2),
            ("stg_reviews", "last_updated_date", "no_future_dates", 1),
            ("stg_product_ratings", "product_sku", "not_null", 2),
            ("stg_product_ratings", "product_sku", "unique", 1),
            ("stg_product_ratings", "product_rating", "valid_range", 1),
            ("product_summary", "product_sku", "not_null", 1),
            ("product_ratings_summary", "product_sku", "not_null", 1),
            ("top_products_by_reviews", "product_sku", "not_null", 1),
        ],
    )


def test_critical_fields_check_reports_missing_values(inputs, query):
    inputs.add_bronze(
        make_complete_review(None),
        make_complete_review("u") | {"locale": None},
        {"url": "v"},
    )
    assert_same_rows(
        query("check_critical_fields"),
        [("r1", "u", SHOP, 1, 5, "", "", 0, None), ("r2", "v", *[None] * 7)],
    )


def test_load_audit_counts_rows_per_load(defects, inputs, query):
    inputs.add("load_runs", {"load_id": 1, "write_mode": "append"})
    assert_same_rows(
        query("load_audit"),
        [
            ("bronze_reviews", 1, "append", 3, 1, 1),
            ("bronze_reviews", 2, None, 5, 3, 1),
            ("bronze_review_products", 1, "append", 4, 3, 1),
            ("bronze_review_products", None, None, 2, 1, 1),
            ("bronze_product_ratings", 1, "append", 4, 1, 2),
        ],
    )


def test_fill_rates_report_drop_between_loads(inputs, query):
    inputs.add_bronze(review("u", product("A", text="ok"), product("B", text="")))
    inputs.add_bronze(
        review("v", product("A", text="ok"), *map(product, "BCD")), {}, load=2
    )
    fill_rates_df = query("field_fill_rates").filter(
        "column_name IN ('url', 'products__review')"
    )
    assert_same_rows(
        fill_rates_df,
        [
            (1, 1, "url", 1, 1.0, None),
            (2, 2, "url", 1, 0.5, -0.5),
            (1, 2, "products__review", 2, 1.0, None),
            (2, 4, "products__review", 1, 0.25, -0.75),
        ],
    )


def test_stale_ratings_use_latest_row_even_if_load_run_is_missing(inputs, query):
    inputs.add("load_runs", {"load_id": 1, "started_at": day_timestamp(5)})
    inputs.add_catalog(("A", 1.0), ("B", 2.0), ("fresh", 3.0))
    inputs.add_catalog(("A", 5.0), ("C", 4.0), load=2)
    later_product_reviews = (product(sku, 2, day=6) for sku in "ABC")
    inputs.add_bronze(
        review(
            "u", *later_product_reviews, product("B", day=5), product("fresh", day=5)
        )
    )
    assert_same_rows(
        query("stale_catalog_ratings"),
        [
            ("A", 5.0, None, 1, 2.0),
            ("B", 2.0, day_timestamp(5), 1, 2.0),
            ("C", 4.0, None, 1, 2.0),
        ],
    )


def test_counts_merge_changes_per_load(inputs, query):
    first_batch = [
        review("same"),
        review("edit", rating=1),
        review("edit"),
        review("old", updated=5),
    ]
    second_batch = [
        review("same") | {"products": None},
        review("edit", rating=1),
        review("old"),
    ]
    second_batch += [review("new"), review(None)]
    inputs.add(
        "review_docs",
        *(delivery(i, document) for i, document in enumerate(first_batch)),
    )
    inputs.add(
        "review_docs",
        *(delivery(i, document, load=3) for i, document in enumerate(second_batch, 10)),
    )
    assert_same_rows(
        query("merge_change_counts"),
        [(1, 4, 0, 1, 3, 0, 0, 0), (3, 5, 1, 0, 1, 2, 1, 1)],
    )


def test_lookup_join_matches_responses_on_requested_sku(inputs, query):
    inputs.add(
        "review_docs", delivery(1, review("u", *map(product, ["A", "A", "B", ""])))
    )
    inputs.add(
        "rating_responses",
        *[response(1, "A", 4, {"sku": "A2", "title": "Cup", "rating": {"rating": 3}})]
        * 2,
        response(2, "A", 1, load=2),
        response(3, "B", 5, http_status=500),
        response(4, "", 5),
    )
    assert_same_rows(
        query("lookup_join"),
        [
            (1, 0, 1, SHOP, "A", 2, "A", None, 4.0),
            (1, 1, 1, SHOP, "A", 2, "A2", "Cup", 3.0),
        ],
    )


def test_source_filter_includes_full_start_and_end_dates(inputs, query):
    created_at_by_url = {
        "early": day_timestamp(2) - ONE_MICROSECOND,
        "first": day_timestamp(2),
        "last": day_timestamp(4) - ONE_MICROSECOND,
        "late": day_timestamp(4),
        "no": None,
    }
    reviews = [
        review(url, created_at=timestamp, merchant="other")
        for url, timestamp in created_at_by_url.items()
    ]
    inputs.add(
        "load_runs",
        {
            "load_id": 1,
            "since_date": day_timestamp(2).date(),
            "until_date": day_timestamp(3).date(),
        },
    )
    inputs.add(
        "review_pages",
        page(1, *reviews),
        page(2, reviews[-1], load=2),
        page(3, *reviews, request_merchant="other"),
    )
    assert_same_rows(
        query("source_filter", SHOP),
        [
            (1, 1, 1, "first", day_timestamp(2)),
            (1, 2, 1, "last", day_timestamp(4) - ONE_MICROSECOND),
            (2, 0, 2, "no", None),
        ],
    )


def test_enrichment_left_joins_all_matching_catalog_rows(inputs, query):
    inputs.add_bronze(
        review("u", product("A", 4, "ok"), product(None), rating=2),
        review("v", product("A"), merchant="other"),
    )
    inputs.add_catalog(("A", 1.0), ("A", 2.0), (None, 3.0))
    assert_same_rows(
        query("product_reviews_enriched", SHOP),
        [
            ("r0/0", "c0", SHOP, "A", "Mug", 4, "ok", day_timestamp(1), "s-u", 2, 1.0),
            ("r0/0", "c1", SHOP, "A", "Mug", 4, "ok", day_timestamp(1), "s-u", 2, 2.0),
            (
                "r0/1",
                None,
                SHOP,
                None,
                "Mug",
                5,
                None,
                day_timestamp(1),
                "s-u",
                2,
                None,
            ),
        ],
    )


def test_detects_sku_collisions_across_merchants(inputs, query):
    inputs.add(
        "rating_responses",
        response(1, "A", 1, 4),
        response(2, "A", 2, request_merchant="late", load=2),
        response(3, "A", None, request_merchant="unrated"),
        response(4, "A", 2, request_merchant="equal"),
        response(5, "B", 5),
    )
    assert_same_rows(
        query("catalog_sku_collisions"), [("A", 4, "late", 2.0, 2.0, 4.0, 2)]
    )


def test_lookback_windows_include_start_and_exclude_end(inputs, query):
    week_start = NEW_YEAR - timedelta(days=7)
    year_start = NEW_YEAR - timedelta(days=365)
    rating_by_timestamp = {
        NEW_YEAR: 9,
        NEW_YEAR - ONE_MICROSECOND: 5,
        week_start: 4,
        week_start - ONE_MICROSECOND: 3,
        year_start: 2,
        year_start - ONE_MICROSECOND: 9,
    }
    inputs.add_bronze(
        *(
            review(str(timestamp), product("A", rating) | {"created_at": timestamp})
            for timestamp, rating in rating_by_timestamp.items()
        )
    )
    inputs.add_catalog(("A", 1.0), ("A", 4.0))
    expected_windows = [(7, 2, 4.5), (30, 3, 4.0), (90, 3, 4.0), (365, 4, 3.5)]
    assert_same_rows(
        query("recent_vs_catalog_rating"),
        [
            (SHOP, "A", days, count, mean, 4.0, mean - 4)
            for days, count, mean in expected_windows
        ],
    )


def test_lookback_windows_handle_duplicates_and_missing_values(inputs, query):
    def make_product_review(sku, rating, days_ago):
        return product(sku, rating) | {
            "created_at": days_ago and NEW_YEAR - timedelta(days=days_ago)
        }

    inputs.add_bronze(
        review(
            "u",
            make_product_review("A", 5, 1),
            make_product_review("A", 5, 1),
            make_product_review("A", 2, 20),
            id="same",
        ),
        review(
            "v",
            make_product_review("A", 0, 200),
            make_product_review("", 1, 1),
            make_product_review(None, 1, 1),
            id="same",
        ),
        review(
            "w",
            make_product_review("A", None, 60),
            make_product_review("A", 1, None),
            id="",
        ),
        review("x", make_product_review("A", None, 60), merchant=None, id=None),
        review(
            "y",
            make_product_review("B", 2**62, 100),
            make_product_review("B", 2**62, 100),
        ),
    )
    inputs.add_catalog(("A", 4.0), ("A", 4.0), (None, 5.0))
    assert_same_rows(
        query("recent_vs_catalog_rating"),
        [
            (SHOP, "A", 7, 1, 5.0, 4.0, 1.0),
            (SHOP, "A", 30, 1, 4.0, 4.0, 0.0),
            (SHOP, "A", 90, 2, 4.0, 4.0, 0.0),
            (SHOP, "A", 365, 2, 3.0, 4.0, -1.0),
            ("unknown", "A", 90, 0, None, 4.0, None),
            ("unknown", "A", 365, 0, None, 4.0, None),
            (SHOP, "B", 365, 1, 2.0**62, None, None),
        ],
    )


def test_month_over_month_change_is_null_after_empty_month(inputs, query):
    inputs.add_bronze(
        review("u", product("A", 5), product("A", 4, day=31.99)),
        review(
            "v", product("A", 3, day=32), product("A", 2, day=92), product("", day=92)
        ),
    )
    assert_same_rows(
        query("product_monthly_trend"),
        [
            (SHOP, "A", date(2024, 1, 1), 1, 4.5, 4.5, None, "positive"),
            (SHOP, "A", date(2024, 2, 1), 1, 3.0, 4.0, -1.5, "neutral"),
            (SHOP, "A", date(2024, 4, 1), 1, 2.0, 3.5, None, "negative"),
        ],
    )


def test_scorecard_aggregates_by_locale_with_merchant_total(inputs, query):
    french_locale = {"locale": "fr"}
    inputs.add_bronze(
        review("u", merchant=None, helpful_votes=3, moderation_status="published"),
        review("u", merchant="unknown", rating=2, feedback_verification_state="")
        | french_locale,
        review("v", merchant=None, rating=None, id=None) | {"locale": "en_GB"},
    )
    assert_same_rows(
        query("merchant_service_scorecard"),
        [
            ("unknown", "en_GB", 2, 1, 5.0, 1, 0, 2, 1, 3),
            ("unknown", "fr", 1, 1, 2.0, 0, 1, 0, 1, 0),
            ("unknown", None, 3, 1, 3.5, 1, 1, 2, 2, 3),
        ],
    )


def test_selects_most_helpful_review_per_sentiment(inputs, query):
    inputs.add_bronze(
        review(
            "silent", product("A", 5, ""), product("A", 3, "so-so"), helpful_votes=9
        ),
        review("older", product("A", 5, "good"), helpful_votes=2),
        review("newer", product("A", 4, " ", day=2), helpful_votes=2),
        review("tied", product("A", 1, "first"), product("A", 2, "second")),
    )
    assert_same_rows(
        query("most_helpful_reviews"),
        [
            (SHOP, "A", "positive", "r2/0", "newer", 2, " "),
            (SHOP, "A", "negative", "r3/0", "tied", 0, "first"),
        ],
    )


def test_compares_keyword_sentiment_with_ratings(inputs, query):
    rated_texts = [
        (5, "GREAT great but broken"),
        (4, "great!"),
        (4, ""),
        (5, None),
        (2, "not\xa0great"),
    ]
    inputs.add_bronze(
        review(
            "u",
            *(
                product("A", *rated_text)
                for rated_text in [*rated_texts, (None, "bad")]
            ),
        )
    )
    assert_same_rows(
        query("sentiment_agreement"),
        [
            ("en_GB", "positive", "positive", 1, 1 / 3),
            ("en_GB", "positive", "neutral", 2, 2 / 3),
            ("en_GB", "negative", "positive", 1, 1.0),
        ],
    )
    assert_same_rows(
        query("product_keyword_mentions"),
        [
            ("A", "great", "positive", 2, 3.5),
            ("A", "broken", "negative", 1, 5.0),
            ("A", "bad", "negative", 1, None),
        ],
    )


def test_learned_keywords_must_appear_in_at_least_twenty_rows(inputs, query):
    rated_texts = (
        [(5, "Good good mug")] * 20
        + [(1, "mug rare")] * 19
        + [(3, "rare"), (9, "rare")]
    )
    inputs.add_bronze(
        review("u", *(product("A", *rated_text) for rated_text in rated_texts))
    )
    good_stats = ("good", 20, 0, log(21 * 21 / 22))
    mug_stats = ("mug", 20, 19, log(21 * 21 / (20 * 22)))
    assert_same_rows(
        query("learn_sentiment_keywords"),
        [
            ("positive", 1, *good_stats),
            ("positive", 2, *mug_stats),
            ("negative", 1, *mug_stats),
            ("negative", 2, *good_stats),
        ],
    )


def test_review_is_late_only_after_168_hours(inputs, query):
    inputs.add(
        "review_docs",
        delivery(1, review("u"), day=8),
        delivery(2, review("u", rating=2))
        | {"fetched_at": day_timestamp(8) + ONE_MICROSECOND},
        delivery(3, review("v", rating=None, day=2)),
        delivery(4, review("w", created_at=None)),
    )
    assert_same_rows(
        query("stream_daily_sentiment"),
        [
            (SHOP, date(2024, 1, 1), 2, 1, 1, 3.5, 1),
            (SHOP, date(2024, 1, 2), 1, 0, 0, None, 0),
        ],
    )


def test_counts_stream_quality_failures_per_load(inputs, query):
    inputs.add(
        "review_docs",
        delivery(
            1, review(None, product(None, 0), None, product("", 6), rating=6, updated=2)
        ),
        delivery(2, review("", product("A", None), rating=None, updated=1.99), load=2),
    )
    assert_same_rows(
        query("stream_quality_counts"),
        [(1, SHOP, 1, 1, 1, 1, 2, 2, "error"), (2, SHOP, 1, 0, 0, 0, 0, 0, "pass")],
    )


def test_alerts_once_per_negative_review_of_highly_rated_product(inputs, query):
    inputs.add_catalog(("A", 4.0), ("A", 1.0), ("B", 3.9), (None, 5.0))
    documents = [
        review(
            "u", product("A", 2), product("A", 0), product("B", 1), product(None, 1)
        ),
        review("u", product("A", 5)),
        review("v", product("A", 3), product("A", None)),
        review(None, product("A", 1)),
    ]
    inputs.add("review_docs", *map(delivery, range(4), documents))
    assert_same_rows(query("stream_negative_alerts"), [("u", "A", 4.0)])


def test_stream_lookup_matches_responses_within_twelve_hours(inputs, query):
    inputs.add(
        "review_docs", delivery(1, review("u", product("B"), product("A", 2)), day=2)
    )
    fetch_times = [
        day_timestamp(1.5) - ONE_MICROSECOND,
        day_timestamp(1.5),
        day_timestamp(2.5),
        day_timestamp(2.5) + ONE_MICROSECOND,
    ]
    responses = [
        response(response_id, "A", 4, fetched_at=timestamp)
        for response_id, timestamp in enumerate(fetch_times)
    ]
    inputs.add("rating_responses", *responses, *responses)
    assert_same_rows(
        query("stream_lookup_match"),
        [(1, 1, response_id, 0, "A", 2, "A", 4.0) for response_id in (1, 2)],
    )


def test_ranks_best_products_by_bayesian_average(inputs, query):
    ratings_by_sku = {
        "lucky": [5],
        "proven": [5] * 8 + [4] * 2,
        "poor": [1] * 10,
        "": [5],
        "odd": [9],
    }
    inputs.add_bronze(
        review(
            "u",
            *(
                product(sku, rating)
                for sku, ratings in ratings_by_sku.items()
                for rating in ratings
            ),
        )
    )
    # The prior is the merchant's mean rating (63 / 21 = 3), with a weight of ten ratings.
    assert_same_rows(
        query("reliably_best_products"),
        [
            (SHOP, 1, "proven", 10, 4.8, 78 / 20),
            (SHOP, 2, "lucky", 1, 5.0, 35 / 11),
            (SHOP, 3, "poor", 10, 1.0, 40 / 20),
        ],
    )


def test_duplicates_across_urls_inflate_product_metrics(inputs, query):
    inputs.add_bronze(
        review("u", product("A", 5)), review("v", product("A", 5), id="s-u")
    )
    inputs.add_bronze(review("v", product("A", 3)), load=2)
    inputs.add_bronze(review("w", product("A", 1), product("B", 1)))
    assert_same_rows(query("repeat_inflation"), [(SHOP, "A", 4, 2, 3.5, 2.0)])


def test_product_summary_resolves_renamed_skus_to_current_rating(inputs, query):
    inputs.add_bronze(
        review("u", product("old", 2, "bad")), review("v", product("new", day=2))
    )
    inputs.add(
        "rating_responses",
        response(1, "old", {"sku": "mid", "rating": 1}),
        response(2, "mid", {"sku": "new", "rating": 4.5}),
    )
    assert_same_rows(
        query("product_summary_current_skus"),
        [
            (
                SHOP,
                "new",
                "Mug",
                2,
                3.5,
                5.0,
                4.5,
                -1.0,
                day_timestamp(2),
                day_timestamp(1),
                1,
                1,
                1,
                "neutral",
            )
        ],
    )
