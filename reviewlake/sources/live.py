"""Fetch review pages and catalog ratings from the review service into a landing folder.

Fetching runs in three phases across all listings: first pages, then the remaining pages based on
the reported page counts, then one lookup per reviewed SKU. All responses, including failures, are
written unmodified, one chunk at a time. Each phase skips requests that already have a valid
response, so a rerun retries the failures and an interruption loses only the chunk in progress.
"""

from collections.abc import Callable, Sequence
from contextlib import closing
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from reviewlake.functions.calendar import date_literal
from reviewlake.operators.joins import null_safe_join, anti_join, union_all
from reviewlake.operators.ranking import get_latest_per_key
from reviewlake.schemas import STRING, struct
from reviewlake.sources.folder import REPLY_ID_COLUMNS, DataFolder
from reviewlake.sources.lookups import (
    REQUEST_KEY,
    decode_responses,
    get_requested_skus,
    since_period,
)
from reviewlake.sources.pages import (
    DEFAULT_MAX_PAGES,
    FETCH_ORDER,
    PAGE_KEY,
    URL_ONLY_SCHEMA,
    decode_pages,
    unwrap_reviews,
)
from reviewlake.storage.scratch import Scratch

# The service's endpoints, relative to its base URL.
REVIEWS_ENDPOINT = "reviews/all"
RATINGS_ENDPOINT = "products/ratings"

REQUESTS_PER_CHUNK = 10_000

LISTING_KEY = ("load_id", "request_merchant")
SKU_ONLY_SCHEMA = struct(products=ArrayType(struct(product=struct(sku=STRING))))

# Replaces the columns `endpoint` and `params` with `fetched_at`, `http_status` and `body`.
Service = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class FetchResult:
    """Landed response counts by listing and outcome, and planned pages with no valid response."""

    outcomes: DataFrame
    missing_pages: DataFrame


def plan_listings(
    spark: SparkSession,
    load_id: int,
    merchants: Sequence[str],
    max_pages: int = DEFAULT_MAX_PAGES,
    include_ratings: bool = True,
    period_days: int | None = None,
    since: date | None = None,
    until: date | None = None,
) -> DataFrame:
    """Build one listing row per distinct merchant for a load, all with the same fetch options."""
    return spark.range(1).select(
        F.lit(load_id).cast("long").alias("load_id"),
        F.explode(F.lit(sorted(set(merchants)))).alias("request_merchant"),
        F.lit(max_pages).alias("max_pages"),
        F.lit(include_ratings).alias("include_ratings"),
        F.lit(period_days).cast("int").alias("period_days"),
        date_literal(since).alias("since_date"),
        date_literal(until).alias("until_date"),
    )


def fetch_listings(
    listings: DataFrame,
    service: Service,
    landing: DataFolder,
    chunk_requests: int = REQUESTS_PER_CHUNK,
) -> FetchResult:
    """Fetch and land the pages and lookups for `listings`, at most `chunk_requests` at a time.

    `listings` has one row per `load_id` and `request_merchant`, with the options `max_pages`,
    `include_ratings`, `period_days`, `since_date` and `until_date`.
    """
    listings = listings.withColumn("listing_id", F.xxhash64(*LISTING_KEY))
    min_load_id, max_load_id = listings.agg(F.min("load_id"), F.max("load_id")).first()

    def read_landed(table: str) -> DataFrame:
        df = landing.read_or_empty(table).filter(
            F.col("load_id").between(min_load_id, max_load_id)
        )
        return null_safe_join(df, listings, LISTING_KEY, "left_semi")

    def read_valid_pages() -> DataFrame:
        return decode_pages(read_landed("review_pages"), URL_ONLY_SCHEMA).filter(
            "reason IS NULL"
        )

    def find_missing_pages(planned_pages: DataFrame) -> DataFrame:
        return anti_join(planned_pages, read_valid_pages(), PAGE_KEY)

    def fetch(table: str, requests: DataFrame, order_by: Sequence[str]) -> None:
        _fetch_in_chunks(landing, table, requests, order_by, service, chunk_requests)

    first_pages = listings.filter("max_pages >= 1").withColumn("page", F.lit(1))
    fetch(
        "review_pages", _build_page_requests(find_missing_pages(first_pages)), PAGE_KEY
    )
    remaining_pages = _plan_remaining_pages(listings, read_valid_pages())
    fetch(
        "review_pages",
        _build_page_requests(find_missing_pages(remaining_pages)),
        PAGE_KEY,
    )

    reviews = unwrap_reviews(
        decode_pages(read_landed("review_pages"), SKU_ONLY_SCHEMA), SKU_ONLY_SCHEMA
    )
    required_lookups = null_safe_join(
        get_requested_skus(reviews),
        listings.filter("include_ratings"),
        LISTING_KEY,
        "inner",
    )
    completed_lookups = decode_responses(read_landed("rating_responses")).filter(
        "failure IS NULL"
    )
    pending_lookups = anti_join(required_lookups, completed_lookups, REQUEST_KEY)
    fetch("rating_responses", _build_lookup_requests(pending_lookups), REQUEST_KEY)
    return FetchResult(
        _count_outcomes(read_landed("review_pages"), read_landed("rating_responses")),
        find_missing_pages(union_all([first_pages, remaining_pages])).select(
            *LISTING_KEY, "page"
        ),
    )


def _plan_remaining_pages(listings: DataFrame, valid_pages: DataFrame) -> DataFrame:
    first_pages = valid_pages.filter("page = 1").select(
        "listing_id", *FETCH_ORDER, "announced_pages"
    )
    page_counts = get_latest_per_key(first_pages, ["listing_id"], FETCH_ORDER).drop(
        *FETCH_ORDER
    )
    last_page = F.least(F.coalesce("announced_pages", F.lit(1)), F.col("max_pages"))
    multi_page_listings = listings.join(page_counts, "listing_id").filter(
        last_page >= 2
    )
    return multi_page_listings.withColumn(
        "page", F.explode(F.sequence(F.lit(2), last_page.cast("int")))
    )


def _build_page_requests(pages: DataFrame) -> DataFrame:
    params = _build_params_map(
        merchant_identifier="request_merchant",
        page="page",
        since="since_date",
        until="until_date",
    )
    return pages.select(
        *LISTING_KEY, *PAGE_KEY, F.lit(REVIEWS_ENDPOINT).alias("endpoint"), params
    )


def _build_lookup_requests(skus: DataFrame) -> DataFrame:
    params = _build_params_map(
        merchant_identifier="request_merchant",
        product_sku="request_sku",
        since_period="since_period",
    )
    return skus.withColumn("since_period", since_period(F.col("period_days"))).select(
        *REQUEST_KEY, "since_period", F.lit(RATINGS_ENDPOINT).alias("endpoint"), params
    )


def _build_params_map(**columns: str) -> Column:
    values = F.array(*(F.col(column).cast("string") for column in columns.values()))
    return F.map_from_arrays(F.lit(list(columns)), values).alias("params")


def _fetch_in_chunks(
    landing: DataFolder,
    table: str,
    requests: DataFrame,
    order_by: Sequence[str],
    service: Service,
    chunk_requests: int,
) -> None:
    """Fetch and land responses with new IDs ascending by `order_by`, regardless of fetch order."""
    id_column = REPLY_ID_COLUMNS[table]
    sequence_number = F.col("_number")
    last_id = (
        landing.read_or_empty(table).agg(F.zeroifnull(F.max(id_column))).first()[0]
    )
    numbered_requests = requests.orderBy(*order_by).withColumn(
        "_number", F.monotonically_increasing_id()
    )
    id_exprs = {
        id_column: sequence_number + last_id + 1,
        "_chunk": sequence_number - sequence_number % chunk_requests,
    }
    with closing(Scratch(landing.spark)) as scratch:
        planned_requests = scratch.save(numbered_requests.withColumns(id_exprs))
        # With no requests, write one empty chunk so that the table is still created.
        for (chunk_id,) in sorted(
            planned_requests.select("_chunk").distinct().collect()
        ) or [(0,)]:
            landing.land(
                table, service(planned_requests.filter(F.col("_chunk") == chunk_id))
            )


def _count_outcomes(pages: DataFrame, responses: DataFrame) -> DataFrame:
    page_outcomes = decode_pages(pages, URL_ONLY_SCHEMA).select(
        *LISTING_KEY,
        F.lit(REVIEWS_ENDPOINT).alias("endpoint"),
        F.coalesce("reason", F.lit("ok")).alias("outcome"),
    )
    lookup_outcomes = decode_responses(responses).select(
        *LISTING_KEY, F.lit(RATINGS_ENDPOINT).alias("endpoint"), "outcome"
    )
    outcomes = union_all([page_outcomes, lookup_outcomes])
    return outcomes.groupBy(*outcomes.columns).agg(F.count("*").alias("replies"))
