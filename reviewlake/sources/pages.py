"""Decoding, pagination rules and completeness checks for landed review listing pages."""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

from reviewlake.functions.calendar import is_within_date_range
from reviewlake.functions.json_leaves import (
    UNDECLARED_COLUMN,
    extract_undeclared_leaves,
    undeclared_in,
)
from reviewlake.functions.json_values import (
    cast_to_schema,
    typed_fields,
    to_variant_schema,
)
from reviewlake.operators.joins import null_safe_join
from reviewlake.operators.nesting import flatten, list_length
from reviewlake.operators.ranking import get_latest_per_key
from reviewlake.schemas import ANY_JSON, LONG, PRODUCT_REVIEW, REVIEW, STRING, struct
from reviewlake.sources.replies import decode_replies
from reviewlake.storage.scratch import materialize

DEFAULT_MAX_PAGES = 1
PAGE_KEY = ("listing_id", "page")
FETCH_ORDER = ("load_id", "fetch_id")
URL_ONLY_SCHEMA = struct(url=STRING)
UNDECLARED_BY_PRODUCT = "_undeclared_by_product"


def decode_pages(pages: DataFrame, review_schema: DataType = REVIEW) -> DataFrame:
    """Parse pages, adding `reason`, `announced_pages` and an array of untyped `reviews`.

    A page is *readable* if `reason` is null. Otherwise the request failed (see `decode_replies`)
    or the JSON has no `reviews` array ('no_reviews'), and `reviews` is null.
    """
    schema = struct(
        summary=struct(meta=struct(pages=LONG)), reviews=ArrayType(review_schema)
    )
    no_reviews = F.when(F.col("payload.reviews").isNull(), "no_reviews")
    return decode_replies(pages, schema).select(
        *pages.columns,
        F.coalesce("failure", no_reviews).alias("reason"),
        cast_to_schema(F.col("payload.summary.meta.pages"), LONG).alias(
            "announced_pages"
        ),
        "payload.reviews",
    )


def clear_readable_bodies(decoded: DataFrame) -> DataFrame:
    """Set `body` to null for readable pages. Unreadable pages keep it for quarantine."""
    return decoded.withColumn("body", F.when(F.isnotnull("reason"), F.col("body")))


def unwrap_reviews(decoded: DataFrame, review_schema: StructType = REVIEW) -> DataFrame:
    """Return one row per review with its page columns, `review_idx` and typed review fields."""
    page_columns = [name for name in decoded.columns if name != "reviews"]
    reviews = decoded.select(
        *page_columns, F.posexplode("reviews").alias("review_idx", "review")
    )
    return reviews.select(
        *page_columns, "review_idx", *typed_fields("review", review_schema)
    )


def explode_full_reviews(pages: DataFrame) -> DataFrame:
    """Explode pages into reviews with all source fields. Pages without reviews keep one row.

    Alongside the typed fields, `UNDECLARED_COLUMN` holds review values outside the schema, and
    `UNDECLARED_BY_PRODUCT` holds those of each product. Only unreadable pages keep their body.
    """
    decoded = clear_readable_bodies(decode_pages(pages, ANY_JSON))
    page_columns = decoded.drop("reviews").columns
    reviews = decoded.select(
        *page_columns, F.posexplode_outer("reviews").alias("review_idx", "json")
    )
    parsed = reviews.withColumn(
        "review", F.col("json").try_cast(to_variant_schema(REVIEW))
    )
    return parsed.select(
        *page_columns,
        "review_idx",
        *typed_fields("review", REVIEW),
        *_build_undeclared_columns(),
    )


def explode_flat_reviews(pages: DataFrame) -> DataFrame:
    """Return one flat, typed row per review. Products are counted in `product_rows`, not cast."""
    field_types = {field.name: field.dataType for field in REVIEW}
    schema = struct(**field_types | {"products": ArrayType(ANY_JSON)})
    reviews = unwrap_reviews(decode_pages(pages, schema), schema)
    product_rows = list_length(F.col("products")).alias("product_rows")
    return flatten(
        reviews.select("fetch_id", "review_idx", "load_id", *field_types, product_rows)
    )


def explode_raw_reviews(
    pages: DataFrame, review_schema: DataType = ANY_JSON
) -> DataFrame:
    """Return one row per raw `review`, as a variant or `to_variant_schema(review_schema)`."""
    return decode_pages(pages, review_schema).select(
        "fetch_id",
        "load_id",
        "request_merchant",
        F.posexplode("reviews").alias("review_idx", "review"),
    )


def filter_fetches_by_page_limit(
    readable_pages: DataFrame,
    max_pages: Column,
    listing_keys: Sequence[str] = ("listing_id",),
) -> DataFrame:
    """Keep the latest fetch of each page from 1 to the listing's page count, up to `max_pages`.

    Both limits come from page 1, and a missing page count defaults to 1. Listings without page 1
    are dropped; any other missing page is skipped.
    """
    latest_fetches = get_latest_per_key(
        readable_pages, [*listing_keys, "page"], FETCH_ORDER
    )
    last_page = F.least(F.coalesce("announced_pages", F.lit(1)), max_pages).alias(
        "last_page"
    )
    page_limits = latest_fetches.filter("page = 1").select(*listing_keys, last_page)
    fetches_with_limits = null_safe_join(
        latest_fetches, page_limits, listing_keys, "inner"
    )
    return fetches_with_limits.filter("page BETWEEN 1 AND last_page").drop("last_page")


def scan_listings(
    pages: DataFrame, loads: DataFrame, fields: Sequence[str]
) -> DataFrame:
    """Read the given review `fields` from the pages within each load's `max_pages` limit."""
    schema = struct(**{name: REVIEW[name].dataType for name in fields})
    reviews = cast_to_schema(F.col("reviews"), ArrayType(schema)).alias("reviews")
    readable_pages = (
        decode_pages(pages, schema)
        .filter("reason IS NULL")
        .select(*PAGE_KEY, *FETCH_ORDER, "announced_pages", reviews)
        .join(loads.select("load_id", "max_pages"), "load_id", "left")
    )
    selected_pages = filter_fetches_by_page_limit(
        readable_pages, F.coalesce("max_pages", F.lit(DEFAULT_MAX_PAGES))
    )
    exploded = selected_pages.select(
        *PAGE_KEY, "fetch_id", F.posexplode("reviews").alias("review_idx", "review")
    )
    return exploded.select("*", "review.*").drop("review")


def read_reviews_within_load_bounds(
    pages: DataFrame, loads: DataFrame, merchant: str
) -> DataFrame:
    """Return the reviews requested for a merchant and created within their load's date range."""
    merchant_pages = pages.filter(F.col("request_merchant") == merchant)
    pages_with_bounds = merchant_pages.join(
        loads.select("load_id", "since_date", "until_date"), "load_id", "left"
    )
    return unwrap_reviews(decode_pages(pages_with_bounds)).filter(
        is_within_date_range(
            F.col("service.created_at"), F.col("since_date"), F.col("until_date")
        )
    )


def find_unreadable_pages(pages: DataFrame) -> DataFrame:
    """Return unreadable fetches with `reason`, flagged `recovered` if another fetch succeeded."""
    decoded = clear_readable_bodies(decode_pages(pages, URL_ONLY_SCHEMA))
    fetches = materialize(decoded.select(*pages.columns, "reason"))
    page_status = fetches.groupBy(*PAGE_KEY).agg(
        F.bool_or(F.isnull("reason")).alias("recovered")
    )
    return null_safe_join(
        fetches.filter("reason IS NOT NULL"), page_status, PAGE_KEY, "inner"
    )


def compute_listing_completeness(pages: DataFrame) -> DataFrame:
    """Compute per-listing metrics for missing pages and reviews duplicated by pagination.

    Only the latest readable fetch of each page is used. Gaps are found by aggregating per page
    number, so neither a long listing nor an inflated page count is expanded in a single task.
    """
    urls = cast_to_schema(F.col("reviews.url"), ArrayType(STRING)).alias("urls")
    decoded = decode_pages(pages, URL_ONLY_SCHEMA).select(
        *PAGE_KEY,
        *FETCH_ORDER,
        F.isnull("reason").alias("readable"),
        "announced_pages",
        urls,
    )
    latest_fetches = materialize(
        get_latest_per_key(
            decoded, PAGE_KEY, ["readable", *FETCH_ORDER], F.count("*").alias("fetches")
        )
    )
    readable_pages = latest_fetches.filter("readable")
    page_totals = readable_pages.groupBy("listing_id").agg(
        F.max("announced_pages").alias("total")
    )
    in_range = F.col("readable") & F.col("page").between(1, F.col("total"))
    counts = (
        null_safe_join(latest_fetches, page_totals, ["listing_id"], "left")
        .groupBy("listing_id")
        .agg(
            F.sum("fetches").alias("fetches"),
            F.count_if("readable").alias("pages_read"),
            F.max("total").alias("announced_pages"),
            (F.greatest(F.max("total"), F.lit(0)) - F.count_if(in_range)).alias(
                "missing_pages"
            ),
            F.zeroifnull(F.sum(F.array_size("urls"))).alias("review_rows"),
        )
    )
    distinct_urls = (
        readable_pages.select("listing_id", F.explode("urls").alias("url"))
        .groupBy("listing_id")
        .agg(F.count_distinct("url").alias("distinct_urls"))
    )
    first_missing = F.when(
        F.col("missing_pages") > 0, F.coalesce("first_gap", F.lit(1))
    )
    return (
        counts.join(_find_first_missing_pages(readable_pages), "listing_id", "left")
        .join(distinct_urls, "listing_id", "left")
        .select(
            *counts.drop("review_rows").columns,
            first_missing.alias("first_missing_page"),
            "review_rows",
            F.zeroifnull("distinct_urls").alias("distinct_urls"),
        )
    )


@cache
def _build_undeclared_columns() -> tuple[Column, Column]:
    products = F.try_variant_get("json", "$.products", "array<variant>")
    by_product = F.transform(
        products, lambda product: extract_undeclared_leaves(product, PRODUCT_REVIEW)
    )
    return undeclared_in("json", REVIEW).alias(UNDECLARED_COLUMN), by_product.alias(
        UNDECLARED_BY_PRODUCT
    )


def _find_first_missing_pages(readable_pages: DataFrame) -> DataFrame:
    """Find each listing's first missing page, which is page 1 or follows a readable page."""
    page = F.col("page").cast("long")
    candidates = readable_pages.filter("page >= 1").select(
        "listing_id",
        "page",
        F.explode(F.array(F.lit(1), page, page + 1)).alias("number"),
    )
    return (
        candidates.groupBy("listing_id", "number")
        .agg(F.bool_or(F.col("number") == page).alias("was_read"))
        .filter("NOT was_read")
        .groupBy("listing_id")
        .agg(F.min("number").alias("first_gap"))
    )
