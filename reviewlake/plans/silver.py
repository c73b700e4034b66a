"""The silver layer: bronze rows with business column names and defaults for missing values."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlake import names
from reviewlake.operators.nesting import flatten
from reviewlake.operators.views import View, quote_sql_string
from reviewlake.plans.bronze import join_parent_reviews

UNKNOWN_MERCHANT = "unknown"

# Required fields of a staged review: staged name -> (bronze column, default value).
CRITICAL_FIELDS = {
    "merchant_id": ("merchant__identifier", UNKNOWN_MERCHANT),
    "rating_min": ("service__rating__min", 1),
    "rating_max": ("service__rating__max", 5),
    "moderation_status": ("service__moderation_status", "unmoderated"),
    "verification_state": ("service__feedback_verification_state", "unverified"),
    "helpful_votes": ("service__helpful_votes", 0),
    "review_locale": ("locale", "en_GB"),
}

# Bronze column -> business name, for the columns that are only renamed.
REVIEW_COLUMN_MAPPING = {
    "url": "review_id",
    "service__id": "service_id",
    "service__rating__rating": "service_rating",
    "service__created_at": "created_at",
}
PRODUCT_COLUMN_MAPPING = {
    "_row_id": "product_row_id",
    "product__sku": "product_sku",
    "product__title": "product_title",
    "rating__rating": "product_review_rating",
    "review": "product_review_text",
    "created_at": "review_created_at",
}

MERCHANT_ID_EXPR = f"coalesce(merchant__identifier, {UNKNOWN_MERCHANT!r})"
REVIEW_COLUMNS = (
    *(f"{column} AS {name}" for column, name in REVIEW_COLUMN_MAPPING.items()),
    "last_updated_date",
    "_load_id",
    "_row_id",
    *(
        f"coalesce({column}, {default!r}) AS {name}"
        for name, (column, default) in CRITICAL_FIELDS.items()
    ),
)
RATING_COLUMNS = (
    "sku AS product_sku",
    "rating AS product_rating",
    "_load_id",
    "_row_id",
)

ALL_REVIEWS_VIEW = View(names.REVIEWS, REVIEW_COLUMNS)

# Views for a warehouse keyed per merchant: the reviews returned by each merchant's own requests,
# and each merchant's own catalog.
PER_MERCHANT_REVIEWS_VIEW = View(
    names.REVIEWS, REVIEW_COLUMNS, where=f"{MERCHANT_ID_EXPR} = request_merchant"
)
PER_MERCHANT_RATINGS_VIEW = View(
    names.CATALOG, (*RATING_COLUMNS, "request_merchant AS merchant_id")
)


def build_reviews_view(merchant: str) -> View:
    """Build a view of one merchant's reviews, including duplicates.

    The merchant 'unknown' also matches reviews with a null merchant.
    """
    # A filter on the raw column can be pushed down to the Parquet scan; one on coalesce() cannot.
    column = (
        MERCHANT_ID_EXPR if merchant == UNKNOWN_MERCHANT else "merchant__identifier"
    )
    return View(
        names.REVIEWS, REVIEW_COLUMNS, where=f"{column} = {quote_sql_string(merchant)}"
    )


def build_ratings_view(merchant: str) -> View:
    """Build a view of the full catalog (keyed by SKU only) with a constant `merchant_id`."""
    return View(
        names.CATALOG, (*RATING_COLUMNS, f"{quote_sql_string(merchant)} AS merchant_id")
    )


def select_raw_critical_fields(reviews: DataFrame) -> DataFrame:
    """Select the critical fields of bronze reviews under their staged names, preserving nulls."""
    fields = (
        F.col(column).alias(name) for name, (column, _) in CRITICAL_FIELDS.items()
    )
    return reviews.select("_row_id", F.col("url").alias("review_id"), *fields)


def build_product_reviews(products: DataFrame, staged_reviews: DataFrame) -> DataFrame:
    """Rename product columns to their business names and join each row to its staged review.

    `has_text` is computed before the join, so counting written reviews does not shuffle the text.
    """
    with_text_flag = products.withColumn("has_text", F.isnotnull("review"))
    return join_parent_reviews(
        with_text_flag.withColumnsRenamed(PRODUCT_COLUMN_MAPPING), staged_reviews
    )


def extract_product_reviews(reviews: DataFrame) -> DataFrame:
    """Extract the same rows as `build_product_reviews` from nested documents, avoiding a join."""
    products = flatten(reviews.select("*", F.inline("products")))
    product_columns = (
        f"{c} AS {name}" for c, name in PRODUCT_COLUMN_MAPPING.items() if c != "_row_id"
    )
    return products.selectExpr(
        *product_columns, "review IS NOT NULL AS has_text", *REVIEW_COLUMNS
    )
