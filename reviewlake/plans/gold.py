"""Gold layer: the per-product summary and its rankings."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlake import names
from reviewlake.functions.ratings import sentiment_count_aggs, to_hundredths
from reviewlake.functions.sentiment import overall_sentiment
from reviewlake.operators.joins import salted_left_join
from reviewlake.operators.ranking import top_n, top_n_per_group
from reviewlake.operators.views import View
from reviewlake.plans import bronze, silver
from reviewlake.storage.warehouse import Snapshot, Transaction, Warehouse

PRODUCT_KEY = ["merchant_id", "product_sku"]
TOP_COUNT = 5
# Key in `marks` for the merchant whose models were built last. A null value means all merchants.
MODELLED_MERCHANT_KEY = "modelled_merchant"

_BASE_COLUMNS = (
    *PRODUCT_KEY,
    "product_title",
    "review_count",
    "avg_product_review_rating",
)
_COMPARISON_COLUMNS = ("avg_service_rating", "catalog_rating", "rating_delta")
_SENTIMENT_COLUMNS = ("overall_sentiment", "positive_reviews", "negative_reviews")
_DATE_COLUMNS = ("latest_review_date", "first_review_date")
_COUNT_COLUMNS = ("reviews_with_text", "negative_reviews", "positive_reviews")
_SUM_COLUMNS = ("stars", "ratings", "service_stars", "service_ratings", *_COUNT_COLUMNS)
_METRIC_INPUT_COLUMNS = (
    "product_review_rating",
    "service_rating",
    "review_created_at",
    "has_text",
)

# Every ranking uses the SKU as its final tiebreaker to keep the order deterministic.
SUMMARY_VIEW = View(
    names.PRODUCT_SUMMARY,
    (
        *_BASE_COLUMNS,
        *_COMPARISON_COLUMNS,
        *_DATE_COLUMNS,
        "reviews_with_text",
        "negative_reviews",
        "positive_reviews",
        "overall_sentiment",
    ),
    descending=("review_count", "catalog_rating"),
    ascending=("product_sku",),
)
BEST_RATED_VIEW = replace(
    SUMMARY_VIEW,
    columns=(*_BASE_COLUMNS, *_COMPARISON_COLUMNS, *_SENTIMENT_COLUMNS, *_DATE_COLUMNS),
    descending=("avg_product_review_rating", "review_count"),
)
MOST_REVIEWED_VIEW = replace(
    SUMMARY_VIEW,
    columns=(
        *_BASE_COLUMNS,
        "catalog_rating",
        *_SENTIMENT_COLUMNS,
        "latest_review_date",
    ),
    descending=("review_count",),
    limit=TOP_COUNT,
)
REPORT_VIEW = replace(
    SUMMARY_VIEW,
    columns=_BASE_COLUMNS,
    descending=("review_count", "avg_product_review_rating"),
)


def aggregate_review_metrics(product_reviews: DataFrame) -> DataFrame:
    """Aggregate non-catalog metrics by merchant and exact SKU, including null and empty SKUs.

    `review_count` counts distinct service reviews. All other metrics use product rows, so a SKU
    listed twice in one review counts twice. `mean_rating` is the unrounded mean product rating.

    Taking the maximum title requires a sort aggregate, so rows are hash-aggregated first: by title
    for the sums and dates, and by service review for the distinct count. Partial aggregation barely
    reduces service reviews, so their IDs are shuffled without any metric values.
    """
    rating = F.col("product_review_rating")
    service_rating = F.col("service_rating")
    title_keys = [*PRODUCT_KEY, "product_title"]
    is_title = F.col("is_title")
    expanded = product_reviews.withColumn(
        "is_title", F.explode(F.lit([True, False]))
    ).select(
        *PRODUCT_KEY,
        *(
            F.when(is_title, F.col(name)).alias(name)
            for name in ("product_title", *_METRIC_INPUT_COLUMNS)
        ),
        F.when(~is_title, F.col("service_id")).alias("service_id"),
    )
    grouped = expanded.groupBy(*title_keys, "service_id").agg(
        F.max("review_created_at").alias("latest_review_date"),
        F.min("review_created_at").alias("first_review_date"),
        F.sum(rating.cast("double")).alias("stars"),
        F.count(rating).alias("ratings"),
        F.sum(service_rating.cast("double")).alias("service_stars"),
        F.count(service_rating).alias("service_ratings"),
        F.count_if("has_text").alias("reviews_with_text"),
        *sentiment_count_aggs(rating),
    )
    partial_metrics = grouped.withColumn(
        "review_count", F.isnotnull("service_id").cast("long")
    )
    metric_aggs = [F.sum(name).alias(name) for name in (*_SUM_COLUMNS, "review_count")]
    metric_aggs += [
        agg_fn(name).alias(name) for agg_fn, name in zip((F.max, F.min), _DATE_COLUMNS)
    ]
    title_agg = F.max("product_title").alias("product_title")
    products = (
        partial_metrics.groupBy(*title_keys)
        .agg(*metric_aggs)
        .groupBy(*PRODUCT_KEY)
        .agg(title_agg, *metric_aggs)
    )
    mean_rating = F.try_divide("stars", "ratings")
    metrics = products.withColumns(
        {
            "mean_rating": mean_rating,
            "avg_product_review_rating": to_hundredths(mean_rating),
            "avg_service_rating": to_hundredths(
                F.try_divide("service_stars", "service_ratings")
            ),
        }
    )
    sentiment = overall_sentiment(F.col("positive_reviews"), F.col("negative_reviews"))
    return metrics.withColumn("overall_sentiment", sentiment)


def product_summary(product_reviews: DataFrame, staged_ratings: DataFrame) -> DataFrame:
    """Build the 14-column summary comparing each product's review metrics to its catalog rating.

    Equivalent to aggregating the output of `enrich_product_reviews`, where each product row appears
    once per catalog row for its SKU. Both sides are pre-aggregated to one row per product and the
    counts are scaled afterwards, which avoids join skew from popular SKUs.
    """
    catalog = staged_ratings.groupBy(*PRODUCT_KEY).agg(
        F.max("product_rating").alias("catalog_rating"),
        F.count("*").alias("catalog_rows"),
    )
    fanout = F.coalesce("catalog_rows", F.lit(1))
    return (
        aggregate_review_metrics(product_reviews)
        .join(catalog, PRODUCT_KEY, "left")
        .withColumns({name: F.col(name) * fanout for name in _COUNT_COLUMNS})
        .withColumn(
            "rating_delta",
            to_hundredths(F.col("mean_rating") - F.col("catalog_rating")),
        )
        .select(*SUMMARY_VIEW.columns)
    )


def enrich_product_reviews(
    product_reviews: DataFrame, staged_ratings: DataFrame
) -> DataFrame:
    """Return the summary's detail rows: product reviews left joined to their SKU's catalog rows."""
    catalog = staged_ratings.filter("product_sku IS NOT NULL").selectExpr(
        *PRODUCT_KEY, "_row_id AS catalog_row_id", "product_rating AS catalog_rating"
    )
    return salted_left_join(product_reviews, catalog, PRODUCT_KEY).select(
        "product_row_id",
        "catalog_row_id",
        *PRODUCT_KEY,
        "product_title",
        "product_review_rating",
        "product_review_text",
        "review_created_at",
        "service_id",
        "service_rating",
        "catalog_rating",
    )


def top_products_report(summary: DataFrame) -> DataFrame:
    """Return a single merchant's top five products by review count, then average rating."""
    return top_n(
        summary.select(*REPORT_VIEW.columns).drop("merchant_id"),
        REPORT_VIEW.order,
        TOP_COUNT,
    )


def top_products_per_merchant(
    summary: DataFrame, ranking: View = REPORT_VIEW
) -> DataFrame:
    """Return the top five products for each merchant."""
    return top_n_per_group(
        summary.select(*ranking.columns), ["merchant_id"], ranking.order, TOP_COUNT
    )


def build_models(warehouse: Warehouse, merchant: str) -> DataFrame:
    """Publish a merchant's silver and gold layers and return the summary, most reviewed first."""
    with warehouse.transaction() as tx:
        publish_models(tx, merchant)
    return SUMMARY_VIEW.of(tx.read(names.PRODUCT_SUMMARY))


def publish_models(tx: Transaction, merchant: str | None) -> None:
    """Rebuild a merchant's summary table and publish all three layers on commit.

    Pass None to include all merchants in a warehouse that is keyed by merchant.
    """
    bronze.ensure_catalog(tx)
    tx.marks[MODELLED_MERCHANT_KEY] = merchant
    tx.views |= get_model_views(tx)
    product_reviews = silver.build_product_reviews(
        tx.read(names.PRODUCTS), read_model(tx, names.STAGED_REVIEWS)
    )
    tx.replace(
        names.PRODUCT_SUMMARY,
        product_summary(product_reviews, read_model(tx, names.STAGED_RATINGS)),
    )
    tx.drop(names.TOP_PRODUCTS)
    if merchant is None:
        # A view's limit is global, so materialize the top five products per merchant as a table.
        top_products = top_products_per_merchant(
            tx.read(names.PRODUCT_SUMMARY), MOST_REVIEWED_VIEW
        )
        tx.replace(names.TOP_PRODUCTS, top_products)


def attach(warehouse: Warehouse) -> None:
    """Register an existing warehouse in a new application's catalog without rebuilding it."""
    with warehouse.transaction() as tx:
        tx.views |= get_model_views(tx)


def get_model_views(snapshot: Snapshot) -> dict[str, View]:
    """Return the silver and gold views for the merchant whose models were built last."""
    if MODELLED_MERCHANT_KEY not in snapshot.marks:
        raise LookupError("The warehouse has no models yet; build them first")
    if (merchant := snapshot.marks[MODELLED_MERCHANT_KEY]) is None:
        views = {
            names.STAGED_REVIEWS: silver.PER_MERCHANT_REVIEWS_VIEW,
            names.STAGED_RATINGS: silver.PER_MERCHANT_RATINGS_VIEW,
        }
    else:
        views = {
            names.STAGED_REVIEWS: silver.build_reviews_view(merchant),
            names.STAGED_RATINGS: silver.build_ratings_view(merchant),
            names.TOP_PRODUCTS: MOST_REVIEWED_VIEW,
        }
    return views | {names.RATINGS_SUMMARY: BEST_RATED_VIEW}


def read_model(snapshot: Snapshot, name: str) -> DataFrame:
    """Read a table or model view, including uncommitted changes when given a transaction."""
    view = get_model_views(snapshot).get(name)
    return view.of(snapshot.read(view.source)) if view else snapshot.read(name)
