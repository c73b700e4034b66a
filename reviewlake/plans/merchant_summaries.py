"""Product summaries for all merchants, built from landed data and per-merchant catalog ratings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlake import names
from reviewlake.operators.ranking import get_latest_per_key
from reviewlake.plans import bronze, gold, silver
from reviewlake.sources.lookups import get_latest_ratings
from reviewlake.storage.warehouse import Warehouse


def get_merchant_ratings(responses: DataFrame) -> DataFrame:
    """Return each merchant's latest landed catalog ratings, using the silver column names."""
    return get_latest_ratings(responses).selectExpr(
        "request_merchant AS merchant_id",
        "sku AS product_sku",
        "rating AS product_rating",
    )


def rebuild(
    warehouse: Warehouse,
    deliveries: DataFrame,
    responses: DataFrame,
    merchant_id: str | None = None,
) -> DataFrame:
    """Rebuild the summary from the latest delivery per url and return the stored table.

    Files are partitioned by merchant. If `merchant_id` is given, only its files are replaced.
    """
    reviews = bronze.prepare_delivered_reviews(deliveries).filter("url IS NOT NULL")
    # Deduplicate using only the key and lineage columns to avoid shuffling review text.
    latest_ids = get_latest_per_key(
        reviews.select("url", *bronze.LINEAGE_COLUMNS), ["url"], bronze.ARRIVAL_ORDER
    )
    product_reviews = silver.extract_product_reviews(reviews).join(
        latest_ids.select("_row_id"), "_row_id"
    )
    summary = gold.product_summary(product_reviews, get_merchant_ratings(responses))
    table_name = names.MERCHANT_SUMMARIES
    with warehouse.transaction() as tx:
        if merchant_id is None:
            tx.drop(table_name)
        else:
            summary = summary.filter(F.col("merchant_id") == merchant_id)
            tx.remove(
                table_name,
                tx.spark.range(1).select(F.lit(merchant_id).alias("merchant_id")),
            )
        tx.append(table_name, tx.write(table_name, summary, files_by="merchant_id"))
    return tx.read(table_name)
