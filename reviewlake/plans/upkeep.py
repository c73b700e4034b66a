"""Table maintenance: bronze audits and deduplication, and small-folder compaction for any table."""

from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewlake import names
from reviewlake.operators.joins import null_safe_join, union_all
from reviewlake.operators.ranking import get_latest_per_key
from reviewlake.parallel import run_in_parallel
from reviewlake.plans.bronze import left_join_parent_reviews
from reviewlake.plans.silver import PRODUCT_COLUMN_MAPPING
from reviewlake.storage import files
from reviewlake.storage.table import Table
from reviewlake.storage.warehouse import Transaction, Warehouse

# A table's folders below this size are merged once there are more than `MAX_FOLDERS` of them.
SMALL_FOLDER_BYTES = 128 << 20
MAX_FOLDERS = 24


def load_audit(
    reviews: DataFrame, products: DataFrame, catalog: DataFrame, loads: DataFrame
) -> DataFrame:
    """Count the rows, distinct keys and null keys per load in each bronze table.

    Product rows are attributed to their parent's load; orphans are grouped under a null load id.
    """
    products = left_join_parent_reviews(products, reviews.select("_row_id", "_load_id"))
    keys = union_all(
        df.select(
            F.lit(table).alias("table_name"),
            F.col("_load_id").alias("load_id"),
            F.col(key).alias("key"),
        )
        for table, df, key in (
            ("bronze_reviews", reviews, "url"),
            ("bronze_review_products", products, "product__sku"),
            ("bronze_product_ratings", catalog, "sku"),
        )
    )
    counts = keys.groupBy("table_name", "load_id").agg(
        F.count("*").alias("row_count"),
        F.count_distinct("key").alias("distinct_keys"),
        F.count_if(F.isnull("key")).alias("null_keys"),
    )
    return counts.join(loads, "load_id", "left").select(
        "table_name", "load_id", "write_mode", "row_count", "distinct_keys", "null_keys"
    )


def compute_fill_rates(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Compute the non-null rate per load and field, and its change from the previous load.

    Product fields are named `products__<column>` and are attributed to the parent review's load,
    or to a null load id for orphans.
    """
    products_with_load = left_join_parent_reviews(
        products, reviews.select("_row_id", "_load_id")
    )
    prefixed_name = F.concat(F.lit("products__"), "column_name")
    return _compute_table_fill_rates(reviews).union(
        _compute_table_fill_rates(products_with_load).withColumn(
            "column_name", prefixed_name
        )
    )


def _compute_table_fill_rates(df: DataFrame) -> DataFrame:
    """Compute fill rates for all data columns in one scan, unpivoting only the counts."""
    fields = [name for name in df.columns if not name.startswith("_")]
    counts = df.groupBy(F.col("_load_id").alias("load_id")).agg(
        F.count("*").alias("row_count"), *(F.count(name).alias(name) for name in fields)
    )
    rate = F.col("filled_rows") / F.col("row_count")
    load_window = Window.partitionBy("column_name", F.isnull("load_id")).orderBy(
        "load_id"
    )
    previous_rate = F.lag(rate).over(load_window)
    unpivoted = counts.unpivot(
        ["load_id", "row_count"], fields, "column_name", "filled_rows"
    )
    return unpivoted.withColumns(
        {"fill_rate": rate, "fill_rate_change": rate - previous_rate}
    )


def find_stale_catalog_rows(
    products: DataFrame, catalog: DataFrame, loads: DataFrame
) -> DataFrame:
    """Find catalog SKUs reviewed after the start of the last load that fetched their rating.

    `newer_reviews` and their average rating help prioritize which lookups to refresh. If that load
    is missing from `loads`, `rated_at` is null and all dated reviews count, as any may be newer.
    """
    load_start_times = loads.selectExpr("load_id AS _load_id", "started_at AS rated_at")
    latest_catalog = get_latest_per_key(
        catalog.filter("sku IS NOT NULL"), ["sku"], ["_load_id", "_row_id"]
    )
    latest_ratings = latest_catalog.join(
        load_start_times, "_load_id", "left"
    ).selectExpr("sku AS product_sku", "rating AS catalog_rating", "rated_at")
    product_reviews = products.filter("product__sku IS NOT NULL").withColumnsRenamed(
        PRODUCT_COLUMN_MAPPING
    )
    return (
        null_safe_join(product_reviews, latest_ratings, ["product_sku"], "inner")
        .filter("coalesce(review_created_at > rated_at, review_created_at IS NOT NULL)")
        .groupBy(*latest_ratings.columns)
        .agg(
            F.count("*").alias("newer_reviews"),
            F.avg("product_review_rating").alias("avg_newer_rating"),
        )
    )


def compact(warehouse: Warehouse) -> None:
    """Deduplicate reviews by url and catalog rows by SKU, and remove orphaned product rows.

    Appends do not enforce these constraints. The row from the latest load is kept. The others are
    quarantined with a `reason`: 'null_key', 'superseded' or, for product rows, 'no_parent'.
    Rewriting the tables also purges rows replaced by merges, so readers no longer need an anti
    join to exclude them.
    """
    with warehouse.transaction() as tx:
        run_in_parallel(
            tx.spark,
            lambda: _compact_reviews(tx),
            lambda: _deduplicate_table(
                tx, names.CATALOG, "sku", names.COMPACTED_CATALOG
            ),
        )


def merge_small_folders(
    warehouse: Warehouse, small_bytes: int = SMALL_FOLDER_BYTES
) -> None:
    """Compact the small folders left by appends into one rebalanced folder. Rows are unchanged."""

    def compact_folders(name: str, table: Table) -> Table:
        if len(table.paths) <= MAX_FOLDERS:
            return table
        small_paths = tuple(
            path for path in table.paths if files.size(tx.spark, path) < small_bytes
        )
        if len(small_paths) <= MAX_FOLDERS:
            return table
        large_paths = tuple(path for path in table.paths if path not in small_paths)
        compacted = tx.rewritten(name, replace(table, paths=small_paths))
        return (
            replace(table, paths=large_paths + compacted.paths)
            if large_paths
            else compacted
        )

    with warehouse.transaction() as tx:
        for name, base_table in tx.base.tables.items():
            table = compact_folders(name, base_table)
            removed = table.removed and compact_folders(
                f"{name}.removed", table.removed
            )
            # Unlike `tx.replace`, this does not increment the table's change count.
            tx.tables[name] = replace(table, removed=removed)


def _compact_reviews(tx: Transaction) -> None:
    _deduplicate_table(tx, names.REVIEWS, "url", names.COMPACTED_REVIEWS)
    products = tx.read(names.PRODUCTS)
    parents = tx.read(names.REVIEWS).selectExpr("_row_id", "true AS kept")
    reason = F.when(F.isnull("kept"), "no_parent").alias("reason")
    classified = left_join_parent_reviews(products, parents).select(
        *products.columns, reason
    )
    _split(tx, names.PRODUCTS, classified, names.COMPACTED_PRODUCTS)


def _deduplicate_table(
    tx: Transaction, table: str, key: str, quarantine_table: str
) -> None:
    """Keep the latest row per non-null key and quarantine the rest.

    The latest rows are selected using only three columns, then joined back on the unique row id.
    """
    df = tx.read(table)
    latest = F.max(F.struct("_load_id", "_row_id")).alias("latest")
    latest_row_ids = (
        df.groupBy(key).agg(latest).selectExpr("latest._row_id", "true AS kept")
    )
    reason = (
        F.when(F.isnull(key), "null_key")
        .when(F.isnull("kept"), "superseded")
        .alias("reason")
    )
    classified = df.join(latest_row_ids, "_row_id", "left").select(*df.columns, reason)
    _split(tx, table, classified, quarantine_table)


def _split(
    tx: Transaction, table: str, classified: DataFrame, quarantine_table: str
) -> None:
    valid, rejected = tx.write_split(table, classified, F.isnull("reason"))
    tx.replace(table, valid.without_column("reason"))
    tx.append(quarantine_table, rejected)
