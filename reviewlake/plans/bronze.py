"""Write reviews, their product rows and catalog answers to the bronze tables.

Incoming rows carry lineage: a deterministic `_row_id` and the three `ARRIVAL_ORDER` columns, which
identify a row's source and determine the latest record during deduplication.

Rows parsed from JSON also store all undeclared values, including arrays, as nested rows in
`UNDECLARED_COLUMN`. New fields therefore never change a table's schema and are removed when their
row is replaced.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlake import names
from reviewlake.functions.json_leaves import UNDECLARED_COLUMN
from reviewlake.functions.sentiment import sentiment_category
from reviewlake.operators.joins import (
    semi_join,
    null_safe_join,
    split_by_duplicate_keys,
    union_all,
)
from reviewlake.operators.nesting import PATH_SEPARATOR, flatten, unnest
from reviewlake.operators.ranking import get_latest_per_key
from reviewlake.parallel import run_in_parallel
from reviewlake.plans.options import MERGE, REPLACE, LoadOptions
from reviewlake.schemas import (
    ANSWER,
    BRONZE_CATALOG,
    BRONZE_PRODUCTS,
    BRONZE_REVIEWS,
    REVIEW,
    ROW_LINEAGE,
)
from reviewlake.sources.folder import DataFolder
from reviewlake.sources.pages import UNDECLARED_BY_PRODUCT
from reviewlake.storage.table import Table
from reviewlake.storage.warehouse import Snapshot, Transaction, Warehouse

ARRIVAL_ORDER = ("_load_id", "_source_id", "_source_idx")
LINEAGE_COLUMNS = tuple(ROW_LINEAGE.names)
# Columns that new product rows inherit from their review. Pre-existing rows may lack them.
INHERITED_COLUMNS = ("_load_id", "request_merchant")
REVIEW_ID_COLUMNS = ("_row_id", "url", "merchant__identifier", "service__id")


@dataclass(frozen=True)
class ReviewChanges:
    """Rows added and removed by a merge. The DataFrames are valid until its transaction ends.

    Every row has at least the `url`, `merchant__identifier` and `service__id` of its review.
    """

    added_reviews: DataFrame
    added_products: DataFrame
    removed_reviews: DataFrame
    removed_products: DataFrame


def build_lineage_columns(
    row_id_prefix: str, source_id_col: str, position: Column
) -> list[Column]:
    """Build `LINEAGE_COLUMNS` for the row at `position` in a landed page, delivery or response."""
    arrival_columns = [F.col("load_id"), F.col(source_id_col), position]
    values = [
        F.concat_ws(":", F.lit(row_id_prefix), *arrival_columns),
        *arrival_columns,
        F.col("request_merchant"),
    ]
    return [value.alias(name) for name, value in zip(LINEAGE_COLUMNS, values)]


def prepare_delivered_reviews(deliveries: DataFrame) -> DataFrame:
    """Convert decoded deliveries to review documents with lineage."""
    return deliveries.select(
        *build_lineage_columns("delivery", "delivery_id", F.lit(0)), *REVIEW.names
    )


def prepare_paged_reviews(reviews: DataFrame, row_id_prefix: str = "page") -> DataFrame:
    """Convert reviews parsed from pages to review documents with lineage and undeclared values."""
    lineage = build_lineage_columns(row_id_prefix, "fetch_id", F.col("review_idx"))
    return reviews.select(
        *lineage, *REVIEW.names, UNDECLARED_COLUMN, UNDECLARED_BY_PRODUCT
    )


def prepare_catalog_rows(
    answers: DataFrame, row_id_prefix: str = "answer"
) -> DataFrame:
    """Convert catalog answers to bronze rows with lineage and a sentiment `category`."""
    return answers.select(
        *build_lineage_columns(row_id_prefix, "response_id", F.col("answer_idx")),
        "request_sku",
        "since_period",
        *ANSWER.names,
        sentiment_category(F.col("average_rating"), F.col("review_text")).alias(
            "category"
        ),
        UNDECLARED_COLUMN,
    )


def register_existing_tables(
    warehouse: Warehouse, folder: DataFolder, with_catalog: bool = True
) -> None:
    """Register a folder's bronze tables in place. Their files are never copied or modified.

    Missing lineage columns read as null, so these rows sort first within their load.
    """
    with warehouse.transaction() as tx:
        tx.replace(
            names.REVIEWS, folder.table("bronze_reviews").plus(Table(ROW_LINEAGE))
        )
        tx.replace(names.PRODUCTS, folder.table("bronze_review_products"))
        if with_catalog:
            catalog = folder.table("bronze_product_ratings")
            tx.replace(names.CATALOG, catalog.plus(Table(ROW_LINEAGE)))


def ensure_catalog(tx: Transaction) -> None:
    """Create an empty catalog table for the models to read if ratings have never been loaded."""
    if not tx.has(names.CATALOG):
        tx.replace(names.CATALOG, Table(BRONZE_CATALOG).plus(Table(ROW_LINEAGE)))


def store_reviews(tx: Transaction, reviews: DataFrame, options: LoadOptions) -> None:
    """Write review documents to the review and product tables using the configured write mode."""
    if options.mode == MERGE:
        merge_reviews(tx, reviews, options)
        return
    write = tx.replace if options.mode == REPLACE else tx.append
    run_in_parallel(
        tx.spark,
        lambda: write(names.REVIEWS, flatten(reviews)),
        lambda: write(names.PRODUCTS, _unnest_products(reviews)),
    )


def merge_reviews(
    tx: Transaction, reviews: DataFrame, options: LoadOptions
) -> ReviewChanges:
    """Upsert the latest review per URL, with its products. Reviews without a URL are quarantined.

    Existing reviews are scanned once for their keys, and only the incoming batch is written.
    Reviews with unique keys are written directly; only those with duplicate keys are shuffled.
    """
    keys = options.merge_key("url")
    existing = read_stored_reviews(tx)
    key_rows = reviews.select(*keys).dropna()
    keep_newer_existing = options.keep_later and tx.has(names.REVIEWS)
    if tx.has(names.REVIEWS):
        existing = tx.read_candidates(names.REVIEWS, key_rows)
    if keep_newer_existing:
        matched = semi_join(existing, key_rows, keys)
        existing = tx.stage(
            matched.select(*dict.fromkeys([*REVIEW_ID_COLUMNS, *LINEAGE_COLUMNS]))
        )
        key_rows = union_all([key_rows, existing.select(*keys)])
    unique_reviews, duplicates = split_by_duplicate_keys(
        reviews.dropna(subset=keys), key_rows, tx.stage
    )
    latest = _deduplicate_by_key(flatten(duplicates), keys)
    if keep_newer_existing:
        latest = _filter_newer_than_stored(latest, existing, keys)
    written, _ = run_in_parallel(
        tx.spark,
        lambda: tx.write(names.REVIEWS, union_all([flatten(unique_reviews), latest])),
        lambda: quarantine_null_keys(tx, names.QUARANTINED_REVIEWS, reviews, "url"),
    )
    replaced = null_safe_join(
        existing, written.only(*keys).read(tx.spark), keys, "left_semi"
    )
    null_key_rows = reviews.filter(" OR ".join(f"{key} IS NULL" for key in keys))
    return replace_reviews(
        tx, union_all([duplicates, null_key_rows]), written, replaced, unique_reviews
    )


def read_stored_reviews(snapshot: Snapshot) -> DataFrame:
    """Read the bronze reviews, or return an empty DataFrame if the table does not exist yet."""
    with_lineage = Table(BRONZE_REVIEWS).plus(Table(ROW_LINEAGE))
    return snapshot.read_or_empty(names.REVIEWS, with_lineage.schema)


def replace_reviews(
    tx: Transaction,
    reviews: DataFrame,
    replacements: Table,
    replaced: DataFrame,
    preselected: DataFrame | None = None,
) -> ReviewChanges:
    """Replace the stored reviews in `replaced`, along with their product rows.

    `replacements` holds the already written, flattened rows of the documents selected from
    `reviews`. Selecting on flattened rows keeps product arrays out of that shuffle. To skip the
    join, pass documents known to be in `replacements` as `preselected` instead of in `reviews`.
    """
    added = replacements.read(tx.spark)
    documents = reviews.join(added, "_row_id", "left_semi")
    if preselected is not None:
        documents = union_all([preselected, documents])
    existing_products = tx.read_or_empty(names.PRODUCTS, BRONZE_PRODUCTS)
    removed, products = run_in_parallel(
        tx.spark,
        lambda: _soft_delete_reviews(tx, replaced.select(*REVIEW_ID_COLUMNS)),
        lambda: tx.write(names.PRODUCTS, _unnest_products(documents)),
    )
    tx.append(names.REVIEWS, replacements)
    tx.append(names.PRODUCTS, products)
    return ReviewChanges(
        added_reviews=added,
        added_products=join_parent_reviews(
            products.read(tx.spark), added.select(*REVIEW_ID_COLUMNS)
        ),
        removed_reviews=removed,
        removed_products=join_parent_reviews(existing_products, removed),
    )


def store_catalog(tx: Transaction, answers: DataFrame, options: LoadOptions) -> None:
    """Write catalog rows using the configured write mode. Merges are keyed on the returned SKU."""
    if options.mode != MERGE:
        write = tx.replace if options.mode == REPLACE else tx.append
        write(names.CATALOG, answers)
        return
    keys = options.merge_key("sku")
    latest = _deduplicate_by_key(answers, keys)
    if options.keep_later and tx.has(names.CATALOG):
        latest = _filter_newer_than_stored(
            latest, semi_join(tx.read(names.CATALOG), answers, keys), keys
        )
    run_in_parallel(
        tx.spark,
        lambda: tx.upsert(names.CATALOG, latest, keys),
        lambda: quarantine_null_keys(tx, names.QUARANTINED_ANSWERS, answers, "sku"),
    )


def quarantine_null_keys(tx: Transaction, table: str, df: DataFrame, key: str) -> None:
    """Quarantine rows with a null merge key, skipping any that are already quarantined."""
    null_key_rows = df.filter(F.isnull(key)).withColumn("reason", F.lit(f"null_{key}"))
    tx.append_new(table, null_key_rows, ["_row_id"])


def join_parent_reviews(
    products: DataFrame, reviews: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join product rows to their parent reviews, matching `_parent_id` to the review's `_row_id`.

    Both sides are scans, so AQE can split partitions skewed by reviews with many products.
    """
    product_rows = products.drop(
        *(name for name in INHERITED_COLUMNS if name in reviews.columns)
    )
    return product_rows.join(
        reviews.withColumnRenamed("_row_id", "_parent_id"), "_parent_id", how
    )


def left_join_parent_reviews(products: DataFrame, reviews: DataFrame) -> DataFrame:
    """Left join products to their reviews, keeping orphans. Null parent IDs bypass the shuffle."""
    joined = join_parent_reviews(
        products.filter("_parent_id IS NOT NULL"), reviews, "left"
    )
    return union_all([joined, products.filter("_parent_id IS NULL")])


def read_reviews_with_product_counts(snapshot: Snapshot) -> DataFrame:
    """Read the bronze reviews, adding each review's product row count as `product_rows`."""
    counts = (
        snapshot.read(names.PRODUCTS)
        .groupBy(F.col("_parent_id").alias("_row_id"))
        .count()
    )
    joined = snapshot.read(names.REVIEWS).join(counts, "_row_id", "left")
    return joined.withColumn("product_rows", F.zeroifnull("count")).drop("count")


def build_inventory(snapshot: Snapshot) -> DataFrame:
    """List the table name, load ID, keys and rating of every row in the three bronze tables."""
    reviews = snapshot.read(names.REVIEWS)
    products = left_join_parent_reviews(
        snapshot.read(names.PRODUCTS), reviews.select("_row_id", "_load_id", "url")
    )
    inventory = union_all(
        [
            reviews.selectExpr(
                "'reviews' AS table_name",
                "_load_id",
                "url",
                "service__rating__rating AS rating",
            ),
            products.selectExpr(
                "'reviews__products' AS table_name",
                "_load_id",
                "url",
                "_list_idx AS list_idx",
                "product__sku AS sku",
                "rating__rating AS rating",
            ),
            snapshot.read(names.CATALOG).selectExpr(
                "'product_ratings' AS table_name", "_load_id", "sku", "rating"
            ),
        ]
    )
    return inventory.selectExpr(
        "table_name", "_load_id AS load_id", "url", "list_idx", "sku", "rating"
    )


def read_undeclared_values(snapshot: Snapshot) -> DataFrame:
    """Return one row per undeclared scalar in the stored reviews, their products and the catalog.

    `field_path` is the key path within the document, and `positions` holds its array indices.
    """

    def explode_undeclared(
        df: DataFrame, kind: str, key: str, *extra_columns: str
    ) -> DataFrame:
        record_columns = (
            F.lit(kind).alias("record_kind"),
            "_load_id",
            F.col(key).alias("row_key"),
        )
        return df.select(*record_columns, *extra_columns, F.inline(UNDECLARED_COLUMN))

    def cast_if_kind(kind: str, sql_type: str) -> Column:
        return F.when(F.col("kind") == kind, F.col("value").cast(sql_type))

    reviews = snapshot.read(names.REVIEWS)
    with_undeclared = snapshot.read(names.PRODUCTS).filter(
        F.size(UNDECLARED_COLUMN) > 0
    )
    products = join_parent_reviews(with_undeclared, reviews.select("_row_id", "url"))
    full_path_columns = {
        "path": F.concat(F.lit(["products"]), "path"),
        "positions": F.concat(F.array("_list_idx"), "positions"),
    }
    value_dfs = [
        explode_undeclared(reviews, "review", "url"),
        explode_undeclared(products, "review", "url", "_list_idx").withColumns(
            full_path_columns
        ),
        explode_undeclared(snapshot.read(names.CATALOG), "answer", "sku"),
    ]
    return (
        union_all(value_dfs)
        .filter(F.col("kind").isin("string", "number", "boolean"))
        .select(
            "record_kind",
            F.col("_load_id").alias("load_id"),
            "row_key",
            F.concat_ws(PATH_SEPARATOR, "path").alias("field_path"),
            F.concat_ws(",", F.col("positions").cast("array<string>")).alias(
                "positions"
            ),
            cast_if_kind("string", "string").alias("text_value"),
            cast_if_kind("number", "double").alias("number_value"),
            cast_if_kind("boolean", "boolean").alias("boolean_value"),
        )
    )


def _unnest_products(reviews: DataFrame) -> DataFrame:
    def add_undeclared(product: Column, values: Column) -> Column:
        return product.withField(UNDECLARED_COLUMN, values)

    if UNDECLARED_BY_PRODUCT in reviews.columns:
        products = F.zip_with("products", UNDECLARED_BY_PRODUCT, add_undeclared)
        reviews = reviews.withColumn("products", products)
    return unnest(reviews, "products", keep=INHERITED_COLUMNS)


def _soft_delete_reviews(tx: Transaction, replaced: DataFrame) -> DataFrame:
    """Soft-delete reviews and their products. Both tables share one set of tombstones."""
    if not tx.has(names.REVIEWS):
        return replaced
    tombstones = tx.write(
        f"{names.REVIEWS}.removed", replaced.withColumn("_parent_id", F.col("_row_id"))
    )
    tx.remove(names.REVIEWS, tombstones.only("_row_id"))
    tx.remove(names.PRODUCTS, tombstones.only("_parent_id"))
    return tombstones.only(*REVIEW_ID_COLUMNS).read(tx.spark)


def _deduplicate_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the latest row for each non-null key."""
    return get_latest_per_key(df.dropna(subset=list(keys)), keys, ARRIVAL_ORDER).select(
        *df.columns
    )


def _filter_newer_than_stored(
    incoming: DataFrame, existing: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Keep incoming rows that arrived after every existing row with the same key."""
    arrival_order = F.struct(*ARRIVAL_ORDER)
    latest = existing.groupBy(*keys).agg(F.max(arrival_order).alias("_stored"))
    is_newer = F.isnull("_stored") | (arrival_order > F.col("_stored"))
    return (
        incoming.join(latest, list(keys), "left")
        .filter(is_newer)
        .select(*incoming.columns)
    )
