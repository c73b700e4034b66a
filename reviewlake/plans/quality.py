"""Data quality checks for the bronze, silver and gold layers, and quarantining of invalid rows."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import UTC, date, datetime
from functools import reduce
from operator import getitem

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reviewlake import names
from reviewlake.functions.json_values import json_kind, cast_to_schema
from reviewlake.functions.ratings import STARS, is_off_scale
from reviewlake.operators.checks import (
    ERROR,
    WARN,
    AcceptedValues,
    Check,
    CriticalFields,
    NoFutureDates,
    NotNull,
    Relationship,
    Unique,
    ValidRange,
    build_check_report,
)
from reviewlake.operators.joins import null_safe_join
from reviewlake.operators.nesting import PATH_SEPARATOR, iter_leaf_fields
from reviewlake.operators.views import View
from reviewlake.plans import bronze, gold, silver
from reviewlake.schemas import LONG, PRODUCT_REVIEW, REVIEW, TIMESTAMP
from reviewlake.sources.pages import explode_raw_reviews
from reviewlake.storage.warehouse import Snapshot, Transaction, Warehouse

# Maps the labels used in checks to warehouse table and view names.
CHECKED_TABLES = {
    "bronze_reviews": names.REVIEWS,
    "bronze_review_products": names.PRODUCTS,
    "bronze_product_ratings": names.CATALOG,
    "stg_reviews": names.STAGED_REVIEWS,
    "stg_product_ratings": names.STAGED_RATINGS,
    "product_summary": names.PRODUCT_SUMMARY,
    "product_ratings_summary": names.RATINGS_SUMMARY,
    "top_products_by_reviews": names.TOP_PRODUCTS,
}

BRONZE_NOT_NULL_CHECKS = (
    NotNull("bronze_reviews", "url"),
    NotNull("bronze_review_products", "product__sku"),
    NotNull("bronze_review_products", "_parent_id"),
    NotNull("bronze_product_ratings", "sku"),
)
MERGE_KEY_CHECKS = (
    Unique("bronze_reviews", "url"),
    Unique("bronze_product_ratings", "sku"),
)
RELATIONSHIP_CHECKS = (
    Relationship(
        "bronze_review_products",
        "_parent_id",
        "bronze_reviews",
        "_row_id",
        parent_key_repeats=False,
    ),
    # Only a warning: the catalog does not rate every product.
    Relationship(
        "bronze_review_products",
        "product__sku",
        "bronze_product_ratings",
        "sku",
        severity=WARN,
    ),
)
STAR_RATING_CHECKS = (
    AcceptedValues("bronze_review_products", "rating__rating", STARS),
    AcceptedValues("stg_reviews", "service_rating", STARS),
)
CATALOG_RANGE_CHECK = ValidRange(
    "stg_product_ratings", "product_rating", STARS[0], STARS[-1]
)
CRITICAL_FIELDS_CHECK = CriticalFields(
    "stg_reviews", "*", tuple(silver.CRITICAL_FIELDS)
)
MODEL_KEY_CHECKS = (
    Unique("stg_reviews", "review_id"),
    Unique("stg_product_ratings", "product_sku"),
    Unique("product_summary", "product_sku"),
    Unique("product_ratings_summary", "product_sku"),
)
MODEL_NOT_NULL_CHECKS = (
    *(NotNull(check.table, check.column) for check in MODEL_KEY_CHECKS),
    *(NotNull("stg_reviews", field) for field in silver.CRITICAL_FIELDS),
    NotNull("stg_product_ratings", "merchant_id"),
    NotNull("product_summary", "merchant_id"),
    NotNull("top_products_by_reviews", "product_sku"),
    NotNull("top_products_by_reviews", "review_count"),
)


@dataclass(frozen=True)
class CheckResults:
    """The stored quality report. `passed` is True if it has no errors; warnings are allowed."""

    report: DataFrame
    passed: bool


def build_future_update_check(today: date) -> Check:
    """Build a check that no review has a `last_updated_date` after `today`."""
    return NoFutureDates("stg_reviews", "last_updated_date", today)


def build_all_checks(today: date) -> Sequence[Check]:
    """Return the full suite of 32 checks."""
    return (
        *BRONZE_NOT_NULL_CHECKS,
        *MERGE_KEY_CHECKS,
        *RELATIONSHIP_CHECKS,
        *STAR_RATING_CHECKS,
        *MODEL_KEY_CHECKS,
        *MODEL_NOT_NULL_CHECKS,
        CATALOG_RANGE_CHECK,
        CRITICAL_FIELDS_CHECK,
        build_future_update_check(today),
    )


def get_checked_relations(
    snapshot: Snapshot,
) -> tuple[dict[str, DataFrame], dict[str, View]]:
    """Return the tables to scan and the views that select from them, keyed by check label."""
    labels = {name: label for label, name in CHECKED_TABLES.items()}
    views = {
        labels[name]: replace(view, source=labels[view.source])
        for name, view in gold.get_model_views(snapshot).items()
        if view.limit is None
    }
    table_labels = CHECKED_TABLES.keys() - views.keys()
    return {
        label: gold.read_model(snapshot, CHECKED_TABLES[label])
        for label in table_labels
    }, views


def run_checks(
    tx: Transaction, today: date | None = None, merchants: DataFrame | None = None
) -> CheckResults:
    """Run all checks without stopping on failures, and store the report.

    `today` defaults to the current UTC date. If `merchants` (distinct `merchant_id` values) is
    given, each merchant's rows are checked separately; the warehouse must then be keyed per
    merchant.
    """
    tables, views = get_checked_relations(tx)
    for label, df in tables.items():
        if merchants is not None and "request_merchant" in df.columns:
            tables[label] = df.withColumn("merchant_id", F.col("request_merchant"))
    checks = build_all_checks(today or datetime.now(UTC).date())
    tx.replace(
        names.QUALITY_REPORT, build_check_report(checks, tables, merchants, views)
    )
    report = tx.read(names.QUALITY_REPORT)
    return CheckResults(report, report.filter(F.col("status") == ERROR).isEmpty())


def validate_product_rows(warehouse: Warehouse) -> DataFrame:
    """Split product rows into clean and quarantine tables, so invalid rows need not fail a run.

    Returns all rows with `accepted` and the first `reason` that applies. A missing catalog row is
    reported as a warning only and does not quarantine the row.
    """
    with warehouse.transaction() as tx:
        products = tx.read(names.PRODUCTS)
        parent_ids = tx.read(names.REVIEWS).selectExpr("_row_id", "true AS has_parent")
        catalog_skus = tx.read(names.CATALOG).selectExpr(
            "sku AS product__sku", "true AS in_catalog"
        )
        joined = null_safe_join(
            bronze.left_join_parent_reviews(products, parent_ids),
            catalog_skus.distinct(),
            ["product__sku"],
            "left",
        )
        error = (
            F.when(F.isnull("has_parent"), "no_parent")
            .when(F.isnull("product__sku"), "null_sku")
            .when(is_off_scale(F.col("rating__rating")), "bad_rating")
        )
        reason = F.coalesce(error, F.when(F.isnull("in_catalog"), "no_catalog_row"))
        validated = joined.select(
            *products.columns, error.isNull().alias("accepted"), reason.alias("reason")
        )
        clean, quarantined = tx.write_split(
            names.CLEAN_PRODUCTS, validated, F.col("accepted")
        )
        tx.replace(names.CLEAN_PRODUCTS, clean.without_column("accepted"))
        tx.replace(names.QUARANTINED_PRODUCTS, quarantined.without_column("accepted"))
    return clean.plus(quarantined).read(warehouse.spark)


def find_type_mismatches(pages: DataFrame) -> DataFrame:
    """Find integer and timestamp fields in landed JSON that become null when cast to the schema."""
    review = F.col("review")
    review_mismatches = _describe_type_mismatches(
        review, REVIEW, (), F.lit(None).cast("int")
    )
    product_mismatches = F.transform(
        review["products"],
        lambda product, list_idx: _describe_type_mismatches(
            product, PRODUCT_REVIEW, ("products",), list_idx
        ),
    )
    mismatches = F.array_compact(
        F.concat(
            review_mismatches, F.coalesce(F.flatten(product_mismatches), F.array())
        )
    )
    return explode_raw_reviews(pages, REVIEW).select(
        "fetch_id", "review_idx", F.inline(mismatches)
    )


def _describe_type_mismatches(
    value: Column, schema: StructType, prefix: Sequence[str], list_idx: Column
) -> Column:
    """Return one array element per integer or timestamp field: a mismatch struct, or null."""
    mismatches = []
    for path, data_type in iter_leaf_fields(schema):
        if data_type in (LONG, TIMESTAMP):
            field = reduce(getitem, path, value)
            kind = json_kind(field)
            mismatch = F.struct(
                list_idx.alias("list_idx"),
                F.lit(PATH_SEPARATOR.join((*prefix, *path))).alias("field_path"),
                kind.alias("found_kind"),
            )
            mismatches.append(
                F.when(
                    cast_to_schema(field, data_type).isNull() & kind.isNotNull(),
                    mismatch,
                )
            )
    return F.array(*mismatches)
