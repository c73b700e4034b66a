"""Data quality queries: the full report and the failing rows for each type of check."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlake.operators.joins import union_all
from reviewlake.plans import gold, quality, silver
from reviewlake.queries.common import (
    DEFAULT_MERCHANT,
    STORED_UNTIL,
    open_bronze_warehouse,
    read_staged_reviews,
)
from reviewlake.sources.folder import DataFolder

BRONZE_TABLES = ("bronze_reviews", "bronze_review_products", "bronze_product_ratings")


def quality_report(
    spark: SparkSession,
    data_dir: str,
    merchant: str = DEFAULT_MERCHANT,
    today: date = STORED_UNTIL,
) -> DataFrame:
    """Build a merchant's models, run all 32 checks and save each result as pass, warn or error."""
    with open_bronze_warehouse(DataFolder(spark, data_dir)).transaction() as tx:
        gold.publish_models(tx, merchant)
        return quality.run_checks(tx, today).report


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row for each null value in a required bronze column."""
    tables = _read_tables(DataFolder(spark, data_dir), *BRONZE_TABLES)
    return union_all(
        check.labelled_violations(tables).select("table_name", "column_name", "_row_id")
        for check in quality.BRONZE_NOT_NULL_CHECKS
    )


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate merge keys in bronze, with their row and load counts."""
    tables = _read_tables(
        DataFolder(spark, data_dir),
        *(check.table for check in quality.MERGE_KEY_CHECKS)
    )
    load_count = F.count_distinct("_load_id").alias("load_count")
    return union_all(
        check.violations(tables, measures=[load_count])
        .withColumnRenamed(check.column, "key_value")
        .select(F.lit(check.table).alias("table_name"), "*")
        for check in quality.MERGE_KEY_CHECKS
    )


def check_accepted_values(
    spark: SparkSession, data_dir: str, merchant: str = DEFAULT_MERCHANT
) -> DataFrame:
    """Return the product ratings and the merchant's service ratings that are outside 1 to 5."""
    data = DataFolder(spark, data_dir)
    tables = _read_tables(data, "bronze_review_products")
    tables["stg_reviews"] = read_staged_reviews(
        data, silver.build_reviews_view(merchant)
    )
    return union_all(
        check.violations(tables)
        .withColumnRenamed(check.column, "bad_value")
        .select(F.lit(check.column).alias("column_name"), "*")
        for check in quality.STAR_RATING_CHECKS
    )


def check_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product rows that reference a missing review or a SKU that is not in the catalog."""
    tables = _read_tables(DataFolder(spark, data_dir), *BRONZE_TABLES)
    return union_all(
        check.labelled_violations(tables).select(
            "_row_id",
            "column_name",
            "severity",
            F.col(check.column).alias("missing_value"),
        )
        for check in quality.RELATIONSHIP_CHECKS
    )


def check_rating_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return catalog ratings outside the range 1.0 to 5.0."""
    catalog = DataFolder(spark, data_dir).read("bronze_product_ratings")
    violations = catalog.selectExpr(*silver.RATING_COLUMNS).filter(
        quality.CATALOG_RANGE_CHECK.fails()
    )
    return violations.select("_row_id", "product_sku", "product_rating")


def check_no_future_dates(
    spark: SparkSession,
    data_dir: str,
    merchant: str = DEFAULT_MERCHANT,
    today: date = STORED_UNTIL,
) -> DataFrame:
    """Return a merchant's reviews whose last updated date is after `today`."""
    reviews = read_staged_reviews(
        DataFolder(spark, data_dir), silver.build_reviews_view(merchant)
    )
    return reviews.filter(quality.build_future_update_check(today).fails()).select(
        "_row_id", "review_id", "last_updated_date", F.lit(today).alias("today")
    )


def check_critical_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reviews missing any of the seven critical fields, before defaults are applied."""
    reviews = silver.select_raw_critical_fields(
        DataFolder(spark, data_dir).read("bronze_reviews")
    )
    return reviews.filter(quality.CRITICAL_FIELDS_CHECK.fails())


def check_field_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return numeric and timestamp fields in landed JSON that parse to null on a type mismatch."""
    return quality.find_type_mismatches(
        DataFolder(spark, data_dir).read("review_pages")
    )


def quarantine_product_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split product rows into clean and quarantine tables; return each row's validation result."""
    results = quality.validate_product_rows(
        open_bronze_warehouse(DataFolder(spark, data_dir))
    )
    return results.select("_row_id", "accepted", "reason")


def _read_tables(data: DataFolder, *tables: str) -> dict[str, DataFrame]:
    return {table: data.read(table) for table in tables}
