"""End-to-end pipeline: landed responses to bronze, silver and gold, then quality checks and report.

A run makes two commits, one for bronze and one for all downstream tables. Runs are idempotent:
after an interruption at any stage, rerunning with the same options produces the same tables.
"""

from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlake import names
from reviewlake.operators.checks import ERROR
from reviewlake.operators.joins import null_safe_join
from reviewlake.plans import gold, quality
from reviewlake.plans.ingest import ingest
from reviewlake.plans.load_reports import LoadReport
from reviewlake.plans.options import LoadOptions
from reviewlake.sources.pages import URL_ONLY_SCHEMA, decode_pages
from reviewlake.storage.warehouse import Transaction, Warehouse


@dataclass(frozen=True)
class RunResult:
    """The persisted result of a run. `report` is None if an error-level check failed."""

    load: LoadReport
    summary: DataFrame
    checks: quality.CheckResults
    report: DataFrame | None


def run_for_merchant(
    warehouse: Warehouse,
    merchant: str,
    pages: DataFrame,
    responses: DataFrame | None,
    options: LoadOptions = LoadOptions(),
    today: date | None = None,
) -> RunResult:
    """Ingest landed responses, build one merchant's models, and publish the report if checks pass.

    The models and check results are persisted even if checks fail; any previous report is then
    dropped because it is stale. `today` is the checks' reference date and defaults to the current
    UTC date.
    """
    if options.per_merchant:
        raise ValueError(
            "A warehouse that is keyed per merchant is run by run_for_all_merchants"
        )
    load_report = ingest(warehouse, pages, responses, options)
    with warehouse.transaction() as tx:
        gold.publish_models(tx, merchant)
        summary = tx.read(names.PRODUCT_SUMMARY)
        checks = quality.run_checks(tx, today)
        if checks.passed:
            tx.replace(names.TOP_PRODUCTS_REPORT, gold.top_products_report(summary))
        else:
            tx.drop(names.TOP_PRODUCTS_REPORT)
    report = tx.read(names.TOP_PRODUCTS_REPORT) if checks.passed else None
    return RunResult(load_report, summary, checks, report)


def run_for_all_merchants(
    warehouse: Warehouse,
    pages: DataFrame,
    responses: DataFrame | None,
    options: LoadOptions = LoadOptions(),
    today: date | None = None,
) -> DataFrame:
    """Run the pipeline for all requesting merchants at once, as if each had its own warehouse.

    The merchant is part of every key and every check, so the number of Spark jobs does not grow
    with the number of merchants. Returns each `merchant_id` and its `passed` flag, joined to its
    report rows; the report columns are null for a merchant that has none.
    """
    ingest(warehouse, pages, responses, replace(options, per_merchant=True))
    with warehouse.transaction() as tx:
        gold.publish_models(tx, None)
        checks = quality.run_checks(tx, today, _get_merchants(tx, pages))
        check_status = checks.report.groupBy("merchant_id").agg(
            F.every(F.col("status") != ERROR).alias("passed")
        )
        top_products = gold.top_products_per_merchant(tx.read(names.PRODUCT_SUMMARY))
        report = top_products.join(
            check_status.filter("passed"), "merchant_id", "left_semi"
        )
        tx.replace(names.TOP_PRODUCTS_REPORT, report)
    return check_status.join(tx.read(names.TOP_PRODUCTS_REPORT), "merchant_id", "left")


def _get_merchants(tx: Transaction, pages: DataFrame) -> DataFrame:
    """Return the merchants with stored reviews, plus those whose valid pages were all empty."""
    # Stage the merchants so the planner sees their small size and avoids shuffling the pages.
    with_reviews = tx.stage(
        tx.read(names.REVIEWS).select("request_merchant").distinct()
    )
    unmatched_pages = decode_pages(
        null_safe_join(pages, with_reviews, ["request_merchant"], "left_anti"),
        URL_ONLY_SCHEMA,
    )
    without_reviews = (
        unmatched_pages.filter("reason IS NULL").select("request_merchant").distinct()
    )
    return with_reviews.unionByName(without_reviews).toDF("merchant_id")
