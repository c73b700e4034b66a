"""Ingest landed API responses into the bronze tables.

Response bodies are parsed once into a staging table, from which later steps read only the columns
they need. All tables in a load, including the quarantine tables, are committed atomically.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlake import names
from reviewlake.functions.calendar import date_literal, is_within_date_range
from reviewlake.operators.joins import null_safe_join
from reviewlake.operators.nesting import list_length
from reviewlake.parallel import run_in_parallel
from reviewlake.plans import bronze
from reviewlake.plans.load_reports import LoadReport
from reviewlake.plans.options import APPEND, LoadOptions
from reviewlake.schemas import RATING_RESPONSES, REVIEW_PAGES
from reviewlake.sources import lookups
from reviewlake.sources.pages import (
    FETCH_ORDER,
    PAGE_KEY,
    filter_fetches_by_page_limit,
    explode_full_reviews,
)
from reviewlake.storage.warehouse import Transaction, Warehouse


def ingest(
    warehouse: Warehouse,
    pages: DataFrame,
    responses: DataFrame | None,
    options: LoadOptions,
) -> LoadReport:
    """Load reviews from landed pages and the catalog answers for the SKUs they reference.

    If ratings are disabled, `responses` is ignored and may be None. A batch that has already been
    loaded is skipped, and its report shows no writes.
    """
    if options.include_ratings and responses is None:
        raise ValueError(
            "Ratings are switched on, but there are no responses to load them from"
        )
    with warehouse.transaction() as tx:
        if options.batch_id and not tx.claim_batch(f"load:{options.batch_id}"):
            return LoadReport(tx.base, tx)
        staged = stage_pages(tx, pages)
        tasks = [lambda: load_pages(tx, staged, options)]
        if options.include_ratings:
            period_responses = filter_by_period(responses, F.lit(options.period_days))
            reviews = _filter_staged_reviews(staged, options)
            tasks.append(lambda: load_responses(tx, period_responses, options, reviews))
        run_in_parallel(tx.spark, *tasks)
    return LoadReport(tx.base, tx)


def ingest_catalog(
    warehouse: Warehouse, reviews: DataFrame, responses: DataFrame
) -> LoadReport:
    """Upsert catalog answers for the SKUs referenced by already decoded reviews."""
    with warehouse.transaction() as tx:
        load_responses(tx, responses, LoadOptions(), reviews)
    return LoadReport(tx.base, tx)


def split_responses_by_outcome(warehouse: Warehouse, responses: DataFrame) -> DataFrame:
    """Deduplicate responses and write those with and without answers to separate tables.

    Returns all responses with their `outcome` and `answers` count. Only rejected responses keep
    their body; accepted bodies remain available in the landing table.
    """
    classified = lookups.clear_answered_bodies(lookups.decode_responses(responses))
    decoded = classified.withColumn("answers", list_length(F.col("answers"))).distinct()
    with warehouse.transaction() as tx:
        is_accepted = F.col("outcome") == "ok"
        accepted, rejected = tx.write_split(
            names.ACCEPTED_LOOKUPS, decoded, is_accepted
        )
        tx.replace(names.ACCEPTED_LOOKUPS, accepted)
        tx.replace(names.REJECTED_LOOKUPS, rejected)
    return accepted.plus(rejected).read(warehouse.spark)


def load_pages(tx: Transaction, staged: DataFrame, options: LoadOptions) -> None:
    """Write the selected reviews from staged pages and quarantine unparseable pages."""
    reviews = bronze.prepare_paged_reviews(
        _filter_staged_reviews(staged, options), _build_row_id_prefix("page", options)
    )
    run_in_parallel(
        tx.spark,
        lambda: bronze.store_reviews(tx, reviews, options),
        lambda: quarantine_pages(tx, staged),
    )


def load_responses(
    tx: Transaction,
    responses: DataFrame,
    options: LoadOptions,
    reviews: DataFrame | None = None,
) -> None:
    """Stage responses, write their answers to the catalog and quarantine those with no answers."""
    staged = stage_responses(tx, responses, reviews)
    answers = bronze.prepare_catalog_rows(
        staged.filter("outcome = 'ok'"), _build_row_id_prefix("answer", options)
    )
    run_in_parallel(
        tx.spark,
        lambda: bronze.store_catalog(tx, answers, options),
        lambda: quarantine_responses(tx, staged),
    )


def stage_pages(tx: Transaction, pages: DataFrame) -> DataFrame:
    """Stage one row per review, or per page without reviews. Only invalid pages keep their body."""
    return tx.stage(explode_full_reviews(pages))


def stage_responses(
    tx: Transaction, responses: DataFrame, reviews: DataFrame | None
) -> DataFrame:
    """Stage one deduplicated row per answer. A response without answers keeps one row and its body.

    If `reviews` is given, keep only responses for the SKUs they reference. Bodies are parsed first
    to keep them out of shuffles. A semi join is avoided as it would be pushed below the parsing.
    """
    answers = lookups.explode_full_answers(responses).distinct()
    if reviews is not None:
        requests = lookups.get_requested_skus(reviews).drop("mentions")
        answers = null_safe_join(answers, requests, lookups.REQUEST_KEY, "inner")
    return tx.stage(answers)


def quarantine_pages(tx: Transaction, staged: DataFrame) -> None:
    """Quarantine unparseable pages once per `fetch_id`, with the raw body and failure reason."""
    invalid_pages = staged.filter("reason IS NOT NULL").select(
        *REVIEW_PAGES.names, "reason"
    )
    tx.append_new(names.QUARANTINED_PAGES, invalid_pages, ["fetch_id"])


def quarantine_responses(tx: Transaction, staged: DataFrame) -> None:
    """Quarantine failed and empty lookups once per `response_id`, with the body and reason."""
    classified = staged.selectExpr(*RATING_RESPONSES.names, "outcome AS reason")
    tx.append_new(
        names.QUARANTINED_LOOKUPS, classified.filter("reason != 'ok'"), ["response_id"]
    )


def filter_reviews_by_page_limit(
    staged: DataFrame, max_pages: Column, per_load: bool = False
) -> DataFrame:
    """Keep staged reviews within the page limit. With `per_load`, paginate each load separately."""
    valid_pages = staged.filter(
        "reason IS NULL AND coalesce(review_idx, 0) = 0"
    ).select(*PAGE_KEY, *FETCH_ORDER, "announced_pages", max_pages.alias("cap"))
    listing_keys = ["load_id", "listing_id"] if per_load else ["listing_id"]
    fetch_ids = filter_fetches_by_page_limit(
        valid_pages, F.col("cap"), listing_keys
    ).select("fetch_id")
    return staged.filter("review_idx IS NOT NULL").join(
        fetch_ids, "fetch_id", "left_semi"
    )


def filter_by_period(responses: DataFrame, period_days: Column) -> DataFrame:
    """Keep responses for the given lookup period, or all responses if it is null or 0."""
    period = lookups.since_period(period_days)
    return responses.filter(period.isNull() | (F.col("since_period") == period))


def _filter_staged_reviews(staged: DataFrame, options: LoadOptions) -> DataFrame:
    """Filter staged reviews by the configured page limit and date range."""
    if options.max_pages is None:
        reviews = staged.filter("review_idx IS NOT NULL")
    else:
        reviews = filter_reviews_by_page_limit(staged, F.lit(options.max_pages))
    date_bounds = date_literal(options.since), date_literal(options.until)
    return reviews.filter(
        is_within_date_range(F.col("service.created_at"), *date_bounds)
    )


def _build_row_id_prefix(kind: str, options: LoadOptions) -> str:
    """Build the row ID prefix. The same rows appended in another batch must get different IDs."""
    return f"{options.batch_id}:{kind}" if options.mode == APPEND else kind
