"""Catalog lookup queries: requests, outcomes and analysis of the results."""

from pyspark.sql import DataFrame, SparkSession

from reviewlake.plans import identity, ingest, insights, labels, upkeep
from reviewlake.queries.common import scratch_warehouse
from reviewlake.sources import lookups
from reviewlake.sources.folder import DataFolder


def lookup_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan one catalog request per reviewed SKU, load and merchant, using the load's options."""
    data = DataFolder(spark, data_dir)
    requests = lookups.plan_requests(data.read("review_docs"), data.read("load_runs"))
    return requests.withColumnRenamed("request_sku", "product_sku")


def lookup_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persist accepted and rejected responses separately and return outcomes and result counts."""
    responses = DataFolder(spark, data_dir).read("rating_responses")
    outcomes = ingest.split_responses_by_outcome(scratch_warehouse(spark), responses)
    return outcomes.select("response_id", *lookups.REQUEST_KEY, "outcome", "answers")


def unwrap_rating_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each response's lookup results into distinct typed rows with a sentiment category."""
    responses = DataFolder(spark, data_dir).read("rating_responses")
    return labels.label_catalog(lookups.read_answers(responses).distinct())


def lookup_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each distinct reviewed SKU to its zero or more catalog lookup results."""
    data = DataFolder(spark, data_dir)
    lookup_results = lookups.match_answers_to_requests(
        data.read("review_docs"), data.read("rating_responses")
    )
    return lookup_results.select(
        "response_id",
        "answer_idx",
        *lookups.REQUEST_KEY,
        "mentions",
        "sku",
        "title",
        "rating"
    )


def lookup_retry_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reviewed SKUs that were never looked up or whose latest lookup failed."""
    data = DataFolder(spark, data_dir)
    queue = lookups.build_retry_queue(
        data.read("review_docs"), data.read("rating_responses")
    )
    return queue.withColumnRenamed("request_sku", "product_sku")


def stale_catalog_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalog ratings that predate at least one review of their product."""
    data = DataFolder(spark, data_dir)
    products = data.read("bronze_review_products")
    catalog = data.read("bronze_product_ratings")
    return upkeep.find_stale_catalog_rows(products, catalog, data.read("load_runs"))


def catalog_sku_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find SKUs shared by multiple merchants, and whose rating a catalog keyed by SKU retains."""
    return identity.find_sku_collisions(
        DataFolder(spark, data_dir).read("rating_responses")
    )


def resolve_sku_redirects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each renumbered SKU through its redirect chain to the product's current SKU."""
    return identity.resolve_redirect_chains(
        DataFolder(spark, data_dir).read("rating_responses")
    )


def catalog_rating_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each delivered product review to the catalog rating known as of its creation time."""
    data = DataFolder(spark, data_dir)
    return insights.join_point_in_time_ratings(
        data.read("review_docs"), data.read("rating_responses")
    )
