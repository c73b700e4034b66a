"""Entity resolution for SKU collisions, SKU redirects and reviews duplicated across URLs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from reviewlake.functions.json_values import cast_to_schema
from reviewlake.operators.graph import connected_components, resolve_chains
from reviewlake.operators.joins import null_safe_join
from reviewlake.operators.ranking import get_latest_per_key
from reviewlake.plans import silver
from reviewlake.plans.gold import PRODUCT_KEY
from reviewlake.schemas import STRING
from reviewlake.sources import lookups
from reviewlake.storage.scratch import materialize


def find_sku_collisions(responses: DataFrame) -> DataFrame:
    """Find SKUs used by multiple merchants, whose ratings overwrite each other in a shared catalog."""
    latest_answer = F.max(F.struct(*lookups.ANSWER_ORDER, "request_merchant")).alias(
        "last"
    )
    by_rating = lookups.get_latest_ratings(responses).groupBy("sku", "rating")
    rating_counts = by_rating.agg(F.count("*").alias("holders"), latest_answer)
    sku_stats = rating_counts.groupBy("sku").agg(
        F.sum("holders").alias("merchants"),
        F.max("last")["request_merchant"].alias("winning_merchant"),
        F.max_by("rating", "last").alias("winning_rating"),
        F.min("rating").alias("min_rating"),
        F.max("rating").alias("max_rating"),
        (F.sum("holders") - F.max_by("holders", "last")).alias("merchants_overwritten"),
    )
    return sku_stats.filter("merchants > 1")


def resolve_redirect_chains(responses: DataFrame) -> DataFrame:
    """Resolve each SKU that the catalog redirects to the `final_sku` at the end of its chain.

    Only the latest successful lookup per SKU is used, and redirects are scoped to a merchant.
    `final_sku` and `hops` are null if the chain enters a cycle.
    """
    keys = ["request_merchant", "request_sku"]
    returned_skus = F.col("returned")
    has_requested_sku = F.array_contains(
        returned_skus, F.col("request_sku")
    ).eqNullSafe(True)
    successful_lookups = (
        lookups.decode_responses(responses)
        .filter("outcome = 'ok'")
        .withColumn("returned", cast_to_schema(F.col("answers.sku"), ArrayType(STRING)))
        .select(
            *keys,
            *lookups.RESPONSE_ORDER,
            F.when(~has_requested_sku, returned_skus[0]).alias("next")
        )
    )
    redirects = get_latest_per_key(
        successful_lookups, keys, lookups.RESPONSE_ORDER
    ).filter("next != ''")
    chains = resolve_chains(
        redirects.selectExpr("request_merchant", "request_sku AS node", "next"),
        ["request_merchant"],
    )
    return chains.selectExpr(
        "request_merchant",
        "node AS request_sku",
        "next AS next_sku",
        "last AS final_sku",
        "hops",
    )


def remap_to_current_skus(
    product_reviews: DataFrame, redirects: DataFrame
) -> DataFrame:
    """Remap reviews of redirected products to their final SKU. Cyclic redirects are ignored."""
    sku_mapping = redirects.filter("final_sku IS NOT NULL").selectExpr(
        "request_merchant AS merchant_id", "request_sku AS product_sku", "final_sku"
    )
    joined = null_safe_join(product_reviews, sku_mapping, PRODUCT_KEY, "left")
    return joined.withColumn(
        "product_sku", F.coalesce("final_sku", "product_sku")
    ).drop("final_sku")


def repeat_inflation(products: DataFrame, reviews: DataFrame) -> DataFrame:
    """Compare each affected product's row count and mean rating with and without duplicate reviews.

    Within each group of duplicates, the row from the latest load is the canonical review.
    """
    group_members = reviews.join(
        group_connected_reviews(reviews).filter("group_rows > 1"), "_row_id"
    )
    group_members = materialize(group_members.select("group_id", "_load_id", "_row_id"))
    canonical_reviews = get_latest_per_key(
        group_members, ["group_id"], ["_load_id", "_row_id"]
    )
    duplicates = group_members.join(
        canonical_reviews, "_row_id", "left_anti"
    ).selectExpr("_row_id AS _parent_id", "true AS repeat")
    product_reviews = silver.build_product_reviews(
        products, silver.ALL_REVIEWS_VIEW.of(reviews)
    )
    rating = F.col("product_review_rating")
    return (
        null_safe_join(product_reviews, duplicates, ["_parent_id"], "left")
        .groupBy(*PRODUCT_KEY)
        .agg(
            F.count("*").alias("product_rows"),
            F.count("repeat").alias("repeated_rows"),
            F.avg(rating).alias("avg_rating"),
            F.avg(F.when(F.isnull("repeat"), rating)).alias(
                "avg_rating_without_repeats"
            ),
        )
        .filter("repeated_rows > 0")
    )


def group_connected_reviews(reviews: DataFrame) -> DataFrame:
    """Group reviews into connected components linked by shared non-empty URLs or service IDs.

    Returns `_row_id`, the group's minimum row ID as `group_id`, and `group_rows`. Rows with the same
    URL form a single node, so the graph only includes service IDs that occur under multiple URLs.
    """
    service_id = F.when(F.col("service__id") != "", F.col("service__id"))
    node = F.coalesce(
        F.when(F.col("url") != "", F.concat(F.lit("url:"), "url")),
        F.concat(F.lit("service:"), service_id),
        F.concat(F.lit("row:"), "_row_id"),
    )
    review_nodes = reviews.select(
        "_row_id", node.alias("node"), service_id.alias("service")
    )
    with_service_id = review_nodes.filter("service IS NOT NULL")
    node_bounds = with_service_id.groupBy("service").agg(
        F.min("node").alias("hub"), F.max("node").alias("far")
    )
    edges = null_safe_join(
        with_service_id, node_bounds.filter("hub != far"), ["service"], "inner"
    )
    components = materialize(
        connected_components(edges.selectExpr("node AS a", "hub AS b"))
    )

    labelled = null_safe_join(review_nodes, components, ["node"], "left").select(
        "_row_id", F.coalesce("component", "node").alias("component")
    )
    groups = labelled.groupBy("component").agg(
        F.min("_row_id").alias("group_id"), F.count("*").alias("group_rows")
    )
    return null_safe_join(
        labelled, groups.filter("group_rows > 1"), ["component"], "left"
    ).select(
        "_row_id",
        F.coalesce("group_id", "_row_id").alias("group_id"),
        F.coalesce("group_rows", F.lit(1)).alias("group_rows"),
    )
