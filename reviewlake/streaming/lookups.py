"""Streaming jobs that queue catalog lookups and join reviews to the lookup results.

Spark's stateful deduplication and stream-stream join would send every mention of a hot SKU to one
state partition and, without a watermark, retain it indefinitely. These jobs store their state in
tables instead, where each batch is pre-aggregated and skewed partitions are split.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlake import names
from reviewlake.functions.calendar import MICROS_PER_HOUR, micros_between
from reviewlake.operators.joins import null_safe_join, union_all
from reviewlake.operators.nesting import explode_fields
from reviewlake.parallel import run_in_parallel
from reviewlake.sources.lookups import REQUEST_KEY, read_answers, extract_sku_mentions
from reviewlake.storage.warehouse import Transaction
from reviewlake.streaming.sink import StreamJob

MATCH_WINDOW_HOURS = 12


def queue_requests(deliveries: DataFrame) -> StreamJob:
    """Queue one lookup per load, merchant and reviewed SKU, in the batch where it first appears."""

    def process_batch(tx: Transaction, batch_df: DataFrame) -> None:
        tx.append_new(names.LOOKUP_QUEUE, batch_df.distinct(), REQUEST_KEY)

    return StreamJob(
        names.LOOKUP_QUEUE, extract_sku_mentions(deliveries), process_batch
    )


def match_answers(
    deliveries: DataFrame, responses: DataFrame, max_hours: int = MATCH_WINDOW_HOURS
) -> StreamJob:
    """Join each product review to its lookup answers fetched within `max_hours` of the review.

    The join is incremental: each batch joins its new mentions to all answers so far, and previous
    mentions to its new answers. Each match is emitted once, regardless of arrival order or delay.
    """
    products = explode_fields(
        deliveries,
        "products",
        request_sku="product.sku",
        product_rating="rating.rating",
    )
    mentions = products.filter("request_sku != ''").selectExpr(
        *REQUEST_KEY,
        "delivery_id",
        "list_idx",
        "product_rating",
        "fetched_at AS delivered_at",
    )
    answers = read_answers(responses).selectExpr(
        *REQUEST_KEY,
        "response_id",
        "answer_idx",
        "sku AS returned_sku",
        "rating AS catalog_rating",
        "fetched_at AS answered_at",
    )
    time_diff_micros = F.abs(
        micros_between(F.col("delivered_at"), F.col("answered_at"))
    )

    def time_bucket(timestamp_col: str) -> Column:
        return F.expr(
            f"unix_micros({timestamp_col}) div {max(max_hours * MICROS_PER_HOUR, 1)}"
        )

    def join_within_window(mentions_df: DataFrame, answers_df: DataFrame) -> DataFrame:
        """Range join with a time bucket in the join key to limit fan-out on hot SKUs."""
        candidate_bucket = F.explode(
            F.sequence(time_bucket("answered_at") - 1, time_bucket("answered_at") + 1)
        )
        joined = null_safe_join(
            mentions_df.withColumn("period", time_bucket("delivered_at")),
            answers_df.withColumn("period", candidate_bucket),
            [*REQUEST_KEY, "period"],
            "inner",
        )
        return joined.filter(time_diff_micros <= max_hours * MICROS_PER_HOUR).drop(
            "period"
        )

    def process_batch(tx: Transaction, batch_df: DataFrame) -> None:
        staged_df = tx.stage(batch_df)
        new_mentions = staged_df.filter("delivery_id IS NOT NULL").select(
            *mentions.columns
        )
        batch_answers = (
            staged_df.filter("response_id IS NOT NULL")
            .select(*answers.columns)
            .distinct()
        )
        previous_mentions = tx.read_or_empty(names.SEEN_MENTIONS, mentions.schema)
        new_answers, _ = run_in_parallel(
            tx.spark,
            lambda: tx.append_new(
                names.SEEN_ANSWERS, batch_answers, ["response_id", "answer_idx"]
            ),
            lambda: tx.append(names.SEEN_MENTIONS, new_mentions),
        )
        # load_id is part of the join key, so the scans can skip files outside this batch's range.
        min_load_id, max_load_id = staged_df.agg(
            F.min("load_id"), F.max("load_id")
        ).first()
        in_load_range = F.col("load_id").between(min_load_id, max_load_id)
        matches = [
            join_within_window(
                new_mentions, tx.read(names.SEEN_ANSWERS).filter(in_load_range)
            ),
            join_within_window(previous_mentions.filter(in_load_range), new_answers),
        ]
        tx.append(names.LOOKUP_MATCHES, union_all(matches))

    return StreamJob(
        names.LOOKUP_MATCHES, union_all([mentions, answers]), process_batch
    )
