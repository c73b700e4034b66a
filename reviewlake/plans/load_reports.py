"""Row count reports for loads into the three bronze tables."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewlake import names
from reviewlake.operators.joins import semi_join, null_safe_join, union_all
from reviewlake.operators.nesting import list_length
from reviewlake.plans import bronze
from reviewlake.plans.options import MERGE, REPLACE
from reviewlake.schemas import BRONZE_CATALOG, BRONZE_PRODUCTS, BRONZE_REVIEWS, REVIEW
from reviewlake.storage.table import BATCH_COLUMN, Table
from reviewlake.storage.warehouse import Snapshot

BRONZE_TABLES = (names.REVIEWS, names.PRODUCTS, names.CATALOG)


@dataclass(frozen=True)
class LoadReport:
    """Warehouse snapshots before and after one load. Counts are computed lazily by `rows`."""

    before: Snapshot
    after: Snapshot

    def rows(self) -> DataFrame:
        """Return the written, removed, newly quarantined and final row counts per `table_name`.

        `unusable_replies` counts the newly quarantined pages or, for the catalog, lookups.
        """
        is_new = F.col(BATCH_COLUMN).eqNullSafe(self.before.version + 1).cast("long")

        def select_metrics(
            snapshot: Snapshot, source_table: str, table: str, **metrics: Column
        ) -> DataFrame:
            df = snapshot.tables.get(source_table, Table(REVIEW)).read_batches(
                snapshot.spark
            )
            return df.select(
                _table_name_column(table),
                *(expr.alias(name) for name, expr in metrics.items()),
            )

        new_product_count = is_new * list_length(F.col("products"))
        sources = (
            (names.REVIEWS, names.QUARANTINED_REVIEWS, is_new, names.QUARANTINED_PAGES),
            (
                names.PRODUCTS,
                names.QUARANTINED_REVIEWS,
                new_product_count,
                names.QUARANTINED_PAGES,
            ),
            (
                names.CATALOG,
                names.QUARANTINED_ANSWERS,
                is_new,
                names.QUARANTINED_LOOKUPS,
            ),
        )
        after_metrics = {
            "rows_written": is_new,
            "rows_removed": is_new - 1,
            "rows_after": F.lit(1),
        }
        counts = union_all(
            metrics_df
            for table, row_quarantine, quarantined_count, response_quarantine in sources
            for metrics_df in (
                select_metrics(self.after, table, table, **after_metrics),
                select_metrics(self.before, table, table, rows_removed=F.lit(1)),
                select_metrics(
                    self.after,
                    row_quarantine,
                    table,
                    rows_quarantined=quarantined_count,
                ),
                select_metrics(
                    self.after, response_quarantine, table, unusable_replies=is_new
                ),
            )
        )
        return counts.groupBy("table_name").agg(*map(_sum_or_zero, counts.columns[1:]))


def build_load_series_report(
    base_snapshot: Snapshot,
    loads: DataFrame,
    reviews: DataFrame,
    pages: DataFrame,
    responses: DataFrame,
) -> DataFrame:
    """Report row counts per load and table, as if the loads ran sequentially on `base_snapshot`.

    `loads` has each `load_id` with its `write_mode`, `include_ratings` and `applied` flag.
    `reviews` holds the incoming documents; `pages` and `responses` hold the loads' staged data.
    Rows are counted per key and load, and each such group is removed by the next load that merges
    its key or replaces its table. Each window partition therefore has at most one row per load.
    """
    skips_table = (F.col("table_name") == _table_name_column(names.CATALOG)) & ~F.col(
        "include_ratings"
    )
    mode = F.when(F.col("applied") & ~skips_table.eqNullSafe(True), F.col("write_mode"))
    table_names = F.explode(F.array(*map(_table_name_column, BRONZE_TABLES)))
    steps = loads.withColumn("table_name", table_names).select(
        "table_name", "load_id", "applied", mode.alias("mode")
    )
    # Attribute existing rows to an initial step with a null load id, which sorts first.
    steps = union_all([steps, steps.select("table_name").distinct()])
    steps = steps.withColumn(
        "next_replace", _next_matching_load(F.col("mode") == REPLACE, "table_name")
    )

    incoming_counts = _count_incoming_rows(
        reviews, bronze.prepare_catalog_rows(responses.filter("outcome = 'ok'"))
    )
    stored_counts = _count_stored_rows(base_snapshot, reviews, responses)
    step_key = ["table_name", "load_id"]
    key_counts = null_safe_join(
        union_all([incoming_counts, *stored_counts]), steps, step_key, "inner"
    )
    is_merge = F.col("mode").eqNullSafe(MERGE)
    has_key = F.col("key").isNotNull()
    writes_all_rows = F.col("mode").isNotNull() | F.col("load_id").isNull()
    rows_written = F.when(is_merge, F.when(has_key, F.col("last"))).when(
        writes_all_rows, F.col("rows")
    )
    key_outcomes = key_counts.withColumns(
        {
            "written": rows_written,
            "quarantined": F.when(is_merge & ~has_key, F.col("rows")),
            "removed_by": F.least(
                "next_replace",
                _next_matching_load(is_merge & has_key, "table_name", "key"),
            ),
        }
    )
    events = key_outcomes.selectExpr(
        "table_name",
        "stack(2, load_id, rows, written, 0L, quarantined, removed_by, 0L, 0L, written, 0L)"
        " AS (load_id, rows_received, rows_written, rows_removed, rows_quarantined)",
    ).filter("load_id IS NOT NULL OR rows_removed = 0")

    counts = union_all(
        [
            events,
            *_select_unusable_replies(pages, responses),
            steps.select(*step_key, "applied"),
        ]
    )
    totals = counts.groupBy(*step_key).agg(
        (~F.bool_or("applied")).alias("refused"),
        *map(_sum_or_zero, [*events.columns[2:], "unusable_replies"]),
    )
    window = Window.partitionBy("table_name").orderBy("load_id")
    rows_after = (
        F.sum(F.col("rows_written") - F.col("rows_removed"))
        .over(window)
        .alias("rows_after")
    )
    report = totals.select(
        "load_id", "table_name", *totals.columns[2:-1], rows_after, "unusable_replies"
    )
    return report.filter("load_id IS NOT NULL")


def _count_incoming_rows(reviews: DataFrame, catalog_rows: DataFrame) -> DataFrame:
    """Count incoming rows per table, load and key: total (`rows`) and latest record (`last`)."""
    row_counts = union_all(
        df.select(
            _table_name_column(table),
            F.col(key).alias("key"),
            *bronze.ARRIVAL_ORDER,
            count.alias("rows"),
        )
        for table, df, key, count in (
            (names.REVIEWS, reviews, "url", F.lit(1)),
            (
                names.PRODUCTS,
                reviews,
                "url",
                list_length(F.col("products.rating.rating")),
            ),
            (names.CATALOG, catalog_rows, "sku", F.lit(1)),
        )
    )
    return row_counts.groupBy(
        "table_name", F.col("_load_id").alias("load_id"), "key"
    ).agg(
        _sum_or_zero("rows"),
        F.max_by("rows", F.struct(*bronze.ARRIVAL_ORDER)).alias("last"),
    )


def _count_stored_rows(
    snapshot: Snapshot, reviews: DataFrame, responses: DataFrame
) -> list[DataFrame]:
    """Count stored rows per table and key. Keys absent from all loads are grouped under null."""

    def join_incoming_keys(df: DataFrame, incoming: DataFrame, key: str) -> DataFrame:
        incoming_keys = incoming.select(key, F.col(key).alias("key")).distinct()
        return null_safe_join(df, incoming_keys, [key], "left")

    stored_reviews = snapshot.read_or_empty(names.REVIEWS, BRONZE_REVIEWS)
    matched_reviews = semi_join(stored_reviews, reviews, ["url"]).selectExpr(
        "_row_id", "url AS key"
    )
    stored_products = snapshot.read_or_empty(names.PRODUCTS, BRONZE_PRODUCTS)
    keyed_tables = (
        join_incoming_keys(stored_reviews, reviews, "url"),
        bronze.left_join_parent_reviews(stored_products, matched_reviews),
        join_incoming_keys(
            snapshot.read_or_empty(names.CATALOG, BRONZE_CATALOG), responses, "sku"
        ),
    )
    return [
        df.groupBy(_table_name_column(table), "key").agg(F.count("*").alias("rows"))
        for table, df in zip(BRONZE_TABLES, keyed_tables)
    ]


def _select_unusable_replies(pages: DataFrame, responses: DataFrame) -> list[DataFrame]:
    invalid_pages = pages.filter("reason IS NOT NULL")
    failed_lookups = responses.filter("outcome != 'ok'")
    return [
        df.select(
            _table_name_column(table), "load_id", F.lit(1).alias("unusable_replies")
        )
        for table, df in zip(
            BRONZE_TABLES, (invalid_pages, invalid_pages, failed_lookups)
        )
    ]


def _next_matching_load(condition: Column, *partition_keys: str) -> Column:
    """Return the id of the next load in the window partition that satisfies `condition`."""
    descending_window = Window.partitionBy(*partition_keys).orderBy(F.desc("load_id"))
    later_loads = descending_window.rowsBetween(Window.unboundedPreceding, -1)
    return F.min(F.when(condition, F.col("load_id"))).over(later_loads)


def _table_name_column(table: str) -> Column:
    return F.lit(table.partition(".")[2]).alias("table_name")


def _sum_or_zero(column: str) -> Column:
    return F.zeroifnull(F.sum(column)).alias(column)
