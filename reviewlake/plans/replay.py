"""Replay a series of loads, each with its own options from the load table.

The result is the same as running the loads sequentially in `load_id` order, but the net changes are
computed together, so each table is written once. Applied loads are recorded in the same commit and
skipped by later calls. A load is recorded as refused, and changes nothing, if it has no valid write
mode or if a later load has already been applied.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlake import names
from reviewlake.functions.calendar import is_within_date_range
from reviewlake.operators.joins import null_safe_join, union_all
from reviewlake.operators.nesting import flatten
from reviewlake.parallel import run_in_parallel
from reviewlake.plans import bronze, ingest
from reviewlake.plans.load_reports import build_load_series_report
from reviewlake.plans.options import MERGE, REPLACE, WRITE_MODES
from reviewlake.storage.warehouse import Transaction, Warehouse


def replay_deliveries(
    warehouse: Warehouse, deliveries: DataFrame, loads: DataFrame
) -> None:
    """Apply loads of already parsed reviews, using each load's `write_mode`."""
    with warehouse.transaction() as tx:
        accepted_loads = _validate_pending_loads(tx, deliveries, loads).filter(
            "applied"
        )
        _replay_reviews(
            tx, bronze.prepare_delivered_reviews(deliveries), accepted_loads
        )


def replay_landed(
    warehouse: Warehouse,
    pages: DataFrame,
    responses: DataFrame,
    loads: DataFrame,
    modes_only: bool = False,
) -> DataFrame:
    """Apply loads of landed pages and lookup responses.

    Each load uses its own write mode, page limit, date range, `include_ratings` and `period_days`.
    With `modes_only`, only the write mode applies and all of a load's landed data is used. Reports
    for all processed loads, including refused ones, are stored and returned; see
    `build_load_series_report`.
    """
    if modes_only:
        loads = loads.withColumns(
            {"include_ratings": F.lit(True), "period_days": F.lit(0)}
        )
    with warehouse.transaction() as tx:
        validated_loads = _validate_pending_loads(tx, pages, loads)
        staged_pages = ingest.stage_pages(tx, pages.join(validated_loads, "load_id"))
        reviews = (
            staged_pages.filter("review_idx IS NOT NULL")
            if modes_only
            else _filter_by_load_options(staged_pages)
        )
        catalog_loads = validated_loads.filter("include_ratings IS NOT FALSE")
        responses_with_options = responses.join(
            catalog_loads.select("load_id", "period_days", "applied"), "load_id"
        )
        period_responses = ingest.filter_by_period(
            responses_with_options, F.col("period_days")
        )
        staged_responses = ingest.stage_responses(tx, period_responses, reviews)
        catalog_rows = bronze.prepare_catalog_rows(
            staged_responses.filter("outcome = 'ok'")
        )
        prepared_reviews = bronze.prepare_paged_reviews(reviews)
        report = build_load_series_report(
            tx.base, validated_loads, prepared_reviews, staged_pages, staged_responses
        )
        report_table, *_ = run_in_parallel(
            tx.spark,
            lambda: tx.write(names.LOAD_REPORTS, report),
            lambda: _replay_reviews(
                tx, prepared_reviews, validated_loads.filter("applied")
            ),
            lambda: _replay_catalog(tx, catalog_rows, catalog_loads.filter("applied")),
            lambda: ingest.quarantine_pages(tx, staged_pages.filter("applied")),
            lambda: ingest.quarantine_responses(tx, staged_responses.filter("applied")),
        )
        tx.upsert(names.LOAD_REPORTS, report_table, ["load_id", "table_name"])
    return report_table.read(warehouse.spark)


def _filter_by_load_options(staged_pages: DataFrame) -> DataFrame:
    in_date_range = is_within_date_range(
        F.col("service.created_at"), F.col("since_date"), F.col("until_date")
    )
    return ingest.filter_reviews_by_page_limit(
        staged_pages, F.col("max_pages"), per_load=True
    ).filter(in_date_range)


def _validate_pending_loads(
    tx: Transaction, landed: DataFrame, loads: DataFrame
) -> DataFrame:
    """Record and return the pending loads, with their options and an `applied` flag.

    Pending loads are new loads, plus previously refused loads that can now be applied in order.
    """
    pending_loads = landed.select("load_id").distinct().join(loads, "load_id", "left")
    is_valid = F.col("write_mode").isin(*WRITE_MODES).eqNullSafe(True)
    if tx.has(names.REPLAYED_LOADS):
        load_history = tx.read(names.REPLAYED_LOADS)
        last_applied_id = (
            load_history.filter("applied").agg(F.max("load_id")).first()[0]
        )
        if last_applied_id is not None:
            is_valid &= F.col("load_id") > last_applied_id
        with_history = pending_loads.join(
            load_history.selectExpr("load_id", "true AS known"), "load_id", "left"
        )
        pending_loads = with_history.filter(F.isnull("known") | is_valid).drop("known")
    load_statuses = tx.write(
        names.REPLAYED_LOADS, pending_loads.withColumn("applied", is_valid)
    )
    tx.upsert(names.REPLAYED_LOADS, load_statuses, ["load_id"])
    return load_statuses.read(tx.spark)


def _replay_reviews(tx: Transaction, reviews: DataFrame, loads: DataFrame) -> None:
    rows_to_add, merged_urls, has_replace = _compute_net_changes(
        tx, reviews, "url", loads, names.QUARANTINED_REVIEWS
    )
    if has_replace:
        tx.drop(names.REVIEWS)
        tx.drop(names.PRODUCTS)
    superseded_reviews = null_safe_join(
        bronze.read_stored_reviews(tx), merged_urls, ["url"], "left_semi"
    )
    bronze.replace_reviews(
        tx, reviews, tx.write(names.REVIEWS, flatten(rows_to_add)), superseded_reviews
    )


def _replay_catalog(tx: Transaction, catalog_rows: DataFrame, loads: DataFrame) -> None:
    rows_to_add, merged_skus, has_replace = _compute_net_changes(
        tx, catalog_rows, "sku", loads, names.QUARANTINED_ANSWERS
    )
    if has_replace:
        tx.drop(names.CATALOG)
    tx.remove(names.CATALOG, merged_skus)
    tx.append(names.CATALOG, rows_to_add)


def _compute_net_changes(
    tx: Transaction, df: DataFrame, key: str, loads: DataFrame, quarantine_table: str
) -> tuple[DataFrame, DataFrame, bool]:
    """Return the net rows to add, the merged keys, and whether any load replaces the table.

    Rows that precede the last replace load, or their key's last merged row, are discarded. Rows
    with a null key in a merge load are written to `quarantine_table`.
    """
    is_merge = F.col("write_mode") == MERGE
    arrival_order = F.struct(*bronze.ARRIVAL_ORDER)
    load_modes = loads.selectExpr("load_id AS _load_id", "write_mode")
    incoming = df.join(load_modes, "_load_id")
    bronze.quarantine_null_keys(
        tx, quarantine_table, incoming.filter(is_merge).select(*df.columns), key
    )
    last_replace_id = (
        load_modes.filter(F.col("write_mode") == REPLACE)
        .agg(F.max("_load_id"))
        .first()[0]
    )
    if last_replace_id is not None:
        incoming = incoming.filter(F.col("_load_id") >= last_replace_id)

    keyed_rows = incoming.filter(F.isnotnull(key))
    last_merges = (
        keyed_rows.filter(is_merge)
        .groupBy(key)
        .agg(F.max(arrival_order).alias("last_merge"))
    )
    is_current = F.isnull("last_merge") | (arrival_order >= F.col("last_merge"))
    retained_dfs = [
        null_safe_join(keyed_rows, last_merges, [key], "left").filter(is_current),
        incoming.filter(F.isnull(key) & ~is_merge),
    ]
    rows_to_add = union_all(retained_dfs).select(*df.columns)
    return rows_to_add, last_merges.select(key), last_replace_id is not None
