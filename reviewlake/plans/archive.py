"""Append-only review archive that also preserves undeclared fields.

Each batch is profiled first. New fields become columns and new arrays become child tables; existing
files are not rewritten and return null for new columns. Rare keys of high-cardinality objects are
treated as data and get no columns, and no columns are added once the layout reaches its size limit.
No values are lost, because each review also stores all undeclared values in bronze's long format.
"""

from collections import defaultdict
from collections.abc import Iterator
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from reviewlake import names
from reviewlake.functions.json_leaves import (
    UNDECLARED_COLUMN,
    Path,
    extract_leaves,
    get_undeclared_value,
    undeclared_in,
)
from reviewlake.operators.inference import common_type, profile_json
from reviewlake.operators.layout import Layout, get_field_at_path
from reviewlake.operators.nesting import PATH_SEPARATOR
from reviewlake.parallel import run_in_parallel
from reviewlake.plans import bronze
from reviewlake.schemas import REVIEW
from reviewlake.sources.pages import explode_raw_reviews
from reviewlake.storage.warehouse import Snapshot, Transaction, Warehouse

FieldsByLoad = dict[int, list[tuple[Path, str | None]]]

# An object with more distinct keys than this in a batch is high-cardinality. Its keys become fields
# only if they occur in multiple reviews and in at least this fraction of reviews with the object.
MAX_KEYS_PER_OBJECT = 100
MIN_KEY_FREQUENCY = 0.01
# Fields are promoted to columns within these limits, most frequent first.
MAX_PATH_DEPTH = 12
MAX_LAYOUT_SIZE = 500


def infer_review_schema(pages: DataFrame) -> DataFrame:
    """Infer the path, common type and first load of each field in raw review JSON."""
    profile = profile_json(explode_raw_reviews(pages), "review", by=["load_id"])
    keys = F.array_compact("path")
    return (
        profile.filter(F.isnotnull("value_type") & (F.size(keys) > 0))
        .groupBy(F.array_join(keys, PATH_SEPARATOR).alias("field_path"))
        .agg(
            common_type(F.col("value_type")).alias("inferred_type"),
            F.sum("value_count").alias("value_count"),
            F.min("load_id").alias("first_load_id"),
        )
    )


def append_reviews(warehouse: Warehouse, pages: DataFrame, batch_id: str) -> None:
    """Append reviews from landed pages to the archive, evolving its schema as needed.

    Idempotent per `batch_id`. Loads are appended in order, each with the layout as of that load.
    Consecutive loads with no schema changes are written together.
    """
    with warehouse.transaction() as tx:
        if not tx.claim_batch(f"archive:{batch_id}"):
            return
        lineage = bronze.build_lineage_columns(
            f"{batch_id}:page", "fetch_id", F.col("review_idx")
        )
        # Wrap the variant in an array to store it unchanged; the writer would retype a top-level one.
        staged = tx.stage(
            explode_raw_reviews(pages).select(
                *lineage, F.array("review").alias("review")
            )
        )
        raw_reviews = staged.withColumn("review", F.col("review")[0])
        layout = _read_layout(tx)
        layout_versions = list(
            _evolve_layout(layout, _group_fields_by_first_load(tx, raw_reviews))
        )
        undeclared_values = undeclared_in("review", REVIEW, with_lists=True)
        tables = layout.split(
            raw_reviews.withColumn(UNDECLARED_COLUMN, undeclared_values), "review"
        )
        all_columns = layout.column_names()
        writes = [
            (
                name,
                tables[name].filter(load_filter).drop(*(all_columns[name] - columns)),
            )
            for load_filter, columns_by_table in layout_versions
            for name, columns in columns_by_table.items()
        ]
        written = run_in_parallel(
            tx.spark, *(partial(tx.write, *write_args) for write_args in writes)
        )
        for (name, _), files in zip(writes, written):
            tx.append(name, files)


def get_archived_field(reviews: DataFrame, path: Path, data_type: DataType) -> Column:
    """Return an archived field, falling back to undeclared values for rows written without it."""
    return F.coalesce(
        get_field_at_path(reviews, path, data_type),
        get_undeclared_value(path, data_type),
    )


def _read_layout(snapshot: Snapshot) -> Layout:
    """Return the current archive layout. Declared fields always keep their declared type."""
    root = names.REVIEW_ARCHIVE
    schemas = {
        name: table.schema
        for name, table in snapshot.tables.items()
        if name.startswith(root)
    }
    layout = Layout(root, (*bronze.LINEAGE_COLUMNS, UNDECLARED_COLUMN), schemas)
    layout.declare(REVIEW)
    return layout


def _group_fields_by_first_load(
    tx: Transaction, raw_reviews: DataFrame
) -> FieldsByLoad:
    """Return the paths and types eligible for columns, grouped by the load they first appear in."""
    fields = tx.stage(
        profile_json(raw_reviews, "review", by=["_load_id"])
        .filter(F.size("path") <= MAX_PATH_DEPTH)
        .groupBy("path", "value_type")
        .agg(
            F.min("_load_id").alias("load_id"),
            F.sum("value_count").alias("value_count"),
        )
    )
    eligible = _drop_rare_keys(fields, raw_reviews)
    top_fields = eligible.orderBy(F.desc("value_count"), "path", "value_type").take(
        MAX_LAYOUT_SIZE
    )
    sorted_fields = sorted(top_fields, key=lambda row: row.load_id)
    double_paths = {
        tuple(row.path) for row in sorted_fields if row.value_type == "double"
    }
    fields_by_load = defaultdict(list)
    for row in sorted_fields:
        path = tuple(row.path)
        widen_to_double = row.value_type == "bigint" and path in double_paths
        fields_by_load[row.load_id].append(
            (path, "double" if widen_to_double else row.value_type)
        )
    return fields_by_load


def _drop_rare_keys(fields: DataFrame, raw_reviews: DataFrame) -> DataFrame:
    """Drop fields whose path contains a rare key of a high-cardinality object."""
    path_keys = _explode_path_keys(fields.select("path"))
    key_counts = path_keys.groupBy("owner").agg(F.count_distinct("key").alias("keys"))
    wide_objects = key_counts.filter(F.col("keys") > MAX_KEYS_PER_OBJECT)
    if wide_objects.isEmpty():
        return fields
    # Count reviews rather than values so that one long array cannot inflate a key's frequency.
    paths = raw_reviews.select(
        "_row_id", F.inline(extract_leaves(F.col("review")))
    ).select("_row_id", "path")
    occurrences = _explode_path_keys(paths).join(wide_objects, "owner", "left_semi")
    review_count = F.count_distinct("_row_id")
    per_object = occurrences.groupBy("owner").agg(review_count.alias("with_object"))
    per_key = (
        occurrences.groupBy("owner", "key")
        .agg(review_count.alias("with_key"))
        .join(per_object, "owner")
    )
    min_reviews = F.greatest(F.lit(2), F.col("with_object") * MIN_KEY_FREQUENCY)
    rare_keys = path_keys.join(
        per_key.filter(F.col("with_key") < min_reviews), ["owner", "key"], "left_semi"
    )
    return fields.join(rare_keys, "path", "left_anti")


def _explode_path_keys(paths: DataFrame) -> DataFrame:
    """Explode each `path` into one row per segment, with its `key` and parent path (`owner`)."""
    segments = paths.select("*", F.posexplode("path").alias("depth", "key"))
    return segments.withColumn("owner", F.slice("path", 1, F.col("depth")))


def _evolve_layout(
    layout: Layout, fields_by_load: FieldsByLoad
) -> Iterator[tuple[Column, dict[str, set[str]]]]:
    """Add fields in load order, yielding each layout version's `_load_id` filter and columns."""
    load_id_col = F.col("_load_id")
    start_filter = F.lit(True)
    for index, (load_id, fields) in enumerate(fields_by_load.items()):
        previous_columns = layout.column_names()
        for path, value_type in fields:
            if layout.size() < MAX_LAYOUT_SIZE:
                layout.add(path, value_type)
        if index > 0 and layout.column_names() != previous_columns:
            yield start_filter & (load_id_col < load_id), previous_columns
            start_filter = load_id_col >= load_id
    yield start_filter, layout.column_names()
