"""Tests for archive schema evolution as new JSON fields appear."""

from reviewlake import names
from reviewlake.functions.json_leaves import UNDECLARED_COLUMN
from reviewlake.operators.layout import get_field_at_path
from reviewlake.plans import archive
from reviewlake.schemas import STRING, TIMESTAMP
from tests.rows import day_timestamp, page, product, review
from tests.support import assert_same_rows, snapshot_warehouse, collect_tuples

REVIEWS = names.REVIEW_ARCHIVE


def test_new_fields_become_columns_and_new_arrays_become_child_tables(
    warehouse, inputs
):
    archive.append_reviews(
        warehouse, inputs.add("review_pages", page(1, review("old"))), "first"
    )
    old_files = set(warehouse.read(REVIEWS).inputFiles())
    assert "gift__wrapped" not in warehouse.read(REVIEWS).columns

    item = product("A") | {"photos": [{"size": 1}, {"size": 2.5}]}
    new_review = review("new", item) | {
        "gift": {"wrapped": True},
        "grid": [[1, 2], [3]],
    }
    new_pages_df = inputs.add(
        "review_pages", page(2, review("plain"), load=2), page(3, new_review, load=3)
    )
    archive.append_reviews(warehouse, new_pages_df, "second")

    assert_same_rows(
        warehouse.read(REVIEWS).select("url", "gift__wrapped"),
        [("old", None), ("plain", None), ("new", True)],
    )
    assert old_files < set(warehouse.read(REVIEWS).inputFiles())
    [(parent_id,)] = collect_tuples(
        warehouse.read(f"{REVIEWS}__products").select("_row_id")
    )
    assert_same_rows(
        warehouse.read(f"{REVIEWS}__products__photos").select(
            "_parent_id", "_list_idx", "size"
        ),
        [(parent_id, 0, 1.0), (parent_id, 1, 2.5)],
    )
    assert_same_rows(
        warehouse.read(f"{REVIEWS}__grid__list").select("value"), [(1,), (2,), (3,)]
    )

    before_replay = snapshot_warehouse(warehouse)
    archive.append_reviews(warehouse, new_pages_df, "second")
    assert snapshot_warehouse(warehouse) == before_replay


def test_values_with_conflicting_types_are_stored_in_separate_columns(
    warehouse, inputs
):
    for fetch_id, votes in enumerate([3, "many"]):
        pages_df = inputs.add(
            "review_pages", page(fetch_id, review("u", helpful_votes=votes))
        )
        archive.append_reviews(warehouse, pages_df, str(fetch_id))
    assert_same_rows(
        warehouse.read(REVIEWS).select(
            "service__helpful_votes", "service__helpful_votes__string"
        ),
        [(3, None), (None, "many")],
    )


def test_column_name_collisions_preserve_all_values(warehouse, inputs):
    fields = {
        "url": "a",
        "URL": "b",
        "_row_id": "c",
        "x.y": "d",
        "x y": "e",
        "'\"`": "f",
        "": "g",
    }
    archive.append_reviews(
        warehouse, inputs.add("review_pages", page(1, fields)), "first"
    )
    archive_df = warehouse.read(REVIEWS)
    columns = (
        get_field_at_path(archive_df, (key,), STRING).alias(value)
        for key, value in fields.items()
    )
    assert collect_tuples(archive_df.select(*columns)) == [tuple(fields.values())]


def test_dynamic_json_keys_are_archived_without_data_loss(warehouse, inputs):
    dynamic_fields = {str(i): i for i in range(2_001)}
    wide_review = review("wide") | {"votes": dynamic_fields, "channel": "app"}
    archive.append_reviews(
        warehouse, inputs.add("review_pages", page(1, review("u"), wide_review)), "x"
    )
    archive_df = warehouse.read(REVIEWS)
    assert_same_rows(
        archive_df.select("url", "channel"), [("u", None), ("wide", "app")]
    )
    assert not any(name.startswith("votes") for name in archive_df.columns)
    votes_df = archive_df.selectExpr(f"inline({UNDECLARED_COLUMN})").filter(
        "path[0] = 'votes'"
    )
    assert (
        dict(collect_tuples(votes_df.selectExpr("path[1]", "int(value)")))
        == dynamic_fields
    )


def test_wide_object_keeps_columns_and_child_tables_for_common_fields(
    warehouse, inputs
):
    item = product("A") | {"media": [{"kind": "photo"}]}
    typical_reviews = [
        review(url, item, reply={"author": "shop"}) | {"channel": "app"} for url in "ab"
    ]
    wide_review = review("wide") | {f"stray{i}": [i, i] for i in range(101)}
    archive.append_reviews(
        warehouse,
        inputs.add("review_pages", page(1, *typical_reviews, wide_review)),
        "x",
    )
    archive_df = warehouse.read(REVIEWS)
    assert_same_rows(
        archive_df.select("url", "channel", "service__reply__author"),
        [("a", "app", "shop"), ("b", "app", "shop"), ("wide", None, None)],
    )
    assert (
        collect_tuples(warehouse.read(f"{REVIEWS}__products__media").select("kind"))
        == [("photo",)] * 2
    )
    assert not any(
        "stray" in name for name in (*archive_df.columns, *warehouse.snapshot().tables)
    )
    assert (
        archive_df.selectExpr(f"inline({UNDECLARED_COLUMN})")
        .filter("path[0] LIKE 'stray%'")
        .count()
        == 202
    )


def test_timestamp_like_strings_are_preserved(warehouse, inputs):
    text = "2024-01-01T01:00:00+01:00"
    archive.append_reviews(
        warehouse, inputs.add("review_pages", page(1, {"channel": text})), "x"
    )
    archive_df = warehouse.read(REVIEWS)
    columns = (
        get_field_at_path(archive_df, ("channel",), data_type)
        for data_type in (STRING, TIMESTAMP)
    )
    assert collect_tuples(archive_df.select(*columns)) == [(text, day_timestamp(1))]
