"""Tests comparing batched load replay with a sequential Python reference implementation."""

import json
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow.parquet as pq
import pytest

from reviewlake import names
from reviewlake.plans.replay import replay_landed
from reviewlake.queries.loading import ingest_undeclared_fields, load_report
from reviewlake.schemas import BRONZE_PRODUCTS, BRONZE_REVIEWS
from tests.rows import page, product, response, review
from tests.support import assert_same_rows, snapshot_warehouse

DECLARED_COLUMNS = {
    "review": [
        *BRONZE_REVIEWS.names[2:],
        *(f"products__{n}" for n in BRONZE_PRODUCTS.names[3:]),
    ],
    "answer": [
        "sku",
        "title",
        "rating__rating",
        "average_rating",
        "review_text",
        "category",
    ],
}


class Record(NamedTuple):
    key: str | None
    rows: int = 1
    load_id: int | None = None
    document: object = None


def table(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def get_nested_value(value: object, expected_type: type, *keys: str):
    for key in keys:
        value = value.get(key) if isinstance(value, dict) else None
    return value if isinstance(value, expected_type) else None


def parse_reply_list(response_row: dict, key: str) -> list | None:
    try:
        return (
            get_nested_value(json.loads(response_row["body"]), list, key)
            if response_row["http_status"] < 400
            else None
        )
    except (TypeError, ValueError):
        return None


def iter_landed_loads(
    data_dir: str,
) -> Iterator[tuple[int, str | None, dict[str, tuple]]]:
    """Yield each load's ID, write mode and per-table (records, unusable response count) pairs."""
    modes = {run["load_id"]: run["write_mode"] for run in table(data_dir, "load_runs")}
    pages = sorted(table(data_dir, "review_pages"), key=lambda row: row["fetch_id"])
    responses = {row["response_id"]: row for row in table(data_dir, "rating_responses")}
    for load_id in sorted({row["load_id"] for row in pages}):
        parsed_pages = [
            (row, parse_reply_list(row, "reviews"))
            for row in pages
            if row["load_id"] == load_id
        ]
        reviews, products, lookup_keys = [], [], set()
        for row, documents in parsed_pages:
            for document in documents or []:
                url, items = (
                    get_nested_value(document, str, "url"),
                    get_nested_value(document, list, "products") or [],
                )
                reviews.append(Record(url, 1, load_id, document))
                products.append(Record(url, len(items)))
                skus = filter(
                    None,
                    (get_nested_value(item, str, "product", "sku") for item in items),
                )
                lookup_keys |= {(load_id, row["request_merchant"], sku) for sku in skus}
        lookup_results = [
            parse_reply_list(row, "products") or []
            for _, row in sorted(responses.items())
            if (row["load_id"], row["request_merchant"], row["request_sku"])
            in lookup_keys
        ]
        ratings = [
            Record(get_nested_value(item, str, "sku"), 1, load_id, item)
            for result in lookup_results
            for item in result
        ]
        invalid_page_count = sum(documents is None for _, documents in parsed_pages)
        tables = {
            "reviews": (reviews, invalid_page_count),
            "reviews__products": (products, invalid_page_count),
            "product_ratings": (ratings, lookup_results.count([])),
        }
        yield load_id, modes.get(load_id), tables


def apply_load_mode(
    mode: str | None, existing: list, incoming: list
) -> tuple[list, list, list]:
    """Apply a write mode and return the retained, newly written and quarantined records."""
    if mode == "merge":
        latest_by_key = {
            record.key: record for record in incoming if record.key is not None
        }
        null_key_records = [record for record in incoming if record.key is None]
        return (
            [record for record in existing if record.key not in latest_by_key],
            [*latest_by_key.values()],
            null_key_records,
        )
    return (
        [] if mode == "replace" else existing,
        incoming if mode in ("replace", "append") else [],
        [],
    )


def iter_scalars(value: object, keys=(), positions=()) -> Iterator[tuple]:
    if isinstance(value, dict):
        for key, child in value.items():
            yield from iter_scalars(child, (*keys, key), positions)
    elif isinstance(value, list):
        for position, child in enumerate(value):
            yield from iter_scalars(child, keys, (*positions, str(position)))
    elif value is not None:
        number = None if isinstance(value, str | bool) else float(value)
        yield "__".join(keys), ",".join(positions), get_nested_value(
            value, str
        ), number, get_nested_value(value, bool)


@pytest.mark.parametrize("data_dir", ["sf0.01", "awkward", "empty"], indirect=True)
def test_load_report_matches_sequential_reference(spark, data_dir):
    urls = {row["_row_id"]: row["url"] for row in table(data_dir, "bronze_reviews")}
    parent_ids = (
        row["_parent_id"] for row in table(data_dir, "bronze_review_products")
    )
    skus = (row["sku"] for row in table(data_dir, "bronze_product_ratings"))
    existing = {
        "reviews": [Record(url) for url in urls.values()],
        "reviews__products": [Record(urls.get(parent_id)) for parent_id in parent_ids],
        "product_ratings": [Record(sku) for sku in skus],
    }
    expected = []
    for load_id, mode, tables in iter_landed_loads(data_dir):
        for name, (incoming, unusable_count) in tables.items():
            result = apply_load_mode(mode, existing[name], incoming)
            before, received, retained, written, quarantined = (
                sum(record.rows for record in records)
                for records in (existing[name], incoming, *result)
            )
            counts = (
                received,
                written,
                before - retained,
                quarantined,
                retained + written,
                unusable_count,
            )
            expected.append(
                (load_id, name, mode not in ("merge", "replace", "append"), *counts)
            )
            existing[name] = result[0] + result[1]
    assert_same_rows(load_report(spark, data_dir), expected)


@pytest.mark.parametrize("data_dir", ["sf0.01", "awkward"], indirect=True)
def test_undeclared_values_match_final_records(spark, data_dir):
    existing = {"review": [], "answer": []}
    for _, mode, tables in iter_landed_loads(data_dir):
        for kind, name in [("review", "reviews"), ("answer", "product_ratings")]:
            retained, written, _ = apply_load_mode(
                mode, existing[kind], tables[name][0]
            )
            existing[kind] = retained + written
    expected = [
        (kind, record.load_id, record.key, path, *value)
        for kind, records in existing.items()
        for record in records
        for path, *value in iter_scalars(record.document)
        if path
        and not any(
            f"{column}__".startswith(f"{path}__") for column in DECLARED_COLUMNS[kind]
        )
    ]
    assert expected
    assert_same_rows(ingest_undeclared_fields(spark, data_dir), expected)


def test_restart_does_not_duplicate_loads_or_reports(warehouse, inputs):
    pages = (
        page(load_id, review("u", product("A")), load=load_id) for load_id in (1, 2)
    )
    landed = inputs.add("review_pages", *pages), inputs.add(
        "rating_responses", response(1, "A", 4)
    )
    loads = inputs.add("load_runs", {"load_id": 1, "write_mode": "append"})
    assert replay_landed(warehouse, *landed, loads, modes_only=True).count() == 6
    first_snapshot = snapshot_warehouse(warehouse)
    assert replay_landed(warehouse, *landed, loads, modes_only=True).isEmpty()
    assert (
        snapshot_warehouse(warehouse) == first_snapshot
        and len(first_snapshot[names.LOAD_REPORTS]) == 6
    )
