"""Builders for small test inputs. All merchants, products and review texts are synthetic."""

import json
from collections.abc import Iterable
from datetime import UTC, datetime, timedelta
from itertools import count
from pathlib import Path
from uuid import uuid4

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reviewlake.sources.folder import TABLE_SCHEMAS, DataFolder

SHOP = "shop"


def day_timestamp(day: float = 1) -> datetime:
    """Return the UTC timestamp for a day in January 2024; day 1.5 is noon on January 1."""
    return datetime(2024, 1, 1, tzinfo=UTC) + timedelta(days=day - 1)


def create_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from tuples and a DDL schema string."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


class InputDataBuilder(DataFolder):
    """A data folder that tests populate by appending Parquet files to its tables."""

    def __init__(self, spark: SparkSession, folder: Path):
        super().__init__(spark, str(folder))
        self.folder = folder
        self._review_numbers = count()
        self._catalog_numbers = count()

    def add(self, table: str, *rows: dict) -> DataFrame:
        """Append the rows to a table as a new file and return a DataFrame of only those rows."""
        schema = TABLE_SCHEMAS[table]
        path = self.folder / f"{table}.parquet" / f"part-{uuid4().hex}.parquet"
        path.parent.mkdir(parents=True, exist_ok=True)
        # Write to a hidden file and rename it so a running stream never reads a partial file.
        temp_path = path.with_name(f"_{path.name}")
        pq.write_table(
            pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), temp_path
        )
        temp_path.rename(path)
        return self.spark.read.schema(schema).parquet(str(path))

    def add_bronze(self, *documents: dict, load: int = 1) -> None:
        """Append flattened reviews as bronze rows `r0`, `r1`, ... with product rows `r0/0`, ..."""
        reviews, products = [], []
        for document in documents:
            row_id = f"r{next(self._review_numbers)}"
            reviews.append(
                {"_row_id": row_id, "_load_id": load} | _flatten_dict(document)
            )
            for index, item in enumerate(document.get("products", [])):
                keys = {
                    "_row_id": f"{row_id}/{index}",
                    "_parent_id": row_id,
                    "_list_idx": index,
                }
                products.append(keys | _flatten_dict(item))
        self.add("bronze_reviews", *reviews)
        self.add("bronze_review_products", *products)

    def add_catalog(
        self, *ratings: tuple[str | None, float | None], load: int = 1
    ) -> None:
        """Append (SKU, rating) pairs as catalog rows `c0`, `c1`, ..."""
        ids = (f"c{number}" for number in self._catalog_numbers)
        rows = (
            {"sku": sku, "rating": rating, "_row_id": next(ids)}
            for sku, rating in ratings
        )
        self.add("bronze_product_ratings", *(row | {"_load_id": load} for row in rows))


def _flatten_dict(document: dict) -> dict:
    columns = dict(document)
    for name, value in document.items():
        if isinstance(value, dict):
            columns |= {
                f"{name}__{subkey}": leaf
                for subkey, leaf in _flatten_dict(value).items()
            }
    return columns


def product(sku, rating=5, text=None, title="Mug", day=1) -> dict:
    return {
        "product": {"sku": sku, "title": title},
        "rating": {"rating": rating},
        "review": text,
        "created_at": day_timestamp(day),
    }


def review(
    url, *products: dict, rating=5, merchant=SHOP, day=1, updated=1, **service
) -> dict:
    defaults = {
        "id": f"s-{url}",
        "rating": {"rating": rating},
        "created_at": day_timestamp(day),
    }
    return {
        "url": url,
        "merchant": {"identifier": merchant},
        "service": defaults | service,
        "products": list(products),
        "last_updated_date": day_timestamp(updated),
    }


def delivery(delivery_id: int, document: dict, load=1, merchant=SHOP, day=1) -> dict:
    metadata = {
        "load_id": load,
        "request_merchant": merchant,
        "fetched_at": day_timestamp(day),
    }
    return {"delivery_id": delivery_id} | metadata | document


def page(
    fetch_id: int, *reviews, number=1, total=1, listing=1, load=1, **overrides
) -> dict:
    body = {"summary": {"meta": {"pages": total}}, "reviews": reviews}
    return {
        "fetch_id": fetch_id,
        "load_id": load,
        "listing_id": listing,
        "request_merchant": SHOP,
        "page": number,
        "fetched_at": day_timestamp(),
        "http_status": 200,
        "body": json.dumps(body, default=datetime.isoformat),
    } | overrides


def response(response_id: int, sku: str, *entries, load=1, **overrides) -> dict:
    """Build a rating lookup response row. A numeric entry is shorthand for a rating of `sku`."""
    products = [
        e if isinstance(e, dict) else {"sku": sku, "rating": e} for e in entries
    ]
    return {
        "response_id": response_id,
        "load_id": load,
        "request_merchant": SHOP,
        "request_sku": sku,
        "fetched_at": day_timestamp(),
        "http_status": 200,
        "body": json.dumps({"products": products}),
    } | overrides
