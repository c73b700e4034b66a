"""Shared query helpers: default parameters, scratch warehouses and silver inputs."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from reviewlake.operators.views import View
from reviewlake.plans import bronze, silver
from reviewlake.sources.folder import DataFolder
from reviewlake.storage.scratch import Scratch
from reviewlake.storage.warehouse import Warehouse

DEFAULT_MERCHANT = "quillmoss-gifts"
# Dates of the last load in the bronze tables and of the last landed load, respectively.
STORED_UNTIL = date(2025, 1, 1)
LANDED_UNTIL = date(2025, 3, 26)


def scratch_warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty warehouse in the shared checkpoint folder, kept until application exit."""
    return Warehouse(spark, Scratch(spark).path)


def open_bronze_warehouse(
    data: DataFolder, with_catalog: bool = True, location: str | None = None
) -> Warehouse:
    """Open a warehouse (scratch by default) and, if empty, register the folder's bronze tables."""
    warehouse = (
        Warehouse(data.spark, location) if location else scratch_warehouse(data.spark)
    )
    if not warehouse.snapshot().tables:
        bronze.register_existing_tables(warehouse, data, with_catalog)
    return warehouse


def read_staged_reviews(
    data: DataFolder, view: View = silver.ALL_REVIEWS_VIEW
) -> DataFrame:
    """Read the folder's bronze reviews through a silver view, for all merchants by default."""
    return view.of(data.read("bronze_reviews"))


def read_product_reviews(
    data: DataFolder, view: View = silver.ALL_REVIEWS_VIEW
) -> DataFrame:
    """Read the folder's product rows, joined to their staged reviews."""
    return silver.build_product_reviews(
        data.read("bronze_review_products"), read_staged_reviews(data, view)
    )
