"""Input tables in a data folder, each a Parquet file or directory named `<table>.parquet`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlake import schemas
from reviewlake.parallel import ensure_parallelism
from reviewlake.storage import files
from reviewlake.storage.table import Table

TABLE_SCHEMAS = {
    "review_pages": schemas.REVIEW_PAGES,
    "review_docs": schemas.REVIEW_DOCS,
    "rating_responses": schemas.RATING_RESPONSES,
    "bronze_reviews": schemas.BRONZE_REVIEWS,
    "bronze_review_products": schemas.BRONZE_PRODUCTS,
    "bronze_product_ratings": schemas.BRONZE_CATALOG,
    "load_runs": schemas.LOAD_RUNS,
}

# ID column of each raw response table. These tables are always parsed after reading.
REPLY_ID_COLUMNS = {"review_pages": "fetch_id", "rating_responses": "response_id"}


class DataFolder:
    """Reads and appends to input tables using their declared schemas."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = files.qualify_path(spark, location)

    def table(self, name: str) -> Table:
        """Return an unpartitioned `Table` that a warehouse can register without copying files."""
        return Table(TABLE_SCHEMAS[name], (self._path(name),))

    def read(self, name: str) -> DataFrame:
        """Read a table, raising an error if it does not exist."""
        reader = self.spark.read.schema(TABLE_SCHEMAS[name])
        df = reader.parquet(files.glob_escaped(self._path(name)))
        return ensure_parallelism(df) if name in REPLY_ID_COLUMNS else df

    def read_or_empty(self, name: str) -> DataFrame:
        """Read a table, or return an empty DataFrame if it does not exist yet."""
        if files.exists(self.spark, self._path(name)):
            return self.read(name)
        return Table(TABLE_SCHEMAS[name]).read(self.spark)

    def stream(self, name: str, max_files_per_batch: int | None = None) -> DataFrame:
        """Read a table's files as a streaming DataFrame."""
        reader = self.spark.readStream.schema(TABLE_SCHEMAS[name])
        if max_files_per_batch is not None:
            reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
        # The file stream source rejects a single-file path but accepts a glob that matches it.
        return reader.parquet(f"{files.glob_escaped(self.location)}/{{{name}}}.parquet")

    def land(self, name: str, df: DataFrame) -> None:
        """Cast rows to the table's schema and append them as new files."""
        columns = (
            F.col(field.name).cast(field.dataType) for field in TABLE_SCHEMAS[name]
        )
        df.select(*columns).write.mode("append").parquet(self._path(name))

    def _path(self, name: str) -> str:
        return f"{self.location}/{name}.parquet"
