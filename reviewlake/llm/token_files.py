"""Write flat token files for model training and count the tokens in their documents.

A token file holds contiguous little-endian ids, with a separator after each document and no index.
Tasks read and write byte ranges through Arrow file systems, so a file of any size can be split
across tasks. Files must be accessible to all executors: on a shared mount, HDFS or an object store.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewlake.llm.arrays import flatten_list_column
from reviewlake.llm.cluster import prepare_workers, settle
from reviewlake.storage import files

BLOCK_TOKENS = 1 << 22
BLOCKS_PER_TASK = 16


@dataclass(frozen=True)
class TokenFormat:
    """The end-of-document token id and the width of an id (2 or 4 bytes)."""

    separator: int
    id_bytes: int = 2

    def __post_init__(self) -> None:
        if self.id_bytes not in (2, 4) or not 0 <= self.separator < 256**self.id_bytes:
            raise ValueError(
                "Ids have 2 or 4 bytes, and the separator must fit into them"
            )

    @property
    def dtype(self) -> np.dtype:
        """The NumPy dtype of a stored id."""
        return np.dtype(f"<u{self.id_bytes}")


def count_tokens(
    spark: SparkSession,
    folder: str,
    layout: TokenFormat,
    block_tokens: int = BLOCK_TOKENS,
) -> DataFrame:
    """Count the tokens of each document in a folder of token files.

    `path` and the zero-based `ordinal` identify a document. `token_offset` is its start in the file.
    `n_tokens` excludes the separator, so two consecutive separators delimit an empty document.
    Tokens after a file's last separator form a document with `terminated` set to false. Empty files
    produce no rows, and a truncated id at the end of a file is ignored.
    """
    prepare_workers(spark)
    blocks = _plan_blocks(spark, folder, layout, block_tokens)
    schema = "path string, first long, tokens long, separators array<long>"
    scanned_blocks = blocks.mapInArrow(partial(_find_separators, layout=layout), schema)
    scanned_blocks = settle(
        scanned_blocks.withColumns(
            {"count": F.size("separators"), "last": F.array_max("separators")}
        )
    )
    return _terminated_documents(scanned_blocks).unionByName(
        _unterminated_documents(scanned_blocks)
    )


def write_token_files(
    tokenized_docs: DataFrame, folder: str, layout: TokenFormat
) -> DataFrame:
    """Write each partition's `token_ids` to one file in a new folder, sorted by `doc_id`.

    Returns the `doc_id`, `path` and `ordinal` of every row, including duplicates. A null list is
    written as an empty document. A file only becomes visible once complete, and task retries are
    idempotent. An id that equals the separator or does not fit the format raises an error.
    """
    spark = tokenized_docs.sparkSession
    prepare_workers(spark)
    folder = files.qualify_path(spark, folder)
    files.make_new_folder(spark, folder)
    sorted_docs = tokenized_docs.select("doc_id", "token_ids").sortWithinPartitions(
        "doc_id", "token_ids"
    )
    schema = (
        sorted_docs.select("doc_id").schema.add("path", "string").add("ordinal", "long")
    )
    return settle(
        sorted_docs.mapInArrow(
            partial(_write_file, folder=folder, layout=layout), schema
        )
    )


def _plan_blocks(
    spark: SparkSession, folder: str, layout: TokenFormat, block_tokens: int
) -> DataFrame:
    """Return each block's `path`, `first` token and size in `tokens`, using only file metadata."""
    listing = spark.read.format("binaryFile").load(files.glob_escaped(folder))
    total_tokens = F.call_function("div", F.col("length"), F.lit(layout.id_bytes))
    file_sizes = listing.select("path", total_tokens.alias("total")).filter("total > 0")
    block_starts = F.sequence(
        F.lit(0).cast("long"), F.col("total") - 1, F.lit(block_tokens)
    )
    block_size = F.least(F.col("total") - F.col("first"), F.lit(block_tokens)).alias(
        "tokens"
    )
    blocks = file_sizes.withColumn("first", F.explode(block_starts)).select(
        "path", "first", block_size
    )
    num_partitions = max(
        blocks.count() // BLOCKS_PER_TASK, spark.sparkContext.defaultParallelism
    )
    return blocks.repartition(num_partitions)


def _find_separators(
    batches: Iterator[pa.RecordBatch], layout: TokenFormat
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for index, block in enumerate(batch.to_pylist()):
            file_system, path = _resolve_filesystem(block["path"])
            with file_system.open_input_file(path) as file:
                width = layout.id_bytes
                content = file.read_at(block["tokens"] * width, block["first"] * width)
            positions = np.flatnonzero(
                np.frombuffer(content, layout.dtype) == layout.separator
            )
            separators = pa.ListArray.from_arrays(
                [0, len(positions)], block["first"] + positions
            )
            yield batch.slice(index, 1).append_column("separators", separators)


def _terminated_documents(scanned_blocks: DataFrame) -> DataFrame:
    """Return the separator-terminated documents, including those that span blocks.

    The prefix scan uses only each block's separator count and last position, not document rows.
    """
    preceding_blocks = (
        Window.partitionBy("path")
        .orderBy("first")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_stats = scanned_blocks.select(
        "path",
        "first",
        F.zeroifnull(F.sum("count").over(preceding_blocks)).alias("documents_before"),
        F.coalesce(F.max("last").over(preceding_blocks), F.lit(-1)).alias(
            "separator_before"
        ),
    )
    doc_ends = scanned_blocks.join(prefix_stats, ["path", "first"]).select(
        "*", F.posexplode("separators").alias("index", "end")
    )
    start = F.coalesce(F.get("separators", F.col("index") - 1), "separator_before") + 1
    return doc_ends.select(
        "path",
        (F.col("documents_before") + F.col("index")).alias("ordinal"),
        start.alias("token_offset"),
        (F.col("end") - start).alias("n_tokens"),
        F.lit(True).alias("terminated"),
    )


def _unterminated_documents(scanned_blocks: DataFrame) -> DataFrame:
    start = F.zeroifnull(F.max("last") + 1)
    trailing_docs = scanned_blocks.groupBy("path").agg(
        F.sum("count").alias("ordinal"),
        start.alias("token_offset"),
        (F.sum("tokens") - start).alias("n_tokens"),
    )
    return trailing_docs.filter("n_tokens > 0").withColumn("terminated", F.lit(False))


def _write_file(
    batches: Iterator[pa.RecordBatch], folder: str, layout: TokenFormat
) -> Iterator[pa.RecordBatch]:
    if (first_batch := next(batches, None)) is None:
        return
    task = TaskContext.get()
    name = f"tokens-{task.partitionId():06d}.bin"
    file_system, parent = _resolve_filesystem(folder)
    # File listings skip names with a leading underscore, hiding temp files from failed attempts.
    temp_path = f"{parent}/_{name}.{task.taskAttemptId()}"
    docs_written = 0
    with file_system.open_output_stream(temp_path) as file:
        for batch in chain([first_batch], batches):
            ids, offsets = flatten_list_column(batch["token_ids"])
            cast_ids = ids.astype(layout.dtype)
            if (cast_ids != ids).any() or (cast_ids == layout.separator).any():
                raise ValueError(
                    f"A token id is the separator or does not fit {layout}"
                )
            file.write(np.insert(cast_ids, offsets[1:], layout.separator))
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "path": pa.repeat(f"{folder}/{name}", len(batch)),
                    "ordinal": docs_written + np.arange(len(batch)),
                }
            )
            docs_written += len(batch)
    file_system.move(temp_path, f"{parent}/{name}")


def _resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    """Resolve a Spark-style URI to an Arrow file system and path."""
    scheme, _, rest = path.partition(":")
    return FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, safe='/:@')}"
    )
