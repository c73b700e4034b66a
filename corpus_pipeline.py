"""Convert raw documents to training tokens: clean, deduplicate, decontaminate and tokenize.

Each stage takes the session, the current documents and the data directory. All but the last
preserve their input columns and recompute `n_chars` if they modify the text. The first stage drops
null and empty texts, and the third drops duplicate rows. All five stages accept an empty
DataFrame.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlake.llm import bpe
from reviewlake.llm.cluster import settle
from reviewlake.llm.decontamination import flag_contamination
from reviewlake.llm.documents import temp_column_name, read_table
from reviewlake.llm.line_dedup import dedup_lines
from reviewlake.llm.quality_rules import apply_quality_rules
from reviewlake.llm.simhash import drop_near_duplicates


def clean(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines and documents that fail the quality rules."""
    return _apply_stage(
        docs, lambda df: apply_quality_rules(df).filter("kept"), "clean_text"
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate line sequences. All rows are kept, even if their text becomes empty."""
    return _apply_stage(docs, dedup_lines, "deduped_text")


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the `benchmark` table in `sf_dir`."""
    benchmark_df = read_table(spark, sf_dir, "benchmark")
    return _apply_stage(
        docs, lambda df: flag_contamination(df, benchmark_df).filter("NOT contaminated")
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace `text` with `token_ids` and `n_tokens`, verifying that the encoding round-trips."""
    return bpe.encode(docs, bpe.Vocabulary.load(), verify=True).drop("text")


STAGES = [
    ("quality_rules", clean),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply `STAGES` to the `documents` table in `sf_dir`.

    Each stage's output is written as Parquet to the shared checkpoint directory and read back, so
    losing an executor never forces an earlier stage to be recomputed.
    """
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = settle(stage(spark, docs, sf_dir))
    return docs


def _apply_stage(
    docs: DataFrame,
    operator: Callable[[DataFrame], DataFrame],
    output_text_col: str | None = None,
) -> DataFrame:
    """Apply `operator` and select the input columns, taking `text` from `output_text_col` if set.

    Passthrough columns are temporarily renamed so that the operator cannot overwrite them.
    """
    temp_names = {
        name: temp_column_name()
        for name in docs.columns
        if name not in ("doc_id", "text")
    }
    columns = {name: F.col(temp_names.get(name, name)) for name in docs.columns}
    if output_text_col:
        columns["text"] = F.when(F.col("text").isNotNull(), F.col(output_text_col))
        if "n_chars" in columns:
            columns["n_chars"] = F.length(columns["text"]).cast("long")
    result_df = operator(docs.withColumnsRenamed(temp_names))
    return result_df.select(*(column.alias(name) for name, column in columns.items()))
