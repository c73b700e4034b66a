"""Queries that run each corpus operator on a data directory and return one row per document.

Large outputs, such as lists of ids, are returned as digests that can be compared between runs.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlake.llm import bpe
from reviewlake.llm.decontamination import flag_contamination
from reviewlake.llm.documents import read_table, text_bytes
from reviewlake.llm.line_dedup import dedup_lines
from reviewlake.llm.quality_rules import apply_quality_rules
from reviewlake.llm.secret_scan import SECRET_PATTERNS, scan_secrets
from reviewlake.llm.sharding import assign_shards
from reviewlake.llm.simhash import find_near_duplicate_groups
from reviewlake.llm.substring_dedup import dedup_substrings
from reviewlake.llm.toxicity import score_toxicity

SHARDS = 8
TOXIC_FROM_SCORE = 0.3


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    vocabulary = bpe.Vocabulary.load()
    decoded = bpe.decode(
        bpe.encode(_read_documents(spark, data_dir), vocabulary), vocabulary
    )
    return decoded.select(
        "doc_id",
        "n_tokens",
        F.sha2(bpe.pack_token_ids(F.col("token_ids")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return secrets as `kind:start:end`, with counts and a digest of `SECRET_PATTERNS` matches."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def format_spans(secrets: Column) -> Column:
        spans = F.transform(
            secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(spans, ",")

    return scan_secrets(_read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in SECRET_PATTERNS
        ),
        F.sha2(format_spans(filter_by_kind(*SECRET_PATTERNS)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("secrets")).alias("spans"),
        F.array_min("secrets.guess_bits").alias("least_guess_bits"),
    )


def deduplicate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's line-deduplicated text and the line ranges removed."""
    return dedup_lines(_read_documents(spark, data_dir)).drop("text")


def detect_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, matched benchmark items and maximum coverage."""
    benchmark = read_table(spark, data_dir, "benchmark")
    return flag_contamination(_read_documents(spark, data_dir), benchmark).select(
        "doc_id",
        "contaminated",
        F.size("leaks").cast("long").alias("n_items"),
        F.zeroifnull(F.array_max("leaks.coverage")).alias("coverage"),
        F.array_contains("leaks.reparameterised", True).alias("reparameterised"),
        F.array_join(F.col("leaks.item_id").cast("array<string>"), ",").alias("items"),
    )


def evaluate_document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the quality filter."""
    return apply_quality_rules(_read_documents(spark, data_dir)).drop(
        "text", "clean_text"
    )


def find_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest id in its near-duplicate group."""
    groups = find_near_duplicate_groups(_read_documents(spark, data_dir))
    hex_fingerprint = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return groups.select("doc_id", hex_fingerprint.alias("fingerprint"), "component_id")


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's assignment to one of `SHARDS` shards, with a checksum of its text.

    `law` names the balancing strategy, which is by bytes. Adding a shard would shift every
    boundary, so there is no stable assignment to report and `grown_shard` is null.
    """
    checksummed_docs = _read_documents(spark, data_dir).withColumn(
        "text_crc32", F.crc32(text_bytes())
    )
    return assign_shards(checksummed_docs, SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "byte_offset",
    )


def compute_toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score document toxicity, with a quarter of the ids `held_out` from training for evaluation."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    train_labels = read_table(spark, data_dir, "labels").filter(~held_out)
    return score_toxicity(_read_documents(spark, data_dir), train_labels).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (F.col("score") >= TOXIC_FROM_SCORE).cast("int").alias("predicted"),
    )


def deduplicate_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of duplicate bytes and a digest of the remaining bytes."""
    n_bytes = F.length(text_bytes()).cast("long")
    return dedup_substrings(_read_documents(spark, data_dir)).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.length("kept_bytes")).alias("n_removed"),
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")
