"""Contract tests for all operators: empty input, pass-through columns and physical plans."""

import re

import pytest
from pyspark.sql import functions as F

from reviewlake.llm import bpe
from reviewlake.llm.decontamination import flag_contamination
from reviewlake.llm.line_dedup import dedup_lines
from reviewlake.llm.quality_rules import apply_quality_rules
from reviewlake.llm.secret_scan import scan_secrets
from reviewlake.llm.sharding import assign_shards
from reviewlake.llm.simhash import drop_near_duplicates
from reviewlake.llm.substring_dedup import dedup_substrings
from reviewlake.llm.toxicity import score_toxicity
from tests.llm.corpus import create_documents_df, make_paragraphs
from tests.support import get_physical_plan, written_frames

# Each operator, with one of its output columns.
OPERATORS = {
    "encode": (lambda docs: bpe.encode(docs, bpe.Vocabulary.load()), "token_ids"),
    "secrets": (scan_secrets, "secrets"),
    "lines": (dedup_lines, "deduped_text"),
    "leaks": (
        lambda docs: flag_contamination(docs, docs.selectExpr("1 item_id", "text")),
        "leaks",
    ),
    "quality": (apply_quality_rules, "kept"),
    "simhash": (drop_near_duplicates, None),
    "shards": (lambda docs: assign_shards(docs, 2), "size"),
    "toxicity": (
        lambda docs: score_toxicity(docs, docs.selectExpr("doc_id", "0 toxic")),
        "score",
    ),
    "substrings": (dedup_substrings, "kept_bytes"),
}
JVM_ONLY_OPERATORS = ("lines", "leaks", "quality", "shards")
INTERNAL_COLUMN_NAMES = (
    "doc key start first count bytes fingerprint words levels spans a.b".split()
)


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_input_returns_empty_result(spark, name):
    assert OPERATORS[name][0](create_documents_df(spark, [])).collect() == []


@pytest.mark.parametrize("name", OPERATORS)
def test_preserves_extra_columns_and_avoids_cross_joins(spark, name):
    operator, output_column = OPERATORS[name]
    extra_columns = dict.fromkeys(
        filter(None, [*INTERNAL_COLUMN_NAMES, output_column]), F.lit("mine")
    )
    with written_frames() as written_dfs:
        result = operator(
            create_documents_df(spark, [(1, make_paragraphs(1, 2, 3))]).withColumns(
                extra_columns
            )
        )
    plans = [get_physical_plan(df) for df in (*written_dfs, result)]
    [row] = result.collect()

    assert len(set(result.columns)) == len(result.columns)
    preserved_columns = {
        column for column, value in row.asDict().items() if value == "mine"
    }
    assert preserved_columns == (
        set() if name == "toxicity" else set(INTERNAL_COLUMN_NAMES)
    )
    assert not re.search("CartesianProduct|NestedLoopJoin", "".join(plans))
    assert bool(re.search("Python|Arrow", "".join(plans))) == (
        name not in JVM_ONLY_OPERATORS
    )
