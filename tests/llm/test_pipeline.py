"""End-to-end tests for the five-stage pipeline and the digests computed by the built-in queries."""

import zlib
from hashlib import sha256

import numpy as np
import pyarrow as pa

import corpus_pipeline
from reviewlake.llm import queries
from tests.llm.corpus import make_paragraphs, prose, collect_dicts
from tests.rows import create_df
from tests.support import collect_tuples

DOCUMENTS_SCHEMA = (
    "doc_id long, text string, n_chars long, kept string, contaminated string"
)


def write_data_dir(spark, folder, documents, benchmark_items=()) -> str:
    rows = [(doc_id, text, None, "mine", None) for doc_id, text in documents]
    create_df(spark, DOCUMENTS_SCHEMA, rows).write.parquet(
        f"{folder}/documents.parquet"
    )
    create_df(spark, "item_id long, text string", benchmark_items).write.parquet(
        f"{folder}/benchmark.parquet"
    )
    return str(folder)


def test_each_stage_processes_previous_stage_output(spark, tmp_path, vocabulary):
    long_line = prose(20, 3_000)
    documents = [
        (1, "Home | Shop | Help\n" + make_paragraphs(1, 2, 3)),
        (2, make_paragraphs(4, 1, 2, 3, 5)),
        (3, long_line),
        (4, f"{long_line} More."),
        (5, f"{prose(21, 60)} {prose(30, 25)}"),
        (6, "Too short."),
        (7, None),
        (8, ""),
        *[(None, prose(22, 60))] * 2,
    ]
    data_dir = write_data_dir(spark, tmp_path, documents, [(1, prose(30, 25))])
    rows = collect_dicts(corpus_pipeline.run(spark, data_dir))
    decoded = vocabulary.decode(pa.array([row["token_ids"] for row in rows])).cast(
        pa.string()
    )
    assert len(rows) == 4 and dict(
        zip((row["doc_id"] for row in rows), decoded.to_pylist())
    ) == {
        1: make_paragraphs(1, 2, 3),
        2: make_paragraphs(4, 5),
        3: long_line,
        None: prose(22, 60),
    }
    assert [row["n_chars"] for row in rows] == list(map(len, decoded.to_pylist()))
    assert {(row["kept"], row["contaminated"]) for row in rows} == {("mine", None)}


def test_pipeline_handles_empty_input(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_data_dir(spark, tmp_path, [])).collect() == []
    )


def test_queries_return_digests_of_operator_outputs(spark, tmp_path, vocabulary):
    def sha256_hex(content: bytes) -> str:
        return sha256(content).hexdigest()

    def run_query(query) -> list[tuple]:
        return sorted(collect_tuples(query(spark, data_dir)))

    # This is a dummy credential.
    text = "é token=qwerty"
    data_dir = write_data_dir(spark, tmp_path, [(1, None), (2, text)])
    token_ids = vocabulary.encode(pa.array([text]))[0].as_py()
    empty_digest = sha256_hex(b"")
    assert run_query(queries.token_round_trip) == [
        (1, 0, empty_digest, empty_digest),
        (
            2,
            len(token_ids),
            sha256_hex(np.array(token_ids, "<u4").tobytes()),
            sha256_hex(text.encode()),
        ),
    ]
    assert [row[:6] for row in run_query(queries.secret_spans)] == [
        (1, 0, 0, 0, empty_digest, ""),
        (2, 1, 0, 0, sha256_hex(b"assign:2:14"), "assign:2:14,weak:8:14"),
    ]
    assert run_query(queries.balanced_shards) == [
        (1, 1, 0, "bytes", 0, 0, None, 0),
        (2, 16, zlib.crc32(text.encode()), "bytes", 4, 0, None, 1),
    ]
