"""Tests for writing and reading token files, including documents that span block boundaries."""

import numpy as np
import pytest

from reviewlake.llm.token_files import TokenFormat, count_tokens, write_token_files
from tests.rows import create_df
from tests.support import assert_same_rows

END_TOKEN_ID = 258


@pytest.mark.parametrize(("id_bytes", "block_tokens"), [(2, 1), (4, 7)])
def test_counts_document_tokens_across_block_boundaries(
    spark, tmp_path, id_bytes, block_tokens
):
    token_format = TokenFormat(END_TOKEN_ID, id_bytes)
    token_ids_by_file = {
        # A misaligned read across IDs 512 and 1 would match the separator's bytes.
        "a": [
            END_TOKEN_ID,
            END_TOKEN_ID,
            *[512, 1] * 15,
            END_TOKEN_ID,
            5,
            END_TOKEN_ID,
        ],
        "b": [7] * 6 + [END_TOKEN_ID] + [7] * 9,
        "no separator": [3] * 8,
        "empty": [],
    }
    for name, ids in token_ids_by_file.items():
        truncated_id = b"\x02" if name == "b" else b""
        (tmp_path / name).write_bytes(
            np.array(ids, token_format.dtype).tobytes() + truncated_id
        )
    counts_df = count_tokens(spark, str(tmp_path), token_format, block_tokens)
    assert_same_rows(
        counts_df.selectExpr(
            "substring_index(path, '/', -1) AS name", "* EXCEPT (path)"
        ),
        [
            ("a", 0, 0, 0, True),
            ("a", 1, 1, 0, True),
            ("a", 2, 2, 30, True),
            ("a", 3, 33, 1, True),
            ("b", 0, 0, 6, True),
            ("b", 1, 7, 9, False),
            ("no separator", 0, 0, 8, False),
        ],
    )


def test_token_counts_match_written_documents(spark, tmp_path):
    rows = [(1, [4, 5]), (1, [4, 5]), (2, None), (3, []), (None, [65_535] * 5_000)]
    encoded_df = create_df(
        spark, "doc_id long, token_ids array<int>", rows
    ).repartition(2)
    output_dir = str(tmp_path / "tokens [50%25]")
    token_format = TokenFormat(END_TOKEN_ID)
    index_df = write_token_files(encoded_df, output_dir, token_format)
    counts_df = count_tokens(spark, output_dir, token_format, 1_000).join(
        index_df, ["path", "ordinal"]
    )
    assert_same_rows(
        counts_df.select("doc_id", "n_tokens"),
        [(doc_id, len(ids or [])) for doc_id, ids in rows],
    )
    with pytest.raises(FileExistsError):
        write_token_files(encoded_df, output_dir, token_format)


def test_rejects_out_of_range_token_ids(spark, tmp_path):
    encoded_df = create_df(
        spark, "doc_id long, token_ids array<int>", [(1, [END_TOKEN_ID + 65_536])]
    )
    with pytest.raises(Exception, match="does not fit"):
        write_token_files(
            encoded_df, str(tmp_path / "tokens"), TokenFormat(END_TOKEN_ID)
        )
    with pytest.raises(ValueError):
        TokenFormat(65_536)


def test_empty_input_returns_no_counts(spark, tmp_path):
    output_dir = str(tmp_path / "tokens")
    token_format = TokenFormat(END_TOKEN_ID)
    encoded_df = create_df(spark, "doc_id long, token_ids array<int>, path int", [])
    assert write_token_files(encoded_df, output_dir, token_format).isEmpty()
    assert count_tokens(spark, output_dir, token_format).isEmpty()
