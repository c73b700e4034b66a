"""Encoding must give the ids that tiktoken gives, and decoding the original bytes."""

from pathlib import Path
from random import Random
from unittest.mock import patch

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from reviewlake.llm import bpe
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, create_documents_df, collect_dicts
from tests.rows import create_df

SINGLE_BYTES = [bytes([byte]) for byte in range(256)]


def reference_bpe_merge(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    parts = [piece] if piece in ranks else [bytes([byte]) for byte in piece]
    while pairs := [
        (ranks[a + b], at)
        for at, (a, b) in enumerate(zip(parts, parts[1:]))
        if a + b in ranks
    ]:
        _, at = min(pairs)
        parts[at : at + 2] = [parts[at] + parts[at + 1]]
    return [ranks[part] for part in parts]


@settings(deadline=None, database=None)
@given(
    st.text("ab", min_size=1),
    st.lists(st.text("ab", min_size=2, max_size=5), unique=True),
)
def test_the_tree_merges_the_leftmost_pair_of_least_rank(piece, tokens):
    ranks = {
        token: rank
        for rank, token in enumerate([*SINGLE_BYTES, *map(str.encode, tokens)])
    }
    assert bpe.merge_bytes(piece.encode(), ranks) == reference_bpe_merge(
        piece.encode(), ranks
    )


@settings(deadline=None, database=None)
@given(
    st.lists(st.text("ab")),
    st.lists(st.text("ab", min_size=2, max_size=5), unique=True),
)
def test_pieces_merged_side_by_side_get_the_ids_that_each_gets_alone(pieces, tokens):
    ranks = {
        token: rank
        for rank, token in enumerate([*map(str.encode, tokens), *SINGLE_BYTES])
    }
    expected = [reference_bpe_merge(piece.encode(), ranks) for piece in pieces]
    vocabulary = bpe.Vocabulary(ranks)
    with patch.multiple(bpe, FEWEST_TREES=1, FOREST_LEAVES=64, REMEMBERED_PIECES=4):
        for _ in range(2):
            assert (
                vocabulary.encode(pa.array(pieces, pa.string())).to_pylist() == expected
            )


def test_many_unseen_words_are_not_merged_one_by_one(vocabulary):
    expected = tiktoken.Encoding(
        "test",
        pat_str=bpe.SPLIT_PATTERN,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    )
    # Words of random letters, made up for the test.
    random = Random(1)
    words = [
        "".join(random.choices("aeinrstñж語", k=random.randint(4, 40)))
        for _ in range(9_000)
    ]
    texts = [" ".join(words[:5_000]), "", " ".join(words[4_000:])]
    with patch.object(bpe, "merge_bytes", wraps=bpe.merge_bytes) as merged_alone:
        found = vocabulary.encode(pa.array(texts)).to_pylist()
    assert found == [expected.encode_ordinary(text) for text in texts]
    assert merged_alone.call_count < len(words) / 20


def test_ids_equal_tiktokens_and_decode_to_the_text(spark, vocabulary):
    expected = tiktoken.Encoding(
        "test",
        pat_str=bpe.SPLIT_PATTERN,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    )
    rows = [*EDGE_CASE_DOCUMENTS, (1, "the" * 20_000), (2, " " * 5_000 + "a")]
    found = collect_dicts(
        bpe.decode(bpe.encode(create_documents_df(spark, rows), vocabulary), vocabulary)
    )
    assert len(found) == len(rows)
    for row in found:
        assert row["token_ids"] == expected.encode_ordinary(row["text"] or "")
        assert row["n_tokens"] == len(row["token_ids"])
        assert row["decoded"] == (row["text"] or "").encode()


class SplitLoggingVocabulary(bpe.Vocabulary):
    """Notes each text that it splits in the file `log`."""

    log: Path

    def _split(self, text: str, has_later_characters: bool) -> list[str]:
        with self.log.open("a") as log:
            print(text, file=log)
        return super()._split(text, has_later_characters)


def test_a_text_is_encoded_once_for_all_uses_of_its_ids(spark, tmp_path):
    vocabulary = SplitLoggingVocabulary.load()
    vocabulary.log = tmp_path / "texts"
    rows = bpe.decode(
        bpe.encode(create_documents_df(spark, [(1, "two words")]), vocabulary),
        vocabulary,
    )
    [row] = rows.select(
        "n_tokens", "decoded", bpe.pack_token_ids(rows["token_ids"])
    ).collect()
    assert (row["n_tokens"], row["decoded"]) == (2, b"two words")
    assert vocabulary.log.read_text().splitlines() == ["two words"]


def test_every_character_is_of_the_class_that_tiktoken_gives_it():
    # A letter, a digit and a symbol each merge with whatever byte follows in the same piece.
    merges = [start + byte for start in (b"a", b"1", b"!") for byte in SINGLE_BYTES]
    ranks = {token: rank for rank, token in enumerate([*SINGLE_BYTES, *merges])}
    expected = tiktoken.Encoding(
        "test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    # No plane after the first four has letters, numbers or spaces.
    characters = map(chr, [*range(0xD800), *range(0xE000, 0x40000)])
    texts = [f"!{character}" for character in characters] + [
        "aé 1٣ a\u088f 1\U00011de0"
    ]
    found = bpe.Vocabulary(ranks).encode(pa.array(texts)).to_pylist()
    assert [
        text for text, ids in zip(texts, found) if ids != expected.encode_ordinary(text)
    ] == []


def test_nulls_and_unknown_ids_decode_to_nothing(spark, vocabulary):
    a = vocabulary.ranks[b"a"]
    b = vocabulary.ranks[b"\xc3"]
    rows = create_df(
        spark, "token_ids array<int>", [(None,), ([a, None, -1, 10**6],), ([b],)]
    )
    assert [row["decoded"] for row in collect_dicts(bpe.decode(rows, vocabulary))] == [
        b"",
        b"a",
        b"\xc3",
    ]


def test_verification_notices_a_split_pattern_that_loses_text(spark, vocabulary):
    without_spaces = bpe.Vocabulary(vocabulary.ranks, r"\S+")
    with pytest.raises(Exception, match="do not decode"):
        bpe.encode(
            create_documents_df(spark, [(1, "two words")]), without_spaces, verify=True
        ).collect()


def test_a_vocabulary_must_cover_all_bytes():
    with pytest.raises(ValueError, match="256 bytes"):
        bpe.Vocabulary({b"a": 0})
