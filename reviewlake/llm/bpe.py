"""Byte-level byte-pair encoding (BPE) with a pretrained rank table.

Encoding and decoding are narrow transformations with no shuffle. The vocabulary, whose size does
not depend on the corpus, is broadcast, and each worker keeps a bounded cache of encoded pieces.
Cache misses within a batch are encoded together using vectorized merges.
"""

import base64
import os
from array import array
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import cached_property, lru_cache
from itertools import count
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlake.llm.arrays import (
    build_binary_column,
    flatten_binary_column,
    flatten_list_column,
    lengths_to_offsets,
    concat_ranges,
)
from reviewlake.llm.cluster import prepare_workers
from reviewlake.llm.documents import text_or_empty

MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"
# The published pre-tokenization pattern. It splits text into pieces that merges never cross.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# Letters, followed by numbers, added after Unicode 16. `regex` recognizes them, but tiktoken
# considers them unassigned, so the split pattern must treat them as symbols.
NEWER_UNICODE_CODE_POINTS = """
    558 58B-58C 88F C5C CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF
    10940-10959 10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DF1 16EA0-16EB8 16EBB-16ED3 16FF2-16FF3
    187F8-187FF 18CD6-18CDA 18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6
    1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED
    1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F
    11DE0-11DE9 1246F 12475-1247F 12550-12686 16FF4-16FF6
""".split()
_NEWER_UNICODE_PATTERN = "[{}]".format(
    "".join(
        "-".join(chr(int(bound, 16)) for bound in span.split("-"))
        for span in NEWER_UNICODE_CODE_POINTS
    )
)
_UNASSIGNED = "\uffff"

REMEMBERED_PIECES = 600_000
MAX_CACHED_PIECE_LENGTH = 48
# A batch of segment trees should fit in CPU cache but be large enough to amortize NumPy overhead.
FOREST_LEAVES = 1 << 16
FEWEST_TREES = 32
_NO_RANK = 1 << 24


def merge_bytes(piece: bytes, ranks: Mapping[bytes, int]) -> list[int]:
    """Encode a piece as token IDs by repeatedly merging the leftmost lowest-ranked adjacent pair.

    Each segment tree leaf represents a byte position and holds `rank * size + position` for the
    pair that starts there, so the root gives the next merge. Each merge updates three leaves, so
    a piece of n bytes takes O(n log n) time even if it is highly repetitive.
    """
    if piece in ranks:
        return [ranks[piece]]
    size, get_rank = len(piece), ranks.get
    no_pair = _NO_RANK * size
    tree = [no_pair] * (2 * size)
    tree[size:-1] = [
        get_rank(piece[i : i + 2], _NO_RANK) * size + i for i in range(size - 1)
    ]
    for node in range(size - 1, 0, -1):
        left_min = tree[2 * node]
        right_min = tree[2 * node + 1]
        tree[node] = left_min if left_min < right_min else right_min

    def set_rank(position: int, rank: int) -> None:
        node = size + position
        min_key = rank * size + position
        while node and tree[node] != min_key:
            tree[node] = min_key
            if (sibling := tree[node ^ 1]) < min_key:
                min_key = sibling
            node >>= 1

    next_pos = list(range(1, size + 1))
    prev_pos = list(range(-1, size))
    while tree[1] < no_pair:
        left = tree[1] % size
        right = next_pos[left]
        end = next_pos[left] = next_pos[right]
        prev_pos[end] = left
        set_rank(right, _NO_RANK)
        if left:
            set_rank(prev_pos[left], get_rank(piece[prev_pos[left] : end], _NO_RANK))
        set_rank(
            left,
            get_rank(piece[left : next_pos[end]], _NO_RANK) if end < size else _NO_RANK,
        )

    ids, start = [], 0
    while start < size:
        ids.append(ranks[piece[start : next_pos[start]]])
        start = next_pos[start]
    return ids


class _RankTables:
    """Rank lookup tables for single bytes and for every mergeable pair of token IDs."""

    def __init__(self, ranks: Mapping[bytes, int]):
        pair_ranks = {
            ranks[token[:split]] << 32 | ranks[token[split:]]: rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        self.of_byte = np.array([ranks[bytes([byte])] for byte in range(256)], np.int64)
        self._pairs = pd.Index(np.fromiter(pair_ranks, np.int64))
        self._ranks = np.array([*pair_ranks.values(), _NO_RANK], np.int64)

    def of_pairs(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._ranks[self._pairs.get_indexer(left << 32 | right)]


def _merge_bytes_batch(
    pieces: Sequence[bytes], depth: int, ranks: _RankTables
) -> list[bytes]:
    """Run a vectorized `merge_bytes` merge loop and return each piece's IDs packed as int32.

    Each piece has a segment tree with `2 ** depth` leaves, of which at least the last is padding
    that separates it from the next piece. The trees share one array, and each iteration applies
    one merge in every tree that still has a mergeable pair.
    """
    num_trees = len(pieces)
    size = len(pieces) << depth
    no_pair = _NO_RANK * size
    positions = np.arange(size)
    next_pos = np.roll(positions, -1)
    prev_pos = np.roll(positions, 1)
    byte_pos = concat_ranges(
        np.arange(num_trees) << depth, np.fromiter(map(len, pieces), np.int64)
    )
    ids = np.full(size, _NO_RANK, np.int64)
    ids[byte_pos] = ranks.of_byte[np.frombuffer(b"".join(pieces), np.uint8)]

    tree = np.full(2 * size, no_pair, np.int64)
    left_children = tree[0::2]
    right_children = tree[1::2]
    leaves = tree[size:]
    leaves[byte_pos] = (
        ranks.of_pairs(ids[byte_pos], ids[byte_pos + 1]) * size + byte_pos
    )
    for level in reversed(range(depth)):
        nodes = slice(num_trees << level, 2 * num_trees << level)
        tree[nodes] = np.minimum(left_children[nodes], right_children[nodes])

    roots = np.arange(num_trees, 2 * num_trees)
    while len(roots := roots[tree[roots] < no_pair]):
        merged_ids, left = np.divmod(tree[roots], size)
        right = next_pos[left]
        end = next_pos[left] = next_pos[right]
        prev_pos[end] = left
        ids[left], ids[right], leaves[right] = merged_ids, _NO_RANK, no_pair
        starts = np.concatenate((prev_pos[left], left))
        leaves[starts] = (
            ranks.of_pairs(ids[starts], ids[next_pos[starts]]) * size + starts
        )
        nodes = size + np.concatenate((starts, right))
        for _ in range(depth):
            nodes >>= 1
            tree[nodes] = np.minimum(left_children[nodes], right_children[nodes])

    is_token = ids != _NO_RANK
    offsets = lengths_to_offsets(is_token.reshape(num_trees, -1).sum(axis=1))
    return build_binary_column(ids[is_token].astype(np.int32), 4 * offsets).to_pylist()


class _PieceCache:
    """Bounded cache mapping pieces to packed int32 token IDs, populated on first use."""

    def __init__(self, ranks: Mapping[bytes, int]):
        self._ranks = ranks
        self._remembered: dict[str, bytes] = {}

    def of(self, pieces: Sequence[str]) -> list[bytes]:
        results = list(map(self._remembered.get, pieces))
        cache_misses = (
            (i, pieces[i].encode()) for i, ids in enumerate(results) if ids is None
        )
        for i, ids in self._encoded(cache_misses):
            results[i] = ids
            if len(pieces[i]) <= MAX_CACHED_PIECE_LENGTH:
                self._remembered[pieces[i]] = ids
        if len(self._remembered) > REMEMBERED_PIECES:
            # Frequent pieces tend to be cached early, so evict the newer half.
            for _ in range(len(self._remembered) - REMEMBERED_PIECES // 2):
                self._remembered.popitem()
        return results

    def _encoded(
        self, indexed_pieces: Iterable[tuple[int, bytes]]
    ) -> Iterator[tuple[int, bytes]]:
        pieces_by_depth = defaultdict(dict)
        for i, piece in indexed_pieces:
            if piece in self._ranks:
                yield i, self._merged_alone(piece)
            else:
                pieces_by_depth[len(piece).bit_length()][i] = piece
        for depth, pieces in pieces_by_depth.items():
            yield from zip(pieces, self._merged(list(pieces.values()), depth))

    def _merged(self, pieces: Sequence[bytes], depth: int) -> Iterator[bytes]:
        batch_size = max(1, FOREST_LEAVES >> depth)
        for start in range(0, len(pieces), batch_size):
            batch = pieces[start : start + batch_size]
            if len(batch) < FEWEST_TREES:
                yield from map(self._merged_alone, batch)
            else:
                yield from _merge_bytes_batch(batch, depth, self._tables)

    def _merged_alone(self, piece: bytes) -> bytes:
        return array("i", merge_bytes(piece, self._ranks)).tobytes()

    @cached_property
    def _tables(self) -> _RankTables:
        return _RankTables(self._ranks)


class Vocabulary:
    """Mapping of byte strings to ranks, which are also token IDs. Must cover all 256 bytes."""

    def __init__(self, ranks: Mapping[bytes, int], split_pattern: str = SPLIT_PATTERN):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a rank for each of the 256 bytes"
            )
        if max(ranks.values()) >= _NO_RANK:
            raise ValueError(f"Ranks must be below {_NO_RANK}")
        self.ranks = dict(ranks)
        self.split_pattern = split_pattern
        self.first_free_id = max(ranks.values()) + 1
        self._last_batch = None, None

    @classmethod
    def load(
        cls, name: str = MULTILINGUAL_RANKS, folder: str | None = None
    ) -> "Vocabulary":
        """Load a file of `<base64 token> <rank>` lines. `folder` defaults to `$TOKENIZER_DIR`."""
        lines = (
            Path(folder or os.environ["TOKENIZER_DIR"], name).read_bytes().splitlines()
        )
        entries = (line.split() for line in lines if line)
        return cls({base64.b64decode(token): int(rank) for token, rank in entries})

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a list of token IDs."""
        # Cache the last batch: Spark repeats this call for each Python UDF that reads the IDs.
        last_texts, id_lists = self._last_batch
        if last_texts is None or not texts.equals(last_texts):
            id_lists = self._id_lists(texts)
            self._last_batch = texts, id_lists
        return id_lists

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each ID list to bytes, skipping nulls and unknown IDs such as separators."""
        ids, offsets = flatten_list_column(id_lists)
        in_range = (ids >= 0) & (ids < self.first_free_id)
        tokens = self._tokens.take(np.where(in_range, ids, self.first_free_id))
        data, token_offsets = flatten_binary_column(tokens)
        return build_binary_column(data, token_offsets[offsets])

    def _id_lists(self, texts: pa.Array) -> pa.Array:
        has_newer_unicode = pc.match_substring_regex(
            texts, _NEWER_UNICODE_PATTERN
        ).to_pylist()
        piece_to_index = defaultdict(count().__next__)
        piece_indices = array("i")
        text_offsets = [0]
        for pieces in map(self._split, texts.to_pylist(), has_newer_unicode):
            piece_indices.fromlist(list(map(piece_to_index.__getitem__, pieces)))
            text_offsets.append(len(piece_indices))
        encoded_pieces = pa.array(
            self._pieces.of(list(piece_to_index)), pa.large_binary()
        )
        data, offsets = flatten_binary_column(
            encoded_pieces.take(np.asarray(piece_indices))
        )
        return pa.ListArray.from_arrays(offsets[text_offsets] // 4, data.view(np.int32))

    def _split(self, text: str, has_newer_unicode: bool) -> list[str]:
        if not has_newer_unicode:
            return self._splitter.findall(text, concurrent=False)
        masked = regex.sub(_NEWER_UNICODE_PATTERN, _UNASSIGNED, text)
        return [
            text[match.start() : match.end()]
            for match in self._splitter.finditer(masked)
        ]

    @cached_property
    def _splitter(self) -> regex.Pattern:
        return regex.compile(self.split_pattern)

    @cached_property
    def _pieces(self) -> _PieceCache:
        return _PieceCache(self.ranks)

    @cached_property
    def _tokens(self) -> pa.Array:
        tokens_by_id = {rank: token for token, rank in self.ranks.items()}
        tokens = [tokens_by_id.get(rank, b"") for rank in range(self.first_free_id + 1)]
        return pa.array(tokens, pa.large_binary())


def encode(docs: DataFrame, vocabulary: Vocabulary, verify: bool = False) -> DataFrame:
    """Tokenize the full text of each document, adding `token_ids` and `n_tokens` columns.

    Special tokens are treated as ordinary text. Null or empty text yields no IDs, and invalid
    UTF-8 is replaced with U+FFFD. Every row is encoded independently, including duplicates.
    With `verify`, the IDs are decoded immediately and the job fails if they do not round-trip.
    """
    broadcast_vocab = _broadcast_vocabulary(docs.sparkSession, vocabulary)

    @F.arrow_udf("array<int>")
    def encode_udf(texts: pa.Array) -> pa.Array:
        id_lists = broadcast_vocab.value.encode(texts)
        if verify and not broadcast_vocab.value.decode(id_lists).equals(
            texts.cast(pa.binary())
        ):
            raise ValueError(
                "The ids of a text do not decode to it; check the split pattern"
            )
        return id_lists

    tokenized_df = docs.withColumn(
        "token_ids", encode_udf(F.make_valid_utf8(text_or_empty()))
    )
    return tokenized_df.withColumn("n_tokens", F.size("token_ids").cast("long"))


def decode(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode `token_ids` into a new `decoded` column.

    The column is binary because an ID list may end partway through a character. Null lists, null
    IDs and out-of-vocabulary IDs produce no bytes.
    """
    broadcast_vocab = _broadcast_vocabulary(df.sparkSession, vocabulary)

    @F.arrow_udf("binary")
    def decode_udf(id_lists: pa.Array) -> pa.Array:
        return broadcast_vocab.value.decode(id_lists)

    return df.withColumn("decoded", decode_udf("token_ids"))


def pack_token_ids(token_ids: Column) -> Column:
    """Serialize a list of token IDs as little-endian unsigned 32-bit integers."""

    @F.arrow_udf("binary")
    def pack_udf(id_lists: pa.Array) -> pa.Array:
        ids, offsets = flatten_list_column(id_lists)
        return build_binary_column(ids.astype("<u4"), 4 * offsets)

    return pack_udf(token_ids)


@lru_cache(maxsize=4)
def _broadcast_vocabulary(spark: SparkSession, vocabulary: Vocabulary) -> Broadcast:
    """Broadcast the vocabulary once, so workers keep their piece cache while decoding."""
    prepare_workers(spark)
    return spark.sparkContext.broadcast(vocabulary)
