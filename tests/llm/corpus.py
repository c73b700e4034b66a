"""Small corpora for the operator tests. All texts are synthetic."""

from collections.abc import Iterable
from random import Random

import xxhash
from pyspark.sql import DataFrame, SparkSession

from tests.rows import create_df

Document = tuple[int | None, str | None]

SYLLABLES = "ka lo mi ren tu sa vö ché ña dor pel ix".split()


def prose(seed: int, words: int) -> str:
    """Generate a single line of sentences made of random pseudo-words."""
    rng = Random(seed)
    random_words = [
        "".join(rng.choices(SYLLABLES, k=rng.randint(2, 4))) for _ in range(words)
    ]
    sentences = (
        " ".join(random_words[i : i + 9]).capitalize() + "." for i in range(0, words, 9)
    )
    return " ".join(sentences)


def make_paragraphs(*seeds: int, words: int = 20) -> str:
    """Generate one line of prose per seed."""
    return "\n".join(prose(seed, words) for seed in seeds)


# Nulls, empty and blank texts, unusual characters, a very long text, a duplicate row, a duplicate
# ID and a duplicate text.
EDGE_CASE_DOCUMENTS: list[Document] = [
    (901, None),
    (902, ""),
    (903, " \t\r\n\x0b\x0c\n"),
    (904, "x"),
    (905, "İ ǅ ß 😀 漢字 a b\x1c\x85\x00 <|endoftext|> it's  THEY'RE\r\n\n 12,5%"),
    (906, make_paragraphs(*range(9000, 9300), words=60)),
    (907, make_paragraphs(91, 92, 93)),
    (907, make_paragraphs(91, 92, 93)),
    (908, make_paragraphs(91, 92, 93)),
    (909, make_paragraphs(94, 95, 96)),
    (909, make_paragraphs(97, 94, 95, 96)),
    (None, make_paragraphs(98, 99, 100)),
    (None, None),
    (-(2**63), "ab " * 400),
    (2**63 - 1, "z" * 3000),
]


def create_documents_df(spark: SparkSession, rows: Iterable[Document]) -> DataFrame:
    """Create a DataFrame with `doc_id` and `text` columns."""
    return create_df(spark, "doc_id long, text string", rows)


def sort_distinct_documents(rows: Iterable[Document]) -> list[tuple[int | None, str]]:
    """Deduplicate documents and sort by ID (nulls first), then by the signed hash of the text."""

    def sort_key(document: tuple[int | None, str]) -> tuple:
        digest = xxhash.xxh64_digest(document[1].encode(), 42)
        return (
            document[0] is not None,
            document[0] or 0,
            int.from_bytes(digest, signed=True),
        )

    return sorted({(doc_id, text or "") for doc_id, text in rows}, key=sort_key)


def collect_dicts(df: DataFrame) -> list[dict]:
    """Collect all rows as dictionaries."""
    return [row.asDict(recursive=True) for row in df.collect()]
