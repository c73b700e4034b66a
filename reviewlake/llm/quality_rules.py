"""Filter low-quality lines, and flag documents that lose too much text or are too repetitive.

All rules run as one column expression per row, with no shuffle or Python UDF. A text of n words
costs O(n log n).
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlake.llm.documents import let, index_range, text_or_empty, with_struct_fields

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = r"[#*$%&|<>]+"
REPEAT_NGRAM_SIZE = 3

SENTENCE_END_PATTERN = r"""[.!?…؟।]["'”’»)\]]*+(?:\s|$)|[。！？]"""
NOISE_PATTERN = r"[#*$%&<>~^]++|[!?]{2,}+"
MENU_SEPARATOR_PATTERN = r"[|•·›→]| [>/] "
# Cheap prefilter: most lines contain no characters from the two patterns above.
_NOISE_OR_SEPARATOR_PATTERN = r"[#*$%&<>~^!?|•·›→/]"
# Common labels of navigation links and buttons.
NAVIGATION_LABELS = (
    "home",
    "menu",
    "search",
    "next",
    "previous",
    "back to top",
    "skip to (?:main )?content",
    "read more",
    "click here",
    "log ?(?:in|out)",
    "sign (?:in|up|out)",
    "contact us",
    "about us",
    "share(?: this)?",
    r"page \d+ of \d+",
)
# Common phrases in copyright, cookie and browser notices.
BOILERPLATE_PHRASES = (
    "all rights reserved",
    "alle rechte vorbehalten",
    "tous droits réservés",
    "todos los derechos reservados",
    "©",
    r"copyright (?:\(c\)|\d{4})",
    "licensed under",
    "released under the .* licen[sc]e",
    "privacy policy",
    "terms of (?:use|service)",
    "cookie policy",
    "uses? cookies",
    "enable javascript",
    "subscribe to our",
    "lorem ipsum",
)
LINE_RULES = ("navigation", "boilerplate", "punctuation")


@dataclass(frozen=True)
class QualityRules:
    """Line-level thresholds, followed by document-level thresholds."""

    max_noise_share: float = 0.1
    longest_menu_item: int = 30
    longest_notice: int = 160
    min_words: int = 50
    max_repeat_percent: int = 50
    max_lost_share: float = 0.3


def apply_quality_rules(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add quality metrics, `clean_text` and a `kept` flag to each document.

    - `n_words`, `word_chars` and `n_symbols` count words, their code points and the characters
      matching `SYMBOL_PATTERN`.
    - `n_dup_lines` counts the non-blank lines that duplicate an earlier line.
    - `n_repeat_words` counts the words in trigrams that occur more than once.
    - `base_failed` is true if the text has too few words, or too many in repeated trigrams.
    - `n_navigation_lines`, `n_boilerplate_lines` and `n_punctuation_lines` count the removed lines,
      each under the first rule it violates. Blank lines are retained.
    - `lost_share` is the fraction of characters removed to produce `clean_text`.

    A document is kept unless `base_failed` is true or `lost_share` exceeds its threshold. Null or
    empty text has zero counts and is not kept. Rows are evaluated independently, including
    duplicates.
    """
    text = text_or_empty()
    metrics_expr = F.struct(
        let(F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0), _word_metrics).alias(
            "words"
        ),
        let(F.split(text, "\n"), lambda lines: _line_metrics(lines, rules)).alias(
            "lines"
        ),
    )
    return with_struct_fields(
        docs, let(metrics_expr, lambda metrics: _evaluate_quality(text, metrics, rules))
    )


def first_violated_rule(line: Column, rules: QualityRules) -> Column:
    """Return the first rule in `LINE_RULES` that the line violates, or null."""
    length = F.length(line)
    is_short = length <= rules.longest_notice
    n_menu_items = F.regexp_count(line, F.lit(MENU_SEPARATOR_PATTERN)) + 1
    is_menu = n_menu_items >= F.greatest(F.lit(3), length / rules.longest_menu_item)
    is_nav_label = line.rlike(rf"(?iU)^\W*+(?:{'|'.join(NAVIGATION_LABELS)})\W*+$")
    is_boilerplate = F.lower(line).rlike("|".join(BOILERPLATE_PHRASES))
    is_noisy = (
        _count_matching_ascii_chars(line, NOISE_PATTERN)
        > length * rules.max_noise_share
    )

    def classify_line(has_symbols: Column) -> Column:
        return (
            F.when(~line.rlike(WORD_PATTERN), None)
            .when((has_symbols & is_menu) | (is_short & is_nav_label), "navigation")
            .when(is_short & is_boilerplate, "boilerplate")
            .when(
                ~line.rlike(SENTENCE_END_PATTERN) | (has_symbols & is_noisy),
                "punctuation",
            )
        )

    return let(line.rlike(_NOISE_OR_SEPARATOR_PATTERN), classify_line)


def _evaluate_quality(text: Column, metrics: Column, rules: QualityRules) -> Column:
    words, lines = metrics["words"], metrics["lines"]
    is_repetitive = 100 * words["repeated"] > rules.max_repeat_percent * words["count"]
    base_failed = (words["count"] < rules.min_words) | is_repetitive
    n_removed_chars = F.length(text) - F.length(lines["clean_text"])
    lost_share = n_removed_chars / F.greatest(F.length(text), F.lit(1))
    return F.struct(
        words["count"].alias("n_words"),
        words["characters"].alias("word_chars"),
        _count_matching_ascii_chars(text, SYMBOL_PATTERN)
        .cast("long")
        .alias("n_symbols"),
        lines["repeated"].alias("n_dup_lines"),
        words["repeated"].alias("n_repeat_words"),
        base_failed.alias("base_failed"),
        (~base_failed & (lost_share <= rules.max_lost_share)).alias("kept"),
        *(lines[rule].alias(f"n_{rule}_lines") for rule in LINE_RULES),
        lost_share.alias("lost_share"),
        lines["clean_text"].alias("clean_text"),
    )


def _line_metrics(lines: Column, rules: QualityRules) -> Column:
    def build_metrics(violations: Column) -> Column:
        def count_violations(rule: str) -> Column:
            return _array_size(F.filter(violations, lambda name: name == rule)).alias(
                rule
            )

        non_blank_lines = F.filter(lines, lambda line: line.rlike(WORD_PATTERN))
        n_duplicates = let(
            non_blank_lines,
            lambda arr: _array_size(arr) - _array_size(F.array_distinct(arr)),
        )
        valid_lines = F.filter(lines, lambda _, index: violations[index].isNull())
        return F.struct(
            n_duplicates.alias("repeated"),
            F.array_join(valid_lines, "\n").alias("clean_text"),
            *map(count_violations, LINE_RULES),
        )

    return let(
        F.transform(lines, lambda line: first_violated_rule(line, rules)), build_metrics
    )


def _word_metrics(words: Column) -> Column:
    return F.struct(
        _array_size(words).alias("count"),
        F.length(F.concat_ws("", words)).cast("long").alias("characters"),
        _count_repeated_words(words).alias("repeated"),
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams, sorting to make duplicates adjacent.

    The first pass sorts integers that pack a hash and a position, keeping only n-grams that share
    a hash. A slower sort by text then rules out hash collisions among those candidates.
    """
    position_bits = 31

    def get_ngram(start: Column) -> list[Column]:
        return [
            words[start],
            *(words[start + offset] for offset in range(1, REPEAT_NGRAM_SIZE)),
        ]

    def pack_entry(start: Column) -> Column:
        return F.shiftleft(F.xxhash64(*get_ngram(start)), position_bits).bitwiseOR(
            start
        )

    def unpack_entry(entry: Column) -> Column:
        start = entry.bitwiseAND((1 << position_bits) - 1).cast("int")
        return F.struct(
            F.concat_ws(" ", *get_ngram(start)).alias("text"), start.alias("start")
        )

    starts = index_range(F.size(words) - REPEAT_NGRAM_SIZE + 1)
    candidates = _entries_with_duplicate_keys(
        F.transform(starts, pack_entry),
        lambda entry: F.shiftright(entry, position_bits),
    )
    duplicates = _entries_with_duplicate_keys(
        F.transform(candidates, unpack_entry), lambda entry: entry["text"]
    )
    word_indices = F.transform(
        duplicates["start"],
        lambda start: F.sequence(start, start + REPEAT_NGRAM_SIZE - 1),
    )
    return _array_size(F.array_distinct(F.flatten(word_indices)))


def _entries_with_duplicate_keys(
    entries: Column, key: Callable[[Column], Column]
) -> Column:
    """Return the entries with a duplicate key. Sorting the entries must also order them by key."""

    def filter_duplicates(sorted_entries: Column) -> Column:
        def has_duplicate_key(entry: Column, index: Column) -> Column:
            prev_entry = F.get(sorted_entries, index - 1)
            next_entry = F.get(sorted_entries, index + 1)
            return (key(entry) == key(prev_entry)) | (key(entry) == key(next_entry))

        return F.filter(sorted_entries, has_duplicate_key)

    return let(F.sort_array(entries), filter_duplicates)


def _count_matching_ascii_chars(text: Column, pattern: str) -> Column:
    """Count the characters matched by an ASCII-only pattern."""
    return F.octet_length(text) - F.octet_length(F.regexp_replace(text, pattern, ""))


def _array_size(values: Column) -> Column:
    return F.size(values).cast("long")
