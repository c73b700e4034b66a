"""Detect benchmark items in documents, verbatim or with different numbers, names and units.

Both sides are normalized to templates that replace those tokens with typed placeholders. Template
windows are hash-joined, and a match counts only if the document fills the item's slots
consistently: equal item values map to equal document values, and distinct ones stay distinct.
No Python runs on the executors.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlake.llm.cluster import settle
from reviewlake.llm.documents import (
    document_key,
    let,
    index_range,
    text_or_empty,
    join_document_results,
)

# Kana and Han are written without spaces, so each character counts as one token.
_CJK_RANGES = r"\x{3040}-\x{30FF}\x{3400}-\x{9FFF}"
TOKEN_PATTERN = rf"[\p{{L}}\p{{M}}&&[^{_CJK_RANGES}]]++|\p{{N}}++(?:[.,]\d++)*+|[{_CJK_RANGES}%\p{{Sc}}]"
# Spelled-out numbers.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million billion dozen
""".split()
# Units of length, mass, volume, time, speed, temperature, money and proportion.
UNITS = """
    mm cm m km meter meters metre metres kilometer kilometers kilometre kilometres inch inches foot
    feet ft yard yards mile miles mg g kg gram grams kilogram kilograms ounce ounces oz lb lbs pound
    pounds ton tons ml liter liters litre litres gallon gallons cup cups second seconds minute
    minutes hour hours day days week weeks month months year years mph kph degree degrees $ € £ ¥
    dollar dollars euro euros cent cents % percent
""".split()

# Maximum index size to broadcast, in total window tokens (about 150 MB).
MAX_BROADCAST_TOKENS = 8_000_000


@dataclass(frozen=True)
class MatchRules:
    """Thresholds for deciding whether a document contains a benchmark item.

    Matching windows of `window` tokens must cover at least `enough_tokens` tokens or an
    `enough_share` fraction of the item. An item shorter than a window is matched in full, unless it
    has fewer than `min_fixed_tokens` tokens. Template windows also need `min_fixed_tokens`
    non-placeholder tokens, and are extended until they have that many.
    Set `min_consistency` to 1 to require a strict one-to-one mapping of slot values.
    """

    window: int = 8
    min_fixed_tokens: int = 4
    enough_tokens: int = 13
    enough_share: float = 0.8
    min_consistency: float = 0.8


def flag_contamination(
    docs: DataFrame, benchmark: DataFrame, rules: MatchRules = MatchRules()
) -> DataFrame:
    """Add a `contaminated` flag and `leaks`, the `benchmark` items (item_id, text) in each text.

    Each leak has the `item_id`, the `coverage` of the item's tokens and a `reparameterised` flag.
    Verbatim matching ignores case, punctuation and whitespace. Items with identical text are
    deduplicated, keeping the lowest ID. Null or empty text on either side never matches, and
    duplicate rows get the same result.
    """

    def build_result(match: Column) -> Column:
        leaks = F.coalesce(match["leaks"], F.array())
        return F.struct(match.isNotNull().alias("contaminated"), leaks.alias("leaks"))

    matches = _find_window_matches(
        docs, settle(_build_benchmark_index(benchmark, rules)), rules
    )
    return join_document_results(
        docs, _aggregate_leaks(_compute_alignments(matches), rules), build_result
    )


def _token_representations() -> Column:
    """Generate two rows of token hashes per text: one verbatim and one templated.

    In both rows, `values` holds the verbatim hashes and `tokens` holds the hashes to match on.
    """

    def hash_template_token(token: Column, lowered: Column) -> Column:
        is_number = ((lowered >= "0") & (lowered < ":")) | lowered.isin(NUMBER_WORDS)
        return F.xxhash64(
            F.when(is_number, "<number>")
            .when(lowered.isin(UNITS), "<unit>")
            .when(token != lowered, "<name>")
            .otherwise(lowered)
        )

    def build_representations(tokens: Column, lowered: Column) -> Column:
        def to_struct(
            is_template: bool, match_tokens: Column, values: Column
        ) -> Column:
            flag = F.lit(is_template).alias("is_template")
            return F.struct(flag, match_tokens.alias("tokens"), values.alias("values"))

        template = F.zip_with(tokens, lowered, hash_template_token)
        return let(
            F.transform(lowered, lambda token: F.xxhash64(token)),
            lambda values: F.array(
                to_struct(False, values, values), to_struct(True, template, values)
            ),
        )

    def normalize_and_hash(tokens: Column) -> Column:
        lowered = F.split(F.lower(F.concat_ws(" ", tokens)), " ")
        return let(lowered, lambda bound: build_representations(tokens, bound))

    return F.inline(
        let(
            F.regexp_extract_all(text_or_empty(), F.lit(TOKEN_PATTERN), 0),
            normalize_and_hash,
        )
    )


def _window_series(first: Column, count: Column, width: Column) -> Column:
    """Describe `count` windows of `width` tokens, starting at `first` with a stride of one."""
    return F.struct(first.alias("first"), count.alias("count"), width.alias("width"))


def _sliding_windows(width: Column) -> Column:
    """Return the series of all sliding windows of the given width over `tokens`."""
    return _window_series(F.lit(0), F.size("tokens") - width + 1, width)


def _extend_template_windows(rules: MatchRules) -> Column:
    """Extend template windows with too few fixed tokens, in either direction, to meet the minimum.

    Each result is a single-window series that spans the required fixed tokens plus any number of
    adjacent placeholders on one side. Items and documents are windowed the same way, which avoids
    scanning each document once per resulting width.
    """
    min_fixed = rules.min_fixed_tokens
    length = F.size("tokens")

    def build_windows(fixed_positions: Column) -> Column:
        def build_windows_at(idx: Column) -> Column:
            first = fixed_positions[idx]
            last = fixed_positions[idx + min_fixed - 1]
            slots_before = (
                first - F.coalesce(F.get(fixed_positions, idx - 1), F.lit(-1)) - 1
            )
            slots_after = (
                F.coalesce(F.get(fixed_positions, idx + min_fixed), length) - last - 1
            )

            def extend_window(extension: Column) -> Column:
                start = first + F.least(extension, F.lit(0))
                return _window_series(
                    start, F.lit(1), last - first + 1 + F.abs(extension)
                )

            return F.transform(F.sequence(-slots_before, slots_after), extend_window)

        windows = F.flatten(
            F.transform(
                index_range(F.size(fixed_positions) - min_fixed + 1), build_windows_at
            )
        )
        return F.filter(windows, lambda window: window["width"] > rules.window)

    fixed_positions = F.filter(
        index_range(length), lambda i: F.col("tokens")[i] == F.col("values")[i]
    )
    return F.when(
        F.col("is_template") & (min_fixed > 0), let(fixed_positions, build_windows)
    ).otherwise(F.array())


def _explode_windows(tokens_df: DataFrame, series: Column) -> DataFrame:
    """Explode an array of window series to one row per window, with `start`, `width` and `key`."""
    start, width = F.col("start"), F.col("width")
    # Use an outer generator so Spark does not infer a filter that would evaluate the series twice.
    series_df = tokens_df.withColumn("series", series).select(
        "*", F.inline_outer("series")
    )
    steps_df = series_df.withColumn("step", F.explode(index_range(F.col("count"))))
    starts_df = steps_df.withColumn("start", F.col("first") + F.col("step"))
    slices = {name: F.slice(name, start + 1, width) for name in ("tokens", "values")}
    return starts_df.withColumns(slices).withColumn(
        "key", F.xxhash64("is_template", "tokens")
    )


def _build_benchmark_index(benchmark: DataFrame, rules: MatchRules) -> DataFrame:
    """Index the benchmark windows. `slots` holds each placeholder's value, and null elsewhere."""
    items = benchmark.groupBy("text").agg(F.min("item_id").alias("item_id"))
    tokens_df = items.select(
        "item_id", F.xxhash64("text").alias("text_hash"), _token_representations()
    )
    length = F.size("tokens")
    item = F.struct("item_id", "text_hash", length.alias("length"))
    series = F.array_append(
        _extend_template_windows(rules),
        _sliding_windows(F.least(length, F.lit(rules.window))),
    )
    windows = _explode_windows(tokens_df.withColumn("item", item), series)
    slots = F.zip_with(
        "tokens", "values", lambda token, value: F.when(token != value, value)
    )
    index = windows.select(
        "key", "item", "width", F.col("start").alias("item_start"), slots.alias("slots")
    )
    return index.filter(
        F.col("width") - F.size(F.array_compact("slots")) >= rules.min_fixed_tokens
    )


def _find_window_matches(
    docs: DataFrame, index: DataFrame, rules: MatchRules
) -> DataFrame:
    """Join document windows to the index, broadcasting it if small enough to avoid a shuffle."""
    counts_by_width = dict(index.groupBy("width").count().collect())
    if (
        sum(width * count for width, count in counts_by_width.items())
        <= MAX_BROADCAST_TOKENS
    ):
        index = F.broadcast(index)
    tokens_df = docs.select(document_key().alias("doc"), "text").select(
        "doc", _token_representations()
    )
    widths = [width for width in sorted(counts_by_width) if width <= rules.window]
    series = F.transform(F.lit(widths).cast("array<int>"), _sliding_windows)
    if extended_widths := [width for width in counts_by_width if width > rules.window]:
        extended_series = F.filter(
            _extend_template_windows(rules),
            lambda window: window["width"].isin(extended_widths),
        )
        series = F.concat(series, extended_series)
    windows = _explode_windows(tokens_df, series)
    return windows.select("key", "doc", "is_template", "start", "values").join(
        index, "key"
    )


def _compute_alignments(matches: DataFrame) -> DataFrame:
    """Compute the `covered` tokens and slot consistency of each item-to-document alignment.

    `consistency` is the smaller of the two sides' distinct slot value counts divided by the number
    of distinct value pairs. It is 1 exactly when the mapping is one-to-one. Verbatim and template
    matches are grouped separately, so inconsistent slots cannot mask an adjacent verbatim match.
    """

    def count_distinct(selector: Callable[[Column, Column], Column]) -> Column:
        slot_values = F.zip_with(
            "slots", "values", lambda a, b: F.when(a.isNotNull(), selector(a, b))
        )
        return F.size(_array_union_agg(F.array_compact(slot_values)))

    item_start = F.col("item_start")
    min_distinct = F.least(
        count_distinct(lambda item_value, _: item_value),
        count_distinct(lambda _, doc_value: doc_value),
    )
    consistency = F.try_divide(min_distinct, count_distinct(F.xxhash64))
    is_changed = F.array_contains(
        F.zip_with("slots", "values", lambda a, b: a != b), True
    )
    return matches.groupBy(
        "doc", "item", "is_template", (F.col("start") - item_start).alias("shift")
    ).agg(
        _array_union_agg(F.sequence(item_start, item_start + F.col("width") - 1)).alias(
            "covered"
        ),
        F.coalesce(consistency, F.lit(1.0)).alias("consistency"),
        (F.count_if(is_changed) > 0).alias("changed"),
    )


def _aggregate_leaks(alignments: DataFrame, rules: MatchRules) -> DataFrame:
    """Combine each item's consistent alignments into leaks, since edits split a copy into parts."""
    consistent_df = alignments.filter(F.col("consistency") >= rules.min_consistency)
    items = consistent_df.groupBy("doc", "item").agg(
        F.size(_array_union_agg(F.col("covered"))).alias("covered"),
        F.bool_or("changed").alias("reparameterised"),
    )
    coverage = F.col("covered") / F.col("item.length")
    meets_threshold = (F.col("covered") >= rules.enough_tokens) | (
        coverage >= rules.enough_share
    )
    leaked_items = items.filter(meets_threshold)
    leak = F.struct("item.item_id", coverage.alias("coverage"), "reparameterised")
    return leaked_items.groupBy("doc").agg(
        F.sort_array(F.collect_list(leak)).alias("leaks")
    )


def _array_union_agg(arrays: Column) -> Column:
    return F.array_distinct(F.flatten(F.collect_list(arrays)))
