"""Deduplicate lines and runs of consecutive lines across a corpus.

Every line is fingerprinted, as in winnowing with a window size of one, so no duplicate is too short
to detect. Matches are extended in both directions and then filtered by size. Matching shuffles only
hashes; the texts themselves are shuffled at most once, to remove the duplicate lines.
"""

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

# A duplicate with this many lines, characters or occurrences is unlikely to be coincidental.
MIN_RUN = 3
MIN_CHARS = 20
MIN_COPIES = 5
# Lines up to this length, such as `}` or `---`, count as formatting however often they occur.
LAYOUT_CHARS = 3
_TRIM_CHARS = " \t\r\x0b\x0c"


def dedup_lines(docs: DataFrame, min_run: int | None = None) -> DataFrame:
    """Add `deduped_text`, `n_lines`, `n_removed_lines` and `removed_runs` columns.

    A line is removed if it belongs to a run of one or more lines that also starts earlier, in the
    same document or a previous one, and has at least `MIN_CHARS` characters or `MIN_RUN` lines.
    Later occurrences of a shorter line are also removed if it occurs at least `MIN_COPIES` times
    and is longer than `LAYOUT_CHARS`. If `min_run` is set, that line count is the only threshold;
    `min_run=1` removes every duplicate line.

    Lines are trimmed before being compared and measured. Blank lines neither count towards a run
    nor interrupt it, and are removed only inside a removed run. `removed_runs` holds the zero-based
    `first` and `last` line numbers of each maximal removed run.

    Null or empty text yields an empty string. Identical rows are not matched against each other.
    """
    if min_run is not None and min_run < 1:
        raise ValueError("A run has at least one line")
    fingerprints = settle(_fingerprint_lines(docs, min_run))
    candidate_runs = settle(
        _extend_matches(_find_duplicate_fingerprints(fingerprints), min_run)
    )
    duplicates = (
        _find_duplicate_runs(candidate_runs)
        .groupBy("doc")
        .agg(F.collect_set("position").alias("positions"))
    )

    def remove_duplicates(doc_duplicates: Column) -> Column:
        positions = F.sort_array(F.coalesce(doc_duplicates["positions"], F.array()))
        return let(
            _split_lines(),
            lambda lines: _remove_runs(lines, _merge_adjacent_runs(lines, positions)),
        )

    return join_document_results(docs, duplicates, remove_duplicates)


def _min_occurrences(n_lines: Column, n_chars: Column, min_run: int | None) -> Column:
    """Return the occurrences required to deduplicate a run of this size, or null if it is exempt."""
    if min_run is not None:
        return F.when(n_lines >= min_run, 2)
    is_large = (n_lines >= MIN_RUN) | (n_chars >= MIN_CHARS)
    return F.when(is_large, 2).when(
        (n_lines == 1) & (n_chars > LAYOUT_CHARS), MIN_COPIES
    )


def _fingerprint_lines(docs: DataFrame, min_run: int | None) -> DataFrame:
    """Return each line's hash and length, plus its neighbours' if it is too short to match alone."""

    def hash_with_length(line: Column) -> Column:
        return F.struct(F.xxhash64(line).alias("hash"), F.length(line).alias("chars"))

    def with_neighbours(lines: Column) -> Column:
        def build_record(line: Column, position: Column) -> Column:
            is_long_enough = _min_occurrences(F.lit(1), line["chars"], min_run) == 2
            context_size = F.when(is_long_enough, 0).otherwise((min_run or MIN_RUN) - 1)
            n_before = F.least(position, context_size)
            return F.struct(
                position.alias("position"),
                line["hash"].alias("fingerprint"),
                line["chars"].alias("chars"),
                F.slice(lines, position - n_before + 1, n_before).alias("before"),
                F.slice(lines, position + 2, context_size).alias("after"),
            )

        return F.transform(lines, build_record)

    non_blank_lines = F.array_remove(F.transform(_split_lines(), _trim_line), "")
    keyed_docs = docs.select(document_key().alias("doc"), "text")
    return keyed_docs.select(
        "doc",
        F.inline(let(F.transform(non_blank_lines, hash_with_length), with_neighbours)),
    )


def _find_duplicate_fingerprints(fingerprints: DataFrame) -> DataFrame:
    """Return the rows whose fingerprint occurs more than once."""
    duplicate_keys = (
        fingerprints.groupBy("fingerprint")
        .count()
        .filter("count > 1")
        .select("fingerprint")
    )
    return fingerprints.join(settle(duplicate_keys), "fingerprint", "left_semi")


def _extend_matches(matches: DataFrame, min_run: int | None) -> DataFrame:
    """Extend each match backwards and forwards into every candidate run that could remove its line.

    Positions that still match share an `extension` hash; `needed` is the occurrence threshold.
    Extending all positions of a fingerprint at once, rather than pairwise, keeps the cost linear
    for a line shared by millions of documents. Longer matches are chains of these runs.
    """
    n_before, n_after, before, after = map(F.col, ("back", "ahead", "before", "after"))
    extensions = matches.withColumn(
        "back", F.explode(index_range(F.size(before) + 1))
    ).withColumn(
        "ahead",
        F.explode(
            index_range(F.least(F.size(after) + 1, (min_run or MIN_RUN) - n_before))
        ),
    )
    context = F.concat(
        F.slice(before, F.size(before) - n_before + 1, n_before),
        F.slice(after, 1, n_after),
    )
    n_chars = F.aggregate(
        context, F.col("chars"), lambda acc, line: acc + line["chars"]
    )
    min_occurrences = _min_occurrences(n_before + 1 + n_after, n_chars, min_run)
    return extensions.filter(min_occurrences.isNotNull()).select(
        "doc",
        "position",
        "fingerprint",
        F.xxhash64(n_before, context["hash"]).alias("extension"),
        min_occurrences.alias("needed"),
    )


def _find_duplicate_runs(candidate_runs: DataFrame) -> DataFrame:
    """Return the runs that meet their occurrence threshold, excluding each first occurrence."""
    join_keys = ["fingerprint", "extension"]
    location = F.struct("doc", "position")
    run_stats = candidate_runs.groupBy(*join_keys, "needed").agg(
        F.min(location).alias("first"), F.count_distinct(location).alias("copies")
    )
    first_occurrences = run_stats.filter("copies >= needed").select(*join_keys, "first")
    return candidate_runs.join(settle(first_occurrences), join_keys).filter(
        location != F.col("first")
    )


def _merge_adjacent_runs(lines: Column, removed_positions: Column) -> Column:
    """Merge consecutive positions into runs, bounded by line numbers that count blank lines too."""

    def merge(inputs: Column) -> Column:
        positions = inputs["deleted"]
        line_numbers = inputs["numbers"]

        def is_boundary(gap: Column) -> Column:
            return F.coalesce(gap > 1, F.lit(True))

        def build_run(first: Column, last: Column) -> Column:
            return F.struct(
                line_numbers[first].alias("first"), line_numbers[last].alias("last")
            )

        run_starts = F.filter(
            positions, lambda pos, index: is_boundary(pos - F.get(positions, index - 1))
        )
        run_ends = F.filter(
            positions, lambda pos, index: is_boundary(F.get(positions, index + 1) - pos)
        )
        return F.zip_with(run_starts, run_ends, build_run)

    line_numbers = F.filter(
        index_range(F.size(lines)), lambda index: _trim_line(lines[index]) != ""
    )
    return let(
        F.struct(removed_positions.alias("deleted"), line_numbers.alias("numbers")),
        merge,
    )


def _remove_runs(lines: Column, removed_runs: Column) -> Column:
    def build_result(runs: Column) -> Column:
        def gap_before(index: Column) -> Column:
            start = F.coalesce(F.get(runs, index - 1)["last"] + 1, F.lit(0))
            end = F.coalesce(F.get(runs, index)["first"], F.size(lines))
            return F.slice(lines, start + 1, end - start)

        retained_lines = F.flatten(
            F.transform(index_range(F.size(runs) + 1), gap_before)
        )
        n_removed = F.aggregate(
            runs, F.lit(0), lambda acc, run: acc + run["last"] - run["first"] + 1
        )
        return F.struct(
            F.size(lines).cast("long").alias("n_lines"),
            n_removed.cast("long").alias("n_removed_lines"),
            runs.alias("removed_runs"),
            F.array_join(retained_lines, "\n").alias("deduped_text"),
        )

    return let(removed_runs, build_result)


def _split_lines() -> Column:
    return F.split(text_or_empty(), "\n")


def _trim_line(line: Column) -> Column:
    return F.btrim(line, F.lit(_TRIM_CHARS))
