"""Compression-based toxicity scoring with two zstandard dictionaries.

One dictionary is trained on toxic documents and one on non-toxic documents. Each window of a text
is compressed with both, and the bytes the toxic dictionary saves above a threshold are the
evidence. The threshold and the mapping from evidence to probability are calibrated on labels. The
maximum single-window savings are calibrated separately, and the score is the higher probability.

Two techniques keep the signal from a few words from being diluted. First, each word is encoded as
two 8-byte hashes, one of its stem and one of the full word, so savings do not depend on word
length and an unseen form of a known word still matches on its stem. Second, each dictionary is
trained only on hashes that are discriminative for its class, not on those common to all text.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlake.llm.arrays import flatten_list_column, lengths_to_offsets, concat_ranges
from reviewlake.llm.cluster import prepare_workers, settle
from reviewlake.llm.documents import text_or_empty

SAMPLE_PER_CLASS = 10_000
# Stem by truncating to a fixed-length prefix, which is language-independent.
STEM_LETTERS = 5
CODES_PER_WORD = 2
WINDOW_WORDS = 64
# Sparse toxic content is aggregated over a passage of this many windows. That would dilute a short
# toxic span, so the highest-saving window is also scored separately.
PASSAGE_WINDOWS = 16
# Candidate thresholds for calibration, and the cap on a window's passage contribution, in bytes.
THRESHOLDS = (-4, -2, 0, 1, 2, 3, 4, 6, 8, 12)
MAX_WINDOW_EVIDENCE = 16
LEVELS_PER_DOUBLING = 6
LEVELS = 48

DICTIONARY_BYTES = 1 << 16
# Minimum frequency ratio and log-likelihood ratio for a word to be discriminative for a class.
TYPICAL_RATIO = 6
TYPICAL_EVIDENCE = 7
TYPICAL_WORDS = 2_000
# Non-toxic text may have no statistically significant words, so fall back to the top-ranked ones.
MIN_ORDINARY_WORDS = 24


@dataclass(frozen=True)
class Dictionaries:
    """The two serialized compression dictionaries, at most `DICTIONARY_BYTES` each."""

    toxic: bytes
    ordinary: bytes


@dataclass(frozen=True)
class Calibration:
    """The threshold selected from `THRESHOLDS` and its toxicity probability per evidence level.

    `window_probabilities` is the equivalent curve for the highest-saving window.
    """

    threshold: int
    probabilities: Sequence[float]
    window_probabilities: Sequence[float]

    def score(self, levels: Column) -> Column:
        """Return the higher of the two probabilities for `levels` from `with_evidence_levels`."""

        def interpolate(level: Column, probabilities: Sequence[float]) -> Column:
            curve = F.lit(list(probabilities))
            lower = F.floor(level).cast("int")
            return curve[lower] + (level - lower) * (curve[lower + 1] - curve[lower])

        return F.greatest(
            interpolate(levels[THRESHOLDS.index(self.threshold)], self.probabilities),
            interpolate(levels[len(THRESHOLDS)], self.window_probabilities),
        )


def score_toxicity(
    docs: DataFrame, labels: DataFrame, sample_per_class: int = SAMPLE_PER_CLASS
) -> DataFrame:
    """Return each input row's `doc_id` and `score`, the document-level toxicity probability.

    `labels` has `doc_id` and `toxic` (0 or 1) for the training documents. Dictionary training uses
    at most `sample_per_class` documents per class, and calibration uses all labelled documents.
    Labels with a null value or id are ignored, and conflicting labels resolve to toxic. Null and
    empty texts are scored as having no evidence. If there are no toxic labels, every score is 0.
    """
    labels_by_doc = labels.dropna(subset=["doc_id", "toxic"]).groupBy("doc_id")
    labels = settle(labels_by_doc.agg((F.max("toxic") > 0).alias("toxic")))
    dictionaries = train_dictionaries(docs, labels, sample_per_class)
    features = settle(
        with_evidence_levels(docs, dictionaries).select("doc_id", "levels")
    )
    calibration = calibrate(features.join(labels, "doc_id"))
    return features.select("doc_id", calibration.score(F.col("levels")).alias("score"))


def train_dictionaries(
    docs: DataFrame, labels: DataFrame, sample_per_class: int
) -> Dictionaries:
    """Train both dictionaries on a sample of the documents that have a boolean `toxic` label."""
    toxic, non_toxic = (
        labels.filter(condition).orderBy(F.xxhash64("doc_id")).limit(sample_per_class)
        for condition in ("toxic", "NOT toxic")
    )
    sample = docs.select("doc_id", "text").join(
        F.broadcast(toxic.union(non_toxic)), "doc_id"
    )
    tokenized = sample.select("toxic", _tokenize().alias("words"))
    # Exact and most near duplicates share their smallest bigram hashes and must count only once.
    bigrams = F.zip_with(
        "words", F.slice("words", 2, F.size("words")), lambda a, b: F.xxhash64(a, b)
    )
    signature = F.slice(F.sort_array(F.array_distinct(bigrams)), 1, 2).alias("family")
    # Within a document, count each word once and each stem once per distinct word form.
    words = F.max(_encode_words(F.array_distinct("words"))).alias("words")
    examples = settle(tokenized.groupBy("toxic", signature).agg(words).drop("family"))
    vocabularies = _select_discriminative_words(examples)
    return Dictionaries(
        toxic=_train_dictionary(examples.filter("toxic"), vocabularies[True]),
        ordinary=_train_dictionary(examples.filter("NOT toxic"), vocabularies[False]),
    )


def with_evidence_levels(docs: DataFrame, dictionaries: Dictionaries) -> DataFrame:
    """Add `levels`, an array of evidence values on a scale of 0 to `LEVELS`.

    It holds the maximum passage level for each of `THRESHOLDS`, then the maximum window level.
    """
    prepare_workers(docs.sparkSession)

    @F.arrow_udf("array<float>")
    def compute_levels(word_hashes: pa.Array) -> pa.Array:
        windows, offsets = _build_window_matrix(*flatten_list_column(word_hashes))
        savings = _compressed_sizes(windows, dictionaries.ordinary) - _compressed_sizes(
            windows, dictionaries.toxic
        )
        evidence = _max_passage_savings(savings, offsets)
        levels = np.minimum(LEVELS_PER_DOUBLING * np.log2(1 + 8 * evidence), LEVELS - 1)
        # Savings cannot exceed the window's size in bytes, so this scale needs no clipping.
        log_scale = (LEVELS - 1) / np.log1p(windows.shape[1] * windows.itemsize)
        levels = np.column_stack(
            [levels, log_scale * np.log1p(_max_window_savings(savings, offsets))]
        )
        level_offsets = levels.shape[1] * np.arange(len(offsets))
        return pa.ListArray.from_arrays(
            level_offsets, levels.astype(np.float32).ravel()
        )

    return docs.withColumn("levels", compute_levels(_encode_words(_tokenize())))


def calibrate(labelled_docs: DataFrame) -> Calibration:
    """Fit an isotonic regression of `toxic` on `levels` per threshold and select the best.

    The maximum window level gets a separate curve. Rows are counted per threshold and level in
    Spark, so the fit runs on a fixed-size table.
    """
    levels = labelled_docs.select(
        "toxic", F.posexplode("levels").alias("threshold", "level")
    )
    bins = levels.groupBy("threshold", F.round("level").cast("int"))
    toxic, total = np.zeros((2, len(THRESHOLDS) + 1, LEVELS + 1))
    for threshold, level, *counts in bins.agg(
        F.count_if("toxic"), F.count("*")
    ).collect():
        toxic[threshold, level], total[threshold, level] = counts
    curves = np.array(
        [_fit_isotonic_regression(*counts) for counts in zip(toxic, total)]
    )
    squared_errors = (toxic * (1 - curves) ** 2 + (total - toxic) * curves**2).sum(
        axis=1
    )
    best_index = squared_errors[:-1].argmin()
    return Calibration(
        THRESHOLDS[best_index], curves[best_index].tolist(), curves[-1].tolist()
    )


def _tokenize() -> Column:
    return F.regexp_extract_all(
        F.lower(text_or_empty()), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0
    )


def _encode_words(words: Column) -> Column:
    def encode_word(word: Column) -> Column:
        stem = F.substring(word, 1, STEM_LETTERS)
        return F.array(F.bitwise_not(F.xxhash64(stem)), F.xxhash64(word))

    return F.flatten(F.transform(words, encode_word))


def _select_discriminative_words(examples: DataFrame) -> dict[bool, list[int]]:
    """Select the most overrepresented words in each class, by a G-test on document frequency."""
    by_word = examples.select("toxic", F.explode("words").alias("word")).groupBy("word")
    counts = settle(
        by_word.agg(F.count_if("toxic").alias("toxic"), F.count("*").alias("all"))
    )
    toxic_prior = counts.agg(F.try_divide(F.sum("toxic"), F.sum("all"))).first()[0]

    def select_words(
        class_count: Column, prior: float, min_words: int = 0
    ) -> list[int]:
        def g_test_term(count: Column, expected_rate: float) -> Column:
            return F.zeroifnull(count * F.log(count / F.col("all") / expected_rate))

        other_count = F.col("all") - class_count
        evidence = (
            g_test_term(class_count, prior) + g_test_term(other_count, 1 - prior)
        ).alias("evidence")
        candidates = counts.filter(
            class_count / prior >= TYPICAL_RATIO * other_count / (1 - prior)
        )
        ranked = candidates.select("word", evidence).orderBy(F.desc("evidence"), "word")
        return [
            row.word
            for rank, row in enumerate(ranked.take(TYPICAL_WORDS))
            if row.evidence >= TYPICAL_EVIDENCE or rank < min_words
        ]

    if toxic_prior in (None, 0, 1):
        return {True: [], False: []}
    return {
        True: select_words(F.col("toxic"), toxic_prior),
        False: select_words(
            F.col("all") - F.col("toxic"), 1 - toxic_prior, MIN_ORDINARY_WORDS
        ),
    }


def _train_dictionary(examples: DataFrame, vocabulary: list[int]) -> bytes:
    """Train a dictionary on the examples' in-vocabulary words, covering all of `vocabulary`.

    The trainer stops early when consecutive examples add nothing new, so it misses words from rare
    topics and languages. These are appended afterwards. If there is too little data to train on,
    the serialized vocabulary is used as the dictionary.
    """

    def serialize(words: list[int]) -> bytes:
        return np.array([-1, *words, -1], "<i8").tobytes()

    vocabulary_col = F.from_json(F.lit(str(vocabulary)), "array<long>")
    filtered = examples.select(
        F.array_intersect("words", vocabulary_col).alias("words")
    ).distinct()
    rows = sorted(filtered.filter(F.size("words") > 0).collect())
    samples = [np.array(row.words, "<i8").tobytes() for row in rows]
    try:
        options = {"k": 64, "d": 8, "steps": 1, "split_point": 1.0}
        available_bytes = DICTIONARY_BYTES - len(serialize(vocabulary))
        dictionary = zstandard.train_dictionary(
            available_bytes, samples, **options
        ).as_bytes()
    except zstandard.ZstdError:
        return serialize(vocabulary)
    missing = [
        word for word in vocabulary if np.array(word, "<i8").tobytes() not in dictionary
    ]
    return dictionary + serialize(missing) if missing else dictionary


def _build_window_matrix(
    word_hashes: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a matrix with one row per window, and the row offsets of each text.

    The last window is padded with non-matching hashes so that all windows are comparable. Padding
    also replaces duplicates within a window, which the two dictionaries' entropy tables would
    encode at different costs regardless of content. Each window ends in zeros because a barely
    compressible one would be stored uncompressed, hiding its savings.
    """
    lengths = np.diff(offsets)
    width = CODES_PER_WORD * WINDOW_WORDS
    window_offsets = lengths_to_offsets(-(-lengths // width))
    padding = np.random.default_rng(0).integers(1 << 63, size=width)
    windows = np.tile(padding, (window_offsets[-1], 1))
    windows[np.divmod(concat_ranges(window_offsets[:-1] * width, lengths), width)] = (
        word_hashes
    )
    order = windows.argsort(axis=1, kind="stable")
    sorted_hashes = np.take_along_axis(windows, order, axis=1)
    rows, ranks = (sorted_hashes[:, 1:] == sorted_hashes[:, :-1]).nonzero()
    duplicate_positions = order[rows, ranks + 1]
    windows[rows, duplicate_positions] = padding[duplicate_positions]
    return np.pad(windows, ((0, 0), (0, 6))), window_offsets


def _compressed_sizes(windows: np.ndarray, dictionary: bytes) -> np.ndarray:
    zstd_dict = zstandard.ZstdCompressionDict(dictionary)
    compress = zstandard.ZstdCompressor(
        dict_data=zstd_dict, write_dict_id=False
    ).compress
    return np.fromiter(map(len, map(compress, windows)), np.int64, len(windows))


def _max_passage_savings(savings: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the highest mean excess savings of any passage, per text and threshold.

    The mean is smoothed with one neutral window so that a single word cannot dominate a short text.
    """
    excess = np.clip(savings[:, None] - np.array(THRESHOLDS), 0, MAX_WINDOW_EVIDENCE)
    prefix_sums = np.pad(excess.cumsum(axis=0), ((1, 0), (0, 0)))
    counts = np.diff(offsets)
    ends = np.minimum(
        np.arange(len(savings)) + PASSAGE_WINDOWS, offsets[1:].repeat(counts)
    )
    max_sums = np.zeros((len(counts), len(THRESHOLDS)))
    np.maximum.at(
        max_sums,
        np.arange(len(counts)).repeat(counts),
        prefix_sums[ends] - prefix_sums[:-1],
    )
    return max_sums / (np.minimum(counts, PASSAGE_WINDOWS) + 1)[:, None]


def _max_window_savings(savings: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return each text's maximum single-window savings, or 0 if none is positive."""
    counts = np.diff(offsets)
    max_savings = np.zeros(len(counts), savings.dtype)
    np.maximum.at(max_savings, np.arange(len(counts)).repeat(counts), savings)
    return max_savings


def _fit_isotonic_regression(toxic: np.ndarray, total: np.ndarray) -> np.ndarray:
    """Fit a non-decreasing toxicity rate per level with the pool adjacent violators algorithm.

    Equal rates are not pooled, or the curve would start to rise at levels with no toxic examples.
    """
    pools = []
    for level in total.nonzero()[0]:
        pools.append(np.array([toxic[level], total[level], level * total[level]]))
        while (
            len(pools) > 1 and pools[-2][0] * pools[-1][1] > pools[-1][0] * pools[-2][1]
        ):
            pools.append(pools.pop() + pools.pop())
    if not pools:
        return np.zeros(len(total))
    pooled_toxic, pooled_total, level_sums = np.transpose(pools)
    return np.interp(
        np.arange(len(total)), level_sums / pooled_total, pooled_toxic / pooled_total
    )
