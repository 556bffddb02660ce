"""Quality filtering of documents whose statistics are outliers for their language and source.

Fixed thresholds suit only one kind of text. Instead, a baseline is fitted per language and source
with an estimator that is robust to low-quality documents, and outliers are rejected by Mahalanobis
distance. Only built-in functions are used, and texts are read once and never shuffled.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airshed.functions.columns import ColumnOrName
from airshed.llm.documents import (
    WORD_PATTERN,
    let,
    split_lines,
    null_to_empty,
    materialize_with_cleanup,
    words,
)
from airshed.llm.robust import (
    chi_square_quantile,
    fit_mcd,
    squared_mahalanobis_distance,
)
from airshed.operators.joins import join_dimension

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
CONFIDENCE_LEVEL = 0.999
MIN_COHORT_SIZE = 50

SYMBOL_PATTERN = "[#*$%&|<>]"
WINDOW_WORDS = 3

# Maps each feature expression to its minimum standard deviation; smaller differences are noise.
# Square roots stabilize the variance of rates. Adding one line smooths the rate for short texts.
FEATURES = {
    "ln(word_chars / n_words)": 0.05,
    "sqrt(n_symbols / n_words)": 0.1,
    "sqrt(n_dup_lines / (n_lines + 1))": 0.15,
    "sqrt(n_repeat_words / n_words)": 0.15,
}


def compute_text_statistics(text: ColumnOrName) -> Column:
    """Return a struct of word, symbol and line counts for the text.

    The fields are ``n_words``, ``word_chars`` (code points in words), ``n_symbols``, ``n_lines``
    (lines containing a word), ``n_dup_lines`` (those that duplicate an earlier line) and
    ``n_repeat_words`` (words covered by a trigram that occurs more than once in the text).
    """

    def build_counts(tokens: Column, lines: Column) -> Column:
        counts = {
            "n_words": F.size(tokens),
            "word_chars": F.length(F.concat_ws("", tokens)),
            "n_symbols": F.regexp_count(null_to_empty(text), F.lit(SYMBOL_PATTERN)),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(tokens),
            "n_lines": F.size(lines),
        }
        return F.struct(
            *(value.cast("long").alias(name) for name, value in counts.items())
        )

    nonblank_lines = F.filter(split_lines(text), lambda line: line.rlike(WORD_PATTERN))
    return let(
        words(text),
        lambda tokens: let(nonblank_lines, lambda lines: build_counts(tokens, lines)),
    )


def evaluate_quality(
    docs: DataFrame,
    by: Sequence[str] = ("lang", "source"),
    min_words: int = MIN_WORDS,
    max_repeat_percent: int = MAX_REPEAT_PERCENT,
    confidence_level: float = CONFIDENCE_LEVEL,
    min_cohort_size: int = MIN_COHORT_SIZE,
) -> DataFrame:
    """Return each row's ``doc_id``, statistics, ``base_failed``, ``distance`` and ``kept``.

    A text fails the base rules if it is too short or too repetitive; null and empty texts always
    fail. Other texts are kept if their squared ``distance`` is within the chi-square quantile at
    ``confidence_level``.

    Baselines are fitted to the distinct texts that pass the base rules, so duplicates cannot bias
    them. Null is a regular grouping value in ``by``. A cohort with fewer than ``min_cohort_size``
    such texts falls back to the next coarser one: its language, then the whole corpus. If that is
    also too small, the distance is null and only the base rules apply. Empty input returns no rows,
    and extra columns are ignored.
    """
    key_cols = F.struct(F.lit(0), *by).alias("cell"), F.xxhash64("text").alias(
        "content"
    )
    stats = materialize_with_cleanup(
        docs.select(
            "doc_id", *key_cols, F.inline(F.array(compute_text_statistics("text")))
        )
    )
    n_words = F.col("n_words")
    too_repetitive = 100 * F.col("n_repeat_words") > max_repeat_percent * n_words
    base_failed = (n_words < max(min_words, 1)) | too_repetitive
    feature_vector = F.when(~base_failed, F.array(*map(F.expr, FEATURES)))
    df = stats.withColumns({"base_failed": base_failed, "x": feature_vector})

    cohort_keys = [_build_cohort_key(by, depth) for depth in range(len(by), -1, -1)]
    deduplicated = materialize_with_cleanup(
        df.filter(~base_failed)
        .select("cell", "content", "x")
        .distinct()
        .drop("content")
    )
    points = deduplicated.select(F.explode(F.array(*cohort_keys)).alias("cohort"), "x")
    baselines = fit_mcd(points, list(FEATURES.values()), min_cohort_size)

    df = df.withColumn("distance", F.lit(None).cast("double"))
    for cohort_key in cohort_keys:
        joined = join_dimension(
            df.withColumn("cohort", cohort_key),
            baselines,
            ["cohort"],
            ["doc_id", "content"],
        )
        distance = F.coalesce(
            "distance", F.round(squared_mahalanobis_distance(len(FEATURES)), 6)
        )
        df = joined.withColumn("distance", distance).select(df.columns)
    is_outlier = F.col("distance") > chi_square_quantile(
        confidence_level, len(FEATURES)
    )
    is_accepted = ~F.col("base_failed") & ~F.coalesce(is_outlier, F.lit(False))
    return df.withColumn("kept", is_accepted).drop("cell", "content", "x")


def _build_cohort_key(by: Sequence[str], depth: int) -> Column:
    """Hash the first ``depth`` grouping columns into a cohort key."""
    key = F.xxhash64(
        F.lit(depth), *(F.xxhash64(F.col("cell")[name]) for name in by[:depth])
    )
    # The corpus-level key would otherwise be a constant, on which Spark cannot plan a hash join.
    return F.when(F.col("cell").isNotNull(), key)


def _count_repeated_words(tokens: Column) -> Column:
    """Count words in repeated n-grams, sorting by numeric hash and then only matches by text."""

    def get_ngram(start: Column) -> list[Column]:
        return [tokens[start + offset] for offset in range(WINDOW_WORDS)]

    def unpack_ngram(packed_key: Column) -> Column:
        start = packed_key.bitwiseAND(2**32 - 1).cast("int")
        return F.struct(
            F.concat_ws(" ", *get_ngram(start)).alias("words"), start.alias("start")
        )

    starts = F.sequence(F.lit(0), F.size(tokens) - WINDOW_WORDS)
    packed_keys = F.transform(
        starts, lambda start: F.shiftleft(F.xxhash64(*get_ngram(start)), 32) + start
    )
    candidates = _find_duplicates_by_key(
        packed_keys, lambda packed_key: F.shiftright(packed_key, 32)
    )
    duplicates = _find_duplicates_by_key(
        F.transform(candidates, unpack_ngram), lambda ngram: ngram["words"]
    )
    positions = F.transform(
        duplicates["start"], lambda start: F.sequence(start, start + WINDOW_WORDS - 1)
    )
    n_repeated = F.size(F.array_distinct(F.flatten(positions)))
    return F.when(F.size(tokens) > WINDOW_WORDS, n_repeated).otherwise(0)


def _find_duplicates_by_key(values: Column, key: Callable[[Column], Column]) -> Column:
    """Return all values with a non-unique ``key``. Sorting the values must order them by key."""

    def filter_duplicates(sorted_values: Column) -> Column:
        def is_duplicate(value: Column, i: Column) -> Column:
            left = F.get(sorted_values, i - 1)
            right = F.get(sorted_values, i + 1)
            return (key(value) == key(left)) | (key(value) == key(right))

        return F.filter(sorted_values, is_duplicate)

    return let(F.sort_array(values), filter_duplicates)
