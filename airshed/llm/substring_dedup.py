"""Substring deduplication: remove long passages seen in earlier documents, using seed-and-extend.

1. Winnowing (Schleimer, Wilkerson and Aiken, 2003) selects an anchor in each ``min_words`` window:
   the n-gram of ``anchor_words`` words with the lowest hash. Identical windows select the same
   anchor, and adjacent windows usually do, so only about one position in sixteen is shuffled.
2. An anchor that occurs in at least two documents is a seed. Context is fetched only for seeds.
3. Each seed is joined to its anchor's first occurrence and extended word by word in both
   directions. A passage in n documents therefore needs O(n) comparisons instead of O(n^2).
4. Two later documents may share more with each other than with the first. The few windows not
   covered by an extension are therefore compared with each other by hash, which makes the result
   exact.
5. Overlapping matches are merged into maximal repeats.

Every join has a pre-aggregated, materialized side with one row per key, so adaptive query execution
can split the skewed partitions that frequent anchors cause on the other side.
"""

import re
from collections.abc import Iterator
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airshed.llm.batches import (
    iter_chunk_slices,
    map_texts,
    find_run_starts,
    splitmix64,
    hash_tokens,
    encode_utf8,
)
from airshed.llm.documents import (
    DOC_KEY,
    build_key_columns,
    materialize_with_cleanup,
    get_unused_column_name,
    join_doc_results,
)

MIN_WORDS = 50
ANCHOR_WORDS = 20

_ROWS_PER_BATCH = 20_000

# The windows that select an anchor cover ``n_before`` words before it and ``n_after`` after it.
_OCCURRENCE_COLUMNS = ("anchor", "position", "n_before", "n_after")
_ANCHOR_SCHEMA = ", ".join(
    f"{name} BIGINT" for name in (*DOC_KEY, *_OCCURRENCE_COLUMNS)
)
_SEED_SCHEMA = f"{_ANCHOR_SCHEMA}, is_first BOOLEAN, before BINARY, after BINARY"


def find_repeated_spans(
    docs: DataFrame, min_words: int = MIN_WORDS, anchor_words: int = ANCHOR_WORDS
) -> DataFrame:
    """Return ``DOC_KEY`` and ``spans`` for each document that repeats text from an earlier one.

    A word is in a span if it is covered by a window of ``min_words`` words that also occurs in a
    document with a smaller id. Spans are zero-based, half-open word ranges ``[start, end)``.
    ``anchor_words`` affects performance only, not the result.
    """
    if not 0 < anchor_words <= min_words:
        raise ValueError("An anchor must have between 1 and min_words words.")
    winnow = partial(_winnow_batches, min_words=min_words, anchor_words=anchor_words)
    texts = docs.select(*build_key_columns(), encode_utf8("text").alias("text"))
    seeds = materialize_with_cleanup(
        _find_seeds(
            docs,
            materialize_with_cleanup(texts.mapInArrow(winnow, _ANCHOR_SCHEMA)),
            anchor_words,
        )
    )
    extended = materialize_with_cleanup(_extend_seeds(seeds, min_words, anchor_words))

    matches = extended.filter("repeats").select(*DOC_KEY, "start", "end")
    windows = extended.select(*DOC_KEY, F.inline("unreached"))
    doc_ranges = windows.groupBy("digest").agg(
        F.min("doc").alias("first"), F.max("doc").alias("last")
    )
    shared_digests = materialize_with_cleanup(
        doc_ranges.filter(F.col("first") < F.col("last")).drop("last")
    )
    duplicate_windows = windows.join(shared_digests, "digest").filter(
        F.col("doc") > F.col("first")
    )
    return _merged(
        matches.union(
            duplicate_windows.select(*DOC_KEY, "start", F.col("start") + min_words)
        )
    )


def drop_repeated_passages(
    docs: DataFrame,
    min_words: int = MIN_WORDS,
    anchor_words: int = ANCHOR_WORDS,
    spans_as: str | None = None,
) -> DataFrame:
    """Remove the spans from :func:`find_repeated_spans` in ``text``, keeping all rows and columns.

    Each word is removed with its trailing whitespace; other whitespace is preserved. ``spans_as``
    names an optional output column for the spans. Null, empty and short texts are unchanged. Null
    ids sort last. Rows with the same id, even identical rows, are not matched against each other.
    """
    temp_col = get_unused_column_name(docs, "_repeats")
    joined = join_doc_results(
        docs,
        materialize_with_cleanup(find_repeated_spans(docs, min_words, anchor_words)),
        temp_col,
    )
    spans = F.col(temp_col)["spans"]
    deduped_text = map_texts(
        _remove_spans, "binary", F.when(spans.isNotNull(), F.col("text")), spans
    )
    updates = {"text": F.coalesce(deduped_text.cast("string"), "text")}
    if spans_as:
        updates[spans_as] = F.coalesce(spans, F.array())
    return joined.withColumns(updates).drop(temp_col)


def _winnow_batches(
    batches: Iterator[pa.RecordBatch], min_words: int, anchor_words: int
) -> Iterator[pa.RecordBatch]:
    multipliers = splitmix64(np.arange(anchor_words, dtype=np.uint64)) | np.uint64(1)
    for batch in batches:
        for chunk in iter_chunk_slices(batch["text"]):
            anchors = [
                _winnow(text, min_words, multipliers)
                for text in batch["text"][chunk].to_pylist()
            ]
            row_indices = np.repeat(
                np.arange(chunk.start, chunk.stop),
                [doc_anchors.shape[1] for doc_anchors in anchors],
            )
            keys = batch.select(DOC_KEY).take(row_indices).columns
            yield pa.record_batch(
                [*keys, *np.hstack(anchors)], names=[*DOC_KEY, *_OCCURRENCE_COLUMNS]
            )


def _winnow(text: bytes, min_words: int, multipliers: np.ndarray) -> np.ndarray:
    """Return one column of ``_OCCURRENCE_COLUMNS`` values per anchor. Ties select the leftmost."""
    hashes = hash_tokens(text.split())
    if len(hashes) < min_words:
        return np.zeros((len(_OCCURRENCE_COLUMNS), 0), np.int64)
    context_words = min_words - len(multipliers)
    ngram_hashes = np.correlate(hashes, multipliers).view(np.int64)
    windows = sliding_window_view(ngram_hashes, context_words + 1)
    chunks = (
        windows[start : start + _ROWS_PER_BATCH]
        for start in range(0, len(windows), _ROWS_PER_BATCH)
    )
    min_positions = np.concatenate(
        [chunk.argmin(axis=1) for chunk in chunks]
    ) + np.arange(len(windows))
    first_window = find_run_starts(min_positions)
    last_window = np.append(first_window[1:], len(windows)) - 1
    positions = min_positions[first_window]
    return np.stack(
        [
            ngram_hashes[positions],
            positions,
            positions - first_window,
            last_window + context_words - positions,
        ]
    )


def _find_seeds(docs: DataFrame, anchors: DataFrame, anchor_words: int) -> DataFrame:
    """Find occurrences of shared anchors with their ``before`` (reversed) and ``after`` context."""
    occurrence = F.struct(*DOC_KEY, "position")
    doc_ranges = anchors.groupBy("anchor").agg(
        F.min(occurrence).alias("first"), F.max("doc").alias("last")
    )
    shared_anchors = materialize_with_cleanup(
        doc_ranges.filter(F.col("first.doc") < F.col("last")).drop("last")
    )
    seed = F.struct(
        *_OCCURRENCE_COLUMNS, (occurrence == F.col("first")).alias("is_first")
    )
    seeds_by_doc = (
        anchors.join(shared_anchors, "anchor")
        .groupBy(*DOC_KEY)
        .agg(F.collect_set(seed).alias("seeds"))
    )
    texts = join_doc_results(
        docs,
        materialize_with_cleanup(seeds_by_doc),
        "wanted",
        "inner",
        one_per_key=True,
    )
    return texts.select(
        *build_key_columns(), encode_utf8("text").alias("text"), "wanted.seeds"
    ).mapInArrow(
        partial(_extract_anchor_context, anchor_words=anchor_words), _SEED_SCHEMA
    )


def _extract_anchor_context(
    batches: Iterator[pa.RecordBatch], anchor_words: int
) -> Iterator[pa.RecordBatch]:
    def iter_seed_rows() -> Iterator[tuple]:
        for batch in batches:
            for doc, content, text, seeds in zip(*batch.columns):
                key = (doc.as_py(), content.as_py())
                words = text.as_py().split()
                for seed in zip(
                    *(field.to_pylist() for field in seeds.values.flatten())
                ):
                    _, position, n_before, n_after, _ = seed
                    before = reversed(words[position - n_before : position])
                    after = words[
                        position + anchor_words : position + anchor_words + n_after
                    ]
                    yield *key, *seed, b" ".join(before), b" ".join(after)

    rows = iter_seed_rows()
    names = [*DOC_KEY, *_OCCURRENCE_COLUMNS, "is_first", "before", "after"]
    while batch_rows := list(islice(rows, _ROWS_PER_BATCH)):
        yield pa.record_batch(
            [pa.array(values) for values in zip(*batch_rows)], names=names
        )


def _extend_seeds(seeds: DataFrame, min_words: int, anchor_words: int) -> DataFrame:
    """Extend each seed against its first occurrence, listing uncovered windows in ``unreached``."""
    first_occurrences = seeds.filter("is_first").select(
        "anchor", F.struct("doc", "before", "after").alias("first")
    )
    match_lengths = {
        "left": _count_matching_words("before"),
        "right": _count_matching_words("after"),
    }
    pairs = (
        seeds.filter(~F.col("is_first"))
        .join(first_occurrences, "anchor")
        .withColumns(match_lengths)
    )

    # Identify each window by the anchor's word offset within it.
    context_words = min_words - anchor_words
    left = F.col("left")
    right = F.col("right")
    offsets = F.sequence(context_words - F.col("n_after"), F.col("n_before"))
    uncovered_offsets = F.filter(
        offsets, lambda offset: (offset > left) | (context_words - offset > right)
    )

    def hash_window(offset: Column) -> Column:
        context = _take_first_words("before", offset), _take_first_words(
            "after", context_words - offset
        )
        digest = F.unhex(F.sha2(F.concat_ws("\n", "anchor", *context), 256))
        start = F.col("position") - offset
        return F.struct(
            F.substring(digest, 1, 16).alias("digest"), start.alias("start")
        )

    return pairs.select(
        *DOC_KEY,
        (F.col("position") - left).alias("start"),
        (F.col("position") + anchor_words + right).alias("end"),
        ((left + right >= context_words) & (F.col("doc") > F.col("first.doc"))).alias(
            "repeats"
        ),
        F.transform(uncovered_offsets, hash_window).alias("unreached"),
    )


def _count_matching_words(side: str) -> Column:
    current = F.col(side).cast("string")
    first = F.col("first")[side].cast("string")
    word_matches = F.zip_with(
        F.split(current, " "), F.split(first, " "), lambda a, b: a.eqNullSafe(b)
    )
    return F.when(current == first, F.col(f"n_{side}")).otherwise(
        F.array_position(word_matches, False) - 1
    )


def _take_first_words(side: str, n_words: Column) -> Column:
    return F.call_function(
        "substring_index", F.col(side).cast("string"), F.lit(" "), n_words
    )


def _merged(matches: DataFrame) -> DataFrame:
    """Merge overlapping spans by sorting starts and ends independently and splitting at gaps."""
    matches_by_doc = matches.groupBy(*DOC_KEY).agg(
        F.collect_set(F.struct("start", "end")).alias("matches")
    )
    starts, ends = F.col("starts"), F.col("ends")
    merged_starts = F.filter(
        starts, lambda start, i: F.coalesce(start > F.get(ends, i - 1), F.lit(True))
    )
    merged_ends = F.filter(
        ends, lambda end, i: F.coalesce(end < F.get(starts, i + 1), F.lit(True))
    )
    spans = F.zip_with(
        merged_starts,
        merged_ends,
        lambda a, b: F.struct(a.alias("start"), b.alias("end")),
    )
    return matches_by_doc.withColumns(
        {"starts": F.sort_array("matches.start"), "ends": F.sort_array("matches.end")}
    ).select(*DOC_KEY, spans.alias("spans"))


def _remove_spans(text: bytes, spans: list[dict] | None) -> bytes | None:
    if spans is None:
        return None
    tokens = re.findall(rb"\S+\s*", text)
    for span in reversed(spans):
        del tokens[span["start"] : span["end"]]
    return text[: len(text) - len(text.lstrip())] + b"".join(tokens)
