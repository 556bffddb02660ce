"""Line-level deduplication across documents.

Only line hashes are sorted. They are range-partitioned by hash, document and position, so even a
line shared by a third of the corpus causes no partition skew. Each task streams its range and emits
the duplicates after a first occurrence. These are aggregated into a keep bitmap per document, which
can be stored or applied to its text.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airshed.llm.batches import find_run_start_per_row
from airshed.llm.documents import (
    DOC_KEY,
    WHITE_SPACE,
    build_key_columns,
    let,
    split_lines,
    materialize_with_cleanup,
    get_unused_column_name,
    join_doc_results,
)
from airshed.operators.joins import join_dimension

MIN_CHARS = 10

_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def build_keep_bitmaps(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """Return a keep bitmap for each document with lines to drop, omitting all other documents.

    Lines are compared by a 128-bit hash after trimming whitespace and lowercasing A-Z. A line of at
    least ``min_chars`` code points is kept only in the lowest-id document that contains it,
    including any repeats within that document.

    The result has the ``DOC_KEY`` columns, ``n_dropped`` and ``keep``: the run-length encoded
    bitmap, with the zero-based ``start`` and the ``length`` of each run of kept lines.
    """
    sort_cols = ("digest", *DOC_KEY, "position")
    # Range partitioning reads its input twice, so materialize the hashes first.
    line_hashes = materialize_with_cleanup(_hash_lines(docs, min_chars))
    sorted_hashes = line_hashes.repartitionByRange(*sort_cols).sortWithinPartitions(
        *sort_cols
    )
    schema = line_hashes.withColumn("repeat", F.lit(None).cast("boolean")).schema
    candidates = materialize_with_cleanup(
        sorted_hashes.mapInArrow(_find_duplicates_and_boundaries, schema)
    )

    boundary_rows = candidates.filter(~F.col("repeat"))
    first_docs = materialize_with_cleanup(
        boundary_rows.groupBy("digest").agg(F.min("doc").alias("owner"))
    )
    boundary_duplicates = join_dimension(
        boundary_rows, first_docs, ["digest"], DOC_KEY
    ).filter(F.col("doc") > F.col("owner"))
    duplicates = candidates.filter("repeat").unionByName(
        boundary_duplicates.drop("owner")
    )
    positions = F.sort_array(F.collect_set("position"))
    return (
        duplicates.groupBy(*DOC_KEY, "n_lines")
        .agg(positions.alias("dropped"))
        .select(
            *DOC_KEY,
            F.size("dropped").alias("n_dropped"),
            _get_kept_runs(F.col("dropped"), F.col("n_lines")).alias("keep"),
        )
    )


def apply_bitmaps(
    docs: DataFrame, bitmaps: DataFrame, count_as: str | None = None
) -> DataFrame:
    """Filter each ``text`` to its kept lines; ``count_as`` names a dropped-line count column."""
    bitmap_col = get_unused_column_name(docs, "_bitmap")
    bitmap = F.col(bitmap_col)

    def join_kept_lines(lines: Column) -> Column:
        runs = F.transform(
            bitmap["keep"], lambda r: F.slice(lines, r["start"] + 1, r["length"])
        )
        return F.array_join(F.flatten(runs), "\n")

    updates = {
        "text": F.when(bitmap.isNull(), F.col("text")).otherwise(
            let(split_lines("text"), join_kept_lines)
        )
    }
    if count_as:
        updates[count_as] = F.coalesce(bitmap["n_dropped"], F.lit(0)).cast("long")
    return (
        join_doc_results(docs, bitmaps, bitmap_col)
        .withColumns(updates)
        .drop(bitmap_col)
    )


def drop_repeated_lines(
    docs: DataFrame, min_chars: int = MIN_CHARS, count_as: str | None = None
) -> DataFrame:
    """Remove lines found in earlier documents from each ``text``, preserving all rows and columns.

    A text with every line removed becomes empty; null and empty texts are unchanged. Null ids sort
    last. Rows with the same id, including duplicate rows, are not deduplicated against each other.
    """
    return apply_bitmaps(
        docs, materialize_with_cleanup(build_keep_bitmaps(docs, min_chars)), count_as
    )


def _hash_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    stripped = F.col("stripped")
    # ``lower`` is much faster than ``translate`` and is equivalent for ASCII.
    is_ascii = F.octet_length(stripped) == F.length(stripped)
    normalized = F.when(is_ascii, F.lower(stripped)).otherwise(
        F.translate(stripped, _UPPER_CASE, _UPPER_CASE.lower())
    )
    digest = F.substring(F.unhex(F.sha2(normalized, 256)), 1, 16)
    return (
        docs.select(*build_key_columns(), split_lines("text").alias("lines"))
        .withColumn("n_lines", F.size("lines"))
        .select(
            *DOC_KEY, "n_lines", F.posexplode_outer("lines").alias("position", "line")
        )
        .withColumn("stripped", F.btrim("line", F.lit(WHITE_SPACE)))
        .filter(F.length(stripped) >= min_chars)
        .select(digest.alias("digest"), *DOC_KEY, "position", "n_lines")
    )


def _find_duplicates_and_boundaries(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield lines that duplicate a line of an earlier document, flagged as ``repeat``.

    The first and last hash of a batch may span other batches or tasks, so their first occurrences
    are also emitted for comparison across batch boundaries.
    """
    for batch in batches:
        digest_buffer = batch["digest"].cast(pa.binary(16)).buffers()[1]
        digest_halves = np.frombuffer(digest_buffer, np.uint64, 2 * len(batch))
        run_starts = find_run_start_per_row(digest_halves[0::2], digest_halves[1::2])
        doc_ids = batch["doc"].to_numpy()
        is_duplicate = doc_ids > doc_ids[run_starts]
        is_boundary = (run_starts == 0) | (run_starts == run_starts[-1])
        yield batch.append_column("repeat", pa.array(is_duplicate)).filter(
            is_duplicate | is_boundary
        )


def _get_kept_runs(dropped_positions: Column, n_lines: Column) -> Column:
    gaps = F.zip_with(
        F.concat(F.array(F.lit(-1)), dropped_positions),
        F.concat(dropped_positions, F.array(n_lines)),
        lambda left, right: F.struct(
            (left + 1).alias("start"), (right - left - 1).alias("length")
        ),
    )
    return F.filter(gaps, lambda run: run["length"] > 0)
