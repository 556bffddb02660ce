"""Document fingerprints that identify which paragraphs differ between two versions.

A fingerprint is an invertible Bloom lookup table, or IBLT (Eppstein, Goodrich, Uyeda and Varghese,
"What's the difference?", 2011). Each paragraph is added to one cell in each of three rows.
Subtracting two tables cancels the shared paragraphs, regardless of document length. A pure cell,
one with a single paragraph left, yields that paragraph's digest, and peeling it from its other
cells exposes more pure cells. A table decodes about half as many differences as it has cells; if
peeling stalls, decoding is retried with twice as many cells.

Paragraphs are split and hashed in the JVM, so only their digests reach Python. Nothing is shuffled.
"""

import base64
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airshed.functions.columns import ColumnOrName
from airshed.llm.batches import find_run_start_per_row, splitmix64
from airshed.llm.documents import null_to_empty, get_unused_column_name

IBLT_ROWS = 3
IBLT_WIDTH = 8

_CHANGE_SCHEMA = "struct<removed: array<bigint>, added: array<bigint>, likeness: double, cells: bigint>"

# A cell holds three sums. A paragraph's tally packs a count of 1 with its occurrence index in the
# upper 32 bits, so duplicates are distinct entries. The checksum is a hash of tally and digest.
_TALLY, _DIGEST, _CHECK = range(3)


def hash_paragraphs(text: ColumnOrName, separator: str = "\n") -> Column:
    """Split text on the regex ``separator`` and return the ``xxhash64`` of each non-empty part."""
    paragraphs = F.array_remove(F.split(null_to_empty(text), separator), "")
    return F.transform(paragraphs, lambda paragraph: F.xxhash64(paragraph))


def compare_versions(
    docs: DataFrame,
    versions: Sequence[str] = (),
    width: int = IBLT_WIDTH,
    separator: str = "\n",
) -> DataFrame:
    """Add the ``fingerprint`` of ``text``, and compare it with the ``versions`` columns.

    Each version adds ``<version>_fingerprint`` and ``<version>_change``. The latter holds the
    ``removed`` and ``added`` paragraph digests, the ``likeness`` (multiset Jaccard similarity), and
    the number of ``cells`` used to decode. Fingerprints are fixed-length Base64 strings.

    Paragraph order is ignored. Null and empty texts have no paragraphs, and two such texts have
    similarity 1. Rows are processed independently, so ids, duplicates and table size have no
    effect. Other columns pass through, unless an output column has the same name.
    """
    digest_cols = {
        name: get_unused_column_name(docs, f"_{name}_digests")
        for name in ("text", *versions)
    }

    @F.arrow_udf("string")
    def build_fingerprints(paragraphs: pa.Array) -> pa.Array:
        tables = _build_iblts(paragraphs, width).astype("<u8")
        return pa.array(
            [base64.b64encode(table.tobytes()) for table in tables], pa.string()
        )

    @F.arrow_udf(_CHANGE_SCHEMA)
    def reconcile(old: pa.Array, new: pa.Array) -> pa.Array:
        return _reconcile_pairs(old, new, width)

    results = {"fingerprint": build_fingerprints(digest_cols["text"])}
    for name in versions:
        results[f"{name}_fingerprint"] = build_fingerprints(digest_cols[name])
        results[f"{name}_change"] = reconcile(digest_cols["text"], digest_cols[name])
    hashed_docs = docs.withColumns(
        {
            digest_col: hash_paragraphs(text_col, separator)
            for text_col, digest_col in digest_cols.items()
        }
    )
    return hashed_docs.withColumns(results).drop(*digest_cols.values())


def diff_fingerprints(
    old: ColumnOrName, new: ColumnOrName, width: int = IBLT_WIDTH
) -> Column:
    """Diff two stored fingerprints of the given ``width`` without the original texts.

    Returns null if they differ too much to decode. A null fingerprint represents an empty text.
    """

    def deserialize(fingerprints: pa.Array) -> np.ndarray:
        tables = np.zeros((len(fingerprints), IBLT_ROWS, width, 3), np.uint64)
        for table, encoded in zip(tables, fingerprints.to_pylist()):
            if encoded is not None:
                table[:] = np.frombuffer(base64.b64decode(encoded), "<u8").reshape(
                    table.shape
                )
        return tables

    @F.arrow_udf(_CHANGE_SCHEMA)
    def subtract(first: pa.Array, second: pa.Array) -> pa.Array:
        return _decode_changes(deserialize(first), deserialize(second))

    return subtract(old, new)


def _reconcile_pairs(old: pa.Array, new: pa.Array, width: int) -> pa.Array:
    """Decode every pair, retrying failures with double the width."""
    changes = _decode_changes(_build_iblts(old, width), _build_iblts(new, width))
    failed = np.flatnonzero(changes.is_null())
    if not len(failed):
        return changes
    retried = _reconcile_pairs(old.take(failed), new.take(failed), 2 * width)
    indices = np.arange(len(changes))
    indices[failed] = len(changes) + np.arange(len(failed))
    return pa.concat_arrays([changes, retried]).take(indices)


def _build_iblts(paragraphs: pa.Array, width: int) -> np.ndarray:
    table_ids = np.repeat(np.arange(len(paragraphs)), paragraphs.value_lengths())
    digests = paragraphs.flatten().to_numpy().view(np.uint64)
    digests = digests[np.lexsort((digests, table_ids))]
    occurrence_indices = (
        np.arange(len(digests)) - find_run_start_per_row(table_ids, digests)
    ).astype(np.uint64)
    tallies = (occurrence_indices << 32) + 1
    checksums = _compute_checksum(tallies, digests)
    tables = np.zeros((len(paragraphs), IBLT_ROWS, width, 3), np.uint64)
    _add(tables, table_ids, checksums, np.stack([tallies, digests, checksums], axis=1))
    return tables


def _compute_checksum(tallies: np.ndarray, digests: np.ndarray) -> np.ndarray:
    return splitmix64(digests ^ splitmix64(tallies))


def _add(
    tables: np.ndarray, table_ids: np.ndarray, checksums: np.ndarray, deltas: np.ndarray
) -> None:
    for row in range(IBLT_ROWS):
        cells = splitmix64(checksums + row) % tables.shape[2]
        np.add.at(tables, (table_ids, row, cells), deltas)


def _decode_changes(old: np.ndarray, new: np.ndarray) -> pa.Array:
    """Subtract and peel a batch of IBLT pairs. Pairs that do not fully decode yield null."""
    tables = old - new
    peeled, n_stalled, row = [], 0, 0
    while n_stalled < IBLT_ROWS:
        counts = tables[:, row, :, _TALLY].astype(np.int32)
        table_ids, cells = np.nonzero(np.abs(counts) == 1)
        signs = counts[table_ids, cells].astype(np.int64)
        cell_values = tables[table_ids, row, cells]
        entries = cell_values * signs.view(np.uint64)[:, None]
        is_pure = entries[:, _CHECK] == _compute_checksum(
            entries[:, _TALLY], entries[:, _DIGEST]
        )
        _add(
            tables, table_ids[is_pure], entries[is_pure, _CHECK], -cell_values[is_pure]
        )
        peeled.append(
            np.stack([table_ids, signs, entries[:, _DIGEST].view(np.int64)])[:, is_pure]
        )
        n_stalled = 0 if is_pure.any() else n_stalled + 1
        row = (row + 1) % IBLT_ROWS

    decoded = np.hstack(peeled)
    table_ids, signs, digests = decoded[:, np.lexsort(decoded[::-1])]

    def collect_digests(sign: int) -> pa.ListArray:
        offsets = np.searchsorted(table_ids[signs == sign], np.arange(len(tables) + 1))
        return pa.ListArray.from_arrays(
            offsets.astype(np.int32), digests[signs == sign]
        )

    removed = collect_digests(1)
    added = collect_digests(-1)
    n_old = old[:, 0, :, _TALLY].astype(np.int32).sum(axis=1)
    n_intersection = n_old - removed.value_lengths()
    n_union = n_old + added.value_lengths()
    similarity = np.divide(
        n_intersection, n_union, out=np.ones(len(tables)), where=n_union > 0
    )
    return pa.StructArray.from_arrays(
        [removed, added, similarity, np.full(len(tables), IBLT_ROWS * tables.shape[2])],
        ["removed", "added", "likeness", "cells"],
        mask=pa.array(tables.any(axis=(1, 2, 3))),
    )
