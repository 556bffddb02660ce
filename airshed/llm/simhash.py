"""Near-duplicate detection using SimHash, with no false negatives.

Candidate pairs come from covering LSH (Pagh, "Locality-sensitive hashing without false negatives",
2016). For a Hamming radius r, each bit position is assigned a vector of r + 1 bits. Each non-zero
vector v defines a mask of the positions whose vectors have an odd dot product with v. Any r vectors
are orthogonal to some v, so two fingerprints within the radius are equal under that mask.

Only distinct fingerprints are searched, so exact duplicates add no search cost. Oversized buckets
are split with another family of masks before comparison, which preserves the recall guarantee.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import count, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airshed.functions.columns import ColumnOrName
from airshed.llm.batches import map_texts, rebatch_by_key
from airshed.llm.documents import (
    DOC_KEY,
    build_key_columns,
    materialize_with_cleanup,
    get_unused_column_name,
    join_doc_results,
)
from airshed.operators.components import with_component
from airshed.operators.joins import join_dimension

SHINGLE_WORDS = 4
HAMMING_RADIUS = 4
HASH_SEED = 42

# Maximum number of fingerprints compared pairwise within one bucket.
BUCKET_SIZE = 1024


def fingerprint(text: ColumnOrName, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a 64-bit SimHash: the bits set in more than half of the word shingles' XXH64 hashes.

    ASCII letters are lowercased. A text shorter than a shingle is treated as a single shingle, and
    a text with no words has fingerprint 0.
    """

    def compute_simhash(data: bytes) -> int:
        words = data.lower().split()
        shifted = (
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
        shingles = map(b" ".join, zip(*shifted))
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64
        )
        bit_counts = (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint32)
        )
        return np.packbits(bit_counts > len(hashes) // 2).view(np.int64).item()

    return map_texts(compute_simhash, "bigint", text)


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = HAMMING_RADIUS
) -> DataFrame:
    """Return every row's ``doc_id``, ``fingerprint`` and ``component_id``.

    Fingerprints are connected if their Hamming distance is at most ``radius``. ``component_id`` is
    the smallest id in the row's connected component, and is null only if all of its ids are null.
    Null and empty texts are matched like any others. Duplicate rows are preserved, empty input
    returns no rows, and extra columns are ignored.
    """
    groups = _with_representative(docs, shingle_words, radius)
    return groups.select(
        "doc_id", "fingerprint", F.col("keeper.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = HAMMING_RADIUS
) -> DataFrame:
    """Keep exactly one row per near-duplicate group, with all its columns unchanged.

    The row with the smallest id is kept (nulls last), with ties broken by text hash. Identical rows
    are deduplicated too, and all texts with no words belong to the same group.
    """
    groups = _with_representative(docs, shingle_words, radius)
    representatives = (
        groups.filter(F.col("keeper") == F.col("member")).groupBy(*DOC_KEY).count()
    )
    temp_col = get_unused_column_name(docs, "_keeper")
    return join_doc_results(
        docs,
        materialize_with_cleanup(representatives),
        temp_col,
        "left_semi",
        one_per_key=True,
    )


def build_covering_masks(radius: int, seed: int = 0) -> list[int]:
    """Build signed 64-bit masks such that any ``radius`` bits are all zero in at least one mask."""
    rng = np.random.default_rng(seed)
    vectors = np.arange(1, 2 ** (radius + 1))
    bit_vectors = rng.permutation(np.resize(rng.permutation(vectors), 64))
    parity = np.bitwise_count(vectors[:, None] & bit_vectors) % 2
    return np.packbits(parity, axis=1).view(np.int64).ravel().tolist()


def find_spanning_edges(
    fingerprints: DataFrame,
    radius: int = HAMMING_RADIUS,
    bucket_size: int = BUCKET_SIZE,
) -> DataFrame:
    """Return edges (``a``, ``b``) spanning the components formed by pairs within ``radius`` bits.

    ``fingerprint`` values must be unique. Each bucket emits a spanning forest instead of all pairs.
    """
    if bucket_size < 2 ** (radius + 2):
        raise ValueError("Masks cannot split buckets that small; raise bucket_size.")
    pending = fingerprints.select(F.lit(0).alias("bucket"), "fingerprint")
    candidate_dfs = []
    for depth in count():
        entries = _assign_lsh_buckets(pending, build_covering_masks(radius, seed=depth))
        sizes = entries.groupBy("bucket").count()
        oversized = materialize_with_cleanup(
            sizes.filter(F.col("count") > bucket_size).select("bucket")
        )
        if oversized.isEmpty():
            candidate_dfs.append(entries)
            break
        candidate_dfs.append(
            join_dimension(entries, oversized, ["bucket"], ["fingerprint"], "left_anti")
        )
        pending = materialize_with_cleanup(
            join_dimension(entries, oversized, ["bucket"], ["fingerprint"], "left_semi")
        )
    buckets = reduce(DataFrame.unionByName, candidate_dfs).repartition("bucket")
    find_edges = partial(_link_buckets, radius=radius)
    return buckets.sortWithinPartitions("bucket").mapInArrow(
        find_edges, "a BIGINT, b BIGINT"
    )


def _with_representative(docs: DataFrame, shingle_words: int, radius: int) -> DataFrame:
    """Return each row's key as ``member`` and the smallest key in its component as ``keeper``."""
    fingerprint_col = fingerprint("text", shingle_words).alias("fingerprint")
    fingerprints = materialize_with_cleanup(
        docs.select("doc_id", *build_key_columns(), fingerprint_col)
    )
    edges = find_spanning_edges(
        materialize_with_cleanup(fingerprints.select("fingerprint").distinct()), radius
    )
    nodes = fingerprints.withColumns(
        {"node": F.col("fingerprint"), "member": F.struct(*DOC_KEY, "doc_id")}
    )
    members = materialize_with_cleanup(with_component(nodes, edges))
    groups = members.groupBy("component").agg(
        F.min("member").alias("keeper"), F.count("*").alias("n")
    )
    duplicate_groups = materialize_with_cleanup(groups.filter(F.col("n") > 1).drop("n"))
    joined = join_dimension(members, duplicate_groups, ["component"], DOC_KEY)
    return joined.withColumn("keeper", F.coalesce("keeper", "member"))


def _assign_lsh_buckets(fingerprints: DataFrame, masks: list[int]) -> DataFrame:
    exploded_masks = F.posexplode(
        F.array(*(F.lit(mask).cast("long") for mask in masks))
    )
    masked_bits = F.col("fingerprint").bitwiseAND(F.col("mask"))
    return fingerprints.select("*", exploded_masks.alias("table", "mask")).select(
        F.xxhash64("bucket", "table", masked_bits).alias("bucket"), "fingerprint"
    )


def _link_buckets(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    """Compare all pairs in each bucket and merge those within ``radius`` bits using union-find."""
    for batch in rebatch_by_key(batches, "bucket"):
        buckets = batch["bucket"].to_numpy()
        fingerprints = batch["fingerprint"].to_numpy()
        bits = fingerprints.view(np.uint64)
        indices = np.arange(len(bits))
        root = np.arange(len(bits))
        for offset in count(1):
            indices = indices[indices + offset < len(bits)]
            indices = indices[buckets[indices] == buckets[indices + offset]]
            if not len(indices):
                break
            matches = indices[
                np.bitwise_count(bits[indices] ^ bits[indices + offset]) <= radius
            ]
            while np.not_equal(
                *(edge_roots := root[[matches, matches + offset]])
            ).any():
                np.minimum.at(root, edge_roots.max(axis=0), edge_roots.min(axis=0))
                while (root != root[root]).any():
                    root = root[root]
        has_edge = fingerprints != fingerprints[root]
        yield pa.record_batch(
            {"a": fingerprints[has_edge], "b": fingerprints[root[has_edge]]}
        )
