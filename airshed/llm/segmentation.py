"""Encoding texts as sampled SentencePiece segmentations, and decoding ids to text.

Training on several segmentations of a text (subword regularization) makes a model robust to how
words are split. Samples are drawn without replacement by the search in :mod:`airshed.llm.lattice`.
Encoding and decoding each take one pass with no shuffle, and executors do not need the model file.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airshed.functions.columns import ColumnOrName
from airshed.llm.batches import iter_chunk_slices, releasing_memory, encode_utf8
from airshed.llm.lattice import sample_paths
from airshed.llm.vocabulary import Vocabulary

SAMPLES = 3
ALPHA = 0.5

# Chunk size in bytes. Texts in the same chunk share word lattices.
_CHUNK_BYTES = 4 << 20

_SEGMENTATION_FIELDS = {
    "doc_id": "BIGINT",
    "sample": "INT",
    "ids": "ARRAY<INT>",
    "log_prob": "DOUBLE",
    "log_inclusion": "DOUBLE",
    "round_trip": "BOOLEAN",
}


def sample_segmentations(
    docs: DataFrame,
    vocabulary: Vocabulary,
    samples: int = SAMPLES,
    alpha: float = ALPHA,
    seed: int = 0,
) -> DataFrame:
    """Return ``samples`` distinct segmentations of each full text, or all if it has fewer.

    A segmentation's probability is proportional to the product of its piece probabilities, raised
    to the power ``alpha``. Each row has ``doc_id``, the zero-based ``sample`` index, the piece
    ``ids``, their ``log_prob``, ``log_inclusion``, and ``round_trip``: whether decoding reproduced
    the text. Weighting samples by ``exp(log_prob - log_inclusion)`` gives an unbiased estimate of a
    mean over all segmentations.

    Sampling is deterministic given the seed, id and text, so duplicate rows and retried tasks get
    the same samples. A null id is treated as a regular key. Null and empty texts produce one sample
    with no ids. Empty input returns no rows, and extra columns are ignored. Very long texts are
    sampled in full from the same distribution, with one lattice section in memory at a time. A run
    in which pieces can span every position, such as one repeated letter, forms a single section.
    """

    @releasing_memory
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_chunk_slices(batch["text"], _CHUNK_BYTES):
                doc_ids, seeds, texts = batch[chunk].columns
                prefixed_texts = [
                    text and vocabulary.prefix + text for text in texts.to_pylist()
                ]
                rng_keys = seeds.to_numpy().view(np.uint64)
                draws = sample_paths(
                    prefixed_texts, rng_keys, vocabulary, alpha, samples
                )
                for sample_idx, draw in enumerate(draws):
                    sample_indices = np.full(len(draw.texts), sample_idx, np.int32)
                    round_trip_ok = pc.equal(
                        vocabulary.decode(draw.ids), texts.take(draw.texts)
                    )
                    scores = draw.log_probs, draw.log_inclusions
                    columns = [
                        doc_ids.take(draw.texts),
                        sample_indices,
                        draw.ids,
                        *scores,
                        round_trip_ok,
                    ]
                    yield pa.record_batch(columns, names=list(_SEGMENTATION_FIELDS))

    doc_id = F.col("doc_id").cast("long")
    seeded_docs = docs.select(
        doc_id,
        F.xxhash64(F.lit(seed), doc_id).alias("seed"),
        encode_utf8("text").alias("text"),
    )
    return seeded_docs.mapInArrow(
        encode, ", ".join(map(" ".join, _SEGMENTATION_FIELDS.items()))
    )


def decode(ids: ColumnOrName, vocabulary: Vocabulary) -> Column:
    """Decode an array of piece ids to text.

    Control ids produce no output, and invalid UTF-8 bytes are replaced with U+FFFD. Returns null if
    the array is null or contains a null or out-of-vocabulary id.
    """

    @F.arrow_udf("string")
    def decode_batch(id_lists: pa.Array) -> pa.Array:
        decoded = vocabulary.decode(id_lists).to_pylist()
        return pa.array(
            [data and data.decode(errors="replace") for data in decoded], pa.string()
        )

    return decode_batch(ids)
