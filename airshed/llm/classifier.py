"""A quality classifier: a support vector machine on naive Bayes features.

A text is represented as the set of its hashed n-grams. Each is scaled by its log-count ratio between
the two classes (Wang and Manning, "Baselines and bigrams", 2012), and the vector is L2-normalised.
The hinge loss is minimised by dual coordinate descent (Hsieh et al., 2008). Tasks optimise blocks
of examples in parallel and sum their updates (Ma et al., 2015) until the duality gap is small.

Only the training sample is shuffled. Scoring is a single pass with a fixed-size model.
"""

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airshed.functions.columns import ColumnOrName
from airshed.llm.batches import (
    map_texts,
    releasing_memory,
    find_run_starts,
    splitmix64,
    hash_tokens,
    rebatch_by_key,
)
from airshed.llm.documents import materialize_with_cleanup
from airshed.operators.dedup import get_first_per_key

MAX_EXAMPLES = 20_000
FEATURE_BITS = 20

_BLOCK_EXAMPLES = 10_000
_EPOCHS_PER_PASS = 4
_MAX_PASSES = 50

# Training stops once the duality gap is at most this fraction of the primal objective.
_TOLERANCE = 0.1

_STEP_FIELDS = {
    "loss": "DOUBLE",
    "examples": "ARRAY<BIGINT>",
    "duals": "ARRAY<DOUBLE>",
    "features": "ARRAY<BIGINT>",
    "weights": "ARRAY<DOUBLE>",
}

# N-grams that occur in fewer examples would only cause overfitting.
_MIN_DOC_FREQUENCY = 3

# Gives a text on the margin a score of 0.95 or 0.05.
_SCORE_SLOPE = 3.0

_TOKEN_PATTERN = re.compile(rb"[0-9A-Za-z\x80-\xff]+|[^0-9A-Za-z\x80-\xff\s]+")

# Character class of a token's first byte: punctuation 0, lowercase or non-ASCII 1, uppercase 2,
# digit 3.
_CHAR_CLASS_TABLE = bytes(
    (c.islower() or not c.isascii()) + 2 * c.isupper() + 3 * c.isdigit()
    for c in (bytes([code]) for code in range(256))
)


@dataclass(frozen=True)
class QualityModel:
    """A trained model: per-feature log-count ``ratios`` and ``weights``, and the ``bias``."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, text: ColumnOrName = "text") -> Column:
        """Return a quality score from 0 to 1, where 0.5 or more predicts label 1.

        The score depends only on the full text. Null and empty texts are scored by the bias alone.
        """

        def score_text(data: bytes) -> float:
            features = _extract_features(data)
            margin = (
                self.weights[features] @ _scale_features(self.ratios, features)
                + self.bias
            )
            return (1 + math.tanh(_SCORE_SLOPE * margin / 2)) / 2

        return map_texts(score_text, "double", text)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    cost: float = 1.0,
    seed: int = 0,
) -> QualityModel:
    """Train on the texts in ``docs`` and the 0/1 ``label`` in ``labels``, joined on ``doc_id``.

    At most ``max_examples`` labelled documents are sampled using ``seed``, which also bounds all
    data collected or broadcast. ``cost`` trades off training errors against margin width.

    Multiple labels for an id are resolved by majority vote. Ties, null ids, null labels and ids
    without a document are dropped, and documents are deduplicated by id. With only one class, every
    text is assigned to it; with no examples, every text scores 0.5. Extra columns are ignored.
    """
    votes = F.sum(F.when(F.col("label") == 1, 1).when(F.col("label") == 0, -1))
    majority_labels = (
        labels.groupBy("doc_id").agg(F.signum(votes).alias("sign")).dropna()
    )
    candidates = majority_labels.filter(F.col("sign") != 0).orderBy(
        F.xxhash64(F.lit(seed), "doc_id"), "doc_id"
    )
    sample = candidates.limit(max_examples).toArrow()
    indexed_sample = docs.sparkSession.createDataFrame(
        sample.append_column("example", [np.arange(len(sample))])
    )

    texts = docs.select("doc_id", "text").join(F.broadcast(indexed_sample), "doc_id")
    n_blocks = max(1, math.ceil(len(sample) / _BLOCK_EXAMPLES))
    examples = get_first_per_key(texts, ["example"], ["text"]).select(
        (F.col("example") % n_blocks).cast("int").alias("block"),
        "example",
        "sign",
        map_texts(_extract_features, "array<int>", "text").alias("features"),
    )
    blocks = examples.repartitionById(n_blocks, "block").sortWithinPartitions(
        "block", "example"
    )
    examples = materialize_with_cleanup(blocks)
    return _fit_dual_coordinate_descent(
        examples, _compute_log_count_ratios(examples), len(sample), n_blocks, cost
    )


def _extract_features(text: bytes) -> np.ndarray:
    """Return a text's distinct hashed n-grams: 1-2-grams of tokens and 1-4-grams of token shapes.

    A shape encodes a token's character class and whether it repeats the previous token. Shapes
    generalise to words not seen in training.
    """
    tokens = _TOKEN_PATTERN.findall(text)
    hashes = hash_tokens(tokens)
    char_classes = bytes(map(itemgetter(0), tokens)).translate(_CHAR_CLASS_TABLE)
    shapes = np.frombuffer(char_classes, np.uint8).astype(np.int64) + 1
    shapes[1:] += 4 * (hashes[1:] == hashes[:-1])
    shape_ngrams = [shapes]
    for length in range(1, 4):
        shape_ngrams.append(shape_ngrams[-1][:-1] * 9 + shapes[length:])
    distinct_shapes = np.flatnonzero(np.bincount(np.concatenate(shape_ngrams))).astype(
        np.uint64
    )
    ngrams = np.concatenate([hashes, hashes[:-1] * 3 + hashes[1:], distinct_shapes])
    features = np.sort((splitmix64(ngrams) >> (64 - FEATURE_BITS)).astype(np.int32))
    return features[find_run_starts(features)]


def _scale_features(ratios: np.ndarray, features: np.ndarray) -> np.ndarray:
    values = ratios.take(features)
    return values / (math.sqrt(values @ values) or 1)


def _compute_log_count_ratios(examples: DataFrame) -> np.ndarray:
    is_positive = F.col("sign") > 0
    doc_frequencies = (
        examples.select("sign", F.explode("features").alias("feature"))
        .groupBy("feature")
        .agg(
            F.count_if(is_positive).alias("good"), F.count_if(~is_positive).alias("bad")
        )
        .filter(F.col("good") + F.col("bad") >= _MIN_DOC_FREQUENCY)
        .toArrow()
    )
    features, n_pos, n_neg = (values.to_numpy() for values in doc_frequencies.columns)
    ratios = np.zeros(2**FEATURE_BITS, np.float32)
    if n_pos.any() and n_neg.any():
        ratios[features] = np.log(
            (n_pos + 1) / (n_pos + 1).sum() * (n_neg + 1).sum() / (n_neg + 1)
        )
    return ratios


def _fit_dual_coordinate_descent(
    examples: DataFrame, ratios: np.ndarray, n_examples: int, n_blocks: int, cost: float
) -> QualityModel:
    """Maximise the dual objective. The last weight is the bias, modelled as a constant feature."""
    weights = np.zeros(len(ratios) + 1)
    duals = np.zeros(n_examples)
    schema = ", ".join(map(" ".join, _STEP_FIELDS.items()))
    for iteration in range(_MAX_PASSES):
        state = examples.sparkSession.sparkContext.broadcast((ratios, weights, duals))
        compute_updates = partial(
            _compute_block_updates,
            state=state,
            n_blocks=n_blocks,
            cost=cost,
            seed=iteration,
        )
        updates = examples.mapInArrow(
            releasing_memory(compute_updates), schema
        ).toArrow()
        state.destroy()
        penalty = weights @ weights / 2
        primal = penalty + cost * updates["loss"].to_numpy().sum()
        dual = duals.sum() - penalty
        if primal - dual <= _TOLERANCE * primal:
            break
        duals = duals + _sum_by_index(updates["examples"], updates["duals"], len(duals))
        weights = (
            weights
            + _sum_by_index(updates["features"], updates["weights"], len(weights))
            / n_blocks
        )
    return QualityModel(
        ratios, weights[:-1].astype(np.float32), float(np.float32(weights[-1]))
    )


def _sum_by_index(
    indices: pa.ChunkedArray, values: pa.ChunkedArray, size: int
) -> np.ndarray:
    indices, values = (
        lists.combine_chunks().flatten().to_numpy() for lists in (indices, values)
    )
    return np.bincount(indices, values, size)


def _compute_block_updates(
    batches: Iterator[pa.RecordBatch],
    state: Broadcast,
    n_blocks: int,
    cost: float,
    seed: int,
) -> Iterator[pa.RecordBatch]:
    """Yield each block's hinge loss at the broadcast state and its coordinate descent updates.

    Local weight updates are scaled by ``n_blocks`` so the blocks' dual updates are safe to sum.
    """
    ratios, old_weights, old_duals = state.value
    for block in _iter_blocks(batches):
        weights, duals = old_weights.copy(), old_duals.copy()
        examples = [
            (index, sign, features, _scale_features(ratios, features))
            for index, sign, features in block
        ]
        loss = sum(
            max(0.0, 1 - _compute_margin(weights, *example[1:])) for example in examples
        )
        for epoch in range(_EPOCHS_PER_PASS):
            np.random.default_rng([seed, epoch]).shuffle(examples)
            for index, sign, features, values in examples:
                gradient = _compute_margin(weights, sign, features, values) - 1
                curvature = n_blocks * (float(values @ values) + 1)
                dual = min(max(duals[index] - gradient / curvature, 0), cost)
                if step := n_blocks * sign * (dual - duals[index]):
                    weights[features] += step * values
                    weights[-1] += step
                    duals[index] = dual
        update = [
            float(loss),
            *_compute_sparse_delta(old_duals, duals),
            *_compute_sparse_delta(old_weights, weights),
        ]
        yield pa.record_batch(
            [pa.array([value]) for value in update], names=list(_STEP_FIELDS)
        )


def _iter_blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[list[tuple[int, float, np.ndarray]]]:
    for table in rebatch_by_key(batches, "block"):
        bounds = [*find_run_starts(table["block"].to_numpy()), len(table)]
        for block in map(slice, bounds, bounds[1:]):
            rows = zip(*table[block].select(["example", "sign", "features"]).columns)
            yield [
                (index.as_py(), sign.as_py(), features.values.to_numpy())
                for index, sign, features in rows
            ]


def _compute_margin(
    weights: np.ndarray, sign: float, features: np.ndarray, values: np.ndarray
) -> float:
    return sign * (weights.take(features) @ values + weights[-1])


def _compute_sparse_delta(
    old: np.ndarray, new: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    indices = np.flatnonzero(old != new)
    return indices, new[indices] - old[indices]
