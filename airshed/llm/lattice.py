"""Sample distinct segmentations of texts from their segmentation lattices.

Score every path by its log probability plus Gumbel noise: the top k are a sample without
replacement (Kool, van Hoof and Welling, 2019). A* sampling (Maddison, Tarlow and Minka, 2014) finds
them without enumerating the paths. A hypothesis is a prefix, scored by the maximum perturbed score
of its completions, which can be sampled exactly from the lattice's backward sums. One child
inherits that score, so the best hypothesis extends directly to the end of the text. The branches
not taken go on the agenda, with noise truncated at its score, and the best hypothesis on the agenda
gives the next sample.

A lattice needs over a hundred times the memory of its text, so it is built one window at a time.
The best paths so far form the next window's initial agenda. This is exact, since the top k paths
can only extend the top k prefixes.

Texts are searched in batches, and each distinct word's lattice is built once per chunk. Random
numbers are hashes of a text's seed and a position in it, so results never depend on other texts.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import chain, pairwise, zip_longest
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from airshed.llm.batches import concat_ranges, find_run_starts, splitmix64
from airshed.llm.vocabulary import Vocabulary

WINDOW_BYTES = 512 << 10

# Node weights are computed, and paths sampled, in blocks whose arrays fit in the CPU cache.
_BLOCK_SIZE = 32 << 10

# Texts are searched in groups of about this size, so their words stay cached across iterations.
_RUN_BYTES = 256 << 10

# Most draws resolve within this many edges, so these are tried for all draws before filtering down
# to the unresolved ones.
_TYPICAL_FANOUT = 3

# A branch this many nats less likely than its hypothesis is pruned: Gumbel noise in double
# precision spans only 41 nats, so it could not outscore the likelier branches.
_PRUNING_MARGIN = 64.0

# Log probabilities are multiples of this, so that their sums are exact in any order.
_QUANTIZATION_STEP = 2.0**-24

# Probabilities below this are not computed by subtraction, to avoid catastrophic cancellation.
_SLIGHT = 0.01

# A hypothesis extends path ``origin`` from the previous windows, with log probability ``log_prob``.
# It follows its ``parent``, if any, up to ``position``, where it takes a different ``edge``.
_HYPOTHESIS_DTYPE = np.dtype(
    [
        ("text", int),
        ("score", float),
        ("origin", int),
        ("log_prob", float),
        ("parent", int),
        ("position", int),
        ("edge", int),
    ]
)
_NO_PARENT = -1


@dataclass(frozen=True)
class SampleBatch:
    """The next segmentation of each text that has one left. ``texts`` holds their indices."""

    texts: np.ndarray
    ids: pa.ListArray
    log_probs: np.ndarray
    log_inclusions: np.ndarray


def sample_paths(
    texts: list[bytes],
    seeds: np.ndarray,
    vocabulary: Vocabulary,
    alpha: float,
    n_samples: int,
    stretch_bytes: int = WINDOW_BYTES,
) -> Iterator[SampleBatch]:
    """Sample up to ``n_samples`` distinct paths per full text, highest perturbed score first."""
    beam = np.zeros(len(texts), _HYPOTHESIS_DTYPE)
    beam["text"], beam["score"] = np.arange(len(texts)), _sample_gumbel(seeds)
    # A path is in the sample if its perturbed score exceeds that of the best excluded path.
    threshold = np.full(len(texts), -np.inf)
    # For each path in the beam, the row of ``token_ids`` that holds its ids in each window.
    token_ids = []
    backpointers = np.empty((len(texts), 0), int)
    text_windows = (vocabulary.stretches(text, stretch_bytes) for text in texts)
    for window_index, windows in enumerate(zip_longest(*text_windows, fillvalue=b"")):
        window_seeds = seeds + np.uint64(2 * n_samples * window_index)
        sampled, ids, excluded = _extend_beam(
            beam, _WordLattice(windows, vocabulary, alpha), window_seeds, n_samples
        )
        np.maximum.at(threshold, excluded["text"], excluded["score"])
        beam = np.concatenate(sampled)
        rows = sum(map(len, token_ids)) + np.arange(len(beam))
        backpointers = np.column_stack([backpointers[beam["origin"]], rows])
        token_ids += ids

    token_ids = pa.concat_arrays(token_ids)
    for paths, path_rows in zip(
        sampled, np.split(backpointers, np.cumsum([*map(len, sampled)]))
    ):
        parts = token_ids.take(path_rows.ravel())
        ids = pa.ListArray.from_arrays(
            parts.offsets[:: path_rows.shape[1]], parts.values
        )
        log_probs = paths["log_prob"].copy()
        margin = log_probs - threshold[paths["text"]]
        log_inclusions = np.log(-np.expm1(-np.exp(np.clip(margin, -30, 30))))
        yield SampleBatch(
            paths["text"],
            ids,
            log_probs,
            np.where(margin < -30, margin, log_inclusions),
        )


class _PathEdges(NamedTuple):
    """Concatenated edges of one path per text, with cumulative log probabilities in ``so_far``."""

    positions: np.ndarray
    edges: np.ndarray
    offsets: np.ndarray
    so_far: np.ndarray


class _WordLattice:
    """The segmentation lattice of the distinct words in a batch of texts.

    A node is a byte of a distinct word, and an edge is a vocabulary piece that starts there. In the
    concatenated texts, ``bounds`` marks text boundaries and ``offsets`` marks word boundaries.
    """

    def __init__(self, texts: Sequence[bytes], vocabulary: Vocabulary, alpha: float):
        self.bounds = np.cumsum([0, *map(len, texts)])
        self.piece_lengths = vocabulary.lengths
        distinct_words = _find_distinct_words(b"".join(texts), self.bounds, vocabulary)
        data, word_offsets, self.offsets, self.first_node = distinct_words
        block_bounds = [
            0,
            *find_run_starts(word_offsets[:-1] // _BLOCK_SIZE)[1:],
            len(word_offsets) - 1,
        ]
        blocks = [
            _build_weighted_lattice(data, word_offsets[a : b + 1], vocabulary, alpha)
            for a, b in pairwise(block_bounds)
        ]
        self.is_cut, self.n_edges, *edges = map(np.concatenate, zip(*blocks))
        self.piece, self.stride, self.log_prob, self.chance = edges
        self.first_edge = np.cumsum(self.n_edges) - self.n_edges


def _extend_beam(
    beam: np.ndarray, words: _WordLattice, seeds: np.ndarray, n_samples: int
) -> tuple[list[np.ndarray], list[pa.ListArray], np.ndarray]:
    """Extend the paths in ``beam`` through the next window of their texts.

    Returns each iteration's best paths, their token ids in this window, and the unused hypotheses.
    """
    roots = beam.copy()
    roots["origin"], roots["parent"] = np.arange(len(beam)), _NO_PARENT
    group_results = []
    for first, end in pairwise(
        [*find_run_starts(words.bounds[1:] // _RUN_BYTES), len(seeds)]
    ):
        agenda = roots[(first <= roots["text"]) & (roots["text"] < end)]
        agenda["text"] -= first
        sampled, ids, agenda = _Lattice(words, first, end).search(
            agenda, seeds[first:end], n_samples
        )
        for hypotheses in (*sampled, agenda):
            hypotheses["text"] += first
        group_results.append((sampled, ids, agenda))
    sampled, ids, agendas = zip(*group_results)
    return (
        [*map(np.concatenate, zip(*sampled))],
        [*chain(*zip(*ids))],
        np.concatenate(agendas),
    )


class _Lattice:
    """The segmentation lattice of a group of consecutive texts.

    ``node`` maps positions in the concatenated texts to nodes. No edge crosses a cut point, so the
    segments between ``cuts`` are independent and can be sampled simultaneously.
    """

    def __init__(self, words: _WordLattice, first: int, end: int):
        self.words = words
        self.bounds = words.bounds[first : end + 1] - words.bounds[first]
        low, high = np.searchsorted(words.offsets, words.bounds[[first, end]])
        self.node = concat_ranges(
            words.first_node[low:high], np.diff(words.offsets[low : high + 1])
        )
        self.cuts = np.flatnonzero(words.is_cut.take(self.node))

    def search(
        self, agenda: np.ndarray, seeds: np.ndarray, n_samples: int
    ) -> tuple[list[np.ndarray], list[pa.ListArray], np.ndarray]:
        """Complete each text's best hypothesis per iteration; return paths, ids and the agenda."""
        paths, sampled, token_ids = [], [], []
        for iteration in range(n_samples):
            best, agenda = _pop_best(agenda)
            path, prefix_ends = self._prefixes(best, paths)
            self._complete(
                path, prefix_ends, splitmix64(seeds + np.uint64(2 * iteration + 1))
            )
            paths.append(path)
            steps = self._steps(path)
            noise_seeds = splitmix64(seeds + np.uint64(2 * iteration + 2))
            branches = self._branches(
                best, steps, prefix_ends, noise_seeds, n_samples - iteration
            )
            branches["parent"] = iteration
            agenda = np.concatenate([agenda, branches])
            best["log_prob"] += np.diff(steps.so_far[steps.offsets])[best["text"]]
            sampled.append(best)
            pieces = self.words.piece.take(steps.edges)
            ids = pa.ListArray.from_arrays(steps.offsets.astype(np.int32), pieces)
            token_ids.append(ids.take(best["text"]))
        return sampled, token_ids, agenda

    def _steps(self, path: np.ndarray) -> _PathEdges:
        positions = np.flatnonzero(path >= 0)
        edges = path.take(positions).astype(int)
        cum_log_probs = np.zeros(len(edges) + 1)
        np.cumsum(self.words.log_prob.take(edges), out=cum_log_probs[1:])
        return _PathEdges(
            positions, edges, np.searchsorted(positions, self.bounds), cum_log_probs
        )

    def _branches(
        self,
        best: np.ndarray,
        path: _PathEdges,
        prefix_ends: np.ndarray,
        seeds: np.ndarray,
        k: int,
    ) -> np.ndarray:
        """Return each text's top ``k`` hypotheses that branch off the path after its prefix."""
        first = np.searchsorted(path.positions, prefix_ends[best["text"]])
        last = np.searchsorted(-path.so_far, _PRUNING_MARGIN - path.so_far[first])
        n_steps = np.minimum(last, path.offsets[best["text"] + 1]) - first
        steps = concat_ranges(first, n_steps)
        group_ids = np.repeat(np.arange(len(best)), n_steps)
        texts = best["text"]
        base_log_probs = best["log_prob"] - path.so_far[path.offsets[texts]]
        base_keys = seeds[texts] - (self.bounds[texts] << 32).view(np.uint64)

        # A step's best branch score is the total log probability of its branches plus Gumbel noise.
        nodes = self.node.take(path.positions.take(steps))
        branch_points = np.flatnonzero(self.words.n_edges.take(nodes) > 1)
        steps = steps.take(branch_points)
        group_ids = group_ids.take(branch_points)
        noise_keys = base_keys.take(group_ids) + (
            path.positions.take(steps) << 32
        ).view(np.uint64)
        prefix_log_probs = base_log_probs.take(group_ids) + path.so_far.take(steps)
        max_scores = (
            prefix_log_probs
            + self._log_others(path, steps)
            + _sample_gumbel(noise_keys)
        )
        top_steps = _find_top_k_per_group(max_scores, group_ids, k)

        # Expand only the top steps, conditioning the noise on each step's sampled maximum.
        alt_edges, step_indices = self._others(path, steps[top_steps])
        step_indices = top_steps[step_indices]
        noise = _sample_gumbel(
            noise_keys[step_indices] + self.words.piece[alt_edges].astype(np.uint64) + 1
        )
        scores = _shift_to_group_max(
            prefix_log_probs[step_indices] + self.words.log_prob[alt_edges] + noise,
            step_indices,
            max_scores[step_indices],
        )

        top_k = _find_top_k_per_group(scores, group_ids[step_indices], k)
        branches = best[group_ids[step_indices[top_k]]]
        branches["score"] = -np.logaddexp(-scores[top_k], -branches["score"])
        branches["position"], branches["edge"] = (
            path.positions[steps[step_indices[top_k]]],
            alt_edges[top_k],
        )
        return branches

    def _log_others(self, path: _PathEdges, steps: np.ndarray) -> np.ndarray:
        """Return the log probability of leaving the path at each step."""
        alt_probs = -np.expm1(self.words.log_prob.take(path.edges.take(steps)))
        # The complement of a probability near 1 is lost to rounding, so sum the alternatives there.
        low_prob_indices = np.flatnonzero(alt_probs < _SLIGHT)
        alt_edges, step_indices = self._others(path, steps[low_prob_indices])
        log_probs = np.log(np.maximum(alt_probs, _SLIGHT))
        log_probs[low_prob_indices] = np.logaddexp.reduceat(
            self.words.log_prob[alt_edges], find_run_starts(step_indices)
        )
        return log_probs

    def _others(
        self, path: _PathEdges, steps: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the alternative edges at the given steps and each edge's index into ``steps``."""
        nodes = self.node[path.positions[steps]]
        fanouts = self.words.n_edges[nodes]
        edges = concat_ranges(self.words.first_edge[nodes], fanouts)
        alt_edges = edges[edges != np.repeat(path.edges[steps], fanouts)]
        return alt_edges, np.repeat(np.arange(len(steps)), fanouts - 1)

    def _prefixes(
        self, best: np.ndarray, paths: list[np.ndarray]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the prefix edge at each position (-1 if none) and where each prefix ends."""
        path = np.full(len(self.node), -1, np.int32)
        prefix_ends = self.bounds[1:].copy()
        prefix_ends[best["text"]] = self.bounds[best["text"]]
        branches = best[best["parent"] != _NO_PARENT][
            ["text", "parent", "position", "edge"]
        ]
        for text, parent, position, edge in branches.tolist():
            path[self.bounds[text] : position] = paths[parent][
                self.bounds[text] : position
            ]
            path[position] = edge
            prefix_ends[text] = (
                position + self.words.piece_lengths[self.words.piece[edge]]
            )
        return path, prefix_ends

    def _complete(
        self, path: np.ndarray, prefix_ends: np.ndarray, seeds: np.ndarray
    ) -> None:
        """Sample the rest of each text's path in place, from all its cut points at once."""
        first, last = np.searchsorted(self.cuts, [prefix_ends + 1, self.bounds[1:]])
        n_cuts = np.maximum(last - first, 0)
        is_incomplete = prefix_ends < self.bounds[1:]
        positions = np.concatenate(
            [prefix_ends[is_incomplete], self.cuts[concat_ranges(first, n_cuts)]]
        )
        seeds = seeds - self.bounds[:-1].astype(np.uint64)
        seeds = np.concatenate([seeds[is_incomplete], np.repeat(seeds, n_cuts)])
        for start in range(0, len(positions), _BLOCK_SIZE):
            self._walk(
                path,
                positions[start : start + _BLOCK_SIZE],
                seeds[start : start + _BLOCK_SIZE],
            )

    def _walk(self, path: np.ndarray, positions: np.ndarray, seeds: np.ndarray) -> None:
        """Sample edges from each position up to the next cut point."""
        while len(positions):
            edges = self.words.first_edge.take(self.node.take(positions))
            residual = _sample_uniform(seeds + positions.view(np.uint64))
            for _ in range(_TYPICAL_FANOUT):
                residual -= self.words.chance.take(edges)
                edges += residual > 0
            pending = np.flatnonzero(residual > 0)
            while len(pending):
                residual[pending] -= self.words.chance[edges[pending]]
                pending = pending[residual[pending] > 0]
                edges[pending] += 1
            path[positions] = edges.astype(np.int32)
            strides = self.words.stride.take(edges)
            active = np.flatnonzero(strides > 0)
            positions = (positions + strides).take(active)
            seeds = seeds.take(active)


def _find_distinct_words(
    joined: bytes, bounds: np.ndarray, vocabulary: Vocabulary
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Dictionary-encode the words of the concatenated texts.

    Returns the dictionary's bytes and offsets, then each word's offset in the texts and in the
    dictionary. Words end at boundaries no piece can span, so surrounding punctuation has no effect.
    """
    is_boundary = np.zeros(len(joined) + 1, bool)
    is_boundary[1:-1] = vocabulary.gaps(joined)
    is_boundary[bounds] = True
    offsets = np.flatnonzero(is_boundary)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(joined)]
    words = pa.Array.from_buffers(
        pa.large_binary(), len(offsets) - 1, buffers
    ).dictionary_encode()
    _, word_offsets, data = words.dictionary.buffers()
    word_offsets = np.frombuffer(word_offsets, np.int64, len(words.dictionary) + 1)
    first_nodes = word_offsets.take(words.indices.to_numpy())
    return (
        np.frombuffer(data, np.uint8, word_offsets[-1]),
        word_offsets,
        offsets,
        first_nodes,
    )


def _build_weighted_lattice(
    data: np.ndarray, word_offsets: np.ndarray, vocabulary: Vocabulary, alpha: float
) -> tuple[np.ndarray, ...]:
    """Build the lattice of the words at ``word_offsets``, with a backward pass from each cut point.

    Returns, per node, whether it is a cut point and its out-degree; and per edge, its piece, its
    length (0 if it ends at a cut point), and its log probability and probability given its node.
    """
    data = data[word_offsets[0] : word_offsets[-1]]
    word_offsets = word_offsets - word_offsets[0]
    n_edges, pieces = vocabulary.matches(data, word_offsets[1:])
    last_edge = np.cumsum(n_edges) - 1
    first_edge = last_edge + 1 - n_edges
    starts = np.repeat(np.arange(len(data)), n_edges)
    lengths = vocabulary.lengths.take(pieces)
    ends = starts + lengths
    is_cut = np.append(0, np.maximum.accumulate(ends[first_edge])) == np.arange(
        len(data) + 1
    )

    weights = alpha * vocabulary.log_probs.take(pieces)
    log_totals = np.zeros(len(data))
    backward_scores = np.zeros(len(data) + 1)
    nodes = np.flatnonzero(is_cut[1:])
    while len(nodes):
        fanouts = n_edges.take(nodes)
        group_ids = np.repeat(np.arange(len(nodes)), fanouts)
        edges = (last_edge.take(nodes) + 1 - np.cumsum(fanouts)).take(
            group_ids
        ) + np.arange(len(group_ids))
        edge_scores = weights.take(edges) + backward_scores.take(ends.take(edges))
        group_max = np.full(len(nodes), -np.inf)
        np.maximum.at(group_max, group_ids, edge_scores)
        log_totals[nodes] = group_max + np.log(
            np.bincount(group_ids, np.exp(edge_scores - group_max.take(group_ids)))
        )
        nodes = nodes.compress(~is_cut.take(nodes))
        backward_scores[nodes] = log_totals.take(nodes)
        nodes -= 1
    log_probs = weights + backward_scores.take(ends) - log_totals.take(starts)
    # A node's last edge absorbs the remaining probability mass.
    probs = np.exp(log_probs)
    probs[last_edge] = np.inf
    strides = lengths.astype(np.int16) * ~is_cut.take(ends)
    quantized = np.rint(log_probs / _QUANTIZATION_STEP) * _QUANTIZATION_STEP
    return is_cut[:-1], n_edges, pieces.astype(np.int32), strides, quantized, probs


def _find_top_k_per_group(
    scores: np.ndarray, group_ids: np.ndarray, k: int
) -> np.ndarray:
    """Return the indices of the top ``k`` scores in each contiguous group."""
    starts = find_run_starts(group_ids)
    remaining = scores.copy()
    sizes = np.diff(starts, append=len(group_ids))
    for _ in range(k):
        remaining[
            remaining == np.repeat(np.maximum.reduceat(remaining, starts), sizes)
        ] = -np.inf
    return np.flatnonzero(remaining == -np.inf)


def _shift_to_group_max(
    scores: np.ndarray, group_ids: np.ndarray, target_max: np.ndarray
) -> np.ndarray:
    """Shift the perturbed scores of each contiguous group so their maximum is ``target_max``."""
    starts = find_run_starts(group_ids)
    group_max = np.repeat(
        np.maximum.reduceat(scores, starts), np.diff(starts, append=len(group_ids))
    )
    with np.errstate(divide="ignore"):
        log_gaps = np.log(-np.expm1(scores - group_max)) - scores
    return -np.logaddexp(-target_max, log_gaps)


def _pop_best(agenda: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the best hypothesis of each text on the agenda, and the remaining agenda."""
    agenda = agenda[np.lexsort((-agenda["score"], agenda["text"]))]
    best_indices = find_run_starts(agenda["text"])
    return agenda[best_indices], np.delete(agenda, best_indices)


def _sample_uniform(keys: np.ndarray) -> np.ndarray:
    return ((splitmix64(keys) >> 12).view(np.int64) + 0.5) * 2.0**-52


def _sample_gumbel(keys: np.ndarray) -> np.ndarray:
    return -np.log(-np.log(_sample_uniform(keys)))
