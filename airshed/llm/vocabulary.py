"""A SentencePiece vocabulary stored as arrays that can be serialized and sent to executors."""

import os
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

DEFAULT_MODEL = "piece_bpe_32k.model"

_SPACE_MARK = "▁"
_CONTINUATION_BYTES = slice(0x80, 0xC0)

# Detects normalizing models via extra spaces, a ligature, a full-width letter and a rare character.
_ROUND_TRIP_TEXT = " A  ﬁＡ\n\U0001d11e "


@dataclass(frozen=True)
class Vocabulary:
    """Lookup tables of UTF-8 ``surfaces``, ``lengths`` and ``log_probs``, indexed by piece id.

    In the trie, the child of node n for byte b is ``children[rows[n] + b]``, provided that child's
    ``parents`` entry is n. ``spelled[n]`` is the id of the piece ending at node n, or -1 if none.
    ``separable[a, b]`` is true if no piece or character contains byte a followed by byte b.
    ``prefix`` is the dummy space, if any, that the model prepends to a text.
    """

    surfaces: pa.Array
    lengths: np.ndarray
    log_probs: np.ndarray
    is_character: np.ndarray
    byte_ids: np.ndarray
    rows: np.ndarray
    children: np.ndarray
    parents: np.ndarray
    spelled: np.ndarray
    separable: np.ndarray
    prefix: bytes

    def gaps(self, text: bytes) -> np.ndarray:
        """Return a mask of the adjacent byte pairs that every segmentation splits."""
        data = np.frombuffer(text, np.uint8)
        return self.separable.take(data[:-1].astype(np.uint16) << 8 | data[1:])

    def stretches(self, text: bytes, chunk_size: int) -> Iterator[bytes]:
        """Split text at the next guaranteed piece boundary after every ``chunk_size`` bytes."""
        start = 0
        for offset in range(chunk_size, len(text), chunk_size):
            is_boundary = self.gaps(text[offset - 1 : offset + chunk_size])
            if is_boundary.any():
                end = offset + int(is_boundary.argmax())
                yield text[start:end]
                start = end
        yield text[start:]

    def matches(
        self, data: np.ndarray, word_ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the count and ids (longest first) of the pieces starting at each byte of ``data``.

        Pieces never cross a word boundary. Out-of-vocabulary characters use byte fallback.
        """
        in_word = np.ones(len(data) + 1, bool)
        in_word[word_ends] = False
        counts = np.zeros(len(data), int)
        needs_fallback = np.ones(len(data), bool)
        matches_by_length = []
        offsets, nodes = self._followed(np.arange(len(data)), np.zeros(1, int), data)
        while len(offsets):
            pieces = self.spelled.take(nodes)
            terminal_indices = np.flatnonzero(pieces >= 0)
            starts = offsets.take(terminal_indices)
            pieces = pieces.take(terminal_indices)
            matches_by_length.append((starts, pieces))
            np.add.at(counts, starts, 1)
            needs_fallback[starts.compress(self.is_character.take(pieces))] = False
            active_indices = np.flatnonzero(
                in_word[len(matches_by_length) :].take(offsets)
            )
            offsets = offsets.take(active_indices)
            offsets, nodes = self._followed(
                offsets,
                nodes.take(active_indices),
                data[len(matches_by_length) :].take(offsets),
            )
        counts += needs_fallback
        ids = np.empty(counts.sum(), int)
        write_offsets = np.cumsum(counts)
        for starts, pieces in [
            (np.flatnonzero(needs_fallback), self.byte_ids[data[needs_fallback]]),
            *matches_by_length,
        ]:
            write_offsets[starts] = slots = write_offsets.take(starts) - 1
            ids[slots] = pieces
        return counts, ids

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each id list to bytes, or null if the list is null or has a null or unknown id."""
        decoded = self._joined(ids)
        without_prefix = pc.binary_replace_slice(decoded, 0, len(self.prefix), b"")
        texts = pc.if_else(
            pc.starts_with(decoded, self.prefix), without_prefix, decoded
        )
        return pc.if_else(ids.is_valid(), texts, None)

    def _followed(
        self, offsets: np.ndarray, nodes: np.ndarray, next_bytes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Advance trie nodes by one byte and return the start offsets and children that match."""
        children = self.children.take(self.rows.take(nodes) + next_bytes).astype(int)
        valid_indices = np.flatnonzero(self.parents.take(children) == nodes)
        return offsets.take(valid_indices), children.take(valid_indices)

    def _joined(self, ids: pa.ListArray) -> pa.Array:
        """Concatenate each list's surfaces by reusing the contiguous buffer from ``take``."""
        flat_ids = ids.values.fill_null(-1).to_numpy()
        list_offsets = ids.offsets.to_numpy()
        clipped_ids = flat_ids.clip(0, len(self.surfaces) - 1)
        pieces = self.surfaces.take(clipped_ids)
        _, offsets_buffer, data = pieces.buffers()
        byte_offsets = np.frombuffer(offsets_buffer, np.int32, len(pieces) + 1).take(
            list_offsets
        )
        texts = pa.Array.from_buffers(
            pa.binary(), len(ids), [None, pa.py_buffer(byte_offsets), data]
        )
        n_unknown = np.diff(
            np.searchsorted(np.flatnonzero(clipped_ids != flat_ids), list_offsets)
        )
        return pc.if_else(n_unknown == 0, texts, None)


def load_vocabulary(model_path: str | None = None) -> Vocabulary:
    """Load a model's vocabulary, by default from ``DEFAULT_MODEL`` in ``$TOKENIZER_DIR``.

    The model must be lossless (byte fallback, no normalization) and must split on spaces.
    Unigram scores are already log probabilities. BPE scores are only ranks, so probabilities are
    derived from the piece order using Zipf's law.
    """
    path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    model = SentencePieceProcessor(model_file=path)
    pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())]
    special_checks = (
        model.is_byte,
        model.is_control,
        model.is_unknown,
        model.is_unused,
    )
    normal_ids = [
        i for i in range(len(pieces)) if not any(check(i) for check in special_checks)
    ]
    spans_words = any(_SPACE_MARK in pieces[i].lstrip(_SPACE_MARK) for i in normal_ids)
    if spans_words or model.decode(model.encode(_ROUND_TRIP_TEXT)) != _ROUND_TRIP_TEXT:
        raise ValueError(f"{path} is not a lossless model that splits at spaces.")

    surfaces = [b""] * len(pieces)
    byte_ids = [model.piece_to_id(f"<0x{value:02X}>") for value in range(256)]
    for value, i in enumerate(byte_ids):
        surfaces[i] = bytes([value])
    transitions, terminal_nodes = {}, []
    for i in normal_ids:
        surfaces[i], node = pieces[i].replace(_SPACE_MARK, " ").encode(), 0
        for value in surfaces[i]:
            node = transitions.setdefault(node * 256 + value, len(transitions) + 1)
        terminal_nodes.append(node)
    node_piece_ids = np.full(len(transitions) + 1, -1)
    node_piece_ids[terminal_nodes] = normal_ids
    row_offsets, children, parents = _build_packed_trie(np.array(list(transitions)))

    separable = np.ones((256, 256), bool)
    separable[:, _CONTINUATION_BYTES] = False
    for pair in {pair for i in normal_ids for pair in pairwise(surfaces[i])}:
        separable[pair] = False

    scores = np.array([model.get_score(i) for i in normal_ids])
    if (scores == np.rint(scores)).all():
        zipf_weights = 1 / np.arange(1, len(scores) + 1)
        scores = np.log(zipf_weights / zipf_weights.sum())
    log_probs = np.full(len(pieces), scores.min())
    log_probs[normal_ids] = scores
    return Vocabulary(
        surfaces=pa.array(surfaces, pa.binary()),
        lengths=np.array([len(surface) for surface in surfaces]),
        log_probs=log_probs,
        is_character=np.array([len(piece) == 1 for piece in pieces]),
        byte_ids=np.array(byte_ids, np.int32),
        rows=row_offsets,
        children=children,
        parents=parents,
        spelled=node_piece_ids,
        separable=separable,
        prefix=b" " if pieces[model.encode("a")[0]].startswith(_SPACE_MARK) else b"",
    )


def _build_packed_trie(
    transitions: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build a trie's row offsets, children and parents, trimming each row to its used byte range.

    ``transitions[n] == 256 * p + b`` means that node n + 1 is the child of node p for byte b.
    """
    parents, byte_values = np.divmod(transitions, 256)
    min_byte = np.full(len(transitions) + 1, 256)
    max_byte = np.zeros(len(transitions) + 1, int)
    np.minimum.at(min_byte, parents, byte_values)
    np.maximum.at(max_byte, parents, byte_values)
    widths = np.maximum(max_byte + 1 - min_byte, 0)
    row_offsets = 256 + np.cumsum(widths) - widths - min_byte
    children = np.zeros(widths.sum() + 512, np.int32)
    children[row_offsets[parents] + byte_values] = np.arange(1, len(transitions) + 1)
    return row_offsets, children, np.append(-1, parents)
