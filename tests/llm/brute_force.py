"""Brute-force reference implementations of the operators, for small ``(doc_id, text)`` inputs."""

import hashlib
import math
import re
from collections import Counter

import numpy as np
import xxhash


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lowercase_ascii(text: str | None) -> str:
    return re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")


def sha256(text: str | None) -> str:
    return hashlib.sha256((text or "").encode()).hexdigest()


def rank(doc_id: int | None) -> float:
    return math.inf if doc_id is None else doc_id


def simhash(text: str | None, shingle_words: int = 4) -> int:
    tokens = words(lowercase_ascii(text))
    starts = range(max(len(tokens) - shingle_words, 0) + 1) if tokens else ()
    shingles = (
        " ".join(tokens[start : start + shingle_words]).encode() for start in starts
    )
    hash_bits = [f"{xxhash.xxh64_intdigest(shingle, 42):064b}" for shingle in shingles]
    majority_bits = (
        "01"[2 * column.count("1") > len(hash_bits)] for column in zip(*hash_bits)
    )
    return int("0" + "".join(majority_bits), 2)


def cluster_by_hamming_distance(fingerprints: list[int], radius: int) -> dict[int, int]:
    """Map each unsigned fingerprint to the smallest fingerprint in its connected component."""
    values = np.array(sorted(set(fingerprints)), np.uint64)
    components = {}
    for root in values.tolist():
        stack = [root]
        while stack:
            if (value := stack.pop()) not in components:
                components[value] = root
                stack += values[
                    np.bitwise_count(values ^ np.uint64(value)) <= radius
                ].tolist()
    return components


def find_near_duplicates(docs: list[tuple], radius: int = 4) -> list[tuple]:
    """Return each row's id, its fingerprint and the smallest id in its cluster."""
    fingerprints = [
        (doc_id, simhash(text))
        for doc_id, text in sorted(docs, key=lambda doc: rank(doc[0]))
    ]
    components = cluster_by_hamming_distance([bits for _, bits in fingerprints], radius)
    min_ids = {}
    return [
        (doc_id, bits, min_ids.setdefault(components[bits], doc_id))
        for doc_id, bits in fingerprints
    ]


def remove_repeated_lines(docs: list[tuple], min_chars: int = 10) -> list[tuple]:
    """Return each row's id, deduplicated text and number of dropped lines."""
    first_doc_ids, results = {}, []
    for doc_id, text in sorted(docs, key=lambda doc: rank(doc[0])):
        lines, kept_lines = (text or "").split("\n"), []
        for line in lines:
            key = lowercase_ascii(line.strip(" \t\n\v\f\r"))
            if len(key) < min_chars or first_doc_ids.setdefault(key, doc_id) == doc_id:
                kept_lines.append(line)
        results.append(
            (doc_id, text and "\n".join(kept_lines), len(lines) - len(kept_lines))
        )
    return results


def remove_repeated_passages(docs: list[tuple], window_size: int = 50) -> list[tuple]:
    """Return each row's id, remaining words joined by spaces, and the positions of removed words."""
    first_doc_ids, results = {}, []
    for doc_id, text in sorted(docs, key=lambda doc: rank(doc[0])):
        tokens, removed_positions = words(text), set()
        for start in range(len(tokens) - window_size + 1):
            if (
                first_doc_ids.setdefault(
                    " ".join(tokens[start : start + window_size]), doc_id
                )
                != doc_id
            ):
                removed_positions.update(range(start, start + window_size))
        kept_words = (
            word for i, word in enumerate(tokens) if i not in removed_positions
        )
        results.append((doc_id, " ".join(kept_words), sorted(removed_positions)))
    return results


def compute_text_statistics(text: str | None) -> tuple[int, int, int, int, int]:
    """Count words, code points in words, symbols, duplicate lines and words in repeated trigrams."""
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        start + i
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for i in range(3)
    }
    n_symbols = sum(map((text or "").count, "#*$%&|<>"))
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def find_phrase_matches(
    text: str | None, phrases: dict[str, str]
) -> tuple[int, list[tuple[int, str]]]:
    """Return the word count, and the start position and label of each phrase match."""
    tokens = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercase_ascii(text))
    tokenized_phrases = [(label, phrase.split()) for label, phrase in phrases.items()]
    return len(tokens), [
        (start, label)
        for start, word in enumerate(tokens)
        for label, phrase in tokenized_phrases
        if word == phrase[0] and tokens[start : start + len(phrase)] == phrase
    ]


def diff_paragraphs(
    old: str | None, new: str | None
) -> tuple[list[int], list[int], float]:
    """Return signed digests of removed and added paragraphs, and the multiset Jaccard similarity."""

    def count_digests(text: str | None) -> Counter:
        digests = (
            xxhash.xxh64_digest(p.encode(), 42) for p in (text or "").split("\n") if p
        )
        return Counter(int.from_bytes(digest, signed=True) for digest in digests)

    before = count_digests(old)
    after = count_digests(new)
    union_size = (before | after).total()
    similarity = (before & after).total() / union_size if union_size else 1.0
    return (
        sorted((before - after).elements()),
        sorted((after - before).elements()),
        similarity,
    )


def allocate_source_targets(
    sizes: dict, weights: dict, volume: float, max_repeats: int
) -> dict:
    """Allocate the volume by weight, redistributing any excess above a source's cap."""
    capped = {}
    while True:
        uncapped_weights = {
            name: weights.get(name, 0) for name in sizes if name not in capped
        }
        remaining = volume * sum(sizes.values()) - sum(capped.values())
        scale = remaining / (sum(uncapped_weights.values()) or math.inf)
        targets = {name: weight * scale for name, weight in uncapped_weights.items()}
        over_cap = [
            name for name in targets if targets[name] > max_repeats * sizes[name]
        ]
        if not over_cap:
            return capped | targets
        capped |= {name: max_repeats * sizes[name] for name in over_cap}
