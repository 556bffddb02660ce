"""License notice detection using a positional inverted index of rare words.

The first pass computes the document frequency of every word in the notices. Only the words with the
highest inverse document frequency (IDF) are indexed, by notice and position. The second pass looks
up each text's words in the index. Postings that imply the same notice start form a candidate, which
must contain all key phrases near their expected positions and enough of the notice's other words.

The counts and the index are bounded by the size of the notices, and no text is shuffled.
"""

import math
import re
from collections import Counter, defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airshed.llm.batches import map_texts
from airshed.llm.license_notices import NOTICES

MIN_SCORE = 0.7

# Maximum number of words by which names, years or omissions may shift part of a notice.
MAX_WORD_OFFSET = 8

_WORD_OFFSETS = sorted(range(-MAX_WORD_OFFSET, MAX_WORD_OFFSET + 1), key=abs)
_SCAN_SCHEMA = (
    "struct<n_words: bigint,"
    " licenses: array<struct<first_word: bigint, notice: int, label: string, score: double>>>"
)

# Lowercases A-Z and replaces non-alphanumeric ASCII characters with spaces.
_NORMALIZATION_TABLE = re.sub(rb"[^0-9a-z\x80-\xff]", b" ", bytes(range(256)).lower())


@dataclass(frozen=True)
class _LicenseTemplate:
    label: str
    words: list[bytes]
    key_phrases: list[tuple[int, list[bytes]]]


def scan_licenses(
    docs: DataFrame,
    notices: Sequence[tuple[str, str]] = NOTICES,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Add ``n_words`` and ``licenses``, an array of every match of ``notices`` in the text.

    A notice is a (label, text) pair with at least one key phrase in square brackets. Words are runs
    of letters, digits and non-ASCII characters, with A-Z lowercased, so punctuation and comment
    markers are ignored. Each match has the zero-based ``first_word`` of its first key phrase, the
    ``notice`` index, its ``label``, and a ``score``: the IDF-weighted fraction of the notice's
    words that matched. A verbatim notice always matches, with score 1.

    Null and empty texts have no words and no matches. Ids are not used and duplicate rows are
    preserved. Other columns pass through, except that existing output columns are replaced.
    """
    templates = [_parse_template(label, notice_text) for label, notice_text in notices]
    idf = _compute_idf(
        docs, {word for template in templates for word in template.words}
    )
    postings = _build_rare_word_index(templates, idf)

    def scan_text(text: bytes) -> tuple:
        words = _tokenize(text)
        votes = Counter(
            (notice_idx, text_pos - template_pos)
            for text_pos, word in enumerate(words)
            if word in postings
            for notice_idx, template_pos in postings[word]
        )
        scores: dict[tuple[int, int], float] = {}
        for (notice_idx, start), n_votes in votes.items():
            template = templates[notice_idx]
            if n_votes < min(2, len(template.words)):
                continue
            if notice_starts := _find_notice_starts(words, template, start):
                nearby_starts = (
                    start + shift
                    for shift in _WORD_OFFSETS
                    if (notice_idx, start + shift) in votes
                )
                score = _compute_match_score(
                    words, template, {*notice_starts, *nearby_starts}, idf
                )
                key = notice_starts[0] + template.key_phrases[0][0], notice_idx
                scores[key] = max(score, scores.get(key, 0))
        matches = [
            (*key, templates[key[1]].label, score) for key, score in scores.items()
        ]
        return len(words), sorted(match for match in matches if match[-1] >= min_score)

    scan_result = F.inline(F.array(map_texts(scan_text, _SCAN_SCHEMA, "text")))
    return docs.drop("n_words", "licenses").select("*", scan_result)


def _tokenize(text: bytes) -> list[bytes]:
    return text.translate(_NORMALIZATION_TABLE).split()


def _parse_template(label: str, notice_text: str) -> _LicenseTemplate:
    words, key_phrases = [], []
    for i, part in enumerate(
        map(_tokenize, re.split(rb"[\[\]]", notice_text.encode()))
    ):
        if i % 2 and part:
            key_phrases.append((len(words), part))
        words += part
    if not key_phrases:
        raise ValueError(f"A notice of {label} has no key phrase in square brackets.")
    return _LicenseTemplate(label, words, key_phrases)


def _compute_idf(docs: DataFrame, vocabulary: set[bytes]) -> dict[bytes, float]:
    # Emit an empty sentinel token for every text, so its count is the total number of documents.
    doc_terms = map_texts(
        lambda text: [b"", *vocabulary.intersection(_tokenize(text))],
        "array<binary>",
        "text",
    )
    count_rows = (
        docs.select(F.explode(doc_terms).alias("word"))
        .groupBy("word")
        .count()
        .collect()
    )
    doc_freq = Counter({bytes(word): count for word, count in count_rows})
    return {
        word: 1 + math.log((1 + doc_freq[b""]) / (1 + doc_freq[word]))
        for word in vocabulary
    }


def _build_rare_word_index(
    templates: Sequence[_LicenseTemplate], idf: dict[bytes, float]
) -> dict[bytes, list[tuple[int, int]]]:
    """Index the rarest third of each notice's words and the two rarest of each key phrase."""

    def get_rarest_words(words: list[bytes], n: int) -> list[bytes]:
        return sorted(set(words), key=lambda word: (-idf[word], word))[:n]

    postings = defaultdict(list)
    for notice_idx, template in enumerate(templates):
        indexed_words = set(
            get_rarest_words(template.words, max(2, len(template.words) // 3))
        )
        indexed_words.update(
            *(get_rarest_words(phrase, 2) for _, phrase in template.key_phrases)
        )
        for template_pos, word in enumerate(template.words):
            if word in indexed_words:
                postings[word].append((notice_idx, template_pos))
    return dict(postings)


def _find_notice_starts(
    words: list[bytes], template: _LicenseTemplate, candidate_start: int
) -> list[int]:
    """Return the notice start implied by each key phrase, or an empty list if any is missing."""
    notice_starts = []
    for template_pos, phrase in template.key_phrases:
        positions = (candidate_start + template_pos + shift for shift in _WORD_OFFSETS)
        phrase_start = next(
            (
                pos
                for pos in positions
                if pos >= 0 and words[pos : pos + len(phrase)] == phrase
            ),
            None,
        )
        if phrase_start is None:
            return []
        notice_starts.append(phrase_start - template_pos)
    return notice_starts


def _compute_match_score(
    words: list[bytes],
    template: _LicenseTemplate,
    starts: set[int],
    idf: dict[bytes, float],
) -> float:
    matched_words = (
        word
        for pos, word in enumerate(template.words)
        if any(
            0 <= start + pos < len(words) and words[start + pos] == word
            for start in starts
        )
    )
    return sum(map(idf.get, matched_words)) / sum(map(idf.get, template.words))
