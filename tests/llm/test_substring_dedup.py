import random
from itertools import pairwise

import pytest

from airshed.llm.substring_dedup import drop_repeated_passages
from tests.comparing import sort_rows, rows
from tests.llm import brute_force
from tests.llm.made_up import (
    assert_columns_preserved,
    make_edge_case_documents,
    documents,
    prose,
)


def assert_matches_brute_force(spark, docs, min_words: int, anchor_words: int) -> None:
    deduped_df = drop_repeated_passages(
        documents(spark, docs), min_words, anchor_words, "spans"
    )
    actual = []
    for doc_id, text, spans in rows(deduped_df, "doc_id", "text", "spans"):
        assert all(left["end"] < right["start"] for left, right in pairwise(spans))
        removed = [pos for span in spans for pos in range(span["start"], span["end"])]
        actual.append((doc_id, " ".join(brute_force.words(text)), removed))
    assert sort_rows(actual) == sort_rows(
        brute_force.remove_repeated_passages(docs, min_words)
    )
    assert_columns_preserved(deduped_df)


def test_edge_cases_match_brute_force(spark):
    assert_matches_brute_force(spark, make_edge_case_documents(), 50, 20)


@pytest.mark.parametrize("anchor_words", [3, 12])
def test_finds_duplicates_not_shared_with_first_anchor_occurrence(
    spark, scattered, anchor_words
):
    rng = random.Random(1)
    docs = [(rng.randrange(50), " ".join(rng.choices("ab", k=60))) for _ in range(40)]
    assert_matches_brute_force(spark, docs, 12, anchor_words)


def test_applies_fifty_word_threshold_and_preserves_whitespace(spark):
    passage = prose(1, 50).split()
    below_threshold = f"  a\n{' '.join(passage[1:])}\tc"
    docs = [
        (1, " ".join(passage)),
        (2, "  a\n" + "\n".join(passage) + " b\n"),
        (3, below_threshold),
        (4, None),
    ]
    actual = rows(drop_repeated_passages(documents(spark, docs)), "doc_id", "text")
    assert actual == [docs[0], (2, "  a\nb\n"), *docs[2:]]
