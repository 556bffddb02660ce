import random
from functools import partial
from itertools import combinations

import numpy as np
import pytest

from airshed.llm import simhash
from airshed.operators.components import with_component
from tests.comparing import sort_rows, rows
from tests.llm import brute_force
from tests.llm.made_up import (
    assert_columns_preserved,
    make_edge_case_documents,
    documents,
    prose,
)


def to_unsigned(bits: int) -> int:
    return bits % 2**64


def collect_duplicate_groups(spark, docs) -> list[tuple]:
    groups_df = simhash.find_near_duplicate_groups(documents(spark, docs))
    return sort_rows(
        (doc_id, to_unsigned(bits), group_id)
        for doc_id, bits, group_id in rows(groups_df)
    )


@pytest.mark.parametrize("radius", [1, 2, 3, 4])
def test_masks_cover_all_bit_differences_within_radius(radius):
    bit_positions = np.array(list(combinations(range(64), radius)), np.uint64)
    uncovered = (np.uint64(1) << bit_positions).sum(axis=1)
    for mask in simhash.build_covering_masks(radius):
        uncovered = uncovered[(uncovered & np.uint64(to_unsigned(mask))) != 0]
    assert len(uncovered) == 0


def test_edge_cases_match_brute_force(spark):
    docs = make_edge_case_documents()
    assert collect_duplicate_groups(spark, docs) == sort_rows(
        brute_force.find_near_duplicates(docs)
    )


def test_groups_transitive_near_duplicates_across_tasks(spark, scattered, monkeypatch):
    monkeypatch.setattr(
        simhash, "with_component", partial(with_component, links_per_task=30)
    )
    words = prose(1, 900).split()
    docs = [
        (100 - step, " ".join(words[3 * step : 3 * step + 700])) for step in range(60)
    ]
    expected = brute_force.find_near_duplicates(docs)
    fingerprints = {doc_id: bits for doc_id, bits, _ in expected}
    assert (
        max(
            (bits ^ fingerprints[group_id]).bit_count()
            for _, bits, group_id in expected
        )
        > 4
    )
    assert collect_duplicate_groups(spark, docs) == sort_rows(expected)


def test_splitting_oversized_buckets_preserves_connected_components(spark):
    rng = random.Random(1)
    fingerprints = {
        sum(1 << bit for bit in rng.sample(range(40), rng.randint(1, 6)))
        for _ in range(900)
    }
    fingerprints_df = spark.createDataFrame(
        [(bits,) for bits in fingerprints], "fingerprint BIGINT"
    )
    parent = {bits: bits for bits in fingerprints}

    def find_root(bits: int) -> int:
        return bits if parent[bits] == bits else find_root(parent[bits])

    for a, b in rows(
        simhash.find_spanning_edges(
            fingerprints_df, radius=2, bucket_size=32
        ).distinct()
    ):
        parent[max(find_root(a), find_root(b))] = min(find_root(a), find_root(b))
    assert {
        bits: find_root(bits) for bits in fingerprints
    } == brute_force.cluster_by_hamming_distance(list(fingerprints), 2)


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    text, other_text = prose(1, 100), prose(2, 100)
    docs = [
        (3, text),
        (3, text),
        (3, text + " "),
        (4, text),
        (None, other_text),
        (6, ""),
        (5, None),
    ]
    deduped_df = simhash.drop_near_duplicates(documents(spark, docs))
    assert rows(deduped_df, "doc_id") == [(None,), (3,), (5,)]
    assert_columns_preserved(deduped_df)
