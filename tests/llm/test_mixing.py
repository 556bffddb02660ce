from collections import Counter

import pytest

from airshed.llm.mixing import mix_sources, resample_documents
from airshed.llm.queries import build_standard_mixture
from tests.comparing import rows
from tests.llm import brute_force
from tests.llm.made_up import (
    assert_columns_preserved,
    make_edge_case_documents,
    documents,
    prose,
)

WEIGHTS = {"books": 5.0, "code": 2.0, "web": 2.0, None: 1.0, "absent": 9.0}
SOURCES = ["web"] * 6 + ["code", "code", "books", None, "unweighted"]
DOCS = [
    (n, prose(n, 5 + n * 7 % 60), "en", SOURCES[n % len(SOURCES)]) for n in range(220)
]
SETTINGS = {"volume": 0.8, "max_repeats": 2, "block_words": 16, "blocks_per_shard": 25}


def build_mix_plan(spark, docs, **settings):
    weights_df = spark.createDataFrame(WEIGHTS.items(), "source STRING, weight DOUBLE")
    return mix_sources(documents(spark, docs), weights_df, **SETTINGS, **settings)


def count_words_by_source(docs) -> Counter:
    return Counter(
        source for _, text, _, source in docs for _ in brute_force.words(text)
    )


@pytest.fixture(scope="module")
def mixture(spark):
    return build_mix_plan(spark, DOCS)


def test_capped_source_shortfall_is_redistributed_by_weight(mixture):
    expected = brute_force.allocate_source_targets(
        count_words_by_source(DOCS), WEIGHTS, 0.8, 2
    )
    assert (
        expected["books"] == 2 * count_words_by_source(DOCS)["books"]
        and expected["unweighted"] == 0
    )
    sampled_words = Counter()
    for source, size, target, n_words in rows(
        mixture.documents, "source", "size", "target", "taken"
    ):
        assert target == pytest.approx(expected[source]) and 0 <= n_words <= 2 * size
        sampled_words[source] += n_words
    assert dict(sampled_words) == pytest.approx(expected, abs=16)


def test_blocks_are_allocated_by_highest_sainte_lague_quotient(mixture):
    targets = dict(rows(mixture.documents, "source", "target"))
    source_sizes = count_words_by_source(DOCS)
    allocated = Counter()
    expected = Counter()
    while allocated.total() * 16 < sum(targets.values()):
        eligible_sources = [
            name
            for name in ("books", "code", "web", None)
            if allocated[name] * 16 < 2 * source_sizes[name]
        ]
        next_source = max(
            eligible_sources, key=lambda name: targets[name] / (2 * allocated[name] + 1)
        )
        expected[allocated.total() // 25, next_source] += 1
        allocated[next_source] += 1
    assert {
        (shard, source): blocks for shard, source, blocks in rows(mixture.quotas)
    } == expected


def test_spans_fill_fixed_size_blocks_and_respect_max_repeats(mixture):
    block_sizes, usage_counts = Counter(), Counter()
    for _, source, block, doc_id, first_word, n_words in rows(mixture.spans):
        block_sizes[source, block] += n_words
        usage_counts.update(
            (doc_id, pos) for pos in range(first_word, first_word + n_words)
        )
    # Only the last block of a source that reaches its repeat cap can be partially filled.
    assert [source for (source, _), size in block_sizes.items() if size != 16] in (
        [],
        ["books"],
    )
    assert max(usage_counts.values()) == 2
    sampled_words = +Counter(dict(rows(mixture.documents, "doc_id", "taken")))
    assert Counter(doc_id for doc_id, _ in usage_counts.elements()) == sampled_words


def test_mixture_depends_on_seed_but_not_row_order(spark, mixture, scattered):
    assert rows(build_mix_plan(spark, DOCS[::-1]).documents) == rows(mixture.documents)
    assert rows(build_mix_plan(spark, DOCS, seed=1).documents) != rows(
        mixture.documents
    )


def test_edge_case_rows_are_resampled_according_to_plan(spark):
    docs = [
        (*doc, None, ("b", "b", None, "B")[n % 4])
        for n, doc in enumerate(make_edge_case_documents())
    ]
    input_df = documents(spark, docs)
    mixture = build_standard_mixture(input_df)
    expected = brute_force.allocate_source_targets(
        count_words_by_source(docs), {"B": 5, "b": 2, None: 1}, 1.5, 2
    )
    assert dict(rows(mixture.documents, "source", "target")) == pytest.approx(expected)

    plan = rows(mixture.documents, "doc_id", "size", "taken")
    assert len(plan) == len(docs)
    expected_copies = Counter(
        n
        for n, size, n_sampled in plan
        if size
        for _ in range(int(n_sampled / size + 0.5))
    )
    resampled_df = resample_documents(input_df, mixture)
    assert (
        Counter(doc_id for (doc_id,) in rows(resampled_df, "doc_id")) == expected_copies
    )
    assert_columns_preserved(resampled_df)
