import math
import os
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from airshed.llm.batches import splitmix64
from airshed.llm.lattice import WINDOW_BYTES, sample_paths
from airshed.llm.segmentation import decode, sample_segmentations
from airshed.llm.vocabulary import DEFAULT_MODEL, load_vocabulary
from tests.comparing import rows
from tests.llm.made_up import make_edge_case_documents, documents, prose

TEXT, ALPHA, TRIALS = "the end", 0.15, 20_000


@pytest.fixture(scope="module")
def vocabulary():
    return load_vocabulary()


@pytest.fixture(scope="module")
def model():
    return SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    )


@pytest.fixture(scope="module")
def chances(vocabulary, model) -> dict[tuple, float]:
    """Compute the probability of each segmentation of ``TEXT`` by exhaustive enumeration."""

    def enumerate_paths(suffix: str) -> list[tuple]:
        splits = (
            (model.piece_to_id(suffix[:n]), suffix[n:])
            for n in range(1, len(suffix) + 1)
        )
        valid_splits = ((head, tail) for head, tail in splits if head != model.unk_id())
        return (
            [
                (head, *ids)
                for head, tail in valid_splits
                for ids in enumerate_paths(tail)
            ]
            if suffix
            else [()]
        )

    paths = enumerate_paths(f" {TEXT}".replace(" ", "▁"))
    weights = np.exp([ALPHA * vocabulary.log_probs[list(ids)].sum() for ids in paths])
    return dict(zip(paths, weights / weights.sum()))


@pytest.fixture(params=[WINDOW_BYTES, 2], ids=["at once", "word by word"])
def draws(request, vocabulary):
    def draw_samples(n_trials: int, n_samples: int) -> list:
        texts = [f" {TEXT}".encode()] * n_trials
        seeds = splitmix64(np.arange(n_trials, dtype=np.uint64))
        return list(
            sample_paths(texts, seeds, vocabulary, ALPHA, n_samples, request.param)
        )

    return draw_samples


def test_requesting_excess_samples_returns_each_segmentation_once(draws, chances):
    samples = [sample for sample in draws(1, len(chances) + 3) if len(sample.texts)]
    assert len(samples) == len(chances) > 30
    probabilities = {
        tuple(sample.ids[0].as_py()): math.exp(sample.log_probs[0])
        for sample in samples
    }
    assert probabilities == pytest.approx(chances, rel=1e-5)
    assert {sample.log_inclusions[0] for sample in samples} == {0}


def test_distribution_matches_sampling_without_replacement(draws, chances):
    first_counts, second_counts = (
        Counter(map(tuple, sample.ids.to_pylist())) for sample in draws(TRIALS, 2)
    )
    for ids, p in chances.items():
        p_second = sum(q * p / (1 - q) for other, q in chances.items() if other != ids)
        for observed, expected in ((first_counts, p), (second_counts, p_second)):
            assert (
                abs(observed[ids] - TRIALS * expected)
                < 5 * math.sqrt(TRIALS * expected) + 3
            )


def test_second_sample_matches_conditional_distribution_when_one_path_dominates(
    vocabulary, chances
):
    inverse_temperature = 40
    weights = {ids: p**inverse_temperature for ids, p in chances.items()}
    best_path = max(weights, key=weights.get)
    remaining_weight = sum(
        weight for ids, weight in weights.items() if ids != best_path
    )
    assert remaining_weight < 1e-3 * weights[best_path]
    texts = [f" {TEXT}".encode()] * TRIALS
    seeds = splitmix64(np.arange(TRIALS, dtype=np.uint64))
    _, second_sample = sample_paths(
        texts, seeds, vocabulary, ALPHA * inverse_temperature, 2
    )
    observed = Counter(map(tuple, second_sample.ids.to_pylist()))
    for ids in weights.keys() - {best_path}:
        expected = TRIALS * weights[ids] / remaining_weight
        assert abs(observed[ids] - expected) < 5 * math.sqrt(expected) + 3


def test_inclusion_probabilities_give_unbiased_estimates(draws, chances):
    estimate = sum(
        np.exp(sample.log_probs - sample.log_inclusions)
        @ sample.ids.value_lengths().to_numpy()
        for sample in draws(TRIALS, 4)
    )
    mean_length = sum(len(ids) * p for ids, p in chances.items())
    assert estimate / TRIALS == pytest.approx(mean_length, rel=0.02)


@pytest.mark.parametrize(
    "text, expected",
    [
        (" the end", [" the", " end"]),
        ("梦\U0001d11e梦", ["梦", "\U0001d11e", "梦"]),
        ("12345", ["12", "34", "5"]),
        ("aaaaaaa", ["aaaaaaa"]),
        ("", [""]),
    ],
)
def test_chunk_boundaries_do_not_split_pieces_or_characters(vocabulary, text, expected):
    assert [
        chunk.decode() for chunk in vocabulary.stretches(text.encode(), 2)
    ] == expected


def test_samples_are_distinct_when_only_last_chunk_is_ambiguous(vocabulary):
    texts = [b"7" * 500 + b" the end", b" other"]
    seeds = np.arange(2, dtype=np.uint64)
    samples = list(sample_paths(texts, seeds, vocabulary, ALPHA, 5, stretch_bytes=16))
    assert len({tuple(sample.ids[0].as_py()) for sample in samples}) == 5
    assert {vocabulary.decode(sample.ids)[0].as_py() for sample in samples} == {
        texts[0]
    }
    for batched, single in zip(
        samples, sample_paths(texts[1:], seeds[1:], vocabulary, ALPHA, 5)
    ):
        assert batched.ids[1] == single.ids[0]
        assert batched.log_inclusions[1] == single.log_inclusions[0]


def test_peak_memory_is_bounded_for_long_text(vocabulary):
    text = np.random.default_rng(0).bytes(1 << 20).hex().encode()
    tracemalloc.start()
    samples = list(
        sample_paths([text], np.ones(1, np.uint64), vocabulary, ALPHA, 2, 16 << 10)
    )
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes < 10 * len(text)
    assert [vocabulary.decode(sample.ids)[0].as_py() for sample in samples] == [
        text,
        text,
    ]


def test_edge_case_samples_are_distinct_and_round_trip(spark, vocabulary, model):
    texts = [text for _, text in make_edge_case_documents()] + [
        "a▁b <s>  <0x41> ",
        "a" * 3000,
        "梦" * 500,
    ]
    sampled_df = sample_segmentations(
        documents(spark, enumerate(texts)), vocabulary, samples=4
    )
    decoded_df = sampled_df.withColumn("decoded", decode("ids", vocabulary))
    samples = defaultdict(list)
    for n, ids, text, round_trip in rows(
        decoded_df, "doc_id", "ids", "decoded", "round_trip"
    ):
        assert round_trip and text == model.decode(ids) == (texts[n] or "")
        samples[n].append(tuple(ids))
    for n, text in enumerate(texts):
        assert (
            len(set(samples[n]))
            == len(samples[n])
            >= (4 if text and "a" in text else 1)
        )


def test_samples_depend_on_seed_and_key_but_not_partitioning(spark, vocabulary):
    docs = [(n % 20 or None, prose(1, 80)) for n in range(30)]
    coalesced = rows(
        sample_segmentations(documents(spark, docs).coalesce(1), vocabulary)
    )
    repartitioned = rows(
        sample_segmentations(documents(spark, docs[::-1]).repartition(3), vocabulary)
    )
    assert coalesced == repartitioned and len(coalesced) == 90
    assert len({tuple(ids) for _, _, ids, *_ in coalesced}) == 60
    assert (
        rows(sample_segmentations(documents(spark, docs), vocabulary, seed=1))
        != repartitioned
    )


def test_decode_handles_null_special_and_invalid_ids(spark, vocabulary, model):
    id_lists = [
        None,
        [],
        [model.bos_id(), *model.encode("a")],
        [3 + 0xFF],
        [-1],
        [10**6],
        [None],
    ]
    input_df = spark.createDataFrame(
        enumerate(id_lists), "n INT, ids ARRAY<INT>"
    ).coalesce(1)
    actual = [text for _, text in rows(input_df.select("n", decode("ids", vocabulary)))]
    assert actual == [None, "", "a", "�", None, None, None]
