"""Test the built-in queries on the sample corpus against brute-force results or held-out labels."""

import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest

from airshed.llm import queries
from tests.comparing import assert_rows_equal, rows
from tests.llm import brute_force


@pytest.fixture(scope="module")
def folder(samples) -> str:
    return f"{samples}/sf0.01"


def read_column_by_doc_id(folder: str, table: str, column: str) -> dict:
    data = pq.read_table(f"{folder}/{table}.parquet").to_pydict()
    return dict(zip(data["doc_id"], data[column]))


@pytest.fixture(scope="module")
def texts(folder) -> dict[int, str]:
    return read_column_by_doc_id(folder, "documents", "text")


def test_simhash_groups(spark, folder, texts):
    groups = brute_force.find_near_duplicates(list(texts.items()))
    expected = [
        (doc_id, f"{fingerprint:016x}", group_id)
        for doc_id, fingerprint, group_id in groups
    ]
    assert_rows_equal(queries.simhash_groups(spark, folder), expected)


def test_source_mix(spark, folder, texts):
    source_sizes, sampled_words = Counter(), Counter()
    actual = rows(queries.source_mix(spark, folder))
    for doc_id, size, _, _, n_words, source in actual:
        assert (
            size == len(brute_force.words(texts[doc_id])) and 0 <= n_words <= 2 * size
        )
        source_sizes[source] += size
        sampled_words[source] += n_words
    weights = {name: (5, 2, 1)[i % 3] for i, name in enumerate(sorted(source_sizes))}
    targets = brute_force.allocate_source_targets(source_sizes, weights, 1.5, 2)
    assert (
        len(actual) == len(texts) and {row[5]: row[2] for row in actual} == source_sizes
    )
    assert {row[5]: row[3] for row in actual} == pytest.approx(targets)
    assert dict(sampled_words) == pytest.approx(targets, rel=0.01)


def test_quality_outliers(spark, folder, texts):
    labels = read_column_by_doc_id(folder, "labels", "quality")
    actual = rows(queries.quality_outliers(spark, folder))
    assert [row[:6] for row in actual] == [
        (n, *brute_force.compute_text_statistics(texts[n])) for n in sorted(texts)
    ]
    correct = [
        kept == labels[n]
        for n, *_, failed, kept, _ in actual
        if n in labels and not failed
    ]
    assert sum(correct) >= 0.98 * len(correct)


def test_license_labels(spark, folder, texts):
    phrases = {
        "mit": "under the mit license",
        "apache-2": "apache license version 2",
        "cc-by-nc": "cc by nc",
    }
    actual = rows(queries.license_labels(spark, folder))
    assert len(actual) == len(texts)
    for doc_id, *match_stats, labels, score in actual:
        n_words, matches = brute_force.find_phrase_matches(texts[doc_id], phrases)
        starts = [pos for pos, _ in matches] or [None]
        matched_labels = {label for _, label in matches}
        assert match_stats == [
            n_words,
            len(matches),
            starts[0],
            starts[-1],
            ",".join(sorted(matched_labels)),
        ]
        assert matched_labels <= set(labels.split(",")) and (score > 0) == bool(labels)
        assert ("gpl-3" in labels) == (
            "General Public License, version 3" in texts[doc_id]
        )


def test_quality_scores(spark, folder, texts):
    labels = read_column_by_doc_id(folder, "labels", "quality")
    actual = rows(queries.quality_scores(spark, folder))
    assert [row[:2] for row in actual] == [
        (n, zlib.crc32(b"%d" % n) % 3 == 1) for n in sorted(texts)
    ]
    for label in (0, 1):
        predictions = [
            pred
            for n, held_out, _, pred in actual
            if held_out and labels.get(n) == label
        ]
        assert predictions.count(label) >= 0.9 * len(predictions) > 0


def test_sampled_segmentations(spark, folder, texts):
    actual = rows(queries.sampled_segmentations(spark, folder), "doc_id", "round_trip")
    assert set(actual) == {(doc_id, True) for doc_id in texts}


def test_deduplicated_lines(spark, folder, texts):
    deduped = brute_force.remove_repeated_lines(list(texts.items()))
    expected = [
        (n, texts[n].count("\n") + 1, n_dropped, brute_force.sha256(text))
        for n, text, n_dropped in deduped
    ]
    assert_rows_equal(queries.deduplicated_lines(spark, folder), expected)


def test_deduplicated_passages(spark, folder, texts):
    expected = [
        (n, len(brute_force.words(texts[n])), len(removed), brute_force.sha256(text))
        for n, text, removed in brute_force.remove_repeated_passages(
            list(texts.items())
        )
    ]
    assert_rows_equal(queries.deduplicated_passages(spark, folder), expected)


@pytest.mark.parametrize(
    "job",
    [queries.quality_outliers, queries.license_labels, queries.deduplicated_passages],
)
def test_standalone_jobs_handle_empty_input(spark, folder, tmp_path, job):
    pq.write_table(
        pq.read_table(f"{folder}/documents.parquet")[:0], tmp_path / "documents.parquet"
    )
    assert job(spark, str(tmp_path)).isEmpty()
