from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from airshed.llm.documents import materialize_with_cleanup
from tests.comparing import sort_rows, rows
from tests.llm import brute_force
from tests.llm.made_up import (
    assert_columns_preserved,
    make_edge_case_documents,
    documents,
    junk,
    prose,
    table,
)

FOOTER = "Read more on the next page."
GOOD_DOCS = [
    (n, f"{prose(n, 60 + n % 90)}\n{FOOTER}", "en", "abc"[n % 3])
    for n in range(100, 280)
]
BAD_DOCS = [(n, junk(n, 80), "en", "abc"[n % 3]) for n in range(300, 360)]

# A good document reflowed onto a single line, so only near-duplicate detection catches it.
REFLOWED_DOC = (400, GOOD_DOCS[0][1].replace("\n", " "), "en", "a")
CORPUS = [
    *GOOD_DOCS,
    *BAD_DOCS,
    REFLOWED_DOC,
    *((*doc, None, None) for doc in make_edge_case_documents()),
]


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    path = tmp_path_factory.mktemp("corpus")
    pq.write_table(table(CORPUS), path / "documents.parquet")
    labels = [
        {"doc_id": doc[0], "quality": int(doc in GOOD_DOCS)}
        for doc in GOOD_DOCS + BAD_DOCS
    ]
    pq.write_table(pa.Table.from_pylist(labels), path / "labels.parquet")
    return str(path)


def run_all_stages(spark, docs, data_dir: str) -> list:
    results = [documents(spark, docs)]
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialize_with_cleanup(stage(spark, results[-1], data_dir)))
    assert all(result.dtypes == results[0].dtypes for result in results[:-1])
    return results[1:]


def test_each_stage_processes_previous_stage_output(spark, folder):
    *results, encoded_df = run_all_stages(spark, CORPUS, folder)
    filtered, line_deduped, near_deduped, mixed = (
        rows(result, "doc_id", "text") for result in results
    )
    for result in results:
        assert_columns_preserved(result)
        assert result.filter("n_chars IS DISTINCT FROM length(text)").isEmpty()

    retained_ids = {doc_id for doc_id, _ in filtered}
    assert retained_ids >= {
        doc[0] for doc in [*GOOD_DOCS, REFLOWED_DOC]
    } and retained_ids.isdisjoint(doc[0] for doc in BAD_DOCS)
    assert line_deduped == sort_rows(
        doc[:2] for doc in brute_force.remove_repeated_lines(filtered)
    )

    fingerprints = [brute_force.simhash(text) for _, text in line_deduped]
    clusters = brute_force.cluster_by_hamming_distance(fingerprints, 4)
    assert sorted(
        clusters[brute_force.simhash(text)] for _, text in near_deduped
    ) == sorted({*clusters.values()})
    assert REFLOWED_DOC[0] not in dict(near_deduped) and GOOD_DOCS[0][0] in dict(
        near_deduped
    )

    assert set(mixed) <= set(near_deduped) and max(Counter(mixed).values()) == 2
    assert rows(encoded_df.filter("sample = 0 AND round_trip"), "doc_id") == [
        doc[:1] for doc in mixed
    ]


def test_pipeline_handles_empty_input(spark, tmp_path):
    pq.write_table(table([]), tmp_path / "documents.parquet")
    empty_labels = pa.schema({"doc_id": "int64", "quality": "int32"}).empty_table()
    pq.write_table(empty_labels, tmp_path / "labels.parquet")
    encoded_df = corpus_pipeline.run(spark, str(tmp_path))
    assert "ids" in encoded_df.columns and encoded_df.isEmpty()
