import random

from airshed.llm.line_dedup import drop_repeated_lines, build_keep_bitmaps
from tests.comparing import sort_rows, rows
from tests.llm import brute_force
from tests.llm.made_up import (
    assert_columns_preserved,
    make_edge_case_documents,
    documents,
    prose,
)


def assert_matches_brute_force(spark, docs) -> None:
    deduped_df = drop_repeated_lines(documents(spark, docs), count_as="lost")
    expected = brute_force.remove_repeated_lines(docs)
    assert rows(deduped_df, "doc_id", "text", "lost") == sort_rows(expected)
    assert_columns_preserved(deduped_df)


def test_edge_cases_match_brute_force(spark):
    assert_matches_brute_force(spark, make_edge_case_documents())


def test_deduplicates_frequent_line_across_tasks_and_batches(spark, scattered):
    rng = random.Random(1)
    line_pool = [prose(seed, 4) for seed in range(60)] + ["Accept all cookies"] * 90
    docs = [
        (rng.randrange(300), "\n".join(rng.choices(line_pool, k=6))) for _ in range(200)
    ]
    assert_matches_brute_force(spark, [*docs, (-1, "accept all cookies\n" * 100)])


def test_keep_bitmap_run_length_encodes_retained_lines(spark):
    first_lines = ["ten chars!", "ten chars!", "nine char", "ÉÉÉÉÉÉÉÉÉÉ", "ééééé"]
    second_lines = [
        " TEN CHARS!\r",
        "nine char",
        "éééééééééé",
        "ééééé",
        "ÉÉÉÉÉÉÉÉÉÉ",
        "",
    ]
    docs_df = documents(
        spark, [(1, "\n".join(first_lines)), (2, "\n".join(second_lines))]
    )
    expected_runs = [{"start": 1, "length": 3}, {"start": 5, "length": 1}]
    assert rows(build_keep_bitmaps(docs_df), "doc", "n_dropped", "keep") == [
        (2, 2, expected_runs)
    ]
