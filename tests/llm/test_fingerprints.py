import pytest

from airshed.llm.fingerprints import compare_versions, diff_fingerprints
from tests.comparing import rows
from tests.llm import brute_force
from tests.llm.made_up import (
    assert_columns_preserved,
    make_edge_case_documents,
    documents,
    prose,
)

LONG_TEXT = prose(1, 20_000, words_per_line=4)
TEXTS = [text for _, text in make_edge_case_documents()]
PAIRS = [
    (LONG_TEXT, f"A new opening.\n{LONG_TEXT}"),
    (LONG_TEXT, prose(2, 2_000, words_per_line=4)),
    ("a\nb\nb\nb", "b\n\na\nc\nc"),
    *zip(TEXTS, TEXTS[1:]),
]


@pytest.fixture(scope="module")
def compared(spark):
    pairs = [(i, *pair) for i, pair in enumerate(PAIRS)]
    return compare_versions(
        spark.createDataFrame(pairs, "n INT, text STRING, new STRING"), ["new"]
    )


def test_decoded_paragraph_diff_matches_brute_force(compared):
    changes = [change for _, change in rows(compared, "n", "new_change")]
    actual = [
        (change["removed"], change["added"], change["likeness"]) for change in changes
    ]
    assert actual == [brute_force.diff_paragraphs(*pair) for pair in PAIRS]
    small_edit, rewrite, *_ = changes
    assert small_edit["cells"] == 24 and rewrite["cells"] > 5_500


def test_fingerprints_are_fixed_length_and_deterministic(compared):
    old = rows(compared, "text", "fingerprint")
    new = rows(compared, "new", "new_fingerprint")
    assert len({*old, *new}) == len({text for text, _ in old + new})
    assert {len(fingerprint) for _, fingerprint in old + new} == {768}


def test_stored_fingerprints_decode_small_diffs_and_return_null_for_large_diffs(
    compared,
):
    diff_df = compared.withColumn(
        "stored", diff_fingerprints("fingerprint", "new_fingerprint")
    )
    for change, stored_diff in rows(diff_df, "new_change", "stored"):
        assert stored_diff == (change if change["cells"] == 24 else None)


def test_preserves_edge_case_rows_and_columns(spark):
    result_df = compare_versions(
        documents(spark, make_edge_case_documents()), ["source"]
    )
    assert result_df.filter("fingerprint IS NOT NULL").count() == len(
        make_edge_case_documents()
    )
    assert_columns_preserved(result_df)


def test_empty_input_returns_no_rows(spark):
    assert compare_versions(documents(spark, []), ["source"]).collect() == []
