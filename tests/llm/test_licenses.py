"""Tests for license scanning. All documents and the names in their notices are synthetic."""

import random

import pytest

from airshed.llm.license_notices import NOTICES
from airshed.llm.licenses import scan_licenses
from tests.comparing import rows
from tests.llm import brute_force
from tests.llm.made_up import (
    assert_columns_preserved,
    make_edge_case_documents,
    documents,
    prose,
)

REWORDED_MIT = """
 * Permission is hereby granted, free of charge, to any person obtaining a copy of the Example
 * Widget software and associated documentation files (the "Software"), to deal in the Software
 * without restriction, including without limitation the rights to use, copy, modify, merge,
 * publish, distribute, sublicense and sell copies of the Software.
"""
GPL_HEADER = (
    "# you can redistribute it and/or modify it under the terms of the GNU General Public\n"
    "# License as published by the Free Software Foundation; either version {} of the License"
)


def test_phrase_positions_match_brute_force(spark):
    phrases = {
        "mit": "under the mit license",
        "nc": "cc by nc",
        "echo": "la la",
        "one": "one",
    }
    rng = random.Random(1)
    fragments = [
        "CC",
        "by",
        "BY-NC",
        "nc",
        "cc_by",
        "Under the",
        "MIT License.",
        "mİt",
        "licenseé",
        "\n",
    ]
    docs = make_edge_case_documents() + [
        (n, " ".join(rng.choices(fragments, k=80))) for n in range(40)
    ]
    notices = [(label, f"[{phrase}]") for label, phrase in phrases.items()]
    scanned_df = scan_licenses(documents(spark, docs), notices)
    actual = rows(scanned_df, "text", "n_words", "licenses")
    assert len(actual) == len(docs)
    for text, n_words, matches in actual:
        exact_matches = [
            (match["first_word"], match["label"])
            for match in matches
            if match["score"] == 1
        ]
        assert (n_words, exact_matches) == brute_force.find_phrase_matches(
            text, phrases
        )
    assert_columns_preserved(scanned_df)


def test_notice_matching_tolerates_rewording_but_requires_key_phrases(spark):
    expected = {
        REWORDED_MIT: {"mit"},
        REWORDED_MIT.replace("without restriction", "with restrictions"): set(),
        GPL_HEADER.format(2): {"gpl-2"},
        GPL_HEADER.format(3): {"gpl-3"},
        " ".join(reversed(REWORDED_MIT.split())): set(),
        prose(1, 500): set(),
        **{
            f"{prose(2, 30)}\n{text.upper()}\n{prose(3, 30)}": {label}
            for label, text in NOTICES
        },
    }
    matches_by_text = dict(
        rows(scan_licenses(documents(spark, enumerate(expected))), "text", "licenses")
    )
    assert {
        text: {match["label"] for match in matches}
        for text, matches in matches_by_text.items()
    } == expected
    assert 0.8 < matches_by_text[REWORDED_MIT][0]["score"] < 1


def test_rejects_notice_without_key_phrase(spark):
    with pytest.raises(ValueError, match="no key phrase"):
        scan_licenses(documents(spark, []), [("mine", "do as you like")])
