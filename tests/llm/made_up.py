"""Synthetic test documents, including deliberately corrupted ones."""

import random
from itertools import product

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airshed.llm.documents import DOC_KEY

SYLLABLES = ("ba", "ke", "mi", "lo", "su", "tra", "né", "ond", "ir", "ush")
WORDS = [
    "".join(parts) for size in (1, 2, 3) for parts in product(SYLLABLES, repeat=size)
]

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": "int64",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "int64",
    }
)

# Column names that the operators use internally, plus one that needs quoting.
COLLIDING_COLUMNS = (
    *DOC_KEY,
    *(
        "_doc",
        "_content",
        "_bitmap",
        "_repeats",
        "_keeper",
        "_MIX",
        "_lost",
        "_turn",
        "_salt",
    ),
    *(
        "_text_digests",
        "count",
        "size",
        "score",
        "label",
        "weight",
        "x",
        "seed",
        "ids",
        "a.b",
    ),
)


def prose(seed: int, n_words: int, words_per_line: int = 25) -> str:
    words = random.Random(seed).choices(WORDS, k=n_words)
    line_starts = range(0, n_words, words_per_line)
    return "\n".join(
        " ".join(words[start : start + words_per_line]).capitalize() + "."
        for start in line_starts
    )


def junk(seed: int, n_words: int) -> str:
    """Generate low-quality text by corrupting prose in one of three ways, chosen by ``seed``."""
    words = prose(seed, n_words).split()
    return (
        " ".join(f"{word}###" for word in words),
        " | ".join(words),
        " ".join(word for word in words[: n_words // 10] for _ in range(10)),
    )[seed % 3]


def make_edge_case_documents() -> list[tuple]:
    """Return (id, text) rows with nulls, blanks, unusual whitespace, duplicate ids and a very long text."""
    first = prose(1, 120)
    second = prose(2, 400)
    long_text = prose(3, 60_000)
    return [
        (5, first),
        (5, first),
        (-(2**63), first.upper()),
        (2**63 - 2, f"\t {first}\r\n\n{second}\v\f"),
        (7, second),
        (7, f"{prose(4, 30)}\n{second}"),
        (8, second.replace(second.split()[200], "changed", 1)),
        (None, second),
        (None, prose(5, 80)),
        (None, None),
        (9, None),
        (10, ""),
        (11, " \n\t\n"),
        (12, "One"),
        (13, "É É K \U0001f600 a b \x00 \x1c\x85"),
        (14, long_text),
        (15, f"{prose(6, 40)}\n{long_text[-3000:]}"),
        (16, "la " * 300),
        (17, "di " + "la " * 120 + "da"),
    ]


def table(rows) -> pa.Table:
    """Build an Arrow table of documents from rows of id, text and optional language and source."""
    padded_rows = [(*row, "en", "web")[:4] for row in rows]
    rows_with_length = [
        (*row, None if row[1] is None else len(row[1])) for row in padded_rows
    ]
    return pa.Table.from_pylist(
        [dict(zip(DOCUMENT_SCHEMA.names, row)) for row in rows_with_length],
        DOCUMENT_SCHEMA,
    )


def documents(spark, rows) -> DataFrame:
    """Build a documents DataFrame, adding each of ``COLLIDING_COLUMNS`` with its name as its value."""
    return spark.createDataFrame(table(rows)).withColumns(
        {name: F.lit(name) for name in COLLIDING_COLUMNS}
    )


def assert_columns_preserved(result: DataFrame) -> None:
    assert result.columns[: len(DOCUMENT_SCHEMA) + len(COLLIDING_COLUMNS)] == [
        *DOCUMENT_SCHEMA.names,
        *COLLIDING_COLUMNS,
    ]
    extra_values = result.select(*(f"`{name}`" for name in COLLIDING_COLUMNS)).first()
    assert tuple(extra_values) == COLLIDING_COLUMNS
