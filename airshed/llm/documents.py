"""Shared operator helpers for tokenisation, document keys and intermediate tables.

Unless an operator documents otherwise:

* Null text is treated as empty. Texts are never truncated.
* A null ``doc_id`` is treated as the largest id. Rows that share an id are one document for
  ordering and counting, but each gets the result for its own text.
* Duplicate rows each get a result, and empty input produces empty output.
* Extra columns are never read. A column with the same name as an output column is overwritten.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airshed.functions.columns import ColumnOrName, to_column
from airshed.session import using_settings
from airshed.workspace import written

WHITE_SPACE = " \t\n\v\f\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Key columns that identify a document in tables without its text.
DOC_KEY = ("doc", "content")

MAX_LONG = 2**63 - 1

_MATERIALIZE_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Each batch sent to Python has several copies in memory outside the executor's heap.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4000000",
}


def null_to_empty(text: ColumnOrName) -> Column:
    """Replace null text with an empty string."""
    return F.coalesce(to_column(text), F.lit(""))


def words(text: ColumnOrName) -> Column:
    """Split text into words on ASCII whitespace."""
    return F.regexp_extract_all(null_to_empty(text), F.lit(WORD_PATTERN), 0)


def split_lines(text: ColumnOrName) -> Column:
    """Split text on line feeds. Empty text yields one empty line."""
    return F.split(null_to_empty(text), "\n")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once, even if ``body`` reads it for every element of an array."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def build_key_columns(content: Sequence[str] = ("text",)) -> list[Column]:
    """Build the ``DOC_KEY`` columns: the id, and a content hash to distinguish rows sharing it."""
    doc = F.coalesce(F.col("doc_id").cast("long"), F.lit(MAX_LONG))
    return [doc.alias("doc"), F.xxhash64(*content).alias("content")]


def get_unused_column_name(docs: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``docs``."""
    existing_names = {col_name.lower() for col_name in docs.columns}
    while name.lower() in existing_names:
        name += "_"
    return name


def materialize_with_cleanup(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared directory and let Spark clean up upstream shuffle files."""
    with using_settings(df.sparkSession, _MATERIALIZE_CONF):
        return written(df)


def join_doc_results(
    docs: DataFrame,
    results: DataFrame,
    name: str,
    how: str = "left",
    content: Sequence[str] = ("text",),
    one_per_key: bool = False,
) -> DataFrame:
    """Join ``results``, which must be unique by ``DOC_KEY``, to ``docs`` as the struct ``name``.

    This is the only step in which operators shuffle full texts. Results grow with the corpus and
    are many times larger in memory than on disk, so they are never broadcast. With ``one_per_key``,
    rows are deduplicated by id and ``content``; each task drops its duplicates before the shuffle.
    """
    join_keys = [get_unused_column_name(docs, f"_{col_name}") for col_name in DOC_KEY]
    keyed_docs = docs.drop(name).withColumns(
        dict(zip(join_keys, build_key_columns(content)))
    )
    if one_per_key:
        row_number = F.expr(
            f"row_number() OVER (PARTITION BY {', '.join(join_keys)} ORDER BY doc_id)"
        )
        keyed_docs = (
            keyed_docs.withColumn(name, row_number).filter(F.col(name) == 1).drop(name)
        )
    keyed_results = results.select(
        *(F.col(col_name).alias(key) for col_name, key in zip(DOC_KEY, join_keys)),
        F.struct(*results.drop(*DOC_KEY).columns).alias(name),
    )
    return keyed_docs.join(keyed_results.hint("merge"), join_keys, how).drop(*join_keys)
