"""Decode JSON text into typed columns, for both batch and streaming DataFrames."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airshed.functions.columns import once
from airshed.functions.json_text import (
    is_string_variant,
    parse_json_object,
    untyped_field,
    nullify_quoted_nan,
)

# A page without these markers contains no string that could be misparsed as a number or a record.
_QUOTED_NAN_MARKERS = (
    'NaN"',
    'Infinity"',
    'INF"',
    '\\"',
    *(f"\\u00{digit}" for digit in "24567"),
)


def decode_payloads(
    messages: DataFrame, schema: str, numeric_paths: Sequence[str] = ()
) -> DataFrame:
    """Parse each payload into a ``record`` struct, or null if it is not a UTF-8 JSON object.

    Fields at the dotted paths in ``numeric_paths`` are set to null if quoted, including ``"NaN"``.
    """
    decoded = messages.withColumn(
        "_text", F.try_validate_utf8(F.col("payload").cast("string"))
    )
    parsed = parse_json_object("_text", schema)
    record = nullify_quoted_nan(parsed, numeric_paths, partial(untyped_field, "_text"))
    return decoded.withColumn("record", once(record)).drop("_text")


def parse_page_results(pages: DataFrame) -> DataFrame:
    """Replace each API page's ``body`` with ``results``, an array of its records as JSON strings.

    ``results`` is null unless the body is a JSON object containing that array. Records are kept as
    strings so that each is parsed independently and a malformed one does not affect the others.
    """
    results = parse_json_object("body", "results ARRAY<STRING>")["results"]
    return pages.withColumn("results", once(results)).drop("body")


def page_records(
    pages: DataFrame, schema: str, numeric_paths: Sequence[str] = ()
) -> DataFrame:
    """Explode pages into one row per record: zero-based ``pos``, ``text`` and parsed ``record``.

    Records that are not JSON objects have null fields. Fields at the dotted paths in
    ``numeric_paths`` are set to null if quoted, including ``"NaN"``.
    """

    def get_variant_field(path: str) -> Column:
        return F.try_variant_get("_entry._untyped", f"$.{path}", "variant")

    # Extracting records as strings loses quoting, so also parse ambiguous pages as VARIANT.
    is_ambiguous = F.exists(
        F.lit(list(_QUOTED_NAN_MARKERS)), lambda marker: F.col("body").contains(marker)
    )
    variants = F.when(
        is_ambiguous, F.from_json("body", "results ARRAY<VARIANT>")["results"]
    )
    parsed_pages = parse_page_results(
        pages.withColumn("_untyped", F.coalesce(variants, F.array()))
    )
    entries = F.posexplode(F.arrays_zip("results", "_untyped")).alias("pos", "_entry")
    record = nullify_quoted_nan(
        F.from_json("text", schema), numeric_paths, get_variant_field
    )
    return (
        parsed_pages.select("*", entries)
        .withColumn(
            "text",
            F.when(
                ~is_string_variant(F.col("_entry._untyped")), F.col("_entry.results")
            ),
        )
        .withColumn("record", once(record))
        .drop("results", "_untyped", "_entry")
    )
