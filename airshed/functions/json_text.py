"""JSON expressions with stricter validation than plain ``from_json``.

Parsing with a schema cannot distinguish missing keys from nulls, type mismatches from truncated
input, or ``NaN`` from ``"NaN"``. Each helper runs its extra checks only on the few ambiguous rows.
"""

from collections.abc import Callable, Sequence
from functools import reduce
from operator import getitem

from pyspark.sql import Column
from pyspark.sql import functions as F

from airshed.functions.columns import ColumnOrName

_PARSE_OPTIONS = {"allowSingleQuotes": "false", "columnNameOfCorruptRecord": "flawed"}


def parse_json_object(text: ColumnOrName, schema: str) -> Column:
    """Parse ``text``, returning null unless it is exactly one well-formed JSON object.

    A field with a type mismatch becomes null without affecting the other fields.
    """
    # Wrap the text in an array so trailing content is parsed too. The surrounding sentinels contain
    # the text's hash, so input that closes the array early cannot forge them.
    checksum = F.xxhash64(text)
    sentinel = F.concat(F.lit('{"_seal":'), checksum.cast("string"), F.lit("}"))
    wrapped = F.concat(
        F.lit('{"values":['),
        sentinel,
        F.lit(","),
        text,
        F.lit(","),
        sentinel,
        F.lit("]}"),
    )
    syntax_error = F.from_json(wrapped, "flawed STRING", _PARSE_OPTIONS)["flawed"]

    def extract_value(parsed: Column) -> Column:
        first, value, last = (F.get(parsed["values"], i) for i in range(3))
        sentinels_match = (first["_seal"] == checksum) & (last["_seal"] == checksum)
        is_well_formed = parsed["flawed"].isNull() | syntax_error.isNull()
        return F.when(sentinels_match & is_well_formed, value.dropFields("_seal"))

    wrapped_schema = f"`values` ARRAY<STRUCT<{schema}, _seal BIGINT>>, flawed STRING"
    return F.transform(
        F.array(F.from_json(wrapped, wrapped_schema, _PARSE_OPTIONS)), extract_value
    )[0]


def untyped_field(text: ColumnOrName, path: str) -> Column:
    """Extract the value at a dotted path as a variant; SQL null only if the key is missing."""
    field_names = path.split(".")
    schema = "VARIANT"
    for name in reversed(field_names):
        schema = f"STRUCT<`{name}`: {schema}>"
    field = F.from_json(text, schema)
    for name in field_names:
        field = field[name]
    return field


def is_string_variant(variant: Column) -> Column:
    """Return true if the variant is a string, and false for other types or null."""
    return F.schema_of_variant(variant).eqNullSafe("STRING")


def nullify_quoted_nan(
    record: Column, paths: Sequence[str], get_raw_variant: Callable[[str], Column]
) -> Column:
    """Replace quoted NaN and infinity values, which Spark parses as numbers, with null.

    ``get_raw_variant`` returns the variant at a dotted path. That expression is evaluated only for
    non-finite values.
    """

    def nullify_fields(parsed: Column) -> Column:
        has_non_finite, corrected = F.lit(False), parsed
        for path in paths:
            value = reduce(getitem, path.split("."), parsed)
            # This also matches NaN, which Spark orders above infinity.
            is_non_finite = F.abs(value) >= float("inf")
            is_quoted = is_non_finite & is_string_variant(get_raw_variant(path))
            corrected = corrected.withField(
                path, F.when(is_quoted, None).otherwise(value)
            )
            has_non_finite |= is_non_finite
        return F.when(has_non_finite, corrected).otherwise(parsed)

    return F.transform(F.array(record), nullify_fields)[0] if paths else record


def unquote_nan(text: Column, fields: Sequence[str]) -> Column:
    """Remove the quotes that ``to_json`` puts around NaN and infinities in the given fields."""
    return F.regexp_replace(
        text, f'"({"|".join(fields)})":"(NaN|-?Infinity)"', '"$1":$2'
    )
