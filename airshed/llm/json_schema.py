"""Strict JSON parsing and JSON Schema validation using built-in Spark functions."""

import json
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from airshed.llm.documents import let

# Patterns that identify each JSON type from a value's compact serialized form.
_TYPE_PATTERNS = {
    "object": r"^\{",
    "array": r"^\[",
    "string": '^"',
    "number": r"^-?\d",
    "integer": r"^-?\d+$",
    "boolean": "^[tf]",
    "null": "^n",
}
_BOUND_KEYWORDS = {
    "number": ("minimum", "maximum"),
    "string": ("minLength", "maxLength"),
    "array": ("minItems", "maxItems"),
}
_SUPPORTED_KEYWORDS = {
    *(
        "type",
        "enum",
        "pattern",
        "items",
        "properties",
        "required",
        "additionalProperties",
    ),
    *(keyword for pair in _BOUND_KEYWORDS.values() for keyword in pair),
    *("$schema", "title", "description", "default", "examples", "format"),
}


def parse_strict_json(text: Column) -> Column:
    """Parse text as a variant, returning null unless it is exactly one valid JSON value.

    A variant is serialized with sorted keys, no spaces and no trailing zeros. Duplicate keys are
    rejected.
    """
    # Spark ignores trailing content, so detect it by appending a sentinel the text cannot contain.
    sentinel = F.md5(text)
    wrapped = F.try_parse_json(
        F.concat(F.lit("["), text, F.lit(',"'), sentinel, F.lit('"]'))
    )

    def unwrap_value(parts: Column) -> Column:
        return F.when(
            (F.size(parts) == 2) & (F.get(parts, 1).try_cast("string") == sentinel),
            parts[0],
        )

    # Parsing again normalises a number such as 1e2, serialized as 100.0, to 100.
    return F.try_parse_json(
        F.to_json(let(wrapped.try_cast("array<variant>"), unwrap_value))
    )


def find_violations(value: Column, schema: Mapping, path: str = "$") -> Column:
    """Validate a variant against ``schema`` and return each violation as ``<path> <keyword>``.

    A missing value has no violations. Unsupported keywords raise ``ValueError``.
    """
    if unsupported := set(schema) - _SUPPORTED_KEYWORDS:
        raise ValueError(
            f"The schema of {path} has unsupported keywords: {sorted(unsupported)}"
        )
    text = F.to_json(value)

    def cast_if_type(json_type: str, sql_type: str) -> Column:
        return F.when(text.rlike(_TYPE_PATTERNS[json_type]), value.try_cast(sql_type))

    fields = cast_if_type("object", "map<string, variant>")
    items = cast_if_type("array", "array<variant>")
    string = cast_if_type("string", "string")
    failure_conditions, nested_violations = {}, []
    if "type" in schema:
        json_types = (
            [schema["type"]] if isinstance(schema["type"], str) else schema["type"]
        )
        failure_conditions[f"{path} type"] = ~text.rlike(
            "|".join(_TYPE_PATTERNS[json_type] for json_type in json_types)
        )
    if "enum" in schema:
        choices = (
            F.to_json(F.parse_json(F.lit(json.dumps(choice))))
            for choice in schema["enum"]
        )
        failure_conditions[f"{path} enum"] = ~text.isin(*choices)
    if "pattern" in schema:
        failure_conditions[f"{path} pattern"] = ~string.rlike(schema["pattern"])
    sizes = cast_if_type("number", "double"), F.length(string), F.array_size(items)
    for size, (min_keyword, max_keyword) in zip(sizes, _BOUND_KEYWORDS.values()):
        if min_keyword in schema:
            failure_conditions[f"{path} {min_keyword}"] = size < schema[min_keyword]
        if max_keyword in schema:
            failure_conditions[f"{path} {max_keyword}"] = size > schema[max_keyword]
    for name in schema.get("required", ()):
        failure_conditions[f"{path}.{name} required"] = ~F.map_contains_key(
            fields, name
        )

    def validate_elements(values: Column, subschema: Mapping, subpath: str) -> Column:
        violations = F.transform(
            values, lambda element: find_violations(element, subschema, subpath)
        )
        return F.coalesce(F.array_distinct(F.flatten(violations)), F.array())

    properties = schema.get("properties", {})
    for name, subschema in properties.items():
        nested_violations.append(
            validate_elements(F.array(fields[name]), subschema, f"{path}.{name}")
        )
    additional_values = F.map_values(
        F.map_filter(fields, lambda name, _: ~name.isin(*properties))
    )
    if (additional_schema := schema.get("additionalProperties", True)) is False:
        failure_conditions[f"{path} additionalProperties"] = (
            F.array_size(additional_values) > 0
        )
    elif additional_schema is not True:
        nested_violations.append(
            validate_elements(additional_values, additional_schema, f"{path}.*")
        )
    if "items" in schema:
        nested_violations.append(validate_elements(items, schema["items"], f"{path}[]"))
    direct_violations = F.array(
        *(F.when(condition, rule) for rule, condition in failure_conditions.items())
    )
    return F.concat(
        F.array_compact(direct_violations.cast("array<string>")), *nested_violations
    )
