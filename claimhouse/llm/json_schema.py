"""JSON Schema validation of Spark variant values using column expressions."""

from __future__ import annotations

import json
import operator
from collections.abc import Iterator, Mapping
from functools import reduce
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_size,
    coalesce,
    concat,
    exists,
    flatten,
    length,
    lit,
    map_contains_key,
    map_keys,
    parse_json,
    substring,
    to_json,
    transform,
    try_element_at,
    try_variant_get,
    when,
)

Schema = Mapping[str, Any]

_ANNOTATION_KEYWORDS = {
    "$schema",
    "title",
    "description",
    "default",
    "examples",
    "format",
}


def empty_errors() -> Column:
    return array().cast("array<string>")


def error_if(condition: Column, message: str) -> Column:
    """Return an array containing `message` if the condition is true, or an empty array if it is false or null."""
    return when(condition, array(lit(message))).otherwise(empty_errors())


def _build_checks(value: Column, schema: Schema, path: str) -> Iterator[Column]:
    """Yield an error array per check. Mismatched casts give null, so keywords for other types report no errors."""
    serialized = to_json(value)
    first_char = substring(serialized, 1, 1)
    fields, items = (
        try_variant_get(value, "$", dtype)
        for dtype in ("map<string, variant>", "array<variant>")
    )
    text = when(first_char == '"', value.cast("string"))
    number = serialized.try_cast("double")
    type_checks = {
        "object": first_char == "{",
        "array": first_char == "[",
        "string": first_char == '"',
        "boolean": first_char.isin("t", "f"),
        "null": first_char == "n",
        "number": number.isNotNull(),
        "integer": (number % 1).eqNullSafe(0),
    }
    range_checks = {
        "minimum": (number, operator.lt),
        "maximum": (number, operator.gt),
        "exclusiveMinimum": (number, operator.le),
        "exclusiveMaximum": (number, operator.ge),
        "minLength": (length(text), operator.lt),
        "maxLength": (length(text), operator.gt),
        "minItems": (array_size(items), operator.lt),
        "maxItems": (array_size(items), operator.gt),
    }
    for keyword, rule in schema.items():
        message = f"{path}: {keyword}"
        if keyword in range_checks:
            actual, violates = range_checks[keyword]
            yield error_if(violates(actual, rule), message)
        elif keyword == "type":
            type_matches = [
                type_checks[name]
                for name in ([rule] if isinstance(rule, str) else rule)
            ]
            yield error_if(
                value.isNotNull() & ~reduce(operator.or_, type_matches), message
            )
        elif keyword == "enum":
            allowed_values = [
                to_json(parse_json(lit(json.dumps(option)))) for option in rule
            ]
            yield error_if(~serialized.isin(*allowed_values), message)
        elif keyword == "pattern":
            yield error_if(~text.rlike(rule), message)
        elif keyword == "required":
            yield from (
                error_if(~map_contains_key(fields, name), f"{path}.{name}: required")
                for name in rule
            )
        elif keyword == "properties":
            for name, subschema in rule.items():
                yield find_violations(
                    try_element_at(fields, lit(name)), subschema, f"{path}.{name}"
                )
        elif keyword == "additionalProperties" and isinstance(rule, bool):
            has_extra_keys = exists(
                map_keys(fields),
                lambda name: ~name.isin(list(schema.get("properties", ()))),
            )
            yield error_if(has_extra_keys & lit(not rule), message)
        elif keyword == "items":
            item_errors = flatten(
                transform(items, lambda item: find_violations(item, rule, f"{path}[]"))
            )
            yield coalesce(array_distinct(item_errors), empty_errors())
        elif keyword not in _ANNOTATION_KEYWORDS:
            raise ValueError(
                f"The schema keyword {keyword} at {path} is not supported."
            )


def find_violations(value: Column, schema: Schema, path: str = "$") -> Column:
    """Return a variant's schema violations as an array, e.g. `["$.limit: maximum"]`. A missing value has none.

    Raises `ValueError` for unsupported keywords so that no constraint is silently skipped.
    """
    return concat(empty_errors(), *_build_checks(value, schema, path))
