"""Strict JSON parsing, and serialization with explicit nulls."""

from __future__ import annotations

from blotter.functions.sql import text

_STRICT_JSON_OPTIONS = """map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false',
    'columnNameOfCorruptRecord', 'flaw')"""


def parse_json_strict(json: str, data_type: str) -> str:
    """Parse a JSON string as `data_type`; return null on malformed input or a schema mismatch.

    `from_json` alone stops after the first value and returns partial results for malformed input,
    so the string is wrapped in an envelope whose last field is read only if all before it parsed.
    """
    envelope = f"""concat('{{"found":[', {json}, '],"complete":true}}')"""
    schema = text(f"found array<{data_type}>, complete boolean, flaw string")
    value = "IF(read.complete AND read.flaw IS NULL AND size(read.found) = 1, read.found[0], NULL)"
    return f"transform(array(from_json({envelope}, {schema}, {_STRICT_JSON_OPTIONS})), read -> {value})[0]"


def serialize_json(value: str) -> str:
    """Serialize a struct, array or map to JSON, including null fields."""
    return f"to_json({value}, map('ignoreNullFields', 'false'))"
