"""Column expressions for strict JSON parsing, with Spark's default extensions disabled."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    from_json,
    json_array_length,
    lit,
    octet_length,
    substring,
)

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_json_fields(text: Column, schema: str) -> Column:
    """Parse a JSON object with ``schema``. Missing fields and type mismatches become null."""
    return from_json(text, schema, _STRICT_JSON_OPTIONS)


def ends_at_first_brace(text: Column) -> Column:
    """Check whether the first ``}`` is the last character, which rules out trailing content."""
    # Slice as bytes, since indexing into a string requires scanning its characters.
    prefix = substring(text.cast("binary"), lit(1), octet_length(text) - 1).cast(
        "string"
    )
    return text.endswith("}") & ~prefix.contains("}")


def is_one_json_object(text: Column) -> Column:
    """Check whether a string is exactly one well-formed JSON object. Never returns null.

    Spark stops parsing after the first value and ignores trailing content. Wrapping the string in
    an array forces a full parse. A second array with an extra element catches input that closes
    the array itself.
    """
    options = {**_STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": "malformed"}
    starts_with_object = from_json(text, "malformed string", options)[
        "malformed"
    ].isNull()
    wrapped_length = json_array_length(concat(lit("["), text, lit("]")))
    padded_length = json_array_length(concat(lit("["), text, lit(",0]")))
    return (
        starts_with_object & wrapped_length.eqNullSafe(1) & padded_length.eqNullSafe(2)
    )
