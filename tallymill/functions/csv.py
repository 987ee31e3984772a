"""Column expressions for parsing CSV lines.

The library uses one dialect throughout: comma delimiters, double-quoted fields and quotes escaped
by doubling. An unclosed quote extends to the end of the line, and whitespace is not trimmed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    get,
    lit,
    regexp_extract,
    regexp_extract_all,
    replace,
    split,
    when,
)

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_QUOTED_CONTENT = r'(?:[^"]++|"")*+'
_FIELD_AFTER_COMMA = rf',((?:"{_QUOTED_CONTENT})?+[^,]*+)'
_QUOTED_FIELD = rf'\A"({_QUOTED_CONTENT})"?\z'


def split_raw_fields(line: Column) -> Column:
    """Split a CSV line into an array of raw fields, preserving their quotes.

    ``from_csv`` is unsuitable: it pads or truncates a line to fit a schema, and it treats U+FFFF
    as a line terminator, so the rest of that line leaks into the next row.
    """
    fields = regexp_extract_all(concat(lit(","), line), lit(_FIELD_AFTER_COMMA), 1)
    return when(line.contains('"'), fields).otherwise(split(line, ","))


def unquoted(field: Column) -> Column:
    """Unquote and unescape a field returned by :func:`split_raw_fields`."""
    content = replace(regexp_extract(field, _QUOTED_FIELD, 1), lit('""'), lit('"'))
    return when(field.startswith('"') & field.rlike(_QUOTED_FIELD), content).otherwise(
        field
    )


def field_text(fields: Column, index: int) -> Column:
    """Unquote the field at a 0-based index of :func:`split_raw_fields`; null if empty or missing."""
    field = get(fields, index)
    return when(~field.isin("", '"', '""'), unquoted(field))
