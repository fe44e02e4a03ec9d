"""Parsing for CSV lines whose schema varies by row, which ``from_csv`` doesn't support."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    regexp_extract,
    regexp_extract_all,
    replace,
    split,
    when,
)

# Matches one field and its trailing comma. Matching stops at an unterminated quote.
_FIELD = r'\G((?:"(?:[^"]++|"")*+"|(?!"))[^,]*+),'
_QUOTED = r'\A"((?:[^"]++|"")*+)"\z'


def csv_fields(line: Column) -> Column:
    """Split an RFC 4180 line on unquoted commas, preserving each field's quotes and whitespace."""
    quote_aware_fields = regexp_extract_all(concat(line, lit(",")), lit(_FIELD))
    return when(line.contains('"'), quote_aware_fields).otherwise(split(line, ","))


def csv_value(field: Column) -> Column:
    """Unquote a CSV field by stripping its enclosing quotes and unescaping doubled quotes."""
    unquoted = replace(regexp_extract(field, _QUOTED, 1), lit('""'), lit('"'))
    return when(field.startswith('"') & field.rlike(_QUOTED), unquoted).otherwise(field)
