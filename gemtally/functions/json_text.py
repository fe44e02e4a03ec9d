"""Strict parsing of JSON lines using Spark's built-in parser.

``from_json`` alone is too permissive for validation: it ignores text after the first value, and it
can't distinguish ``"5"`` from ``5`` or a missing key from a null. Each line is therefore wrapped in an
array with a trailing sentinel, and a space is inserted after each quote. The sentinel is only reached if
the line is exactly one value, and all values are returned as text, with a leading space marking strings.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import lru_cache

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_position,
    btrim,
    coalesce,
    col,
    concat,
    element_at,
    explode,
    forall,
    from_json,
    get,
    length,
    lit,
    map_contains_key,
    map_keys,
    map_values,
    regexp_extract_all,
    regexp_replace,
    replace,
    reverse,
    size,
    split,
    struct,
    substr,
    to_json,
    transform,
    when,
)

from gemtally.functions.columns import let, record, with_columns_no_pushdown
from gemtally.functions.numbers import finite_or_null

_WHITE_SPACE = " \t\r\n"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}
_NUMBER = r"(-?+(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][-+]?+[0-9]++)?+)"
# Captures everything before the next digit sequence outside a string literal, then matches the digits.
_UP_TO_DIGITS = r'\G((?:[^"1-9]++|"(?:[^"\\]++|\\.)*+")*+)[1-9][0-9]*+'
# Matches up to and including the next brace outside a string literal.
_UP_TO_BRACE = r'\G(?:[^"{}]++|"(?:[^"\\]++|\\.)*+")*+[{}]'


@dataclass(frozen=True)
class NumberField:
    """Mapping from a top-level JSON key to a 32-bit ``int`` or finite ``double`` column."""

    key: str
    column: str
    type: str = "double"
    optional: bool = False
    may_be_quoted: bool = False


def is_blank(text: Column) -> Column:
    return text.isNull() | (_trim_whitespace(text) == "")


def with_json_numbers(
    df: DataFrame, text: str, fields: Sequence[NumberField]
) -> DataFrame:
    """Add ``json_kind`` and one column per field, parsed from the JSON in column ``text``.

    ``json_kind`` is object, array, string, number, boolean or null, or SQL NULL if the text is not
    exactly one strict JSON value. A field is null unless the key's last occurrence has the field's
    type. An optional field also gets the flags ``has_<column>`` and ``<column>_is_null``.

    Most lines contain exactly these keys, in this order, with unquoted numbers. A much faster regex
    path handles those, and only the remaining lines fall back to the JSON parser.
    """
    fast_path_cols, parsed_cols, token_cols, value_cols, finite_cols = (
        _build_parse_projections(df.sparkSession.sparkContext, text, tuple(fields))
    )
    tokenized_df = (
        df.withColumns(fast_path_cols)
        .withColumns(parsed_cols)
        .withColumns(token_cols)
        .drop(*fast_path_cols, *parsed_cols)
    )
    return (
        with_columns_no_pushdown(tokenized_df, **value_cols)
        .drop(*token_cols)
        .withColumns(finite_cols)
    )


def explode_json_members(df: DataFrame, text: str) -> DataFrame:
    """Explode each strict JSON object into one row per distinct top-level key, with ``key_name`` and ``json_kind``.

    ``json_kind`` is the type of the key's last value: integer, float, string, boolean, null, array or object.
    """
    members = col("_members")
    key = col("_key")
    token = col("_token")
    kind = (
        when(token.startswith(" "), "string")
        .when(token.startswith("{"), "object")
        .when(token.startswith("["), "array")
        .when(token.isin("true", "false"), "boolean")
        .when(token == "null", "null")
        .when(token.rlike(r"\A-?[0-9]+\z"), "integer")
        .otherwise("float")
    )
    return (
        with_columns_no_pushdown(df, _members=_object_members(col(text)))
        .withColumn("_key", explode(array_distinct(map_keys(members))))
        .withColumn("_token", _last_token(members, key))
        .select(
            *df.columns, substr(key, lit(2)).alias("key_name"), kind.alias("json_kind")
        )
    )


def split_concatenated_objects(text: Column) -> Column:
    """Split ``text`` into strict JSON objects, or return null if it has any other non-whitespace content."""

    def scan_segment(acc: Column, segment: Column) -> Column:
        depth = acc["depth"] + when(segment.endswith("{"), 1).otherwise(-1)
        offset = acc["read"] + length(segment)
        boundaries = when(depth == 0, array_append(acc["cuts"], offset)).otherwise(
            acc["cuts"]
        )
        return record(depth=depth, read=offset, cuts=boundaries)

    def split_at(boundaries: Column) -> Column:
        candidates = transform(
            F.slice(boundaries, 2, size(boundaries)),
            lambda end, i: text.substr(boundaries[i] + 1, end - boundaries[i]),
        )
        is_fully_consumed = is_blank(substr(text, element_at(boundaries, -1) + 1))
        return when(
            is_fully_consumed
            & forall(
                candidates, lambda candidate: _object_members(candidate).isNotNull()
            ),
            candidates,
        )

    segments = regexp_extract_all(text, lit(_UP_TO_BRACE), 0)
    initial_state = record(depth=0, read=0, cuts=array(lit(0)))
    return aggregate(
        segments, initial_state, scan_segment, lambda acc: split_at(acc["cuts"])
    )


def json_layout(text: Column) -> Column:
    """Collapse the digits of numbers in ``text`` to reduce cardinality, preserving validity, keys and value types."""
    return regexp_replace(text, _UP_TO_DIGITS, r"$1\1")


def numbers_to_json(fields: Sequence[NumberField]) -> Column:
    """Serialize the fields' columns as a JSON object, preserving field order and nulls."""
    members = struct(*(col(field.column).alias(field.key) for field in fields))
    return to_json(members, {"ignoreNullFields": "false"})


@lru_cache(maxsize=8)
def _build_parse_projections(
    context: SparkContext, text: str, fields: tuple[NumberField, ...]
) -> list[dict[str, Column]]:
    """Build the sequence of projections applied by ``with_json_numbers``.

    Building them takes thousands of JVM calls, so they are cached, keyed by the ``context`` they are bound to.
    """
    line = col(text)
    fast_path_values = col("_plain")
    parsed = col("_parsed")
    is_fast_path = fast_path_values != "," * (len(fields) - 1)
    tokens = when(is_fast_path, split(fast_path_values, ",")).otherwise(
        parsed["tokens"]
    )
    kind = when(is_fast_path, "object").otherwise(parsed["kind"])
    value_cols = {"json_kind": col("_kind")}
    for i, field in enumerate(fields):
        token = col("_tokens")[i]
        if field.may_be_quoted:
            token = regexp_replace(token, rf"\A {_NUMBER}\z", "$1")
        value_cols[field.column] = when(_is_number(token), token.try_cast(field.type))
        if field.optional:
            value_cols[f"has_{field.column}"] = token != ""
            value_cols[f"{field.column}_is_null"] = token == "null"
    return [
        {"_plain": _extract_values_fast_path(line, fields)},
        {
            "_parsed": when(
                line.isNull() | ~is_fast_path, _parse_kind_and_tokens(line, fields)
            )
        },
        {"_tokens": tokens, "_kind": kind},
        value_cols,
        {
            field.column: finite_or_null(field.column)
            for field in fields
            if field.type == "double"
        },
    ]


def _extract_values_fast_path(text: Column, fields: Sequence[NumberField]) -> Column:
    """Return the comma-separated field values if ``text`` has the expected layout, otherwise only the commas."""
    member_patterns = []
    for i, field in enumerate(fields):
        member_pattern = f'{", ?+" if i else ""}"{re.escape(field.key)}": ?+{_NUMBER}'
        member_patterns.append(
            f"(?:{member_pattern})?" if field.optional else member_pattern
        )
    pattern = rf"\A(?:\{{{''.join(member_patterns)}\}}\z|(?s:.*+))"
    return regexp_replace(
        text, pattern, ",".join(f"${i + 1}" for i in range(len(fields)))
    )


def _parse_kind_and_tokens(text: Column, fields: Sequence[NumberField]) -> Column:
    """Parse ``text`` with the JSON parser into a struct of its ``kind`` and the fields' ``tokens``."""

    def build_result(members: Column) -> Column:
        return record(
            kind=when(members.isNotNull(), "object").otherwise(_non_object_kind(text)),
            tokens=array(
                *(_last_token(members, lit(f" {field.key}")) for field in fields)
            ),
        )

    return let(_object_members(text), build_result)


def _parse_with_sentinel(text: Column, value_type: str, sentinel: str) -> Column:
    """Parse ``[text, sentinel]`` into the array ``pair``; ``corrupt`` is set on any syntax error."""
    for old, new in (("\\\\", "\\u005c"), ('\\"', "\\u0022"), ('"', '" ')):
        text = replace(text, lit(old), lit(new))
    document = concat(lit('{"pair":['), text, lit(f",{sentinel}]}}"))
    return from_json(
        document, f"pair array<{value_type}>, corrupt string", _STRICT_JSON_OPTIONS
    )


def _trim_whitespace(text: Column) -> Column:
    return btrim(text, lit(_WHITE_SPACE))


def _is_enclosed(text: Column, opening: str, closing: str) -> Column:
    """Cheaply check the delimiters so most malformed lines skip the parser, where each would cost an exception."""
    return _trim_whitespace(text).like(f"{opening}%{closing}")


def _object_members(text: Column) -> Column:
    """Parse ``text`` into a map of tokens, keeping duplicate keys; return null unless it is exactly one object."""

    def get_members_if_valid(parsed: Column) -> Column:
        pair = parsed["pair"]
        return when(
            parsed["corrupt"].isNull() & map_contains_key(get(pair, 1), "end"), pair[0]
        )

    parsed = _parse_with_sentinel(text, "map<string,string>", '{"end":null}')
    return when(_is_enclosed(text, "{", "}"), let(parsed, get_members_if_valid))


def _non_object_kind(text: Column) -> Column:
    """Return the JSON type of ``text``, or null unless it is exactly one non-object value."""
    parsed = _parse_with_sentinel(text, "string", '"end"')
    is_valid = let(
        parsed,
        lambda result: result["corrupt"].isNull() & (get(result["pair"], 1) == "end"),
    )
    return (
        when(_trim_whitespace(text).isin("true", "false"), "boolean")
        .when(_trim_whitespace(text) == "null", "null")
        .when(_trim_whitespace(text).rlike(rf"\A{_NUMBER}\z"), "number")
        .when(_is_enclosed(text, "[", "]") & is_valid, "array")
        .when(_is_enclosed(text, '"', '"') & is_valid, "string")
    )


def _last_token(members: Column, key: Column) -> Column:
    """Return the last value of ``key`` as text: empty if the key is missing, ``null`` for a JSON null."""
    position_from_end = array_position(reverse(map_keys(members)), key).cast("int")
    token = coalesce(element_at(map_values(members), -position_from_end), lit("null"))
    return when(position_from_end > 0, token).otherwise("")


def _is_number(token: Column) -> Column:
    """Check whether ``token`` is numeric. Only numbers start with a character in the ASCII range ``-`` to ``9``."""
    return (token >= "-") & (token < ":")
