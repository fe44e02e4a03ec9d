"""DuckDB SQL fragments for the ``*_SQL`` reference queries, which define each query's expected result."""


def floor_time_sql(
    timestamp: str, size_s: float | str, offset_s: float | str = 0
) -> str:
    """Build SQL that floors ``timestamp`` to its window start, including for pre-epoch timestamps."""
    size_us = f"({size_s} * 1e6)::BIGINT"
    offset_us = f"({offset_s} * 1e6)::BIGINT"
    return f"make_timestamp(epoch_us({timestamp}) - ((epoch_us({timestamp}) - {offset_us}) % {size_us} + {size_us}) % {size_us})"


def json_members_sql(table: str) -> str:
    """Build SQL that adds each payload's ``json_kind``, ``member_keys`` and ``member_values`` to ``table``."""
    # DuckDB accepts NaN, Infinity and trailing commas, so check for them outside string literals.
    return rf"""
SELECT *, CASE WHEN json_kind = 'object' THEN json_keys(document) END AS member_keys,
       CASE WHEN json_kind = 'object' THEN json_extract(document, '$.*') END AS member_values
FROM (
    SELECT *, CASE json_type(document)
        WHEN 'VARCHAR' THEN 'string' WHEN 'BIGINT' THEN 'number' WHEN 'UBIGINT' THEN 'number'
        WHEN 'DOUBLE' THEN 'number' ELSE lower(json_type(document)) END AS json_kind
    FROM (
        SELECT *, CASE WHEN json_valid(payload) AND NOT regexp_matches(
            regexp_replace(payload, '"(?:[^"\\]|\\.)*"', '""', 'g'), '(?i)nan|inf|,\s*[\]}}]')
            THEN payload END AS document
        FROM {table}))
"""


def json_token_sql(key: str) -> str:
    return f"member_values[-list_position(list_reverse(member_keys), '{key}')]::VARCHAR"


def json_int_sql(key: str) -> str:
    token = json_token_sql(key)
    return f"CASE WHEN regexp_full_match({token}, '-?[0-9]+') THEN try_cast({token} AS INTEGER) END"


def json_number_sql(key: str) -> str:
    number = f"try_cast({json_token_sql(key)} AS DOUBLE)"
    return f"CASE WHEN isfinite({number}) THEN {number} END"
