"""Spark column expressions for parsing URLs."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    reverse,
    split,
    translate,
)

from gemtally.functions.columns import ColumnOrName, as_column

_HOST_PATH_QUERY = r"://([^/?#]*)([^?#]*)([^#]*)"


def ascii_lower(text: ColumnOrName) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def url_host(url: ColumnOrName) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``. Empty if absent."""
    return ascii_lower(_part(url, 1))


def url_path(url: ColumnOrName) -> Column:
    """Extract the path, up to ``?`` or ``#``. Empty if the URL is null or has no ``://``."""
    return _part(url, 2)


def reversed_host(host: ColumnOrName) -> Column:
    """``org,example,www`` for ``user@www.example.org:80``: without user and port, the top level first."""
    hostname = regexp_replace(ascii_lower(host), r"(?s)^.*@|:\d*\z", "")
    return _escape_whitespace(array_join(reverse(split(hostname, r"\.")), ","))


def url_key(url: ColumnOrName) -> Column:
    """A key that sorts a site's pages together: ``org,example,www)/a?b`` for ``https://www.example.org/a?b#c``.

    Null and text without ``://`` have the key ``)/``.
    """
    path = coalesce(nullif(url_path(url), lit("")), lit("/"))
    return concat(
        reversed_host(_part(url, 1)),
        lit(")"),
        _escape_whitespace(concat(path, _part(url, 3))),
    )


def _part(url: ColumnOrName, group: int) -> Column:
    return regexp_extract(coalesce(as_column(url), lit("")), _HOST_PATH_QUERY, group)


def _escape_whitespace(text: Column) -> Column:
    return regexp_replace(text, r"[\x00-\x20]", "%20")
