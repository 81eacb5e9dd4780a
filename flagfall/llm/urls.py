"""URL parsing and normalisation using built-in Spark expressions."""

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
    replace,
    reverse,
    split,
    translate,
    when,
)

_URL_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"

# Percent-encodings for characters that would terminate a header or an index field.
_ESCAPES = {" ": "%20", "\t": "%09", "\n": "%0A", "\r": "%0D"}
_MISSING_URI = "about:invalid"


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def url_host(url: Column) -> Column:
    """Extract the lowercased host between the first ``://`` and the next ``/``, ``?`` or ``#``; empty if absent."""
    return ascii_lower(_extract_url_part(url, 1))


def url_path(url: Column) -> Column:
    """Extract the path between the host and ``?`` or ``#``; empty if there is no host."""
    return _extract_url_part(url, 2)


def target_uri(url: Column) -> Column:
    """A URL on one line without blanks. A null or empty one is ``about:invalid``."""
    for character, escape in _ESCAPES.items():
        url = replace(url, lit(character), lit(escape))
    return coalesce(nullif(url, lit("")), lit(_MISSING_URI))


def surt_key(uri: Column) -> Column:
    """Build the SURT key of a :func:`target_uri`, e.g. ``org,example)/a?b``, so a site's pages sort together.

    The key is lowercased and omits the scheme, ``www.`` and fragment. A URI without a host is only lowercased.
    """
    labels = split(regexp_replace(url_host(uri), r"^www\.", ""), r"\.")
    key = concat(
        array_join(reverse(labels), ","),
        lit(")"),
        url_path(uri),
        _extract_url_part(uri, 3),
    )
    return ascii_lower(when(uri.contains("://"), key).otherwise(uri))


def _extract_url_part(url: Column, group_index: int) -> Column:
    return coalesce(regexp_extract(url, _URL_PATTERN, group_index), lit(""))
