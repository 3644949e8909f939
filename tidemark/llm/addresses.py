"""URL component extraction. Every component is empty if the URL is null or has no ``://``."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, regexp_extract, translate

_URL_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def url_host(url: Column | str) -> Column:
    """Extract the lowercased host, between the first ``://`` and ``/``, ``?``, ``#`` or the end."""
    return ascii_lower(_extract_url_part(url, 1))


def url_path(url: Column | str) -> Column:
    """Extract the path, between the host and ``?``, ``#`` or the end."""
    return _extract_url_part(url, 2)


def url_query(url: Column | str) -> Column:
    """Extract the query string, including the leading ``?`` and excluding any fragment."""
    return _extract_url_part(url, 3)


def _extract_url_part(url: Column | str, group: int) -> Column:
    return regexp_extract(coalesce(url, lit("")), _URL_PATTERN, group)
