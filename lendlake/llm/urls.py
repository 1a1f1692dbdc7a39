"""Column expressions for parsing URLs that tolerate malformed input."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, regexp_extract, translate

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


def extract_host(url: Column) -> Column:
    """Extract the host, from the first `://` up to `/`, `?` or `#`, lowercasing only A-Z.

    Returns an empty string if there is no match.
    """
    return translate(_extract_url_part(url, 1), ascii_uppercase, ascii_lowercase)


def extract_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to `?` or `#`; empty if there is no match."""
    return _extract_url_part(url, 2)


def _extract_url_part(url: Column, group: int) -> Column:
    return regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH_PATTERN, group)
