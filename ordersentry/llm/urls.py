"""URL parsing expressions. Each returns an empty string if the URL is null or has no ``://``."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ordersentry.llm.frames import ascii_lower, or_empty

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"


def url_host(url: str | Column) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to any ``/``, ``?`` or ``#``."""
    return ascii_lower(F.regexp_extract(or_empty(url), _HOST_AND_PATH, 1))


def url_path(url: str | Column) -> Column:
    """Extract the path, excluding the query string and fragment."""
    return F.regexp_extract(or_empty(url), _HOST_AND_PATH, 2)


def url_section(url: str | Column) -> Column:
    """Extract the top-level directory, such as ``/news/``, or an empty string if there is none."""
    return F.regexp_extract(url_path(url), r"^/[^/]*/", 0)
