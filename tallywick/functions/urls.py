"""Regex-based extraction of URL components that tolerates characters a URL parser would reject."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallywick.functions.text import empty_to_null

_ORIGIN = r"\A[A-Za-z]+://([^/?#]+)"


def has_origin(url: Column) -> Column:
    """Check whether a URL starts with a scheme and an authority."""
    return url.rlike(_ORIGIN)


def url_host(url: Column) -> Column:
    """Return the lowercase authority without its port, or null if the URL has no origin."""
    authority = empty_to_null(F.regexp_extract(url, _ORIGIN, 1))
    return F.regexp_replace(F.lower(authority), r":[0-9]+\z", "")


def url_route(url: Column) -> Column:
    """Return the path with digit runs replaced by `:n`; `/` if empty, null without an origin."""
    path = F.regexp_extract(url, f"{_ORIGIN}([^?#]*)", 2)
    route = F.coalesce(
        empty_to_null(F.regexp_replace(path, "[0-9]+", ":n")), F.lit("/")
    )
    return F.when(has_origin(url), route)


def has_query_value(url: Column, name: str) -> Column:
    """Check whether query parameter `name` has a non-empty value."""
    return url.rlike(rf"\A[^?#]*+\?(?:[^#]*&)?{re.escape(name)}=[^&#]")
