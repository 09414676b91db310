"""Column expressions for parsing URLs and extracting canonical and meta refresh links from HTML."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    concat,
    concat_ws,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    replace,
    split,
    substr,
    translate,
    when,
)

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)(?:\?([^#]*))?"
# Tracking parameters identify the traffic source, not the page.
_TRACKING_PARAM_PATTERN = "^(utm_[a-z]+|gclid|fbclid|ref)(=|$)"
_COMMENT_OR_SCRIPT_PATTERN = r"(?is)<!--.*?(?:-->|\z)|<script\b.*?(?:</script\s*>|\z)"
_URL_VALUE_PATTERN = r"""\s*=\s*["']?\s*([^"'\s<>]+)"""
_CANONICAL_LINK_PATTERN = rf"""(?i)<link(?=[^<>]*\srel\s*=\s*["']?canonical\b)[^<>]*?\shref{_URL_VALUE_PATTERN}"""
_META_REFRESH_PATTERN = rf"""(?i)<meta(?=[^<>]*\shttp-equiv\s*=\s*["']?refresh\b)[^<>]*?[;,]\s*url{_URL_VALUE_PATTERN}"""


def _part(url: Column, group: int) -> Column:
    return regexp_extract(coalesce(url, lit("")), _URL_PARTS_PATTERN, group)


def extract_host(url: Column) -> Column:
    """Extract the host after the first ``://``, up to ``/``, ``?`` or ``#``, lowercasing A-Z. Empty if absent."""
    return translate(_part(url, 1), string.ascii_uppercase, string.ascii_lowercase)


def extract_path(url: Column) -> Column:
    """Extract the path after the host, up to ``?`` or ``#``."""
    return _part(url, 2)


def normalize_url(url: Column) -> Column:
    """Normalize a URL, ignoring differences in scheme, user info, default port, tracking parameters and fragment."""
    host = regexp_replace(extract_host(url), r"^.*@|\.?(:80|:443)?\z", "")
    parameters = F.filter(
        split(_part(url, 3), "&"),
        lambda pair: (pair != "") & ~pair.rlike(_TRACKING_PARAM_PATTERN),
    )
    query = nullif(array_join(parameters, "&"), lit(""))
    base_url = concat(
        lit("http://"), host, regexp_replace(extract_path(url), r"^\z", "/")
    )
    return when(url.contains("://"), concat_ws("?", base_url, query))


def _remove_dot_segments(path: Column) -> Column:
    def apply_segment(acc: Column, segment: Column) -> Column:
        parent = regexp_replace(acc, r"/[^/]*\z", "")
        return (
            when(segment == "..", parent)
            .when(segment == ".", acc)
            .otherwise(concat_ws("/", acc, segment))
        )

    segments = split(substr(regexp_replace(path, r"(/\.\.?)\z", "$1/"), lit(2)), "/")
    return aggregate(segments, lit(""), apply_segment)


def resolve_url(base: Column, link: Column) -> Column:
    """Resolve ``link`` against ``base`` to an absolute URL. Null if the link is missing, or relative with no base."""
    origin = nullif(regexp_extract(base, r"(?s)^.*?://[^/?#]*", 0), lit(""))
    path, query_and_fragment = regexp_extract(link, "^[^?#]*", 0), regexp_replace(
        link, "^[^?#]*", ""
    )
    base_dir = regexp_replace(extract_path(base), r"/[^/]*\z", "")
    merged_path = when(path == "", extract_path(base)).otherwise(
        concat_ws("/", base_dir, path)
    )
    full_path = when(path.startswith("/"), path).otherwise(merged_path)
    return (
        when(link.rlike("^[A-Za-z][A-Za-z0-9+.-]*://"), link)
        .when(link.startswith("//"), concat(lit("http:"), link))
        .when(
            ~link.rlike(r"^(#|\z|[^/?#]*:)"),
            concat(origin, _remove_dot_segments(full_path), query_and_fragment),
        )
    )


def extract_declared_links(html: Column) -> Column:
    """Extract the page's unresolved canonical and meta refresh URLs, with an empty string for each missing one."""
    markup = regexp_replace(html, _COMMENT_OR_SCRIPT_PATTERN, "")
    links = (
        regexp_extract(markup, pattern, 1)
        for pattern in (_CANONICAL_LINK_PATTERN, _META_REFRESH_PATTERN)
    )
    return array(*(replace(link, lit("&amp;"), lit("&")) for link in links))
