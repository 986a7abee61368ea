"""Column expressions for parsing URLs and extracting canonical and redirect targets from HTML."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)(?:\?([^#]*))?"
_TRACKING_PARAMETER = r"(?i)^(?:utm_[a-z]+|fbclid|gclid)(?:=|$)|^$"

# Comments and scripts are matched only to skip any tag-like text inside them.
_TAGS = (
    r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)|((?:link|meta)\s[^<>]*+)>)"
)
_CANONICAL = (
    r"""(?is)^link(?=\s).*?\srel\s*=\s*(?:["'](?:[^"']*\s)?)?canonical(?:["'\s/]|$)"""
)
_REFRESH = r"""(?is)^meta(?=\s).*?\shttp-equiv\s*=\s*["']?refresh\b"""
_REFRESH_TARGET = r"""(?is)^\s*[0-9.]+\s*[;,]\s*(?:url\s*=\s*)?["']?([^"']*)"""


def host(url: Column) -> Column:
    """Extract the host, from the first ``://`` up to ``/``, ``?`` or ``#``.

    Lower-cases ASCII letters only. Returns an empty string if there is no host.
    """
    return F.translate(
        _extract_url_part(url, 1), string.ascii_uppercase, string.ascii_lowercase
    )


def path(url: Column) -> Column:
    """Extract the path, up to ``?`` or ``#``, or an empty string if there is none."""
    return _extract_url_part(url, 2)


def canonicalize_url(url: Column) -> Column:
    """Normalise a URL so that its common variants compare equal, or return null if it has no host.

    Strips the scheme, user info, ``www.``, default port, trailing slash, tracking parameters and
    fragment.
    """
    normalized_host = F.regexp_replace(
        host(url), r"^(?:[^@]*@)?(?:www\.)?|\.?(?::80|:443)?$", ""
    )
    query_params = F.filter(
        F.split(_extract_url_part(url, 3), "&"), lambda p: ~p.rlike(_TRACKING_PARAMETER)
    )
    normalized_path = F.regexp_replace(path(url), "/$", "")
    return F.when(
        normalized_host != "",
        F.concat(
            normalized_host,
            normalized_path,
            F.lit("?"),
            F.array_join(query_params, "&"),
        ),
    )


def extract_declared_targets(html: Column) -> Column:
    """Extract the unresolved target URLs of a page's canonical links and meta refresh redirects."""

    def extract_target(tag: Column) -> Column:
        refresh_url = F.regexp_extract(
            _extract_attribute(tag, "content"), _REFRESH_TARGET, 1
        )
        raw_target = F.when(tag.rlike(_CANONICAL), _extract_attribute(tag, "href"))
        raw_target = raw_target.when(tag.rlike(_REFRESH), refresh_url)
        return F.replace(
            F.btrim(raw_target, F.lit(string.whitespace)), F.lit("&amp;"), F.lit("&")
        )

    tags = F.array_remove(
        F.regexp_extract_all(F.ifnull(html, F.lit("")), F.lit(_TAGS), 1), ""
    )
    return F.array_distinct(
        F.filter(F.transform(tags, extract_target), lambda target: target != "")
    )


def resolve_url(reference: Column, base_url: Column) -> Column:
    """Resolve a possibly relative URL reference against ``base_url``."""
    scheme = F.concat(F.substring_index(base_url, "://", 1), F.lit(":"))
    origin = F.concat(scheme, F.lit("//"), host(base_url))
    base_dir = F.when(reference.startswith("/"), "").otherwise(
        F.regexp_extract(path(base_url), "^.*/", 0)
    )
    segments = F.split(
        F.concat(base_dir, F.regexp_extract(reference, "^[^?#]*", 0)), "/"
    )

    def apply_segment(acc: Column, segment: Column) -> Column:
        parent = F.slice(acc, 1, F.greatest(F.size(acc) - 1, F.lit(0)))
        should_skip = (segment == ".") | ((segment == "") & (F.size(acc) == 0))
        return (
            F.when(segment == "..", parent)
            .when(should_skip, acc)
            .otherwise(F.array_append(acc, segment))
        )

    resolved_path = F.array_join(
        F.aggregate(segments, F.array().cast("array<string>"), apply_segment), "/"
    )
    return (
        F.when(reference.rlike("^[A-Za-z][A-Za-z0-9+.-]*:"), reference)
        .when(reference.startswith("//"), F.concat(scheme, reference))
        .when(reference.startswith("#"), base_url)
        .when(reference.startswith("?"), F.concat(origin, path(base_url), reference))
        .otherwise(
            F.concat(
                origin,
                F.lit("/"),
                resolved_path,
                F.regexp_extract(reference, "[?#].*", 0),
            )
        )
    )


def _extract_url_part(url: Column, group_index: int) -> Column:
    return F.regexp_extract(F.ifnull(url, F.lit("")), _URL_PARTS_PATTERN, group_index)


def _extract_attribute(tag: Column, name: str) -> Column:
    value = F.regexp_extract(tag, rf"""(?i)\s{name}\s*=\s*("[^"]*|'[^']*|\S+)""", 1)
    return F.regexp_replace(value, """^["']""", "")
