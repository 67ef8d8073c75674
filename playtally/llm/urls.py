"""Column expressions for parsing URLs and extracting URL aliases from HTML."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_remove,
    coalesce,
    concat,
    concat_ws,
    get,
    length,
    lit,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    substr,
    transform,
    translate,
    trim,
    when,
)

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"
# Comments and scripts match outside the capture group, so tags inside them are skipped.
_HEAD_TAG_PATTERN = r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)|((?:link|meta|base)\s[^<>]*+)>)"
_REFRESH_TARGET_PATTERN = r"""(?is)^\s*[0-9.]+\s*[;,]\s*(?:url\s*=\s*)?["']?([^"']*)"""


def extract_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, or an empty string if there is none.

    The host is the text between the first ``://`` and the next ``/``, ``?`` or ``#``.
    """
    return translate(_extract_url_part(url, 1), ascii_uppercase, ascii_lowercase)


def extract_path(url: Column) -> Column:
    """Extract the path without its query or fragment, or an empty string if there is none."""
    return _extract_url_part(url, 2)


def normalize_url(url: Column) -> Column:
    """Normalize a URL to ``://`` plus host, path and query. Return null if it has no host.

    The scheme and fragment are dropped because they do not identify a different page.
    """
    path = coalesce(nullif(extract_path(url), lit("")), lit("/"))
    return when(
        _extract_url_part(url, 1) != "",
        concat(lit("://"), extract_host(url), path, _extract_url_part(url, 3)),
    )


def resolve_href(base: Column, href: Column) -> Column:
    """Resolve ``href`` against the ``base`` URL. The result may omit the scheme."""
    host_prefix = concat(lit("://"), _extract_url_part(base, 1))
    base_dir = regexp_extract(extract_path(base), r"(?s)^(.*)/", 1)
    href_path = regexp_extract(href, r"^[^?#]*", 0)
    path = when(href.startswith("/"), href_path).otherwise(
        concat_ws("/", base_dir, href_path)
    )
    return (
        when(href.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"), href)
        .when(href.startswith("//"), concat(lit(":"), href))
        .when(href.startswith("?"), concat(host_prefix, extract_path(base), href))
        .when(href_path == "", base)
        .otherwise(
            concat(
                host_prefix,
                _remove_dot_segments(path),
                substr(href, length(href_path) + 1),
            )
        )
    )


def extract_head_tags(html: Column) -> Column:
    """Extract a page's ``link``, ``meta`` and ``base`` tags, without their angle brackets."""
    tags = regexp_extract_all(coalesce(html, lit("")), lit(_HEAD_TAG_PATTERN), 1)
    return array_remove(tags, "")


def extract_base_href(tags: Column) -> Column:
    """Extract the first ``base`` tag's ``href``, used to resolve links, or an empty string."""
    base_tag = get(F.filter(tags, lambda tag: tag.ilike("base%")), 0)
    return _extract_attribute(coalesce(base_tag, lit("")), "href")


def extract_alias_hrefs(tags: Column) -> Column:
    """Extract the unresolved targets of canonical links and meta refresh redirects in ``tags``."""

    def extract_target(tag: Column) -> Column:
        is_canonical = tag.ilike("link%") & _extract_attribute(tag, "rel").rlike(
            r"(?i)(^|\s)canonical(\s|$)"
        )
        is_refresh = tag.ilike("meta%") & _extract_attribute(tag, "http-equiv").ilike(
            "refresh"
        )
        refresh_url = trim(
            regexp_extract(
                _extract_attribute(tag, "content"), _REFRESH_TARGET_PATTERN, 1
            )
        )
        return (
            when(is_canonical, _extract_attribute(tag, "href"))
            .when(is_refresh, refresh_url)
            .otherwise("")
        )

    return array_remove(transform(tags, extract_target), "")


def _extract_url_part(url: Column, group: int) -> Column:
    return regexp_extract(coalesce(url, lit("")), _URL_PARTS_PATTERN, group)


def _extract_attribute(tag: Column, name: str) -> Column:
    raw_value = regexp_extract(tag, rf"""(?i)\s{name}\s*=\s*("[^"]*"|'[^']*'|\S*)""", 1)
    unquoted = regexp_replace(raw_value, r"""^["']\s*|["']$""", "")
    return replace(trim(unquoted), lit("&amp;"), lit("&"))


def _remove_dot_segments(path: Column) -> Column:
    """Resolve the ``.`` and ``..`` segments in an absolute path."""

    def apply_segment(acc: Column, segment: Column) -> Column:
        return (
            when(segment == "..", regexp_extract(acc, r"(?s)^(.*)/", 1))
            .when(segment == ".", acc)
            .otherwise(concat(acc, lit("/"), segment))
        )

    terminated_path = regexp_replace(path, r"/\.\.?\z", "$0/")
    return aggregate(
        split(substr(terminated_path, lit(2)), "/"), lit(""), apply_segment
    )
