"""SQL expressions for building, resolving and classifying URLs."""

import re
from urllib.parse import urldefrag, urlsplit

from cataloom.functions.sql import quoted
from cataloom.functions.text import regex_extract, matches, regex_replace
from cataloom.site import Site

_SCHEME = r"\A[A-Za-z][A-Za-z0-9+.-]*:"
_ORIGIN_PATH_REST = r"(?s)\A([^:]*:(?://[^/?#]*)?)([^?#]*)(.*)"


def page_url(template: str, page: str) -> str:
    return f"replace({template}, '{{}}', string({page}))"


def absolute_url(href: str, base_url: str) -> str:
    """Resolve ``href`` against ``base_url``. Follow with ``remove_dot_segments`` to complete RFC 3986 resolution."""
    base = urlsplit(base_url)
    origin = f"{base.scheme}://{base.netloc}"
    return f"""concat(CASE
        WHEN startswith({href}, '//') THEN {quoted(base.scheme + ":")}
        WHEN startswith({href}, '/') THEN {quoted(origin)}
        WHEN startswith({href}, '?') THEN {quoted(origin + base.path)}
        WHEN startswith({href}, '#') OR {href} = '' THEN {quoted(urldefrag(base_url).url)}
        WHEN {matches(href, _SCHEME)} THEN ''
        ELSE {quoted(origin + base.path.rpartition("/")[0] + "/")} END, {href})"""


def remove_dot_segments(url: str) -> str:
    """Resolve the ``.`` and ``..`` path segments in an absolute URL."""
    origin, path, suffix = (
        regex_extract(url, _ORIGIN_PATH_REST, group) for group in (1, 2, 3)
    )
    path = regex_replace(
        regex_replace(path, r"\A(?:\.\.?(?:/|\z))++"), r"/\.\.?\z", "$0/"
    )
    resolved_segments = f"""aggregate(
        regexp_extract_all({path}, '/[^/]*|[^/]+', 0),
        CAST(array() AS ARRAY<STRING>),
        (kept, segment) -> CASE segment
            WHEN '/.' THEN kept
            WHEN '/..' THEN slice(kept, 1, greatest(size(kept) - 1, 0))
            ELSE array_append(kept, segment) END)"""
    has_dots = f"contains({url}, '/.') OR contains({url}, ':.')"
    return f"if({has_dots}, concat({origin}, array_join({resolved_segments}, ''), {suffix}), {url})"


def strip_trailing_slashes(url: str) -> str:
    return f"trim(TRAILING '/' FROM {url})"


def characters_url(detail_url: str, site: Site) -> str:
    return f"concat({strip_trailing_slashes(detail_url)}, {quoted(site.characters_suffix)})"


def title_url(url: str, site: Site) -> str:
    """Return the base URL shared by a title's detail page and characters page."""
    without_suffix = f"left({url}, length({url}) - {len(site.characters_suffix)})"
    return f"if({is_characters_url(url, site)}, {without_suffix}, {strip_trailing_slashes(url)})"


def is_characters_url(url: str, site: Site) -> str:
    return f"endswith({url}, {quoted(site.characters_suffix)})"


def is_detail_url(url: str, site: Site) -> str:
    return f"(contains({url}, {quoted(site.detail_marker)}) AND NOT {is_characters_url(url, site)})"


def page_kind(url: str, site: Site) -> str:
    return f"""CASE
        WHEN {is_characters_url(url, site)} THEN 'characters'
        WHEN contains({url}, {quoted(site.detail_marker)}) THEN 'detail'
        WHEN contains({url}, {quoted(site.list_marker)}) THEN 'list'
        ELSE 'other' END"""


def person_id(href: str, site: Site) -> str:
    """Extract the digits immediately after the first person marker, or an empty string if there are none."""
    return regex_extract(href, re.escape(site.person_marker) + "([0-9]*)")
