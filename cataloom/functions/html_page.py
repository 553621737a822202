"""Element lookups in possibly malformed HTML, for use inside a Spark task.

A page is tokenized into tags, and each element is identified by the index of its start tag.
Attributes and text are decoded lazily, only for the elements a lookup accesses.
"""

import re
from collections.abc import Iterator, Sequence
from html import unescape
from html.entities import html5
from itertools import accumulate, compress, count

from cataloom.functions.html_nesting import (
    VOID_TAGS,
    HtmlRepairer,
    MisnestedHtmlError,
    NestingState,
)
from cataloom.functions.text import WHITE_SPACE
from cataloom.site import Path, Selector

# Raw text elements. _CODE content is excluded from text, and entities are decoded only in _ESCAPABLE content.
_CODE = ("script", "style")
_ESCAPABLE = ("title", "textarea")
_VERBATIM = ("iframe", "noembed", "noframes", "xmp")

_ATTRIBUTES = r"""[^>=]*+(?:=\s*+(?:"[^"]*+"?+|'[^']*+'?+|[^\s>]*+)[^>=]*+)*+"""
# Matches a truncated tag, a comment or a declaration.
_NON_TAG_MARKUP = r"/?[A-Za-z].* | !--(?:-?>|.*?(?:--!?>|\Z)) | (?:[!?]|/(?=.))[^>]*+>?"
# Inside a comment in a script, an end tag first closes any script opened in that comment (double-escaped state).
_IN_COMMENT = r"(?!-->|</script[\s/>])"
_SCRIPT = rf"""(?i: [^<]++
    | <!(?=--) (?: <script[\s/>] (?:{_IN_COMMENT}.)*+ (?:</script[\s/>])? | {_IN_COMMENT}. )*+
    | <(?!/script[\s/>]) )*+"""
_FLAGS = re.ASCII | re.DOTALL | re.VERBOSE

_MARKUP = re.compile(
    rf"""<(?: (?P<tag> /[A-Za-z][^\s/>]*+
                     | (?=[stinxSTINX]) (?P<raw>(?i:(?P<script>script)|{"|".join(_CODE + _ESCAPABLE + _VERBATIM)}))
                       (?=[\s/>])
                     | [A-Za-z][^\s/>]*+ )
              (?P<source>{_ATTRIBUTES})>
              (?(raw) (?P<content> (?(script) {_SCRIPT} | .*?(?=</(?i:(?P=raw))[\s/>]|\Z) )))
            | {_NON_TAG_MARKUP} )""",
    _FLAGS,
)
_FOREIGN_MARKUP = re.compile(
    rf"<(?: (?P<tag>/?[A-Za-z][^\s/>]*+)(?P<source>{_ATTRIBUTES})> | !\[CDATA\[(?P<content>.*?)(?:]]>|\Z) | {_NON_TAG_MARKUP})",
    _FLAGS,
)
_ATTRIBUTE = re.compile(
    r"""([^\s/][^\s/=]*)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""", re.ASCII
)
_ATTRIBUTE_ENTITY = re.compile(r"&(#[0-9A-Za-z]+;?|[0-9A-Za-z]++(?:;|(?!=)))")

# Truncate to eight digits: that is already outside the Unicode range, and thousands would make ``unescape`` fail.
_DECIMAL_ENTITY = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


class _AttributeCache(dict):
    """Parsed tag attributes, keyed by source text. Duplicate attribute names keep their first value."""

    def __missing__(self, source: str) -> dict[str, str]:
        attributes = self[source] = {}
        for name, double_quoted, single_quoted, unquoted in _ATTRIBUTE.findall(source):
            value = double_quoted or single_quoted or unquoted
            attributes.setdefault(
                name.lower(),
                (
                    _ATTRIBUTE_ENTITY.sub(_decode_attribute_entity, value)
                    if "&" in value
                    else value
                ),
            )
        return attributes


def _decode_attribute_entity(entity: re.Match) -> str:
    """Decode an entity in an attribute, preserving query parameters such as ``&copy=1``."""
    return (
        unescape(entity[0])
        if entity[1].startswith("#") or entity[1] in html5
        else entity[0]
    )


def _escape_raw_text(tag: str, content: str) -> str:
    """Escape raw text so it can be decoded like regular text. Script and style content is dropped."""
    return (
        ""
        if tag in _CODE
        else content if tag in _ESCAPABLE else content.replace("&", "&amp;")
    )


def _parse_with_repair(html: str) -> Iterator[tuple]:
    """Parse and repair a page one tag at a time, since tokenization differs inside SVG and MathML."""
    repairer, offset = HtmlRepairer(), 0
    while match := (_FOREIGN_MARKUP if repairer.here.is_foreign else _MARKUP).search(
        html, offset
    ):
        repairer.add_text(html[offset : match.start()])
        tag = (match["tag"] or "").lower()
        source = match["source"] or ""
        content = match["content"]
        offset = match.end()
        if content and not tag:
            repairer.add_text(_escape_raw_text(tag, content))
        else:
            # A trailing slash in an unquoted attribute value is part of the value.
            is_self_closing = source.endswith("/") and not _ATTRIBUTE.findall(
                "_ " + source
            )[-1][-1].endswith("/")
            repairer.add_tag(
                tag, source, is_self_closing, content and _escape_raw_text(tag, content)
            )
    repairer.add_text(html[offset:])
    return (
        (*fields, "".join(texts))
        for tokens in repairer.places
        for *fields, texts in tokens
    )


def _parent_names(
    start_tags: Sequence[str | None], depths: Sequence[int]
) -> Iterator[str]:
    """Yield the name of each token's enclosing element."""
    names_by_depth = {0: "body"}
    for name, depth in zip(start_tags, depths):
        yield names_by_depth[depth]
        names_by_depth[depth + 1] = name


class PageParseCache:
    """Caches nesting transitions and parsed attributes for reuse across pages."""

    def __init__(self):
        self.body = NestingState()
        self.attributes = _AttributeCache()


class Page:
    """A parsed HTML page. Lookups that start from a missing element return ``None``."""

    root = 0

    def __init__(self, html: str, cache: PageParseCache):
        self._attributes = cache.attributes
        if "\r" in html:
            html = html.replace("\r\n", "\n").replace("\r", "\n")
        html = _DECIMAL_ENTITY.sub(r"&#\1", html) if "#" in html else html
        parts = _MARKUP.split("<body>" + html)
        # Each match contributes six items: its five capture groups and the following text.
        tags, contents = parts[1::6], parts[5::6]
        try:
            self._nestings = states = list(
                accumulate(tags[1:], dict.__getitem__, initial=cache.body)
            )
        except MisnestedHtmlError:
            self._opened, depths, self._sources, self._texts = map(
                list, zip(*_parse_with_repair(html))
            )
            self._nestings, self._parents = None, list(
                _parent_names(self._opened, depths)
            )
        else:
            self._opened = [state.opened for state in states]
            depths = [state.kept_depth for state in states]
            self._sources = parts[4::6]
            self._texts = parts[6::6]
            for index in compress(count(), contents):
                self._texts[index] = _escape_raw_text(
                    tags[index].lower(), contents[index]
                )
        # An element spans the run of deeper tokens after it, so the root spans everything up to the end sentinel.
        depths[self.root] = -1
        depths.append(-1)
        self._kept_depths = depths

    def find(self, element: int | None, path: Path | None) -> int | None:
        if element is None or path is None:
            return None
        start_tags = self._opened
        depths = self._kept_depths
        for selector in path:
            tag, depth = selector.tag, depths[element]
            while depths[element := element + 1] > depth:
                if start_tags[element] == tag and (
                    not selector.has_conditions
                    or selector.accepts(self._attributes[self._sources[element]])
                ):
                    break
            else:
                return None
        return element

    def find_all(self, element: int, selector: Selector) -> list[int]:
        start_tags = self._opened
        depths = self._kept_depths
        matches = []
        tag = selector.tag
        depth = depths[element]
        is_tag_only = not selector.has_conditions
        while depths[element := element + 1] > depth:
            if start_tags[element] == tag and (
                is_tag_only
                or selector.accepts(self._attributes[self._sources[element]])
            ):
                matches.append(element)
        return matches

    def attribute(self, element: int | None, name: str) -> str | None:
        if not element:
            return element
        source = self._sources[element]
        # Fast path: the first attribute takes precedence over any duplicates, so the rest need not be parsed.
        parts = source.split('"', 2)
        if len(parts) == 3 and parts[0] == f" {name}=" and "&" not in parts[1]:
            return parts[1]
        return self._attributes[source].get(name)

    def may_hold(self, element: int, text: str) -> bool:
        """Check, without decoding, whether any attribute might contain ``text``. May return false positives."""
        source = self._sources[element]
        return text in source or "&" in source

    def text(self, element: int | None) -> str | None:
        """Return the element's text content with leading and trailing whitespace removed."""
        return element and "".join(
            map(unescape, self._texts[element : self._end(element)])
        ).strip(WHITE_SPACE)

    def tight_text(self, element: int | None) -> str | None:
        """Return the element's text nodes, individually trimmed and joined without a separator."""
        return element and self._tight_text(element, self._end(element))

    def parent_name(self, element: int) -> str:
        """Return the tag name of the element's parent."""
        return (
            self._nestings[element].parent.name
            if self._nestings
            else self._parents[element]
        )

    def texts_after_parent(self, element: int) -> Iterator[tuple[int, str]]:
        """Yield the token index and ``tight_text`` of each sibling element or text node after the element's parent."""
        start_tags = self._opened
        depths = self._kept_depths
        texts = self._texts
        depth, index = depths[element] - 1, element + 1
        if depth < 0:
            return
        while depths[index] > depth:
            index += 1
        while depths[index] == depth:
            if (name := start_tags[index]) is None or name in VOID_TAGS:
                end = index + 1
                yield index, texts[index] and self._tight_text(index, end)
            else:
                end = self._end(index)
                yield index, self._tight_text(index, end)
            index = end

    def _end(self, element: int) -> int:
        """Return the index of the first token after the element's content."""
        depths = self._kept_depths
        depth, index = depths[element], element + 1
        while depths[index] > depth:
            index += 1
        return index

    def _tight_text(self, start: int, end: int) -> str:
        if end == start + 1:
            text = self._texts[start]
            return (unescape(text) if "&" in text else text).strip(WHITE_SPACE)
        return "".join(
            [
                unescape(text).strip(WHITE_SPACE)
                for text in self._texts[start:end]
                if text
            ]
        )
