"""Track the stack of open elements after each tag, following the HTML standard's "in body" parsing rules.

No DOM is built. Tags are represented by name, with a leading slash for end tags and ``None`` or "" for comments.
"""

from collections.abc import Collection, Iterator
from itertools import dropwhile
from typing import Self

# Element categories of the HTML standard's parsing rules.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_FORMATTING_TAGS = frozenset(
    "a b big code em font i nobr s small strike strong tt u".split()
)
_BLOCK_TAGS = _HEADING_TAGS | frozenset(
    "address article aside blockquote center dd details dialog dir div dl dt fieldset figcaption figure "
    "footer form header hgroup hr li listing main menu nav ol p pre search section summary table ul".split()
)
_TABLE_LEVEL = {
    "table": 0,
    "caption": 1,
    "colgroup": 1,
    "tbody": 1,
    "tfoot": 1,
    "thead": 1,
    "tr": 2,
    "td": 3,
    "th": 3,
}
_SIBLING_ITEMS = {"li": ("li",), "dd": ("dd", "dt"), "dt": ("dd", "dt")}
_IGNORED_TAGS = ("", "html", "head", "body", "/html", "/head", "/body", "/br")
_INTEGRATION_POINTS = frozenset("foreignobject desc title mi mo mn ms mtext".split())
_FOREIGN_BREAKOUT_TAGS = (
    _HEADING_TAGS
    | _FORMATTING_TAGS - {"a", "font"}
    | frozenset(
        "blockquote body br center dd div dl dt embed head hr img li listing menu meta ol p pre ruby span sub sup "
        "table ul var /br /p".split()
    )
)
_SCOPE_TAGS = _INTEGRATION_POINTS | frozenset(
    "applet caption marquee object table td template th".split()
)
_FORMATTING_MARKER_TAGS = _SCOPE_TAGS - _INTEGRATION_POINTS - {"table"}
_SPECIAL_TAGS = (
    _BLOCK_TAGS | _SCOPE_TAGS | frozenset(_TABLE_LEVEL) | {"button", "select"}
)
_ITEM_SCOPE = _SPECIAL_TAGS - {"address", "div", "p"}
_END_TAG_SCOPE = {
    **dict.fromkeys(_SPECIAL_TAGS | _FORMATTING_TAGS, _SCOPE_TAGS),
    **dict.fromkeys(_TABLE_LEVEL, ("table", "template")),
    "p": _SCOPE_TAGS | {"button"},
    "li": _SCOPE_TAGS | {"ol", "ul"},
    **dict.fromkeys(("template", "svg", "math"), ()),
}


class MisnestedHtmlError(Exception):
    """The page needs ``HtmlRepairer``: it has a stray tag, misnested formatting, a template or foreign content."""


class _OpenElement:
    """A node in the stack of open elements, linked to its ancestors through ``parent``."""

    def __init__(self, name: str, parent: Self | None):
        self.name = name
        self.parent = parent
        self.depth = parent.depth + 1 if parent else 0
        ancestor_names = parent.open_names if parent else frozenset()
        self.open_names = (
            ancestor_names if name in ancestor_names else ancestor_names | {name}
        )

    def __bool__(self) -> bool:
        return True

    def kept_by(self, tag: str) -> Self | None:
        """Return the innermost element that ``tag`` leaves open, or ``None`` for a stray tag."""
        if tag in _IGNORED_TAGS:
            return self
        if tag.startswith("/"):
            name = tag[1:]
            target = self.innermost(
                _HEADING_TAGS if name in _HEADING_TAGS else (name,),
                _END_TAG_SCOPE.get(name, _SPECIAL_TAGS),
            )
            return target.parent if target else self if name == "p" else None
        if tag in _BLOCK_TAGS:
            current = self._without(_SIBLING_ITEMS.get(tag, ()), _ITEM_SCOPE)
            current = current._without(("p",), _END_TAG_SCOPE["p"])
            return (
                current.parent
                if tag in _HEADING_TAGS and current.name in _HEADING_TAGS
                else current
            )
        if tag in _TABLE_LEVEL:
            ancestor_tags = [
                name
                for name, level in _TABLE_LEVEL.items()
                if level < _TABLE_LEVEL[tag]
            ]
            return self.innermost([*ancestor_tags, "template"], ())
        return self._without(("a",), _SCOPE_TAGS) if tag == "a" else self

    def innermost(self, names: Collection[str], scope: Collection[str]) -> Self | None:
        """Return the innermost open element in ``names``, stopping the search at any element in ``scope``."""
        for element in () if self.open_names.isdisjoint(names) else self.up_to(None):
            if element.name in names or element.name in scope:
                return element if element.name in names else None
        return None

    def up_to(self, ancestor: Self | None) -> Iterator[Self]:
        element = self
        while element is not ancestor:
            yield element
            element = element.parent

    def _without(self, names: Collection[str], scope: Collection[str]) -> Self:
        target = self.innermost(names, scope)
        return target.parent if target else self


class NestingState(_OpenElement, dict):
    """The stack of open elements after a tag. ``state[tag]`` returns the state after the next tag.

    Pages from the same site repeat a small set of transitions, so transitions are memoized.
    ``opened`` is the name of the element the tag opened, if any; ``kept_depth`` is the depth of the
    innermost earlier element left open; and ``around_text`` is the state enclosing the following text.
    """

    def __init__(
        self, name: str = "body", parent: Self | None = None, just_opened: bool = False
    ):
        super().__init__(name, parent)
        self.opened = name if just_opened else None
        self.kept_depth = self.depth - just_opened
        self.around_text = (
            self
            if not just_opened
            else parent if name in VOID_TAGS else NestingState(name, parent)
        )
        self.children: dict[str, NestingState] = {}

    def __missing__(self, raw_tag: str | None) -> Self:
        tag = (raw_tag or "").lower()
        current = self.around_text
        next_state = current.kept_by(tag)
        if next_state is None or tag in ("svg", "math", "template"):
            raise MisnestedHtmlError
        if tag != "/" + current.name and any(
            closed.name in _FORMATTING_TAGS for closed in current.up_to(next_state)
        ):
            raise MisnestedHtmlError
        if _opens_element(tag):
            next_state = next_state.children.setdefault(
                tag, NestingState(tag, next_state, just_opened=True)
            )
        self[raw_tag] = next_state
        return next_state


class _RepairElement(_OpenElement):
    """An open element during repair. ``places`` holds its start tag token and any tokens inserted next to it."""

    def __init__(self, name: str, source: str, parent: Self | None, tokens: list):
        super().__init__(name, parent)
        self.source, self.places, self.place = (
            source,
            tokens,
            (name, self.depth - 1, source, []),
        )
        self.is_foreign = (
            name in ("svg", "math")
            or parent
            and parent.is_foreign
            and name not in _INTEGRATION_POINTS
        )


class HtmlRepairer:
    """Builds well-nested tokens in ``places``: (opened element name, kept depth, attribute source, following texts).

    Stray tags are dropped. Formatting elements implicitly closed by a block are reopened afterwards. At most the
    last three per tag name are reopened, regardless of attributes, so memory use stays linear in page size.
    """

    def __init__(self):
        self.here = _RepairElement("body", "", None, [])
        self.places = [[(None, 0, "", [])]]
        # Formatting elements to reopen, with a separate list per open marker element, such as a table cell.
        self._waiting: list[list[_RepairElement]] = [[]]

    def add_tag(
        self, tag: str, source: str, is_self_closing: bool, raw_text: str | None
    ) -> None:
        while self.here.is_foreign and tag in _FOREIGN_BREAKOUT_TAGS:
            self._close_up_to(self.here.parent)
        if (tag == "a" and not self.here.is_foreign) or (
            tag.startswith("/") and tag[1:] in _FORMATTING_TAGS
        ):
            self._end_formatting(tag.removeprefix("/"))
        elif open_element := (
            self.here
            if self.here.is_foreign and _opens_element(tag)
            else self.here.kept_by(tag)
        ):
            self._close_up_to(open_element)
        else:
            return
        if _opens_element(tag):
            if tag not in _BLOCK_TAGS and tag not in _TABLE_LEVEL and raw_text is None:
                self._reopen()
            self._open(tag, source)
            self.here.place[-1].append(raw_text or "")
            if (
                tag in VOID_TAGS
                or is_self_closing
                and (self.here.is_foreign or self.here.parent.is_foreign)
            ):
                self._close_up_to(self.here.parent)

    def add_text(self, text: str) -> None:
        if text and "template" not in self.here.open_names:
            self._reopen()
            self.places[-1][-1][-1].append(text)

    def _end_formatting(self, name: str) -> None:
        """Close a formatting element, rewriting ``<b><i><p>`` as ``<b><i></i></b><i><p><b>``.

        Gives up beyond eight elements, similar to the standard's adoption agency algorithm.
        """
        if matching := [
            element for element in self._waiting[-1] if element.name == name
        ]:
            self._waiting[-1].remove(matching[-1])
        elif target := self.here.innermost((name,), _SCOPE_TAGS):
            to_reparent = list(
                dropwhile(
                    lambda element: element.name not in _SPECIAL_TAGS,
                    self.here.up_to(target),
                )
            )
            if len(to_reparent) > 8:
                return
            self._close_up_to(to_reparent[0] if to_reparent else target)
            self.here, new_tokens = target.parent, []
            for element in reversed(to_reparent):
                self.here = _RepairElement(
                    element.name, element.source, self.here, element.places
                )
                new_tokens.append(self.here.place)
                if element.name in _SPECIAL_TAGS:
                    index = element.places.index(element.place)
                    clone = (name, self.here.depth, target.source)
                    element.places[index : index + 1], new_tokens = [
                        *new_tokens,
                        (*clone, element.place[-1]),
                    ], []
            self._close_up_to(self.here)

    def _reopen(self) -> None:
        while self._waiting[-1]:
            element = self._waiting[-1].pop(0)
            self._open(element.name, element.source)

    def _open(self, name: str, source: str) -> None:
        self.here = _RepairElement(name, source, self.here, [])
        self.here.places.append(self.here.place)
        self._show(self.here.places)
        if name in _FORMATTING_MARKER_TAGS:
            self._waiting.append([])

    def _close_up_to(self, ancestor: _RepairElement) -> None:
        for element in self.here.up_to(ancestor):
            if element.name in _FORMATTING_MARKER_TAGS:
                self._waiting.pop()
            elif element.name in _FORMATTING_TAGS and not element.is_foreign:
                if sum(other.name == element.name for other in self._waiting[-1]) < 3:
                    self._waiting[-1].insert(0, element)
        self.here = ancestor
        self._show([(None, ancestor.depth, "", [])])

    def _show(self, tokens: list) -> None:
        if "template" not in self.here.open_names:
            self.places.append(tokens)


def _opens_element(tag: str) -> bool:
    return tag not in _IGNORED_TAGS and not tag.startswith("/")
