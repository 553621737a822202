"""Site-specific configuration: selectors, labels and URL conventions.

The operators take a ``Site``, so supporting another site only requires new configuration.
"""

from dataclasses import dataclass
from functools import cached_property


@dataclass(frozen=True)
class Selector:
    """Match conditions for an HTML element. Conditions left as ``None`` are ignored."""

    tag: str
    id: str | None = None
    has_class: str | None = None
    exact_classes: str | None = None
    href_contains: str | None = None

    def __str__(self) -> str:
        classes = (self.exact_classes or self.has_class or "").split()
        return ".".join([f"{self.tag}#{self.id}" if self.id else self.tag, *classes])

    @cached_property
    def has_conditions(self) -> bool:
        return self != Selector(self.tag)

    def accepts(self, attributes: dict[str, str]) -> bool:
        return (
            (self.id is None or self.id == attributes.get("id"))
            and (
                self.has_class is None
                or self.has_class in attributes.get("class", "").split()
            )
            and (
                self.exact_classes is None
                or self.exact_classes.split() == attributes.get("class", "").split()
            )
            and (
                self.href_contains is None
                or self.href_contains in attributes.get("href", "")
            )
        )


# Selectors applied in order, each selecting the first matching descendant of the previous match.
Path = tuple[Selector, ...]


@dataclass(frozen=True)
class CardLayout:
    """Selectors that locate the cards on a page and the fields in each card. Fields may be omitted."""

    container: Path
    item: Selector
    link: Path
    image: Path | None = None
    rank: Path | None = None
    info: Path | None = None
    rating: Path | None = None
    score_in_rating: Path | None = None
    votes_in_rating: Path | None = None


RANKED_CARDS = CardLayout(
    container=(Selector("ul", id="browserItemList"),),
    item=Selector("li"),
    link=(Selector("h3"), Selector("a")),
    image=(Selector("img"),),
    rank=(Selector("span", has_class="rank"),),
    info=(Selector("p", exact_classes="info tip"),),
    rating=(Selector("p", has_class="rateInfo"),),
    score_in_rating=(Selector("small", has_class="fade"),),
    votes_in_rating=(Selector("span", has_class="tip_j"),),
)

NAVIGATION_CARDS = CardLayout(
    container=(Selector("nav"), Selector("ul")),
    item=Selector("li"),
    link=(Selector("a"),),
)


@dataclass(frozen=True)
class Site:
    """Configuration for one site. The defaults describe the ranked media catalog."""

    # URLs
    base_url: str = "https://catalog.example"
    cover_prefix: str = "https:"
    list_marker: str = "page="
    detail_marker: str = "/subject/"
    characters_suffix: str = "/characters"
    person_marker: str = "/person/"

    # List pages
    cards: CardLayout = RANKED_CARDS
    votes_caption: str = "人评分"
    # Placeholders for dates that are not yet announced
    date_placeholders: tuple[str, ...] = ("待定", "未定", "TBA", "TBD")

    # Detail pages
    header: Selector = Selector("div", id="headerSubject")
    header_type: Selector = Selector("small")
    infobox: Selector = Selector("ul", id="infobox")
    infobox_row: Selector = Selector("li")
    infobox_label: Selector = Selector("span", has_class="tip")
    infobox_link_class: str = "l"
    director_label: str = "导演:"
    writers_label: str = "脚本:"

    # Characters pages: the original voice, the English dub and the Cantonese dub
    role_labels: tuple[str, ...] = ("CV", "英配", "粤配")
    original_role: str = "CV"


CATALOG_SITE = Site()
