"""In-memory reference implementation of stored page parsing, using the standard library's HTML tokenizer."""

import re
from functools import cache
from html.parser import HTMLParser
from urllib.parse import urljoin
from xml.etree.ElementTree import Element, SubElement

import pyarrow.parquet as pq

from cataloom.record import UNKNOWN
from tests.support.inputs import SITE

ROLES = ("CV", "英配", "粤配")


def table(tables: str, name: str) -> list[dict]:
    return pq.read_table(f"{tables}/{name}.parquet").to_pylist()


class _TreeBuilder(HTMLParser):
    """Build an element tree with text nodes as elements. Only end tags omitted in the test tables are inferred."""

    def __init__(self):
        super().__init__()
        self.open = [Element("root")]

    def handle_starttag(self, tag, attrs):
        if tag in ("p", "div", "ul", "li"):
            self.handle_endtag("p")
        if tag == "li" and [e.tag for e in self.open if e.tag in ("ul", "li")][-1:] == [
            "li"
        ]:
            self.handle_endtag("li")
        element = SubElement(
            self.open[-1], tag, {name: value or "" for name, value in attrs}
        )
        if tag not in ("img", "br", "hr", "meta"):
            self.open.append(element)

    def handle_endtag(self, tag):
        if depths := [
            depth for depth, element in enumerate(self.open) if element.tag == tag
        ]:
            del self.open[depths[-1] :]

    def handle_data(self, data):
        parent = self.open[-1]
        if len(parent) and parent[-1].tag == "text":
            parent[-1].text += data
        elif parent.tag != "script":
            SubElement(parent, "text").text = data


def parse(html: str | None) -> Element:
    builder = _TreeBuilder()
    builder.feed(
        re.sub(r"""</?[a-zA-Z](?:[^<>"]|"[^"<]*")*(?:"[^"<]*)?\Z""", "", html or "")
    )
    builder.close()
    return builder.open[0]


def every(root, tag: str, class_: str | None = None) -> list[Element]:
    matches = [] if root is None else root.findall(f".//{tag}")
    return [
        element
        for element in matches
        if class_ is None or class_ in element.get("class", "").split()
    ]


def first(root, tag: str, class_: str | None = None) -> Element | None:
    return next(iter(every(root, tag, class_)), None)


def attribute(element, name: str) -> str | None:
    return None if element is None else element.get(name)


def text(element) -> str | None:
    return None if element is None else "".join(element.itertext()).strip()


def tight(element) -> str | None:
    return None if element is None else "".join(map(str.strip, element.itertext()))


def _parse_count(pattern: str, value: str | None) -> int:
    match = re.search(pattern, value or "")
    return int(match[1]) if match and int(match[1]) < 2**63 else 0


def _parse_card(item: Element) -> dict:
    link = first(first(item, "h3"), "a")
    rating = first(item, "p", "rateInfo")
    card = {
        "img_src": attribute(first(item, "img"), "src"),
        "link_text": text(link),
        "href": attribute(link, "href"),
        "rank_text": text(first(item, "span", "rank")),
        "info_text": text(first(item, "p[@class='info tip']")),
        "has_rating": rating is not None,
        "score_text": text(first(rating, "small", "fade")),
        "votes_text": text(first(rating, "span", "tip_j")),
    }
    info_parts = dict(
        enumerate(re.findall("[^/]+", (card["info_text"] or "").replace(" ", "")))
    )
    score_text = "0" if card["score_text"] is None else card["score_text"]
    card |= {
        "cover_url": f"https:{card['img_src']}" if card["img_src"] else "",
        "title": UNKNOWN if link is None else card["link_text"],
        "detail_url": (
            ""
            if link is None
            else None if card["href"] is None else urljoin(SITE, card["href"])
        ),
        "rank": _parse_count(r"(?:\A|\s)(\d+)\Z", card["rank_text"]),
        "episodes": _parse_count(r"(?s)\A(\d+).\Z", info_parts.pop(0, None)),
        "air_date": info_parts.pop(1, UNKNOWN),
        "director": info_parts.pop(2, UNKNOWN),
        "writers": list(info_parts.values()),
        "score": (
            float(score_text)
            if re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", score_text)
            else None
        ),
        "votes": _parse_count(
            r"\A[()]*(\d+)[()]*\Z", re.sub("人评分|,", "", card["votes_text"] or "")
        ),
    }
    null_checks = {
        "missing_href": card["detail_url"],
        "no_rating_block": rating,
        "bad_score": card["score"],
    }
    return card | {
        "reason": next(
            (reason for reason, value in null_checks.items() if value is None), None
        )
    }


class ReferenceSite:
    def __init__(self, tables: str):
        self.listings = table(tables, "listings")
        self.responses = table(tables, "responses")
        self.done = {
            (row["listing_id"], row["page"]) for row in table(tables, "progress")
        }
        sorted_responses = sorted(
            self.responses,
            key=lambda row: (row["fetched_at"], row["request_id"], row["attempt"]),
        )
        self.final = {row["url"]: row for row in sorted_responses}
        self.pages = {
            url: parse(row["html"])
            for url, row in self.final.items()
            if row["status"] == 200
        }
        self.cast_urls = [url for url in self.pages if url.endswith("/characters")]
        self.detail_urls = {url for url in self.pages if "/subject/" in url} - set(
            self.cast_urls
        )
        self.wanted = [
            {
                "listing_id": row["listing_id"],
                "page": page,
                "url": row["url_template"].replace("{}", str(page)),
            }
            for row in self.listings
            for page in range(1, row["total_pages"] + 1)
        ]
        self.all_cards = [card for url in self.pages for card in self.cards(url)]
        self.base = [
            page | card
            for page in self.wanted
            for card in self.cards(page["url"])
            if not card["reason"]
        ]
        self.catalog = [
            record | self._enrichment(record["detail_url"]) for record in self.base
        ]
        self.new_records = [
            row
            for row in self.catalog
            if (row["listing_id"], row["page"]) not in self.done
        ]

    def card_list(self, url: str) -> Element | None:
        return first(self.pages.get(url), "ul[@id='browserItemList']")

    def cards(self, url: str) -> list[dict]:
        return [
            {"url": url, "pos": pos} | _parse_card(item)
            for pos, item in enumerate(every(self.card_list(url), "li"))
        ]

    def infobox(self, url: str) -> list[dict]:
        rows = []
        for pos, item in enumerate(
            every(first(self.pages[url], "ul[@id='infobox']"), "li")
        ):
            links = [
                link
                for link in every(item, "a", "l")
                if "/person/" in link.get("href", "")
            ]
            label = tight(first(item, "span", "tip"))
            rows.append(
                {
                    "url": url,
                    "pos": pos,
                    "label": label,
                    "names": list(map(tight, links)),
                    "links": links,
                }
            )
        return [row for row in rows if row["label"] is not None]

    def links(self, url: str) -> list[dict]:
        parents = {
            child: parent for parent in self.pages[url].iter() for child in parent
        }
        rows = []
        for pos, link in enumerate(every(self.pages[url], "a")):
            parent = parents[link]
            siblings = list(parents.get(parent, [parent]))
            labels = [
                label
                for label in map(tight, siblings[siblings.index(parent) + 1 :])
                if label in ROLES
            ]
            row = {
                "url": url,
                "pos": pos,
                "href": link.get("href"),
                "text": tight(link),
                "parent_tag": parent.tag,
            }
            rows.append(row | {"sibling_labels": labels, "role": [*labels, "CV"][0]})
        return rows

    def actors(self, url: str) -> list[dict]:
        return [
            a
            for a in self.links(url)
            if "/person/" in (a["href"] or "") and a["parent_tag"] == "p" and a["text"]
        ]

    def cast(self, url: str) -> list[str]:
        return [actor["text"] for actor in self.actors(url) if actor["role"] == "CV"]

    def details(self, url: str) -> dict | None:
        if url not in self.pages:
            return None
        names_by_label = {
            row["label"]: row["names"] for row in self.infobox(url) if row["names"]
        }
        media_type = tight(
            first(first(self.pages[url], "div[@id='headerSubject']"), "small")
        )
        cast_url = re.sub("/*$", "/characters", url, count=1)
        return {
            "url": url,
            "media_type": UNKNOWN if media_type is None else media_type,
            "director": (
                "、".join(names_by_label["导演:"])
                if "导演:" in names_by_label
                else None
            ),
            "writers": names_by_label.get("脚本:"),
            "cast_url": cast_url,
            "cast_ok": cast_url in self.pages,
            "voice_actors": self.cast(cast_url) if cast_url in self.pages else [],
        }

    def _enrichment(self, url: str) -> dict:
        defaults = (
            {"media_type": UNKNOWN, "voice_actors": []}
            if url
            else {"media_type": None, "voice_actors": None}
        )
        return defaults | {
            name: value
            for name, value in (self.details(url) or {}).items()
            if value is not None
        }


get_reference_site = cache(ReferenceSite)
