"""Test the HTML parser on malformed markup. All pages are synthetic."""

import time
import tracemalloc

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cataloom.functions import extractors
from cataloom.functions.html_page import Page, PageParseCache
from cataloom.site import CATALOG_SITE, Selector


def read(html: str) -> Page:
    return Page(html, PageParseCache())


def extract_texts(html: str, tag: str) -> list[str]:
    page = read(html)
    return [page.text(element) for element in page.find_all(page.root, Selector(tag))]


def links(html: str) -> list[tuple]:
    return [
        link[1:]
        for link in extractors.all_links_extractor(CATALOG_SITE).read(read(html))
    ]


@pytest.mark.parametrize(
    ("html", "tag", "expected"),
    [
        ("<ul><li>a<li>b<ul><li>c</ul>d</ul>e", "li", ["a", "bcd", "c"]),
        ("<li><div>a<LI>b", "li", ["a", "b"]),
        ("<li><h3>a<li>b", "li", ["ab", "b"]),
        ("<p>a<div>b</div>c<p>d<p>e<hr>f", "p", ["a", "d", "e"]),
        ("<p><span>a<ul></ul>b", "span", ["a"]),
        ("<h3>a</h2>b<h3>c<h3>d", "h3", ["a", "c", "d"]),
        ("<dl><dt>a<dd>b<dt>c</dl>", "dt", ["a", "c"]),
        ("<table><tr><td>a<td>b<tr><td>c</table>d", "td", ["a", "b", "c"]),
        ("<p>a<td>b</td>c</p>", "p", ["abc"]),
        ("<span>a<div>b</span>c</div>d", "span", ["abcd"]),
        ("<li>a<ul></li>b</ul></li>c", "li", ["ab"]),
        ("<p>a</body></html>b", "p", ["ab"]),
        ("<li><a>x<li>y</a>z", "a", ["x", "y"]),
        ("<a>x<a>y", "a", ["x", "y"]),
        ("<b>1<i>2</b>3</i>4", "i", ["2", "3"]),
        ("<b>1<p>2</b>3</p>", "b", ["1", "2"]),
        ("<b>1<p>2</b>3</p>", "p", ["23"]),
        ("<table><tr><td><b>x<td>y</table>z", "b", ["x"]),
        ("<p>a<!-- <p>b --><script>'</p><p>'</SCRIPT >c<style>d</style>", "p", ["ac"]),
        ("<title><p>a</title><textarea><p>b</textarea><p>c<!-- d", "p", ["c"]),
        ("<p>a<!-->b<?x?>c</ >d", "p", ["abcd"]),
        ("<p>1 < 2 &lt; &#x33; &copy &bogus;&nbsp;", "p", ["1 < 2 < 3 © &bogus;"]),
        ("<p>a\r\nb<br/>c<img src=x>d", "p", ["a\nbcd"]),
        ('<p>a<span title="b > c', "p", ["a"]),
        pytest.param(
            f"<p>&#{'9' * 5000};&#{'0' * 5000}65;",
            "p",
            ["\N{REPLACEMENT CHARACTER}A"],
            id="long entities",
        ),
        ("<b>1<i>2<p>3</b>4</i>5", "i", ["2", "", "34"]),
        (
            "<svg><title/></svg><li>a<svg><style/><path d=x/></svg><li>b",
            "li",
            ["a", "b"],
        ),
        (
            "<a><svg><title>Home</title><text><![CDATA[&lt;<b>]]></text></svg></a>c",
            "a",
            ["Home&lt;<b>"],
        ),
        (
            "<li><svg/><title><li></title><li><svg><g>a<li>b<math><mi/>c</math>",
            "li",
            ["<li>", "a", "bc"],
        ),
        ("<p><svg><foreignObject><p>a</p></foreignObject></svg>b", "p", ["ab", "a"]),
        ("<p>a<textarea><b>&amp;</textarea><xmp>&amp;</xmp>", "textarea", ["<b>&"]),
        ("<li>a<template><template></template><li>x<td>y</template>b", "li", ["ab"]),
        (
            "<li>a<script><!-- <script></script><li>x --></script>b<script><!--</script>c",
            "li",
            ["abc"],
        ),
        ("<p>a</sp", "p", ["a"]),
        ("<p>a</", "p", ["a</"]),
        ("", "p", []),
    ],
)
def test_element_boundaries_follow_html_spec(html, tag, expected):
    assert extract_texts(html, tag) == expected
    # An unmatched end tag triggers HTML repair, which must produce the same result.
    assert extract_texts("</stray>" + html, tag) == expected


def test_repairs_formatting_around_deeply_nested_blocks_quickly():
    start_time = time.process_time()
    assert extract_texts("<main><b>" + "<div>x" * 5000 + "</b>y", "main") == [
        "x" * 5000 + "y"
    ]
    assert time.process_time() - start_time < 2


@pytest.mark.parametrize(
    "left_open", ["<font color={}>", "<small class={0}><b id={0}>"]
)
def test_memory_scales_linearly_with_unclosed_formatting_tags(left_open):
    def measure_peak_bytes(n_items: int) -> int:
        tracemalloc.start()
        try:
            assert (
                extract_texts(
                    "".join(f"<li>{left_open.format(n)}x" for n in range(n_items)), "li"
                )
                == ["x"] * n_items
            )
            return tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()

    assert measure_peak_bytes(5000) < min(6 * measure_peak_bytes(1000), 40e6)


@pytest.mark.parametrize(
    ("attributes", "href"),
    [
        ('title="a > b" HREF=/x/', "/x/"),
        ("href = 'a\"b' href=second", 'a"b'),
        ("href", ""),
        ("data-href=x", None),
        ('href="?a=1&copy=2&amp;b=&#51;&lt"', "?a=1&copy=2&b=3<"),
    ],
)
def test_attributes(attributes, href):
    assert links(f"<a {attributes}>x</a>") == [(href, "x", "body", [])]


def test_link_text_strips_each_text_node():
    assert links("<a> Ann <b> Lee </b> de </span> la </a>")[0][1] == "AnnLeede  la"


def test_labels_match_full_text_of_siblings_following_link_parent():
    html = "<div>粤配<p><a>A</a>CV</p> 英配 <br>CV<i>CV x</i><p><a>B</a><div><b>C</b> <b>V</b></div></div>粤配"
    assert links(html) == [
        (None, "A", "p", ["英配", "CV", "CV"]),
        (None, "B", "p", ["CV"]),
    ]


def test_trailing_label_applies_to_all_links_in_large_flat_cast_list():
    person_links = extractors.person_links_extractor(CATALOG_SITE).read(
        read('<p><a href="/person/1">A</a></p>' * 20_000 + "英配")
    )
    assert [link[-1] for link in person_links] == [["英配"]] * 20_000


def test_person_link_extraction_skips_decoding_attributes_after_href():
    cache = PageParseCache()
    page = Page(
        "".join(f'<p><a href="/person/{n}" class="l">A</a></p>CV' for n in range(50)),
        cache,
    )
    person_links = extractors.person_links_extractor(CATALOG_SITE).read(page)
    assert person_links == [(n, f"/person/{n}", "A", "p", ["CV"]) for n in range(50)]
    assert not cache.attributes


_TAG_NAMES = "a b p li ul div span h2 h3 table tr td br button i svg g math mi".split()
_HTML_FRAGMENTS = [f"<{slash}{name}>" for name in _TAG_NAMES for slash in ("", "/")]


@settings(max_examples=1000, deadline=None, database=None)
@given(st.lists(st.sampled_from([*_HTML_FRAGMENTS, *"xyz"]), max_size=40))
def test_preserves_text_and_order_in_arbitrary_markup(fragments):
    assert extract_texts("<main>" + "".join(fragments), "main") == [
        "".join(fragment for fragment in fragments if len(fragment) == 1)
    ]
