"""Test queries on stored pages against a brute-force reference implementation over the same tables."""

import json
import re
from collections import Counter, defaultdict

import pytest

from cataloom.operators.quality import check_lines, quality_counts
from cataloom.plans import catalog, fetching, ingest, list_pages, title_pages, titles
from cataloom.record import FIELDS, TITLE_COLUMNS, UNKNOWN
from tests.support import plain_dataset
from tests.support.frames import assert_rows
from tests.support.inputs import make_lines_df
from tests.support.plain_site import (
    attribute,
    every,
    first,
    parse,
    get_reference_site,
    table,
    text,
    tight,
)


def card_order(record: dict) -> tuple:
    return record["listing_id"], record["page"], record["pos"]


EXPECTED = {
    list_pages.extract_cards: lambda site: site.all_cards,
    list_pages.card_identity: lambda site: site.all_cards,
    list_pages.split_info_line: lambda site: site.all_cards,
    list_pages.parse_rating: lambda site: [
        card for card in site.all_cards if card["has_rating"]
    ],
    list_pages.card_rejects: lambda site: [
        card for card in site.all_cards if card["reason"]
    ],
    list_pages.base_records: lambda site: site.base,
    list_pages.productive_pages: lambda site: {
        card_order(record)[:2] for record in site.new_records
    },
    title_pages.extract_media_type: lambda site: list(
        map(site.details, site.detail_urls)
    ),
    title_pages.pivot_staff: lambda site: list(map(site.details, site.detail_urls)),
    title_pages.stream_title_details: lambda site: list(
        map(site.details, site.detail_urls)
    ),
    title_pages.extract_infobox: lambda site: [
        row for url in site.detail_urls for row in site.infobox(url)
    ],
    title_pages.extract_links: lambda site: [
        link for url in site.cast_urls for link in site.links(url)
    ],
    title_pages.person_links: lambda site: [
        link for url in site.cast_urls for link in site.actors(url)
    ],
    title_pages.filter_role: lambda site: [
        a for url in site.cast_urls for a in site.actors(url) if a["role"] == "CV"
    ],
    title_pages.collect_cast: lambda site: [
        (url, site.cast(url)) for url in site.cast_urls
    ],
    catalog.build_catalog: lambda site: site.catalog,
    catalog.enrich_details: lambda site: site.catalog,
    catalog.enrich_cast: lambda site: site.catalog,
    catalog.override_staff: lambda site: site.catalog,
    ingest.ingest_stream: lambda site: site.new_records,
    ingest.append_jsonl: lambda site: site.new_records,
}


@pytest.mark.parametrize("query", EXPECTED, ids=lambda query: query.__name__)
def test_query_matches_reference(spark, tables, query):
    expected = EXPECTED[query](get_reference_site(tables))
    assert expected
    assert_rows(query(spark, tables), expected)


def test_decode_bodies(spark, tables):
    expected = []
    for row in table(tables, "captures"):
        html = None if row["body"] is None else row["body"].decode("utf-8", "replace")
        expected.append(
            row
            | {
                "html": html,
                "valid_utf8": None if html is None else html.encode() == row["body"],
            }
        )
    assert_rows(fetching.decode_bodies(spark, tables), expected)


def test_extract_nav_cards(spark, tables):
    expected = [
        (
            row["page_id"],
            pos,
            text(first(item, "a")),
            attribute(first(item, "a"), "href"),
        )
        for row in table(tables, "pages")
        for pos, item in enumerate(
            every(first(first(parse(row["html"]), "nav"), "ul"), "li")
        )
    ]
    assert_rows(list_pages.extract_nav_cards(spark, tables), expected)


def test_page_yield(spark, tables):
    site, expected = get_reference_site(tables), []
    for page in site.wanted:
        url = page["url"]
        n_cards = len(site.cards(url))
        n_records = sum(not card["reason"] for card in site.cards(url))
        outcomes = {
            "not_stored": url not in site.final,
            "failed": url not in site.pages,
            "no_list": site.card_list(url) is None,
            "no_records": n_records == 0,
        }
        outcome = next(filter(outcomes.get, outcomes), "productive")
        expected.append(
            (
                page["listing_id"],
                page["page"],
                n_cards,
                n_cards - n_records,
                n_records,
                outcome,
            )
        )
    assert_rows(list_pages.page_yield(spark, tables), expected)


def test_top_titles(spark, tables):
    ranked = defaultdict(dict)
    for record in sorted(
        get_reference_site(tables).base,
        key=lambda record: (-record["score"], card_order(record)),
    ):
        ranked[record["listing_id"]].setdefault(
            record["detail_url"] or card_order(record), record
        )
    expected = [
        row | {"place": rank}
        for rows in ranked.values()
        for rank, row in zip(range(1, 11), rows.values())
    ]
    assert_rows(list_pages.top_titles(spark, tables), expected)


def test_listing_order(spark, tables):
    sorted_rows = sorted(get_reference_site(tables).catalog, key=card_order)
    assert_rows(
        catalog.listing_order(spark, tables),
        [row | {"line_no": n} for n, row in enumerate(sorted_rows, 1)],
    )


def test_person_credits_and_directory(spark, tables):
    site = get_reference_site(tables)
    links = [
        (url.rstrip("/"), row["label"], link.get("href"), tight(link))
        for url in site.detail_urls
        for row in site.infobox(url)
        for link in row["links"]
    ] + [
        (url[:-11], link["role"], link["href"], link["text"])
        for url in site.cast_urls
        for link in site.actors(url)
    ]
    mentions = defaultdict(list)
    for url, role, href, name in links:
        if name and (id_match := re.match("[0-9]+", href.split("/person/", 1)[1])):
            mentions[url, role, id_match[0]].append(name)
    assert_rows(
        title_pages.person_credits(spark, tables),
        [(*key, min(n), len(n)) for key, n in mentions.items()],
    )

    names, urls = defaultdict(list), defaultdict(set)
    for (url, _, person_id), texts in mentions.items():
        names[person_id].append(min(texts))
        urls[person_id].add(url)
    canonical = {
        person_id: max(sorted(texts), key=texts.count)
        for person_id, texts in names.items()
    }
    name_counts = Counter(canonical.values())
    expected = [
        (p, name, sorted(set(names[p])), len(urls[p]), name_counts[name] - 1)
        for p, name in canonical.items()
    ]
    assert_rows(title_pages.person_directory(spark, tables), expected)


def test_list_staff_accuracy(spark, tables):
    site = get_reference_site(tables)
    counts = Counter()
    for record in site.base:
        details = (
            site.details(record["detail_url"])
            if record["detail_url"] in site.detail_urls
            else {}
        )
        for field in ("director", "writers"):
            list_value, detail_value = record[field], details.get(field)
            without_spaces = [name.replace(" ", "") for name in detail_value or ()]
            verdicts = {
                "unchecked": detail_value is None,
                "no_guess": list_value in (UNKNOWN, []),
                "same": list_value == detail_value,
                "spaces_only": list_value in (without_spaces, "".join(without_spaces)),
            }
            counts[
                record["listing_id"],
                field,
                next(filter(verdicts.get, verdicts), "different"),
            ] += 1
    assert_rows(
        catalog.list_guess_accuracy(spark, tables),
        [(*key, n) for key, n in counts.items()],
    )


def test_enrichment_coverage(spark, tables):
    site = get_reference_site(tables)
    counts = {
        row["listing_id"]: Counter(listing_id=row["listing_id"])
        for row in site.listings
    }
    for record in site.base:
        details = site.details(record["detail_url"]) or {}
        lookup = {None: "n_no_detail", False: "n_no_cast", True: "n_complete"}[
            details.get("cast_ok")
        ]
        staff = [
            f"n_infobox_{field}"
            for field in ("director", "writers")
            if details.get(field) is not None
        ]
        counts[record["listing_id"]].update(
            ["n_records", lookup if record["detail_url"] else "n_no_url", *staff]
        )
    assert_rows(catalog.enrichment_coverage(spark, tables), counts.values())


def test_refetch_queue(spark, tables):
    site = get_reference_site(tables)
    dependent_counts = Counter(("list", page["url"]) for page in site.wanted)
    dependent_counts.update(
        ("detail", record["detail_url"])
        for record in site.catalog
        if record["detail_url"]
    )
    dependent_counts.update(
        ("characters", record["cast_url"])
        for record in site.catalog
        if "cast_url" in record
    )
    expected = []
    for (kind, url), n_waiting in dependent_counts.items():
        status = site.final.get(url, {}).get("status")
        if status != 200:
            retryable = status in (None, 429, 500, 502, 503, 504)
            expected.append(
                (kind, url, n_waiting, url in site.final, status, retryable)
            )
    assert_rows(catalog.refetch_queue(spark, tables), expected)


def test_markup_health(spark, tables):
    missing_flags = defaultdict(list)
    for row in {
        (row["request_id"], row["attempt"]): row
        for row in get_reference_site(tables).responses
    }.values():
        if row["status"] == 200 and not row["url"].endswith("/characters"):
            list_selectors = ["ul#browserItemList"] if "page=" in row["url"] else []
            for selector in (
                ["div#headerSubject", "ul#infobox"]
                if "/subject/" in row["url"]
                else list_selectors
            ):
                element = first(
                    parse(row["html"]), "{}[@id='{}']".format(*selector.split("#"))
                )
                missing_flags[row["fetched_at"].date(), selector].append(
                    element is None
                )
    expected = [
        (*key, len(flags), sum(flags), sum(flags) / len(flags))
        for key, flags in missing_flags.items()
    ]
    assert_rows(fetching.markup_health(spark, tables), expected)


def test_missed_titles(spark, tables):
    site = get_reference_site(tables)
    covered = {
        (row["listing_id"], row["detail_url"])
        for row in plain_dataset.records(tables) + site.new_records
    }
    first_rows = {
        (row["listing_id"], row["detail_url"]): row
        for row in sorted(site.base, key=card_order, reverse=True)
    }
    expected = [
        row
        for key, row in first_rows.items()
        if row["detail_url"] and key not in covered
    ]
    assert expected
    assert_rows(catalog.missed_titles(spark, tables), expected)


def test_ingest_incremental(spark, tables):
    batch_id = max(row["batch_id"] for row in table(tables, "progress")) + 1
    expected = [
        record | {"batch_id": batch_id}
        for record in get_reference_site(tables).new_records
    ]
    assert_rows(ingest.ingest_incremental(spark, tables), expected)


def test_ingest_restart(spark, tables):
    site = get_reference_site(tables)
    pages = site.done | {card_order(record)[:2] for record in site.base}
    expected = [(*key, key in site.done, len(site.new_records)) for key in pages]
    assert_rows(ingest.ingest_restart(spark, tables), expected)


def test_crawl_and_check(spark, tables):
    existing_lines = [row["line"] for row in table(tables, "dataset_lines")]
    new_lines = [
        json.dumps(
            {
                field.key: row[field.column]
                for field in FIELDS
                if row[field.column] is not None
            }
        )
        for row in get_reference_site(tables).new_records
    ]
    expected = [
        (stage, *quality_counts(check_lines(make_lines_df(spark, lines))).first())
        for stage, lines in (
            ("before", existing_lines),
            ("after", existing_lines + new_lines),
        )
    ]
    assert_rows(ingest.crawl_and_check(spark, tables), expected)


def test_write_progress(spark, tables):
    existing_rows = table(tables, "progress")
    batch_id = max(row["batch_id"] for row in existing_rows) + 1
    new_rows = {
        (*card_order(record)[:2], batch_id)
        for record in get_reference_site(tables).new_records
    }
    assert_rows(ingest.write_progress(spark, tables), [*existing_rows, *new_rows])


def test_upsert_catalog(spark, tables):
    stored = plain_dataset.titles(tables)
    merged = {url: row | {"action": "kept"} for url, row in stored.items()}
    for row in sorted(get_reference_site(tables).catalog, key=card_order, reverse=True):
        if url := row["detail_url"]:
            is_unchanged = url in stored and all(
                stored[url][name] == row[name] for name in TITLE_COLUMNS
            )
            merged[url] = row | {
                "action": (
                    "unchanged"
                    if is_unchanged
                    else "updated" if url in stored else "inserted"
                )
            }
    assert_rows(titles.upsert_catalog(spark, tables), merged.values())


def test_repair_enrichment(spark, tables):
    expected = []
    for url, stored in plain_dataset.titles(tables).items():
        missing_type = stored["media_type"] in (None, "", UNKNOWN)
        missing_cast = not stored["voice_actors"]
        details = get_reference_site(tables).details(url) or {}
        fields_to_update = [
            name for name in ("director", "writers") if details.get(name) is not None
        ]
        if details and missing_type:
            fields_to_update.append("media_type")
        if details.get("cast_ok") and missing_cast:
            fields_to_update.append("voice_actors")
        repaired = stored | {name: details[name] for name in fields_to_update}
        outcome = (
            "no_page"
            if not details
            else "unchanged" if repaired == stored else "changed"
        )
        if missing_type or missing_cast:
            expected.append(repaired | {"outcome": outcome})
    assert_rows(titles.repair_enrichment(spark, tables), expected)
