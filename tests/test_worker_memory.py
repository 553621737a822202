"""Tests for Python worker memory usage during HTML parsing. All pages are synthetic."""

import sys

import pytest

from cataloom.functions import extractors
from cataloom.operators import markup
from cataloom.operators.cards import parse_list_pages
from cataloom.plans import catalog, ingest
from tests.support.frames import assert_rows, settings
from tests.support.inputs import (
    SITE,
    add_file,
    card,
    make_dataframe,
    list_page,
    listing,
    response,
    write_tables,
)

# Holding the fields of all 24,000 cards in the crawl fixture takes more than twice this many objects.
_MAX_OBJECTS = 150_000
# The bulky_crawl fixture contains three times this much HTML.
_MAX_BATCH_BYTES = 10_000_000
_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def full_page(page: int) -> str:
    return list_page(*map(card, range(24 * page, 24 * page + 24)))


def padded_page(page: int, n_bytes: int = 100_000) -> str:
    return f"<!--{'x' * n_bytes}-->{full_page(page)}"


@pytest.fixture(scope="module")
def crawl(tmp_path_factory):
    """Write 1,000 list pages that reach a worker as one batch. The listing covers only two of them."""
    tables = write_tables(tmp_path_factory.mktemp("crawl"), listings=[listing(1, 2)])
    add_file(
        tables,
        "responses",
        [response(page, f"/a?page={page}", full_page(page)) for page in range(1000)],
    )
    return tables


@pytest.fixture
def peak_objects(tmp_path, monkeypatch):
    """Return a getter for a worker's peak allocated blocks while parsing cards, relative to its task's first page."""
    log_path = tmp_path / "objects"
    original_cards = extractors.cards

    def instrumented_cards(layout) -> extractors.Extractor:
        extractor, baseline = original_cards(layout), {}

        def read(page):
            n_objects = sys.getallocatedblocks()
            with log_path.open("a") as log_file:
                log_file.write(
                    f"{n_objects - baseline.setdefault('first', n_objects)}\n"
                )
            return extractor.read(page)

        return extractor._replace(read=read)

    monkeypatch.setattr(extractors, "cards", instrumented_cards)
    return lambda: max(map(int, log_path.read_text().split()))


@pytest.fixture(scope="module")
def bulky_crawl(tmp_path_factory):
    """Write 30 MB of list pages to a single file. The listing covers only two of them."""
    tables = write_tables(
        tmp_path_factory.mktemp("bulky-crawl"), listings=[listing(1, 2)]
    )
    add_file(
        tables,
        "responses",
        [response(page, f"/a?page={page}", padded_page(page)) for page in range(300)],
    )
    return tables


@pytest.fixture
def largest_batch(spark, tmp_path, monkeypatch):
    """Unset the Arrow batch size config and return a getter for the largest batch a worker received, in bytes."""
    log_path = tmp_path / "batches"
    original_portions = markup._portions

    def instrumented_portions(batch, rows):
        with log_path.open("a") as log_file:
            log_file.write(f"{batch.nbytes}\n")
        return original_portions(batch, rows)

    monkeypatch.setattr(markup, "_portions", instrumented_portions)
    spark.conf.unset(_BATCH_BYTES_KEY)
    return lambda: max(map(int, log_path.read_text().split()))


def test_chunking_does_not_drop_or_truncate_pages(spark):
    rows = [response(page, f"/{page}", full_page(page)) for page in range(300)]
    rows += [
        response(300, "/0", list_page(*map(card, range(5000))), hour=1),
        response(301, "/1", None, 503, hour=1),
    ]
    parsed_df = parse_list_pages(make_dataframe(spark, "responses", rows).coalesce(1))
    expected = [
        (f"{SITE}/{page}", 24, f"Title {24 * page + 23}") for page in range(2, 300)
    ]
    expected += [(f"{SITE}/0", 5000, "Title 4999"), (f"{SITE}/1", None, None)]
    assert_rows(
        parsed_df.selectExpr(
            "url", "array_size(cards)", "element_at(cards, -1).link_text"
        ),
        expected,
    )


def test_crawl_and_clean_uses_bounded_memory(spark, crawl, peak_objects):
    assert_rows(
        ingest.crawl_and_clean(spark, crawl).select("rank", "n_titles"),
        [(n, 48) for n in range(24, 72)],
    )
    assert peak_objects() < _MAX_OBJECTS


def test_enrich_cast_uses_bounded_memory(spark, crawl, peak_objects):
    cast_df = catalog.enrich_cast(spark, crawl).select("detail_url", "voice_actors")
    assert_rows(cast_df, [(f"{SITE}/subject/{n}", []) for n in range(24, 72)])
    assert peak_objects() < _MAX_OBJECTS


def test_ingest_stream_uses_bounded_memory(spark, crawl, peak_objects):
    assert_rows(
        ingest.ingest_stream(spark, crawl).select("page", "rank"),
        [(n // 24, n) for n in range(24, 72)],
    )
    assert peak_objects() < _MAX_OBJECTS


def test_ingest_incremental_uses_bounded_memory(spark, crawl, peak_objects):
    assert_rows(
        ingest.ingest_incremental(spark, crawl).select("page", "rank"),
        [(n // 24, n) for n in range(24, 72)],
    )
    assert peak_objects() < _MAX_OBJECTS


def test_ingest_history_uses_bounded_memory(spark, crawl, peak_objects):
    assert_rows(
        ingest.ingest_history(spark, crawl).select(
            "n_completed", "n_records", "n_left_pending"
        ),
        [(2, 48, 0)],
    )
    assert peak_objects() < _MAX_OBJECTS


def test_list_guess_accuracy_uses_bounded_memory(spark, crawl, peak_objects):
    verdicts_df = catalog.list_guess_accuracy(spark, crawl).select(
        "field", "verdict", "n_records"
    )
    assert_rows(
        verdicts_df, [("director", "unchecked", 48), ("writers", "unchecked", 48)]
    )
    assert peak_objects() < _MAX_OBJECTS


def test_keeps_oversized_page_intact_and_uses_latest_attempt_across_batches(
    spark, largest_batch
):
    rows = [
        response(0, "/0", full_page(3), hour=1),
        response(1, "/1", padded_page(1, _MAX_BATCH_BYTES)),
    ]
    parsed_df = parse_list_pages(
        make_dataframe(
            spark, "responses", [*rows, response(2, "/0", full_page(0))]
        ).coalesce(1)
    )
    last_titles_df = parsed_df.selectExpr("url", "element_at(cards, -1).link_text")
    assert_rows(last_titles_df, [(f"{SITE}/0", "Title 95"), (f"{SITE}/1", "Title 47")])
    assert largest_batch() > _MAX_BATCH_BYTES


def test_configured_batch_size_is_not_overridden(spark):
    with settings(spark, {_BATCH_BYTES_KEY: "32m"}):
        parse_list_pages(
            make_dataframe(spark, "responses", [response(0, "/0", full_page(0))])
        )
        assert spark.conf.get(_BATCH_BYTES_KEY) == "32m"


def test_enrich_cast_limits_arrow_batch_size(spark, bulky_crawl, largest_batch):
    cast_df = catalog.enrich_cast(spark, bulky_crawl).select(
        "detail_url", "voice_actors"
    )
    assert_rows(cast_df, [(f"{SITE}/subject/{n}", []) for n in range(24, 72)])
    assert largest_batch() < _MAX_BATCH_BYTES


def test_ingest_stream_limits_arrow_batch_size(spark, bulky_crawl, largest_batch):
    records_df = ingest.ingest_stream(spark, bulky_crawl).select("page", "rank")
    assert_rows(records_df, [(n // 24, n) for n in range(24, 72)])
    assert largest_batch() < _MAX_BATCH_BYTES


def test_ingest_incremental_limits_arrow_batch_size(spark, bulky_crawl, largest_batch):
    records_df = ingest.ingest_incremental(spark, bulky_crawl).select("page", "rank")
    assert_rows(records_df, [(n // 24, n) for n in range(24, 72)])
    assert largest_batch() < _MAX_BATCH_BYTES


def test_ingest_history_limits_arrow_batch_size(spark, bulky_crawl, largest_batch):
    runs_df = ingest.ingest_history(spark, bulky_crawl).select(
        "n_completed", "n_records", "n_left_pending"
    )
    assert_rows(runs_df, [(2, 48, 0)])
    assert largest_batch() < _MAX_BATCH_BYTES


def test_list_guess_accuracy_limits_arrow_batch_size(spark, bulky_crawl, largest_batch):
    verdicts_df = catalog.list_guess_accuracy(spark, bulky_crawl).select(
        "field", "verdict", "n_records"
    )
    assert_rows(
        verdicts_df, [("director", "unchecked", 48), ("writers", "unchecked", 48)]
    )
    assert largest_batch() < _MAX_BATCH_BYTES
