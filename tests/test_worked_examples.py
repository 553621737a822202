"""Small synthetic cases covering ties, nulls and boundaries, with hand-computed expected results."""

from datetime import date, datetime, timedelta

import pytest

from cataloom.plans import crawl_log, fetching, people, progress, quality, titles
from cataloom.record import UNKNOWN
from tests.support.frames import assert_rows
from tests.support.inputs import (
    SITE,
    START,
    make_line_rows,
    listing,
    record,
    response,
    write_tables,
)


def at(hour: int) -> datetime:
    return START + timedelta(hours=hour)


def url(subject_id: int) -> str:
    return f"{SITE}/subject/{subject_id}"


def make_log_rows(*entries: tuple[float, str], listing_id: int = 1) -> list[tuple]:
    """Build log rows from (seconds after START, message) pairs. Messages without a level prefix default to INFO."""
    timestamped = (
        (f"{START + timedelta(seconds=seconds):%Y-%m-%d %H:%M:%S,%f}"[:-3], text)
        for seconds, text in entries
    )
    lines = (
        f"{timestamp} {text if text.startswith('[') else '[INFO] ' + text}"
        for timestamp, text in timestamped
    )
    return [
        (listing_id, line_number, line) for line_number, line in enumerate(lines, 1)
    ]


@pytest.fixture
def given(spark, tmp_path):
    """Provide a factory that writes input tables and returns a function to run a query on them."""

    def write_inputs(**tables):
        input_dir = write_tables(tmp_path, **tables)
        return lambda query: query(spark, input_dir)

    return write_inputs


def test_progress_ledger_queries(given):
    ledger = [
        (1, 10, 1),
        (1, 1, 1),
        (1, 1, 1),
        (1, 3, 1),
        (1, 3, 2),
        (1, 0, 2),
        (9, 1, 1),
    ]
    run = given(listings=[listing(1, 4), listing(2, 0)], progress=ledger)
    expected_audit = [
        (1, True, 4, 2, 1, 2, 2),
        (2, True, 0, 0, 0, 0, None),
        (9, False, 1, 1, 0, 0, None),
    ]
    assert_rows(run(progress.ledger_audit), expected_audit)
    assert_rows(run(progress.sorted_progress), [(1, [0, 1, 3, 10]), (9, [1])])
    assert_rows(run(progress.completed_page_count), [(1, 4), (9, 1)])


def test_retry_outcomes(given):
    requests = [
        ("/subject/1", [200]),
        ("/subject/1", [200]),
        ("/subject/1/characters", [503, None, 200]),
        ("/a?page=1", [429] * 6),
        ("/a?page=1", [500] * 4 + [None]),
        ("/x", [502, 404]),
    ]
    rows = [
        (request_id, attempt, SITE + path, at(attempt - 1), status, None)
        for request_id, (path, statuses) in enumerate(requests)
        for attempt, status in enumerate(statuses, 1)
    ]
    expected = [
        (date(2025, 3, 8), "detail", "ok", 2, 2, 1),
        (date(2025, 3, 9), "characters", "recovered", 1, 3, 1),
        (date(2025, 3, 9), "list", "exhausted", 1, 6, 1),
        (date(2025, 3, 9), "list", "abandoned", 1, 5, 1),
        (date(2025, 3, 8), "other", "refused", 1, 2, 1),
    ]
    assert_rows(given(responses=rows + rows[:3])(fetching.retry_outcomes), expected)


def test_page_versions(given):
    rows = [
        response(n, "/a", body, hour=hour)
        for n, body, hour in zip((1, 2, 3, 4), "xyxx", (0, 1, 1, 2))
    ]
    rows += [rows[1], response(5, "/b", None), response(6, "/b", "")]
    rows += [response(7, "/c", "x"), response(8, "/c", "", 404)]
    expected = [
        (f"{SITE}/a", 4, 2, 2, at(0), at(1)),
        (f"{SITE}/b", 2, 1, 0, at(0), None),
    ]
    assert_rows(given(responses=rows)(fetching.page_versions), expected)


def test_quality_counts(given):
    lines = make_line_rows(
        [record(score=9), record(score=9.0), record(score=9), ""], "b.json"
    )
    lines += make_line_rows(
        ['{"话数": null}', record(score=9), "{"], "a.json"
    ) + make_line_rows(["[]"], "c.json", hour=1)
    run = given(dataset_lines=lines)
    assert_rows(run(quality.record_count), [(5,)])
    assert_rows(run(quality.missing_profile), [(1, 0, 1, 1, 1, 1, 1, 1, 1)])
    assert_rows(run(quality.anomaly_counts), [(0, 1, 1)])
    assert_rows(run(quality.duplicate_count), [(2,)])
    assert_rows(run(quality.duplicate_records), [("a.json", 1, 3, 2)])
    expected_by_crawl = [
        (1, "a.json", at(0), 2, 0, 1, 1, 0, *[1] * 7, 8 / 18, None),
        (1, "b.json", at(0), 3, 1, 0, *[0] * 9, 0.0, 8 / 18),
        (1, "c.json", at(1), 0, 0, 1, *[0] * 9, None, 0.0),
    ]
    assert_rows(run(quality.quality_by_crawl), expected_by_crawl)


def test_schema_profile(given):
    lines = make_line_rows(
        ['{"排名": "1", "排名": 2, "A": null}', "{"], hour=1
    ) + make_line_rows([r'{"排名": 1.5, "\u0061": {}}'], "b")
    lines += make_line_rows(['{"脚本": true}'], "c")
    expected = [("排名", "number", 2, at(0), True), ("A", "null", 1, at(1), False)]
    expected += [("a", "object", 1, at(0), False), ("脚本", "boolean", 1, at(0), False)]
    assert_rows(given(dataset_lines=lines)(quality.schema_profile), expected)


def test_conflicting_fields(given):
    lines = [
        record(episodes=9),
        record(media_type="tv"),
        record(episodes=0, media_type="tv", director=UNKNOWN),
    ]
    lines += [record(1, detail_url=""), record(2, detail_url="")]
    expected = [
        (url(1), "episodes", 2, "12", 1, 2),
        (url(1), "media_type", 2, "tv", 2, 3),
    ]
    assert_rows(
        given(dataset_lines=make_line_rows(lines))(titles.conflicting_fields), expected
    )


def test_parse_air_dates(given):
    cases = [
        (" 2000.2.29 (x)", "day", 2000, 2, 29),
        ("1999年12月", "month", 1999, 12, None),
    ]
    cases += [("2004", "year", 2004, None, None)]
    cases += [
        (text, "invalid", None, None, None)
        for text in ("1900-2-29", "2004/4", "0999", "2004-13", " ")
    ]
    cases += [(text, "missing", None, None, None) for text in (None, "", UNKNOWN)]
    run = given(
        dataset_lines=make_line_rows(
            [record(n, air_date=case[0]) for n, case in enumerate(cases)]
        )
    )
    assert_rows(
        run(titles.parse_air_dates), [(url(n), *case) for n, case in enumerate(cases)]
    )


def test_rating_history(given):
    crawl_scores = [[7.0, 8.0], [8.0], [0.0], [9.0], [8.0]]
    lines = [
        row
        for n, scores in enumerate(crawl_scores)
        for row in make_line_rows([record(score=s) for s in scores], str(n), hour=n)
    ]
    expected = [(url(1), 1, 8.0, 10, at(0), at(3)), (url(1), 2, 9.0, 10, at(3), at(4))]
    expected += [(url(1), 3, 8.0, 10, at(4), None)]
    assert_rows(given(dataset_lines=lines)(titles.rating_history), expected)


def test_rank_gaps_and_changes(given):
    previous = [
        record(n, rank=rank) for n, rank in [(1, 3), (2, 4), (3, 7), (4, 7), (5, 0)]
    ]
    latest = [
        record(n, rank=rank) for n, rank in [(1, 2), (1, 1), (2, 5), (3, 7), (5, 6)]
    ]
    run = given(
        dataset_lines=make_line_rows(previous, "a")
        + make_line_rows(latest, "b")
        + make_line_rows([record(1)], "c", listing_id=2)
    )
    assert_rows(
        run(titles.rank_gaps), [(1, "a", 1, 2, 2), (1, "a", 5, 6, 2), (1, "b", 3, 4, 2)]
    )
    changes = [(3, 1, 2, "up"), (4, 5, -1, "down"), (7, 7, 0, "same")]
    changes += [(7, None, None, "unseen"), (None, 6, None, "entered")]
    assert_rows(
        run(titles.rank_changes),
        [(1, url(n), *change) for n, change in enumerate(changes, 1)],
    )


def test_rankings_and_summaries(given):
    no_credits = {"director": None, "writers": [], "voice_actors": None}
    lines = [
        record(1, score=9.0, episodes=1, director="Ann、Ann、未知"),
        record(2, score=9.0, episodes=4, writers=["", "Ann"]),
        record(3, score=6.0, episodes=0, media_type="", **no_credits),
        record(
            4,
            score=0.0,
            episodes=0,
            air_date="soon",
            **no_credits | {"voice_actors": ["Gil"]},
        ),
    ]
    run = given(dataset_lines=make_line_rows(lines))
    tied_rows = [(url(n), f"Title {n}", "TV", 9.0, 10, 1, 1, 1 / 3) for n in (1, 2)]
    assert_rows(
        run(titles.catalog_ranking),
        [*tied_rows, (url(3), "Title 3", UNKNOWN, 6.0, 10, 3, 1, 1.0)],
    )
    expected_summary = [
        ("cell", "2004", "TV", 2, 2, 20, 9.0, 2.5),
        ("cell", "2004", UNKNOWN, 1, 1, 10, 6.0, None),
        ("cell", UNKNOWN, "TV", 1, 0, 0, None, None),
        ("year", "2004", "all", 3, 3, 30, 8.0, 2.5),
        ("year", UNKNOWN, "all", 1, 0, 0, None, None),
        ("type", "all", "TV", 3, 2, 20, 9.0, 2.5),
        ("type", "all", UNKNOWN, 1, 1, 10, 6.0, None),
        ("total", "all", "all", 4, 3, 30, 8.0, 2.5),
    ]
    assert_rows(run(titles.year_type_summary), expected_summary)
    first_title_people = [
        ("director", "Ann", 2, 2),
        ("writer", "Bo", 1, 1),
        ("actor", "Fay", 2, 2),
    ]
    other_people = [
        ("writer", "Ann", 1, 1, 9.0, url(2)),
        ("actor", "Gil", 1, 0, None, None),
    ]
    assert_rows(
        run(people.people_summary),
        [*((*row, 9.0, url(1)) for row in first_title_people), *other_people],
    )


def test_crawl_runs_and_page_timings(given):
    lines = make_log_rows(
        (0, "[ERROR] before any run"),
        (1, "run started, 1 pages already done"),
        (2, "page 1 requested: u"),
        (2.5, "page 1 gave 20 records"),
        (4, "page 2 requested: u"),
        (5, "[WARNING] page 9 gave 1 records"),
        (5.5, "page 2 gave 4 records"),
        (10, "page 3 already done"),
        (11, "run finished: out"),
        (20, "run started, 3 pages already done"),
        (20, "page 4 requested: u"),
    )
    run = given(crawl_log=lines)
    second = timedelta(seconds=1)
    finished_runs = [(1, 2, START + second, 10.0, True, 2, 1, 25, 1, 0, 2.5)]
    assert_rows(
        run(crawl_log.crawl_runs),
        [*finished_runs, (1, 10, START + 20 * second, 0.0, False, 1, 0, 0, 0, 0, None)],
    )
    expected_timings = [
        (START.date(), "list", 2, 1.0, 1.0, 0.5, 1.5),
        (START.date(), "page", 2, 4.0, 4.0, 2.0, 6.0),
    ]
    assert_rows(run(crawl_log.page_timings), expected_timings)


def test_reconcile_saved_pages(given):
    events = make_log_rows(
        *(
            (3600 * hour, f"page {n} gave 1 records")
            for n, hour in enumerate([1, 1, 2, 4, 9], 1)
        )
    )
    lines_by_hour = {
        0: [record()],
        1: [record(), " "],
        2: [record()],
        3: ["{"],
        5: [record(), record()],
    }
    lines = [
        row
        for hour, texts in lines_by_hour.items()
        for row in make_line_rows(texts, str(hour), hour=hour)
    ]
    run = given(
        crawl_log=events,
        dataset_lines=lines + make_line_rows([""], "blank", listing_id=2),
    )
    verdicts = [
        (0, 0, "short"),
        (1, 0, "matched"),
        (1, 1, "damaged"),
        (2, 0, "surplus"),
        (0, 0, "short"),
    ]
    expected = [(1, n, n, 1, *verdict) for n, verdict in enumerate(verdicts, 1)]
    assert_rows(
        run(crawl_log.reconcile_saved_pages),
        [(1, 0, None, 0, 1, 0, "unlogged"), *expected],
    )
