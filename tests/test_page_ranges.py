"""Test that completed and pending page ranges are merged across block boundaries."""

from cataloom.plans.progress import done_page_ranges, pending_page_ranges
from tests.support.frames import assert_rows
from tests.support.inputs import listing, write_tables

LAST_PAGE = 2**31 - 1


def add_range_lengths(ranges) -> list[tuple]:
    return [
        (listing_id, first, last, last - first + 1)
        for listing_id, first, last in ranges
    ]


def test_ranges_span_blocks_without_enumerating_all_pages(
    spark, tmp_path, many_partitions
):
    done = [
        (1, -2, 3),
        (1, 7, 7),
        (1, 9_990, 30_000),
        (1, 30_002, 30_004),
        (1, 40_001, 40_001),
        (9, 5, 6),
    ]
    progress = [
        (listing_id, page, 1)
        for listing_id, first, last in done
        for page in range(first, last + 1)
    ]
    listings = [listing(1, LAST_PAGE), listing(2, 0), listing(3, 10_001)]
    tables = write_tables(
        tmp_path, listings=listings, progress=progress + progress[:20]
    )
    assert_rows(done_page_ranges(spark, tables), add_range_lengths(done))
    pending = [
        (1, 4, 6),
        (1, 8, 9_989),
        (1, 30_001, 30_001),
        (1, 30_005, 40_000),
        (1, 40_002, LAST_PAGE),
    ]
    assert_rows(
        pending_page_ranges(spark, tables),
        add_range_lengths([*pending, (3, 1, 10_001)]),
    )
