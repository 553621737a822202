"""Build the full catalog from stored pages."""

from pyspark.sql import DataFrame

from cataloom.operators import cards
from cataloom.operators.catalog import build_catalog, parse_site
from cataloom.operators.ordering import row_number, scan_ordered
from cataloom.operators.progress import build_page_frontier
from cataloom.operators.records import LINE_KEY, LINE_SLICE
from cataloom.record import CARD_KEY, PAGE_KEY
from cataloom.site import CATALOG_SITE, Site
from cataloom.sources import jsonl
from cataloom.sources.publishing import staged
from cataloom.sources.tables import save_table
from cataloom.workspace import materialize

# Spark zero-pads part file numbers to five digits, so file names would sort out of order beyond this limit.
_MAX_ORDERED_FILES = 100_000


def save_catalog(
    listings: DataFrame, responses: DataFrame, output: str, site: Site = CATALOG_SITE
) -> DataFrame:
    """Build and save the records for all listings, and return them with their card keys.

    Writes ``dataset`` (JSON Lines), ``records`` (the same data with card keys), ``card_rejects`` and
    ``page_yield`` under ``output``. Existing outputs are replaced only after all four are staged.
    """
    frontier_df = build_page_frontier(listings)
    pages_df = parse_site(responses, site)
    with staged(listings.sparkSession, output) as staging_dir:
        records = save_table(
            build_catalog(frontier_df, pages_df, site), f"{staging_dir}/records"
        )
        jsonl.write_records(records, f"{staging_dir}/dataset")
        cards_df = cards.extract_cards(
            cards.attach_list_pages(frontier_df, pages_df), *PAGE_KEY
        )
        save_table(cards.card_rejects(cards_df), f"{staging_dir}/card_rejects")
        save_table(cards.page_yield(frontier_df, pages_df), f"{staging_dir}/page_yield")
    return listings.sparkSession.read.schema(records.schema).parquet(
        f"{output}/records"
    )


def export_in_order(records: DataFrame, path: str) -> DataFrame:
    """Write records sorted by listing, page and position, to part files whose names sort in the same order.

    Returns the export read back from ``path``, with a global ``line_no`` across all files.
    """
    # Materialize first: a global sort samples its input, which would otherwise compute the records twice.
    records = materialize(records, "records")
    if (
        int(records.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        <= _MAX_ORDERED_FILES
    ):
        sorted_df = records.orderBy(*CARD_KEY)
    else:
        sorted_df = records.repartitionByRange(
            _MAX_ORDERED_FILES, *CARD_KEY
        ).sortWithinPartitions(*CARD_KEY)
    jsonl.write_records(sorted_df, path, mode="overwrite")
    lines_df = jsonl.read_records(records.sparkSession, path, with_position=True)
    return scan_ordered(
        lines_df,
        [],
        LINE_KEY,
        slice_by=f"struct(file_path, {LINE_SLICE})",
        line_no=row_number(),
    )
