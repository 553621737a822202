"""Jobs that compact, upsert and repair the persisted title table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cataloom.functions.sql import comma_join
from cataloom.jobs.pages import Responses, load_parsed_pages
from cataloom.operators import titles
from cataloom.record import FIELD_BY_COLUMN, TITLE_COLUMNS
from cataloom.site import CATALOG_SITE, Site
from cataloom.sources.keyed_table import KeyedTable
from cataloom.workspace import materialize


def title_table(spark: SparkSession, path: str) -> KeyedTable:
    fields_ddl = comma_join(
        f"{name} {FIELD_BY_COLUMN[name].type}"
        for name in ("detail_url", *TITLE_COLUMNS)
    )
    schema = StructType.fromDDL(
        f"{fields_ddl}, n_records bigint, first_seen timestamp_ntz, last_seen timestamp_ntz"
    )
    return KeyedTable(spark, path, schema, ["detail_url"])


def compact_dataset(lines: DataFrame, path: str) -> KeyedTable:
    """Overwrite the title table at ``path`` with the latest record for each title."""
    table = title_table(lines.sparkSession, path)
    table.replace(titles.build_current_catalog(lines))
    return table


def merge_crawl(table: KeyedTable, catalog: DataFrame) -> DataFrame:
    """Upsert newly crawled catalog records into ``table``, and return all titles with the ``action`` taken on each."""
    incoming = materialize(
        titles.upsert_catalog(table.read(), catalog), "incoming-titles"
    )
    table.upsert(incoming.filter("action <> 'unchanged'"))
    return (
        table.read()
        .join(incoming.select("detail_url", "action"), "detail_url", "left")
        .fillna("kept", ["action"])
    )


def repair_titles(
    table: KeyedTable, responses: Responses, site: Site = CATALOG_SITE
) -> DataFrame:
    """Backfill the incomplete titles in ``table`` from stored pages, and return them with their ``outcome``.

    Pass ``responses`` as a path so that later repairs parse only new and changed files.
    """
    pages = load_parsed_pages(table.spark, responses, f"{table.path}/pages", site)
    incomplete = materialize(
        titles.incomplete_titles(table.read()), "incomplete-titles"
    )
    repaired = materialize(
        titles.repair_enrichment(incomplete, pages.details(incomplete)),
        "repaired-titles",
    )
    table.upsert(repaired.filter("outcome = 'changed'"))
    return repaired
