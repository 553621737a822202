"""Cache of parsed pages. A response file is reparsed only if the file or the parsing rules have changed."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

import cataloom
from cataloom.functions.extractors import Extractor
from cataloom.functions.urls import characters_url
from cataloom.operators.details import enrich_cast, parse_title_attempts
from cataloom.operators.responses import FETCH_ORDER, keep_final_attempts
from cataloom.site import Site
from cataloom.sources import filesystem
from cataloom.sources.keyed_table import KeyedTable
from cataloom.sources.manifest import MAX_FILES_PER_READ, list_files, read_files
from cataloom.sources.tables import SCHEMAS, empty_table
from cataloom.workspace import materialize

logger = logging.getLogger(__name__)

# A path to a Parquet file or folder of responses, or a DataFrame of responses.
Responses = str | DataFrame

_RESPONSE_COLUMNS = ("url", *FETCH_ORDER, "status")


@dataclass(frozen=True)
class ParsedPages:
    """Parsed final responses. ``find`` takes a DataFrame with a ``url`` column, the fields to read, and its row count.

    ``revision`` increases when a known file is reparsed, but not when files are added. It is None for DataFrame input.
    """

    find: Callable[[DataFrame, Sequence[str], int], DataFrame]
    site: Site
    revision: int | None = None

    def list_pages(self, urls: DataFrame, n_urls: int) -> DataFrame:
        """Look up the ``cards`` for each ``url`` in ``urls``, which has ``n_urls`` rows."""
        return self.find(urls, ["cards"], n_urls)

    def details(self, records: DataFrame) -> DataFrame:
        """Return the ``enrich_cast`` rows needed for the ``detail_url`` values in ``records``."""
        url_expr = f"explode(array(detail_url, {characters_url('detail_url', self.site)})) AS url"
        pages = self.find(
            records.selectExpr(url_expr),
            ["media_type", "director", "writers", "voice_actors"],
            0,
        )
        return enrich_cast(pages, pages, self.site)


def load_parsed_pages(
    spark: SparkSession,
    responses: Responses,
    cache_dir: str,
    site: Site,
    *extras: Extractor,
) -> ParsedPages:
    """Load the output of ``parse_title_attempts`` for the current responses and ``site`` configuration.

    For a path, ``cache_dir`` stores the last attempt per file and URL, without markup, and a file ``manifest``. Only
    files not in the manifest with their current size, modification time and parsing rules are parsed, and stale rows
    from replaced or deleted files are ignored. A DataFrame has no files to track, so it is parsed once per call.
    """
    if isinstance(responses, DataFrame):
        pages = materialize(
            keep_final_attempts(parse_title_attempts(responses, site, *extras)), "pages"
        )

        def find_in_dataframe(
            urls: DataFrame, fields: Sequence[str], _: int
        ) -> DataFrame:
            return pages.select(*_RESPONSE_COLUMNS, *fields).join(
                urls.select("url"), "url", "left_semi"
            )

        return ParsedPages(find_in_dataframe, site)

    def parse_responses(df: DataFrame) -> DataFrame:
        return keep_final_attempts(
            parse_title_attempts(df, site, *extras, within=["version"]),
            within=["version"],
        )

    def filter_by_version(df: DataFrame, files: DataFrame) -> DataFrame:
        return df.join(files.select("version"), "version", "left_semi")

    files = materialize(
        list_files(spark, responses, _digest(site, extras)), "response-files"
    )
    manifest = KeyedTable(spark, f"{cache_dir}/manifest", files.schema, ["file_path"])
    schema = parse_responses(
        empty_table(spark, f"{SCHEMAS['responses']}, version bigint")
    ).schema
    attempts = KeyedTable(
        spark, f"{cache_dir}/attempts", schema, ["url", "version"], found_by=["url"]
    )

    while (
        unparsed := _find_unparsed_files(files, manifest.read())
        .limit(MAX_FILES_PER_READ)
        .toArrow()
    ):
        logger.info("Parsing %d files of responses", len(unparsed))
        if any(unparsed["was_known"].to_pylist()):
            filesystem.touch(
                spark, f"{cache_dir}/revisions/{manifest.last_batch_id() + 1}"
            )
        batch = spark.createDataFrame(unparsed).coalesce(1)
        df = _with_file_versions(
            read_files(spark, unparsed["path"].to_pylist(), SCHEMAS["responses"]), batch
        )
        # The manifest is written last, so retain every version it still references in case the job fails between the writes.
        attempts.upsert(
            parse_responses(df),
            needed=lambda cached: filter_by_version(
                cached, files.unionByName(manifest.read())
            ),
        )
        manifest.upsert(batch)
        if len(unparsed) < MAX_FILES_PER_READ:
            break

    def find_in_cache(urls: DataFrame, fields: Sequence[str], n_urls: int) -> DataFrame:
        cached = attempts.find(urls, ["version", *_RESPONSE_COLUMNS, *fields], n_urls)
        return keep_final_attempts(filter_by_version(cached, files).drop("version"))

    revision = max(
        map(int, filesystem.list_names(spark, f"{cache_dir}/revisions", "[0-9]*")),
        default=0,
    )
    return ParsedPages(find_in_cache, site, revision)


def _find_unparsed_files(files: DataFrame, manifest: DataFrame) -> DataFrame:
    """Return files whose current version is not in the manifest. ``was_known`` is true if another version is."""
    parsed_versions = manifest.selectExpr("file_path", "version AS parsed_version")
    changed = files.join(parsed_versions, "file_path", "left").filter(
        "NOT version <=> parsed_version"
    )
    return changed.selectExpr(*files.columns, "parsed_version IS NOT NULL AS was_known")


def _with_file_versions(df: DataFrame, files: DataFrame) -> DataFrame:
    """Add the source file's ``version`` as of listing time. A file modified since then is reparsed later."""
    versions = F.broadcast(files.select("file_path", "version"))
    joined = df.select("*", "_metadata.file_path").join(versions, "file_path", "left")
    return joined.selectExpr(
        *df.columns,
        "coalesce(version, raise_error('Not listed: ' || file_path)) AS version",
    )


def _digest(site: Site, extras: tuple[Extractor, ...]) -> str:
    """Hash the parsing rules (package version, site configuration and extra extractors) for cache invalidation."""
    rules = (
        cataloom.__version__,
        site,
        [(extractor.column, extractor.type, extractor.applies) for extractor in extras],
    )
    return sha256(repr(rules).encode()).hexdigest()
