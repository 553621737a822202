"""Data quality checks for a dataset, run standalone or before and after an ingest."""

from pyspark.sql import DataFrame, SparkSession

from cataloom.functions.text import matches
from cataloom.jobs.ingest import Ingest
from cataloom.jobs.pages import Responses
from cataloom.operators.quality import check_lines, quality_counts, build_quality_report
from cataloom.operators.records import LINE_KEY, jsonl_rejects
from cataloom.sources import filesystem, jsonl
from cataloom.sources.report import save_report
from cataloom.sources.tables import save_table
from cataloom.workspace import materialize


def check_dataset(
    spark: SparkSession, dataset: DataFrame | str, output: str
) -> DataFrame:
    """Validate a DataFrame of lines or a folder of JSON Lines files, and return a single-row quality report.

    Writes ``report`` (JSON) and ``quarantine`` (lines that fail to parse) under ``output``.
    """
    lines = jsonl.read_dataset(spark, dataset) if isinstance(dataset, str) else dataset
    checked_lines = materialize(
        check_lines(lines.select(*LINE_KEY, "line")), "checked-lines"
    )
    save_table(jsonl_rejects(checked_lines), f"{output}/quarantine")
    return save_report(build_quality_report(checked_lines), f"{output}/report")


def crawl_and_check(
    ingest: Ingest, listings: DataFrame, responses: Responses, existing_lines: DataFrame
) -> DataFrame:
    """Resume the crawl on top of ``existing_lines``, and return the quality counts before and after the ingest.

    The existing lines are stored in ``earlier`` under the ingest's dataset folder, and the counts are
    written to ``report`` next to that folder.
    """
    existing_path = f"{ingest.dataset}/earlier"
    if not filesystem.is_complete(ingest.spark, existing_path):
        jsonl.write_lines(existing_lines, existing_path, mode="overwrite")
    ingest.run(listings, responses)

    # Validate each line only once, then count the existing lines in both stages.
    lines = jsonl.read_lines(ingest.spark, ingest.dataset).selectExpr(
        f"{matches('file_path', '/earlier/[^/]*$')} AS is_earlier", "line"
    )
    # A blank placeholder line does not affect the counts, but gives both stages a row even if the dataset is empty.
    checked_lines = check_lines(lines.union(ingest.spark.sql("VALUES (true, '')")))
    stage_expr = (
        "explode(if(is_earlier, array('before', 'after'), array('after'))) AS stage"
    )
    counts = quality_counts(checked_lines.selectExpr("*", stage_expr), "stage")
    return save_report(counts, f"{ingest.output}/report")
