"""Command-line interface. See ``python -m cataloom --help``."""

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from cataloom import plans
from cataloom.jobs.check import check_dataset
from cataloom.jobs.clean import clean_dataset
from cataloom.jobs.ingest import Ingest
from cataloom.jobs.takeover import resume_from_progress_files
from cataloom.jobs.titles import compact_dataset
from cataloom.session import build_session
from cataloom.sources.jsonl import read_dataset
from cataloom.sources.publishing import complete_pending_swaps
from cataloom.sources.tables import read_table, table_path
from cataloom.streaming.dataset import DatasetFollower


def find_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions in ``cataloom.plans``, keyed by name."""
    queries = {}
    for module_info in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}."):
        for name, member in inspect.getmembers(
            importlib.import_module(module_info.name), inspect.isfunction
        ):
            if member.__module__ == module_info.name and not name.startswith("_"):
                queries[name] = member
    return queries


def main(argv: Sequence[str] | None = None) -> None:
    queries = find_queries()
    parser = _build_parser(queries)
    options = parser.parse_args(argv)
    if options.command == "list":
        for name, query in sorted(queries.items()):
            print(f"{name:24}{inspect.getdoc(query).splitlines()[0]}")
        return
    if options.command == "run" and options.output:
        if "output" not in inspect.signature(queries[options.query]).parameters:
            parser.error(
                f"{options.query} writes no files of its own; use --save to keep its result"
            )

    logging.basicConfig(format="%(message)s")
    logging.getLogger("cataloom").setLevel(logging.INFO)
    result_df = _run_query(build_session(options.master), options, queries)
    if options.save:
        result_df.write.parquet(options.save)
    else:
        result_df.show(truncate=40, vertical=options.command == "check")


def _run_query(
    spark: SparkSession, options: argparse.Namespace, queries: dict[str, Callable]
) -> DataFrame:
    if options.command == "check":
        return check_dataset(spark, options.dataset, options.output)
    if options.command == "clean":
        return clean_dataset(read_dataset(spark, options.dataset), options.output)
    if options.command == "titles":
        return compact_dataset(
            read_dataset(spark, options.dataset), options.output
        ).read()
    if options.command == "recover":
        return spark.createDataFrame(
            [[name] for name in complete_pending_swaps(spark, options.folder)],
            "published string",
        )
    if options.command == "follow":
        validator = DatasetFollower(spark, options.dataset, options.output)
        if options.every:
            validator.start(options.every).awaitTermination()
        else:
            validator.catch_up()
        return validator.report()
    if options.command == "ingest":
        inputs = read_table(spark, options.tables, "listings"), table_path(
            options.tables, "responses"
        )
        ingest_job = Ingest(spark, options.output, options.ledger)
        if options.progress_files:
            return resume_from_progress_files(
                ingest_job, *inputs, options.progress_files
            )
        return ingest_job.run(*inputs).left_pending
    output_kwargs = {"output": options.output} if options.output else {}
    return queries[options.query](spark, options.tables, **output_kwargs)


def _build_parser(queries: dict[str, Callable]) -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument(
        "--master", help="the Spark master, unless spark-submit names it"
    )
    common.add_argument(
        "--save",
        metavar="FOLDER",
        help="write the result to this new Parquet folder, not the screen",
    )
    tables_help = "the folder of the input tables"

    parser = argparse.ArgumentParser(
        prog="cataloom", description="Build and check a media catalog on Spark."
    )
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="name and describe every query")

    run = commands.add_parser("run", parents=[common], help="run one query")
    run.add_argument("query", choices=sorted(queries), metavar="query")
    run.add_argument("--tables", required=True, help=tables_help)
    run.add_argument("--output", help="the folder for the files that the query writes")

    ingest = commands.add_parser(
        "ingest", parents=[common], help="ingest pending pages and show those left"
    )
    ingest.add_argument("--tables", required=True, help=tables_help)
    ingest.add_argument(
        "--output", required=True, help="the folder that records are appended to"
    )
    ingest.add_argument(
        "--ledger",
        required=True,
        help="the Parquet folder of done pages; it need not exist",
    )
    ingest.add_argument(
        "--progress-files",
        help="the folder of a crawler's <listing_id>.json files to resume from",
    )

    recover = commands.add_parser(
        "recover",
        parents=[common],
        help="finish publishing the results of a killed job",
    )
    recover.add_argument("folder", help="the folder that holds the results")

    for name, help_text in {
        "check": "check a folder of JSON Lines files",
        "follow": "check the lines that were appended to a folder of JSON Lines files since the last call",
        "clean": "clean a folder of JSON Lines files, and export it as JSON Lines and CSV",
        "titles": "make the title table from a folder of JSON Lines files",
    }.items():
        command = commands.add_parser(name, parents=[common], help=help_text)
        command.add_argument("dataset", help="the folder of UTF-8 JSON Lines files")
        command.add_argument(
            "--output", required=True, help="the folder for the results"
        )
    commands.choices["follow"].add_argument(
        "--every", type=int, metavar="SECONDS", help="keep looking for new lines"
    )
    return parser
