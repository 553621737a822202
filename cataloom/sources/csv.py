"""Read and write catalog records as CSV with lossless round trips.

Whitespace is preserved, an empty cell is null while ``""`` is the empty string, and lists are
serialized as JSON arrays.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession

from cataloom.functions.sql import comma_join
from cataloom.record import FIELDS, NAMES, TEXT
from cataloom.sources.publishing import destination, resolve_readable_path

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    # Defaults to the NUL character, which the reader would then drop.
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Values may contain newlines, so files are not splittable and must stay small.
_RECORDS_PER_FILE = 500_000


def write_records(records: DataFrame, path: str, mode: str = "errorifexists") -> None:
    select_exprs = (
        f"to_json({column}) AS {column}" if data_type == NAMES else column
        for column, _, data_type in FIELDS
    )
    writer = records.selectExpr(*select_exprs).write.options(
        **_CSV_OPTIONS, maxRecordsPerFile=_RECORDS_PER_FILE
    )
    with destination(records.sparkSession, path, mode) as output_dir:
        writer.csv(output_dir, mode=mode)


def read_records(spark: SparkSession, path: str) -> DataFrame:
    schema = comma_join(
        f"{column} {TEXT if data_type == NAMES else data_type}"
        for column, _, data_type in FIELDS
    )
    # Spark also reads "" as null unless nullValue is set, so use a random sentinel that matches no cell.
    reader = spark.read.options(
        **_CSV_OPTIONS, multiLine=True, nullValue=uuid.uuid4().hex, mode="FAILFAST"
    )
    return reader.csv(resolve_readable_path(spark, path), schema).selectExpr(
        *(
            (
                f"from_json({column}, '{NAMES}') AS {column}"
                if data_type == NAMES
                else column
            )
            for column, _, data_type in FIELDS
        )
    )
