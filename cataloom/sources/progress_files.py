"""Executor-side I/O for the crawler's progress files, stored as ``<listing_id>.json`` in a single folder."""

import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from cataloom.session import register_pickle_by_value
from cataloom.sources import filesystem


def read_files(listings: DataFrame, folder: str) -> DataFrame:
    """Return each ``listing_id`` with the ``body`` of its progress file, which is null if the file is missing."""
    register_pickle_by_value()
    location = filesystem.qualify_path(listings.sparkSession, folder)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, path = filesystem.resolve_path_on_executor(location)

        def read_body(listing_id: int) -> str | None:
            try:
                with fs.open_input_stream(f"{path}/{listing_id}.json") as stream:
                    return stream.read().decode(errors="replace")
            except FileNotFoundError:
                return None

        for batch in batches:
            yield batch.append_column(
                "body",
                pa.array(map(read_body, batch["listing_id"].to_pylist()), pa.string()),
            )

    return (
        listings.select("listing_id")
        .repartition("listing_id")
        .mapInArrow(read_partition, "listing_id bigint, body string")
    )


def write_files(progress_df: DataFrame, folder: str) -> int:
    """Atomically write each ``body`` to the file for its ``listing_id``, and return the number of files written."""
    register_pickle_by_value()
    filesystem.make_folder(progress_df.sparkSession, folder)
    location = filesystem.qualify_path(progress_df.sparkSession, folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, path = filesystem.resolve_path_on_executor(location)
        temp_path = f"{path}/_{uuid.uuid4().hex}"
        for batch in batches:
            for row in batch.to_pylist():
                with fs.open_output_stream(temp_path) as stream:
                    stream.write(row["body"].encode())
                fs.move(temp_path, f"{path}/{row['listing_id']}.json")
            yield pa.record_batch({"n": [len(batch)]})

    write_counts = progress_df.select("listing_id", "body").mapInArrow(
        write_partition, "n bigint"
    )
    return write_counts.selectExpr("coalesce(sum(n), 0)").first()[0]
