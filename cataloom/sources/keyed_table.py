"""A persistent table with one row per key, where a batch's read and write I/O is roughly proportional to its size."""

import json
import uuid
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cataloom.functions.sql import comma_join
from cataloom.operators.skew import last_per_key
from cataloom.sources import filesystem
from cataloom.sources.publishing import claiming
from cataloom.sources.tables import empty_table
from cataloom.workspace import observe_metrics

# Runs are compacted once their total row count reaches this multiple of the oldest one's.
_FAN_IN = 4
# Push lookup keys down to Parquet only up to this many keys, and only if the table has this many rows per lookup key.
_MAX_PUSHDOWN_KEYS = 20_000
_ROWS_PER_PUSHDOWN_KEY = 10
_ROW_GROUP_ROWS = 8192
# Every pushed-down key probes every Bloom filter, so the false positive rate must be very low.
_BLOOM_FILTER_OPTIONS = {
    "parquet.block.row.count.limit": _ROW_GROUP_ROWS,
    "parquet.bloom.filter.enabled#key_hash": True,
    "parquet.bloom.filter.expected.ndv#key_hash": _ROW_GROUP_ROWS,
    "parquet.bloom.filter.fpp#key_hash": 1e-6,
}


class Run(NamedTuple):
    """An immutable Parquet folder, hash-partitioned into subfolders by ``key_hash`` when ``n_slices`` exceeds 1."""

    name: str
    n_rows: int
    n_slices: int


class KeyedTable:
    """A log-structured table under ``path``, made of Parquet ``runs`` and ``commits`` that list the active runs.

    Each write adds one run, which becomes visible only once committed. Rows in later runs supersede earlier rows with
    the same key. Compaction is size-tiered, so over n batches a row is written about log n times and the table has
    about log n runs. Lookups use the ``found_by`` columns, which must be functionally dependent on the keys. Key and
    lookup columns must not be null. If two writes run concurrently, one raises ``FileExistsError``.

    Files that this instance wrote and then superseded are deleted one commit later, so readers of the previous commit
    can finish. Files from earlier writers are never deleted: their owner may expire anything the latest commit omits.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        found_by: Sequence[str] | None = None,
        rows_per_slice: int = 250_000,
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.keys = list(keys)
        self._found_by = list(found_by or keys)
        self._rows_per_slice = rows_per_slice
        self._hash = f"xxhash64({comma_join(self._found_by)})"
        self._made = filesystem.CreatedPathTracker(spark)

    def read(self) -> DataFrame:
        """Read the current snapshot of the full table."""
        folders = [self._folder(run) for run in self.runs()]
        df = self._scan(folders[:1])
        if folders[1:]:
            updates_df = self._newest(self._scan(folders[1:]))
            df = updates_df.unionByName(df.join(updates_df, self.keys, "left_anti"))
        return df.select(*self.schema.names)

    def find(
        self,
        lookup_df: DataFrame,
        columns: Sequence[str] | None = None,
        n_wanted: int = 0,
    ) -> DataFrame:
        """Return the rows that match ``lookup_df`` on the ``found_by`` columns, optionally selecting only ``columns``.

        Small lookups use partition pruning, and Bloom filters skip row groups without matching keys. The size check
        evaluates ``lookup_df`` a second time, unless the ``n_wanted`` row count hint shows that it is large. The hint
        does not affect the result.
        """
        columns = list(columns or self.schema.names)
        if not (runs := self.runs()):
            return empty_table(self.spark, self.schema).select(*columns)
        lookup_df = lookup_df.select(
            *(
                lookup_df[name].cast(self.schema[name].dataType)
                for name in self._found_by
            )
        )
        df = self._scan_near(lookup_df, n_wanted, runs).join(
            lookup_df, self._found_by, "left_semi"
        )
        # Project early because Spark cannot prune columns through the deduplication.
        df = df.select(*dict.fromkeys([*self.keys, *columns, "_version"]))
        return (self._newest(df) if runs[1:] else df).select(*columns)

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with ``df``."""
        self._add([], df, self.last_batch_id() + 1)

    def upsert(
        self,
        df: DataFrame,
        batch_id: int | None = None,
        n_rows: int = 0,
        needed: Callable[[DataFrame], DataFrame] | None = None,
    ) -> None:
        """Upsert ``df``, which must have one row per key. An already committed ``batch_id`` leaves the table unchanged.

        ``needed`` is a retention filter: compaction keeps only the rows it returns. A large batch is rewritten to
        partition it, unless the ``n_rows`` hint shows up front that it is large. The hint does not affect the result.
        """
        last_batch_id = self.last_batch_id()
        if batch_id is not None and batch_id <= last_batch_id:
            # Streaming state only advances if the batch is evaluated.
            df.write.save(format="noop", mode="append")
        else:
            self._add(
                self.runs(),
                df,
                last_batch_id + 1 if batch_id is None else batch_id,
                needed,
                n_rows,
            )

    def last_batch_id(self) -> int:
        """Return the ID of the last committed batch, or -1 if there is none."""
        names = filesystem.list_names(self.spark, f"{self.path}/commits", "[0-9]*")
        return max(map(int, names), default=-1)

    def runs(self) -> list[Run]:
        """Return the active runs, oldest first."""
        if (batch_id := self.last_batch_id()) < 0:
            return []
        return [
            Run(**run)
            for run in json.loads(
                filesystem.read_text_file(self.spark, f"{self._commit(batch_id)}/runs")
            )
        ]

    def _add(
        self,
        existing_runs: list[Run],
        df: DataFrame,
        batch_id: int,
        needed: Callable | None = None,
        n_rows: int = 0,
    ) -> None:
        n_slices = (
            -(-n_rows // self._rows_per_slice)
            if n_rows > _FAN_IN * self._rows_per_slice
            else 1
        )
        runs = [
            run
            for run in (*existing_runs, self._write(df, batch_id, n_slices))
            if run.n_rows
        ]
        if runs_to_compact := runs[self._first_due(runs) :]:
            merged_df = self._scan([self._folder(run) for run in runs_to_compact])
            merged_df = self._newest(merged_df) if runs_to_compact[1:] else merged_df
            n_slices = -(
                -sum(run.n_rows for run in runs_to_compact) // self._rows_per_slice
            )
            runs[-len(runs_to_compact) :] = [
                self._write(
                    needed(merged_df) if needed else merged_df, batch_id, n_slices
                )
            ]

        commit_paths = self._commit(batch_id), self._commit(self.last_batch_id())
        retained_paths = {
            *commit_paths,
            *map(self._folder, runs),
            *map(self._folder, self.runs()),
        }
        with claiming(self.spark, commit_paths[0]) as folder:
            filesystem.write_text_atomically(
                self.spark,
                f"{folder}/runs",
                json.dumps([run._asdict() for run in runs]),
            )
        self._made.add(commit_paths[0])
        self._made.remove_all_but(retained_paths)

    def _first_due(self, runs: list[Run]) -> int:
        """Return the index of the oldest run to compact: one that meets the fan-in threshold or is under-partitioned."""
        for index, run in enumerate(runs):
            fan_in_reached = (
                sum(candidate.n_rows for candidate in runs[index:])
                >= _FAN_IN * run.n_rows
            )
            if (
                fan_in_reached
                or run.n_rows > _FAN_IN * run.n_slices * self._rows_per_slice
            ):
                return index
        return len(runs)

    def _write(self, df: DataFrame, batch_id: int, n_slices: int = 1) -> Run:
        df = df.selectExpr(
            *self.schema.names, f"{batch_id}L AS _version", f"{self._hash} AS key_hash"
        )
        partition_cols = []
        if n_slices > 1:
            df = df.selectExpr("*", f"int(pmod(key_hash, {n_slices})) AS key_slice")
            partition_cols = ["key_slice"]
            df = df.repartitionById(n_slices, "key_slice")
        df, observation = observe_metrics(
            df.sortWithinPartitions(*partition_cols, "key_hash")
        )
        run = Run(f"{batch_id}-{uuid.uuid4().hex}", 0, n_slices)
        df.write.options(**_BLOOM_FILTER_OPTIONS).parquet(
            self._folder(run), partitionBy=partition_cols
        )
        self._made.add(self._folder(run))
        return run._replace(n_rows=observation.get["n_rows"])

    def _scan_near(
        self, lookup_df: DataFrame, n_wanted: int, runs: list[Run]
    ) -> DataFrame:
        """Scan a superset of the rows that match ``lookup_df``, including all their versions."""
        max_keys = min(
            _MAX_PUSHDOWN_KEYS,
            sum(run.n_rows for run in runs) // _ROWS_PER_PUSHDOWN_KEY,
        )
        if n_wanted <= max_keys:
            hashes = [
                row[0]
                for row in lookup_df.selectExpr(self._hash)
                .distinct()
                .limit(max_keys + 1)
                .collect()
            ]
            if len(hashes) <= max_keys:
                partition_paths = {
                    self._folder(run, key_hash) for run in runs for key_hash in hashes
                }
                df = self._scan(
                    [
                        folder
                        for folder in sorted(partition_paths)
                        if filesystem.exists(self.spark, folder)
                    ]
                )
                return df.filter(
                    f"key_hash IN ({comma_join(f'{key_hash}L' for key_hash in hashes) or 'NULL'})"
                )
        return self._scan([self._folder(run) for run in runs])

    def _scan(self, folders: list[str]) -> DataFrame:
        schema = (
            StructType(list(self.schema))
            .add("_version", "long")
            .add("key_hash", "long")
        )
        if not folders:
            return empty_table(self.spark, schema)
        return self.spark.read.schema(schema).parquet(
            *folders, recursiveFileLookup=True
        )

    def _newest(self, df: DataFrame) -> DataFrame:
        return last_per_key(df, self.keys, ["_version"])

    def _folder(self, run: Run, key_hash: int | None = None) -> str:
        is_full_run = key_hash is None or run.n_slices == 1
        return f"{self.path}/runs/{run.name}" + (
            "" if is_full_run else f"/key_slice={key_hash % run.n_slices}"
        )

    def _commit(self, batch_id: int) -> str:
        return f"{self.path}/commits/{batch_id}"
