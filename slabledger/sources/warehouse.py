"""A directory of Parquet tables with atomic multi-table commits.

Each write goes to a new directory, `<table>/<run>.<mode>`, and becomes visible only once a manifest
lists it; see `commits`. A failed job leaves uncommitted directories that readers ignore, and data
is never renamed, overwritten or deleted. A run is named `<number>.<attempt>.<run id>`, where the
number is the count of commits before the run started.

Concurrency is optimistic: if two concurrent runs modify the same table, only the first to finish
commits. Log tables are the exception: any number of runs may append to them.
"""

import logging
import re
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from slabledger.functions.aggregates import sum_columns
from slabledger.operators.keys import KEY_HASH_COLUMN, build_key_filter, last_per_key
from slabledger.schemas import INT, columns
from slabledger.session import create_empty_df
from slabledger.sources import commits, files
from slabledger.sources.commits import Manifest

APPEND = "append"
UPSERT = "upsert"
REPLACE = "replace"
ADOPT = "adopt"

# Number of writes in one generation that triggers compaction into a single next-generation write.
MERGE_AFTER = 16

_FILE_OPTIONS = {
    "parquet.bloom.filter.adaptive.enabled": True,
    # No _SUCCESS marker is needed: the manifest records whether a write is complete.
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": False,
}

log = logging.getLogger(__name__)


class ConcurrentRunError(RuntimeError):
    """Raised when a run conflicts with a concurrent commit and must be retried."""


@dataclass(frozen=True)
class Table:
    """A warehouse table definition. Without a `schema`, it is a report that accepts any columns.

    `key` identifies a row in upserts. `order_by` is the sort order best suited to reads, and
    `lookup_by` columns get Parquet Bloom filters. A `hashed` table is sorted by the hash of its
    single key column, for `Warehouse.matching`. Sorted tables use small Parquet pages, so that
    page statistics skip most of each file. `summaries` are tables derived from this one; a run
    that modifies it without updating them invalidates them. Compaction aggregates the `summed`
    columns across otherwise identical rows. A table with a `run_id` column is a log table; that
    column is populated with the id of the writing run.
    """

    name: str
    schema: StructType | None = None
    key: tuple[str, ...] = ()
    partition_by: tuple[str, ...] = ()
    order_by: tuple[str, ...] = ()
    lookup_by: tuple[str, ...] = ()
    hashed: bool = False
    summaries: tuple["Table", ...] = ()
    summed: tuple[str, ...] = ()

    @property
    def is_log(self) -> bool:
        """Whether the table only logs run activity, so that no run depends on its rows."""
        return self.schema is not None and "run_id" in self.schema.names

    @property
    def file_options(self) -> dict[str, object]:
        """Parquet writer options for this table."""
        options = {
            f"parquet.bloom.filter.enabled#{name}": True for name in self.lookup_by
        }
        if self.hashed or self.order_by:
            options["parquet.page.row.count.limit"] = 128 if self.hashed else 512
        return options | _FILE_OPTIONS

    def clustered(self, df: DataFrame, num_partitions: int | None = None) -> DataFrame:
        """Range-partition `df` by the table's sort order, so that statistics prune whole files.

        Spark samples the range bounds in an extra pass. Hashes are uniformly distributed, so a
        `hashed` table skips that pass if `num_partitions` is given.
        """
        sort_columns = [*self.partition_by, *(self.order_by or self.key)]
        if self.hashed and num_partitions:
            normalized_hash = (F.hash(*self.key).cast("long") + 2**31) / 2**32
            return df.repartitionById(
                num_partitions, (normalized_hash * num_partitions).cast("int")
            )
        if self.hashed:
            return df.repartitionByRange(F.hash(*self.key))
        if not sort_columns:
            return df.hint("rebalance")
        return df.repartitionByRange(*sort_columns).sortWithinPartitions(*sort_columns)


def new_run_id(job_name: str) -> str:
    """Generate a unique run id, for when the caller does not supply one."""
    return f"{job_name}-{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:6]}"


def series_run_id(series: str, sequence_number: int) -> str:
    """Return the id of a run in an unbounded series; the manifest tracks only the latest one."""
    return f"{series}+{sequence_number}"


class Warehouse:
    """The tables under `root`. A table with no committed writes reads as empty."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def manifest(self) -> Manifest:
        """Return the latest committed manifest."""
        return commits.read_latest_manifest(self.spark, self.root)

    def finished_runs(self) -> list[str]:
        """Return the ids of the committed runs, oldest first."""
        return [_parse_run_id(name) for name in self.manifest().runs.values()]

    @contextmanager
    def run(self, run_id: str, based_on: Manifest | None = None) -> Iterator["Run"]:
        """Stage writes and commit them atomically if the block exits without an error.

        If work was prepared before the block, pass the manifest it was read from as `based_on`.
        """
        if not re.fullmatch(r"[\w-]+(\+\d+)?", run_id):
            raise ValueError(
                f"a run id takes letters, digits, '_' and '-', not {run_id!r}"
            )
        with ThreadPoolExecutor() as executor:
            run = Run(self, run_id, based_on or self.manifest(), executor)
            yield run
            run.await_records()
        while not commits.publish_manifest(
            self.spark, self.root, run.applied_to(self.manifest())
        ):
            log.info("another run committed just before %s", run_id)
        log.info("committed run %s to %s", run_id, self.root)

    def run_once(
        self, run_id: str, job_fn: Callable[..., object], *inputs: object
    ) -> str:
        """Commit `job_fn(run, *inputs)` unless `run_id` is already committed; return the id."""
        if run_id in self.finished_runs():
            log.info("run %s is finished already", run_id)
        else:
            with self.run(run_id) as run:
                job_fn(run, *inputs)
        return run_id

    def merge_small_writes(self, tables: Iterable[Table]) -> None:
        """Compact each table's latest writes once a generation reaches `MERGE_AFTER` writes.

        After n writes, a table has O(log n) directories and each row was rewritten O(log n) times.
        """
        for table in tables:
            manifest = self.manifest()
            while writes := _select_writes_to_compact(
                manifest.tables.get(table.name, {})
            ):
                try:
                    with self.run(
                        series_run_id("merge", manifest.number), manifest
                    ) as run:
                        run.merge(table, writes)
                except ConcurrentRunError:
                    log.info(
                        "another run changed %s; it is merged next time", table.name
                    )
                    break
                manifest = self.manifest()

    def locations(self, table: Table) -> list[str]:
        """Return the data paths of the table's current committed writes, oldest first."""
        return self.locate(table, self.manifest().tables.get(table.name, ()))

    def locate(self, table: Table, writes: Iterable[str]) -> list[str]:
        """Resolve write names to data paths, following the pointers to adopted files."""
        paths = (f"{self.root}/{table.name}/{write}" for write in writes)
        return [
            files.read_text(self.spark, path) if path.endswith(ADOPT) else path
            for path in paths
        ]

    def read(self, table: Table, locations: list[str] | None = None) -> DataFrame:
        """Read a snapshot of the table, or of the given `locations`, isolated from later commits."""
        return self._merged(table, locations, partial(self._scan, table.schema))

    def matching(
        self, table: Table, batch_df: DataFrame, batch_size: int | None = None
    ) -> DataFrame:
        """Read the rows of a `hashed` table whose keys are in `batch_df`, plus any false positives.

        The batch is counted first, unless `batch_size` is given.
        """
        key_filter = build_key_filter(batch_df, *table.key, size=batch_size)
        schema = columns(table.schema, **{KEY_HASH_COLUMN: INT})
        return self._merged(
            table,
            None,
            lambda paths: key_filter(self._scan(schema, paths)).drop(KEY_HASH_COLUMN),
        )

    def written_by(self, table: Table, *run_ids: str) -> DataFrame:
        """Return the rows that the given runs wrote to the table."""
        if table.is_log:
            return self.read(table).filter(col("run_id").isin(list(run_ids)))
        run_names = {
            name
            for name in self.manifest().runs.values()
            if _parse_run_id(name) in run_ids
        }
        writes = [
            write
            for write in self._attempts(table)
            if write.rpartition(".")[0] in run_names
        ]
        return self._scan(table.schema, self.locate(table, writes))

    def obsolete(self, tables: Iterable[Table]) -> list[str]:
        """List old manifests, and writes that were replaced, compacted, or aborted and superseded.

        An uncommitted write that could still be committed is excluded: its job may be running.
        """
        manifest = self.manifest()
        candidates = commits.list_outdated_folders(self.spark, self.root, manifest)
        in_use = []
        for table in tables:
            current_writes, table_dir = (
                manifest.tables.get(table.name, {}),
                f"{self.root}/{table.name}",
            )
            in_use += [
                f"{table_dir}/{write}" for write in current_writes
            ] + self.locate(table, current_writes)
            max_run_number = (
                -1
                if table.is_log
                else max(map(_parse_run_number, current_writes), default=-1)
            )
            candidates += [
                f"{table_dir}/{write}"
                for write in self._attempts(table)
                if _parse_run_number(write) <= max_run_number
                or _is_committed(_parse_run_id(write), manifest)
            ]
        qualify_path = partial(files.qualified, self.spark)
        return sorted(
            set(map(qualify_path, candidates)) - set(map(qualify_path, in_use))
        )

    def _attempts(self, table: Table) -> list[str]:
        return files.list_names(self.spark, f"{self.root}/{table.name}")

    def _merged(
        self,
        table: Table,
        locations: list[str] | None,
        scan: Callable[[list[str]], DataFrame],
    ) -> DataFrame:
        locations = self.locations(table) if locations is None else locations
        if table.schema is None and not locations:
            raise FileNotFoundError(
                f"{table.name} has not been written to {self.root} yet"
            )
        upsert_locations = [
            location for location in locations if location.endswith(f".{UPSERT}")
        ]
        base_df = scan(sorted(set(locations) - set(upsert_locations)))
        if not upsert_locations:
            return base_df
        upserts_df = scan(upsert_locations).withColumn(
            "_file", col("_metadata.file_path")
        )
        latest_df = last_per_key(upserts_df, table.key, ["_file"]).drop("_file")
        unchanged_df = base_df.join(
            upserts_df.select(*table.key), list(table.key), "left_anti"
        )
        return unchanged_df.unionByName(latest_df).select(*base_df.columns)

    def _scan(self, schema: StructType | None, locations: list[str]) -> DataFrame:
        if schema is None:
            return self.spark.read.parquet(*locations)
        if not locations:
            return create_empty_df(self.spark, schema)
        return self.spark.read.schema(schema).parquet(*locations)


class Run:
    """One run attempt. It writes each table at most once; returned DataFrames read those files."""

    def __init__(
        self,
        warehouse: Warehouse,
        run_id: str,
        base: Manifest,
        pool: ThreadPoolExecutor,
    ):
        self.warehouse = warehouse
        self.id = run_id
        self.base = base
        self.name = f"{base.number:010d}.{uuid.uuid4().hex[:8]}.{run_id}"
        self._writes: dict[str, tuple[Table, str]] = {}
        self._merged: dict[str, list[str]] = {}
        self._pool = pool
        self._records: list[Future] = []

    def record(self, table: Table, df: DataFrame, mode: str = APPEND) -> None:
        """Write a side output, such as a quarantine table, in a background thread."""
        write_fn = inheritable_thread_target(self.warehouse.spark)(self.write)
        self._records.append(self._pool.submit(write_fn, table, df, mode))

    def await_records(self) -> None:
        """Wait for the side output writes, and re-raise any failure."""
        for future in self._records:
            future.result()

    def append(self, table: Table, df: DataFrame) -> DataFrame:
        """Append rows. If the table has a key, their keys must not exist in it yet."""
        return self.write(table, df, APPEND)

    def upsert(self, table: Table, df: DataFrame) -> DataFrame:
        """Insert or update rows by key, without rewriting the rest of the table."""
        return self.write(table, df, UPSERT)

    def replace(self, table: Table, df: DataFrame) -> DataFrame:
        """Replace the table's contents with `df`."""
        return self.write(table, df, REPLACE)

    def merge(self, table: Table, latest_writes: list[str] | None = None) -> DataFrame:
        """Compact `latest_writes`, or all writes, into a single write in the table's sort order."""
        current_writes = list(self.base.tables.get(table.name, ()))
        self._merged[table.name] = writes = latest_writes or current_writes
        df = self.warehouse.read(table, self.warehouse.locate(table, writes))
        if table.summed:
            df = df.groupBy(df.drop(*table.summed).columns).agg(
                *sum_columns(table.summed)
            )
        needs_upsert = writes != current_writes and any(
            write.endswith(UPSERT) for write in writes
        )
        mode = REPLACE if not latest_writes else UPSERT if needs_upsert else APPEND
        return self.write(table, table.clustered(df), mode)

    def adopt(self, table: Table, location: str) -> None:
        """Register existing Parquet files as the whole table, without copying or modifying them."""
        spark = self.warehouse.spark
        if not files.exists(spark, location):
            raise FileNotFoundError(location)
        if table.hashed:
            raise ValueError(
                f"{table.name} has a file order of its own and cannot be adopted"
            )
        files.create_text(
            spark, self.claim(table, ADOPT), files.qualified(spark, location)
        )

    def claim(self, table: Table, mode: str) -> str:
        """Register this run's write to the table and return its output path."""
        self._writes[table.name] = table, mode
        return f"{self.warehouse.root}/{table.name}/{self.name}.{mode}"

    def write(self, table: Table, df: DataFrame, mode: str) -> DataFrame:
        """Cast `df` to the table's schema, if it has one, and write it in the given mode."""
        if table.is_log and table.name not in self._merged:
            df = df.withColumn("run_id", lit(self.id))
        if table.schema is not None:
            cast_exprs = (
                f"CAST({f.name} AS {f.dataType.simpleString()})" for f in table.schema
            )
            df = df.selectExpr(*cast_exprs)
        output_df = df
        if table.hashed:
            output_df = df.withColumn(
                KEY_HASH_COLUMN, F.hash(*table.key)
            ).sortWithinPartitions(KEY_HASH_COLUMN)
        location = self.claim(table, mode)
        writer = output_df.write.options(**table.file_options)
        writer.parquet(location, partitionBy=list(table.partition_by))
        return self.warehouse.spark.read.schema(df.schema).parquet(location)

    def applied_to(self, manifest: Manifest) -> Manifest:
        """Return a new manifest that commits this run on top of `manifest`; raise on a conflict."""
        if _is_committed(self.id, manifest):
            raise ConcurrentRunError(f"another attempt has finished run {self.id}")
        tables = dict(manifest.tables)
        for name, (table, mode) in self._writes.items():
            current_writes, compacted = manifest.tables.get(name, {}), self._merged.get(
                name, ()
            )
            has_conflict = not table.is_log and current_writes != self.base.tables.get(
                name, {}
            )
            if has_conflict or not current_writes.keys() >= set(compacted):
                raise ConcurrentRunError(f"another run changed {name} during {self.id}")
            superseded = current_writes if mode in (REPLACE, ADOPT) else compacted
            tables[name] = {
                write: generation
                for write, generation in current_writes.items()
                if write not in superseded
            }
            tables[name][f"{self.name}.{mode}"] = max(
                (current_writes[w] + 1 for w in compacted), default=0
            )
            for summary in () if name in self._merged else table.summaries:
                if summary.name not in self._writes:
                    tables.pop(summary.name, None)
        series = self.id.partition("+")[0]
        runs = {
            other_series: name
            for other_series, name in manifest.runs.items()
            if other_series != series
        }
        return Manifest(manifest.number + 1, runs | {series: self.name}, tables)


def _select_writes_to_compact(writes: dict[str, int]) -> list[str]:
    """Return the incremental writes up to the lowest generation due for compaction, if any."""
    incremental_writes = {
        w: gen for w, gen in writes.items() if w.endswith((APPEND, UPSERT))
    }
    for generation in sorted(set(incremental_writes.values())):
        if list(incremental_writes.values()).count(generation) >= MERGE_AFTER:
            return [
                write for write, gen in incremental_writes.items() if gen <= generation
            ]
    return []


def _is_committed(run_id: str, manifest: Manifest) -> bool:
    """Return whether this run, or a later run in its series, has been committed."""
    series, _, sequence_number = run_id.partition("+")
    last_run = manifest.runs.get(series)
    return last_run is not None and int(last_run.partition("+")[2] or 0) >= int(
        sequence_number or 0
    )


def _parse_run_number(name: str) -> int:
    return int(name.split(".")[0])


def _parse_run_id(name: str) -> str:
    return name.split(".")[2]
