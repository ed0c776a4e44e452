"""Transactional job outputs that support full overwrites and replacement by key.

A *store* is a directory of related Parquet tables. Every write is a numbered *batch*::

    <store>/<table>/batch=<n>/...     data files
    <store>/_log/<n>.started          reserves the batch number
    <store>/_log/<n>.committed        written last; lists the tables and their schemas

Readers see only committed batches, so an interrupted job never exposes partial output. A batch supersedes either
all earlier data or only the keys it specifies. Storage is append-only: files are never overwritten or deleted.
"""

import json
from bisect import bisect_left
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import Future
from contextlib import AbstractContextManager, ExitStack, contextmanager
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from voxelmill.functions.columns import aliased_columns
from voxelmill.functions.concurrency import cached, concurrent_actions
from voxelmill.sinks.files import Folder, new_shared_folder_path
from voxelmill.sinks.text_files import write_text_files

# Compaction threshold for stores that receive many small batches, e.g. from a stream.
MAX_LIVE_BATCHES = 50

# Image rows are few and large, and their values do not benefit from dictionary encoding.
IMAGE_OPTIONS = {
    "parquet.enable.dictionary": "false",
    "parquet.page.size.row.check.min": "1",
    "compression": "zstd",
}

_REPLACED_KEYS = "replaced_keys"


class Outputs:
    """A job's output directory. Defaults to a new directory on shared storage if ``out_dir`` is omitted."""

    def __init__(self, spark: SparkSession, out_dir: str | None = None):
        self.spark = spark
        self.path = new_shared_folder_path(spark) if out_dir is None else str(out_dir)

    def store(self, name: str, key: Sequence[str] = ()) -> "Store":
        """Return the named store. ``key`` lists the columns by which its rows can be replaced."""
        return Store(self.spark, f"{self.path}/{name}", key)


class Store:
    """A group of tables that are committed atomically. Supports one writer at a time."""

    def __init__(self, spark: SparkSession, path: str, key: Sequence[str] = ()):
        self.spark = spark
        self.path = str(path)
        self.key = list(key)
        self._log = Folder(spark, f"{path}/_log")

    def is_empty(self) -> bool:
        """Return whether the store has no committed batches."""
        return next(self._live_commits(), None) is None

    def read(self, table: str) -> DataFrame:
        """Read the latest snapshot of a table."""
        return self._current_rows(table, dict(self._live_commits()))

    def read_together(self, *tables: str) -> list[DataFrame]:
        """Read several tables from one consistent snapshot, even during a concurrent commit."""
        commits = dict(self._live_commits())
        return [self._current_rows(table, commits) for table in tables]

    def not_in(self, table: str, df: DataFrame, on: Sequence[str]) -> DataFrame:
        """Anti-join ``df`` against the current rows of ``table``, using ``on`` as the join key."""
        return (
            df
            if self.is_empty()
            else df.join(self.read(table), list(on), "anti").select(*df.columns)
        )

    def newer_than(
        self,
        table: str,
        df: DataFrame,
        version_cols: Sequence[str],
        inclusive: bool = False,
    ) -> DataFrame:
        """Return rows of ``df`` whose key is not in ``table`` or whose version is newer (or equal, if ``inclusive``)."""
        if self.is_empty():
            return df
        version_sql = f"struct({', '.join(version_cols)})"
        stored_df = self.read(table).select(
            *self.key, *aliased_columns(stored=version_sql)
        )
        is_newer = (
            f"stored IS NULL OR {version_sql} {'>=' if inclusive else '>'} stored"
        )
        return df.join(stored_df, self.key, "left").where(is_newer).select(*df.columns)

    def batch(
        self, replacing: DataFrame | None = None
    ) -> AbstractContextManager["Batch"]:
        """Open a batch that commits when the ``with`` block exits without an error.

        In every table, the batch replaces all rows for the keys in ``replacing``, including keys for which it
        writes no new rows. If ``replacing`` is omitted, it replaces the whole store.
        """
        if replacing is not None and not self.key:
            raise ValueError("a store needs a key to be replaced in parts")
        keys_df = (
            None
            if replacing is None or self.is_empty()
            else replacing.select(*self.key)
        )
        return self._write_batch(keys_df)

    def compact(self, max_batches: int = 1) -> None:
        """Merge the latest batches into one if there are more than ``max_batches`` live batches.

        Once within the limit, an older batch is included only if its write count is at most that of the selected
        batches combined. Each row is thus rewritten a logarithmic number of times, however long a stream runs.
        """
        commits = dict(self._live_commits())
        if len(commits) <= max_batches:
            return
        to_merge, n_writes = {}, 0
        for number, commit in commits.items():
            if (
                len(commits) - len(to_merge) < max_batches
                and commit.get("writes", 1) > n_writes
            ):
                break
            to_merge[number], n_writes = commit, n_writes + commit.get("writes", 1)
        oldest_commit = to_merge[min(to_merge)]
        keys_df = (
            None
            if oldest_commit["key"] is None
            else self._read_batches(_REPLACED_KEYS, to_merge).drop("batch")
        )
        tables = {
            name: metadata
            for commit in to_merge.values()
            for name, metadata in commit["tables"].items()
        }
        with self._write_batch(
            keys_df, since=oldest_commit.get("since", min(to_merge)), writes=n_writes
        ) as batch:
            for name in tables.keys() - {_REPLACED_KEYS}:
                batch.add(
                    name, self._current_rows(name, to_merge), tables[name]["split_by"]
                )

    @contextmanager
    def _write_batch(
        self, keys_df: DataFrame | None, **compaction_metadata: int
    ) -> Iterator["Batch"]:
        number = self._next_number()
        self._log.create(f"{number}.started")
        with ExitStack() as exit_stack, concurrent_actions(self.spark) as submit:
            batch = Batch(self, number, submit, exit_stack)
            if keys_df is not None:
                batch.add(_REPLACED_KEYS, keys_df.distinct())
            yield batch
        commit = {
            "key": None if keys_df is None else keys_df.columns,
            "tables": batch.tables,
            **compaction_metadata,
        }
        self._log.publish(f"{number}.committed", json.dumps(commit))

    def _current_rows(self, table: str, commits: dict[int, dict]) -> DataFrame:
        df = self._read_batches(table, commits)
        columns = [name for name in df.columns if name != "batch"]
        if len(commits) > 1:
            key = commits[max(commits)]["key"]
            replaced_keys_df = (
                self._read_batches(_REPLACED_KEYS, commits)
                .groupBy(*key)
                .agg(*aliased_columns(latest="max(batch)"))
            )
            df = df.join(replaced_keys_df, key, "left").where(
                "latest IS NULL OR batch >= latest"
            )
        return df.select(*columns)

    def _next_number(self) -> int:
        """Return the next batch number. Numbers are contiguous, so a binary search avoids listing a long commit log."""

        def is_unused(number: int) -> bool:
            return not self._log.has(f"{number}.started")

        upper_bound = next(2**power for power in count() if is_unused(2**power))
        return bisect_left(
            range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_unused
        )

    def _live_commits(self) -> Iterator[tuple[int, dict]]:
        """Yield commits from the latest back to the last full overwrite, skipping those superseded by compaction."""
        number = self._next_number()
        while (number := number - 1) > 0:
            if self._log.has(f"{number}.committed"):
                commit = json.loads(self._log.read(f"{number}.committed"))
                yield number, commit
                number = 0 if commit["key"] is None else commit.get("since", number)

    def _read_batches(self, table: str, commits: dict[int, dict]) -> DataFrame:
        batch_numbers = [
            number for number, commit in commits.items() if table in commit["tables"]
        ]
        if not batch_numbers:
            raise FileNotFoundError(f"no committed table {table!r} in {self.path}")
        schema = StructType.fromJson(
            commits[max(batch_numbers)]["tables"][table]["schema"]
        ).add("batch", "integer")
        table_path = f"{self.path}/{table}"
        reader = self.spark.read.schema(schema).option("basePath", table_path)
        return reader.parquet(
            *(f"{table_path}/batch={number}" for number in batch_numbers)
        ).select(*schema.names)


class Batch:
    """Writer for one batch. Writes submitted with ``add...`` run concurrently and finish before the commit."""

    def __init__(
        self,
        store: Store,
        number: int,
        start: Callable[..., Future],
        exit_stack: ExitStack,
    ):
        self.tables: dict[str, dict] = {}
        self._store = store
        self.number = number
        self._start = start
        self._cleanup = exit_stack

    def folder(self, name: str) -> str:
        """Return this batch's partition directory for the named output."""
        return f"{self._store.path}/{name}/batch={self.number}"

    def cache(self, frame: DataFrame) -> DataFrame:
        """Cache a DataFrame shared by several outputs until the batch ends."""
        return self._cleanup.enter_context(cached(frame))

    def write(
        self, table: str, frame: DataFrame, split_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write a table synchronously, partitioned by ``split_by``, and read it back, truncating its lineage."""
        schema = frame.schema.toNullable()
        frame.write.options(**_get_parquet_options(schema)).partitionBy(
            *split_by
        ).parquet(self.folder(table))
        self.tables[table] = {"schema": schema.jsonValue(), "split_by": list(split_by)}
        written_df = self._store.spark.read.schema(schema).parquet(self.folder(table))
        return written_df.select(*schema.names) if split_by else written_df

    def add(
        self, table: str, frame: DataFrame, split_by: Sequence[str] = ()
    ) -> Future[DataFrame]:
        """Write a table asynchronously. The returned future resolves to the written DataFrame."""
        return self._start(self.write, table, frame, split_by)

    def add_csv(self, name: str, frame: DataFrame) -> None:
        """Write CSV with a header asynchronously, preserving values exactly, including surrounding whitespace."""
        options = {
            "header": True,
            "escape": '"',
            "ignoreLeadingWhiteSpace": False,
            "ignoreTrailingWhiteSpace": False,
        }
        self._start(lambda: frame.write.csv(self.folder(name), **options))

    def add_text(self, name: str, files_df: DataFrame) -> None:
        """Asynchronously write one text file per row of ``file_path`` and ``file_text``."""
        self._start(write_text_files, files_df, self.folder(name))


def materialise(frame: DataFrame) -> DataFrame:
    """Checkpoint an expensive DataFrame as Parquet on shared storage, so it is computed once and survives executor loss."""
    checkpoint_path = new_shared_folder_path(frame.sparkSession)
    frame.write.options(**_get_parquet_options(frame.schema)).parquet(checkpoint_path)
    return frame.sparkSession.read.schema(frame.schema).parquet(checkpoint_path)


def _get_parquet_options(schema: StructType) -> dict[str, str]:
    has_images = any(
        data_type in schema.simpleString()
        for data_type in (":binary", "array<float>", "array<double>")
    )
    return IMAGE_OPTIONS if has_images else {}
