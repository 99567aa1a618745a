"""Publish a job's outputs atomically.

Spark writes every output to a new folder. A small commit file, created last, lists the active
folders and records the job's progress::

    root/commits/00000002.json
    root/products/v2-5f0c91ab/part-....parquet
    root/price_analysis/v2-0d77e1c4/part-....json

Readers use the latest commit, so they never see partial output from an interrupted run, and a
rerun replaces the outputs without deleting anything. A store supports one writer at a time.
"""

import json
import re
from bisect import bisect_left
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import asdict, dataclass, replace
from uuid import uuid4

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyshelf.operators.merge import DELETED, VERSION, merge_changes
from tallyshelf.sinks.json_lines import JsonLayout, read_json, write_json
from tallyshelf.storage import filesystem
from tallyshelf.storage.scratch import create_scratch_folder

PARQUET = "parquet"
MAX_PENDING_UPSERTS = 8
# Compaction fan-in: this many folders with the same append count are compacted into one.
MERGED_APPENDS = 8
MAX_CONCURRENT_WRITES = 8
VERSION_FOLDER_PATTERN = re.compile(r"v(?P<version>[0-9]+)-[0-9a-f]{8}")


@dataclass(frozen=True)
class OutputMetadata:
    """Commit metadata for one table or report. Folder paths are relative to the store root."""

    schema_json: dict
    folders: Sequence[str]
    layout: str = PARQUET
    keys: Sequence[str] = ()
    upsert_folders: Sequence[str] = ()
    appends: Sequence[int] = ()
    """The number of appends in each of the trailing ``folders``."""

    @property
    def schema(self) -> StructType:
        return StructType.fromJson(self.schema_json)


class Store:
    """A snapshot of the named outputs under ``root``, as of the last commit loaded or written."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.outputs: dict[str, OutputMetadata] = {}
        self.progress: dict = {}
        self.version = self._newest_version()
        if self.version:
            commit = json.loads(
                filesystem.read_text(spark, self._commit_file(self.version))
            )
            self.outputs = {
                name: OutputMetadata(**output)
                for name, output in commit["outputs"].items()
            }
            self.progress = commit["progress"]

    def __contains__(self, name: str) -> bool:
        return name in self.outputs

    @property
    def reports(self) -> list[str]:
        """The names of the JSON outputs, in the order they were first written."""
        return [
            name for name, output in self.outputs.items() if output.layout != PARQUET
        ]

    def read(self, name: str) -> DataFrame:
        """Read the current snapshot of a table or report. Later commits do not affect it."""
        if name not in self.outputs:
            raise KeyError(f"{self.root} holds {list(self.outputs)}, but no {name}")
        return self.read_output(self.outputs[name])

    def folders(self, name: str) -> list[str]:
        """Return the full paths of an output's data folders, excluding its ``change_folders``."""
        return self._locate(self.outputs[name].folders)

    def change_folders(self, name: str) -> list[str]:
        """Return the full paths of the pending upserts that ``read`` merges into a table."""
        return self._locate(self.outputs[name].upsert_folders)

    def superseded_folders(self) -> list[str]:
        """List folders the current commit no longer references, for a retention job to delete."""
        referenced_folders = {
            folder
            for output in self.outputs.values()
            for folder in (*output.folders, *output.upsert_folders)
        }
        candidate_folders = {
            f"{name}/{folder}"
            for name in self.outputs
            for folder in filesystem.list_names(self.spark, f"{self.root}/{name}")
            if (match := VERSION_FOLDER_PATTERN.fullmatch(folder))
            and int(match["version"]) <= self.version
        }
        return self._locate(sorted(candidate_folders - referenced_folders))

    def publish(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table with ``df`` in a single commit and return the stored table."""
        with self.transaction() as txn:
            txn.replace(name, df)
        return self.read(name)

    @contextmanager
    def transaction(self, **progress) -> Iterator["Transaction"]:
        """Atomically commit the block's writes and ``progress``, only if every write succeeds."""
        with ThreadPoolExecutor(MAX_CONCURRENT_WRITES) as pool:
            txn = Transaction(self, pool)
            yield txn
            outputs = self.outputs | txn.wait()
        progress = self.progress | progress
        commit = {
            "progress": progress,
            "outputs": {name: asdict(output) for name, output in outputs.items()},
        }
        commit_path = self._commit_file(txn.version)
        filesystem.create_text(self.spark, commit_path, json.dumps(commit))
        self.version, self.outputs, self.progress = txn.version, outputs, progress

    def read_output(self, output: OutputMetadata) -> DataFrame:
        folders = self._locate(output.folders)
        if output.layout != PARQUET:
            return read_json(
                self.spark, folders, output.schema, JsonLayout(output.layout)
            )
        base_df = self.spark.read.schema(output.schema).parquet(*folders)
        if not output.upsert_folders:
            return base_df
        change_schema = output.schema.add(VERSION, "long").add(DELETED, "boolean")
        changes_df = self.spark.read.schema(change_schema).parquet(
            *self._locate(output.upsert_folders)
        )
        return merge_changes(base_df, changes_df, output.keys)

    def _newest_version(self) -> int:
        """Find the latest commit. Versions are contiguous, so binary search avoids a listing."""

        def is_missing(version: int) -> bool:
            return not filesystem.is_file(self.spark, self._commit_file(version))

        if is_missing(1):
            # The store is new, or a retention job has deleted its older commits.
            file_names = filesystem.list_names(self.spark, f"{self.root}/commits")
            versions = [
                name.removesuffix(".json")
                for name in file_names
                if name.endswith(".json")
            ]
            return max(map(int, versions), default=0)
        upper_bound = 2
        while not is_missing(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(range(upper_bound), True, upper_bound // 2 + 1, key=is_missing)
            - 1
        )

    def _locate(self, folders: Sequence[str]) -> list[str]:
        return [f"{self.root}/{folder}" for folder in folders]

    def _commit_file(self, version: int) -> str:
        return f"{self.root}/commits/{version:08d}.json"


class Transaction:
    """A set of concurrent writes committed together. Each output may be written only once."""

    def __init__(self, store: Store, pool: ThreadPoolExecutor):
        self.version = store.version + 1
        self._store = store
        self._pool = pool
        self._writes: dict[str, Future[OutputMetadata]] = {}

    def replace(
        self, name: str, df: DataFrame, rows_per_file: int | None = None
    ) -> None:
        """Overwrite a table with ``df``."""
        self._start(name, lambda: self._write_table(name, df, rows_per_file))

    def append(self, name: str, df: DataFrame) -> None:
        """Append ``df`` to a table, creating the table if it does not exist.

        Earlier appends are merged by tiered compaction, so both the folder count and the write
        amplification grow logarithmically with the number of appends.
        """
        if name not in self._store:
            return self.replace(name, df)
        metadata = self._current(name, df)
        append_counts, tier_size = list(metadata.appends), 1
        while append_counts[1 - MERGED_APPENDS :] == [tier_size] * (MERGED_APPENDS - 1):
            append_counts, tier_size = (
                append_counts[: 1 - MERGED_APPENDS],
                tier_size * MERGED_APPENDS,
            )
        num_retained = (
            len(metadata.folders) - len(metadata.appends) + len(append_counts)
        )
        if folders_to_compact := metadata.folders[num_retained:]:
            df = self._store.read_output(
                OutputMetadata(metadata.schema_json, folders_to_compact)
            ).unionByName(df)

        def write() -> OutputMetadata:
            folders = [*metadata.folders[:num_retained], self._write(name, df)]
            return replace(
                metadata, folders=folders, appends=[*append_counts, tier_size]
            )

        self._start(name, write)

    def upsert(
        self, name: str, df: DataFrame, keys: Sequence[str], deleted: str | None = None
    ) -> None:
        """Upsert one row per key, deleting keys whose ``deleted`` column is true.

        Only the changed rows are written, and they are merged on read. The table is compacted
        once ``MAX_PENDING_UPSERTS`` change sets have accumulated.
        """
        is_deleted: Column = F.col(deleted) if deleted else F.lit(False)
        columns = [column for column in df.columns if column != deleted]
        if name not in self._store:
            return self.replace(name, df.filter(~is_deleted).select(columns))
        metadata = self._current(name, df.select(columns))
        changes_df = df.select(
            *columns,
            F.lit(self.version).cast("long").alias(VERSION),
            is_deleted.alias(DELETED),
        )

        def write() -> OutputMetadata:
            pending_folders = [*metadata.upsert_folders, self._write(name, changes_df)]
            output = replace(metadata, keys=keys, upsert_folders=pending_folders)
            if len(pending_folders) < MAX_PENDING_UPSERTS:
                return output
            return self._write_table(name, self._store.read_output(output))

        self._start(name, write)

    def export(
        self, name: str, df: DataFrame, layout: JsonLayout = JsonLayout.OBJECTS
    ) -> None:
        """Overwrite a JSON report with ``df``, preserving row order."""

        def write() -> OutputMetadata:
            folder = self._new_folder(name)
            schema = write_json(df, f"{self._store.root}/{folder}", layout)
            return OutputMetadata(schema.jsonValue(), [folder], layout)

        self._start(name, write)

    def written(self, name: str) -> DataFrame:
        """Wait for a table's write to finish and read it, including the uncommitted changes."""
        return self._store.read_output(self._writes[name].result())

    def wait(self) -> dict[str, OutputMetadata]:
        return {name: future.result() for name, future in self._writes.items()}

    def _start(self, name: str, write_fn: Callable[[], OutputMetadata]) -> None:
        if name in self._writes:
            raise ValueError(f"{name} is written twice in one transaction")
        inherit_job_group = inheritable_thread_target(self._store.spark)
        self._writes[name] = self._pool.submit(inherit_job_group(write_fn))

    def _current(self, name: str, df: DataFrame) -> OutputMetadata:
        metadata = self._store.outputs[name]
        stored_dtypes = {
            field.name: field.dataType.simpleString() for field in metadata.schema
        }
        if stored_dtypes != dict(df.dtypes):
            raise ValueError(
                f"{name} has columns {stored_dtypes}, not {dict(df.dtypes)}"
            )
        return metadata

    def _write_table(
        self, name: str, df: DataFrame, rows_per_file: int | None = None
    ) -> OutputMetadata:
        return OutputMetadata(
            df.schema.jsonValue(), [self._write(name, df, rows_per_file)]
        )

    def _write(self, name: str, df: DataFrame, rows_per_file: int | None = None) -> str:
        folder = self._new_folder(name)
        options = {"maxRecordsPerFile": rows_per_file} if rows_per_file else {}
        df.write.options(**options).parquet(f"{self._store.root}/{folder}")
        return folder

    def _new_folder(self, name: str) -> str:
        return f"{name}/v{self.version}-{uuid4().hex[:8]}"


def scratch_store(spark: SparkSession) -> Store:
    """Create a temporary store that is deleted no later than application exit."""
    return Store(spark, create_scratch_folder(spark, "store"))
