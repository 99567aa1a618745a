"""Scratch storage for intermediate data in the cluster's shared checkpoint directory."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tallyshelf.storage.filesystem import TemporaryFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_scoped_folders: ContextVar[list[TemporaryFolder]] = ContextVar("made_in_scope")


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty folder accessible to all executors and return its path.

    It is deleted when the enclosing ``scratch_scope`` exits, or otherwise on application exit.
    """
    folder = TemporaryFolder(spark, _get_shared_root(spark), f"tallyshelf-{label}")
    _scoped_folders.get([]).append(folder)
    return folder.location


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete scratch folders created in this block on exit. Results must be stored elsewhere."""
    created_folders: list[TemporaryFolder] = []
    token = _scoped_folders.set(created_folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in created_folders:
            folder.remove()


def materialize(df: DataFrame, label: str, compression: str = "snappy") -> DataFrame:
    """Write ``df`` to shared storage and read it back, so it is computed only once.

    This truncates lineage, and the result survives executor loss. Parquet also gives downstream
    steps column pruning and accurate size statistics.
    """
    spark = df.sparkSession
    folder = f"{create_scratch_folder(spark, label)}/rows"
    df.write.parquet(folder, compression=compression)
    return spark.read.schema(df.schema).parquet(folder)


def _get_shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if root:
        return root
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(
        TemporaryFolder(spark, tempfile.gettempdir(), "tallyshelf").location
    )
    return sc.getCheckpointDir()
