import pytest
from pyspark.sql import functions as F

from tallyshelf.session import run_concurrently
from tallyshelf.storage import filesystem
from tallyshelf.storage import store as store_module
from tallyshelf.storage.scratch import CHECKPOINT_SETTING, materialize, scratch_scope
from tallyshelf.storage.store import Store
from tests.support.compare import assert_rows
from tests.support.encoders import make_dataframe


def test_failed_transaction_publishes_nothing(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    store.publish("numbers", spark.range(2))

    with pytest.raises(Exception, match="broken row"), store.transaction(step=2) as txn:
        txn.replace("numbers", spark.range(5))
        txn.export(
            "report", spark.range(1).select(F.raise_error("broken row").cast("int"))
        )

    reopened = Store(spark, str(tmp_path))
    assert (list(reopened.outputs), reopened.progress) == (["numbers"], {})
    assert_rows(reopened.read("numbers"), [(0,), (1,)])


def test_reader_keeps_snapshot_after_new_version_is_published(spark, tmp_path):
    old_df = Store(spark, str(tmp_path)).publish("numbers", spark.range(1))
    new_df = Store(spark, str(tmp_path)).publish("numbers", spark.range(5, 6))
    assert_rows(old_df, [(0,)])
    assert_rows(new_df, [(5,)])
    (superseded_path,) = Store(spark, str(tmp_path)).superseded_folders()
    assert_rows(spark.read.parquet(superseded_path), [(0,)])


def test_stale_writer_cannot_commit(spark, tmp_path):
    writer = Store(spark, str(tmp_path))
    stale_writer = Store(spark, str(tmp_path))
    writer.publish("numbers", spark.range(1))
    with pytest.raises(FileExistsError):
        stale_writer.publish("numbers", spark.range(2))


def test_append_rejects_schema_mismatch(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    store.publish("numbers", spark.range(1))
    with pytest.raises(ValueError, match="has columns"), store.transaction() as txn:
        txn.append("numbers", spark.range(1).toDF("other"))


def test_upserts_keep_latest_row_per_key_across_compaction(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(store_module, "MAX_PENDING_UPSERTS", 3)
    batches = [
        {"a": 1, None: 1, "gone": None},
        {None: 2, "b": 2},
        {"a": None, "b": 3},
        {"a": 4, None: None},
        {"c": 5},
    ]
    expected = {}
    for batch in batches:
        changes = [(key, value, value is None) for key, value in batch.items()]
        with Store(spark, str(tmp_path)).transaction() as txn:
            changes_df = make_dataframe(
                spark, changes, "key STRING, value INT, gone BOOLEAN"
            )
            txn.upsert("table", changes_df, ["key"], deleted="gone")
        expected = {key: value for key, value in (expected | batch).items() if value}
        store = Store(spark, str(tmp_path))
        assert_rows(store.read("table"), expected.items())
        assert len(store.outputs["table"].upsert_folders) < 3


def test_materialize_writes_to_session_checkpoint_dir(spark):
    df = materialize(spark.range(3), "test")
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert df.inputFiles()
    assert all(checkpoint_dir.removeprefix("file:") in file for file in df.inputFiles())


def test_scratch_scope_deletes_only_its_own_files(spark):
    outer_df = materialize(spark.range(3), "outer")
    with scratch_scope():
        inner_dfs = run_concurrently(spark, lambda: materialize(outer_df, "threaded"))
        inner_dfs.append(materialize(outer_df, "inner"))
    assert not any(
        filesystem.is_file(spark, file) for df in inner_dfs for file in df.inputFiles()
    )
    assert outer_df.count() == 3


def test_appends_are_compacted_without_directory_listing(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(store_module, "MERGED_APPENDS", 4)
    for number in range(51):
        store = Store(spark, str(tmp_path))
        assert store.version == number
        with store.transaction() as txn:
            txn.append("numbers", spark.range(number, number + 1, numPartitions=1))
        monkeypatch.setattr(filesystem, "list_names", None)
        assert len(store.folders("numbers")) <= 9
    assert store.outputs["numbers"].appends == [16, 16, 16, 1, 1]
    assert_rows(store.read("numbers"), [(number,) for number in range(51)])
