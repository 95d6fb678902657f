"""Tests for table storage and the shared scratch directory."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from crewbook.operators import sieve
from crewbook.scratch import save_step, scratch_scope, get_shared_dir, staged
from crewbook.sources.commits import Commit, CommitLog
from crewbook.sources.store import RowCountError, Table, key_range_partition
from crewbook.streaming.feeds import BATCH_COL, append_versions, get_latest_versions
from tests.compare import assert_rows_equal
from tests.costs import task_costs
from tests.rows import make_df


def rows(spark, *values):
    return make_df(spark, "month string, id long", values)


def test_reading_uncommitted_table_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        Table(spark, str(tmp_path)).read()


def test_failed_write_preserves_previous_version(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    table.replace(rows(spark, ("a", 1)))
    with pytest.raises(Exception, match="stopped"):
        table.replace(
            spark.range(9).selectExpr(
                "if(id = 5, raise_error('stopped'), 'b') AS month", "id"
            )
        )
    with pytest.raises(RowCountError):
        table.replace(rows(spark, ("c", 3)), expect_rows=2)
    assert_rows_equal(Table(spark, str(tmp_path)).read(), [("a", 1)])


def test_replace_overwrites_or_clears_only_target_partitions(spark, tmp_path):
    table = Table(spark, str(tmp_path), partition_by="month")
    table.replace(rows(spark, ("01", 1), ("02", 2), ("03", 3)))
    table.replace(rows(spark, ("02", 20)), partitions=["02", "03"])
    assert_rows_equal(table.read(), [("01", 1), ("02", 20)])
    assert_rows_equal(table.read(["03"]), [])


def test_replace_rejects_rows_outside_target_partitions(spark, tmp_path):
    table = Table(spark, str(tmp_path), partition_by="month")
    table.replace(rows(spark, ("01", 1)))
    with pytest.raises(ValueError, match="01"):
        table.replace(rows(spark, ("01", 1), ("02", 2)), partitions=["02"])
    assert_rows_equal(table.read(), [("01", 1)])


def test_upsert_writes_only_changed_rows(spark, tmp_path):
    table = Table(spark, str(tmp_path), key_range_partition("id"))
    existing = spark.range(100_000).selectExpr("'old' AS month", "id")
    append_versions(
        table, existing.union(rows(spark, ("old", 10**12), ("old", -(2**63)))), batch=0
    )
    initial_folders = set(table.folders())
    changes = [(None, 7), ("new", 10**12), ("new", 10**12 + 1)]
    append_versions(table, rows(spark, *changes), batch=1)
    assert initial_folders < set(table.folders())
    assert spark.read.parquet(*set(table.folders()) - initial_folders).count() == 3
    assert table.has_applied(1) and not table.has_applied(2)

    for max_folders in (2, 1):
        table.compact(lambda versions: get_latest_versions(versions, "id"), max_folders)
        stored = Table(spark, str(tmp_path)).read()
        assert_rows_equal(
            stored.where(f"{BATCH_COL} = 1").select("month", "id"), changes
        )
        merged = get_latest_versions(stored, "id").select("month", "id")
        assert merged.count() == 100_003
        assert_rows_equal(merged.where("NOT month <=> 'old'"), changes)
    assert spark.read.parquet(*table.folders()).count() == 100_003


def test_only_new_rows_are_appended(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    table.append_new(rows(spark, ("a", 1), ("a", 1), (None, None)), "id", None)
    table.append_new(rows(spark, ("a", 1), ("a", 2), (None, None)), "id", None)
    assert_rows_equal(table.read(), [("a", 1), ("a", 2), (None, None)])


def test_rows_with_unique_keys_are_appended_without_shuffle(spark, tmp_path):
    table = Table(spark, str(tmp_path), F.expr("id div 250"))
    batch = spark.range(5000, numPartitions=4).selectExpr("'a' AS month", "id")
    with task_costs(spark) as metrics:
        table.append_new(
            batch.union(batch.where("id < 10")), "id", set(map(str, range(20)))
        )
    # Each key is shuffled once to detect duplicates.
    assert metrics["shuffled"] < 5500
    assert_rows_equal(table.read(), batch)


@pytest.mark.parametrize(("parts", "spills"), [(16, False), (17, True)])
def test_write_to_few_partitions_does_not_spill(spark, tmp_path, parts, spills):
    # The second task writes to a single partition, which prevents a repartition before the write.
    table = Table(spark, str(tmp_path), F.expr(f"if(id < 3000, id % {parts}, 0)"))
    batch = spark.range(6000, numPartitions=2)
    spark_conf = spark._jvm.org.apache.spark.SparkEnv.get().conf()
    # Force any sort above this row count to spill.
    spark_conf.set("spark.shuffle.spill.numElementsForceSpillThreshold", "1000")
    try:
        with task_costs(spark) as metrics:
            table.append_new(batch, "id", set(map(str, range(parts))))
    finally:
        spark_conf.remove("spark.shuffle.spill.numElementsForceSpillThreshold")
    assert (metrics["spilled"] > 0) == spills
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"
    assert_rows_equal(table.read(), batch)


def test_saturated_key_filter_does_not_drop_or_duplicate_rows(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(sieve, "SIEVE_WORDS", 1)
    table = Table(spark, str(tmp_path), partition_by="month")
    first = [("a", n) for n in range(100)]
    second = [("ab"[n % 2], n) for n in range(60, 200)]
    for batch in (first + first[:30], second):
        table.append_new(rows(spark, *batch), "id", None)
    assert_rows_equal(table.read(), {*first, *second})


def test_compaction_preserves_rows_and_batch_id(spark, tmp_path):
    table = Table(spark, str(tmp_path), partition_by="month")
    for batch_id, month in enumerate("aaab"):
        table.append(rows(spark, (month, batch_id)), batch=batch_id)
    table.compact(max_folders=2)
    reopened = Table(spark, str(tmp_path))
    assert len(reopened.folders()) == 2 and reopened.last_batch() == 3
    assert_rows_equal(reopened.read(), zip("aaab", range(4)))


def test_commit_log_returns_latest_and_rejects_duplicate_number(spark, tmp_path):
    for number in range(1, 20):
        CommitLog(spark, str(tmp_path)).add(Commit(number))
        assert CommitLog(spark, str(tmp_path)).latest().number == number
    with pytest.raises(FileExistsError):
        CommitLog(spark, str(tmp_path)).add(Commit(19))


def test_cleanup_removes_only_data_written_by_current_run(spark, tmp_path):
    previous_table = Table(spark, str(tmp_path))
    previous_table.replace(rows(spark, ("a", 0)))
    (previous_folder,) = previous_table.folders()
    table = Table(spark, str(tmp_path))
    for version in range(4):
        table.replace(rows(spark, ("b", version)))
    assert Path(previous_folder).is_dir()
    assert len(list((tmp_path / "data").iterdir())) == 3


def test_staged_rows_are_computed_once_and_then_removed(spark):
    with staged(spark.range(50).select(F.expr("uuid()"))) as staged_df:
        assert staged_df.union(staged_df).distinct().count() == 50
        files = [Path(name.removeprefix("file:")) for name in staged_df.inputFiles()]
        assert all(file.exists() for file in files)
    assert not any(file.exists() for file in files)


def test_scratch_scope_removes_only_its_own_files(spark):
    outer_df = save_step(spark.range(2))
    with scratch_scope(spark):
        files = [
            Path(name.removeprefix("file:"))
            for name in save_step(outer_df).inputFiles()
        ]
    assert files and not any(file.exists() for file in files)
    assert save_step(outer_df).count() == 2


def test_shared_dir_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))
