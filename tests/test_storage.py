"""Test that stored tables recover from interrupted writes and intermediate results use shared storage."""

from types import SimpleNamespace
from unittest import mock

import pytest
from pyspark.sql.functions import col

from flagfall.session import run_concurrently
from flagfall.sources.monthly_table import MonthlyTable
from flagfall.sources.scratch import get_checkpoint_dir, work_folder
from flagfall.sources.storage import Folder, Journal
from flagfall.sources.stored_table import StoredTable
from tests.builders import data_files, make_df, collect_sorted_tuples, values
from tests.stops import Stopped, run_with_interruptions, stop_before_journal_entry

TABLE_SCHEMA = "month string, amount int"
ROWS_BEFORE = [(None, 0), ("2024-01", 1), ("2024-02", 2), ("2024-03", 3)]
ROWS_AFTER = [(None, 10), ("2024-01", 11), ("2024-03", 3)]


@pytest.fixture
def table(spark, tmp_path):
    table = MonthlyTable(spark, str(tmp_path), col("month"))
    table.overwrite(make_df(spark, TABLE_SCHEMA, ROWS_BEFORE))
    return table


def update_two_partitions_and_clear_one(table):
    if not table.notes().get("is_raised"):
        updated_df = table.read([None, "2024-01"]).withColumn(
            "amount", col("amount") + 10
        )
        table.replace_months(updated_df, [None, "2024-01", "2024-02"], is_raised=True)


def test_replace_months_writes_plain_parquet_and_preserves_other_partitions(
    spark, table, tmp_path
):
    march_files_before = data_files(tmp_path / "pickup_month=2024-03")
    update_two_partitions_and_clear_one(table)
    assert (
        collect_sorted_tuples(table.read())
        == collect_sorted_tuples(spark.read.parquet(str(tmp_path)), "month", "amount")
        == ROWS_AFTER
    )
    assert data_files(tmp_path / "pickup_month=2024-03") == march_files_before
    assert not list(tmp_path.glob("_draft*"))


def test_interrupted_partition_replacement_is_atomic_for_readers(table):
    snapshots = []
    run_with_interruptions(
        lambda: update_two_partitions_and_clear_one(table),
        lambda: snapshots.append(collect_sorted_tuples(table.read())),
    )
    assert snapshots == [ROWS_BEFORE, ROWS_AFTER]


@pytest.mark.parametrize("entry", [2, 3])
def test_next_write_completes_interrupted_swap_without_duplicate_files(
    spark, table, tmp_path, entry
):
    with pytest.raises(Stopped), stop_before_journal_entry(entry):
        update_two_partitions_and_clear_one(table)
    assert "2024-01" in table.months()
    assert (
        collect_sorted_tuples(table.read())
        == collect_sorted_tuples(table.read(table.months()))
        == ROWS_AFTER
    )

    table.append(make_df(spark, TABLE_SCHEMA, [("2024-04", 4)]))
    assert collect_sorted_tuples(
        spark.read.parquet(str(tmp_path)), "month", "amount"
    ) == [*ROWS_AFTER, ("2024-04", 4)]
    assert len(data_files(tmp_path)) == 4
    assert table.months() == ["2024-01", "2024-03", "2024-04", None]


def test_recovery_preserves_data_when_staging_directory_is_missing(table):
    table.note(swap={"draft": "_draft-gone/rows", "replaced": ["pickup_month=2024-01"]})
    files_before = data_files(table.folder.path)
    with pytest.raises(FileNotFoundError, match="new rows"):
        table.settle()
    assert data_files(table.folder.path) == files_before


def test_unpartitioned_table_overwrite_is_atomic(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path / "table"))
    snapshots = []
    table.overwrite(make_df(spark, TABLE_SCHEMA, ROWS_BEFORE), forgotten=True)
    run_with_interruptions(
        lambda: table.overwrite(make_df(spark, TABLE_SCHEMA, ROWS_AFTER)),
        lambda: snapshots.append(collect_sorted_tuples(table.read())),
    )
    assert snapshots == [ROWS_BEFORE, *[ROWS_AFTER] * (len(snapshots) - 1)]
    assert (
        collect_sorted_tuples(
            spark.read.parquet(*[str(tmp_path / name) for name in data_files(tmp_path)])
        )
        == ROWS_AFTER
    )
    assert "forgotten" not in table.notes()


def test_failed_replacement_leaves_table_unchanged(table, tmp_path):
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        table.replace_months(
            table.read().withColumn("amount", 1 / col("amount")), table.months()
        )
    assert collect_sorted_tuples(table.read()) == ROWS_BEFORE
    assert not list(tmp_path.glob("_draft*/rows/pickup_month=*"))


def test_compaction_merges_partition_into_one_file(spark, table, tmp_path):
    table.append(make_df(spark, TABLE_SCHEMA, [("2024-01", 5)] * 8))
    rows = collect_sorted_tuples(table.read())
    assert len(data_files(tmp_path / "pickup_month=2024-01")) > 1
    february_files_before = data_files(tmp_path / "pickup_month=2024-02")
    assert table.compact() == ["pickup_month=2024-01"]
    assert len(data_files(tmp_path / "pickup_month=2024-01")) == 1
    assert data_files(tmp_path / "pickup_month=2024-02") == february_files_before
    assert collect_sorted_tuples(table.read()) == rows
    assert table.compact() == []


def test_compacting_large_partition_leaves_at_most_one_small_file(spark, table):
    for batch_index in range(8):
        table.append(
            spark.range(3000).selectExpr(
                "'2024-05' AS month", f"hash(id, {batch_index}) AS amount"
            )
        )
    table.compact(["2024-05"], small_bytes=13_000)
    sizes = values(table.data_files(["2024-05"]), "file_size")
    assert len(sizes) < 8 and sum(size < 13_000 for size in sizes) < 2
    assert table.read(["2024-05"]).count() == 24_000


def test_small_append_writes_one_file_per_partition(spark, table, tmp_path):
    table.append(make_df(spark, TABLE_SCHEMA, [("2024-04", 5)] * 8))
    assert len(data_files(tmp_path / "pickup_month=2024-04")) == 1


def test_overwrite_rejects_directory_with_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("")
    with pytest.raises(FileExistsError, match="notes.txt"):
        MonthlyTable(spark, str(tmp_path), col("month")).overwrite(
            make_df(spark, TABLE_SCHEMA, ROWS_BEFORE)
        )
    assert (tmp_path / "notes.txt").exists()


def test_reading_missing_table_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        MonthlyTable(spark, str(tmp_path), col("month")).read()


def test_journal_keeps_earlier_values_and_never_overwrites_an_entry(spark, tmp_path):
    journal = Journal(spark, str(tmp_path))
    journal.record(kept=1, changed=1)
    journal.record(changed=2)
    assert journal.latest() == {"kept": 1, "changed": 2, "entry": 2}
    with pytest.raises(FileExistsError):
        Folder(spark, str(tmp_path)).add_text("000000000002.json", "{}")


def test_latest_journal_entry_lookup_uses_few_existence_checks(spark, tmp_path):
    for entry_number in range(1, 3001):
        (tmp_path / f"{entry_number:012d}.json").write_text(
            f'{{"entry": {entry_number}}}'
        )
    with mock.patch.object(
        Folder, "has", autospec=True, side_effect=Folder.has
    ) as mock_has:
        assert Journal(spark, str(tmp_path)).latest() == {"entry": 3000}
    assert mock_has.call_count < 50


def test_work_folder_is_under_checkpoint_dir_and_removed_on_exit(spark):
    with work_folder(spark) as work_dir:
        work_dir.add_text("note", "")
        assert work_dir.path.startswith(get_checkpoint_dir(spark))
    assert not work_dir.has("note")


def test_cluster_requires_configured_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    assert (
        get_checkpoint_dir(
            SimpleNamespace(
                sparkContext=context, conf={"spark.checkpoint.dir": "/shared"}
            )
        )
        == "/shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_concurrent_jobs_all_finish_before_failure_is_raised(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, [lambda: 1 / 0, lambda: results.append(spark.range(3).count())]
        )
    assert results == [3]
