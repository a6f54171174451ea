from contextlib import ExitStack
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from curbline import scratch, tuning
from curbline.operators.checks import IntegrityError
from curbline.queries.workspace import Workspace
from curbline.session import session_settings
from curbline.sources.tables import SourceLoad
from curbline.warehouse import Warehouse, last_key
from tests.support import NOON, get_operator_input_columns, frame, read, rows

pytestmark = pytest.mark.usefixtures("plain_session")

SECONDS_PER_DAY = 86_400


def test_staged_rows_are_visible_only_after_commit(spark, warehouse):
    table = warehouse.reads()
    pending = table.stage_append(frame(spark, "plate_reads", [read(7)]))
    assert (warehouse.reads().read().count(), last_key(warehouse.reads())) == (0, 0)
    assert len(table.unused_folders()) == 1
    assert pending.commit() == 1
    assert (warehouse.reads().read().count(), last_key(warehouse.reads())) == (1, 7)
    assert table.unused_folders() == []


def test_null_in_required_column_rejects_entire_batch(spark, warehouse):
    with pytest.raises(Exception, match="required column `latitude` is null"):
        warehouse.reads().append(
            frame(spark, "plate_reads", [read(1), read(2, latitude=None)])
        )
    assert warehouse.reads().is_empty


def test_commit_from_stale_version_fails(spark, warehouse):
    writer = warehouse.reads()
    stale_writer = warehouse.reads()
    writer.append(frame(spark, "plate_reads", [read(1)]))
    with pytest.raises(FileExistsError):
        stale_writer.append(frame(spark, "plate_reads", [read(1)]))
    assert warehouse.reads().read().count() == 1


@pytest.mark.parametrize("grain", ["month", "day"])
def test_update_rewrites_only_affected_partitions_without_inserting(
    spark, tmp_path, grain
):
    table = Warehouse(spark, str(tmp_path), grain).reads()
    table.append(
        frame(spark, "plate_reads", [read(1), read(2), read(3, 40 * SECONDS_PER_DAY)])
    )
    july_partitions = table.periods_reaching(
        [(date(2023, 7, 11) - date(1970, 1, 1)).days]
    )
    july_files = table.read(july_partitions).inputFiles()
    updates_df = frame(
        spark, "plate_reads", [read(2, ind_infraction=None, plaque="other"), read(9)]
    )

    table.stage_update(updates_df, "sk_f_lect", ["ind_infraction"]).commit()

    assert rows(table.read(), "plaque", "ind_infraction") == [
        ("P1", 0),
        ("P2", None),
        ("P3", 0),
    ]
    assert len(july_files) == 1
    assert table.read(july_partitions).inputFiles() == july_files


def test_update_rejects_duplicate_source_keys(spark, warehouse):
    updates_df = frame(spark, "plate_reads", [read(1), read(1)])
    with pytest.raises(IntegrityError):
        warehouse.reads().stage_update(updates_df, "sk_f_lect", ["plaque"])


def test_compaction_preserves_rows_metadata_and_last_key(spark, warehouse):
    for key in range(1, 6):
        warehouse.reads().stage_append(frame(spark, "plate_reads", [read(key)])).commit(
            run=key
        )
        assert warehouse.reads().number == key + 1
    rows_before = rows(warehouse.reads().read())

    assert [warehouse.reads().compact() for _ in range(2)] == [5, 0]

    table = warehouse.reads()
    assert (rows(table.read()), table.notes, last_key(table)) == (
        rows_before,
        {"run": 5},
        5,
    )
    assert (len(table.read().inputFiles()), len(table.unused_folders())) == (1, 5)


def test_truncate_preserves_schema(spark, warehouse):
    warehouse.reads().append(frame(spark, "plate_reads", [read(1)]))
    warehouse.reads().truncate()
    truncated_df = warehouse.reads().read()
    assert (truncated_df.count(), len(truncated_df.columns)) == (0, 17)


def test_scratch_folders_use_configured_checkpoint_dir(spark, tmp_path):
    scratch.get_shared_root(spark)
    settings = {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    with session_settings(spark, settings), session_settings(
        spark, {scratch.CHECKPOINT_DIR: str(tmp_path)}
    ):
        assert scratch.create_folder(spark, "test").startswith(f"file:{tmp_path}/")


def test_checkpoint_size_includes_variable_length_values(spark):
    wide_df = spark.range(10).select(
        F.array(F.struct(F.repeat(F.lit("x"), 1000).alias("text"))).alias("items")
    )
    checkpoint = scratch.checkpoint(wide_df)
    assert checkpoint.rows == 10
    assert 10_000 < checkpoint.bytes < 11_000


def test_append_writes_timestamp_statistics_and_restores_session_config(
    spark, warehouse
):
    warehouse.reads().append(frame(spark, "plate_reads", [read(1)]))
    (file,) = Path(warehouse.root).rglob("*.parquet")
    assert pq.read_metadata(file).row_group(0).column(3).statistics.max == NOON
    assert spark.conf.get("spark.sql.parquet.outputTimestampType") == "INT96"


def test_overlapping_settings_persist_until_last_context_exits(spark):
    first, second = ExitStack(), ExitStack()
    for stack in (first, second):
        stack.enter_context(session_settings(spark, {"spark.curbline.example": "on"}))
    first.close()
    assert spark.conf.get("spark.curbline.example") == "on"
    second.close()
    assert spark.conf.get("spark.curbline.example", None) is None


def test_large_update_applies_to_all_matching_rows_without_inserting(
    spark, warehouse, small_tasks
):
    table = warehouse.reads()
    table.append(frame(spark, "plate_reads", [read(1), read(2), read(2)]))
    updates_df = frame(
        spark, "plate_reads", [read(2, ind_infraction=None, plaque="other"), read(9)]
    )
    table.stage_update(updates_df, "sk_f_lect", ["ind_infraction"]).commit()
    assert rows(table.read(), "plaque", "ind_infraction") == [
        ("P1", 0),
        ("P2", None),
        ("P2", None),
    ]


@pytest.mark.parametrize(("months_per_file", "shuffles"), [(1, 0), (12, 1)])
def test_copy_reads_shuffles_only_when_files_span_many_months(
    spark, tmp_path, writes, months_per_file, shuffles
):
    n_files = max(4, spark.sparkContext.defaultParallelism)
    folder = tmp_path / "plate_reads.parquet"
    reads = [
        read(k, 31 * SECONDS_PER_DAY * ((k // 12 + k % months_per_file) % 12))
        for k in range(12 * n_files)
    ]
    source_df = frame(spark, "plate_reads", reads)
    folder.mkdir()
    arrow_table = source_df.toArrow()
    for n in range(n_files):
        pq.write_table(arrow_table.slice(12 * n, 12), folder / f"{n}.parquet")

    workspace = Workspace(spark, str(tmp_path))
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "1m"}):
        assert workspace.copy_reads() == len(reads) - 1
    assert len(get_operator_input_columns(writes)) == shuffles
    assert rows(workspace.warehouse.reads().read()) == rows(source_df)


@pytest.mark.parametrize(("setting", "mebibytes"), [("1g", 32), ("2m", 2)])
def test_sort_split_size_is_capped_but_never_increased(spark, setting, mebibytes):
    conf_key = "spark.sql.files.maxPartitionBytes"
    with session_settings(spark, {conf_key: setting}):
        assert tuning.get_sort_split_settings(spark) == {conf_key: str(mebibytes << 20)}


def test_load_skips_only_folders_from_earlier_batches_of_same_source(spark, warehouse):
    table = warehouse.reads()
    current_load = SourceLoad("stream", 2)
    for key, load in enumerate(
        [SourceLoad("stream", 0), None, current_load, SourceLoad("other", 0)]
    ):
        table.append(frame(spark, "plate_reads", [read(key)]), load)

    pruned_table = warehouse.reads().apart_from(current_load)
    assert rows(pruned_table.read(), "sk_f_lect") == [(1,), (2,), (3,)]
    with pytest.raises(FileExistsError):
        pruned_table.unchanged().commit(touched=True)

    table.compact()
    assert warehouse.reads().apart_from(current_load).read().count() == 4
