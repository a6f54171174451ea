"""Ingestion of vendor records into the fact table.

Each load is one atomic commit: an interrupted run leaves the table unchanged and is safe to
retry. Invalid records go to the quarantine table instead of failing the load.
"""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbline.functions import clock
from curbline.functions.points import make_read_point
from curbline.operators.joins import lookup_join
from curbline.operators.timeline import (
    Timeline,
    previous_non_null,
    row_number,
    running_sum,
)
from curbline.parallel import run_concurrently
from curbline.schemas import FILE_ORDER
from curbline.scratch import Measured, checkpoint, measure
from curbline.sources import drop_folder, feeds
from curbline.sources.drop_folder import CsvFiles
from curbline.sources.feeds import DEFAULT_HIGH_WATER_MARK, PATROL, SCAN, Vendor
from curbline.sources.journal import FileJournal
from curbline.sources.tables import SourceLoad, Pending, Table
from curbline.warehouse import FINISHED_CORRECTIONS, Warehouse, last_key

# Natural key for deduplicating reads. Excludes the position, which may have been corrected.
READ_IDENTITY = ["sk_d_vehicule", "horodatage_lecture", "plaque"]
_LINE_DEDUP_KEY = ["techno", *FILE_ORDER, *READ_IDENTITY]

# Sentinel `last_time` for a file that was not fully read.
_MAX_TIMESTAMP = datetime(9999, 1, 1, tzinfo=UTC)


def get_high_water_mark(reads_table: Table, vendor: Vendor) -> datetime:
    """Return the vendor's latest stored read time, or the start of data collection if none."""
    micros = reads_table.maximum(vendor.feed)
    return (
        DEFAULT_HIGH_WATER_MARK if micros is None else clock.micros_to_datetime(micros)
    )


def get_latest_read_time(reads: DataFrame, vendor: Vendor) -> datetime:
    """Return the equivalent of `get_high_water_mark` for reads stored outside the warehouse."""
    vendor_reads = reads.where(F.col("techno") == vendor.name)
    micros = vendor_reads.agg(F.unix_micros(F.max("horodatage_lecture"))).first()[0]
    return (
        DEFAULT_HIGH_WATER_MARK if micros is None else clock.micros_to_datetime(micros)
    )


def prepare_batch(reads: DataFrame | Measured, after_key: int) -> DataFrame:
    """Add the surrogate key, day counter and point geometry to a batch of reads.

    Keys are assigned in file order from `after_key + 1`. The day counter starts at 1 and increments
    whenever the date differs from the previous record's, so the dates A, A, B, A give 1, 1, 2, 3.
    """
    is_new_day = ~F.col("date_lecture").eqNullSafe(F.col("_previous_date"))
    numbered = (
        Timeline.of(reads, by=[], order=FILE_ORDER)
        .scan(
            _place=row_number(), _previous_date=previous_non_null(F.col("date_lecture"))
        )
        .scan(_day=running_sum(is_new_day.cast("int")))
    )
    derived_exprs = {
        "sk_f_lect": F.col("_place") + after_key,
        "no_jour_lecture": F.col("_day").cast("int"),
        "geom_point": make_read_point(),
    }
    return numbered.frame.withColumns(derived_exprs).drop(
        "_place", "_previous_date", "_day"
    )


def build_file_skip_report(parsed: DataFrame, high_water_mark: datetime) -> DataFrame:
    """Report the skip status and new read count of each file in `feeds.parse_patrol` output.

    A file is skipped when the local time of its first record is before the high-water mark.
    """
    first_local_time = F.min_by("raw_fields.timestamp_local", "line_no")
    file_stats = parsed.groupBy("file_path").agg(
        F.count("*").alias("record_count"),
        _parse_local_time(first_local_time).alias("first_time"),
        F.max("horodatage_lecture").alias("last_time"),
        F.count_if(feeds.is_valid() & feeds.is_after(high_water_mark)).alias(
            "newer_records"
        ),
    )
    return file_stats.withColumn(
        "skipped", _is_before(F.col("first_time"), high_water_mark)
    )


def quarantine(
    warehouse: Warehouse, invalid_records: DataFrame, load: SourceLoad | None = None
) -> int:
    """Quarantine `feeds.get_invalid_records` output, skipping records already quarantined."""
    table = warehouse.quarantine()
    dedup_table = table.apart_from(load)
    if not dedup_table.is_empty:
        dedup_key = ["feed", *FILE_ORDER, "raw_fields"]
        # Use a sort-merge join so a stream does not broadcast the growing table every micro-batch.
        existing_records = dedup_table.read().hint("merge")
        invalid_records = invalid_records.join(
            existing_records, dedup_key, "left_anti"
        ).select(*invalid_records.columns)
    return table.append(invalid_records.hint("rebalance"), load)


def stage_patrol_load(warehouse: Warehouse, records: DataFrame) -> Pending:
    """Stage the patrol records that are newer than the vendor's high-water mark.

    Reads at or before the high-water mark are skipped even if they were never loaded. Use
    `merge_late_reads` to backfill them.
    """
    reads_table = warehouse.reads()
    parsed = checkpoint(_parse_patrol(records))
    return _stage_newer_than(
        warehouse, reads_table, parsed, get_high_water_mark(reads_table, PATROL)
    )


def stage_patrol_files(
    warehouse: Warehouse,
    files: CsvFiles,
    high_water_mark: datetime,
    load: SourceLoad | None = None,
) -> Pending:
    """Stage the reads in `files` after a fixed high-water mark, skipping lines already loaded.

    If `load` is given, lines are not deduplicated against earlier loads from the same source.
    """
    reads_table = warehouse.reads()
    parsed = files.records(_parse_patrol).frame
    new_reads = _filter_new_lines(
        feeds.get_valid_records(parsed).where(feeds.is_after(high_water_mark)),
        reads_table.apart_from(load),
    )
    return _stage_batch(
        warehouse,
        reads_table,
        new_reads,
        feeds.get_invalid_records(parsed, PATROL),
        load,
    )


def ingest_drop_folder(
    warehouse: Warehouse,
    folder: str,
    skip_old_files: bool = True,
    time_format: str | None = None,
) -> int:
    """Append new reads from the patrol vendor's drop folder and return the number loaded.

    With `skip_old_files`, a file that starts before the high-water mark is skipped entirely, and
    only its first record is parsed. Files that an earlier run found to have no records after the
    high-water mark are not reopened.
    """
    reads_table = warehouse.reads()
    journal = FileJournal(warehouse.files_read(PATROL), folder)
    high_water_mark = get_high_water_mark(reads_table, PATROL)
    first_time = _parse_local_time(F.col("first.timestamp_local"))

    def should_skip(start_time: Column) -> Column:
        return _is_before(start_time, high_water_mark) & F.lit(skip_old_files)

    files_to_read = journal.due(
        should_skip(F.col("first_time"))
        | ~(F.col("last_time") > high_water_mark).eqNullSafe(True)
    )
    lines = drop_folder.folder_lines(warehouse.spark, folder, files_to_read)
    files = CsvFiles.of(lines, drop_folder.PATROL_HEADERS, time_format)
    parsed = files.where(~should_skip(first_time)).records(_parse_patrol)

    file_end_times = parsed.frame.groupBy("file_path").agg(
        F.max("horodatage_lecture").alias("end")
    )
    last_time = F.when(should_skip(first_time), F.lit(_MAX_TIMESTAMP)).otherwise(
        F.col("end")
    )
    time_bounds = {"first_time": first_time, "last_time": last_time}
    pending_reads, pending_journal = run_concurrently(
        warehouse.spark,
        lambda: _stage_newer_than(warehouse, reads_table, parsed, high_water_mark),
        lambda: journal.stage(
            files.heads.frame.join(file_end_times, "file_path", "left").withColumns(
                time_bounds
            )
        ),
    )
    loaded_count = pending_reads.commit()
    pending_journal.commit()
    return loaded_count


def ingest_scan_folder(
    warehouse: Warehouse, folder: str, time_format: str | None = None
) -> int:
    """Append reads from the scan vendor's new or modified files and return the number loaded."""
    journal = FileJournal(warehouse.files_read(SCAN), folder)
    lines = drop_folder.folder_lines(
        warehouse.spark, folder, journal.due(spent=F.lit(True))
    )
    files = CsvFiles.of(lines, drop_folder.SCAN_HEADERS, time_format)
    loaded_count = _stage_scan_reads(
        warehouse, files.records(_parse_scan).frame
    ).commit()
    journal.stage(files.heads.frame).commit()
    return loaded_count


def stage_scan_load(warehouse: Warehouse, records: DataFrame) -> Pending:
    """Stage the scan vendor's records for commit.

    This feed's local timestamps cannot serve as a high-water mark. Instead, a record is skipped if
    the same line of the same file is already stored with the same timestamp and plate.
    """
    return _stage_scan_reads(warehouse, checkpoint(_parse_scan(records)).frame)


def reload(
    warehouse: Warehouse,
    patrol_records: DataFrame,
    scan_records: DataFrame | None = None,
) -> int:
    """Run a full refresh of the fact table from the feeds, using the default high-water mark.

    The truncate and load are one atomic commit. Reads get new keys and revert to their recorded
    positions, so cached road matches are discarded and corrections must be rerun.
    """
    reads_table = warehouse.reads()
    should_load = feeds.is_valid() & feeds.is_after(DEFAULT_HIGH_WATER_MARK)
    parsed_patrol = checkpoint(
        _parse_patrol(patrol_records), loaded=F.count_if(should_load)
    )
    invalid_records = feeds.get_invalid_records(parsed_patrol.frame, PATROL)
    batches = prepare_batch(
        feeds.get_valid_records(parsed_patrol.frame.where(should_load)),
        last_key(reads_table),
    )
    if scan_records is not None:
        parsed_scan = checkpoint(_parse_scan(scan_records)).frame
        invalid_records = invalid_records.unionByName(
            feeds.get_invalid_records(parsed_scan, SCAN)
        )
        scan_batch = prepare_batch(
            feeds.get_valid_records(parsed_scan),
            last_key(reads_table) + parsed_patrol.totals["loaded"],
        )
        batches = batches.unionByName(scan_batch, allowMissingColumns=True)
    pending, _ = run_concurrently(
        warehouse.spark,
        lambda: reads_table.stage_overwrite(batches, clustered=True),
        lambda: quarantine(warehouse, invalid_records),
    )
    warehouse.matched_reads().truncate()
    warehouse.files_read(SCAN).truncate()
    return pending.commit(**{FINISHED_CORRECTIONS: {}})


def load_valid_files(warehouse: Warehouse, records: DataFrame) -> DataFrame:
    """Load only the patrol files that contain no invalid records.

    Returns each file's `record_count`, `invalid_records` and whether it was `accepted`.
    """
    reads_table = warehouse.reads()
    parsed = checkpoint(_parse_patrol(records)).frame
    invalid_count = F.count_if(~feeds.is_valid())
    validation_results = checkpoint(
        parsed.groupBy("file_path").agg(
            F.count("*").alias("record_count"),
            invalid_count.alias("invalid_records"),
            (invalid_count == 0).alias("accepted"),
        )
    )
    new_reads = feeds.get_valid_records(parsed).where(
        feeds.is_after(get_high_water_mark(reads_table, PATROL))
    )
    accepted_reads = lookup_join(
        new_reads, validation_results, ["file_path"], spread_by=["line_no"]
    ).where("accepted")
    _stage_batch(
        warehouse,
        reads_table,
        accepted_reads,
        feeds.get_invalid_records(parsed, PATROL),
    ).commit()
    return validation_results.frame


def merge_late_reads(warehouse: Warehouse, records: DataFrame) -> int:
    """Deduplicate patrol reads and insert any not yet stored, including late-arriving reads."""
    reads_table = warehouse.reads()
    parsed = checkpoint(_parse_patrol(records)).frame
    incoming_reads = feeds.get_valid_records(parsed).where(
        feeds.is_after(DEFAULT_HIGH_WATER_MARK)
    )
    non_key_cols = [
        name for name in incoming_reads.columns if name not in READ_IDENTITY
    ]
    deduplicated = checkpoint(
        incoming_reads.groupBy(*READ_IDENTITY)
        .agg(F.min_by(F.struct(*non_key_cols), F.struct(*FILE_ORDER)).alias("first"))
        .select(*READ_IDENTITY, "first.*")
    )
    new_reads = _filter_new_reads(
        deduplicated.frame, reads_table, ["techno", *READ_IDENTITY]
    )
    return _stage_batch(
        warehouse, reads_table, new_reads, feeds.get_invalid_records(parsed, PATROL)
    ).commit()


def _stage_batch(
    warehouse: Warehouse,
    reads_table: Table,
    new_reads: DataFrame | Measured,
    invalid_records: DataFrame,
    load: SourceLoad | None = None,
) -> Pending:
    """Stage an append of `new_reads` and concurrently quarantine `invalid_records`."""
    # In file order, reads are already clustered by date and key.
    pending, _ = run_concurrently(
        warehouse.spark,
        lambda: reads_table.stage_append(
            prepare_batch(new_reads, last_key(reads_table)), clustered=True
        ),
        lambda: quarantine(warehouse, invalid_records, load),
    )
    return pending.made_by(load)


def _stage_newer_than(
    warehouse: Warehouse,
    reads_table: Table,
    parsed: Measured,
    high_water_mark: datetime,
) -> Pending:
    new_reads = parsed.narrow(
        feeds.get_valid_records(parsed.frame).where(feeds.is_after(high_water_mark))
    )
    return _stage_batch(
        warehouse,
        reads_table,
        new_reads,
        feeds.get_invalid_records(parsed.frame, PATROL),
    )


def _stage_scan_reads(warehouse: Warehouse, parsed: DataFrame) -> Pending:
    reads_table = warehouse.reads()
    new_reads = _filter_new_lines(feeds.get_valid_records(parsed), reads_table)
    return _stage_batch(
        warehouse, reads_table, new_reads, feeds.get_invalid_records(parsed, SCAN)
    )


def _parse_patrol(records: DataFrame) -> DataFrame:
    return feeds.drop_valid_raw_fields(feeds.parse_patrol(records))


def _parse_scan(records: DataFrame) -> DataFrame:
    return feeds.drop_valid_raw_fields(feeds.parse_scan(records))


def _parse_local_time(text: Column) -> Column:
    return clock.wall_clock_to_utc(clock.parse_time(text))


def _is_before(timestamp: Column, high_water_mark: datetime) -> Column:
    return (timestamp < high_water_mark).eqNullSafe(True)


def _filter_new_reads(
    incoming_reads: DataFrame, reads_table: Table, dedup_key: list[str]
) -> Measured:
    """Return the incoming reads whose `dedup_key` is not in the fact table.

    Only partitions that may overlap the batch's days are scanned, and they are not shuffled if the
    batch is small. `incoming_reads` is evaluated multiple times.
    """
    batch, existing_reads = _measure_and_find_overlap(incoming_reads, reads_table)
    if existing_reads is None:
        return batch
    duplicates = lookup_join(
        existing_reads, batch, dedup_key, "left_semi", spread_by=["sk_f_lect"]
    )
    return batch.narrow(
        lookup_join(
            incoming_reads,
            duplicates.select(*dedup_key).distinct(),
            dedup_key,
            "left_anti",
        )
    )


def _filter_new_lines(incoming_reads: DataFrame, reads_table: Table) -> Measured:
    """Return the incoming reads whose source line is not in the fact table.

    Only file paths are broadcast, since broadcasting the reads would send the entire feed through
    the driver, batch by batch. Reads are shuffled only if one of their files was loaded before.
    `incoming_reads` is evaluated multiple times.
    """
    batch, existing_reads = _measure_and_find_overlap(incoming_reads, reads_table)
    if existing_reads is None:
        return batch
    file_paths = incoming_reads.select("file_path").distinct()
    loaded_lines = measure(
        lookup_join(
            existing_reads.select(*_LINE_DEDUP_KEY),
            file_paths,
            ["file_path"],
            "left_semi",
        )
    )
    if not loaded_lines.rows:
        return batch
    return checkpoint(
        incoming_reads.join(
            loaded_lines.frame.hint("merge"), _LINE_DEDUP_KEY, "left_anti"
        )
    )


def _measure_and_find_overlap(
    incoming_reads: DataFrame, reads_table: Table
) -> tuple[Measured, DataFrame | None]:
    """Return the batch with its metrics, and the existing reads in its time range.

    The second value is None if no partition can overlap the batch's days.
    """
    micros = F.unix_micros("horodatage_lecture")
    day = clock.utc_day("horodatage_lecture")
    batch = measure(
        incoming_reads, first=F.min(micros), last=F.max(micros), days=F.collect_set(day)
    )
    min_micros, max_micros, days = (
        batch.totals[name] for name in ("first", "last", "days")
    )
    if not reads_table.periods_reaching(days):
        return batch, None
    in_time_range = clock.within_micros(
        F.col("horodatage_lecture"), min_micros, max_micros
    )
    return batch, reads_table.read(audit=True, days=days).where(in_time_range)
