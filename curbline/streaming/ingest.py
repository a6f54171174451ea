"""Streaming jobs that append to the fact table and the plate registry."""

from datetime import datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from curbline.operators.coverage import BY_PROJECT, StudyCalendar
from curbline.operators.joins import lookup_join
from curbline.operators.timeline import number_rows
from curbline.plans.ingest import get_high_water_mark, stage_patrol_files
from curbline.scratch import checkpoint
from curbline.session import clone_session
from curbline.sources import drop_folder, feeds
from curbline.sources.files import Location
from curbline.sources.tables import TableSpec, SourceLoad, Pending
from curbline.streaming.runner import MicroBatch, start
from curbline.warehouse import Warehouse, last_key

_SIGHTINGS_SPEC = TableSpec(
    "id_projet bigint, plaque string, first_seen timestamp, id_plaque bigint"
)


def ingest_drop_folder(
    warehouse: Warehouse,
    folder: str,
    files_per_batch: int = 1000,
    every: str | None = None,
    time_format: str | None = None,
) -> StreamingQuery:
    """Stream each file in the patrol vendor's drop folder into the fact table exactly once.

    Progress is tracked by file rather than by timestamp, so late-arriving files are not lost. The
    high-water mark only excludes previously loaded data: it is set on the first start and never
    advances. Lines loaded by a scheduled run since then are skipped, so the two jobs can alternate.

    Spark assigns each file to one batch, so deduplication skips data appended by earlier batches.
    """
    table = warehouse.reads()
    if "stream_mark" not in table.notes:
        table.unchanged().commit(
            stream_mark=get_high_water_mark(table, feeds.PATROL).isoformat()
        )
    high_water_mark = datetime.fromisoformat(table.notes["stream_mark"])
    spark = warehouse.spark
    location = Location(warehouse.spark, folder)

    def stage_lines(lines_df: DataFrame, load: SourceLoad | None = None) -> Pending:
        files = drop_folder.CsvFiles.of(
            lines_df, drop_folder.PATROL_HEADERS, time_format
        )
        return stage_patrol_files(warehouse, files, high_water_mark, load)

    def ingest_files_with_unsupported_names(names: list[str]) -> None:
        journal = warehouse.table("oddly_named_files", TableSpec("file_path string"))
        files_df = spark.createDataFrame(pa.table({"file_path": names}))
        new_files_df = files_df.join(journal.read(), "file_path", "left_anti")
        if new_names := [name for (name,) in new_files_df.collect()]:
            stage_lines(
                drop_folder.read_lines_with_unsupported_names(
                    spark, location, new_names
                )
            ).commit()
            journal.append(new_files_df)

    def process_batch(batch: MicroBatch) -> None:
        lines_df = batch.rows.dropna()
        if not batch.is_in(warehouse.reads()) and not lines_df.isEmpty():
            batch.commit(
                stage_lines(
                    lines_df, SourceLoad(f"{batch.stream} {location.uri}", batch.number)
                )
            )
        if names := drop_folder.list_unsupported_names(location):
            ingest_files_with_unsupported_names(names)

    # By default Spark ignores files modified more than a week before the newest file.
    reader = _create_file_reader(spark).options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    )
    # Spark's listing skips some file names. An empty row per trigger forces a batch to check for them.
    heartbeat_df = spark.readStream.format("rate-micro-batch").load(
        rowsPerBatch=1, numPartitions=1
    )
    lines_df = heartbeat_df.select().unionByName(
        drop_folder.read_csv_lines(reader, location), True
    )
    return start(warehouse, "ingest", lines_df, process_batch, every)


def register_new_plates(
    warehouse: Warehouse,
    records: DataFrame,
    requests: DataFrame,
    every: str | None = None,
) -> StreamingQuery:
    """Register each plate for a project as soon as it is read on one of the project's dates.

    The `new_plate_sightings` table stores the earliest read per batch of each plate registered by
    this stream; `get_first_sightings` aggregates it across batches.
    """
    key_columns = ["id_projet", "plaque"]
    calendar = StudyCalendar.of(requests, BY_PROJECT)
    table = warehouse.registry()
    if "last_id_before_stream" not in table.notes:
        table.unchanged().commit(last_id_before_stream=last_key(table))
    last_id_before_stream = table.notes["last_id_before_stream"]

    def process_batch(batch: MicroBatch) -> None:
        sightings = warehouse.table("new_plate_sightings", _SIGHTINGS_SPEC)
        if batch.is_in(sightings):
            return
        registry = warehouse.registry()
        batch_plates = checkpoint(
            calendar.cover(batch.rows)
            .groupBy(*key_columns)
            .agg(F.min("horodatage_lecture").alias("first_seen"))
        )
        plate_ids_df = (
            lookup_join(registry.read(), batch_plates, key_columns)
            .groupBy(*key_columns)
            .agg(F.min("id_plaque").alias("id_plaque"))
        )
        joined = checkpoint(batch_plates.frame.join(plate_ids_df, key_columns, "left"))
        unmatched = joined.narrow(joined.frame.where(F.col("id_plaque").isNull()))
        new_plates_df = number_rows(
            unmatched,
            "id_plaque",
            ["first_seen", *key_columns],
            after=last_key(registry),
        )
        # A replay finds these plates registered, so this append is idempotent without a batch ID.
        registry.stage_append(new_plates_df, clustered=True).commit()
        stream_plates_df = joined.frame.where(
            F.col("id_plaque") > last_id_before_stream
        ).unionByName(new_plates_df)
        batch.commit(sightings.stage_append(stream_plates_df))

    return start(
        warehouse, "new_plates", feeds.get_patrol_reads(records), process_batch, every
    )


def get_first_sightings(warehouse: Warehouse) -> DataFrame:
    """Return the plates registered by `register_new_plates`, with their earliest read so far."""
    return (
        warehouse.table("new_plate_sightings", _SIGHTINGS_SPEC)
        .read()
        .groupBy("id_projet", "plaque")
        .agg(
            F.min("first_seen").alias("first_seen"),
            F.min("id_plaque").alias("id_plaque"),
        )
    )


def _create_file_reader(spark: SparkSession) -> DataStreamReader:
    """Create a stream reader whose task count scales with batch size in bytes, not file count.

    By default Spark lists each file in a separate task and adds a 4 MB open cost to its size.
    For small files, the task reporting overhead then far exceeds the data itself.
    """
    cores = spark.sparkContext.defaultParallelism
    settings = {
        "spark.sql.files.openCostInBytes": "64k",
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(cores),
    }
    return clone_session(spark, settings).readStream
