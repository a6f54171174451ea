"""Streaming jobs that maintain summary tables for the live feeds. Each takes raw feed records."""

from collections.abc import Callable
from datetime import timedelta
from functools import partial
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from curbline.functions import clock
from curbline.functions.fields import has_plate, is_infraction
from curbline.functions.points import has_fix
from curbline.functions.projection import located_on_plane
from curbline.operators.joins import join_many_to_many
from curbline.operators.laps import LAP_GAP_SECONDS, VEHICLE_SEGMENT_KEY
from curbline.operators.road_match import RoadIndex
from curbline.operators.sessions import aggregate_into_spans, group_spans_by_session
from curbline.schemas import FILE_ORDER
from curbline.scratch import checkpoint
from curbline.sources import feeds
from curbline.sources.tables import TableSpec, Pending, Table
from curbline.streaming.runner import MicroBatch, start
from curbline.warehouse import Warehouse

PAIR_WINDOW_SECONDS = 900

# Each table's schema and timestamp columns. The first timestamp's UTC date is the partition key.
_TABLES = {
    "distinct_reads": (
        """sk_d_vehicule string, horodatage_lecture timestamp, plaque string,
        latitude decimal(12,10), longitude decimal(12,10), ind_infraction int, date_lecture date""",
        "horodatage_lecture",
    ),
    "hourly_activity": (
        """sk_d_vehicule string, window_start timestamp, read_count bigint, infractions bigint,
        no_fix bigint, no_plate bigint""",
        "window_start",
    ),
    "live_laps": (
        """sk_d_vehicule string, segment bigint, horodatage_tour timestamp, end_time timestamp,
        read_count bigint, infractions bigint""",
        "horodatage_tour",
        "end_time",
    ),
    "vehicle_status": (
        """sk_d_vehicule string, read_count bigint, last_time timestamp, fix_time timestamp,
        latitude decimal(12,10), longitude decimal(12,10)""",
    ),
    "vendor_pairs": (
        """patrol_file string, patrol_line int, scan_file string, scan_line int, plaque string,
        patrol_time timestamp, scan_time timestamp""",
        "patrol_time",
    ),
    "pairable_reads": (
        "techno string, file_path string, line_no int, plaque string, horodatage_lecture timestamp",
        "horodatage_lecture",
    ),
}


def open_live_table(warehouse: Warehouse, name: str) -> Table:
    """Open one of the tables that these streams maintain.

    They are partitioned by day regardless of the warehouse's grain, so that a batch's cost scales
    with the number of days it affects.
    """
    schema, *time_columns = _TABLES[name]
    date_expr = (
        f"date_from_unix_date(int(floor(unix_seconds({time_columns[0]}) / 86400)))"
        if time_columns
        else None
    )
    return warehouse.table(
        name, TableSpec(schema, date=date_expr, grain="day", times=time_columns)
    )


def keep_distinct_reads(
    warehouse: Warehouse, records: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Deduplicate reads into `distinct_reads`, no matter how late a duplicate arrives."""
    return _start_table_stream(
        warehouse, "distinct_reads", records, _stage_new_reads, every
    )


def keep_hourly_activity(
    warehouse: Warehouse, records: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain `hourly_activity`: read and fault counts per vehicle over a one-hour sliding window."""
    return _start_table_stream(
        warehouse, "hourly_activity", records, _stage_activity, every
    )


def start_laps_stream(
    warehouse: Warehouse, records: DataFrame, roads: RoadIndex, every: str | None = None
) -> StreamingQuery:
    """Maintain `live_laps`. A late-arriving read may extend a stored lap or merge two laps."""
    return _start_table_stream(
        warehouse, "live_laps", records, partial(_stage_laps, roads), every
    )


def keep_vehicle_status(
    warehouse: Warehouse, records: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain `vehicle_status`: each vehicle's read count, latest read and last known position.

    State is bounded at one row per vehicle, so this job uses Spark's built-in stateful aggregation.
    """
    read_time = F.col("horodatage_lecture")
    gps_fix = F.struct(
        read_time.alias("fix_time"), *FILE_ORDER, "latitude", "longitude"
    )
    status_df = (
        feeds.get_patrol_reads(records)
        .groupBy("sk_d_vehicule")
        .agg(
            F.count("*").alias("read_count"),
            F.max(read_time).alias("last_time"),
            F.max(F.when(has_fix(), gps_fix)).alias("fix"),
        )
        .select("sk_d_vehicule", "read_count", "last_time", "fix.*")
        .drop(*FILE_ORDER)
    )

    def upsert(batch: MicroBatch) -> None:
        # A replayed batch has the same totals, and must be computed for Spark to rebuild its state.
        updates_df = checkpoint(batch.rows).frame
        table = open_live_table(warehouse, "vehicle_status")
        unchanged_df = table.read().join(updates_df, "sk_d_vehicule", "left_anti")
        table.overwrite(unchanged_df.unionByName(updates_df))

    return start(
        warehouse, "vehicle_status", status_df, upsert, every, output_mode="update"
    )


def start_vendor_pairs_stream(
    warehouse: Warehouse,
    patrol_df: DataFrame,
    scan_df: DataFrame,
    every: str | None = None,
) -> StreamingQuery:
    """Write patrol and scan reads of the same plate at most 15 minutes apart to `vendor_pairs`.

    Reads are buffered in `pairable_reads`, and a pair is written when its second read arrives.
    """
    columns = ["techno", *FILE_ORDER, "plaque", "horodatage_lecture"]
    reads = feeds.get_patrol_reads(patrol_df).unionByName(
        feeds.get_scan_reads(scan_df), allowMissingColumns=True
    )
    read_time = F.col("horodatage_lecture")
    tolerance = timedelta(seconds=PAIR_WINDOW_SECONDS)
    window_bounds = F.explode(
        F.array(read_time - tolerance, read_time + tolerance)
    ).alias("horodatage_lecture")

    def process_batch(batch: MicroBatch) -> None:
        buffer_table = open_live_table(warehouse, "pairable_reads")
        if batch.is_in(buffer_table):
            return
        new_df = checkpoint(batch.rows).frame
        pairs_table = open_live_table(warehouse, "vendor_pairs")
        if not batch.is_in(pairs_table):
            buffered_df = buffer_table.read(
                buffer_table.periods_of(new_df.select(window_bounds))
            )
            batch.commit(pairs_table.stage_append(_find_new_pairs(buffered_df, new_df)))
        batch.commit(buffer_table.stage_append(new_df))

    return start(
        warehouse,
        "vendor_pairs",
        reads.where(has_plate()).select(*columns),
        process_batch,
        every,
    )


def _start_table_stream(
    warehouse: Warehouse,
    name: str,
    records: DataFrame,
    stage_batch: Callable[[Table, DataFrame], Pending],
    every: str | None,
) -> StreamingQuery:
    """Apply `stage_batch` to each batch of patrol reads and commit to table `name` exactly once."""

    def process_batch(batch: MicroBatch) -> None:
        table = open_live_table(warehouse, name)
        if not batch.is_in(table):
            batch.commit(stage_batch(table, batch.rows))

    return start(warehouse, name, feeds.get_patrol_reads(records), process_batch, every)


def _stage_new_reads(table: Table, reads: DataFrame) -> Pending:
    columns = table.layout.schema.names
    distinct_reads, periods = table.locate(reads.select(*columns).distinct())
    return table.stage_append(
        distinct_reads.frame.join(table.read(periods), columns, "left_anti")
    )


def _stage_activity(table: Table, reads: DataFrame) -> Pending:
    counts = {
        "read_count": F.count("*"),
        "infractions": F.count_if(is_infraction()),
        "no_fix": F.count_if(~has_fix()),
        "no_plate": F.count_if(~has_plate()),
    }
    increments, periods = table.locate(
        reads.groupBy(
            "sk_d_vehicule", F.window("horodatage_lecture", "1 hour", "15 minutes")
        )
        .agg(*(count.alias(name) for name, count in counts.items()))
        .selectExpr("sk_d_vehicule", "window.start AS window_start", *counts)
    )
    totals_df = (
        table.read(periods)
        .unionByName(increments.frame)
        .groupBy("sk_d_vehicule", "window_start")
        .agg(*(F.sum(name).alias(name) for name in counts))
    )
    return table.stage_overwrite(totals_df, periods)


def _stage_laps(roads: RoadIndex, table: Table, reads: DataFrame) -> Pending:
    """Merge a batch into the partitions that contain laps within the session gap of its reads."""
    spans_df = aggregate_into_spans(
        roads.nearest(located_on_plane(reads), FILE_ORDER),
        VEHICLE_SEGMENT_KEY,
        "horodatage_lecture",
        LAP_GAP_SECONDS,
        F.count("*").alias("read_count"),
        F.count_if(is_infraction()).alias("infractions"),
    )
    gap = timedelta(seconds=LAP_GAP_SECONDS)
    start_time = F.col("horodatage_tour")
    end_time = F.col("end_time")
    new_spans = checkpoint(
        spans_df.withColumnRenamed("start_time", "horodatage_tour"),
        days=F.concat(
            *(
                F.collect_set(clock.utc_day(time))
                for time in (start_time - gap, end_time + gap)
            )
        ),
    )
    periods = table.periods_reaching(new_spans.totals["days"])
    all_spans_df = (
        table.read(periods)
        .unionByName(new_spans.frame)
        .withColumn("start_time", start_time)
    )
    laps_df = group_spans_by_session(
        all_spans_df, VEHICLE_SEGMENT_KEY, LAP_GAP_SECONDS
    ).agg(
        F.min(start_time).alias("horodatage_tour"),
        F.max(end_time).alias("end_time"),
        F.sum("read_count").alias("read_count"),
        F.sum("infractions").alias("infractions"),
    )
    return table.stage_overwrite(laps_df, periods)


def _find_new_pairs(buffered_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the patrol/scan pairs that include at least one read from `new_df`."""
    is_patrol = F.col("techno") == feeds.PATROL.name
    read_struct = F.expr(
        "struct(file_path AS file, line_no AS line, horodatage_lecture AS time)"
    )

    def get_time_bucket(offset_seconds: int) -> Column:
        return F.floor(
            (F.unix_seconds("horodatage_lecture") + offset_seconds)
            / (2 * PAIR_WINDOW_SECONDS)
        )

    # Exclude new scan reads from the candidates so that two new reads are paired only once.
    candidates_df = buffered_df.unionByName(new_df.where(is_patrol)).select(
        "plaque",
        get_time_bucket(0).alias("slot"),
        is_patrol.alias("partner_is_patrol"),
        read_struct.alias("partner"),
    )
    probe_df = new_df.select(
        "plaque",
        F.explode(
            F.array(
                get_time_bucket(-PAIR_WINDOW_SECONDS),
                get_time_bucket(PAIR_WINDOW_SECONDS),
            )
        ).alias("slot"),
        (~is_patrol).alias("partner_is_patrol"),
        read_struct.alias("seeker"),
    )
    output_fields = product(("patrol", "scan"), ("file", "line", "time"))
    return (
        join_many_to_many(
            candidates_df, probe_df, ["plaque", "slot", "partner_is_patrol"]
        )
        .where(
            F.abs(clock.seconds_between("partner.time", "seeker.time"))
            <= PAIR_WINDOW_SECONDS
        )
        .selectExpr(
            "plaque",
            "if(partner_is_patrol, partner, seeker) AS patrol",
            "if(partner_is_patrol, seeker, partner) AS scan",
        )
        .selectExpr(
            "plaque",
            *(f"{feed}.{field} AS {feed}_{field}" for feed, field in output_fields),
        )
    )
