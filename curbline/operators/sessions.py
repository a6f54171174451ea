"""Sessionize events per key using an inactivity gap."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from curbline.functions.clock import MICROS_PER_SECOND, micros_between
from curbline.operators.timeline import (
    Timeline,
    next_non_null,
    last_non_null,
    previous_non_null,
    remaining_max,
    row_number,
    running_sum,
)


def is_session_start(
    prev_time: Column | str, time_col: Column | str, gap_seconds: int
) -> Column:
    """Return true if there is no previous event or the gap since it exceeds `gap_seconds`."""
    return F.coalesce(
        micros_between(prev_time, time_col) > gap_seconds * MICROS_PER_SECOND,
        F.lit(True),
    )


def number_sessions(timeline: Timeline, output_col: str, gap_seconds: int) -> DataFrame:
    """Add the session number (`output_col`) and row number (`place`) within each group.

    The timeline's first sort column is used as the event time.
    """
    time_col = timeline.order[0]
    is_start = is_session_start("_before", time_col, gap_seconds).cast("int")
    with_previous = timeline.scan(
        place=row_number(), _before=previous_non_null(F.col(time_col))
    )
    numbered = with_previous.scan(**{output_col: running_sum(is_start)})
    return numbered.frame.withColumn(output_col, F.col(output_col).cast("int")).drop(
        "_before"
    )


def with_session_delta(
    timeline: Timeline, output_col: str, value: Column, gap_seconds: int
) -> DataFrame:
    """Add the change in `value`, which must be non-null, from each session's first to last row.

    Sessions are defined as in `number_sessions`. Avoids joining session aggregates back to rows.
    """
    time_col = F.col(timeline.order[0])
    is_start = is_session_start("_before", time_col, gap_seconds)
    row_scans = {
        "_place": row_number(),
        "_before": previous_non_null(time_col),
        "_prior": previous_non_null(value),
    }
    # A session ends on the row before the next session starts, or on the group's last row.
    boundary_scans = {
        "_first": last_non_null(F.when(is_start, value)),
        "_last": next_non_null(F.when(is_start, F.col("_prior"))),
        "_final": remaining_max(F.struct("_place", value.alias("value"))),
    }
    # Order by row number so that forward and backward scans break ties consistently.
    with_boundaries = (
        replace(timeline.scan(**row_scans), order=("_place",))
        .scan(**boundary_scans)
        .frame
    )
    delta = F.coalesce("_last", "_final.value") - F.col("_first")
    return with_boundaries.withColumn(output_col, delta).drop(
        *row_scans, *boundary_scans
    )


def aggregate_into_spans(
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    gap_seconds: int,
    *aggs: Column
) -> DataFrame:
    """Pre-aggregate events into spans (`start_time`, `end_time`) that each lie in one session.

    A span covers a key's events in one time bucket of `gap_seconds`, so the number of spans per
    key is bounded by the time range, regardless of the event count.
    """
    time_bucket = F.floor(F.unix_seconds(time_col) / gap_seconds).alias("_stretch")
    return (
        events.groupBy(*keys, time_bucket)
        .agg(
            F.min(time_col).alias("start_time"),
            F.max(time_col).alias("end_time"),
            *aggs
        )
        .drop("_stretch")
    )


def group_spans_by_session(
    spans: DataFrame, keys: Sequence[str], gap_seconds: int
) -> GroupedData:
    """Group `aggregate_into_spans` output or existing sessions by key and session `start_time`."""
    window = Window.partitionBy(*keys).orderBy("start_time", "end_time")
    prev_max_end = F.max("end_time").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    start_marker = F.when(
        is_session_start("_reached", "start_time", gap_seconds), F.col("start_time")
    )
    session_start = F.max(start_marker).over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    sessionized = spans.withColumn("_reached", prev_max_end).withColumn(
        "start_time", session_start
    )
    return sessionized.groupBy(*keys, "start_time")
