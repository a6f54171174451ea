"""Split each vehicle's time-ordered reads into traces at inactivity gaps."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbline.operators.sessions import is_session_start
from curbline.operators.timeline import (
    Scan,
    Timeline,
    last_non_null,
    previous_non_null,
    row_number,
)
from curbline.schemas import READ_ORDER
from curbline.scratch import Measured, checkpoint

TRACE_GAP_SECONDS = 120


def split_into_traces(
    reads: DataFrame | Measured, gap_seconds: int = TRACE_GAP_SECONDS, **scans: Scan
) -> Measured:
    """Add `trace_id` (the key of the trace's first read) and the zero-based `position` in it.

    Additional per-vehicle `scans` reuse the same sort. The result's `longest` metric is the
    number of reads in the longest trace.
    """
    is_start = is_session_start("_before", "horodatage_lecture", gap_seconds)
    scanned = (
        Timeline.of(reads, ["sk_d_vehicule"], READ_ORDER)
        .scan(
            _number=row_number(),
            _before=previous_non_null(F.col("horodatage_lecture")),
            **scans
        )
        .scan(_first=last_non_null(F.when(is_start, F.struct("sk_f_lect", "_number"))))
    )
    traces = scanned.frame.selectExpr(
        "* EXCEPT (_number, _before, _first)",
        "_first.sk_f_lect AS trace_id",
        "_number - _first._number AS position",
    )
    return checkpoint(traces, longest=F.zeroifnull(F.max("position") + 1))
