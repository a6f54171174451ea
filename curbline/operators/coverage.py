"""Match reads to the studies whose collection date ranges cover them.

Both bounds are inclusive. A range with a null bound or a start after its end matches nothing,
and overlapping ranges never duplicate a read.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbline.operators.joins import lookup_join
from curbline.scratch import Measured, checkpoint

BY_REQUEST = ("request_id", "id_projet")
BY_PROJECT = ("id_projet",)

_BLOCK_DAYS = 32
_IS_COVERED = "array_contains(_days, unix_date(date_lecture))"
_MAX_PUSHDOWN_TERMS = 16


@dataclass(frozen=True)
class StudyCalendar:
    """The days covered by each request or project, bucketed into blocks of about a month.

    Bucketing turns the range join into an equi-join and keeps even a range ending in 9999 small.
    """

    blocks: Measured
    by: Sequence[str]

    @classmethod
    def of(cls, requests: DataFrame, by: Sequence[str] = BY_REQUEST) -> "StudyCalendar":
        start_sql = f"greatest(first, _block * {_BLOCK_DAYS})"
        end_sql = f"least(last, (_block + 1) * {_BLOCK_DAYS} - 1)"
        blocks_df = (
            requests.select(*by, F.inline("dates_collecte"))
            .where("date_from <= date_to")
            .selectExpr(
                *by, "unix_date(date_from) AS first", "unix_date(date_to) AS last"
            )
            .selectExpr(
                "*",
                f"explode(sequence({_date_block_sql('first')}, {_date_block_sql('last')})) AS _block",
            )
            .groupBy(*by, "_block")
            .agg(
                F.expr(
                    f"array_distinct(flatten(collect_set(sequence({start_sql}, {end_sql})))) AS _days"
                ),
                F.expr("array(min(first), max(last)) AS bounds"),
            )
        )
        checkpointed = checkpoint(blocks_df, ranges=F.collect_set("bounds"))
        return cls(checkpointed.narrow(checkpointed.frame.drop("bounds")), by)

    def cover(self, df: DataFrame) -> DataFrame:
        """Join each row to every request or project that covers its `date_lecture`."""
        # The join alone is correct; pushing down literal ranges lets the scan skip files and row groups.
        candidates_df = _with_date_block(
            df.where(_date_range_filter_sql(self.blocks.totals["ranges"]))
        )
        return (
            lookup_join(candidates_df, self.blocks, ["_block"])
            .where(_IS_COVERED)
            .drop("_block", "_days")
        )

    def flag(self, df: DataFrame, flag_column: str) -> DataFrame:
        """Add a boolean column indicating whether each row's own request or project covers its date."""
        joined_df = lookup_join(
            _with_date_block(df), self.blocks, [*self.by, "_block"], "left"
        )
        return joined_df.selectExpr(
            *df.columns, f"{_IS_COVERED} IS TRUE AS {flag_column}"
        )


def join_covering_requests(
    df: DataFrame, requests: DataFrame, by: Sequence[str] = BY_REQUEST
) -> DataFrame:
    """Join each row of `df` to every request or project that covers its date."""
    return StudyCalendar.of(requests, by).cover(df)


def _date_block_sql(day_sql: str) -> str:
    return f"int(floor({day_sql} / {_BLOCK_DAYS}))"


def _with_date_block(df: DataFrame) -> DataFrame:
    return df.selectExpr("*", f"{_date_block_sql('unix_date(date_lecture)')} AS _block")


def _date_range_filter_sql(ranges: Sequence[Sequence[int]]) -> str:
    """Build a SQL predicate matching a superset of the ranges, with few enough terms for pushdown."""
    sorted_ranges = sorted(map(tuple, ranges))
    group_size = max(1, math.ceil(len(sorted_ranges) / _MAX_PUSHDOWN_TERMS))
    terms = (
        f"date_lecture >= date_from_unix_date({group[0][0]})"
        f" AND date_lecture <= date_from_unix_date({max(last for _, last in group)})"
        for group in (
            sorted_ranges[start : start + group_size]
            for start in range(0, len(sorted_ranges), group_size)
        )
    )
    return " OR ".join(terms) or "false"
