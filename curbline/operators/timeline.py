"""Skew-tolerant window functions for groups that may be too large for one task.

A standard window sends a whole group, such as all reads of the busiest vehicle, to a single task.
A `Timeline` instead range-partitions the rows into slices of similar size, regardless of group
boundaries, and applies a standard window to each. The few groups that cross a slice boundary are
then merged with partial aggregates from their other slices; each slice produces at most two.

Slice assignment is deterministic, so recomputing a lost task gives the same result.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Row, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from curbline import tuning
from curbline.functions.arrays import search_sorted_right
from curbline.operators.joins import broadcast_if_small
from curbline.scratch import Measured, checkpoint, checkpoint_partitioned

_SLICE = "_slice"
_SLICES_PER_TASK = 8
_SAMPLES_PER_SLICE = 32


@dataclass(frozen=True)
class Scan:
    """A cumulative aggregate over the rows preceding (or following) each row in a group.

    Attributes:
        fold: Window aggregate of the values; must also work on per-slice partial aggregates.
        summarize: Computes one slice's partial aggregate from its values and their sort key.
        merge: Combines the within-slice result with that of the other slices; either may be null.
        inclusive: Whether the window frame includes the current row.
    """

    value: Column
    fold: Callable[[Column], Column]
    summarize: Callable[[Column, Column], Column]
    merge: Callable[[Column, Column], Column]
    inclusive: bool = True
    backwards: bool = False


def running_sum(value: Column) -> Scan:
    return Scan(
        value,
        F.sum,
        lambda v, _: F.sum(v),
        lambda a, b: F.zeroifnull(a) + F.zeroifnull(b),
    )


def row_number() -> Scan:
    """Number the rows of each group consecutively from 1, as a bigint."""
    return running_sum(F.lit(1))


def running_min(value: Column) -> Scan:
    return Scan(value, F.min, lambda v, _: F.min(v), F.least)


def remaining_max(value: Column) -> Scan:
    """Scan for the maximum value from the current row to the end of its group."""
    return Scan(value, F.max, lambda v, _: F.max(v), F.greatest, backwards=True)


def last_non_null(value: Column) -> Scan:
    """Scan for the last non-null value up to and including the current row (forward fill)."""
    return _nearest_non_null(value, F.max_by)


def previous_non_null(value: Column) -> Scan:
    """Scan for the last non-null value before the current row."""
    return replace(last_non_null(value), inclusive=False)


def next_non_null(value: Column) -> Scan:
    """Scan for the first non-null value after the current row."""
    return replace(_nearest_non_null(value, F.min_by), inclusive=False, backwards=True)


def _nearest_non_null(
    value: Column, agg_func: Callable[[Column, Column], Column]
) -> Scan:
    return Scan(
        value,
        lambda v: F.last(v, ignorenulls=True),
        lambda v, order: agg_func(v, F.when(v.isNotNull(), order)),
        F.coalesce,
    )


@dataclass(frozen=True)
class Timeline:
    """Rows grouped by the columns `by` and sorted by `order` within each group."""

    sliced: DataFrame
    by: tuple[str, ...]
    order: tuple[str, ...]
    straddles_cut: Column | None
    shuffled: bool = False

    @classmethod
    def of(
        cls, source: DataFrame | Measured, by: Sequence[str], order: Sequence[str]
    ) -> "Timeline":
        """Split `source` into slices; `by` and `order` must form a non-null, unique key.

        The input is read several times, so pass a checkpoint if it is expensive to compute.
        """
        df = source.frame if isinstance(source, Measured) else source
        row_count = source.rows if isinstance(source, Measured) else source.count()
        unsliced = cls(df, tuple(by), tuple(order), straddles_cut=None)
        if row_count <= tuning.task_rows(df.sparkSession):
            return unsliced

        sort_key = _sort_key(df, [*by, *order])
        group_hash = f"xxhash64({', '.join(by) or 0})"
        keys_df = df.select(sort_key.alias("key"), F.expr(group_hash).alias("hash"))
        boundaries = _sample_slice_boundaries(keys_df, row_count)
        if not boundaries:
            return unsliced
        keys, hashes = zip(*boundaries, strict=True)
        key_type = keys_df.schema["key"].dataType
        boundary_keys = F.from_json(F.lit(f"[{','.join(keys)}]"), ArrayType(key_type))
        return replace(
            unsliced,
            sliced=df.withColumn(
                _SLICE, search_sorted_right(boundary_keys, len(keys), sort_key)
            ),
            straddles_cut=F.expr(
                f"{group_hash} IN ({', '.join(f'{h}L' for h in set(hashes))})"
            ),
        )

    @property
    def frame(self) -> DataFrame:
        return self.sliced.drop(_SLICE)

    def map(self, add_columns: Callable[[DataFrame], DataFrame]) -> "Timeline":
        """Add expensive columns after slicing, so boundary sampling does not compute them."""
        return replace(self, sliced=add_columns(self.sliced))

    def scan(self, **scans: Scan) -> "Timeline":
        """Add one column per scan. Chained calls reuse the first call's shuffle."""
        if self.straddles_cut is None:
            columns = {n: self._fold(scan, self.by) for n, scan in scans.items()}
            return replace(self, sliced=self.sliced.withColumns(columns))

        if self.shuffled:
            # Checkpoint earlier scans: both the partial aggregates and the window below read them.
            checkpointed = checkpoint_partitioned(self.sliced)
            return replace(self, sliced=checkpointed, shuffled=False).scan(**scans)

        slice_keys = [*self.by, _SLICE]
        carry_in = broadcast_if_small(checkpoint(self._carried(scans)))
        local_aggs = {
            f"_within_{n}": self._fold(scan, slice_keys) for n, scan in scans.items()
        }
        merged_aggs = {
            n: scan.merge(F.col(f"_within_{n}"), F.col(f"_carried_{n}"))
            for n, scan in scans.items()
        }
        scanned = (
            self.sliced.withColumns(local_aggs)
            .join(carry_in, slice_keys, "left")
            .withColumns(merged_aggs)
        )
        scanned = scanned.drop(*local_aggs, *(f"_carried_{n}" for n in scans))
        return replace(self, sliced=scanned, shuffled=True)

    def _fold(self, scan: Scan, partition_cols: Sequence[str]) -> Column:
        window = _preceding_window(
            partition_cols, self.order, scan.backwards, scan.inclusive
        )
        return scan.fold(scan.value).over(window)

    def _carried(self, scans: dict[str, Scan]) -> DataFrame:
        """For each slice of a split group, aggregate the group's preceding slices in scan order."""
        order = F.struct(*self.order)
        partial_aggs = (
            self.sliced.where(self.straddles_cut)
            .groupBy(*self.by, _SLICE)
            .agg(
                *(
                    s.summarize(s.value, order).alias(f"_summary_{n}")
                    for n, s in scans.items()
                )
            )
        )
        carry_in_cols = (
            scan.fold(F.col(f"_summary_{name}"))
            .over(_preceding_window(self.by, [_SLICE], scan.backwards, inclusive=False))
            .alias(f"_carried_{name}")
            for name, scan in scans.items()
        )
        return partial_aggs.select(*self.by, _SLICE, *carry_in_cols)


def number_rows(
    source: DataFrame | Measured,
    output_col: str,
    order: Sequence[str],
    by: Sequence[str] = (),
    after: int = 0,
) -> DataFrame:
    """Number rows consecutively in `order`, starting at `after + 1` within each `by` group."""
    numbered = Timeline.of(source, by, order).scan(_number=row_number()).frame
    return numbered.withColumn(output_col, F.col("_number") + after).drop("_number")


def _preceding_window(
    partition_cols: Sequence[str],
    order: Sequence[str],
    backwards: bool,
    inclusive: bool,
) -> WindowSpec:
    direction = F.desc if backwards else F.asc
    # An unpartitioned window is safe here: it covers one task's rows, or one row per slice.
    window = Window.partitionBy(*partition_cols).orderBy(*map(direction, order))
    return window.rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1)


def _sort_key(df: DataFrame, columns: Sequence[str]) -> Column:
    """Pack the columns into a struct that preserves sort order and round-trips through JSON."""
    encoders = {"timestamp": F.unix_micros, "date": F.unix_date}
    dtypes = dict(df.dtypes)
    return F.struct(
        *(encoders.get(dtypes[name], F.col)(name).alias(name) for name in columns)
    )


def _sample_slice_boundaries(keys_df: DataFrame, row_count: int) -> list[Row]:
    """Sample evenly spaced boundaries, one per slice, as (JSON sort key, group hash) rows."""
    spark = keys_df.sparkSession
    # Slices are hash-partitioned across tasks, so use several per task to balance the load.
    target_slices = math.ceil(_SLICES_PER_TASK * row_count / tuning.task_rows(spark))
    num_slices = min(target_slices, tuning.get_max_splits(spark))
    return (
        keys_df.sample(min(1.0, _SAMPLES_PER_SLICE * num_slices / row_count), seed=0)
        .agg(F.sort_array(F.collect_list(F.struct("key", "hash"))).alias("sorted"))
        .selectExpr(
            f"inline(filter(sorted, (_, i) -> (i + 1) % {_SAMPLES_PER_SLICE} = 0))"
        )
        .select(F.to_json("key"), "hash")
        .collect()
    )
