"""Joins from a large, possibly skewed table to a lookup table of any size."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from curbline import tuning
from curbline.functions.fields import unique_column_name
from curbline.scratch import Measured, checkpoint

_SAMPLES_PER_TASK = 200


def can_broadcast(table: Measured, max_broadcast_bytes: float = math.inf) -> bool:
    return table.bytes <= min(
        max_broadcast_bytes, tuning.get_broadcast_threshold(table.frame.sparkSession)
    )


def broadcast_if_small(table: Measured) -> DataFrame:
    """Add a broadcast hint if the table is within the size limit. For joins without key skew."""
    return F.broadcast(table.frame) if can_broadcast(table) else table.frame


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame | Measured,
    on: Sequence[str],
    how: str = "inner",
    spread_by: Sequence[str] | None = None,
    max_broadcast_bytes: float = math.inf,
) -> DataFrame:
    """Join `facts` to `lookup`, handling skewed join keys in `facts`.

    The lookup table is measured and broadcast if it is small, which avoids shuffling the facts.
    Otherwise each skewed key is salted across several tasks, with its lookup rows replicated to
    each. If no key is skewed, a lookup table already partitioned by `on` is not reshuffled.

    Args:
        how: `inner`, `left`, `left_semi` or `left_anti`.
        spread_by: Columns hashed to compute the salt, which should distinguish facts with the
            same join key. Defaults to all columns.
        max_broadcast_bytes: A broadcast size limit that is stricter than the session's.
    """
    measured = lookup if isinstance(lookup, Measured) else checkpoint(lookup)
    on = list(on)
    if can_broadcast(measured, max_broadcast_bytes):
        return facts.join(F.broadcast(measured.frame), on, how)

    skewed_keys = _find_skewed_keys(facts, on)
    if not skewed_keys.rows:
        return facts.join(measured.frame.hint("merge"), on, how)
    salt_col = unique_column_name(facts, "salt")
    salted, replicated = _salt_skewed_keys(
        facts, measured.frame, skewed_keys.frame, salt_col, spread_by
    )
    return salted.join(replicated.hint("merge"), [*on, salt_col], how).drop(salt_col)


def join_many_to_many(
    left: DataFrame, right: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Inner join two DataFrames whose keys may be skewed on either or both sides.

    Unless `right` is small enough to broadcast, skewed keys are salted on both sides to form a grid
    of tasks, each joining one bucket of left rows to one bucket of right rows.
    """
    measured, on = checkpoint(right), list(on)
    right = measured.frame
    if can_broadcast(measured):
        return left.join(F.broadcast(right), on)
    left_skewed_keys = _find_skewed_keys(left, on).frame
    right_skewed_keys = _find_skewed_keys(right, on).frame
    left, right = _salt_skewed_keys(left, right, left_skewed_keys, "_row")
    right, left = _salt_skewed_keys(right, left, right_skewed_keys, "_column")
    return left.join(right.hint("merge"), [*on, "_row", "_column"]).drop(
        "_row", "_column"
    )


def join_range_partitioned(
    left: DataFrame | Measured,
    right: DataFrame,
    range_cols: Sequence[str],
    output_col: str,
) -> DataFrame:
    """Left join and range-partition by `range_cols`, using one shuffle instead of two.

    `right` must have at most one row per key, with nulls treated as equal. Its other columns are
    added as the struct `output_col`, which is null for unmatched rows.
    """
    df, row_count = (
        (left.frame, left.rows) if isinstance(left, Measured) else (left, left.count())
    )
    packed = right.select(
        *range_cols, F.struct(*right.drop(*range_cols).columns).alias("_extra")
    )
    return (
        df.unionByName(packed, allowMissingColumns=True)
        .repartitionByRange(
            tuning.compute_task_count(df.sparkSession, row_count), *range_cols
        )
        .withColumn(
            output_col,
            F.first("_extra", ignorenulls=True).over(Window.partitionBy(*range_cols)),
        )
        .where("_extra IS NULL")
        .drop("_extra")
    )


def _salt_skewed_keys(
    df: DataFrame,
    other_df: DataFrame,
    skewed_keys: DataFrame,
    salt_col: str,
    spread_by: Sequence[str] | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Salt the skewed keys in `df` and replicate matching `other_df` rows for each salt value."""
    on = skewed_keys.drop("_ways").columns
    splits_col = unique_column_name(df, "ways")
    key_splits = F.broadcast(skewed_keys.toDF(*on, splits_col))
    num_splits = F.coalesce(splits_col, F.lit(1))
    # Use a hash rather than a random number so the salt is deterministic across task retries.
    row_salt = F.pmod(F.xxhash64(*(spread_by or df.columns)), num_splits)
    all_salts = F.explode(F.sequence(F.lit(0).cast("long"), num_splits - 1))
    return (
        df.join(key_splits, on, "left").withColumn(salt_col, row_salt).drop(splits_col),
        other_df.join(key_splits, on, "left")
        .withColumn(salt_col, all_salts)
        .drop(splits_col),
    )


def _find_skewed_keys(facts: DataFrame, on: list[str]) -> Measured:
    """Return the keys estimated to exceed one task's row target, with their split count `_ways`.

    A key outside the `n` most frequent has less than `1/n` of the rows, so the result can be
    limited to as many keys as there are useful splits, which keeps it small enough to broadcast.
    """
    spark = facts.sparkSession
    max_splits = tuning.get_max_splits(spark)
    rows_per_task = tuning.task_rows(spark)
    fraction = min(1.0, _SAMPLES_PER_TASK / rows_per_task)
    estimated_tasks = F.ceil(F.count("*") / (fraction * rows_per_task))
    skewed_keys = (
        facts.select(*on)
        .sample(fraction, seed=0)
        .groupBy(*on)
        .agg(estimated_tasks.alias("_ways"))
        .where("_ways > 1")
        .orderBy(F.desc("_ways"))
        .limit(max_splits)
    )
    return checkpoint(
        skewed_keys.withColumn("_ways", F.least("_ways", F.lit(max_splits)))
    )
