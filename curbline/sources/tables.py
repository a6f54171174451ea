"""Versioned Parquet tables with atomic commits.

Spark writes each change to a new folder under `data/`. The change becomes visible when a small
numbered file under `commits/` lists that folder, so a job that fails before committing leaves the
table unchanged. Files are never modified or deleted, which gives readers snapshot isolation.
"""

import copy
import json
import uuid
from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from typing import Any, Literal

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from curbline import tuning
from curbline.functions.clock import utc_day
from curbline.operators.checks import require_unique
from curbline.operators.joins import can_broadcast, join_range_partitioned, lookup_join
from curbline.parallel import run_concurrently
from curbline.scratch import Measured, checkpoint, total_bytes
from curbline.session import TIMESTAMPS_WITH_STATISTICS, session_settings
from curbline.sources.files import Location, escape_glob

Grain = Literal["month", "day"]

_PARTITION_COLUMN = "period"
_DEFAULT_PARTITION = "all"
_STRUCT_BYTES = 16


@dataclass(frozen=True)
class TableSpec:
    """A table's schema and storage layout.

    Attributes:
        schema: The table's columns. NOT NULL constraints are enforced. If omitted, the schema is
            taken from the DataFrame being written.
        audit: Audit columns stored alongside the data and read only on request.
        date: Optional SQL expression for the date that partitions the table by `grain`.
        sort_by: Sort columns for each write, which enable data skipping via Parquet statistics.
        maxima: Integer SQL expressions whose maximum is recorded in each commit, so that a
            load need not scan the table for its last key or latest timestamp.
        times: Timestamp columns of a date-partitioned table whose min and max day are recorded per
            folder, so that reads filtered by day can prune folders.
    """

    schema: StructType | str | None = None
    audit: StructType = field(default_factory=StructType)
    date: str | None = None
    grain: Grain = "month"
    sort_by: Sequence[str] = ()
    maxima: Mapping[str, str] = field(default_factory=dict)
    times: Sequence[str] = ()


@dataclass(frozen=True)
class TableVersion:
    """The contents of a commit file. `revision` increases when rows are updated or deleted."""

    schema: dict[str, Any] | None = None
    folders: dict[str, list[str]] = field(default_factory=dict)
    maxima: dict[str, int] = field(default_factory=dict)
    notes: dict[str, Any] = field(default_factory=dict)
    days: dict[str, list[int]] = field(default_factory=dict)
    revision: int = 0


@dataclass(frozen=True)
class SourceLoad:
    """A numbered load from a `source` that never delivers the same record in two loads."""

    source: str
    number: int


@dataclass(frozen=True)
class Pending:
    """A staged change that has been written but not yet committed."""

    table: "Table"
    version: TableVersion
    rows: int = 0

    def preview(self) -> DataFrame:
        """Read the table with this change applied, for validation before committing."""
        return self.table.read(version=self.version)

    def noting(self, **notes: Any) -> "Pending":
        """Return a copy of this change with `notes` added to its commit metadata."""
        return replace(
            self, version=replace(self.version, notes={**self.version.notes, **notes})
        )

    def made_by(self, load: SourceLoad | None) -> "Pending":
        """Return this append with its data folder tagged with `load`, for `Table.apart_from`."""
        if load is None or not self.rows:
            return self
        batch_ids = _get_batch_ids(self.version)
        load_by_batch = self.version.notes.get(load.source, {})
        existing_tags = {
            batch: number
            for batch, number in load_by_batch.items()
            if batch in batch_ids
        }
        new_tags = dict.fromkeys(
            batch_ids - _get_batch_ids(self.table._version), load.number
        )
        return self.noting(**{load.source: existing_tags | new_tags})

    def commit(self, **notes: Any) -> int:
        """Commit the change with `notes` as metadata, and return its row count."""
        self.table.publish(replace(self.version, notes={**self.version.notes, **notes}))
        return self.rows


class Table:
    """A snapshot of a table as of when it was opened. Creates the table if it does not exist."""

    def __init__(self, spark: SparkSession, path: str, layout: TableSpec | None = None):
        self.spark = spark
        self.layout = layout or TableSpec()
        if isinstance(self.layout.schema, str):
            self.layout = replace(
                self.layout, schema=StructType.fromDDL(self.layout.schema)
            )
        self._root = Location(spark, path)
        self._commits = self._root / "commits"
        self.number = self._latest_number()
        if self.number:
            self._version = self._load(self.number)
        else:
            self._version = None
            self.publish(
                TableVersion(self.layout.schema and self.layout.schema.jsonValue())
            )

    @property
    def notes(self) -> Mapping[str, Any]:
        return self._version.notes

    @property
    def is_empty(self) -> bool:
        return not self._version.folders

    @property
    def revision(self) -> int:
        """The revision counter, which appends leave unchanged."""
        return self._version.revision

    def maximum(self, name: str) -> int | None:
        """Return the recorded maximum for one of the layout's `maxima`."""
        return self._version.maxima.get(name)

    def read(
        self,
        periods: Collection[str] | None = None,
        audit: bool = False,
        version: TableVersion | None = None,
        days: Iterable[int] | None = None,
    ) -> DataFrame:
        """Read the committed rows, optionally limited to the partitions in `periods`.

        If `days` (`utc_day` numbers) is given, prune folders whose `times` range covers none of them.
        """
        version = version or self._version
        if version.schema is None:
            raise LookupError(f"nothing has been written to {self._root.uri} yet")
        fields = StructType.fromJson(version.schema).fields
        schema = StructType(fields + (self.layout.audit.fields if audit else []))
        paths = [
            escape_glob(f"{self._root.uri}/{folder}")
            for period, folder in _prune_folders(version, days)
            if periods is None or period in periods
        ]
        if not paths:
            null_columns = (F.lit(None).cast(f.dataType).alias(f.name) for f in schema)
            return self.spark.range(1).select(*null_columns).limit(0)
        return self.spark.read.schema(schema).parquet(*paths)

    def apart_from(self, load: SourceLoad | None) -> "Table":
        """Return a read-only view of the folders that may already contain records from `load`.

        Folders appended by earlier loads of the same source are excluded. Folders written or
        rewritten by anything else are included, as are those from an earlier attempt at this load.
        """
        if load is None:
            return self
        earlier_batch_ids = {
            b for b, n in self.notes.get(load.source, {}).items() if n < load.number
        }
        folders = {
            period: remaining
            for period, paths in self._version.folders.items()
            if (
                remaining := [
                    path
                    for path in paths
                    if _get_batch_id(path) not in earlier_batch_ids
                ]
            )
        }
        view = copy.copy(self)
        # Commit 1 always exists, so resetting the number to 0 prevents publishing the view.
        view.number, view._version = 0, replace(self._version, folders=folders)
        return view

    def periods_reaching(self, days: Iterable[int]) -> set[str]:
        """Return the stored partitions whose `times` range covers any of these `utc_day` numbers."""
        return {period for period, _ in _prune_folders(self._version, days)}

    def periods_of(self, df: DataFrame) -> list[str]:
        """Return the distinct partition values of `df`; there is at most one per calendar day."""
        if not self.layout.date:
            return [_DEFAULT_PARTITION]
        return [period for (period,) in df.select(self._period()).distinct().collect()]

    def locate(self, df: DataFrame, **totals: Column) -> tuple[Measured, list[str]]:
        """Checkpoint `df`, computing its partition values and any `totals` in the same pass."""
        if not self.layout.date:
            return checkpoint(df, **totals), [_DEFAULT_PARTITION]
        checkpointed = checkpoint(df, periods=F.collect_set(self._period()), **totals)
        return checkpointed, list(checkpointed.totals["periods"])

    def is_clustered(self, df: DataFrame) -> bool:
        """Check whether `df` can be written to a date-partitioned table without a shuffle.

        Scans the dates in `df`. The rows must be balanced enough to use at least half the cores,
        and must produce at most twice as many files as sorted rows would.
        """
        task_periods_df = df.select(
            F.spark_partition_id().alias("task"),
            self._period().alias(_PARTITION_COLUMN),
        )
        task_stats_df = task_periods_df.groupBy("task").agg(
            F.count("*").alias("rows"),
            F.collect_set(_PARTITION_COLUMN).alias("periods"),
        )
        period_count = F.size(F.array_distinct(F.flatten(F.collect_set("periods"))))
        has_few_files = F.sum(F.size("periods")) <= 2 * (F.count("*") + period_count)
        is_balanced = F.max(
            "rows"
        ) * self.spark.sparkContext.defaultParallelism <= 2 * F.sum("rows")
        return bool(task_stats_df.agg(has_few_files & is_balanced).first()[0])

    def unchanged(self) -> Pending:
        """Return an empty change, which can be used for a metadata-only commit."""
        return Pending(self, self._version)

    def stage_append(self, df: DataFrame, clustered: bool = False) -> Pending:
        """Stage an append, skipping the shuffle if `df` is already `clustered` like the table."""
        return self._stage(df, self._version, clustered)

    def stage_overwrite(
        self,
        df: DataFrame,
        periods: Collection[str] | None = None,
        clustered: bool = False,
    ) -> Pending:
        """Stage an overwrite of the whole table, or only of the partitions in `periods`."""
        folders = self._version.folders
        retained = (
            {}
            if periods is None
            else {p: f for p, f in folders.items() if p not in periods}
        )
        base = replace(self._version, folders=retained, revision=self.revision + 1)
        return self._stage(
            df, replace(base, maxima={}) if periods is None else base, clustered
        )

    def stage_update(
        self,
        changes_df: DataFrame,
        key: str,
        columns: Sequence[str],
        within: Sequence[str] = (),
        derived: Mapping[str, Column] | None = None,
    ) -> Pending:
        """Stage an update of `columns` in rows that match `changes_df` on `key`, with no inserts.

        `changes_df` must include each row's stored partition date, so only affected partitions are
        read and rewritten. Small change sets are broadcast to avoid shuffling those partitions. If
        many changes fall in a few groups, pass the non-nullable grouping columns as `within` and
        include their stored values too. Rows in all other groups then skip the shuffle.

        The `derived` columns are updated in the same rows, but need not be included in
        `changes_df`. They are computed from a row's stored values and the `new_value` of its `columns`.
        """
        payload_bytes = total_bytes(
            changes_df.select(key, *columns).schema
        ) + _STRUCT_BYTES * F.count("*")
        checkpointed, periods = self.locate(changes_df, carried=payload_bytes)
        if not checkpointed.rows:
            return self.unchanged()
        assignments = {**{name: new_value(name) for name in columns}, **(derived or {})}

        def build_updated_rows() -> DataFrame:
            target_df = self.read(periods, audit=True)
            if can_broadcast(
                replace(checkpointed, bytes=checkpointed.totals["carried"])
            ):
                return _join_changes(
                    target_df,
                    F.broadcast(checkpointed.frame),
                    key,
                    columns,
                    assignments,
                )
            groups = (
                checkpoint(checkpointed.frame.select(*within).distinct())
                if within
                else None
            )
            if not groups or not can_broadcast(groups):
                return self._shuffled_update(
                    target_df, checkpointed.frame, key, columns, assignments
                )
            affected_df, unaffected_df = (
                lookup_join(target_df, groups, within, how)
                for how in ("left_semi", "left_anti")
            )
            updated_df = self._shuffled_update(
                affected_df, checkpointed.frame, key, columns, assignments
            )
            return unaffected_df.unionByName(updated_df)

        _, pending = run_concurrently(
            self.spark,
            lambda: require_unique(checkpointed.frame, [key]),
            lambda: self.stage_overwrite(build_updated_rows(), periods, clustered=True),
        )
        return replace(pending, rows=checkpointed.rows)

    def append(self, df: DataFrame, load: SourceLoad | None = None) -> int:
        return self.stage_append(df).made_by(load).commit()

    def overwrite(self, df: DataFrame) -> int:
        return self.stage_overwrite(df).commit()

    def compact(self) -> int:
        """Compact partitions fragmented by multiple appends, without changing their rows."""
        periods = [
            period
            for period, folders in self._version.folders.items()
            if len(folders) > 1
        ]
        if not periods:
            return 0
        pending = self.stage_overwrite(self.read(periods, audit=True), periods)
        return replace(
            pending, version=replace(pending.version, revision=self.revision)
        ).commit()

    def truncate(self) -> None:
        """Remove all rows and clear `notes`, keeping the schema."""
        self.publish(TableVersion(self._version.schema, revision=self.revision + 1))

    def restore(self, commit_number: int) -> None:
        """Roll the table's rows back to an earlier commit without copying data."""
        target_version = self._load(commit_number)
        if target_version.folders != self._version.folders:
            self.publish(
                replace(
                    target_version,
                    notes=self._version.notes,
                    revision=self.revision + 1,
                )
            )

    def unused_folders(self) -> list[str]:
        """List data folders not referenced by the current version (superseded or never committed)."""
        referenced = {
            path.split("/")[1]
            for paths in self._version.folders.values()
            for path in paths
        }
        data_dir = self._root / "data"
        return [
            f"{data_dir.uri}/{name}"
            for name in data_dir.names()
            if name not in referenced
        ]

    def publish(self, version: TableVersion) -> None:
        """Commit `version`.

        Raises FileExistsError if another writer has committed since this table was opened.
        """
        if version != self._version:
            self._commit_file(self.number + 1).create_text(json.dumps(asdict(version)))
            self.number, self._version = self.number + 1, version

    def _shuffled_update(
        self,
        target_df: DataFrame,
        changes_df: DataFrame,
        key: str,
        columns: Sequence[str],
        assignments: Mapping[str, Column],
    ) -> DataFrame:
        """Apply a change set of any size with a shuffle, preserving the table's clustering."""
        sort_columns = self.layout.sort_by
        if key in sort_columns and set(sort_columns) <= set(changes_df.columns) - set(
            columns
        ):
            keyed_df = changes_df.where(F.col(key).isNotNull()).select(
                *sort_columns, *columns
            )
            return _apply_updates(
                join_range_partitioned(target_df, keyed_df, sort_columns, "_new"),
                assignments,
            )
        updated_df = _join_changes(target_df, changes_df, key, columns, assignments)
        if sort_columns:
            return updated_df.repartitionByRange(*sort_columns)
        if self.layout.date:
            with_period_df = updated_df.withColumn(_PARTITION_COLUMN, self._period())
            return with_period_df.hint("rebalance", _PARTITION_COLUMN).drop(
                _PARTITION_COLUMN
            )
        return updated_df

    def _stage(self, df: DataFrame, base: TableVersion, clustered: bool) -> Pending:
        layout = self.layout
        schema = layout.schema or df.drop(*layout.audit.names).schema
        output_df = conform_to_schema(
            df, StructType(schema.fields + layout.audit.fields)
        )
        partition_columns = [_PARTITION_COLUMN] if layout.date else []
        if partition_columns:
            output_df = output_df.withColumn(_PARTITION_COLUMN, self._period())
        # Either shuffle splits large partitions across tasks and coalesces small ones.
        if layout.sort_by and not clustered:
            output_df = output_df.repartitionByRange(*layout.sort_by)
        elif partition_columns and not clustered:
            output_df = output_df.hint("rebalance", _PARTITION_COLUMN)
        observation = Observation()
        output_df = output_df.observe(observation, *self._tracked())
        if layout.sort_by:
            output_df = output_df.sortWithinPartitions(
                *partition_columns, *layout.sort_by
            )
        batch_dir = f"data/{uuid.uuid4().hex}"
        split_settings = (
            tuning.get_sort_split_settings(df.sparkSession)
            if layout.sort_by and clustered
            else {}
        )
        with session_settings(
            df.sparkSession, TIMESTAMPS_WITH_STATISTICS | split_settings
        ):
            output_df.write.partitionBy(*partition_columns).parquet(
                f"{self._root.uri}/{batch_dir}"
            )
        metrics = observation.get
        version = self._with_batch(
            replace(base, schema=schema.jsonValue()), batch_dir, metrics
        )
        return Pending(self, version, metrics["_rows"])

    def _tracked(self) -> list[Column]:
        """Return the metrics to observe during a write.

        The number of (partition, day) pairs collected is bounded by the date range.
        """
        maxima = (
            F.expr(f"max({sql})").alias(name)
            for name, sql in self.layout.maxima.items()
        )
        partition_days = (
            F.to_json(
                F.collect_set(F.struct(_PARTITION_COLUMN, utc_day(column).alias("day")))
            ).alias(column)
            for column in self.layout.times
        )
        return [F.count("*").alias("_rows"), *maxima, *partition_days]

    def _with_batch(
        self, base: TableVersion, batch_dir: str, metrics: Mapping[str, Any]
    ) -> TableVersion:
        days_by_period = defaultdict(list)
        for pair in (
            pair for column in self.layout.times for pair in json.loads(metrics[column])
        ):
            days_by_period[pair[_PARTITION_COLUMN]].append(pair["day"])
        folders = dict(base.folders)
        day_ranges = {
            f: base.days[f]
            for paths in folders.values()
            for f in paths
            if f in base.days
        }
        for period, folder in (
            self._written_folders(batch_dir) if metrics["_rows"] else ()
        ):
            folders[period] = [*folders.get(period, ()), folder]
            if days_by_period[period]:
                day_ranges[folder] = [
                    min(days_by_period[period]),
                    max(days_by_period[period]),
                ]
        maxima = dict(base.maxima)
        for name in self.layout.maxima:
            if (value := metrics[name]) is not None:
                maxima[name] = max(value, maxima.get(name, value))
        return replace(base, folders=folders, maxima=maxima, days=day_ranges)

    def _written_folders(self, batch_dir: str) -> list[tuple[str, str]]:
        if not self.layout.date:
            return [(_DEFAULT_PARTITION, batch_dir)]
        names = (self._root / batch_dir).names(f"{_PARTITION_COLUMN}=*")
        return [(name.partition("=")[2], f"{batch_dir}/{name}") for name in names]

    def _period(self) -> Column:
        day = F.expr(self.layout.date)
        return (F.trunc(day, "month") if self.layout.grain == "month" else day).cast(
            "string"
        )

    def _commit_file(self, commit_number: int) -> Location:
        return self._commits / f"{commit_number:010d}.json"

    def _load(self, commit_number: int) -> TableVersion:
        return TableVersion(**json.loads(self._commit_file(commit_number).read_text()))

    def _latest_number(self) -> int:
        """Find the latest commit by exponential search. Numbers are contiguous, so no listing is needed."""

        def is_missing(commit_number: int) -> bool:
            return not self._commit_file(commit_number).exists()

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return bisect_left(
            range(1, upper_bound), True, lo=upper_bound // 2, key=is_missing
        )


def new_value(column: str) -> Column:
    """Return the updated value of `column`, for use in an update's `derived` expressions."""
    return F.col("_new")[column]


def _join_changes(
    target_df: DataFrame,
    changes_df: DataFrame,
    key: str,
    columns: Sequence[str],
    assignments: Mapping[str, Column],
) -> DataFrame:
    new_values_df = changes_df.select(key, F.struct(*columns).alias("_new"))
    return _apply_updates(target_df.join(new_values_df, key, "left"), assignments)


def _apply_updates(df: DataFrame, assignments: Mapping[str, Column]) -> DataFrame:
    is_unmatched = F.col("_new").isNull()
    updates = {
        c: F.when(is_unmatched, F.col(f"`{c}`")).otherwise(new)
        for c, new in assignments.items()
    }
    return df.withColumns(updates).drop("_new")


def _get_batch_id(folder: str) -> str:
    """Return the ID of the batch that wrote `folder`, which is its directory name under `data/`."""
    return folder.split("/")[1]


def _get_batch_ids(version: TableVersion) -> set[str]:
    return {
        _get_batch_id(folder)
        for folders in version.folders.values()
        for folder in folders
    }


def _prune_folders(
    version: TableVersion, days: Iterable[int] | None
) -> list[tuple[str, str]]:
    """Return (partition, folder) pairs, skipping folders known to contain none of the `days`."""
    sorted_days = sorted(days or ())

    def may_contain_days(folder: str) -> bool:
        if days is None or folder not in version.days:
            return True
        min_day, max_day = version.days[folder]
        return bisect_left(sorted_days, min_day) < bisect_right(sorted_days, max_day)

    return [
        (p, f)
        for p, folders in version.folders.items()
        for f in folders
        if may_contain_days(f)
    ]


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast columns by name to match `schema`.

    Missing columns are filled with nulls. A null in a non-nullable column raises an error.
    """
    input_columns = set(df.columns)
    select_exprs = []
    for target_field in schema:
        quoted_name = f"`{target_field.name}`"
        source_expr = quoted_name if target_field.name in input_columns else "NULL"
        expr = f"CAST({source_expr} AS {target_field.dataType.simpleString()})"
        if not target_field.nullable:
            expr = f"coalesce({expr}, raise_error('required column {quoted_name} is null'))"
        select_exprs.append(f"{expr} AS {quoted_name}")
    return df.selectExpr(*select_exprs)
