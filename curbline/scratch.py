"""Fault-tolerant storage for intermediate results that must survive executor loss.

All data is written to the shared directory configured by `spark.checkpoint.dir`.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
    VariantType,
)

from curbline.session import session_settings
from curbline.sources.files import Location

CHECKPOINT_DIR = "spark.checkpoint.dir"

_scoped_checkpoints: ContextVar[list[DataFrame]] = ContextVar("checkpoints")
# (application ID, directory) pairs that have passed the shared storage check.
_verified_shared_roots: set[tuple[str, str]] = set()


@dataclass(frozen=True)
class Measured:
    """A DataFrame with its row count, estimated in-memory size and any requested aggregates."""

    frame: DataFrame
    rows: int
    bytes: int
    totals: dict[str, Any]

    def narrow(self, frame: DataFrame) -> "Measured":
        """Wrap a filter or projection of this DataFrame, reusing its size as an upper bound."""
        return replace(self, frame=frame)


def runs_on_one_machine(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shared_root(spark: SparkSession) -> str:
    """Return the scratch directory, which must be set and shared except in local mode."""
    sc = spark.sparkContext
    current_dir = sc.getCheckpointDir()
    root = spark.conf.get(CHECKPOINT_DIR, None) or current_dir
    if not root:
        if not runs_on_one_machine(spark):
            raise ValueError(
                f"set {CHECKPOINT_DIR} to a folder that all executors can reach"
            )
        root = tempfile.mkdtemp(prefix="curbline-")
    if (
        not runs_on_one_machine(spark)
        and (sc.applicationId, root) not in _verified_shared_roots
    ):
        _require_shared_storage(spark, root)
        _verified_shared_roots.add((sc.applicationId, root))
    if not current_dir:
        sc.setCheckpointDir(root)
    return root


def create_folder(spark: SparkSession, label: str) -> str:
    """Create a unique shared directory that is deleted when the application exits."""
    folder = Location(spark, get_shared_root(spark)) / f"{label}-{uuid.uuid4().hex}"
    folder.make_temporary()
    return folder.uri


def checkpoint(
    frame: DataFrame, *, partitioned: bool = False, **totals: Column
) -> Measured:
    """Materialize a DataFrame, truncate its lineage and collect its metrics in a single pass.

    Set `partitioned` to preserve its partitioning; see `checkpoint_partitioned`.
    """
    observed_df, observation = _observe(frame, totals)
    stored_df = (
        checkpoint_partitioned(observed_df)
        if partitioned
        else _materialize(observed_df)
    )
    return _to_measured(stored_df, observation.get)


def checkpoint_partitioned(frame: DataFrame) -> DataFrame:
    """Checkpoint with partitioning preserved, so a window on the same keys avoids a shuffle."""
    # Adaptive plans do not expose their output partitioning, so plan this DataFrame with AQE off.
    with session_settings(frame.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        frame._jdf.queryExecution().executedPlan()
    return _materialize(frame)


def total_bytes(schema: StructType) -> Column:
    """Return an aggregate that estimates the in-memory size of only the columns in `schema`."""
    row_bytes = " + ".join(
        _bytes_sql(_quote_identifier(f.name), f.dataType) for f in schema
    )
    return F.expr(f"coalesce(sum({row_bytes}), 0)")


def measure(frame: DataFrame, **totals: Column) -> Measured:
    """Collect metrics without materializing the DataFrame. Use when it is cheap to recompute."""
    return _to_measured(
        frame, frame.agg(*_build_metrics(frame, totals)).first().asDict()
    )


def measure_during(
    action: Callable[[DataFrame], Any], frame: DataFrame, **totals: Column
) -> Measured:
    """Collect metrics during `action`, such as a write, which must make one full pass."""
    observed_df, observation = _observe(frame, totals)
    action(observed_df)
    return _to_measured(frame, observation.get)


@contextmanager
def releasing_checkpoints() -> Iterator[None]:
    """On exit, delete checkpoints created in this context, regardless of Spark's own cleanup."""
    token = _scoped_checkpoints.set(checkpoints := [])
    try:
        yield
    finally:
        _scoped_checkpoints.reset(token)
        for stored_df in checkpoints:
            folder = (
                stored_df._jdf.queryExecution()
                .analyzed()
                .rdd()
                .getCheckpointFile()
                .get()
            )
            Location(stored_df.sparkSession, folder).discard()


def spill(frame: DataFrame, **totals: Column) -> Measured:
    """Like `checkpoint`, but write the DataFrame to Parquet and read it back.

    This gives the optimizer fresh statistics. Iterative self-joins need them, because a
    checkpoint inherits its plan's size estimate, which would be squared on every iteration.
    """
    return _spill_to(create_folder(frame.sparkSession, "spill"), frame, totals)


@contextmanager
def spilled(frame: DataFrame) -> Iterator[DataFrame]:
    """Like `spill`, but delete the files on exit. Use for large, short-lived results."""
    folder = create_folder(frame.sparkSession, "spill")
    try:
        yield _spill_to(folder, frame, {}).frame
    finally:
        Location(frame.sparkSession, folder).discard()


def _require_shared_storage(spark: SparkSession, root: str) -> None:
    """Raise if `root` is a `file:` directory that is not shared by all nodes.

    Spark reports such writes as successful, but each part file stays on its executor's local disk.
    """
    probe_dir = Location(spark, root) / f"probe-{uuid.uuid4().hex}"
    if not probe_dir.uri.startswith("file:"):
        return
    num_tasks = spark.sparkContext.defaultParallelism
    parts_dir = probe_dir / "parts"
    probe_dir.make_temporary()
    spark.range(num_tasks, numPartitions=num_tasks).write.parquet(parts_dir.uri)
    num_visible_files = len(parts_dir.names("part-*"))
    probe_dir.discard()
    if num_visible_files < num_tasks:
        raise ValueError(
            f"{CHECKPOINT_DIR} is {root}, which the executors do not share"
        )


def _spill_to(folder: str, frame: DataFrame, totals: dict[str, Column]) -> Measured:
    spark = frame.sparkSession
    target = Location(spark, folder) / "rows"
    observed_df, observation = _observe(frame, totals)
    observed_df.write.parquet(target.uri)
    return _to_measured(
        spark.read.schema(frame.schema).parquet(target.literal), observation.get
    )


def _materialize(frame: DataFrame) -> DataFrame:
    get_shared_root(frame.sparkSession)
    stored_df = frame.checkpoint()
    _scoped_checkpoints.get([]).append(stored_df)
    return stored_df


def _observe(
    frame: DataFrame, totals: dict[str, Column]
) -> tuple[DataFrame, Observation]:
    observation = Observation()
    return frame.observe(observation, *_build_metrics(frame, totals)), observation


def _build_metrics(frame: DataFrame, totals: dict[str, Column]) -> list[Column]:
    return [
        F.expr("count(1) AS _rows"),
        total_bytes(frame.schema).alias("_bytes"),
        *(agg_expr.alias(name) for name, agg_expr in totals.items()),
    ]


def _to_measured(frame: DataFrame, metrics: dict[str, Any]) -> Measured:
    totals = dict(metrics)
    return Measured(frame, totals.pop("_rows"), totals.pop("_bytes"), totals)


def _quote_identifier(name: str) -> str:
    return f"`{name.replace('`', '``')}`"


def _bytes_sql(value: str, data_type: DataType) -> str:
    """Build SQL to estimate a value's size: a fixed size per field plus variable-length data."""
    if isinstance(data_type, StringType | BinaryType):
        return f"(16L + coalesce(octet_length({value}), 0))"
    if isinstance(data_type, VariantType | MapType):
        return _bytes_sql(f"to_json({value})", StringType())
    if isinstance(data_type, StructType):
        sizes = (
            _bytes_sql(f"{value}.{_quote_identifier(f.name)}", f.dataType)
            for f in data_type
        )
        return f"(16L + {' + '.join(sizes)})"
    if isinstance(data_type, ArrayType):
        item_size = _bytes_sql("item", data_type.elementType)
        if "item" in item_size:
            return f"(16L + coalesce(aggregate({value}, 0L, (total, item) -> total + {item_size}), 0))"
        return f"(16L + {item_size} * coalesce(array_size({value}), 0))"
    return "8L"
