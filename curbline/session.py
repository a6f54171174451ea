"""SparkSession creation, recommended settings and temporary config overrides."""

import threading
from collections.abc import Iterator, Mapping
from contextlib import contextmanager, suppress

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

# The default INT96 encoding has no statistics, so time filters could not skip row groups.
TIMESTAMPS_WITH_STATISTICS = {
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"
}

RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    **TIMESTAMPS_WITH_STATISTICS,
    # The jobs share more generated classes than fit in the default 100-entry codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

# Maps (session, config key) to the original value, followed by each active context's override.
_overrides: dict[tuple[SparkSession, str], dict[object, str | None]] = {}
_overrides_lock = threading.Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. `master` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName("curbline")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


def clone_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Clone `spark` with `settings` applied, for sources that outlive a temporary override."""
    session = spark.newSession()
    initial_conf = session.conf.getAll
    for key, value in {**spark.conf.getAll, **settings}.items():
        if initial_conf.get(key) != value:
            # SparkContext settings cannot be set on a session, which inherits them anyway.
            with suppress(AnalysisException):
                session.conf.set(key, value)
    return session


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit.

    Contexts may overlap across threads. Concurrent threads see each other's overrides, so only
    use this for settings that do not affect results.
    """
    token = object()
    with _overrides_lock:
        for key, value in settings.items():
            _overrides.setdefault((spark, key), {None: spark.conf.get(key, None)})[
                token
            ] = value
            spark.conf.set(key, value)
    try:
        yield
    finally:
        with _overrides_lock:
            for key in settings:
                _remove_override(spark, key, token)


def _remove_override(spark: SparkSession, key: str, token: object) -> None:
    values = _overrides[spark, key]
    del values[token]
    *earlier_values, value = values.values()
    if not earlier_values:
        del _overrides[spark, key]
    if value is None:
        spark.conf.unset(key)
    else:
        spark.conf.set(key, value)
