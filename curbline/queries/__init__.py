"""Entry points for every job and report, as functions of `(spark, data_dir)`.

`data_dir` contains the input tables of `curbline.sources.dataset` and is treated as read-only. A
job that writes uses its own copy in a new warehouse under the shared scratch folder, and returns
what it wrote. These functions are therefore a safe way to test a job, or its failure recovery, on
an extract of real data.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from curbline.queries import corrections, parking, quality, roads, streams, studies

Query = Callable[[SparkSession, str], DataFrame]


def get_catalogue() -> dict[str, Query]:
    """Return the public query functions of this package's modules, keyed by name."""
    return {
        name: function
        for module in (studies, roads, corrections, quality, parking, streams)
        for name, function in vars(module).items()
        if inspect.isfunction(function) and function.__module__ == module.__name__
        if not name.startswith("_")
    }
