"""Readers for a corpus dataset, stored as a directory with one `<table>.parquet` per table."""

from pyspark.sql import DataFrame, SparkSession

from curbline.sources.files import Location, escape_glob

_SMALL_INPUT_BYTES = 64 * 1024
_SPLIT_BYTES = 16 * 1024 * 1024


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table: `doc_id`, `text`, `lang`, `source` and `n_chars`."""
    return _load(spark, data_dir, "documents", "doc_id")


def pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the pages table: `page_id`, `url` and `html`."""
    return _load(spark, data_dir, "pages", "page_id")


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the benchmark table: `item_id`, `text` and optionally `answer`."""
    return _load(spark, data_dir, "benchmark", "item_id")


def _load(
    spark: SparkSession, data_dir: str, table: str, partition_key: str
) -> DataFrame:
    """Read a table, repartitioning it if it is a single file that would leave most cores idle."""
    path = f"{data_dir}/{table}.parquet"
    df = spark.read.parquet(escape_glob(path))
    parallelism = spark.sparkContext.defaultParallelism
    is_medium_sized = (
        _SMALL_INPUT_BYTES < Location(spark, path).size() / parallelism < _SPLIT_BYTES
    )
    return (
        df.repartition(parallelism, partition_key)
        if is_medium_sized and len(df.inputFiles()) == 1
        else df
    )
