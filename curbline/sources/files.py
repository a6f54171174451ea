"""Path utilities for the cluster's file system, and text file I/O on executors."""

import copy
import io
import posixpath
import re
import uuid
from collections.abc import Iterator, Sequence
from functools import partial

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curbline import tuning

_CHUNK_BYTES = 1 << 20


class Location:
    """A file or directory, accessed through the same Hadoop FileSystem API as Spark's readers."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._make_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        hadoop_path = self._make_path(path)
        self._system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.uri: str = self._system.makeQualified(hadoop_path).toString()

    def __truediv__(self, child: str) -> "Location":
        return self._at(f"{self.uri}/{child}")

    @property
    def literal(self) -> str:
        return escape_glob(self.uri)

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._system.getContentSummary(self._path).getLength()

    def file_count(self) -> int:
        return self._system.getContentSummary(self._path).getFileCount()

    def names(self, pattern: str = "*") -> list[str]:
        """Return the sorted names of the directory entries that match a glob pattern."""
        if not self.exists():
            return []
        glob_filter = getattr(self._jvm, "org.apache.hadoop.fs.GlobFilter")(pattern)
        return sorted(
            entry.getPath().getName()
            for entry in self._system.listStatus(self._path, glob_filter)
        )

    def make(self) -> None:
        self._system.mkdirs(self._path)

    def make_temporary(self) -> None:
        """Create a new directory that is deleted when the application exits."""
        if self.exists():
            raise FileExistsError(self.uri)
        self.make()
        self._system.deleteOnExit(self._path)

    def discard(self) -> None:
        """Recursively delete a scratch directory created by this application."""
        self._system.delete(self._path, True)

    def read_text(self) -> str:
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Atomically create a small text file. The path must not already exist."""
        temp_file = self._at(f"{posixpath.dirname(self.uri)}/_draft-{uuid.uuid4().hex}")
        stream = self._system.create(temp_file._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_file.move_to(self)

    def move_to(self, target: "Location") -> None:
        """Rename to a path that does not exist yet, creating its parent directories."""
        if target.exists():
            raise FileExistsError(target.uri)
        self._system.mkdirs(target._path.getParent())
        if not self._system.rename(self._path, target._path):
            raise OSError(f"cannot move {self.uri} to {target.uri}")

    @property
    def _path(self):
        return self._make_path(self.uri)

    def _at(self, uri: str) -> "Location":
        location = copy.copy(self)
        location.uri = uri
        return location


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def sanitize_relative_path(relative_path: str) -> str:
    """Sanitize an untrusted relative path to prevent directory traversal."""
    parts = relative_path.replace("\0", "%00").split("/")
    return "/".join(f"%{part}" if part in ("", ".", "..") else part for part in parts)


def decode_path(encoded_path: Column) -> Column:
    """Decode a percent-encoded input file path as reported by Spark."""
    return F.url_decode(F.replace(encoded_path, F.lit("+"), F.lit("%2B")))


def write_documents(df: DataFrame, folder: str, path: Column, text: Column) -> None:
    """Write each row's `text` to its own UTF-8 file at `path` under `folder`, on the executors."""
    root = Location(df.sparkSession, folder)
    root.make()
    files_df = df.select(path.alias("path"), text.cast("binary").alias("content"))
    file_counts_df = files_df.mapInArrow(partial(_write_files, root.uri), "files long")
    file_counts_df.write.format("noop").mode("append").save()


def read_lines(spark: SparkSession, folder: str, names: Sequence[str]) -> DataFrame:
    """Read files whose names Spark does not support, as one (`file`, `value`) row per line."""
    num_partitions = min(len(names), tuning.get_max_splits(spark))
    files_df = spark.createDataFrame(pa.table({"file": names})).repartition(
        num_partitions
    )
    return files_df.mapInArrow(
        partial(_read_lines, folder), "file string, value string"
    )


def _read_lines(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, root = get_task_file_system(folder)
    for name in (name for batch in batches for name in batch["file"].to_pylist()):
        stream = fs.open_input_stream(f"{root}/{name}")
        with io.TextIOWrapper(
            stream, "utf-8-sig", errors="replace", newline="\n"
        ) as reader:
            while lines := [
                line.removesuffix("\n") for line in reader.readlines(_CHUNK_BYTES)
            ]:
                yield pa.record_batch({"file": [name] * len(lines), "value": lines})


def get_task_file_system(folder: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Return a PyArrow file system for use in a task, and the path of `folder` within it."""
    if folder.startswith("file:"):
        return pyarrow.fs.LocalFileSystem(), folder.removeprefix("file:")
    return pyarrow.fs.FileSystem.from_uri(re.sub("^s3a:", "s3:", folder))


def _write_files(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, root = get_task_file_system(folder)
    for batch in batches:
        for path, content in zip(
            batch["path"].to_pylist(), batch["content"], strict=True
        ):
            target = f"{root}/{sanitize_relative_path(path)}"
            fs.create_dir(posixpath.dirname(target))
            # Write to a temp file so a retried task never leaves a partial file at the target.
            temp_path = f"{posixpath.dirname(target)}/_draft-{uuid.uuid4().hex}"
            with fs.open_output_stream(temp_path) as stream:
                stream.write(content.as_buffer())
            fs.move(temp_path, target)
        yield pa.record_batch({"files": [batch.num_rows]})
