"""Read CSV files from vendor drop folders, where each file has its own header.

Spark's CSV reader binds columns by position and does not number records, so the files are read as
text. Large files are still split across tasks. A first pass keeps only the first two lines of each
file. Line numbers are then derived from per-split line counts, without shuffling the records.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from curbline.functions.clock import normalize_time_string
from curbline.functions.fields import evaluate_once, null_if_empty
from curbline.operators.joins import lookup_join
from curbline.scratch import Measured, checkpoint
from curbline.sources.files import Location, decode_path, read_lines

Reader = DataFrameReader | DataStreamReader

# Raw record column names, mapped to each vendor's CSV headers.
PATROL_HEADERS = {
    "timestamp_utc": "TimestampUtc",
    "timestamp_local": "TimestampLocal",
    "patroller_id": "PatrollerId",
    "infraction": "Infraction",
    "latitude": "Latitude",
    "longitude": "Longitude",
    "license_plate": "LicensePlate",
    "license_plate_state": "LicensePlateState",
}
SCAN_HEADERS = {
    "time_seen": "TIME_SEEN",
    "scan_side": "SCAN_SIDE",
    "latitude": "LATITUDE",
    "longitude": "LONGITUDE",
    "plate": "PLATE",
}
_TIME_FIELDS = ("timestamp_utc", "timestamp_local", "time_seen")

# A quoted field, with quotes escaped by doubling. If unterminated, it runs to the end of the line.
_QUOTED_FIELD_PATTERN = r'"((?:[^"]++|"")*+)"?'


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """List each CSV file's `file_path`, `bytes` and `modified_at` without opening it."""
    return _load_csv_files(
        spark.read.format("binaryFile"), Location(spark, folder)
    ).select(
        decode_path(F.col("_metadata.file_name")).alias("file_path"),
        F.col("length").alias("bytes"),
        F.col("modificationTime").alias("modified_at"),
    )


def read_records(
    spark: SparkSession,
    folder: str,
    headers: Mapping[str, str],
    time_format: str | None = None,
) -> DataFrame:
    """Read every `*.csv` directly in `folder` as `file_path`, `line_no` and string columns."""
    return (
        CsvFiles.of(folder_lines(spark, folder), headers, time_format).records().frame
    )


def folder_lines(
    spark: SparkSession, folder: str, only: Sequence[str] | None = None
) -> DataFrame:
    """Read the folder's CSV lines. The `only` name filter applies just to files in `list_files`."""
    location = Location(spark, folder)
    lines_df = read_csv_lines(spark.read, location, only)
    if names := list_unsupported_names(location):
        lines_df = lines_df.union(
            read_lines_with_unsupported_names(spark, location, names)
        )
    return lines_df


def read_csv_lines(
    reader: Reader, folder: Location, only: Sequence[str] | None = None
) -> DataFrame:
    """Read non-empty lines, tagged with file and split, from the CSV files Spark can open."""
    text_df = _load_csv_files(
        reader.format("text").option("lineSep", "\n"), folder, only
    )
    return _select_non_empty_lines(
        text_df, "_metadata.file_name", "_metadata.file_block_start"
    )


def list_unsupported_names(folder: Location) -> list[str]:
    """List the CSV files that `read_csv_lines` and `list_files` skip.

    Spark ignores file names that start with `_` or `.`, and cannot open those containing a colon.
    """
    return folder.names("{[_.]*,*:*,}.csv")


def read_lines_with_unsupported_names(
    spark: SparkSession, folder: Location, names: Sequence[str]
) -> DataFrame:
    return _select_non_empty_lines(
        read_lines(spark, folder.uri, names), "replace(file, '%', '%25')", "0L"
    )


@dataclass(frozen=True)
class CsvFiles:
    """CSV lines from `read_csv_lines`, with only each file's header and first record parsed.

    Attributes:
        heads: One row per file: `file`, `file_path`, column indices (`places`) and `first` record.
        time_format: The vendor's timestamp pattern, if it differs from the standard format.
    """

    lines: DataFrame
    heads: Measured
    columns: Sequence[str]
    time_format: str | None

    @classmethod
    def of(
        cls,
        lines: DataFrame,
        headers: Mapping[str, str],
        time_format: str | None = None,
    ) -> "CsvFiles":
        window = Window.partitionBy("file").orderBy("split", "line_id")
        first_lines_df = (
            _with_line_ids(lines)
            .withColumn("rank", F.row_number().over(window))
            .where("rank <= 2")
        )
        header, first_record = (
            F.expr(f"max(line) FILTER (WHERE rank = {n})") for n in (1, 2)
        )
        indices = (
            F.array_position("header", name).cast("int") - 1
            for name in headers.values()
        )
        heads_df = (
            first_lines_df.groupBy("file")
            .agg(_fields(header).alias("header"), _fields(first_record).alias("fields"))
            .withColumns(
                {"file_path": decode_path(F.col("file")), "places": F.array(*indices)}
            )
            .withColumn("first", F.struct(*_align_fields(list(headers), time_format)))
        )
        return cls(
            lines,
            checkpoint(heads_df.drop("header", "fields")),
            list(headers),
            time_format,
        )

    def where(self, condition: Column) -> "CsvFiles":
        """Filter to the files whose row in `heads` satisfies `condition`."""
        return replace(self, heads=self.heads.narrow(self.heads.frame.where(condition)))

    def records(
        self, parse: Callable[[DataFrame], DataFrame] = lambda df: df
    ) -> Measured:
        """Return the records, with columns resolved by each file's header and numbered from 1.

        Fields are kept as raw strings. Empty fields, fields missing from a short line and columns
        absent from a file are null. Only the output of `parse` is checkpointed. `parse` must keep
        every row with its `file_path` and `line_no`, which is still a struct at that stage.
        """
        layouts = self.heads.narrow(self.heads.frame.drop("first"))
        lines_df = lookup_join(
            _with_line_ids(self.lines),
            layouts,
            ["file"],
            spread_by=["split", "line_id"],
        )
        fields_df = evaluate_once(lines_df, fields=_fields(F.col("line")))
        position = F.struct("split", "line_id").alias("line_no")
        checkpointed = checkpoint(
            parse(
                fields_df.select(
                    "file_path",
                    position,
                    *_align_fields(self.columns, self.time_format),
                )
            )
        )

        records_df = checkpointed.frame.select("*", "line_no.*")
        split_keys = ["file_path", "split"]
        cumulative_lines = F.sum("lines").over(
            Window.partitionBy("file_path").orderBy("split")
        )
        offsets_df = (
            records_df.groupBy(*split_keys)
            .agg(F.count("*").alias("lines"), F.max("line_id").alias("last_id"))
            .select(
                *split_keys, (cumulative_lines - 1 - F.col("last_id")).alias("shift")
            )
        )
        return checkpointed.narrow(
            lookup_join(records_df, offsets_df, split_keys, spread_by=["line_id"])
            .withColumn("line_no", (F.col("line_id") + F.col("shift")).cast("int"))
            .where("line_no > 0")
            .select(*checkpointed.frame.columns)
        )


def _with_line_ids(lines_df: DataFrame) -> DataFrame:
    """Add line IDs that are consecutive within a split, but only stable once checkpointed."""
    return lines_df.withColumn("line_id", F.monotonically_increasing_id())


def _align_fields(columns: Sequence[str], time_format: str | None) -> list[Column]:
    def extract_field(index: int, name: str) -> Column:
        text = null_if_empty(F.get("fields", F.col("places")[index]))
        return (
            normalize_time_string(text, time_format)
            if time_format and name in _TIME_FIELDS
            else text
        )

    return [
        extract_field(index, name).alias(name) for index, name in enumerate(columns)
    ]


def _load_csv_files(
    reader: Reader, folder: Location, only: Sequence[str] | None = None
) -> DataFrame:
    paths = (
        folder.literal if only is None else [(folder / name).literal for name in only]
    )
    # Recursive lookup is enabled only to disable partition discovery on subdirectories.
    files_df = reader.options(pathGlobFilter="*.csv", recursiveFileLookup=True).load(
        paths
    )
    depth = F.regexp_count("_metadata.file_path", F.lit("/+"))
    is_direct_child = depth == F.regexp_count(F.lit(f"{folder.uri}/"), F.lit("/+"))
    return files_df.where(is_direct_child & ~F.col("_metadata.file_name").contains(":"))


def _select_non_empty_lines(
    text_df: DataFrame, encoded_name: str, split_start: str
) -> DataFrame:
    line_expr = r"if(endswith(value, '\r'), left(value, length(value) - 1), value)"
    return text_df.selectExpr(
        f"{encoded_name} AS file", f"{split_start} AS split", f"{line_expr} AS line"
    ).where("line != ''")


def _fields(line: Column) -> Column:
    tokens = F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(f",((?:{_QUOTED_FIELD_PATTERN})?[^,]*)")
    )
    return F.when(line.contains('"'), F.transform(tokens, _unquote)).otherwise(
        F.split(line, ",")
    )


def _unquote(piece: Column) -> Column:
    unescaped = F.replace(
        F.regexp_extract(piece, f"^{_QUOTED_FIELD_PATTERN}", 1), F.lit('""'), F.lit('"')
    )
    suffix = F.regexp_replace(piece, f"^{_QUOTED_FIELD_PATTERN}", "")
    return F.when(piece.startswith('"'), F.concat(unescaped, suffix)).otherwise(piece)
