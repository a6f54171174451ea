"""An input dataset with a temporary warehouse and output folders for the jobs that run on it."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbline import scratch
from curbline.operators.roads import normalize_road_columns
from curbline.schemas import FILE_ORDER
from curbline.sources import dataset
from curbline.sources.files import write_documents
from curbline.warehouse import Warehouse, last_key


class Workspace:
    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def table(self, name: str) -> DataFrame:
        return dataset.load(self.spark, self.data_dir, name)

    @property
    def reads(self) -> DataFrame:
        return self.table("plate_reads")

    @property
    def spread_reads(self) -> DataFrame:
        """Plate reads, repartitioned if needed so per-row geometry operations use all cores."""
        return dataset.load_repartitioned(
            self.spark, self.data_dir, "plate_reads", "sk_f_lect"
        )

    def feed(self, name: str) -> DataFrame:
        """Load a vendor's raw records, repartitioned if needed so parsing uses all cores."""
        return dataset.load_repartitioned(self.spark, self.data_dir, name, *FILE_ORDER)

    @property
    def roads(self) -> DataFrame:
        return normalize_road_columns(self.table("road_segments"))

    @property
    def requests(self) -> DataFrame:
        return self.table("study_requests")

    @property
    def registry(self) -> DataFrame:
        return self.table("plate_registry")

    @cached_property
    def root(self) -> str:
        return scratch.create_folder(self.spark, "workspace")

    @cached_property
    def warehouse(self) -> Warehouse:
        return Warehouse(self.spark, self.folder("warehouse"))

    def folder(self, name: str) -> str:
        return f"{self.root}/{name}"

    def copy_reads(self) -> int:
        """Append the dataset's reads to the warehouse fact table and return its last key."""
        table = self.warehouse.reads()
        table.stage_append(
            self.reads, clustered=table.is_clustered(self.reads)
        ).commit()
        return last_key(table)

    def copy_registry(self) -> None:
        self.warehouse.registry().append(self.registry)

    def drop_files(self, files_df: DataFrame | None = None) -> str:
        """Write `files_df` (default: all vendor files) to the drop folder and return its path."""
        files_df = self.table("feed_files") if files_df is None else files_df
        write_documents(
            files_df, self.folder("drop"), F.col("file_path"), F.col("csv_text")
        )
        return self.folder("drop")

    def loaded_reads(self, after_key: int = 0) -> DataFrame:
        """Return warehouse reads with a key greater than `after_key`, including audit columns."""
        return (
            self.warehouse.reads()
            .read(audit=True)
            .where(F.col("sk_f_lect") > after_key)
        )
