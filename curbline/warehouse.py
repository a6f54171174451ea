"""Locations and storage layouts of the warehouse tables."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import SparkSession

from curbline import schemas
from curbline.sources.feeds import PATROL, SCAN, Vendor
from curbline.sources.journal import JOURNAL
from curbline.sources.tables import Grain, TableSpec, Table

# Fact table metadata key that records the side corrections already applied to its reads.
FINISHED_CORRECTIONS = "finished_corrections"


@dataclass(frozen=True)
class Warehouse:
    """Tables under a shared root directory. Each accessor opens the latest committed version.

    Attributes:
        grain: Whether date-partitioned tables use monthly or daily partitions. Updates rewrite
            whole partitions, so choose `day` once a day's reads fill a few files. It cannot be
            changed after the warehouse is created.
        folders: Directory name overrides under `root`, keyed by table name.
    """

    spark: SparkSession
    root: str
    grain: Grain = "month"
    folders: Mapping[str, str] = field(default_factory=dict)

    def table(self, name: str, spec: TableSpec | None = None) -> Table:
        return Table(self.spark, f"{self.root}/{self.folders.get(name, name)}", spec)

    def reads(self) -> Table:
        """Return the fact table, which tracks its maximum key and each vendor's high watermark."""
        watermark_exprs = {
            vendor.feed: f"if(techno = '{vendor.name}', unix_micros(horodatage_lecture), NULL)"
            for vendor in (PATROL, SCAN)
        }
        spec = TableSpec(
            schemas.READS,
            audit=schemas.READS_AUDIT,
            date="date_lecture",
            grain=self.grain,
            sort_by=["date_lecture", "sk_f_lect"],
            maxima={"key": "sk_f_lect", **watermark_exprs},
            times=["horodatage_lecture"],
        )
        return self.table("reads", spec)

    def registry(self) -> Table:
        """Return the table of plates registered for each project and where their owners live."""
        spec = TableSpec(
            schemas.REGISTRY,
            audit=schemas.REGISTRY_AUDIT,
            sort_by=["id_projet", "id_plaque"],
            maxima={"key": "id_plaque"},
        )
        return self.table("registry", spec)

    def roads(self) -> Table:
        return self.table("roads")

    def matched_reads(self) -> Table:
        spec = TableSpec(audit=schemas.MATCHED_READS_AUDIT, sort_by=["sk_f_lect"])
        return self.table("matched_reads", spec)

    def quarantine(self) -> Table:
        """Return the table of feed records rejected from the fact table."""
        return self.table("quarantine")

    def files_read(self, vendor: Vendor) -> Table:
        """Return the journal of files ingested from a vendor's drop folder."""
        return self.table(f"{vendor.feed}_files", JOURNAL)

    def stream_progress(self, name: str) -> str:
        """Return the checkpoint location of a streaming job."""
        return f"{self.root}/_progress/{name}"


def last_key(table: Table) -> int:
    """Return the table's maximum key, floored at 0. New keys start after this value."""
    return max(table.maximum("key") or 0, 0)
