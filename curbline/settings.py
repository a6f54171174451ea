"""Deployment settings (folders, tables, studies and corrections), loaded from a TOML file."""

import logging
import tomllib
from collections.abc import Mapping, Sequence
from dataclasses import astuple, dataclass, field
from datetime import date
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from curbline.plans.corrections import SideSwap
from curbline.plans.matching import Period
from curbline.sources import dataset
from curbline.sources.database import Database
from curbline.sources.tables import Grain
from curbline.warehouse import Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class StudyRequest:
    """A request for plate origins. A project's requests are issued in `request_id` order."""

    request_id: int
    id_projet: int
    no_demande: str
    dates_collecte: Sequence[tuple[date, date]]
    project_path: str

    def __post_init__(self) -> None:
        for start_date, end_date in self.dates_collecte:
            if start_date > end_date:
                log.warning(
                    "request %s: %s to %s runs backwards and covers nothing",
                    self.request_id,
                    start_date,
                    end_date,
                )


@dataclass(frozen=True)
class Settings:
    """What the scheduled run does, and where. `examples/settings.toml` explains each entry."""

    warehouse: str
    partition_by: Grain = "month"
    tables: Mapping[str, str] = field(default_factory=dict)
    load_reads: bool = True
    patrol_folder: str | None = None
    scan_folder: str | None = None
    patrol_time_format: str | None = None
    scan_time_format: str | None = None
    skip_old_files: bool = True
    request_plates: bool = False
    export_root: str | None = None
    studies: Sequence[StudyRequest] = ()
    side_swaps: Sequence[SideSwap] = ()
    database: Database | None = None

    def __post_init__(self) -> None:
        if self.partition_by not in ("month", "day"):
            raise ValueError(
                f"partition_by is 'month' or 'day', not {self.partition_by!r}"
            )
        if self.request_plates:
            self.required("export_root")

    @classmethod
    def from_toml(cls, path: str | Path) -> "Settings":
        config = tomllib.loads(Path(path).read_text(encoding="utf-8"))
        config["studies"] = [
            StudyRequest(**study) for study in config.get("studies", ())
        ]
        config["side_swaps"] = [
            SideSwap(
                swap["vehicle"], Period.local(str(swap["after"]), str(swap["before"]))
            )
            for swap in config.get("side_swaps", ())
        ]
        if "database" in config:
            config["database"] = Database(**config["database"])
        return cls(**config)

    def required(self, name: str) -> Any:
        """Return an optional setting that the current job requires, raising if it is unset."""
        if not (value := getattr(self, name)):
            raise ValueError(f"this job needs the setting {name}")
        return value

    def open_warehouse(self, spark: SparkSession) -> Warehouse:
        return Warehouse(spark, self.warehouse, self.partition_by, self.tables)

    def requests(self, spark: SparkSession) -> DataFrame:
        """Return the configured study requests as a DataFrame."""
        return spark.createDataFrame(
            map(astuple, self.studies), dataset.TABLES["study_requests"]
        )
