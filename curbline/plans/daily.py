"""Daily pipeline: ingest new vendor reads, then run the plate requests."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from curbline.plans import ingest
from curbline.plans.requests import run_requests
from curbline.settings import Settings

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RunReport:
    loaded_reads: int
    registered_plates: int


def run(
    spark: SparkSession, settings: Settings, requests: DataFrame | None = None
) -> RunReport:
    """Run the jobs enabled in `settings`. If given, `requests` overrides the configured studies.

    Each job commits before the next starts. If a request fails, the reads stay loaded and the
    registry is unchanged, so the run can be retried without loading duplicates.
    """
    warehouse = settings.open_warehouse(spark)
    loaded_count = registered_count = 0
    if settings.load_reads and settings.patrol_folder:
        loaded_count += ingest.ingest_drop_folder(
            warehouse,
            settings.patrol_folder,
            settings.skip_old_files,
            settings.patrol_time_format,
        )
    if settings.load_reads and settings.scan_folder:
        loaded_count += ingest.ingest_scan_folder(
            warehouse, settings.scan_folder, settings.scan_time_format
        )
    log.info("loaded %d reads", loaded_count)
    if settings.request_plates:
        requests = settings.requests(spark) if requests is None else requests
        registered_count = run_requests(
            warehouse, warehouse.reads().read(), requests, settings.export_root
        )
        log.info("registered %d plates", registered_count)
    return RunReport(loaded_count, registered_count)
