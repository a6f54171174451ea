"""The command line. Each command is a function of the session, the settings and its arguments."""

import argparse
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from curbline.plans import copies, corrections, daily, ingest, requests, roads
from curbline.queries import get_catalogue
from curbline.session import build_session
from curbline.settings import Settings
from curbline.sources import drop_folder, exports, geojson
from curbline.streaming.ingest import ingest_drop_folder

log = logging.getLogger(__name__)

# Of two road files that hold the same segment, the later in this order counts.
_FILE_SORT_COLUMNS = ("modified_at", "file_name")


def run(spark: SparkSession, settings: Settings, _: Namespace) -> None:
    """Load new reads and issue plate requests, as the settings switch on."""
    daily.run(spark, settings)


def stream(spark: SparkSession, settings: Settings, arguments: Namespace) -> None:
    """Ingest the patrol folder as a stream, each file exactly once."""
    warehouse = settings.open_warehouse(spark)
    folder = settings.required("patrol_folder")
    ingest_drop_folder(
        warehouse,
        folder,
        every=arguments.every,
        time_format=settings.patrol_time_format,
    ).awaitTermination()


def merge_late(spark: SparkSession, settings: Settings, _: Namespace) -> None:
    """Insert the patrol folder's reads that the ingest mark has passed over."""
    inserted = ingest.merge_late_reads(
        settings.open_warehouse(spark), _read_patrol_records(spark, settings)
    )
    log.info("inserted %d reads", inserted)


def reload(spark: SparkSession, settings: Settings, arguments: Namespace) -> None:
    """Replace the fact table from both folders, then repeat the side corrections."""
    scan = settings.scan_folder and drop_folder.read_records(
        spark, settings.scan_folder, drop_folder.SCAN_HEADERS, settings.scan_time_format
    )
    loaded = ingest.reload(
        settings.open_warehouse(spark), _read_patrol_records(spark, settings), scan
    )
    log.info("loaded %d reads", loaded)
    correct(spark, settings, arguments)


def correct(spark: SparkSession, settings: Settings, _: Namespace) -> None:
    """Mirror the reads of each side swap in the settings across their roads."""
    warehouse = settings.open_warehouse(spark)
    for swap in settings.side_swaps:
        moved = corrections.correct_side_of_street(
            warehouse, warehouse.roads().read(), swap
        )
        log.info("mirrored %d reads of vehicle %s", moved, swap.vehicle)


def load_roads(spark: SparkSession, settings: Settings, arguments: Namespace) -> None:
    """Replace the roads table from a folder of GeoJSON files, or merge them into it."""
    warehouse = settings.open_warehouse(spark)
    documents = geojson.read_documents(spark, arguments.path).union(
        geojson.read_feature_lines(spark, arguments.path)
    )
    if arguments.merge:
        roads.upsert_edition(
            warehouse,
            roads.get_latest_roads(
                geojson.parse_road_features(documents), _FILE_SORT_COLUMNS
            ),
        )
    else:
        loaded = roads.load_network(
            warehouse, documents, _FILE_SORT_COLUMNS, not arguments.force
        )
        log.info("loaded %d roads", loaded)


def derive(spark: SparkSession, settings: Settings, _: Namespace) -> None:
    """Fill each read's segment and parking space."""
    warehouse = settings.open_warehouse(spark)
    log.info(
        "updated %d reads",
        corrections.derive_spaces(warehouse, warehouse.roads().read()),
    )


def apply_fixes(spark: SparkSession, settings: Settings, arguments: Namespace) -> None:
    """Overwrite read positions from a Parquet table of hand-made fixes."""
    corrections.apply_position_fixes(
        settings.open_warehouse(spark), spark.read.parquet(arguments.path)
    )


def apply_replies(
    spark: SparkSession, settings: Settings, arguments: Namespace
) -> None:
    """Merge a Parquet table of the licensing office's replies into the registry."""
    answered = requests.apply_replies(
        settings.open_warehouse(spark), spark.read.parquet(arguments.path)
    )
    log.info("answered %d registry rows", answered)


def reexport(spark: SparkSession, settings: Settings, _: Namespace) -> None:
    """Write each study's look-up file again, without registering anything."""
    warehouse = settings.open_warehouse(spark)
    reads = warehouse.reads().read()
    registry = warehouse.registry().read()
    requests.reexport(
        reads, settings.requests(spark), registry, settings.required("export_root")
    )


def export_legacy(
    spark: SparkSession, settings: Settings, arguments: Namespace
) -> None:
    """Write the reads to a new folder in the older warehouse's CSV layout."""
    exports.write_legacy_export(
        settings.open_warehouse(spark).reads().read(), arguments.path
    )


def copy_to_database(spark: SparkSession, settings: Settings, _: Namespace) -> None:
    """Append to the settings' database table the reads that it lacks."""
    copies.copy_new_reads(settings.open_warehouse(spark), settings.required("database"))


def compact(spark: SparkSession, settings: Settings, _: Namespace) -> None:
    """Merge the small files of the fact table and registry, and list the folders now unused."""
    warehouse = settings.open_warehouse(spark)
    for table in (warehouse.reads(), warehouse.registry()):
        log.info("rewrote %d rows", table.compact())
        for folder in table.unused_folders():
            print(folder)


def query(spark: SparkSession, _: None, arguments: Namespace) -> None:
    """Run one query on a data set folder, and show its result or write it as Parquet."""
    result = get_catalogue()[arguments.name](spark, arguments.data_dir)
    if arguments.output:
        result.write.parquet(arguments.output)
    else:
        result.show(truncate=False)


def main(argv: Sequence[str] | None = None) -> None:
    arguments = _build_parser().parse_args(argv)
    if arguments.action is None:
        for name, function in get_catalogue().items():
            print(f"{name:30} {_get_docstring_summary(function)}")
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("curbline").setLevel(logging.INFO)
    settings = (
        Settings.from_toml(arguments.settings) if "settings" in arguments else None
    )
    arguments.action(
        SparkSession.getActiveSession() or build_session(), settings, arguments
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "curbline", description="Spark jobs for licence-plate reads."
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(action: Callable, *positional: str) -> argparse.ArgumentParser:
        name = action.__name__.replace("_", "-")
        summary = _get_docstring_summary(action)
        command = commands.add_parser(name, help=summary, description=summary)
        command.set_defaults(action=action)
        for argument in positional:
            command.add_argument(argument)
        return command

    for action in (
        run,
        merge_late,
        reload,
        correct,
        derive,
        reexport,
        copy_to_database,
        compact,
    ):
        add(action, "settings")
    for action in (apply_fixes, apply_replies, export_legacy):
        add(action, "settings", "path")
    add(stream, "settings").add_argument(
        "--every", help="keep running, as in '5 minutes'"
    )
    loading = add(load_roads, "settings", "path")
    loading.add_argument("--merge", action="store_true")
    loading.add_argument(
        "--force", action="store_true", help="replace it despite broken files"
    )
    querying = add(query)
    querying.add_argument("name", choices=get_catalogue(), metavar="name")
    querying.add_argument("data_dir")
    querying.add_argument("--output", help="a new folder for the whole result")
    commands.add_parser("list", help="List the queries.").set_defaults(action=None)
    return parser


def _get_docstring_summary(function: Callable) -> str:
    return function.__doc__.splitlines()[0]


def _read_patrol_records(spark: SparkSession, settings: Settings) -> DataFrame:
    folder = settings.required("patrol_folder")
    time_format = settings.patrol_time_format
    return drop_folder.read_records(
        spark, folder, drop_folder.PATROL_HEADERS, time_format
    )
