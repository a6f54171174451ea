"""Request vehicle origins from the licensing office for the plates observed in a study.

A request registers the plates that its project has not requested yet, and exports them with
their new ids. The office's replies are merged back into the registry.
"""

from collections import Counter
from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbline.functions.fields import ascii_upper, null_if_empty, split_postal_code
from curbline.operators.checks import require_unique
from curbline.operators.coverage import join_covering_requests
from curbline.operators.joins import lookup_join
from curbline.operators.timeline import number_rows
from curbline.parallel import run_concurrently
from curbline.schemas import ORIGIN_COLUMNS
from curbline.scratch import checkpoint
from curbline.sources import exports
from curbline.sources.files import sanitize_relative_path
from curbline.sources.tables import Pending
from curbline.warehouse import Warehouse, last_key

MUNICIPALITY_LENGTH = 50

_FIRST_SIGHTING_ORDER = (
    "request_id",
    "horodatage_lecture",
    "sk_d_vehicule",
    "sk_f_lect",
)


def find_new_plates(
    reads: DataFrame, requests: DataFrame, registry: DataFrame, after_id: int
) -> DataFrame:
    """Return each request's unregistered plates, with ids starting after `after_id`.

    A plate is assigned to the earliest request of its project that covers it, unless the project
    has already registered it. Ids are ordered by request, then by the plate's first covered read.
    All requests are processed in one pass over the reads.
    """
    sightings = reads.select("date_lecture", "plaque", *_FIRST_SIGHTING_ORDER[1:])
    first_seen = (
        join_covering_requests(sightings, requests)
        .groupBy("id_projet", "plaque")
        .agg(F.min(F.struct(*_FIRST_SIGHTING_ORDER)).alias("first"))
    )
    registered = registry.select("id_projet", "plaque").distinct()
    unregistered = checkpoint(
        first_seen.join(registered, ["id_projet", "plaque"], "left_anti").select(
            "id_projet", "plaque", "first.*"
        )
    )
    require_unique(unregistered.frame, ["request_id", "plaque"])
    numbered = number_rows(
        unregistered, "id_plaque", _FIRST_SIGHTING_ORDER, after=after_id
    )
    return numbered.select("request_id", "id_projet", "plaque", "id_plaque")


def stage_requests(
    warehouse: Warehouse, reads: DataFrame, requests: DataFrame, export_root: str
) -> Pending:
    """Write the requests' exports and stage their registry rows for the caller to commit.

    An export contains only the plates that this run registers, to avoid duplicate lookups. A
    request with no new plates keeps its last non-empty export. Exports are written before the
    commit, so a run interrupted between the two can be recovered by rerunning it.
    """
    registry = warehouse.registry()
    existing_plates = registry.read(audit=True)
    new_plates = checkpoint(
        find_new_plates(reads, requests, existing_plates, last_key(registry))
    ).frame
    folders = get_export_folders(requests)

    def export_new_plates() -> None:
        exported_ids = (
            existing_plates.where(F.col("request_id").isin(*folders))
            .select("request_id")
            .distinct()
        )
        _export_plates(
            new_plates, export_root, folders, [key for (key,) in exported_ids.collect()]
        )

    pending, _ = run_concurrently(
        warehouse.spark,
        lambda: registry.stage_append(new_plates, clustered=True),
        export_new_plates,
    )
    return pending


def run_requests(
    warehouse: Warehouse, reads: DataFrame, requests: DataFrame, export_root: str
) -> int:
    """Register and export the requests' new plates, and return their count."""
    return stage_requests(warehouse, reads, requests, export_root).commit()


def reexport(
    reads: DataFrame, requests: DataFrame, registry: DataFrame, export_root: str
) -> None:
    """Rewrite each request's export from its project's registry rows for the plates it covers.

    A request that covers no reads has no plate filter, so all of its project's rows are exported.
    """
    covered_reads = join_covering_requests(
        reads.select("date_lecture", "plaque", "sk_f_lect"), requests
    )
    request_plates = checkpoint(
        covered_reads.select("request_id", "id_projet", "plaque").distinct()
    )
    requests_without_reads = requests.select("request_id", "id_projet").join(
        request_plates.frame.select("request_id").distinct(), "request_id", "left_anti"
    )
    plates = registry.select("id_plaque", "id_projet", "plaque")
    export_df = lookup_join(
        plates, request_plates, ["id_projet", "plaque"]
    ).unionByName(lookup_join(plates, requests_without_reads, ["id_projet"]))
    _export_plates(export_df, export_root, get_export_folders(requests))


def read_exported(requests: DataFrame, export_root: str) -> DataFrame:
    """Read the current exports, with columns `request_id`, `champ2` and `no_plaq`."""
    export_df = exports.read_exports(
        requests.sparkSession,
        "champ2 bigint, no_plaq string",
        "request_id",
        export_root,
        get_export_folders(requests),
    )
    # CSV readers parse an empty field as null, but plates are never null.
    return export_df.fillna({"no_plaq": ""})


def file_stem() -> Column:
    return F.concat_ws("_", "id_projet", "no_demande", F.lit("plaques"))


def get_export_folders(requests: DataFrame) -> dict[int, str]:
    """Map each request id to its export folder, appending the id when paths collide."""
    path_expr = F.concat_ws(
        "/", F.regexp_replace("project_path", r"/+\z", ""), file_stem()
    )
    # Spark cannot open a path that contains a colon.
    rows = requests.select(
        "request_id", F.replace(path_expr, F.lit(":"), F.lit("%3A"))
    ).collect()
    paths = {key: sanitize_relative_path(path) for key, path in rows}
    path_counts = Counter(paths.values())
    return {
        key: path if path_counts[path] == 1 else f"{path}_{key}"
        for key, path in paths.items()
    }


def apply_replies(warehouse: Warehouse, replies: DataFrame) -> int:
    """Merge the office's replies into the registry, and return the number of rows updated.

    Replies are matched to rows on both id and plate. The latest matching reply overwrites all
    origin columns. Replies that match no row are written to the `unmatched_replies` table.
    """
    registry = warehouse.registry()
    registered = checkpoint(
        registry.read().select(
            F.col("id_plaque").alias("champ2"), F.col("plaque").alias("no_plaq")
        )
    )
    join_keys = ["champ2", "no_plaq"]
    unmatched = lookup_join(
        replies.distinct(), registered, join_keys, "left_anti", spread_by=["reply_id"]
    )
    warehouse.table("unmatched_replies").overwrite(unmatched)

    reply_struct = F.struct(
        "received_at", "reply_id", "code_postal", "plaque_valide", "municipalite"
    )
    latest = replies.groupBy(*join_keys).agg(F.max(reply_struct).alias("answer"))
    matched = latest.join(registered.frame, join_keys, "left_semi").select(
        "champ2", "answer.*"
    )
    rta, udl = split_postal_code(F.col("code_postal"))
    validity_flag = ascii_upper(F.col("plaque_valide"))
    origins = matched.select(
        F.col("champ2").alias("id_plaque"),
        rta.alias("rta"),
        udl.alias("udl"),
        F.when(validity_flag.isin("OUI", "NON"), validity_flag == "OUI").alias(
            "plaque_est_valide"
        ),
        null_if_empty(
            F.substring(F.trim("municipalite"), 1, MUNICIPALITY_LENGTH)
        ).alias("municipalite"),
        "reply_id",
    )
    return registry.stage_update(
        origins, "id_plaque", [*ORIGIN_COLUMNS, "reply_id"]
    ).commit()


def _export_plates(
    plates: DataFrame,
    export_root: str,
    folders: dict[int, str],
    preserve_ids: Collection[int] = (),
) -> None:
    export_df = plates.selectExpr(
        "request_id", "id_plaque AS champ2", "plaque AS NO_PLAQ"
    )
    exports.write_exports(export_df, "request_id", export_root, folders, preserve_ids)
