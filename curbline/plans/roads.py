"""Load the road network and its parking time limits, and merge new editions into it."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbline.operators.checks import IntegrityError, require_unique
from curbline.operators.roads import normalize_road_columns
from curbline.scratch import checkpoint
from curbline.sources.geojson import parse_road_features
from curbline.sources.open_data import PLACEHOLDER_RECORD_NO, parse_response_records
from curbline.sources.tables import conform_to_schema
from curbline.warehouse import Warehouse

# Columns compared to detect changes between two versions of a road.
ROAD_COLUMNS = (
    "nom_voie",
    "classe",
    "sens_cir",
    "arrondissement",
    "nb_places",
    "vertices",
)


def replace_roads(warehouse: Warehouse, roads: DataFrame) -> int:
    """Overwrite the roads table, lowercasing column names and renaming `id_trc` to `segment`."""
    return warehouse.roads().overwrite(normalize_road_columns(roads))


def get_latest_roads(features: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Return the latest valid feature per segment, ordered by `order_by`, then file position.

    `features` is the output of `parse_road_features`.
    """
    value_columns = [
        c for c in features.columns if c not in ("segment", "problem", "raw_feature")
    ]
    return (
        features.where(F.col("problem").isNull())
        .groupBy("segment")
        .agg(
            F.max_by(F.struct(*value_columns), F.struct(*order_by, "feature_no")).alias(
                "latest"
            )
        )
        .select("segment", "latest.*")
    )


def load_network(
    warehouse: Warehouse,
    documents: DataFrame,
    order_by: Sequence[str],
    cautious: bool = False,
) -> int:
    """Overwrite the roads table with the roads parsed from GeoJSON documents.

    `order_by` names the columns that sort the documents, oldest first. Malformed documents and
    invalid road features are written to the `rejected_road_features` table. With `cautious`, the
    load fails and leaves the network unchanged if any document is malformed or no roads are found.
    """
    rejection_reason = F.col("problem")
    features = checkpoint(
        parse_road_features(documents),
        broken=F.count_if(F.col("feature_no").isNull()),
        roads=F.count_if(rejection_reason.isNull()),
    )
    metadata_columns = [name for name in documents.columns if name != "json_text"]
    rejected = features.frame.where(rejection_reason.isNotNull())
    report = rejected.select(*metadata_columns, "feature_no", "problem", "raw_feature")
    warehouse.table("rejected_road_features").overwrite(report.hint("rebalance"))
    malformed_count = features.totals["broken"]
    road_count = features.totals["roads"]
    if cautious and (malformed_count or not road_count):
        raise IntegrityError(
            f"kept the network: found {road_count} roads and {malformed_count} broken documents"
        )
    return replace_roads(warehouse, get_latest_roads(features.frame, order_by))


def build_merged_network(current: DataFrame, incoming: DataFrame) -> DataFrame:
    """Merge incoming roads into the current network by segment id, replacing entire rows.

    `outcome` is `inserted`, `updated` or `unchanged` for incoming roads, and `kept` for the rest.
    """
    value_columns = [name for name in current.columns if name != "segment"]

    def pack_structs(roads: DataFrame, name: str) -> DataFrame:
        return roads.select(
            "segment",
            F.struct(*value_columns).alias(name),
            F.struct(*ROAD_COLUMNS).alias(f"{name}_core"),
        )

    outcome = (
        F.when(F.col("old").isNull(), "inserted")
        .when(F.col("new").isNull(), "kept")
        .when(F.col("old_core").eqNullSafe(F.col("new_core")), "unchanged")
        .otherwise("updated")
    )
    return (
        pack_structs(current, "old")
        .join(
            pack_structs(
                conform_to_schema(incoming, current.schema.toNullable()), "new"
            ),
            "segment",
            "full",
        )
        .select(
            "segment", outcome.alias("outcome"), F.coalesce("new", "old").alias("road")
        )
        .select("segment", "road.*", "outcome")
    )


def upsert_edition(warehouse: Warehouse, incoming: DataFrame) -> DataFrame:
    """Upsert roads into the roads table, and return the merged network with each `outcome`."""
    table = warehouse.roads()
    merged = checkpoint(build_merged_network(table.read(), incoming)).frame
    require_unique(merged, ["segment"])
    table.overwrite(merged.drop("outcome"))
    return merged


def load_time_limits(warehouse: Warehouse, responses: DataFrame) -> int:
    """Overwrite `time_limit_signs` with the records from saved open-data responses.

    Failed responses are skipped and written to the `failed_responses` table.
    """
    records = checkpoint(parse_response_records(responses)).frame
    is_failure = F.col("record_no") == PLACEHOLDER_RECORD_NO
    failures = records.where(is_failure).select(
        "response_id", "status_code", "error_message"
    )
    warehouse.table("failed_responses").overwrite(failures)
    signs = records.where(~is_failure).drop("status_code", "error_message")
    return warehouse.table("time_limit_signs").overwrite(signs)
