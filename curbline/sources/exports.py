"""CSV exports that round-trip any string, including surrounding whitespace and quotes.

Each export is a directory of part files with the same header, so tasks can write it in parallel.
"""

import uuid
from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbline.functions.clock import local_timestamp
from curbline.functions.points import coordinates_to_wkt
from curbline.sources.files import Location, decode_path, escape_glob

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}

# Legacy column names, mapped to the CSV headers the legacy warehouse expects.
LEGACY_HEADERS = {
    "sk_f_lect": "SK_F_Lect",
    "sk_d_vehicule": "SK_D_Vehicule",
    "no_de_techno": "NoDeTechno",
    "date_de_passage": "DateDePassage",
    "instant_de_lecture": "InstantDeLecture",
    "point_geo_text": "PointGeoText",
    "no_de_plaque": "NoDePlaque",
    "ind_infraction": "IndInfraction",
    "etat_plaque_lue": "EtatPlaqueLue",
}


def write_exports(
    df: DataFrame,
    key_col: str,
    root: str,
    folders: Mapping[int, str],
    keep: Collection[int] = (),
) -> None:
    """Write one export per value of the integer column `key_col`, in a single pass.

    `folders` maps each value to a path under `root`. A value with no rows gets a header-only
    export, unless it is in `keep` and already has an export. Replaced exports are archived under
    `_earlier/` as an audit trail of what may have been sent.
    """
    base = Location(df.sparkSession, root)
    run_id = uuid.uuid4().hex
    staging_root = base / f"_drafts-{run_id}"
    staging_root.make_temporary()
    writer = df.hint("rebalance", key_col).write.options(**_CSV_OPTIONS, quoteAll=True)
    writer.partitionBy(key_col).csv(staging_root.uri, mode="append")
    header = ",".join(f'"{name}"' for name in df.columns if name != key_col)
    for value, folder in folders.items():
        staging_dir = staging_root / f"{key_col}={value}"
        target = base / folder
        if not staging_dir.exists():
            if value in keep and target.exists():
                continue
            (staging_dir / "part-00000.csv").create_text(f"{header}\n")
        if target.exists():
            target.move_to(base / f"_earlier/{run_id}/{folder}")
        staging_dir.move_to(target)


def read_exports(
    spark: SparkSession,
    schema: str,
    key_col: str,
    root: str,
    folders: Mapping[int, str],
) -> DataFrame:
    """Read the output of `write_exports`, restoring `key_col` from the file paths."""
    base = Location(spark, root).uri
    paths = [escape_glob(f"{base}/{folder}") for folder in folders.values()]
    df = spark.read.schema(schema).options(**_CSV_OPTIONS, multiLine=True).csv(paths)
    # Compare paths without the URI scheme, since Spark may format it differently.
    base_path = "/".join(part for part in base.split("/")[1:] if part)
    map_args = [
        F.lit(x)
        for value, path in folders.items()
        for x in (f"{base_path}/{path}", value)
    ]
    folder = F.regexp_extract("_metadata.file_path", "^[^/]*/+(.*)/[^/]*$", 1)
    return df.withColumn(
        key_col, F.create_map(*map_args).cast("map<string,bigint>")[decode_path(folder)]
    )


def to_legacy_layout(reads_df: DataFrame) -> DataFrame:
    """Convert reads to the legacy schema: local timestamps, WKT points and truncated strings."""
    return reads_df.select(
        "sk_f_lect",
        "sk_d_vehicule",
        F.col("no_techno").alias("no_de_techno"),
        F.col("date_lecture").alias("date_de_passage"),
        local_timestamp("horodatage_lecture").alias("instant_de_lecture"),
        coordinates_to_wkt(F.col("longitude"), F.col("latitude")).alias(
            "point_geo_text"
        ),
        F.substring("plaque", 1, 15).alias("no_de_plaque"),
        "ind_infraction",
        F.substring("province_plaque", 1, 10).alias("etat_plaque_lue"),
    )


def write_legacy_export(reads_df: DataFrame, folder: str) -> None:
    """Write reads to a new directory as CSV that the legacy warehouse can load."""
    legacy_df = to_legacy_layout(reads_df).withColumnsRenamed(LEGACY_HEADERS)
    legacy_df.write.options(**_CSV_OPTIONS).csv(folder)
