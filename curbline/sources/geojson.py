"""Read and parse road centrelines from GeoJSON feature collections."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curbline.functions import json_values as js
from curbline.functions.fields import evaluate_once
from curbline.sources.files import decode_path, escape_glob

TEXT_PROPERTIES = ("nom_voie", "arrondissement")
INTEGER_PROPERTIES = ("classe", "sens_cir", "nb_places")


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read each JSON file in a folder as one row of `file_name`, `modified_at` and `json_text`."""
    files_df = spark.read.text(
        escape_glob(folder), wholetext=True, pathGlobFilter="*.{json,geojson}"
    )
    return _to_documents(files_df, F.col("value"))


def read_feature_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read `*.geojsonl` files (one feature per line) into the same schema as `read_documents`.

    Prefer this splittable format for large networks, since a whole document is parsed by a single
    task. A segment should occur only once in each `*.geojsonl` file.
    """
    lines_df = spark.read.text(escape_glob(folder), pathGlobFilter="*.geojsonl").where(
        "trim(value) != ''"
    )
    return _to_documents(
        lines_df, F.concat(F.lit('{"features": ['), "value", F.lit("]}"))
    )


def parse_road_features(documents_df: DataFrame) -> DataFrame:
    """Parse `json_text` into one row per feature, preserving the document's other columns.

    A valid road has an integer `id_trc` and a LineString of at least two positions, and its
    `problem` is null. Otherwise `problem` holds the validation error and `raw_feature` holds the
    feature's JSON. A malformed document yields one error row with a null `feature_no`. Property
    names are lowercased, and `properties` holds all property values as strings.
    """
    passthrough_columns = [name for name in documents_df.columns if name != "json_text"]
    features = js.extract_json_array(F.col("json_text"), "features")
    exploded_df = (
        evaluate_once(documents_df, features=features)
        .select(
            *passthrough_columns,
            F.col("features").isNull().alias("broken"),
            F.posexplode_outer("features").alias("feature_no", "feature"),
        )
        .where("broken OR feature_no IS NOT NULL")
    )
    feature = F.col("feature")
    geometry_type = js.as_string(js.get_variant(feature, "$.geometry.type"))
    positions = F.when(
        geometry_type == "LineString",
        js.get_variant_array(feature, "$.geometry.coordinates"),
    )
    extracted_df = evaluate_once(
        exploded_df,
        entries=F.map_entries(
            F.try_variant_get(feature, "$.properties", "map<string,variant>")
        ),
        vertices=F.transform(positions, _parse_vertex),
    )
    normalized_df = evaluate_once(
        extracted_df, named=_normalize_property_names(F.col("entries"))
    )
    properties = F.col("named")
    typed_df = evaluate_once(
        normalized_df,
        segment=js.as_integer(properties["id_trc"], "bigint"),
        **{name: js.as_string(properties[name]) for name in TEXT_PROPERTIES},
        **{name: js.as_integer(properties[name], "int") for name in INTEGER_PROPERTIES},
    )
    is_valid_line = F.expr(
        "size(vertices) >= 2 AND forall(vertices, v -> v.x + v.y IS NOT NULL)"
    )
    validation_error = (
        F.when(F.col("broken"), "not a complete feature collection")
        .when(F.col("segment").isNull(), "id_trc is not an integer")
        .when(~is_valid_line.eqNullSafe(True), "geometry is not a line")
    )
    return typed_df.withColumn("problem", validation_error).select(
        *passthrough_columns,
        (F.col("feature_no") + 1).alias("feature_no"),
        "segment",
        *TEXT_PROPERTIES,
        *INTEGER_PROPERTIES,
        "vertices",
        F.transform_values(properties, lambda _, v: v.try_cast("string")).alias(
            "properties"
        ),
        "problem",
        F.when(F.col("problem").isNotNull(), F.to_json(feature)).alias("raw_feature"),
    )


def _to_documents(files_df: DataFrame, json_text: Column) -> DataFrame:
    return files_df.select(
        decode_path(F.col("_metadata.file_name")).alias("file_name"),
        F.col("_metadata.file_modification_time").alias("modified_at"),
        json_text.alias("json_text"),
    )


def _parse_vertex(position: Column) -> Column:
    x, y = (js.as_number(js.get_variant(position, f"$[{axis}]")) for axis in (0, 1))
    return F.struct(x.alias("x"), y.alias("y"))


def _normalize_property_names(entries: Column) -> Column:
    """Build a map with lowercase keys. If names differ only in case, keep the first by code point."""
    lowercase_keys = F.transform(entries, lambda entry: F.lower(entry["key"]))
    unique_entries = F.filter(
        entries,
        lambda entry, i: F.array_position(lowercase_keys, F.lower(entry["key"]))
        == i + 1,
    )
    return F.map_from_entries(
        F.transform(unique_entries, lambda e: F.struct(F.lower(e["key"]), e["value"]))
    )
