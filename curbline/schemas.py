"""Warehouse table schemas. Analysts' queries depend on these column names."""

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructType,
    TimestampType,
)

COORDINATE = DecimalType(12, 10)
POINT = StructType().add("x", DoubleType()).add("y", DoubleType())

# One row per stored read.
READS = (
    StructType()
    .add("sk_f_lect", LongType(), nullable=False)
    .add("sk_d_vehicule", StringType(), nullable=False)
    .add("no_techno", IntegerType(), nullable=False)
    .add("horodatage_lecture", TimestampType(), nullable=False)
    .add("no_jour_lecture", IntegerType(), nullable=False)
    .add("date_lecture", DateType(), nullable=False)
    .add("heure_lecture", IntegerType(), nullable=False)
    .add("latitude", COORDINATE, nullable=False)
    .add("longitude", COORDINATE, nullable=False)
    .add("geom_point", POINT, nullable=False)
    .add("plaque", StringType(), nullable=False)
    .add("techno", StringType(), nullable=False)
    .add("no_place_derivee", StringType())
    .add("no_troncon_derive", StringType())
    .add("ind_infraction", IntegerType())
    .add("cote_lecture", IntegerType())
    .add("province_plaque", StringType())
)

# A read's source file and line, plus the correction and original position if it was mirrored.
READS_AUDIT = (
    StructType()
    .add("file_path", StringType())
    .add("line_no", IntegerType())
    .add("mirrored_by", StringType())
    .add("recorded_latitude", COORDINATE)
    .add("recorded_longitude", COORDINATE)
)

# The nearest point on a read's matched road, in projected coordinates (metres).
MATCHED_READS_AUDIT = (
    StructType().add("foot_x", DoubleType()).add("foot_y", DoubleType())
)

# One row per plate registered for a project. The last four columns come from the licensing office.
REGISTRY = (
    StructType()
    .add("id_plaque", LongType(), nullable=False)
    .add("id_projet", LongType(), nullable=False)
    .add("plaque", StringType(), nullable=False)
    .add("rta", StringType())
    .add("udl", StringType())
    .add("plaque_est_valide", BooleanType())
    .add("municipalite", StringType())
)

# IDs of the request that registered a plate and of the corresponding reply.
REGISTRY_AUDIT = StructType().add("request_id", LongType()).add("reply_id", LongType())

ORIGIN_COLUMNS = ("rta", "udl", "plaque_est_valide", "municipalite")

# Chronological sort order for reads, with the surrogate key as a tiebreaker.
READ_ORDER = ("horodatage_lecture", "sk_f_lect")

# Source order of a feed's records. These columns also form a unique key.
FILE_ORDER = ("file_path", "line_no")
