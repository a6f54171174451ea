"""Datasets for end-to-end query tests, derived from the smallest sample.

Every row added here is synthetic, including the plates, postal codes and malformed strings.
"""

import json
import random
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from curbline.queries.corrections import SWAPPED_VEHICLE
from curbline.sources.dataset import TABLES
from tests.support import NOON, make_point, read, record, make_request, make_road

EDGE_CASE_PLATES = [
    "",
    " ",
    "NULL",
    "null",
    " AB 12 ",
    "007",
    "NA",
    'A"B',
    "A,B",
    "A\\",
    "A\nB",
    "A\r\nB",
    "A\tB",
    "#1",
    "é",
    "é",
    "🚗",
    "🚙",
    "Ａ",
    "🚗" * 20,
    "W" * 400,
    "﻿A",
]
EDGE_CASE_TIMESTAMPS = [
    "2023-11-05 01:30:00",
    "2023-11-05T05:30:00.123456",
    "2023-11-05 06:30:00",
    "2024-03-10 02:30:00",
    "2023-10-01 02:15:00",
    "2021-01-01 05:00:00",
    "2021-01-01 05:00:00.000001",
    "2000-01-01 00:00:00",
    "2023-02-29 10:00:00",
    "2023-11-01 24:00:00",
    "2023-11-01 10:00:60",
    "2023-11-01 10:00",
    " 2023-11-01 10:00:00",
    "2023-11-01 10:00:00\n",
    "2023-11-01 10:00:00Z",
    "2023-11-01 10:00:00.",
    "2023-11-01 10:00:00.1234567",
    "٢٠٢٣-11-01 10:00:00",
    "0000-01-01 00:00:00",
    "",
    None,
]
EDGE_CASE_COORDINATES = [
    "45.50000000005",
    "45.50000000015",
    "45.50000000005" + "0" * 40 + "1",
    "-0.00000000005",
    "-0",
    "0" * 50 + "45.5",
    "99.99999999994",
    "99.99999999995",
    "100",
    "9" * 50,
    "45.",
    ".5",
    "+45.5",
    "4.55e1",
    "45,5",
    " 45.5",
    "45.5\n",
    "NaN",
    "",
    None,
]

# Shift the extra roads and reads south so that they do not overlap the sample data.
_SOUTH_OFFSET_M = -3000


def write_empty(sample: Path, folder: Path) -> None:
    for name in TABLES:
        pq.write_table(
            pq.read_table(sample / f"{name}.parquet").slice(0, 0),
            folder / f"{name}.parquet",
        )


def write_awkward(sample: Path, folder: Path) -> None:
    """Write the sample with added boundary values, malformed text and reads with skewed keys."""
    extra_rows_by_table = {
        "plate_reads": _reads(),
        "feed_files": _feed_files(),
        "patrol_feed": _patrol_feed(),
        "scan_feed": _scan_feed(),
        "study_requests": _requests(),
        "plate_registry": _registry(),
        "origin_replies": _replies(),
        "position_fixes": _fixes(),
        "road_segments": _roads(),
        "road_files": _road_files(),
        "portal_responses": _responses(),
        "study_zones": _zones(),
    }
    for name, extra_rows in extra_rows_by_table.items():
        table = pq.read_table(sample / f"{name}.parquet")
        rows = table.to_pylist() + extra_rows
        random.Random(name).shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema), folder / f"{name}.parquet"
        )


def _shift_south(*points: tuple[float, float]) -> list[tuple[float, float]]:
    return [(east, north + _SOUTH_OFFSET_M) for east, north in points]


def _roads() -> list[dict]:
    start = make_point(0, _SOUTH_OFFSET_M)
    return [
        make_road(
            2,
            *_shift_south((0, 0), (50, 0), (50, 0), (100, 0)),
            arrondissement="*",
            classe=3,
        ),
        make_road(1, *_shift_south((100, 0), (100, 80)), sens_cir=1, arrondissement=""),
        make_road(3, *_shift_south((100, 0), (100, 80)), sens_cir=None, nb_places=0),
        make_road(
            4,
            *_shift_south((100, 80), (140, 90), (120, 130), (100, 80)),
            sens_cir=7,
            nb_places=None,
        ),
        make_road(5, *_shift_south((0, 0), (-9000, -7000)), sens_cir=-1),
        make_road(-6, *_shift_south((500, 0), (500, 60))),
        make_road(7, vertices=None),
        make_road(8, vertices=[]),
        make_road(9, vertices=[start, start]),
        make_road(10, vertices=[start, None, make_point(9, _SOUTH_OFFSET_M)]),
        make_road(11, vertices=[start, {"x": None, "y": 45.5}]),
        make_road(12, vertices=[start, {"x": float("nan"), "y": 45.5}]),
        make_road(13, vertices=[start, {"x": 0.0, "y": 0.0}]),
    ]


def _reads() -> list[dict]:
    rng, keys, reads = random.Random(1), count(-5), []

    def add_read(
        seconds: float, position: tuple[float, float] | None, **overrides
    ) -> None:
        reads.append(
            read(
                next(keys), seconds, position and _shift_south(position)[0], **overrides
            )
        )

    scan_fields = {
        "techno": "Tanary-Creek",
        "no_techno": 1,
        "sk_d_vehicule": "1",
        "ind_infraction": None,
    }
    for seconds, plate in enumerate(EDGE_CASE_PLATES):
        add_read(
            seconds,
            (20, 4),
            plaque=plate,
            province_plaque=plate,
            sk_d_vehicule=plate[:3],
        )
    for _ in range(300):
        add_read(50, (30, -4), plaque="PILE", ind_infraction=1)
    for _ in range(60):
        add_read(950, (33, -4), plaque="PILE", **scan_fields)
    for step in range(500):
        east, plate = rng.choice([(60, "HOT111"), (66.9, "HOT112"), (73, "HOT12")])
        jittered = (east + rng.uniform(-1, 1), 4 + rng.uniform(-1, 1))
        add_read(
            1000 + step * 7,
            jittered,
            plaque=plate,
            ind_infraction=rng.choice([0, 1, 2, None]),
        )
    for seconds in (
        0,
        10,
        20.000001,
        140.000001,
        260.000002,
        7460.000002,
        18260.000002,
    ):
        add_read(
            86400 + seconds,
            (103, 10 + seconds % 50),
            plaque="EDGE",
            no_troncon_derive="old",
        )
    for position in [
        (100, 0),
        (104, -3),
        (25, 0),
        (-7, 7),
        (510.5, 30),
        (551, 30),
        None,
        None,
        (300, 300),
    ]:
        add_read(200_000, position, no_troncon_derive="kept")
    for text in (
        "2023-01-01 05:00",
        "2023-10-16 00:00:52",
        "2023-10-16 00:00:53",
        "2023-10-18 17:40",
    ):
        time = datetime.fromisoformat(text).replace(tzinfo=UTC)
        add_read(0, (40, 5), sk_d_vehicule=SWAPPED_VEHICLE, horodatage_lecture=time)
    for x in (None, float("nan"), float("inf"), 1e-7):
        add_read(300_000, (10, 3), geom_point={"x": x, "y": 45.5})
    for longitude, latitude in [
        ("-75", "44"),
        ("99.9999999999", "-0.5"),
        ("-73.5", "0"),
        ("1", "1"),
        ("2", "2"),
    ]:
        add_read(
            400_000, None, longitude=Decimal(longitude), latitude=Decimal(latitude)
        )
    add_read(
        0, (5, 5), date_lecture=date(1999, 12, 31), heure_lecture=99, techno="genetec"
    )
    return reads


def _feed_files() -> list[dict]:
    header = "TimestampUtc,TimestampLocal,Latitude,Longitude,LicensePlate"
    line = "2023-11-04 12:00:00,2023-11-04 08:00:00,45.5,-73.5,"
    plate_fields = [
        '"A,""B"""',
        '"open',
        '""',
        "NA",
        " 007 ",
        "A\\",
        'A"B',
        '"A"B',
        "A\rB",
        "A,extra",
        "🚗",
    ]
    csv_by_path = {
        "odd + 100% [1] {é}#?.csv": "﻿\r\n"
        + "\r\n\r\n".join([header, *(line + plate for plate in plate_fields)]),
        "short.csv": f'"LicensePlate","TimestampUtc"\nA\n \n,\n{line}\n',
        "mark.csv": f"{header}\n2023-11-04 12:00:00,garbled,45.5,-73.5,KEPT\n",
        "stale.csv": f"{header}\n{line.replace('2023-11-04 08', '2022-01-01 08')}LOST\n",
        "bom only.csv": "﻿",
        "day=1/nested.csv": f"{header}\n{line}NESTED\n",
        "../outside.csv": f"{header}\n{line}OUTSIDE\n",
        "_under + 100%.csv": f"\ufeff{header}\r\n\r\n{line}UNDER\r\n{line}A\rB",
        ".dot.csv": f"{header}\n{line}DOT\n",
        "at 12:30.csv": f"{header}\n{line}COLON\n",
        "upper.CSV": f"{header}\n{line}UPPER\n",
    }
    return [
        {"file_path": path, "arrived_at": NOON, "csv_text": text}
        for path, text in csv_by_path.items()
    ]


def _patrol_feed() -> list[dict]:
    line_numbers = count(1)
    coordinates = {
        axis: str(make_point(30, _SOUTH_OFFSET_M + 4)[key])
        for axis, key in (("longitude", "x"), ("latitude", "y"))
    }
    out_of_order_deliveries = [
        ("2023-10-31 23:58:30", date(2023, 11, 1)),
        ("2023-11-01 00:02:30", date(2024, 1, 15)),
        ("2023-11-01 00:00:30", date(2024, 4, 30)),
    ]
    return [
        *(
            record(next(line_numbers), time, timestamp_local=time)
            for time in EDGE_CASE_TIMESTAMPS
        ),
        *(record(next(line_numbers), latitude=text) for text in EDGE_CASE_COORDINATES),
        *(
            record(
                next(line_numbers),
                license_plate=p,
                patroller_id=p,
                license_plate_state=p,
            )
            for p in EDGE_CASE_PLATES
        ),
        *(
            record(
                next(line_numbers),
                license_plate="PILE",
                delivered_on=date(2023, 11, 1) + timedelta(n),
            )
            for n in range(150)
        ),
        *(
            record(next(line_numbers), time, delivered_on=day, **coordinates)
            for time, day in out_of_order_deliveries
        ),
        record(next(line_numbers), "2023-06-01 16:00:50", license_plate="PILE"),
        record(
            next(line_numbers),
            "2023-10-01 12:00:00",
            patroller_id=SWAPPED_VEHICLE,
            **coordinates,
        ),
    ]


def _scan_feed() -> list[dict]:
    defaults = {
        "file_path": "a.csv",
        "delivered_on": date(2024, 1, 10),
        "time_seen": "2023-11-01 08:00:00",
        "scan_side": "r",
        "latitude": "45.5",
        "longitude": "-73.5",
        "plate": "PILE",
    }
    boundary_times = [
        "2023-11-01 07:45:00",
        "2023-11-01 08:15:00",
        "2023-11-01 08:15:00.000001",
    ]
    overrides = [
        *({"time_seen": time} for time in EDGE_CASE_TIMESTAMPS + boundary_times),
        *({"longitude": text} for text in EDGE_CASE_COORDINATES),
        *({"plate": plate} for plate in [*EDGE_CASE_PLATES, None]),
    ]
    return [
        {**defaults, "line_no": line, **override}
        for line, override in enumerate(overrides)
    ]


def _requests() -> list[dict]:
    return [
        make_request(
            1, 9, ("2023-06-01", "2023-06-01"), project_path="/a b+c/../%41 [x]:*/"
        ),
        make_request(
            2,
            9,
            ("2023-06-01", "2023-06-06"),
            ("2023-11-01", "2023-11-04"),
            no_demande="1/bis",
        ),
        make_request(
            3, 9, ("2023-06-02", "2023-06-01"), (None, "2023-06-09"), no_demande="1/bis"
        ),
        make_request(4, 8, ("1969-12-01", "9999-12-31"), project_path=""),
        make_request(-5, 7, dates_collecte=[None], project_path="_hidden"),
    ]


def _registry() -> list[dict]:
    rows = [
        {"id_plaque": key, "id_projet": 9, "plaque": plate}
        for key, plate in enumerate(EDGE_CASE_PLATES)
    ]
    resolved_plate = {
        "id_projet": 9,
        "plaque": "PILE",
        "rta": "Z1Z",
        "plaque_est_valide": True,
    }
    return [
        *rows,
        {"id_plaque": 50, **resolved_plate},
        {"id_plaque": 51, **resolved_plate, "rta": "Z2Z"},
    ]


def _replies() -> list[dict]:
    postal_codes = [
        " z 2w4m4 ",
        "Z2W",
        "Z2W4",
        "ı2W 4M4",
        "Z2W\t4M4",
        "Z2W 4M4\n",
        "",
        None,
    ]
    validity_flags = ["oui", "Non", " OUI", "OUı", "", None, "OUI", "NON"]
    towns = ["  ", "\tTown ", "x" * 49 + " y", "🚗" * 60, None, "A", "B", "C"]
    replies = [
        {
            "reply_id": key,
            "champ2": key,
            "no_plaq": EDGE_CASE_PLATES[key],
            "received_at": NOON,
        }
        | {"code_postal": code, "plaque_valide": flag, "municipalite": town}
        for key, (code, flag, town) in enumerate(
            zip(postal_codes, validity_flags, towns, strict=True)
        )
    ]
    blank_reply = {"reply_id": 20, "champ2": 50, "no_plaq": "PILE", "received_at": NOON}
    return [
        *replies,
        *replies,
        blank_reply,
        {**blank_reply, "reply_id": 21, "champ2": None},
    ]


def _fixes() -> list[dict]:
    wkt_points = [
        " pOiNt( -73.50000000005   45.5 ) ",
        "POINT (100 45)",
        "POINT (1\t2)",
        "POINT (1 2)\n",
        "POINT (1e1 2)",
        "POINT (1 2 3)",
        "POİNT (1 2)",
        "POINT (-0 0)",
        "",
        None,
    ]
    fixes = [
        {"fix_id": key, "sk_f_lect": key, "point_wkt": wkt, "issued_at": NOON}
        for key, wkt in enumerate(wkt_points)
    ]
    return [
        *fixes,
        *fixes,
        {**fixes[7], "fix_id": 30, "sk_f_lect": 0},
        {**fixes[0], "fix_id": 31, "sk_f_lect": None},
    ]


def _road_files() -> list[dict]:
    line = [
        list(make_point(*vertex).values()) for vertex in _shift_south((0, 9), (100, 9))
    ]

    def make_feature(properties, coordinates=line, geometry_type="LineString"):
        return {
            "properties": properties,
            "geometry": {"type": geometry_type, "coordinates": coordinates},
        }

    features = [
        make_feature(
            {
                "Id_Trc": 20,
                "NOM_VOIE": 5,
                "CLASSE": "1",
                "SENS_CIR": 1.0,
                "NB_PLACES": 2**31,
                "x": [1],
            }
        ),
        make_feature({"id_trc": 7}, [[-73, 45, None], [-73.001, 4.5e1, "high"]]),
        make_feature({"id_trc": 1}, [[0, 0], [0, 0]]),
        *(make_feature({"id_trc": key}) for key in ("21", 22.0, None, True, 2**63)),
        *(
            make_feature({"id_trc": 23}, invalid_coords)
            for invalid_coords in (
                [line[0]],
                [line[0], [1]],
                [line[0], ["1", "2"]],
                None,
            )
        ),
        make_feature({"id_trc": 24}, [line], "MultiLineString"),
        make_feature(None),
        None,
        7,
    ]
    valid_json = json.dumps({"features": [make_feature({"id_trc": 25})]})
    json_texts = [
        json.dumps({"features": features}, indent=1),
        valid_json + " x",
        valid_json + valid_json,
        valid_json[:-1],
        f"[{valid_json}]",
        '{"features": "[]"}',
        '{"features": []}',
        "null",
        "",
    ]
    return [
        {"file_id": key, "published_at": NOON, "json_text": text}
        for key, text in enumerate(json_texts, -1)
    ]


def _responses() -> list[dict]:
    values = [
        15,
        "015",
        -5,
        0,
        "-5",
        " 5",
        "5\n",
        "٥",
        1.5,
        5.0,
        True,
        None,
        2**31,
        2**63,
        "9" * 30,
        [5],
    ]
    records = [
        {"_id": value, "ID_TRC": 2, "DUREE_MAX": value, "PANNEAU": value}
        for value in values
    ]
    page = json.dumps(
        {
            "result": {"records": [*records, {"id_trc": 2}, None, 3]},
            "error": {"message": "ignored"},
        }
    )
    responses = [
        (200, page),
        (500, page),
        (200, page + "]"),
        (200, '{"result": {"records": []}}'),
        (200, '{"result": {"records": {}}}'),
        (200, '{"error": {"message": 5}}'),
        (200, ""),
        (200, None),
    ]
    return [
        {
            "response_id": key,
            "fetched_at": NOON,
            "status_code": status,
            "json_text": text,
        }
        for key, (status, text) in enumerate(responses)
    ]


def _zones() -> list[dict]:
    wkt_boundaries = [
        "polygon((0 0,3 3,3 0,0 0))",
        " POLYGON ( (-180 -90, 180 -90, 1.8e2 90, -180 +90, -180. -90) ,\n"
        "(.5 .5, 2 .5, 2 2, .5 2, .5 .5) ) ",
        "polygon((0 0,3 3,3 0,0 0))",
        "POLYGON ((1 1, 1 1, 1 1, 1 1))",
        "POLYGON ((0 0, 4 4, 4 0, 0 4, 0 0))",
        "POLYGON ((150 0, 160 0, 160 9, 150 0))",
        "POLYGON ((0 0, 3 3, 0 0))",
        "POLYGON ((0 0, 3 3, 3 0, 0 1))",
        "POLYGON ((0 0 1, 3 3 1, 3 0 1, 0 0 1))",
        "POLYGON ((0 0, NaN 3, 3 0, 0 0))",
        "POLYGON ((0 0, 3 3, 3 0, 0 0), ())",
        "POLYGON ((0 0, 3 3, 3 0, 0 0)",
        "MULTIPOLYGON (((0 0, 3 3, 3 0, 0 0)))",
        "",
        None,
    ]
    return [
        {"zone_id": key, "id_projet": 9 if key else None, "boundary_wkt": wkt}
        for key, wkt in enumerate(wkt_boundaries)
    ]
