"""Tests for GeoJSON and open-data sources. All inputs are synthetic, some deliberately invalid."""

import json

import pytest

from curbline.operators.checks import IntegrityError
from curbline.plans.roads import load_network
from curbline.sources import geojson, open_data
from tests.support import frame, rows
from tests.test_cli import make_feature

pytestmark = pytest.mark.usefixtures("plain_session")


def documents(spark, **texts):
    return frame(spark, "file_name string, json_text string", texts.items())


def make_feature_collection(*features) -> str:
    return json.dumps({"features": features})


def test_document_over_variant_size_limit_loads_atomically(spark, warehouse, tmp_path):
    text = make_feature_collection(
        *(make_feature(n, n) | {"note": f"{n:10}" * 1020} for n in range(14_000))
    )
    assert len(text) > 135 * 2**20
    (tmp_path / "city.geojson").write_text(text)
    (tmp_path / "cut.geojson").write_text(
        make_feature_collection(make_feature(-1, 0), make_feature(-2, 0))[:-1]
    )

    documents_df = geojson.read_documents(spark, str(tmp_path))
    assert load_network(warehouse, documents_df, ["file_name"]) == 14_000

    assert rows(warehouse.table("rejected_road_features").read(), "file_name") == [
        ("cut.geojson",)
    ]


def test_duplicate_json_keys_are_accepted_and_use_last_value(spark):
    text = make_feature_collection(make_feature(1, 0)).replace(
        '"ID_TRC": 1', '"ID_TRC": 1, "ID_TRC": 2'
    )
    roads_df = geojson.parse_road_features(
        documents(spark, a=text.replace("{", '{"NOTE": 1, "NOTE": 2, '))
    )
    assert rows(roads_df, "segment", "problem") == [(2, None)]

    success_body = (
        '{"help": 1, "help": 2, "result": {"records": [{"_id": 1, "_id": "7"}]}}'
    )
    error_body = '{"error": {"message": "first", "message": "last"}}'
    responses_df = frame(
        spark,
        "portal_responses",
        [(1, None, 200, success_body), (2, None, 500, error_body)],
    )
    records_df = open_data.parse_response_records(responses_df)
    assert rows(records_df, "response_id", "record_id", "error_message") == [
        (1, 7, None),
        (2, None, "last"),
    ]


def test_invalid_road_features_are_rejected_with_reason(spark, warehouse):
    point = {
        "properties": {"id_trc": 3},
        "geometry": {"type": "Point", "coordinates": [1, 2]},
    }
    documents_df = documents(
        spark,
        a=make_feature_collection(
            make_feature(1, 0),
            make_feature("2", 0),
            point,
            json.dumps(make_feature(4, 0)),
        ),
        b=make_feature_collection(make_feature(5, 0)) + "]",
        c='{"features": [NaN]}',
        d='{"features": {}}',
        e=make_feature_collection(),
    )
    assert load_network(warehouse, documents_df, ["file_name"]) == 1
    rejected = rows(warehouse.table("rejected_road_features").read())
    assert [row[:3] for row in rejected] == [
        ("a", 2, "id_trc is not an integer"),
        ("a", 3, "geometry is not a line"),
        ("a", 4, "id_trc is not an integer"),
        *((name, None, "not a complete feature collection") for name in "bcd"),
    ]
    assert json.loads(rejected[1][3]) == point


@pytest.mark.parametrize(
    "texts",
    [{}, {"a": "{"}, {"a": "{", "b": make_feature_collection(make_feature(2, 0))}],
)
def test_cautious_load_preserves_network_on_empty_or_malformed_input(
    spark, warehouse, texts
):
    load_network(
        warehouse,
        documents(spark, a=make_feature_collection(make_feature(1, 0))),
        ["file_name"],
        True,
    )
    with pytest.raises(IntegrityError, match="kept the network"):
        load_network(warehouse, documents(spark, **texts), ["file_name"], cautious=True)
    assert rows(warehouse.roads().read(), "segment") == [(1,)]
