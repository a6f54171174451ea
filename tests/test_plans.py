"""Tests for physical plan properties that must hold regardless of data size."""

import pytest

from curbline.analytics.studies import study_reads
from curbline.queries import get_catalogue
from curbline.sources.dataset import load
from tests.support import frame, get_query_plan, make_request

PAIRING_QUERIES = [
    "cross_vendor_agreement",
    "infraction_hotspots",
    "misread_plate_pairs",
    "study_calendar_coverage",
    "study_overlap",
    "study_zone_counts",
]


@pytest.mark.parametrize("name", PAIRING_QUERIES)
def test_pairing_queries_use_only_equi_joins(spark, data_dir, checkpoints, name):
    plans = [
        get_query_plan(get_catalogue()[name](spark, data_dir)),
        *(plan for plan, _ in checkpoints),
    ]
    for forbidden in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"):
        assert not any(forbidden in plan for plan in plans)


def test_study_date_filters_are_pushed_down_to_scan(spark, data_dir):
    study = make_request(
        1, 1, ("2023-01-02", "2023-01-03"), ("2023-09-08", "2023-09-09")
    )
    result_df = study_reads(
        load(spark, data_dir, "plate_reads"), frame(spark, "study_requests", [study])
    )
    pushed_filters = next(
        line
        for line in get_query_plan(result_df).splitlines()
        if "PushedFilters" in line
    )
    assert "LessThanOrEqual(date_lecture,2023-01-03)" in pushed_filters
    assert "GreaterThanOrEqual(date_lecture,2023-09-08)" in pushed_filters
