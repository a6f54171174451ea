"""Tests that the models learn a synthetic signal without data leakage."""

import random
from datetime import date, timedelta

import pytest

from curbline.analytics import models
from curbline.operators.roads import normalize_road_columns
from tests.support import NOON, frame, read, make_road, rows

LAPS_SCHEMA = "sk_d_vehicule string, segment long, tour int, horodatage_tour timestamp, plates long"
SECONDS_PER_MONTH = 31 * 86_400


@pytest.fixture
def streets(spark):
    roads = [
        make_road(1, (0, 0), (99, 0), classe=3, nb_places=20),
        make_road(2, (0, 200), (99, 200), nb_places=4),
    ]
    road_with_nulls = make_road(
        3, (0, 400), (99, 400), classe=None, nb_places=None, sens_cir=None
    )
    return normalize_road_columns(
        frame(spark, "road_segments", [*roads, road_with_nulls])
    )


def test_infraction_risk_fits_history_and_ignores_labels_after_cutoff(
    spark, streets, tmp_path
):
    def build_features(reads):
        return models.risk_features(frame(spark, "plate_reads", reads), streets)

    arterial_reads = [
        read(key, at=(50, 3), ind_infraction=key % 2) for key in range(400)
    ]
    quiet_street_reads = [
        read(key, at=(50, 203), ind_infraction=int(key % 20 == 0))
        for key in range(400, 800)
    ]
    post_cutoff_reads = [
        read(key, SECONDS_PER_MONTH, (50, 203), ind_infraction=1)
        for key in range(800, 1600)
    ]
    history_df = build_features(arterial_reads + quiet_street_reads + post_cutoff_reads)
    models.fit_infraction_risk(history_df, date(2023, 7, 1), str(tmp_path / "model"))

    holdout_reads = [
        read(1, SECONDS_PER_MONTH, (9, 3)),
        read(2, SECONDS_PER_MONTH, (9, 203)),
        read(3, SECONDS_PER_MONTH, None, province_plaque="ZZ"),
    ]
    scored_df = models.score_infraction_risk(
        build_features(holdout_reads), str(tmp_path / "model")
    )
    arterial_risk, quiet_street_risk, unmatched_risk = (
        risk for _, risk in rows(scored_df, "sk_f_lect", "risk")
    )
    assert (arterial_risk, quiet_street_risk) == pytest.approx((0.5, 0.05), abs=0.06)
    assert quiet_street_risk < unmatched_risk < arterial_risk


def test_occupancy_forecast_fits_history_and_handles_unseen_segments(
    spark, streets, tmp_path
):
    train_laps = [
        ("car", segment, n, NOON, plates + n % 2)
        for segment, plates in ((1, 12), (2, 2))
        for n in range(40)
    ]
    holdout_laps = [
        ("car", segment, 99, NOON + timedelta(days=35), 500) for segment in (1, 2, 3, 4)
    ]
    models.fit_occupancy(
        frame(spark, LAPS_SCHEMA, train_laps + holdout_laps),
        streets,
        NOON + timedelta(days=1),
        str(tmp_path),
    )
    forecast_df = models.forecast_occupancy(
        frame(spark, LAPS_SCHEMA, holdout_laps), streets, str(tmp_path)
    )
    predicted = [plates for _, plates in rows(forecast_df, "segment", "predicted")]
    assert predicted[:2] == pytest.approx([12.5, 2.5], abs=0.2)
    assert all(0 <= plates < 20 for plates in predicted[2:])


def test_plate_validity_score_has_no_label_leakage(spark):
    # Synthetic data: in this test, valid plates have six characters and misreads have five.
    rng = random.Random(9)
    plates = [
        f"A{number:03}BC"[: 6 if number % 4 else 5]
        for number in rng.sample(range(1000), 300)
    ]

    def compute_scores(first_label: bool) -> list[float]:
        labels = [first_label, *(len(plate) == 6 for plate in plates[1:]), first_label]
        registry = [
            {
                "id_plaque": key,
                "id_projet": key,
                "plaque": plate,
                "plaque_est_valide": label,
            }
            for key, (plate, label) in enumerate(
                zip([*plates, plates[0]], labels, strict=True)
            )
        ]
        scored_df = models.score_plate_validity(
            frame(spark, "plate_registry", registry), frame(spark, "plate_reads", [])
        )
        return [score for _, score in rows(scored_df, "id_plaque", "p_valid")]

    scores_if_valid = compute_scores(True)
    scores_if_invalid = compute_scores(False)
    assert (
        scores_if_valid[0]
        == scores_if_valid[-1]
        == pytest.approx(scores_if_invalid[0], abs=1e-12)
    )
    assert [score > 0.5 for score in scores_if_valid[:-1]] == [
        len(plate) == 6 for plate in plates
    ]


@pytest.mark.parametrize(("plates", "clusters"), [((10, 2), [1, 1]), ((10, 3), [1, 2])])
def test_cluster_count_is_capped_at_distinct_profile_count(
    spark, streets, plates, clusters
):
    laps_df = frame(
        spark,
        LAPS_SCHEMA,
        [("car", segment, 1, NOON, count) for segment, count in enumerate(plates, 1)],
    )
    actual = rows(
        models.cluster_occupancy_profiles(laps_df, streets),
        "segment",
        "cluster_no",
        "distance",
    )
    assert actual == [(1, clusters[0], 0), (2, clusters[1], 0)]
