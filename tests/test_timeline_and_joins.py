import random
from datetime import timedelta
from itertools import accumulate, groupby

import pytest
from pyspark.sql import functions as F

from curbline.operators import timeline as scans
from curbline.operators.joins import join_many_to_many, lookup_join
from curbline.operators.sessions import (
    aggregate_into_spans,
    group_spans_by_session,
    number_sessions,
)
from curbline.operators.timeline import Timeline, number_rows
from curbline.session import session_settings
from tests.support import NOON, frame, rows

EVENTS_SCHEMA = "vehicle string, time timestamp, key long, value long"


def make_skewed_events() -> list[tuple]:
    """Return sorted events where one vehicle has half the rows, most with the same timestamp."""
    rng, events = random.Random(3), []
    for key in range(900):
        vehicle = "busy" if key % 2 else rng.choice(["", "é", "🚗", *"abcdefgh"])
        seconds = 50 if key % 3 else rng.randrange(5000)
        value = rng.randrange(-9, 9) if rng.random() < 0.03 else None
        events.append((vehicle, NOON + timedelta(seconds=seconds), key, value))
    return sorted(events)


def test_scans_match_sequential_reference_per_group(spark, any_task_size):
    events = make_skewed_events()
    value = F.col("value")
    result = Timeline.of(
        frame(spark, EVENTS_SCHEMA, events), ["vehicle"], ["time", "key"]
    ).scan(
        number=scans.row_number(),
        total=scans.running_sum(F.zeroifnull(value)),
        least=scans.running_min(value),
        most=scans.remaining_max(value),
        before=scans.previous_non_null(value),
        after=scans.next_non_null(value),
    )
    expected = []
    for _, group in groupby(events, key=lambda event: event[0]):
        group = list(group)
        for i, event in enumerate(group):
            preceding, current, following = (
                [e[3] for e in part if e[3] is not None]
                for part in (group[:i], [event], group[i + 1 :])
            )
            min_max = min(preceding + current, default=None), max(
                current + following, default=None
            )
            expected.append(
                (
                    *event,
                    i + 1,
                    sum(preceding + current),
                    *min_max,
                    ([None] + preceding)[-1],
                    (following + [None])[0],
                )
            )
    assert rows(result.frame) == expected


def test_skewed_group_is_split_despite_tied_timestamps(spark, small_tasks):
    timeline = Timeline.of(
        frame(spark, EVENTS_SCHEMA, make_skewed_events()), ["vehicle"], ["time", "key"]
    )
    slice_counts_df = timeline.sliced.groupBy("vehicle", "_slice").count()
    assert slice_counts_df.agg(F.max("count")).first()[0] <= 80


def test_row_numbers_are_contiguous_regardless_of_partitioning(spark, any_task_size):
    events_df = frame(spark, EVENTS_SCHEMA, make_skewed_events()).repartition(7)
    numbered_df = number_rows(events_df, "number", ["key"], after=10**10)
    assert rows(numbered_df, "key", "number") == [
        (key, 10**10 + key + 1) for key in range(900)
    ]


def test_gap_equal_to_threshold_continues_session(spark, any_task_size):
    gaps = [0, 120, 120.000001, 0, 119, 500] * 30
    times = [
        NOON + elapsed for elapsed in accumulate(timedelta(seconds=s) for s in gaps)
    ]
    events_df = frame(
        spark,
        EVENTS_SCHEMA,
        [("car", time, key, None) for key, time in enumerate(times)],
    )
    session_ids = [
        1 + boundaries for boundaries in accumulate(gap > 120 for gap in gaps)
    ]

    numbered_df = number_sessions(
        Timeline.of(events_df, ["vehicle"], ["time", "key"]), "session", 120
    )
    assert rows(numbered_df, "key", "session") == list(enumerate(session_ids))

    spans = aggregate_into_spans(
        events_df, ["vehicle"], "time", 120, F.count("*").alias("events")
    )
    sessions_df = group_spans_by_session(spans, ["vehicle"], 120).agg(
        F.sum("events").alias("events")
    )
    expected = [
        (times[session_ids.index(n)], session_ids.count(n))
        for n in sorted(set(session_ids))
    ]
    assert rows(sessions_df, "start_time", "events") == expected


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_standard_join(spark, any_task_size, how):
    facts = spark.range(600).selectExpr(
        "if(id % 2 = 0, 4, nullif(id % 17, 1)) AS key", "id"
    )
    lookup = spark.range(20).selectExpr("id % 10 AS key", "id AS value")
    assert rows(lookup_join(facts, lookup, ["key"], how)) == rows(
        facts.join(lookup, "key", how)
    )


def test_key_skewed_on_both_sides_is_split_across_tasks_and_fully_joined(
    spark, small_tasks
):
    left_df = spark.range(400).selectExpr("if(id < 300, 0, id) AS key", "id AS a")
    right_df = spark.range(400).selectExpr("if(id < 200, 0, id) AS key", "id AS b")
    joined_df = join_many_to_many(left_df, right_df, ["key"])
    assert rows(joined_df) == rows(left_df.join(right_df, "key"))
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        partition_counts_df = joined_df.groupBy(F.spark_partition_id()).count()
        assert partition_counts_df.agg(F.max("count")).first()[0] < 60_000 / 3
