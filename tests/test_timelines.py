"""Check sessions, gaps and threshold crossings against plain Python, with and without hot keys."""

from collections import defaultdict
from datetime import datetime, timedelta
from itertools import pairwise
from random import Random

import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows
from viewtally.operators import skew
from viewtally.operators.timelines import gaps, sessions, find_threshold_crossings

MIDNIGHT = datetime(2023, 3, 12)


def _generate_events() -> list[tuple]:
    rng = Random(3)
    gap_seconds = [
        0,
        0,
        0.000001,
        0.5,
        20,
        59,
        60,
        600,
        1799.999999,
        1800,
        1800.000001,
        90_000,
    ]
    events = [(None, MIDNIGHT, "x", 700.0), ("timeless", None, "x", 700.0)]
    for key in ["", *map(str, range(25))]:
        time = MIDNIGHT - timedelta(hours=1)
        for _ in range(rng.randrange(1, 60)):
            time += timedelta(seconds=rng.choice(gap_seconds))
            events.append(
                (key, time, rng.choice([None, *"xyz"]), rng.choice([0.5, 30.0]))
            )
    events += [
        ("at the limit", MIDNIGHT + timedelta(seconds=n), "x", 0.1) for n in range(3000)
    ]
    rng.shuffle(events)
    return events


EVENTS = _generate_events()


def group_events_by_key() -> dict[str, list[tuple]]:
    by_key = defaultdict(list)
    for key, time, title, amount in EVENTS:
        if key is not None and time is not None:
            by_key[key].append((time, title, amount))
    return {key: sorted(rows, key=lambda row: row[0]) for key, rows in by_key.items()}


@pytest.fixture(params=["no key is hot", "every key is hot", "some keys are hot"])
def events(request, spark, monkeypatch):
    df = spark.createDataFrame(
        EVENTS, "key string, time timestamp_ntz, title string, n double"
    )
    hashes = sorted(row[0] for row in df.select(F.xxhash64("key")).distinct().collect())
    hot_hashes = {"no key is hot": [], "every key is hot": hashes}.get(
        request.param, hashes[::2]
    )
    monkeypatch.setattr(skew, "hot_keys", lambda *_: dict.fromkeys(hot_hashes, 2))
    return df


def test_sessions_split_when_gap_exceeds_timeout(events):
    expected = []
    for key, rows in group_events_by_key().items():
        key_sessions = [[rows[0]]]
        for prev_row, row in pairwise(rows):
            if row[0] - prev_row[0] > timedelta(seconds=1800):
                key_sessions.append([])
            key_sessions[-1].append(row)
        for session in key_sessions:
            times, titles, amounts = zip(*session)
            title_count = len(set(titles) - {None})
            expected.append(
                (key, times[0], times[-1], len(times), sum(amounts), title_count)
            )
    assert_same_rows(sessions(events, "key", "time", 1800, ["n"], "title"), expected)


def test_gaps_are_computed_between_distinct_timestamps(events):
    expected = [
        (key, (later - earlier).total_seconds())
        for key, rows in group_events_by_key().items()
        for earlier, later in pairwise(sorted({time for time, _, _ in rows}))
    ]
    assert_same_rows(gaps(events, ["key"], "time"), expected)


def test_crossing_requires_total_strictly_above_threshold(events):
    expected = []
    for key, rows in group_events_by_key().items():
        total_tenths, times_above_threshold = 0, []
        for time, _, amount in rows:
            total_tenths += round(10 * amount)
            if total_tenths > 3000:
                times_above_threshold.append(time)
        if times_above_threshold:
            expected.append(
                (key, total_tenths / 10, len(rows), times_above_threshold[0])
            )
    assert 5 < len(expected) < 25
    assert_same_rows(
        find_threshold_crossings(events, ["key"], "time", "n", 300), expected
    )
