"""Tests for rate limits against a simulated queue, and for traffic models on a log with injected anomalies."""

import random
from collections import Counter, deque
from itertools import accumulate, count

from logmirror.capacity.rate_limits import schedule_records, find_min_rate_limits
from logmirror.models.traffic import forecast_day, score_hourly_anomalies
from logmirror.operators.scans import SLICE_SHIFT
from tests.support import START, at, make_df, group_rows_by, record, collect_dicts


def waits(arrivals, limit):
    """Return the number of batches each record waits, given the records' arrival batches in offset order."""
    queue = deque(accumulate(arrivals, max))
    delays = []
    for batch in count(queue[0]):
        for _ in range(limit):
            if queue and queue[0] <= batch:
                delays.append(batch - queue.popleft())
        if not queue:
            return delays


def test_schedules_and_min_limits_match_simulation_for_bursts_across_slice_boundary(
    spark,
):
    rng = random.Random(8)
    boundary = -int(START.timestamp() // 5) % (1 << SLICE_SHIFT)
    arrivals = {}
    for partition, stddev in enumerate([0, 1, 3, 10, 10, 30, 30, 100]):
        batches = sorted(boundary + int(rng.gauss(0, stddev)) for _ in range(400))
        arrivals[partition] = [batch - rng.choice([0, 0, 0, 4]) for batch in batches]
    records = [
        record(3 * index, src_partition=partition, arrived_at=at(5 * batch))
        for partition, batches in arrivals.items()
        for index, batch in enumerate(batches)
    ]
    log_df = make_df(spark, "log_records", records + records[::7])

    schedule = group_rows_by(
        collect_dicts(schedule_records(log_df, limit=4).orderBy("src_offset")),
        "src_partition",
    )
    limits = {
        row["src_partition"]: row["min_limit"]
        for row in collect_dicts(find_min_rate_limits(log_df))
    }
    for partition, batches in arrivals.items():
        assert [row["waited_batches"] for row in schedule[partition,]] == waits(
            batches, 4
        )
        assert limits[partition] == next(
            limit for limit in count(1) if max(waits(batches, limit)) <= 12
        )


def make_weekly_log(volumes=None, sizes=None):
    """Yield a week of log records with high daytime and low nighttime traffic.

    ``volumes`` and ``sizes`` override the record count and value size for specific hours.
    """
    rng, offsets = random.Random(9), count()
    for hour in range(7 * 24):
        for _ in range(
            (volumes or {}).get(
                hour, rng.randint(-4, 4) + (50 if 8 <= hour % 24 < 20 else 20)
            )
        ):
            value = bytes((sizes or {}).get(hour, rng.randint(40, 60)))
            yield record(
                next(offsets), value, arrived_at=at(rng.randrange(3_600), hours=hour)
            )


def test_flags_only_injected_surge_silence_and_size_shift(spark):
    hourly_scores = collect_dicts(
        score_hourly_anomalies(
            make_df(
                spark,
                "log_records",
                make_weekly_log(volumes={27: 120, 60: 0}, sizes={110: 900}),
            )
        )
    )
    anomalies = {
        (flag, row["hour_start"])
        for row in hourly_scores
        for flag in ("surge", "silence", "size_shift")
        if row[flag]
    }
    assert anomalies == {
        ("surge", at(hours=27)),
        ("silence", at(hours=60)),
        ("size_shift", at(hours=110)),
    }


def test_flags_nearly_empty_hour_as_silence(spark):
    hourly_scores = collect_dicts(
        score_hourly_anomalies(
            make_df(spark, "log_records", make_weekly_log(volumes={60: 1}))
        )
    )
    assert [row["hour_start"] for row in hourly_scores if row["silence"]] == [
        at(hours=60)
    ]


def test_forecast_follows_daily_seasonality_without_data_leakage(spark):
    history = [row for row in make_weekly_log() if row["arrived_at"] < at(days=6)]
    spike = [
        record(10**6 + index, arrived_at=at(days=6, hours=3)) for index in range(500)
    ]
    log_dfs = (
        make_df(spark, "log_records", rows) for rows in (history, history + spike)
    )
    baseline, with_spike = (
        collect_dicts(forecast_day(log_df, at(days=6))) for log_df in log_dfs
    )
    assert Counter(row["forecast_records"] for row in baseline) == Counter(
        row["forecast_records"] for row in with_spike
    )
    assert all(
        abs(row["forecast_records"] - (50 if 8 <= row["hour_start"].hour < 20 else 20))
        < 5
        for row in baseline
    )
