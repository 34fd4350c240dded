"""Validate sketches against exact counts and evaluate models on held-out data."""

import gzip
import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta
from statistics import fmean

from logmirror.models.gzip_size import TRAIN_CUTOFF
from logmirror.models.traffic import FORECAST_DAY
from logmirror.schemas import MAX_PACKET_BYTES
from tests.support import (
    assert_same_rows,
    parametrize_job,
    group_rows_by,
    place,
    read_stored_records,
    read_stored_rows,
)

ALL = ("sample", "larger_sample", "awkward")
SAMPLES = ("sample", "larger_sample")


def read_keyed_rows(data_dir):
    return [
        row
        for row in read_stored_rows(data_dir, "log_records")
        if row["record_key"] is not None
    ]


def hourly_counts(data_dir):
    records = read_stored_records(data_dir).values()
    return Counter(
        (row["topic"], row["arrived_at"].replace(minute=0, second=0, microsecond=0))
        for row in records
    )


def read_later_values(data_dir):
    held_out = [
        row
        for row in read_stored_rows(data_dir, "log_records")
        if row["arrived_at"] >= TRAIN_CUTOFF
    ]
    return {
        place(row): row["record_value"]
        for row in held_out
        if row["record_value"] is not None
    }


@parametrize_job("approx_distinct_keys", ALL)
def test_distinct_key_estimates_are_within_five_percent(result, data_dir):
    keys = defaultdict(list)
    for row in read_keyed_rows(data_dir):
        for period in ("all", row["arrived_at"].date().isoformat()):
            keys[row["topic"], period].append(row["record_key"])
    assert_same_rows(
        result.drop_columns("approx_keys"),
        [(*period, len(seen)) for period, seen in keys.items()],
    )
    for row in result.to_pylist():
        exact = len(set(keys[row["topic"], row["period"]]))
        assert abs(row["approx_keys"] - exact) <= 0.05 * exact


@parametrize_job("approx_size_quantiles", ALL)
def test_size_quantiles_are_observed_values_within_rank_error(result, data_dir):
    by_topic = group_rows_by(
        (
            row
            for row in read_stored_rows(data_dir, "log_records")
            if row["record_value"] is not None
        ),
        "topic",
    )
    assert len(result) == len(by_topic)
    for row in result.to_pylist():
        sizes = sorted(
            len(record["record_value"]) for record in by_topic[row["topic"],]
        )
        exact = len(sizes), sizes[-1], sum(size > MAX_PACKET_BYTES for size in sizes)
        assert (row["n_rows"], row["max_bytes"], row["n_oversize"]) == exact
        for percentile in (50, 90, 99):
            estimate = row[f"p{percentile}_bytes"]
            ranks = range(
                bisect_left(sizes, estimate) + 1, bisect_right(sizes, estimate) + 1
            )
            assert (
                min(abs(rank - percentile / 100 * len(sizes)) for rank in ranks)
                <= 0.002 * len(sizes) + 1
            )


@parametrize_job("approx_hot_keys", ALL)
def test_hot_keys_include_all_above_two_percent_and_none_below_one(result, data_dir):
    rows = read_keyed_rows(data_dir)
    topic_counts = Counter(row["topic"] for row in rows)
    key_counts = Counter((row["topic"], row["record_key"].hex()) for row in rows)
    reported = {(row["topic"], row["key_hex"]): row for row in result.to_pylist()}
    assert {
        key for key, count in key_counts.items() if count >= 0.02 * topic_counts[key[0]]
    } <= set(reported)
    for key, row in reported.items():
        assert row["topic_rows"] == topic_counts[key[0]]
        assert (
            abs(row["approx_rows"] - key_counts[key])
            <= 0.01 * row["topic_rows"]
            <= key_counts[key]
        )


@parametrize_job("gzip_size_model", ALL)
def test_predicts_positive_size_for_every_held_out_value(result, data_dir):
    expected = [
        (*position, len(value))
        for position, value in read_later_values(data_dir).items()
    ]
    assert_same_rows(result.drop_columns("predicted_bytes"), expected)
    assert all(0 < size < math.inf for size in result["predicted_bytes"].to_pylist())


@parametrize_job("gzip_size_model", SAMPLES)
def test_gzip_size_mape_is_within_ten_percent_and_no_worse_than_baseline(
    result, data_dir
):
    labels = {
        position: len(gzip.compress(value, compresslevel=6))
        for position, value in read_later_values(data_dir).items()
    }
    mape = fmean(
        abs(row["predicted_bytes"] / labels[place(row)] - 1)
        for row in result.to_pylist()
    )
    baseline_mape = fmean(
        abs(0.6 * row["plain_bytes"] / labels[place(row)] - 1)
        for row in result.to_pylist()
    )
    assert mape <= min(0.1, baseline_mape)


@parametrize_job("send_throttle_model", ALL)
def test_predicts_probability_for_every_held_out_send(result, data_dir):
    first_attempts = [
        row
        for row in read_stored_rows(data_dir, "send_attempts")
        if row["attempt_no"] == 0 and row["outcome"]
    ]
    expected = {
        (row["send_id"], row["outcome"] == "busy")
        for row in first_attempts
        if row["started_at"] >= TRAIN_CUTOFF
    }
    assert_same_rows(result.drop_columns("probability"), expected)
    assert all(0 <= prob <= 1 for prob in result["probability"].to_pylist())


@parametrize_job("send_throttle_model", ["larger_sample"])
def test_throttle_model_meets_auc_threshold_and_is_calibrated(result):
    rows = result.to_pylist()
    positives, negatives = (
        sorted(r["probability"] for r in rows if r["throttled"] is label)
        for label in (True, False)
    )
    auc = fmean(
        bisect_left(negatives, prob) + bisect_right(negatives, prob)
        for prob in positives
    ) / (2 * len(negatives))
    assert auc >= 0.68
    assert abs(fmean(positives + negatives) - len(positives) / len(rows)) <= 0.03


@parametrize_job("throughput_forecast", ALL)
def test_forecast_covers_every_hour_of_every_known_topic(result, data_dir):
    counts = hourly_counts(data_dir)
    topics = {
        topic
        for topic, hour in counts
        if FORECAST_DAY - timedelta(days=6) <= hour < FORECAST_DAY
    }
    topic_hours = [
        (topic, FORECAST_DAY + timedelta(hours=hour))
        for topic in topics
        for hour in range(24)
    ]
    assert_same_rows(
        result.drop_columns("forecast_records"),
        [(*key, counts[key]) for key in topic_hours],
    )
    assert all(
        0 <= forecast < math.inf for forecast in result["forecast_records"].to_pylist()
    )


@parametrize_job("throughput_forecast", SAMPLES)
def test_forecast_error_is_at_most_ten_percent_above_seasonal_mean_baseline(
    result, data_dir
):
    counts = hourly_counts(data_dir)
    error = 0
    baseline_error = 0
    for row in result.to_pylist():
        baseline = fmean(
            counts[row["topic"], row["hour_start"] - timedelta(days=lag)]
            for lag in range(1, 7)
        )
        error += abs(row["forecast_records"] - row["actual_records"])
        baseline_error += abs(baseline - row["actual_records"])
    assert error <= 1.1 * baseline_error


@parametrize_job("traffic_anomalies", ALL)
def test_every_hour_with_traffic_is_scored(result, data_dir):
    active_hours = result.select(["topic", "hour_start", "n_records"]).filter(
        result["n_records"].to_numpy() > 0
    )
    assert_same_rows(
        active_hours, [(*key, count) for key, count in hourly_counts(data_dir).items()]
    )
    assert all(
        math.isfinite(row["volume_score"] + row["size_score"])
        for row in result.to_pylist()
    )


@parametrize_job("traffic_anomalies", SAMPLES)
def test_false_positive_rate_is_low_on_normal_traffic(result):
    assert (
        fmean(
            row["surge"] or row["silence"] or row["size_shift"]
            for row in result.to_pylist()
        )
        < 0.05
    )
