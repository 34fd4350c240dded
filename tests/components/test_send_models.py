"""Tests for the throttling model in a Spark session previously used by other jobs."""

import pytest
from pyspark.sql import Observation
from pyspark.sql.functions import count

from logmirror.models.sends import send_throttle_model
from tests.support import at, collect_dicts, write_tables


def make_attempt(send_id):
    """Build a synthetic first send attempt. Sends are one hour apart, and every fourth is large and throttled."""
    n_bytes, outcome = (200_000, "busy") if send_id % 4 == 0 else (1_000, "ok")
    sender_fields = {
        "group_id": "g",
        "worker": [None, "a", "b"][send_id % 3],
        "started_at": at(hours=send_id),
    }
    return {
        "send_id": send_id,
        "attempt_no": 0,
        "n_bytes": n_bytes,
        "outcome": outcome,
    } | sender_fields


def test_probabilities_are_unchanged_after_session_observes_metrics(spark, tmp_path):
    session = spark.newSession()
    data_dir = write_tables(
        tmp_path, send_attempts=[make_attempt(send_id) for send_id in range(72)]
    )

    def predict_probabilities():
        scored_df = send_throttle_model(session, data_dir, train_until=at(hours=48))
        return {row["send_id"]: row["probability"] for row in collect_dicts(scored_df)}

    before = predict_probabilities()
    observation = Observation()
    session.range(3).observe(observation, count("*").alias("n_rows")).collect()
    assert observation.get == {"n_rows": 3}
    after = predict_probabilities()

    assert after == pytest.approx(before)
    assert sorted(after) == list(range(48, 72))
    assert {
        send_id for send_id, probability in after.items() if probability > 0.5
    } == set(range(48, 72, 4))
