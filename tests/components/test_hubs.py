"""Tests for hub sends and retries. Connection strings and keys are dummy values."""

import json
import uuid

import pytest

from logmirror.errors import JobRefused
from logmirror.operators.adapters import tagged
from logmirror.operators.events import EventConfig
from logmirror.sinks.delivery import Sender
from logmirror.sinks.hubs import QUARANTINE_SCHEMA, EndpointHub, TableHub
from logmirror.sinks.retry import RetryPolicy
from logmirror.sinks.tables import AppendTable
from tests.support import make_df, record

NO_BACKOFF_POLICY = RetryPolicy(first_wait=0)


def make_flaky_action(n_failures, error, action=lambda: "done"):
    """Wrap ``action`` to raise ``error`` on its first ``n_failures`` calls, and return the wrapper and its call log."""
    calls = []

    def flaky_action(*args):
        calls.append(args)
        if len(calls) <= n_failures:
            raise error
        return action(*args)

    return flaky_action, calls


def send(folder, hub, records):
    quarantine = AppendTable(folder / "quarantine", QUARANTINE_SCHEMA)
    sender = Sender(hub, quarantine, "job", rules=EventConfig(tagged, max_bytes=10))
    sender.send_records(make_df(folder.spark, "log_records", records))


def test_backoff_doubles_up_to_max_delay():
    delays = RetryPolicy().waits()
    assert (len(delays), delays[:3], delays[-1]) == (30, [0.1, 0.2, 0.4], 30)
    assert delays == sorted(delays)


def test_retries_up_to_thirty_times_after_first_attempt():
    assert NO_BACKOFF_POLICY.run(make_flaky_action(30, TimeoutError())[0]) == "done"
    failing_action, calls = make_flaky_action(31, TimeoutError())
    with pytest.raises(TimeoutError):
        NO_BACKOFF_POLICY.run(failing_action)
    assert len(calls) == 31


def test_non_transient_error_is_not_retried():
    failing_action, calls = make_flaky_action(1, ValueError())
    with pytest.raises(ValueError):
        NO_BACKOFF_POLICY.run(failing_action)
    assert len(calls) == 1


def test_table_hub_retries_write_after_storage_error(folder):
    hub = TableHub(folder, "hub", NO_BACKOFF_POLICY)
    hub.table.write, calls = make_flaky_action(
        2, RuntimeError("java.io.IOException: disk is busy"), hub.table.write
    )
    send(folder, hub, [record(0)])
    assert (len(calls), hub.read().count()) == (3, 1)


def test_endpoint_hub_builds_kafka_options_from_connection_string_and_name():
    options = EndpointHub(
        'Endpoint=sb://hubs.invalid/;SharedAccessKey=made"up', "orders"
    ).options
    assert (options["kafka.bootstrap.servers"], options["topic"]) == (
        "hubs.invalid:9093",
        "orders",
    )
    assert options["kafka.sasl.jaas.config"].endswith(
        'SharedAccessKey=made\\"up;EntityPath=orders";'
    )
    assert (options["kafka.retries"], options["kafka.max.request.size"]) == (
        "30",
        "262144",
    )
    with pytest.raises(JobRefused, match="no endpoint"):
        EndpointHub("SharedAccessKey=made-up", "orders")
