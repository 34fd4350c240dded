"""Tests for converting records to events: decoding, adapting, compressing and sizing."""

import gzip
import threading

import pytest

from logmirror.errors import JobRefused
from logmirror.mirroring.adapting import adapter_function
from tests.support import at


def test_rejects_missing_or_unserializable_adapter_before_reading(spark):
    lock = threading.Lock()
    for adapter in (None, "no.such:adapter", lambda _: bytes(lock.locked())):
        with pytest.raises(JobRefused) as exc_info:
            adapter_function(spark, "/no/such/folder", adapter)
        assert exc_info.value.status == "unknown_adapter"
