"""Tests for merging and validating job settings before execution. All addresses and keys are dummy values."""

from dataclasses import replace

import pytest

from logmirror.errors import JobRefused
from logmirror.operators.events import Policy

AUTO_COMMIT_SETTINGS = {"enable.auto.commit": "TRUE"}


def secure_settings():
    return {
        "security.protocol": "SSL",
        "ssl.key.password": "made-up",
        "group.id": "from-map",
        "client.id": None,
    }


def test_rejects_unknown_policy():
    with pytest.raises(JobRefused, match="truncate"):
        Policy(oversize="truncate")
