"""Mirror partitioned event logs into a hub with Spark, with auditing, monitoring and capacity planning."""

import sys

from pyspark import cloudpickle

from logmirror.errors import JobRefused, UndeliverableRecord
from logmirror.operators.adapters import ColumnAdapter, Record
from logmirror.operators.events import SET_ASIDE, Policy
from logmirror.session import build_session

__version__ = "0.1.0"
__all__ = [
    "SET_ASIDE",
    "ColumnAdapter",
    "JobRefused",
    "Policy",
    "Record",
    "UndeliverableRecord",
    "build_session",
]

# Pickle the helpers that run in Python workers by value, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
