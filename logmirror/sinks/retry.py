"""Retry sends that fail with transient errors."""

import logging
import re
import time
from collections.abc import Callable
from dataclasses import dataclass
from typing import TypeVar

Result = TypeVar("Result")

# Matches Spark job errors caused by storage, network or executor failures, as opposed to bugs in the job.
TRANSIENT_ERROR_PATTERN = re.compile(
    r"(IO|Socket|SocketTimeout|Connect)Exception|ExecutorLostFailure"
)


def is_transient(error: Exception) -> bool:
    """Return whether ``error`` is retryable. Hub clients signal this with ``ConnectionError`` or ``TimeoutError``."""
    return isinstance(error, (ConnectionError, TimeoutError)) or bool(
        TRANSIENT_ERROR_PATTERN.search(str(error))
    )


@dataclass(frozen=True)
class RetryPolicy:
    """Retries up to ``retries`` times, with exponential backoff from ``first_wait`` to ``longest_wait`` seconds."""

    retries: int = 30
    first_wait: float = 0.1
    longest_wait: float = 30.0

    def waits(self) -> list[float]:
        return [
            min(self.first_wait * 2**attempt, self.longest_wait)
            for attempt in range(self.retries)
        ]

    def run(self, action: Callable[..., Result], *args) -> Result:
        """Call ``action`` until it succeeds, raises a non-transient error, or exhausts the retries."""
        for delay in self.waits():
            try:
                return action(*args)
            except Exception as error:
                if not is_transient(error):
                    raise
                logging.getLogger(__name__).warning(
                    "send failed (%s); next try in %.1f s", type(error).__name__, delay
                )
            time.sleep(delay)
        return action(*args)
