"""Errors that callers are expected to handle."""


class JobRefused(ValueError):
    """Raised when a job's arguments or settings are invalid, before anything is read or written."""

    def __init__(self, status: str, message: str):
        super().__init__(message)
        self.status = status


class UndeliverableRecord(RuntimeError):
    """Raised when a record in a batch cannot be sent and the job's policy does not allow skipping it."""

    def __init__(
        self, reason: str, topic: str, partition: int, offset: int, nbytes: int | None
    ):
        detail = (
            f"is too big for the hub ({nbytes} bytes)"
            if reason == "oversize"
            else f"cannot be sent ({reason})"
        )
        super().__init__(f"record {topic}/{partition}/{offset} {detail}")
        self.reason = reason
        self.place = (topic, partition, offset)
