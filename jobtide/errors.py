"""Errors raised by the jobs. Messages contain names and counts, never input data."""

from collections.abc import Mapping


class JobtideError(Exception):
    """Base class for errors whose message is safe to log and store."""


class RejectedInputError(JobtideError):
    """Rows failed validation in strict mode, so nothing was published."""

    def __init__(self, counts: Mapping[str, int]):
        self.counts = dict(sorted(counts.items()))
        summary = ", ".join(
            f"{reason}: {count}" for reason, count in self.counts.items()
        )
        super().__init__(f"Input rejected ({summary})")


class ConcurrentCommitError(JobtideError):
    """Another writer committed to the store first; the transaction must be retried."""
