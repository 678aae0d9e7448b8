"""Fault injection that fails a job after its files are written but before they are published."""

from itertools import count
from unittest.mock import patch

from closebook.sources.versions import VersionLog


class InjectedFailure(Exception):
    """The job was stopped on purpose."""


def fail_before_publish(publication):
    """Return a patch that raises `InjectedFailure` on publish call number `publication` (1-based)."""
    original_publish = VersionLog.publish
    attempts = count(1)

    def publish_or_fail(log, entry):
        if next(attempts) == publication:
            raise InjectedFailure("stopped on purpose")
        original_publish(log, entry)

    return patch.object(VersionLog, "publish", publish_or_fail)
