"""Fault injection helpers that crash a job just before or after a table commit."""

from __future__ import annotations

import itertools
from unittest import mock

from crewbook.folders import Folder


class SimulatedCrash(Exception):
    """Raised to simulate a job crash."""


def crash_at_commit(commit_number: int, after: bool = False):
    """Return a context manager that raises `SimulatedCrash` on the given commit (1-based).

    The crash happens just before the commit takes effect, or just after it if `after` is true.
    """
    original_create_text = Folder.create_text
    commit_counter = itertools.count(1)

    def failing_create_text(folder: Folder, name: str, text: str) -> None:
        should_crash = next(commit_counter) == commit_number
        if after or not should_crash:
            original_create_text(folder, name, text)
        if should_crash:
            raise SimulatedCrash("stopped by the test")

    return mock.patch.object(Folder, "create_text", failing_create_text)
