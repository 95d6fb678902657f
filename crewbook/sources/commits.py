"""A commit log of numbered files recording which directories make up a published table."""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass, field

from pyspark.sql import SparkSession

from crewbook.folders import Folder


@dataclass(frozen=True)
class Commit:
    """A table snapshot. Commit number 0 means nothing has been published yet."""

    number: int = 0
    schema: dict = field(default_factory=dict)
    folders: list[str] = field(default_factory=list)
    batch: int | None = None


class CommitLog:
    """A directory of commits, numbered consecutively from 1."""

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Folder(spark, path)
        self._seen = Commit()

    def latest(self) -> Commit:
        """Find the latest commit by exponential search, as a stream's log is too long to list."""
        number, step = self._seen.number, 1
        while step:
            if self._folder.exists(_commit_file_name(number + step)):
                number, step = number + step, step * 2
            else:
                step //= 2
        if number != self._seen.number:
            self._seen = Commit(
                **json.loads(self._folder.read_text(_commit_file_name(number)))
            )
        return self._seen

    def add(self, commit: Commit) -> None:
        """Append `commit` to the log. Fails if another job has already committed that number."""
        self._folder.create_text(
            _commit_file_name(commit.number), json.dumps(asdict(commit))
        )
        self._seen = commit


def _commit_file_name(number: int) -> str:
    return f"{number:012}.json"
