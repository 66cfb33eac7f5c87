"""A commit log that tracks which directory holds a table's current version."""

from __future__ import annotations

import json
from bisect import bisect_left
from collections.abc import Callable
from contextlib import suppress
from dataclasses import dataclass
from functools import wraps
from typing import TypeVar

from pyspark.sql import SparkSession

from yearbook.sources.paths import exists, read_text_file, create_file_atomically

T = TypeVar("T")

# A job fails after this many consecutive commit conflicts.
MAX_COMMIT_ATTEMPTS = 5


class ConflictError(Exception):
    """A concurrent job modified the table after this job read it. None of this job's changes were committed."""


def retry_on_conflict(job: Callable[..., T]) -> Callable[..., T]:
    """Decorate a job to rerun against the latest table state when it raises ``ConflictError``."""

    @wraps(job)
    def wrapper(*args: object, **kwargs: object) -> T:
        for _ in range(MAX_COMMIT_ATTEMPTS - 1):
            with suppress(ConflictError):
                return job(*args, **kwargs)
        return job(*args, **kwargs)

    return wrapper


@dataclass(frozen=True)
class CommitLog:
    """An append-only log of small JSON files, versioned from 1. The latest entry defines the current state.

    A job writes its data to a new directory and then appends an entry that references it, so a commit is
    the atomic creation of one file. Entries must not be deleted.

    Concurrency control is optimistic, with no locks. Two jobs that start from the same entry both try to write
    the next version, and the second is rejected. This is guaranteed where a rename never overwrites a file, as
    on HDFS. On other file systems, two commits made within the duration of one rename can both succeed.
    """

    spark: SparkSession
    folder: str

    def length(self) -> int:
        """Return the latest version, or 0 if the log is empty. Uses exponential search to avoid a full listing."""
        upper_bound = 1
        while self._has(upper_bound):
            upper_bound *= 2
        return bisect_left(
            range(1, upper_bound),
            True,
            lo=upper_bound // 2,
            key=lambda version: not self._has(version),
        )

    def entry(self, version: int | None) -> dict | None:
        """Return the entry for ``version``, or None if ``version`` is 0 or None."""
        return (
            json.loads(read_text_file(self.spark, self._file(version)))
            if version
            else None
        )

    def last(self) -> dict | None:
        """Return the latest entry, or None if the log is empty."""
        return self.entry(self.length())

    def append(self, entry: dict, expected_version: int | None = None) -> None:
        """Commit an entry. Raises ``ConflictError`` if ``expected_version`` is no longer the latest version."""
        version = (self.length() if expected_version is None else expected_version) + 1
        try:
            create_file_atomically(self.spark, self._file(version), json.dumps(entry))
        except FileExistsError as error:
            raise ConflictError(
                f"another job has written entry {version} of {self.folder}"
            ) from error

    @retry_on_conflict
    def update(self, update_fn: Callable[[dict], dict]) -> dict:
        """Apply ``update_fn`` to the latest entry (``{}`` for an empty log), then commit and return the result.

        An unchanged entry is not committed. On a conflict, ``update_fn`` is called again with the concurrent
        job's entry, so it must write only to new directories.
        """
        version = self.length()
        latest_entry = self.entry(version) or {}
        new_entry = update_fn(latest_entry)
        if new_entry != latest_entry:
            self.append(new_entry, version)
        return new_entry

    def _has(self, version: int) -> bool:
        return exists(self.spark, self._file(version))

    def _file(self, version: int) -> str:
        return f"{self.folder}/{version:010d}.json"
