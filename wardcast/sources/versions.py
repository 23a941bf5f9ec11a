"""Versioned outputs with atomic commits, even if a run fails or is interrupted.

Each version is written to its own directory, ``v000007/``, and becomes current only when its commit
marker ``v000007.json`` is created. Readers never see partial results, and an interrupted run leaves
the previous version intact. Each output supports a single writer at a time.

A run deletes its own versions once none of its most recent ones depends on them; retaining those
gives active readers time to finish. Versions from earlier runs can be listed but are never deleted.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any

from wardcast.sources.folders import Location

RETAINED_VERSIONS_SETTING = "spark.wardcast.keptVersions"
DEFAULT_RETAINED_VERSIONS = 4

_VERSION_ENTRY = re.compile(r"v(\d+)(\.json)?")


@dataclass(frozen=True)
class _WrittenVersion:
    """A version written by this run. ``needs`` is empty if it failed before being published."""

    needs: frozenset[int]
    removals: Sequence[Callable[[], None]]


# Versions written by this process and not yet deleted, keyed by application ID and output URI.
_written_versions: dict[tuple[str, str], dict[int, _WrittenVersion]] = defaultdict(dict)


@dataclass(frozen=True)
class Version:
    number: int
    folder: Location
    details: dict[str, Any]


@dataclass(frozen=True)
class VersionStore:
    """The version history of a single output, such as a table, a model or a report."""

    home: Location

    def exists(self) -> bool:
        return bool(self._numbers(published_only=True))

    def current(self) -> Version:
        published = self._numbers(published_only=True)
        if not published:
            raise FileNotFoundError(f"nothing has been published in {self.home.path}")
        number = max(published)
        return Version(number, self.folder(number), self._marker(number).read_json())

    def folder(self, number: int) -> Location:
        return self.home / f"v{number:06d}"

    @contextmanager
    def publishing(
        self, builds_on: Sequence[int] = (), **metadata: Any
    ) -> Iterator[Location]:
        """Yield a new version directory, and publish it as current if the block succeeds.

        ``builds_on`` lists the earlier versions whose files the new version depends on.
        """
        number = max(self._numbers(published_only=False), default=0) + 1
        marker = self._marker(number)
        folder = self.folder(number)
        if number <= max(run_versions := self._own(), default=0):
            # A version number is being reused, so this run's tracked versions are stale.
            run_versions.clear()
        cleanup_callbacks = [marker.claim(), folder.claim()]
        try:
            yield folder
            marker.create_json({"builds_on": list(builds_on), **metadata})
        except BaseException:
            if folder.exists():
                run_versions[number] = _WrittenVersion(frozenset(), cleanup_callbacks)
            raise
        run_versions[number] = _WrittenVersion(
            frozenset([*builds_on, number]), cleanup_callbacks
        )
        retention = self.home.spark.conf.get(
            RETAINED_VERSIONS_SETTING, str(DEFAULT_RETAINED_VERSIONS)
        )
        # Retain at least two, since a change may be computed from a version during its compaction.
        self.expire(max(int(retention), 2))

    def record(self, **metadata: Any) -> None:
        """Publish a metadata-only version with no data files."""
        with self.publishing(**metadata):
            pass

    def unused(self) -> list[Location]:
        """List the markers and directories of older versions not referenced by the current one."""
        current = self.current()
        entries = filter(None, map(_VERSION_ENTRY.fullmatch, self.home.names()))
        older = [entry for entry in entries if int(entry[1]) < current.number]
        return [
            self.home / e[0]
            for e in older
            if int(e[1]) not in current.details["builds_on"]
        ]

    def expire(self, kept: int) -> None:
        """Delete this run's versions, except the last ``kept`` published and their dependencies."""
        run_versions = self._own()
        dependencies = [
            version.needs for version in run_versions.values() if version.needs
        ]
        retained = frozenset().union(*dependencies[-kept:])
        for expired in run_versions.keys() - retained:
            for cleanup in run_versions.pop(expired).removals:
                cleanup()

    def _own(self) -> dict[int, _WrittenVersion]:
        return _written_versions[
            self.home.spark.sparkContext.applicationId, self.home.uri()
        ]

    def _marker(self, number: int) -> Location:
        return self.home / f"v{number:06d}.json"

    def _numbers(self, published_only: bool) -> list[int]:
        entries = filter(None, map(_VERSION_ENTRY.fullmatch, self.home.names()))
        return [int(entry[1]) for entry in entries if entry[2] or not published_only]
