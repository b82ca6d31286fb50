"""Versioned output locations with atomic publishing.

Overwriting a folder deletes the old result before the new one exists. Instead, every run writes
to a new folder under the output location and then commits a small numbered manifest that lists
the active folders. Readers use the latest manifest, so they never see an interrupted run::

    output/_versions/0000000002.json    {"folders": ["v2-1b9d6bcd"], "notes": {...}}
    output/v1-9f86d081/...
    output/v2-1b9d6bcd/...

This module never deletes data, since a reader may still be using an older version;
``Output.superseded`` lists what the owner can remove. An output supports only one writer
at a time.
"""

import json
import logging
import re
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from dataclasses import dataclass, field
from functools import partial
from typing import Any

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

from shelfwise.sources.hadoop import get_file_system, hadoop_path

log = logging.getLogger(__name__)

_VERSION_FOLDER_PATTERN = re.compile(r"v([0-9]+)-[0-9a-f]{8}")


@dataclass(frozen=True)
class Version:
    """A version of an output: its folders, oldest first, and the writer's metadata."""

    root: str
    number: int
    folders: list[str]
    notes: dict[str, Any] = field(default_factory=dict)

    def path(self, name: str) -> str:
        """Return the path of the dataset ``name`` in the latest folder."""
        return self.paths(name)[-1]

    def paths(self, name: str) -> list[str]:
        """Return the path of an incremental dataset in each folder, oldest first."""
        return [f"{self.root}/{folder}/{name}" for folder in self.folders]


class Output:
    """A location on any Hadoop-compatible file system that holds published versions."""

    def __init__(self, spark: SparkSession, root: str):
        self._path = partial(hadoop_path, spark)
        self._files = get_file_system(spark, root)
        self.root = self._files.makeQualified(self._path(root)).toString()
        self._last_seen = 0

    def latest(self) -> Version | None:
        """The version in force, or None if nothing has been published."""
        # A stream adds a manifest per batch, so list them only once and then probe for newer ones.
        version_number = self._last_seen or self._highest_listed()
        while self._files.exists(self._manifest(version_number + 1)):
            version_number += 1
        self._last_seen = version_number
        if version_number == 0:
            return None
        with closing(self._files.open(self._manifest(version_number))) as stream:
            return Version(
                self.root, version_number, **json.loads(stream.readAllBytes())
            )

    def current(self) -> Version:
        """The version in force; fails if nothing has been published."""
        version = self.latest()
        if version is None:
            raise FileNotFoundError(f"Nothing has been published in {self.root}")
        return version

    def require_empty(self) -> None:
        """Fail if something has been published here already."""
        if self.latest() is not None:
            raise FileExistsError(f"{self.root} already holds a published version")

    def superseded(self) -> list[str]:
        """List folders of replaced versions and interrupted runs, excluding an active writer's."""
        version = self.current()
        statuses = self._files.listStatus(self._path(self.root))
        matches = filter(
            None,
            (
                _VERSION_FOLDER_PATTERN.fullmatch(status.getPath().getName())
                for status in statuses
            ),
        )
        candidates = {match[0] for match in matches if int(match[1]) <= version.number}
        return [
            f"{self.root}/{folder}"
            for folder in sorted(candidates - set(version.folders))
        ]

    @contextmanager
    def publish(self, keep: int = 0, **notes: Any) -> Iterator[Version]:
        """Yield a draft version to write to, and commit it if the block does not raise.

        The draft's folder replaces the active folders, except for the oldest ``keep`` of them.
        """
        previous = self.latest() or Version(self.root, 0, [])
        version_number = previous.number + 1
        folders = [
            *previous.folders[:keep],
            f"v{version_number}-{uuid.uuid4().hex[:8]}",
        ]
        draft = Version(self.root, version_number, folders, notes)
        yield draft
        self._commit(draft)
        log.info("Published %s/%s", self.root, folders[-1])

    def _manifest(self, version_number: int) -> JavaObject:
        return self._path(f"{self.root}/_versions/{version_number:010d}.json")

    def _highest_listed(self) -> int:
        manifests = self._files.globStatus(self._path(f"{self.root}/_versions/*.json"))
        return (
            int(manifests[-1].getPath().getName().removesuffix(".json"))
            if manifests
            else 0
        )

    def _commit(self, draft: Version) -> None:
        pending_path = self._path(f"{self.root}/_versions/{draft.folders[-1]}.pending")
        manifest_path = self._manifest(draft.number)
        with closing(self._files.create(pending_path, False)) as stream:
            stream.write(
                json.dumps({"folders": draft.folders, "notes": draft.notes}).encode()
            )
        if self._files.exists(manifest_path) or not self._files.rename(
            pending_path, manifest_path
        ):
            raise FileExistsError(
                f"Another writer published {self.root} in the meantime"
            )
