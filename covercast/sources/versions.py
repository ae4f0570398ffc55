"""Versioned output folders whose contents are replaced atomically without deleting any data."""

import json
import re
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import SparkSession

from covercast.sources.filesystem import Location

_COMMIT_MARKER = "_complete.json"
_VERSION_PATTERN = re.compile(r"v[0-9]{8}")


@dataclass(frozen=True)
class Version:
    """A numbered sub-folder and the commit metadata recorded by its writer."""

    name: str
    path: str
    notes: dict[str, Any] = field(default_factory=dict)

    @property
    def number(self) -> int:
        """The version number, starting at 1."""
        return int(self.name[1:])


class VersionedFolder:
    """A folder whose current content is its latest committed sub-folder.

    A version is committed once its marker file exists, and the marker is written last. If a job
    fails partway, the previous version stays current and its readers are unaffected. Concurrent
    writers are not supported.
    """

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self.root = root.rstrip("/")

    def names(self) -> list[str]:
        """Return the names of all versions, committed or not, oldest first."""
        return list(
            filter(
                _VERSION_PATTERN.fullmatch, Location(self._spark, self.root).children()
            )
        )

    def latest(self) -> Version | None:
        """Return the latest committed version, or ``None`` if there is none."""
        for name in reversed(self.names()):
            marker = Location(self._spark, f"{self.root}/{name}/{_COMMIT_MARKER}")
            if marker.exists():
                return Version(
                    name, f"{self.root}/{name}", json.loads(marker.read_text())
                )
        return None

    @contextmanager
    def new_version(self) -> Iterator[Version]:
        """Yield the next version to write, and commit it if the block exits without an error."""
        number = max((int(name[1:]) for name in self.names()), default=0) + 1
        name = f"v{number:08d}"
        version = Version(name, f"{self.root}/{name}")
        yield version
        Location(self._spark, f"{version.path}/{_COMMIT_MARKER}").write_text(
            json.dumps(version.notes)
        )
