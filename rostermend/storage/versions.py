"""Versioned output folders with atomic commits.

Each write goes to a new numbered subfolder and is committed by adding a marker file. The highest
committed version is the current one. Readers therefore never see a partial write, a failed write
leaves the previous version current, and a job can read the table that it is overwriting.
Nothing is deleted here: ``superseded`` lists what a retention job may remove. Only one writer at a
time is supported.

Once there are many versions, a version hint file points to the latest, so commit cost does not grow
with the number of versions. If the hint is missing or invalid, the folder is listed instead.
"""

import json
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any

from pyspark.sql import SparkSession

from rostermend.storage.filesystem import FileSystem, escape_glob

_VERSION_DIGITS = 8
_COMMIT_MARKER = "_published.json"
_VERSION_HINT = "_recent"
_MAX_LISTED_VERSIONS = 8


@dataclass(frozen=True)
class Version:
    """A numbered subfolder and the metadata (``notes``) stored in its commit marker."""

    root: str
    number: int
    notes: dict[str, Any]

    @property
    def name(self) -> str:
        return f"v{self.number:0{_VERSION_DIGITS}}"

    @property
    def path(self) -> str:
        return f"{self.root}/{self.name}"


class VersionedFolder:
    """Manages the versions under ``root``, which need not exist yet."""

    def __init__(self, spark: SparkSession, root: str):
        self.root = root.rstrip("/")
        self._files = FileSystem(spark, root)
        self._glob = f"{escape_glob(self.root)}/v{'[0-9]' * _VERSION_DIGITS}"

    def get(self, number: int) -> Version | None:
        """Return the given version, or None if it is not committed."""
        marker_path = f"{self._path(number)}/{_COMMIT_MARKER}"
        if not self._files.exists(marker_path):
            return None
        return Version(
            self.root, number, json.loads(self._files.read_text(marker_path))
        )

    def published(self) -> Iterator[Version]:
        """Iterate over the committed versions, newest first."""
        return filter(None, map(self.get, range(self._last_begun(), 0, -1)))

    def published_paths(self) -> list[str]:
        """Return the committed versions' paths from a single listing, without reading metadata."""
        return [
            f"{self.root}/{name}"
            for name in self._files.folders_with(self._glob, _COMMIT_MARKER)
        ]

    def current(self) -> Version | None:
        return next(self.published(), None)

    def superseded(self) -> list[str]:
        """Return the paths of older versions that the current version does not reference.

        A version references those listed in its ``parts`` and ``keeps`` metadata, or all older
        versions if ``adds`` is set.
        """
        current = self.current()
        if current is None or current.notes.get("adds"):
            return []
        referenced = {name for name, _ in current.notes.get("parts", [])}
        referenced.update(current.notes.get("keeps", []))
        names = self._files.names_descending(self._glob)
        unreferenced = (
            name for name in names if name < current.name and name not in referenced
        )
        return sorted(f"{self.root}/{name}" for name in unreferenced)

    @contextmanager
    def publishing(self, **notes: Any) -> Iterator[Version]:
        """Yield a new version to write to, and commit it with its metadata on success."""
        version = Version(self.root, self._last_begun() + 1, notes)
        yield version
        # Write the hint first so that it never lags behind a version that retention may remove.
        if version.number > _MAX_LISTED_VERSIONS:
            self._files.write_text(
                f"{self.root}/{_VERSION_HINT}", str(version.number), overwrite=True
            )
        self._files.create_text(
            f"{version.path}/{_COMMIT_MARKER}", json.dumps(version.notes)
        )

    def publish_notes(self, **notes: Any) -> Version:
        """Commit a metadata-only version."""
        with self.publishing(**notes) as version:
            return version

    def _last_begun(self) -> int:
        hint_path = f"{self.root}/{_VERSION_HINT}"
        hint = self._files.read_text(hint_path) if self._files.exists(hint_path) else ""
        if not (hint.isdigit() and self._files.exists(self._path(int(hint)))):
            return int(next(self._files.names_descending(self._glob), "v0")[1:])
        number = int(hint)
        while self._files.exists(self._path(number + 1)):
            number += 1
        return number

    def _path(self, number: int) -> str:
        return Version(self.root, number, {}).path
