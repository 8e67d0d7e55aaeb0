"""Versioned folders with atomic commits. Readers only see committed versions.

A writer populates a new folder and commits it by writing a JSON manifest last. No folder rename
is needed, so this is safe on object stores. Committed versions are immutable.
"""

import re
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any

from nearlake import storage

_VERSION_PATTERN = re.compile(r"v(\d{6,})")


@dataclass(frozen=True)
class Version:
    folder: str
    manifest: dict[str, Any]

    def path(self, *parts: str) -> str:
        return storage.join(self.folder, *parts)


@dataclass(frozen=True)
class VersionStore:
    """A store of versions under `root`. Concurrent writers are not supported."""

    root: str
    manifest_name: str = "commit.json"

    def _numbers(self) -> list[int]:
        matches = map(_VERSION_PATTERN.fullmatch, storage.entries(self.root))
        return sorted((int(match[1]) for match in matches if match), reverse=True)

    def _folder(self, version_number: int) -> str:
        return storage.join(self.root, f"v{version_number:06d}")

    def newest_first(self) -> Iterator[Version]:
        for folder in map(self._folder, self._numbers()):
            manifest_path = storage.join(folder, self.manifest_name)
            if storage.exists(manifest_path):
                yield Version(folder, storage.read_json(manifest_path))

    def latest(self) -> Version | None:
        return next(self.newest_first(), None)

    def is_unused(self) -> bool:
        """Return whether `root` is empty or contains only uncommitted versions."""
        has_only_versions = all(
            map(_VERSION_PATTERN.fullmatch, storage.entries(self.root))
        )
        return has_only_versions and self.latest() is None

    def begin(self) -> str:
        """Return the folder for the next version. Existing uncommitted folders are never reused."""
        return self._folder(max(self._numbers(), default=0) + 1)

    @contextmanager
    def attempt(self) -> Iterator[str]:
        """Create and yield the next version folder, deleting it on exit unless it was committed.

        An uncommitted folder is only left behind if the process is killed; see `unfinished`.
        """
        folder = self.begin()
        filesystem, fs_path = storage.resolve_filesystem(folder)
        filesystem.create_dir(fs_path)
        try:
            yield folder
        finally:
            if not storage.exists(storage.join(folder, self.manifest_name)):
                filesystem.delete_dir(fs_path)

    def unfinished(self) -> list[str]:
        """List the uncommitted version folders."""
        folders = map(self._folder, reversed(self._numbers()))
        return [
            f
            for f in folders
            if not storage.exists(storage.join(f, self.manifest_name))
        ]

    def commit(self, folder: str, manifest: dict[str, Any]) -> Version:
        storage.write_json(storage.join(folder, self.manifest_name), manifest)
        return Version(folder, manifest)
