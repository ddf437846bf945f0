"""Versioned output folders with atomic commits.

Parquet files are immutable, and overwriting a folder exposes partial data. Each write therefore
goes to a new `version=N` folder and is committed by an empty marker file, created last. An
interrupted write has no marker, so readers ignore it. Nothing is overwritten or deleted.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from typing import NamedTuple

from lendmart.folders import Folder

VERSION_COLUMN = "version"

# Version kinds. The base version is the latest full one, or the first version if none is full.
# A compacted version replaces all versions from the number in its tag up to its own.
FULL = "full"
APPENDED = "appended"
CHANGED = "changed"
COMPACTED = "compacted"

# This prefix marks transient tags, such as micro-batch tags, which are never replayed long after
# their write. Only their markers may expire, and only after this many newer writes.
PASSING, REMEMBERED_WRITES = "~", 1000

_FOLDER_NAME_PATTERN = re.compile(rf"{VERSION_COLUMN}=(\d+)")
_TAG_PATTERN = re.compile(rf"{PASSING}?[\w.-]+", re.ASCII)
_MARKER_NAME_PATTERN = re.compile(
    rf"_committed\.(\d+)\.([a-z]+)\.({_TAG_PATTERN.pattern})"
)


class ConcurrentWriteError(Exception):
    """Raised when another job modified a table after this job read it. Retry the failed job."""


class Version(NamedTuple):
    """A committed write. `tag` identifies the load step or batch that produced it."""

    number: int
    kind: str
    tag: str

    @property
    def marker(self) -> str:
        return f"_committed.{self.number}.{self.kind}.{self.tag}"


class VersionedFolder:
    """Manages the versions in a folder. Supports a single writer and concurrent readers."""

    def __init__(self, folder: Folder):
        self.folder = folder

    def committed(self) -> list[Version]:
        """Return the committed versions, oldest first."""
        markers = filter(None, map(_MARKER_NAME_PATTERN.fullmatch, self.folder.names()))
        return sorted(
            Version(int(marker[1]), marker[2], marker[3]) for marker in markers
        )

    def live(self) -> list[Version]:
        """Return the versions that make up the current state: the base, then its deltas."""
        live_versions: list[Version] = []
        for version in self.committed():
            if version.kind == FULL:
                live_versions.clear()
            elif version.kind == COMPACTED:
                first_compacted = int(version.tag.removeprefix(PASSING))
                live_versions = [
                    earlier
                    for earlier in live_versions
                    if earlier.number < first_compacted
                ]
            live_versions.append(version)
        return live_versions

    def obsolete_paths(self, remembered: int = REMEMBERED_WRITES) -> list[str]:
        """Return the paths of superseded or interrupted writes and of expired `PASSING` markers.

        New readers never open these paths. Load markers are retained to keep loads idempotent.
        """
        live_numbers = [version.number for version in self.live()]
        folder_matches = filter(
            None, map(_FOLDER_NAME_PATTERN.fullmatch, self.folder.names())
        )
        unused_numbers = sorted(
            {int(match[1]) for match in folder_matches}.difference(live_numbers)
        )
        expired = [
            version
            for version in self.committed()[:-remembered]
            if version.number not in live_numbers
        ]
        return [
            *(
                self.path(number)
                for number in unused_numbers
                if live_numbers and number < live_numbers[-1]
            ),
            *(
                (self.folder / version.marker).path
                for version in expired
                if version.tag[0] == PASSING
            ),
        ]

    def find(self, tag: str | None) -> Version | None:
        return next(
            (version for version in self.committed() if version.tag == tag), None
        )

    def head(self) -> int:
        """Return the latest committed version number, or 0 if there is none."""
        return max((version.number for version in self.committed()), default=0)

    def next_number(self) -> int:
        """Return the next unused version number, skipping those of interrupted writes too."""
        names = self.folder.names()
        matches = (
            _FOLDER_NAME_PATTERN.fullmatch(name) or _MARKER_NAME_PATTERN.fullmatch(name)
            for name in names
        )
        return 1 + max((int(match[1]) for match in matches if match), default=0)

    def path(self, number: int) -> str:
        return f"{self.folder.path}/{VERSION_COLUMN}={number}"

    def write_once(
        self,
        kind: str,
        tag: str | None,
        write_fn: Callable[[str], object],
        expected_head: int | None = None,
    ) -> Version:
        """Call `write_fn` with a new version's path and commit it, unless `tag` is already committed.

        This makes retries idempotent. Untagged calls always write. Raises `ConcurrentWriteError`
        if `head` no longer equals `expected_head`, which defaults to the head when the write began.
        """
        if tag is not None:
            if not _TAG_PATTERN.fullmatch(tag):
                raise ValueError(
                    f"{tag!r} may hold only letters, digits, '_', '.' and '-'"
                )
            if existing_version := self.find(tag):
                return existing_version
        expected_head = self.head() if expected_head is None else expected_head
        number = self.next_number()
        version = Version(number, kind, tag or f"{PASSING}untagged-{number}")
        write_fn(self.path(number))
        if self.head() != expected_head:
            raise ConcurrentWriteError(
                f"Another job wrote to {self.folder.path} meanwhile"
            )
        self.folder.create_file(version.marker)
        return version
