"""Versioned outputs: each write adds a numbered version that becomes current once committed.

Nothing is overwritten. An interrupted run leaves the previous version current, concurrent readers
are unaffected, and a mistyped output location cannot destroy existing data.
"""

from collections.abc import Callable, Iterator

from tillbook.sources.files import Location, OwnFolder

FINISHED_MARKER = "_FINISHED"


class VersionStore:
    """A folder of numbered versions, each committed by a ``_FINISHED`` marker file."""

    def __init__(self, folder: Location, prefix: str = "v"):
        self.folder = folder
        self.prefix = prefix

    def _name(self, number: int) -> str:
        return f"{self.prefix}{number:06d}"

    def _numbers(self) -> list[int]:
        suffixes = (
            name.removeprefix(self.prefix)
            for name in self.folder.names(f"{self.prefix}*")
        )
        return sorted(int(suffix) for suffix in suffixes if suffix.isdecimal())

    def finished(self) -> Iterator[Location]:
        """Return the committed versions, newest first."""
        versions = (
            self.folder / self._name(number) for number in reversed(self._numbers())
        )
        return (version for version in versions if (version / FINISHED_MARKER).exists())

    def latest(self) -> Location | None:
        return next(self.finished(), None)

    def add(self, write_fn: Callable[[Location], None]) -> OwnFolder:
        """Write a new version with ``write_fn`` and commit it, leaving incomplete ones in place."""
        version = self.folder.new_folder(
            self._name(max(self._numbers(), default=0) + 1)
        )
        write_fn(version)
        (version / FINISHED_MARKER).create("")
        return version


def resolve_current_version(location: Location) -> Location:
    """Return the current version of an output, or the location itself if it is not versioned."""
    return VersionStore(location).latest() or location
