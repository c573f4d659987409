"""Expire table versions that the current run wrote and later superseded.

A streaming job, or a process that refreshes tables repeatedly, would otherwise keep every version.
Folders from earlier runs are never deleted; they are only listed for a separate retention policy.
"""

from collections.abc import Callable, Iterable
from dataclasses import dataclass, field

from cuadre.sources.folders import OwnedFolder


@dataclass
class Version:
    """One write of a ``table`` to a ``folder``. ``parts`` are partition paths in release format."""

    table: str
    folder: OwnedFolder
    parts: set[str] = field(default_factory=set)


class RetentionPolicy:
    """Deletes this run's folders once the last ``keep_releases`` releases do not reference them."""

    def __init__(self, keep_releases: int) -> None:
        if keep_releases < 1:
            raise ValueError("at least the current release must be kept")
        self._keep_releases = keep_releases
        self._versions: list[Version] = []
        self._unlisted_since: dict[str, int] = {}

    def watch(self, versions: Iterable[Version]) -> None:
        """Track the versions written by a finished release for later expiry."""
        self._versions += versions

    def expire(
        self, release_number: int, get_live_parts: Callable[[str], set[str]]
    ) -> None:
        """Delete expired folders after a new release.

        ``get_live_parts`` returns the partition folders that the release references for a table.
        """
        live_parts = {
            table: get_live_parts(table)
            for table in {version.table for version in self._versions}
        }
        for version in self._versions:
            for part in version.parts - live_parts[version.table]:
                unreferenced_since = self._unlisted_since.setdefault(
                    part, release_number
                )
                if release_number - unreferenced_since + 1 >= self._keep_releases:
                    version.folder.remove(part.rpartition("/")[2])
                    version.parts.remove(part)
                    del self._unlisted_since[part]
            if not version.parts:
                version.folder.remove()
        self._versions = [version for version in self._versions if version.parts]
