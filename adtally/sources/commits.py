"""Versioned commit directories that make Spark writes atomic and idempotent."""

from typing import Any, NamedTuple
from urllib.parse import quote

from adtally.sources.location import Location, OwnFolder

_STATE_FILE = "_state.json"


class Load(NamedTuple):
    """An idempotency key used to detect and skip repeated writes.

    Batch jobs use a caller-supplied name. Streams use their query ID and batch number;
    batch numbers increase monotonically, so only the latest one per stream needs to be stored.
    """

    name: str
    batch_no: int = 0

    @property
    def folder_name(self) -> str:
        return f"load-{quote(self.name, safe='')}-{self.batch_no}"

    def is_among(self, applied_batches: dict[str, int]) -> bool:
        return applied_batches.get(self.name, -1) >= self.batch_no


class WriteConflict(RuntimeError):
    """A concurrent job modified the same data first. Nothing was committed; retry the job."""


class CommitLog:
    """A log of directories versioned from 1, each with a small JSON state file and committed by atomic rename."""

    def __init__(self, folder: Location):
        self.folder = folder
        self._latest: tuple[int, dict[str, Any]] = (0, {})

    def latest(self) -> tuple[int, dict[str, Any]]:
        """Return the latest version and state. The directory is listed once; later calls probe for newer versions."""
        cached_version, state = self._latest
        version = cached_version or int(max(self.folder.names(), default=0))
        while self._state_file(version + 1).exists():
            version += 1
        if version > cached_version:
            state = self._state_file(version).read_json()
            self._latest = version, state
        return version, state

    def superseded(self) -> list[str]:
        """Return the paths of all commits except the latest, whose state supersedes theirs."""
        return [f"{self.folder.path}/{name}" for name in self.folder.names()[:-1]]

    def stage(self) -> OwnFolder:
        """Return a hidden staging directory for a new commit."""
        return self.folder.new_child("_staged-")

    def commit(
        self, staging_dir: OwnFolder, version: int, state: dict[str, Any]
    ) -> bool:
        """Commit ``staging_dir`` as ``version``. Return False without committing if that version already exists."""
        (staging_dir / _STATE_FILE).write_json(state)
        committed = staging_dir.claim(self.folder_of(version))
        if not committed:
            staging_dir.delete()
        return committed

    def advance(
        self, version: int, state: dict[str, Any], staging_dir: OwnFolder | None = None
    ) -> None:
        """Commit assuming a single writer. Raise :class:`WriteConflict` if the version already exists."""
        if not self.commit(staging_dir or self.stage(), version, state):
            raise WriteConflict(
                f"another job has written to {self.folder.path} meanwhile"
            )

    def folder_of(self, version: int) -> Location:
        return self.folder / f"{version:012d}"

    def _state_file(self, version: int) -> Location:
        return self.folder_of(version) / _STATE_FILE
