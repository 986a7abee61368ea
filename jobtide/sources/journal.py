"""A transaction log for atomic updates to a small JSON document."""

import json
from copy import deepcopy

from pyspark.sql import SparkSession

from jobtide.sources.filesystem import FileSystem

# Every Nth entry is a checkpoint of the full state; the others store only deltas.
CHECKPOINT_INTERVAL = 32


class Journal:
    """A versioned, append-only log of changes to a mapping.

    Each entry is committed with a single rename, so a crash leaves either the old or the new state.
    Versions are contiguous, so the latest is found by binary search without listing the directory.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._files = FileSystem(spark, path)
        self._known: tuple[int, dict] = (0, {})
        self.folder = path

    def read(self) -> dict:
        """Return a copy of the current state, which is empty before the first update."""
        return deepcopy(self._catch_up()[1])

    def version(self) -> int:
        """Return the number of committed updates."""
        return self._catch_up()[0]

    def update(self, changes: dict) -> None:
        """Upsert the given keys and delete those set to None. Other keys are unchanged."""
        version, state = self._catch_up()
        state = _apply_changes(state, deepcopy(changes))
        entry = (
            {"changes": changes} if version % CHECKPOINT_INTERVAL else {"state": state}
        )
        self._files.create_text(self._path(version + 1), json.dumps(entry))
        self._known = (version + 1, state)

    def _catch_up(self) -> tuple[int, dict]:
        cached_version, state = self._known
        latest_version = self._newest(cached_version)
        pending_changes = []
        for version in range(latest_version, cached_version, -1):
            entry = json.loads(self._files.read_text(self._path(version)))
            if "state" in entry:
                state = entry["state"]
                break
            pending_changes.append(entry["changes"])
        for changes in reversed(pending_changes):
            state = _apply_changes(state, changes)
        self._known = (latest_version, state)
        return latest_version, state

    def _newest(self, version: int) -> int:
        step = 1
        while self._files.exists(self._path(version + step)):
            version, step = version + step, 2 * step
        while step := step // 2:
            if self._files.exists(self._path(version + step)):
                version += step
        return version

    def _path(self, version: int) -> str:
        return f"{self.folder}/{version:010d}.json"


def _apply_changes(state: dict, changes: dict) -> dict:
    return {key: value for key, value in (state | changes).items() if value is not None}
