"""The store's load log, which lets a new load avoid scanning earlier loads.

Load ``n`` writes the marker ``<n>.begun`` before storing any readings, and the entry ``<n>.json``
afterwards. IDs are consecutive, so binary search finds the latest without listing the directory.
"""

import json
from dataclasses import asdict, dataclass

from pyspark.sql import SparkSession

from airlens.cluster import files

# Load ID reserved for the historical data that a store was created with.
INHERITED_LOAD_ID = 0

ENTRY_SCHEMA = "load_id long, months array<string>, largest_id long"


@dataclass(frozen=True)
class LoadLogEntry:
    """The ``months`` (as ISO dates) affected by a load, and the maximum reading ID after it.

    Both are unknown for the inherited readings.
    """

    load_id: int
    months: list[str] | None = None
    largest_id: int | None = None


@dataclass(frozen=True)
class LoadLog:
    """A load log stored in the directory ``path``."""

    spark: SparkSession
    path: str

    def last_begun(self) -> int:
        """Return the ID of the most recently started load, whether or not it finished."""
        low, high = INHERITED_LOAD_ID, 1
        while self._has(f"{high}.begun"):
            low, high = high, 2 * high
        while high - low > 1:
            mid = (low + high) // 2
            low, high = (mid, high) if self._has(f"{mid}.begun") else (low, mid)
        return low

    def begin(self, load_id: int) -> None:
        """Permanently reserve ``load_id`` by writing its start marker."""
        files.write_text_atomic(
            self.spark, files.join(self.path, f"{load_id}.begun"), ""
        )

    def finish(self, entry: LoadLogEntry) -> None:
        """Record a load once all its readings are stored. No-op if it is already recorded."""
        file_name = f"{entry.load_id}.json"
        if not self._has(file_name):
            files.write_text_atomic(
                self.spark, files.join(self.path, file_name), json.dumps(asdict(entry))
            )

    def entry(self, load_id: int) -> LoadLogEntry | None:
        """Return a load's entry, or None if the load was interrupted before writing one."""
        file_name = f"{load_id}.json"
        if not self._has(file_name):
            return None
        return LoadLogEntry(
            **json.loads(files.read_text(self.spark, files.join(self.path, file_name)))
        )

    def _has(self, file_name: str) -> bool:
        return files.exists(self.spark, files.join(self.path, file_name))
