"""A lightweight commit log for a table, stored as numbered marker files."""

import json
from bisect import bisect_left

from playmart.folders import Folder


class Journal:
    """A single-writer log with entries numbered consecutively from 0.

    The last entry is found by binary search, so the folder is never listed, regardless of its size.
    """

    def __init__(self, folder: Folder):
        self.folder = folder

    def __len__(self) -> int:
        def is_missing(index: int) -> bool:
            return not (self.folder / str(index)).exists()

        upper_bound = 1
        while not is_missing(upper_bound - 1):
            upper_bound *= 2
        num_started = bisect_left(
            range(upper_bound - 1), True, lo=upper_bound // 2, key=is_missing
        )
        # Only the last entry can be incomplete, since the next write overwrites it.
        return (
            num_started - 1
            if num_started and not self.get(num_started - 1)
            else num_started
        )

    def get(self, index: int) -> dict:
        """Return the entry at ``index``, or an empty dict if it was never committed."""
        return json.loads(self.folder.marker(str(index)) or "{}")

    def last(self) -> dict:
        return self.get(len(self) - 1)

    def add(self, entry: dict) -> None:
        self.folder.publish(str(len(self)), json.dumps(entry))
