"""Write-ahead journal that prevents data loss when a table merge is interrupted.

Overwriting Parquet partitions is not atomic, and a merge overwrites the same rows it reads. The new files are
therefore written once to a journal entry next to the table. The rows they replace are then deleted, and the files
are moved into the table. If this is interrupted, the next writer completes it.
"""

import json
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrameWriter

from spokeline.execution import PARQUET_CODEC
from spokeline.files import Location


class MergeJournal:
    """Tracks pending merges into a table under ``target``. ``clear_replaced`` clears its change log and given months."""

    def __init__(
        self,
        folder: Location,
        target: Location,
        clear_replaced: Callable[[list[str]], None],
    ):
        self._folder = folder
        self._target = target
        self._make_room = clear_replaced

    def unfinished(self) -> list[Location]:
        """Return the entries that were fully written but may not have been applied."""
        entries = (self._folder / name for name in self._folder.children())
        return [
            entry
            for entry in entries
            if (entry / "ready").exists() and not (entry / "applied").exists()
        ]

    def commit(
        self, writer: DataFrameWriter, folder_name: str, replaced_months: list[str]
    ) -> None:
        """Write a journal entry, clear the replaced data, move the files into ``folder_name`` and delete the entry."""
        entry = self._folder / uuid.uuid4().hex
        writer.parquet((entry / "rows" / folder_name).path, compression=PARQUET_CODEC)
        (entry / "months.json").write_text(json.dumps(replaced_months))
        (entry / "ready").write_text()
        self._apply(entry)
        # Delete the marker first so that a partially deleted entry never appears ready.
        for location in (entry / "ready", entry):
            fs, path = location.resolve()
            fs.delete(path, True)

    def recover(self) -> None:
        """Replay unfinished entries from earlier runs. Each is marked as applied and left in place."""
        for entry in self.unfinished():
            self._apply(entry)
            (entry / "applied").write_text()

    def _apply(self, entry: Location) -> None:
        if not (entry / "room_made").exists():
            self._make_room(json.loads((entry / "months.json").read_text()))
            (entry / "room_made").write_text()
        (entry / "rows").move_data_into(self._target)
