"""Track processed files in a drop folder for incremental ingestion.

A drop folder retains all historical files. With a journal, a scheduled run lists the folder but
only reads files that may contain new data, so its cost scales with the amount of new data.
"""

from pyspark.sql import Column, DataFrame

from curbline.sources import drop_folder
from curbline.sources.tables import TableSpec, Pending, Table

JOURNAL = TableSpec("""file_path string, bytes bigint, modified_at timestamp,
    first_time timestamp, last_time timestamp""")


class FileJournal:
    """A journal table and the folder's current file listing. Modified files are treated as new."""

    def __init__(self, table: Table, folder: str):
        self._table = table
        self._files = drop_folder.list_files(table.spark, folder)

    def due(self, spent: Column) -> list[str] | None:
        """Return the paths to read, excluding files whose journal entry matches `spent`.

        Returns None if the journal is empty, meaning the whole folder should be read.
        """
        if self._table.is_empty:
            return None
        pending_df = self._files.join(
            self._table.read().where(spent), self._files.columns, "left_anti"
        )
        return [path for (path,) in pending_df.select("file_path").collect()]

    def stage(self, entries_df: DataFrame) -> Pending:
        """Stage journal entries, to be committed after the plate reads from their files.

        Losing the entries only causes the files to be read again.
        """
        return self._table.stage_append(
            self._files.join(entries_df, "file_path").hint("rebalance")
        )
