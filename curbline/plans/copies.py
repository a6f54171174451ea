"""Incremental replication of the fact table to a relational database."""

import hashlib

from curbline.operators.checks import IntegrityError
from curbline.sources import database
from curbline.warehouse import Warehouse


def copy_new_reads(warehouse: Warehouse, target: database.Database) -> None:
    """Append the reads that are missing from the target database table.

    Replication is append-only. If a correction or reload changed reads that may already have been
    copied, the target would keep stale positions or receive duplicates under new keys. In that case
    this raises `IntegrityError`, and the reads must be copied to a new table.
    """
    reads_table = warehouse.reads()
    copies_table = warehouse.table("database_copies")
    # The URL may contain a password, so store only its hash.
    target_hash = hashlib.sha256(f"{target.url} {target.table}".encode()).hexdigest()
    if (
        copies_table.notes.get(target_hash, reads_table.revision)
        != reads_table.revision
    ):
        raise IntegrityError(
            f"reads have changed since they were copied to {target.table}"
        )
    copies_table.unchanged().commit(**{target_hash: reads_table.revision})
    database.append_reads(reads_table.read(), target)
