"""Erasing users from stored tables.

Days that hold rows of an erased user are written again without them and replaced by one commit, so
readers see a table as it was or without these users.  Until they are deleted, the replaced folders
still hold the erased rows.  Deleting stored data is left to whoever owns the storage:
``erase_users`` returns the folders, and an erasure is complete once they are gone.

Stopped part-way, an erasure can be run again; tables that are done are not written again, and
folders that were not deleted yet are returned again.  No load should run meanwhile.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carousel_analytics.sources.tables import store_table
from carousel_analytics.sources.versions import StoredTable, in_parts, read_counted, replaced_folders


def erase_users(spark: SparkSession, tables: list[StoredTable], users: DataFrame) -> list[str]:
    """Remove the rows of ``users`` (user_id) from the tables; returns the folders to delete.

    Rows of other users and rows without a user id stay as they are, repeated ones included.
    """
    users = users.select("user_id").where("user_id IS NOT NULL").distinct().checkpoint()
    folders = []
    for table in tables:
        rows = read_counted(spark, table)
        hit = rows.join(users, "user_id", "left_semi").select(table.part_col).distinct()
        parts = [r[0] for r in hit.collect()]  # one for each day
        if parts:
            rest = rows.where(in_parts(table.part_col, parts)).join(users, "user_id", "left_anti")
            store_table(rest, table, parts)
        folders += replaced_folders(spark, table)
    return folders
