"""The change log of the client records: which change counts, and the records after it.

Each row of the log holds a whole record as a change left it, or says that the record was deleted.
`change_id` gives the order in which changes were committed; the time of a change can be earlier than
that of changes committed before it, so only `change_id` decides which one is the newest.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clientscore.sources.tables import NEEDS_COLUMNS


def newest_rows(rows: DataFrame, *order: str) -> DataFrame:
    """The row of each id that is greatest in `order`; combined before the shuffle, so a hot id is no load."""
    others = [c for c in rows.columns if c not in ("id", *order)]
    newest = rows.groupBy("id").agg(F.max(F.struct(*order, *others)).alias("_newest"))
    return newest.select("id", "_newest.*").select(*rows.columns)


def newest_changes(changes: DataFrame) -> DataFrame:
    """The last change of each record, deletions included."""
    return newest_rows(changes, "change_id")


def apply_changes(needs: DataFrame, newest: DataFrame) -> DataFrame:
    """The records after their newest changes: changed and inserted ones as the change left them, deleted ones gone."""
    unchanged = needs.join(newest.select("id"), "id", "left_anti").select(*NEEDS_COLUMNS)
    return unchanged.unionByName(newest.where(~F.col("deleted")).select(*NEEDS_COLUMNS))


def changed_records(changes: DataFrame, since: dt.datetime | None = None, after_change: int | None = None) -> DataFrame:
    """The current state of the records changed later than `since` and committed after `after_change`.

    The bounds only choose the records; each is returned as its very last change left it, and deleted
    ones are left out. A changed record is whole in the log, so the record table isn't read.
    """
    chosen = changes
    if since is not None:
        chosen = chosen.where(F.col("updated_at") > F.lit(since))
    if after_change is not None:
        chosen = chosen.where(F.col("change_id") > after_change)
    rows = changes if chosen is changes else changes.join(chosen.select("id"), "id", "left_semi")
    return newest_changes(rows).where(~F.col("deleted")).select(*NEEDS_COLUMNS)
