"""Numbered batches of a stream in a partitioned table, kept in few folders.

A stream that writes a folder per batch and day makes every later read list more of
them. Here a batch takes one of ``2 * FAN`` places, and each time ``FAN`` batches have
come, their rows move together into one place of the next level; ``FAN`` of those move
up again, and so on. So a day has at most ``2 * FAN`` folders a level, a level more
for ``FAN`` times the batches, and each row is rewritten once a level.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterable, Iterator

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .store import PartitionedTable

#: Batches that are merged at once.
FAN = 16


def _place(level: int, number: int) -> str:
    return f"n{level}-{number % (2 * FAN)}"


def merges_due(number: int) -> Iterator[tuple[list[str], str]]:
    """The places to merge before batch ``number`` is written, and where their rows go.

    They hold batches before it, in the half of the places that it doesn't use: a batch
    that is written again after a restart finds its own place untouched.
    """
    level = 0
    while number and number % FAN == 0:
        yield [_place(level, i) for i in range(number - FAN, number)], _place(level + 1, number // FAN - 1)
        level, number = level + 1, number // FAN


class BatchSeries:
    """Writes the batches of one stream to ``table``, which no other job may write to.

    ``combine`` makes fewer rows of those that are merged, e.g. by adding up partial
    counts; it must keep the table's key columns. Batches are numbered without gaps.
    A merge is saved beside the table before it takes effect, and one that was stopped
    is completed at the next start.
    """

    def __init__(self, table: PartitionedTable, combine: Callable[[DataFrame], DataFrame] = lambda rows: rows):
        self.table = table
        self.combine = combine
        self.saved = f"{table.path}.merge"
        #: Days that a place holds rows of, for the places written since the start.
        self.days: dict[str, set[dt.date]] = {}
        try:
            saved = table.spark.read.schema(table.full_schema).parquet(self.saved)
        except AnalysisException as e:
            if e.getCondition() != "PATH_NOT_FOUND":
                raise
        else:
            if not saved.isEmpty():
                self._finish(saved)

    def write(self, rows: DataFrame, number: int, days: Iterable[dt.date] = ()) -> None:
        """Write batch ``number``, which holds rows of ``days``; writing it again replaces it."""
        for places, target in merges_due(number):
            self._merge(places, target)
        place = _place(0, number)
        self.table.write_partitions(rows.withColumn("batch", F.lit(place)))
        self.days[place] = set(days)

    def _merge(self, places: list[str], target: str) -> None:
        known = all(p in self.days for p in places)
        days = set().union(*(self.days.get(p, ()) for p in places))
        try:
            stored = self.table.read_places(places, days if known else None)
        except AnalysisException as e:  # none of the batches wrote a row
            if e.getCondition() != "PATH_NOT_FOUND":
                raise
            return
        live = F.col(self.table.marker).isNotNull()
        merged = self.combine(stored.where(live).drop("batch")).withColumn("batch", F.lit(target))
        emptied = self.table.markers(stored.where(live))
        names = [f.name for f in self.table.full_schema.fields]
        merged.select(*names).unionByName(emptied.select(*names)).write.mode("overwrite").parquet(self.saved)
        self._finish(self.table.spark.read.schema(self.table.full_schema).parquet(self.saved))
        for p in places:
            self.days.pop(p, None)
        if known:
            self.days[target] = days

    def _finish(self, saved: DataFrame) -> None:
        self.table.write_partitions(saved)
        self.table.spark.createDataFrame([], self.table.full_schema).write.mode("overwrite").parquet(self.saved)
