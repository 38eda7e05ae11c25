"""Running traffic statistics of a post stream, kept as state per label.

The state holds the pane counts of one label and hour, so it has a fixed size,
a busy label is spread over many keys, and a late post changes its own pane.
Spark keeps it in the stream's checkpoint: a stream started again goes on from
there. Each batch writes only the label hours that its posts touch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState

from .. import schemas
from ..functions.time import MICROS_PER_SECOND, PANE_SECONDS, pane_index
from ..operators import mentions
from ..sources.series import BatchSeries
from ..sources.store import PartitionedTable, utc_day
from .jobs import read_stream

#: Panes in an hour.
PANES = 3600 // PANE_SECONDS
#: Key of all posts, with a label or without: the last of their panes ends every label's span.
ALL_POSTS = ""


def _counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Add up the posts of each pane before they are shuffled."""
    for rows in batches:
        yield rows.groupby(["key", "pane"], as_index=False).agg(n=("n", "sum"))


def _update(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Add a batch's posts to the pane counts of one label and hour."""
    counts = np.array(state.get[0] if state.exists else [0] * PANES, np.int64)
    for rows in batches:
        np.add.at(counts, rows["pane"].to_numpy(np.int64) % PANES, rows["n"].to_numpy(np.int64))
    state.update((counts.tolist(),))
    used = np.flatnonzero(counts) + key[1] * PANES
    yield pd.DataFrame({"key": [key[0]], "hour": [key[1]], "first": [used[0]], "last": [used[-1]],
                        "total": [counts.sum()], "largest": [counts.max()]})


class TrafficTotals:
    """What each label hour came to in the last batch that touched it."""

    def __init__(self, spark: SparkSession, path: str):
        names = ("hour", "first", "last", "total", "largest", "version")
        self.table = PartitionedTable(spark, path, T.StructType([T.StructField("key", T.StringType()), *[
            T.StructField(n, T.LongType()) for n in names]]), [T.StructField("day", T.DateType())], marker="key")
        self.table.create()
        self.series = BatchSeries(self.table, self._latest)

    @staticmethod
    def _latest(rows: DataFrame) -> DataFrame:
        newest = F.max(F.struct("version", "first", "last", "total", "largest")).alias("newest")
        return rows.groupBy("key", "hour", "day").agg(newest).select("key", "hour", "day", "newest.*")

    def write(self, changed: DataFrame, batch_id: int) -> None:
        """Store the label hours that a batch changed; writing a batch again replaces it."""
        dated = changed.withColumn("version", F.lit(batch_id).cast("long")) \
            .withColumn("day", utc_day(F.timestamp_seconds(F.col("hour") * 3600))).persist()
        self.series.write(dated, batch_id, [r.day for r in dated.select("day").distinct().collect()])
        dated.unpersist()

    def stats(self) -> DataFrame:
        """``key``, ``count``, ``avg`` and ``max`` as ``mentions.traffic_stats`` has them, for all posts so far."""
        hours = self._latest(self.table.raw())
        step = PANE_SECONDS * MICROS_PER_SECOND
        last = hours.where(F.col("key") == ALL_POSTS).agg(F.max("last")).first()[0]
        labels = hours.where(F.col("key") != ALL_POSTS).groupBy("key").agg(
            (F.min("first") * step).alias("first"), F.sum("total").alias("total"), F.max("largest").alias("largest"))
        return mentions.over_span(labels, (last or 0) * step)


def stream_traffic(spark: SparkSession, source: str, keywords: DataFrame, out: str, checkpoint: str,
                   trigger: dict | None = None, max_files_per_trigger: int | None = None) -> tuple[StreamingQuery, TrafficTotals]:
    """Start the stream that keeps traffic statistics per label; posts without a time don't count.

    No post is too late: the state of an hour stays, with one number for each of its panes.
    """
    totals = TrafficTotals(spark, out)
    posts = lambda: read_stream(spark, source, schemas.STATUSES, max_files_per_trigger)
    labelled = mentions.explode_labels(mentions.tagged_originals(posts(), keywords), "created_at")
    every = labelled.select(F.col("country").alias("key"), "created_at").unionByName(
        posts().select(F.lit(ALL_POSTS).alias("key"), "created_at"))
    panes = (every.where(F.col("created_at").isNotNull())
             .select("key", pane_index(F.col("created_at")).cast("long").alias("pane"), F.lit(1).cast("long").alias("n"))
             .mapInPandas(_counted, "key string, pane long, n long"))
    changed = panes.withColumn("hour", F.floor(F.col("pane") / PANES)).groupBy("key", "hour").applyInPandasWithState(
        _update, "key string, hour long, first long, last long, total long, largest long", "counts array<long>", "update", "NoTimeout")
    query = (changed.writeStream.outputMode("update").foreachBatch(totals.write).option("checkpointLocation", checkpoint)
             .trigger(**(trigger or {"processingTime": "10 seconds"})).start())
    return query, totals
