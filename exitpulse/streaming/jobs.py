"""Streaming jobs: mention counts, the full fan-out, and feed ingestion."""

from __future__ import annotations

import datetime as dt
import os
from concurrent.futures import ThreadPoolExecutor
from typing import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from .. import schemas
from ..functions.time import PANE_SECONDS, WINDOW_SECONDS, pane_index, pane_start
from ..operators import leaderboards, mentions
from ..operators.statuses import popularity_expr, resolve_retweets
from ..operators.statuses import records_from_tagged, tweet_documents
from ..operators.tagging import with_countries
from ..plans.jobs import Workspace
from ..sources import feed
from ..session import is_local, local_path
from ..sources.series import BatchSeries
from ..sources.store import PartitionedTable, utc_day
from ..sources.tables import check_schema

_DAY = [T.StructField("day", T.DateType())]


def read_stream(spark: SparkSession, path: str, schema: T.StructType,
                max_files_per_trigger: int | None = None, strict: bool = True) -> DataFrame:
    """A file stream (Parquet) with a declared schema; with ``strict`` the
    files already present are checked against it first.

    ``path`` is a folder of files; a single file is streamed as its folder
    filtered to that file name.
    """
    r = spark.readStream.schema(schema)
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", int(max_files_per_trigger))
    if strict:
        try:
            stored = spark.read.parquet(path).schema
        except AnalysisException:  # nothing has arrived yet
            stored = None
        if stored is not None:
            check_schema(stored, schema, path)
    if is_local(path) and os.path.isfile(local_path(path)):
        folder, name = path.rstrip("/").rsplit("/", 1)
        return r.option("pathGlobFilter", name).parquet(folder)
    return r.parquet(path)


def _start(df: DataFrame, fn: Callable[[DataFrame, int], None], checkpoint: str,
           trigger: dict, name: str | None = None) -> StreamingQuery:
    w = df.writeStream.foreachBatch(fn).option("checkpointLocation", checkpoint)
    if name:
        w = w.queryName(name)
    return w.trigger(**trigger).start()


def run_to_end(query: StreamingQuery) -> None:
    """Block until an ``availableNow`` query has processed everything, surfacing errors."""
    query.awaitTermination()
    if query.exception():
        raise query.exception()


# -- mention partials ------------------------------------------------------------
class MentionPartials:
    """Per-batch mention counts per (pane start, label)."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = PartitionedTable(spark, path, T.StructType([
            T.StructField("window_start", T.TimestampType()),
            T.StructField("country", T.StringType()),
            T.StructField("count", T.LongType())]), _DAY, marker="country")
        self.table.create()
        self.series = BatchSeries(self.table, lambda rows: rows.groupBy("window_start", "country", "day").agg(F.sum("count").alias("count")))

    def write(self, batch_df: DataFrame, keywords: DataFrame, batch_id: int,
              pane_seconds: int = PANE_SECONDS) -> None:
        self.add(mentions.country_mentions(batch_df, keywords, pane_seconds), batch_id)

    def add(self, counts: DataFrame, batch_id: int) -> list[dt.date]:
        """Add a batch's counts; returns the days that they touch."""
        dated = counts.withColumn("day", utc_day(F.col("window_start"))).persist()
        days = [r.day for r in dated.select("day").distinct().collect()]
        self.series.write(dated, batch_id, days)
        dated.unpersist()
        return days

    def revised(self, days: list[dt.date]) -> DataFrame:
        """Final counts of ``days``, at least one of which is stored, from all batches; only their folders are listed."""
        return self._summed(self.table.read_days(days))

    @staticmethod
    def _summed(rows: DataFrame) -> DataFrame:
        return rows.groupBy("window_start", "country").agg(F.sum("count").cast("long").alias("count"))

    def totals(self) -> DataFrame:
        """Final counts: partials summed per (pane start, label)."""
        return self._summed(self.table.raw())

    def traffic_stats(self, last_pane_micros: int) -> DataFrame:
        """Running traffic statistics per label from the partials so far;
        ``last_pane_micros`` is the start of the newest pane the stream saw."""
        return mentions.traffic_from_panes(self.totals(), last_pane_micros)


def stream_mentions(spark: SparkSession, source: str, keywords: DataFrame, out: str,
                    checkpoint: str, trigger: dict | None = None,
                    max_files_per_trigger: int | None = None) -> tuple[StreamingQuery, MentionPartials]:
    """Start the mention stream: tumbling 10-second event-time buckets.

    ``trigger`` defaults to a 10-second processing-time trigger; pass
    ``{"availableNow": True}`` to process what is there and stop.
    """
    partials = MentionPartials(spark, out)
    kw = keywords.cache()

    def each(batch_df: DataFrame, batch_id: int) -> None:
        partials.write(batch_df, kw, batch_id)

    src = read_stream(spark, source, schemas.STATUSES, max_files_per_trigger)
    q = _start(src, each, checkpoint, trigger or {"processingTime": "10 seconds"})
    return q, partials


def stream_final_mentions(spark: SparkSession, source: str, keywords: DataFrame, out: str, checkpoint: str, wait: str,
                          trigger: dict | None = None, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Write each 10-second bucket's mention counts once, when no post is waited for any more.

    ``wait`` is how much later than the newest post one may come, e.g. "30 minutes"; later
    ones are dropped, and buckets older than that leave the stream's state, so its size is
    bounded. ``late_losses`` shows what a wait costs; :func:`stream_mentions` drops nothing.
    Buckets that are still open stay in the state when the stream stops.
    """
    posts = read_stream(spark, source, schemas.STATUSES, max_files_per_trigger).withWatermark("created_at", wait)
    labels = mentions.explode_labels(mentions.tagged_originals(posts, keywords), "created_at")
    counts = labels.groupBy(F.window("created_at", f"{PANE_SECONDS} seconds").alias("pane"), "country").agg(F.count(F.lit(1)).alias("count"))
    return (counts.select(F.col("pane.start").alias("window_start"), "country", "count").writeStream.format("parquet")
            .option("path", out).option("checkpointLocation", checkpoint).trigger(**(trigger or {"processingTime": "10 seconds"})).start())


def _store_mentions(ws: Workspace, partials: MentionPartials, counts: DataFrame, batch_id: int) -> None:
    """Add a batch's counts and store the final votes of every day that it touches."""
    days = partials.add(counts, batch_id)
    if days:
        ws.votes.replace_mentions(partials.revised(days).withColumnRenamed("window_start", "ts"))


def stream_votes(spark: SparkSession, source: str, keywords: DataFrame, ws: Workspace, checkpoint: str,
                 trigger: dict | None = None, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start the stream that keeps only the mention votes of the vote table up to date.

    It may be stopped at any time: started again with the same ``checkpoint``, it
    skips files that it has read, and a batch that is repeated replaces its own counts.
    """
    kw = keywords.cache()
    partials = MentionPartials(spark, f"{ws.root}/mention_partials")

    def each(batch_df: DataFrame, batch_id: int) -> None:
        _store_mentions(ws, partials, mentions.country_mentions(batch_df, kw), batch_id)

    src = read_stream(spark, source, schemas.STATUSES, max_files_per_trigger)
    return _start(src, each, checkpoint, trigger or {"processingTime": "10 seconds"})


# -- fan-out -----------------------------------------------------------------------
class LeaderboardPanes:
    """Per-batch pane partials for the leaderboards: max popularity per
    (pane, post) and rows per (pane, author name)."""

    def __init__(self, spark: SparkSession, root: str):
        self.posts = PartitionedTable(spark, f"{root}/post_panes", T.StructType([
            T.StructField("pane", T.LongType()), T.StructField("tweet_id", T.StringType()),
            T.StructField("popularity", T.LongType())]), _DAY, marker="pane")
        self.users = PartitionedTable(spark, f"{root}/user_panes", T.StructType([
            T.StructField("pane", T.LongType()), T.StructField("user", T.StringType()),
            T.StructField("c", T.LongType())]), _DAY, marker="pane")
        self.posts.create()
        self.users.create()
        self.series = [
            BatchSeries(self.posts, lambda rows: rows.groupBy("pane", "tweet_id", "day").agg(F.max("popularity").alias("popularity"))),
            BatchSeries(self.users, lambda rows: rows.groupBy("pane", "user", "day").agg(F.sum("c").alias("c")))]

    @staticmethod
    def _day(pane_col: str, pane_seconds: int):
        return F.date_from_unix_date(
            F.floor(F.col(pane_col) * F.lit(pane_seconds) / F.lit(86400)).cast("int"))

    def write(self, batch_df: DataFrame, batch_id: int, days: list[dt.date], pane_seconds: int = PANE_SECONDS) -> None:
        """Write the pane partials of a batch, whose posts were delivered on ``days``."""
        r = resolve_retweets(batch_df).select(
            pane_index(F.col("created_at"), pane_seconds).alias("pane"),
            F.col("status_id").cast("string").alias("tweet_id"), F.col("user_name").alias("user"),
            popularity_expr(F.col("favorite_count"), F.col("retweet_count")).alias("popularity"))
        posts = r.groupBy("pane", "tweet_id").agg(F.max("popularity").alias("popularity"))
        users = r.groupBy("pane", "user").agg(F.count(F.lit(1)).alias("c"))
        for series, rows in zip(self.series, (posts, users), strict=True):
            series.write(rows.withColumn("day", self._day("pane", pane_seconds)), batch_id, days)

    def views(self, end_pane: int, pane_seconds: int = PANE_SECONDS,
              window_seconds: int = WINDOW_SECONDS) -> dict[str, DataFrame]:
        """``tweets`` and ``users`` for the window of panes [end - n, end).

        Filtered at read time, so rows expire even when the stream is idle.
        Only the window's days are listed; the last one must hold rows.
        """
        n = window_seconds // pane_seconds
        lo, hi = end_pane - n, end_pane
        first, last = (int(p * pane_seconds // 86400) for p in (lo, hi - 1))
        days = [dt.date(1970, 1, 1) + dt.timedelta(days=d) for d in range(first, last + 1)]

        def rng(table: PartitionedTable) -> DataFrame:
            return table.read_days(days).where((F.col("pane") >= lo) & (F.col("pane") < hi))
        tweets = rng(self.posts).groupBy("tweet_id").agg(F.max("popularity").alias("popularity"))
        users = rng(self.users).groupBy("user").agg(F.sum("c").cast("long").alias("tweet_count"))
        return {"tweets": tweets, "users": users}

    def popularity_history(self, k: int = 20) -> DataFrame:
        """Top-k posts at every window end, from the partials written so far."""
        return leaderboards.popularity_history_from_panes(
            self.posts.raw().select("pane", "tweet_id", "popularity"), k)

    def user_history(self, k: int = 20) -> DataFrame:
        """Top-k authors at every window end, from the partials written so far."""
        return leaderboards.user_history_from_panes(self.users.raw().select("pane", "user", "c"), k)

    def last_pane(self) -> int | None:
        v = self.posts.raw().agg(F.max("pane")).first()[0]
        return None if v is None else int(v)


class BatchCounts:
    """Per-batch delivered-post counts per pane."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = PartitionedTable(spark, path, T.StructType([
            T.StructField("window_start", T.TimestampType()),
            T.StructField("statuses", T.LongType())]), _DAY, marker="window_start")
        self.table.create()
        self.series = BatchSeries(self.table, lambda rows: rows.groupBy("window_start", "day").agg(F.sum("statuses").alias("statuses")))

    def write(self, batch_df: DataFrame, batch_id: int, days: list[dt.date], pane_seconds: int = PANE_SECONDS) -> DataFrame:
        c = batch_df.groupBy(pane_start(F.col("created_at"), pane_seconds).alias("window_start")) \
            .agg(F.count(F.lit(1)).alias("statuses"))
        self.series.write(c.withColumn("day", utc_day(F.col("window_start"))), batch_id, days)
        return c


def stream_fanout(spark: SparkSession, source: str, keywords: DataFrame, ws: Workspace,
                  checkpoint: str, trigger: dict | None = None,
                  max_files_per_trigger: int | None = None, console: bool = False,
                  global_views: bool = True) -> StreamingQuery:
    """The streaming job: one source fanned out to every output per micro-batch.

    Each batch is persisted once, then: its mention counts are added to the
    partial counts and the days they touch are replaced in the vote table (one
    row per bucket and label, whatever the batches), one store record per original post is appended to the tweet
    store, pane partials for the leaderboards and per-pane batch counts are
    written, and the ``tweets``/``users`` views are republished for the
    newest 60-minute window. All writes are keyed by the batch id.
    """
    kw = keywords.cache()
    panes = LeaderboardPanes(spark, f"{ws.root}/panes")
    counts = BatchCounts(spark, f"{ws.root}/batch_counts")
    partials = MentionPartials(spark, f"{ws.root}/mention_partials")

    # Newest pane seen so far: read from the pane table once (after a
    # restart), then advanced from each batch without rescanning history.
    newest: dict[str, int | None] = {"pane": panes.last_pane()}
    # Only the first batch after a start can have been written before.
    started: list[int] = []

    def each(batch_df: DataFrame, batch_id: int) -> None:
        b = batch_df.persist()
        # Tag the batch's original posts once; votes and store records share it.
        tagged = with_countries(
            b.where(F.col("retweeted_status").isNull()).select(
                "status_id", "created_at", "text", "hashtags", "favorite_count",
                "is_favorited", "is_retweeted"), kw).drop("text", "hashtags").persist()
        try:
            seen = b.agg(F.max(pane_index(F.col("created_at"))).alias("pane"), F.collect_set(utc_day(F.col("created_at"))).alias("days")).first()
            # The outputs don't depend on each other: their jobs share the cluster.
            with ThreadPoolExecutor(4) as pool:
                writes = [
                    pool.submit(_store_mentions, ws, partials, mentions.mentions_from_tagged(tagged), batch_id),
                    pool.submit(ws.tweet_store.append, tweet_documents(records_from_tagged(tagged)), f"s{batch_id}", repeated=not started),
                    pool.submit(panes.write, b, batch_id, seen.days), pool.submit(counts.write, b, batch_id, seen.days)]
            c = [w.result() for w in writes][-1]
            started.append(batch_id)
            if seen.pane is not None and (newest["pane"] is None or seen.pane > newest["pane"]):
                newest["pane"] = int(seen.pane)
            last = newest["pane"]
            if last is not None:
                views = panes.views(last + 1)
                for name, df in views.items():
                    if global_views:
                        df.createOrReplaceGlobalTempView(name)
                    df.createOrReplaceTempView(name)
                if console:
                    c.orderBy("window_start").show(20, truncate=False)
                    views["users"].agg(F.count(F.lit(1)).alias("all_users")).show()
                    views["users"].orderBy(F.desc("tweet_count"), "user").show(20, truncate=False)
        finally:
            tagged.unpersist()
            b.unpersist()

    src = read_stream(spark, source, schemas.STATUSES, max_files_per_trigger)
    return _start(src, each, checkpoint, trigger or {"processingTime": "10 seconds"})


def fanout_votes(ws: Workspace) -> DataFrame:
    """The mention votes that the fan-out stored: one row per bucket and label."""
    return ws.votes.mentions().drop("id")


# -- feed ingestion --------------------------------------------------------------------
class IngestTables:
    """Parsed statuses (with msg_offset) and quarantined messages."""

    def __init__(self, spark: SparkSession, root: str):
        st = T.StructType([T.StructField("msg_offset", T.LongType())] + list(schemas.STATUSES.fields))
        self.statuses = PartitionedTable(spark, f"{root}/ingested_statuses", st, [], marker="msg_offset")
        self.quarantine = PartitionedTable(spark, f"{root}/quarantine", T.StructType([
            T.StructField("msg_offset", T.LongType()), T.StructField("arrived_at", T.TimestampType()),
            T.StructField("payload", T.StringType()), T.StructField("reason", T.StringType())]),
            [], marker="msg_offset")
        self.statuses.create()
        self.quarantine.create()
        self.series = BatchSeries(self.statuses), BatchSeries(self.quarantine)


def stream_ingest(spark: SparkSession, source: str, out_root: str, checkpoint: str,
                  trigger: dict | None = None,
                  max_files_per_trigger: int | None = None) -> tuple[StreamingQuery, IngestTables]:
    """Parse the raw feed as a stream: valid statuses to one table, the rest to quarantine."""
    tables = IngestTables(spark, out_root)

    def each(batch_df: DataFrame, batch_id: int) -> None:
        parsed = feed.parse_messages(batch_df).persist()
        try:
            for series, rows in zip(tables.series, (feed.accepted(parsed), feed.rejected(parsed)), strict=True):
                series.write(rows, batch_id)
        finally:
            parsed.unpersist()

    src = read_stream(spark, source, schemas.STATUS_MESSAGES, max_files_per_trigger)
    return _start(src, each, checkpoint, trigger or {"processingTime": "10 seconds"}), tables
