"""Jobs that write the tweet store and the vote table.

Every job takes its stores as arguments; :class:`Workspace` opens a set of
stores in one folder (on a cluster, under the shared checkpoint folder). Jobs
that write several tables from one computation (the favourite refresh, posted
votes) first save its result in the run log: all writes see the same rows, and
a run that was stopped between two writes is completed at the next start.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.time import PANE_SECONDS, as_timestamp, bucket_start
from ..operators import favorites, leaderboards, mentions, rollup, tweets
from ..operators.dictionary import labels
from ..operators.ordering import number_rows
from ..operators import statuses as st
from ..schemas import RAW, REPORT_FIELDS, TWEET_FIELDS, VOTE_POSTS
from ..sources.runs import RunLog
from ..sources.store import PartitionedTable, TweetStore, VoteTable, materialise
from ..sources import vote_posts as vp
from ..session import apply_job_conf
from pyspark.sql import types as T


class Workspace:
    """The stores of one deployment, under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        apply_job_conf(spark)
        self.spark = spark
        self.root = root.rstrip("/")
        self.tweet_store = TweetStore(spark, f"{self.root}/tweet_store")
        self.votes = VoteTable(spark, f"{self.root}/report_data")
        self.runs = RunLog(spark, f"{self.root}/runs")
        self.post_ledger = PartitionedTable(
            spark, f"{self.root}/vote_post_ledger",
            T.StructType([T.StructField("post_id", T.LongType())]), [], marker="post_id")
        self.post_quarantine = PartitionedTable(
            spark, f"{self.root}/vote_post_quarantine",
            T.StructType([T.StructField("post_id", T.LongType()),
                          T.StructField("posted_at", T.TimestampType()),
                          VOTE_POSTS["votes"],
                          T.StructField("reason", T.StringType())]), [], marker="post_id")

    def seed(self, tweet_store: DataFrame | None = None, report_data: DataFrame | None = None) -> "Workspace":
        """Load existing store contents (e.g. a snapshot of a running deployment)."""
        if tweet_store is not None:
            self.tweet_store.seed(tweet_store)
        else:
            self.tweet_store.table.create()
        if report_data is not None:
            self.votes.seed(report_data)
        else:
            self.votes.table.create()
        return self


# -- tweet store -------------------------------------------------------------
def stored_records(statuses: DataFrame, keywords: DataFrame) -> DataFrame:
    """Store records of a batch of posts: originals only, countries NULL when none."""
    return st.tweet_documents(st.build_tweet(statuses, keywords))


def append_tweets(ws: Workspace, statuses: DataFrame, keywords: DataFrame, batch: str) -> None:
    """Append one record per original post of the batch; idempotent per batch id."""
    ws.tweet_store.append(stored_records(statuses, keywords), batch)


def upsert_tweets(ws: Workspace, statuses: DataFrame, keywords: DataFrame) -> None:
    """Upsert built records keyed by status_id: all stored records of a new
    status_id collapse into the one new record (largest built favourite count)."""
    built = stored_records(statuses, keywords)
    cols = [c for c in TWEET_FIELDS if c not in ("doc_id", "status_id")]
    # Largest built favourite count wins; ties go to the earliest received_at,
    # then the smallest country list (so the choice never depends on order).
    new = built.groupBy("status_id").agg(F.min(F.struct(
        (-F.col("favorite_count").cast("long")).alias("k1"), F.col("received_at").alias("k2"),
        F.array_join("countries", ",").alias("k3"), *[F.col(c) for c in cols])).alias("__n")) \
        .select("status_id", *[F.col("__n").getField(c).alias(c) for c in cols])
    stored = ws.tweet_store.read()
    old = stored.join(new.select("status_id"), "status_id", "left_semi").select("doc_id", "status_id", "received_at")
    keep_id = old.groupBy("status_id").agg(F.min("doc_id").alias("doc_id"))
    joined = new.join(keep_id, "status_id", "left")
    fresh = TweetStore.new_doc_ids(joined.where(F.col("doc_id").isNull()).drop("doc_id"), "upsert", "status_id")
    updated = materialise(joined.where(F.col("doc_id").isNotNull()).unionByName(fresh)
                          .select(*TWEET_FIELDS))
    removed = materialise(old.select("doc_id", "received_at"))
    ws.tweet_store.replace(updated, removed)


def delete_tweets(ws: Workspace, doc_ids: DataFrame) -> None:
    """Delete records by doc_id; absent keys change nothing."""
    empty = ws.tweet_store.read().limit(0)
    ws.tweet_store.replace(empty, materialise(ws.tweet_store.located(doc_ids)))


def lambda_increment(ws: Workspace, as_of, size: int = 100) -> DataFrame:
    """Raise the auxiliary counter of the oldest ``size`` recent records and store them."""
    sel = tweets.lambda_selection(ws.tweet_store.read(), as_of, size)
    raised = materialise(tweets.lambda_increment(sel))
    ws.tweet_store.replace(raised)
    return raised


def lambda_sweep(ws: Workspace, snapshot: DataFrame, as_of, size: int = 100) -> DataFrame:
    """Look up the oldest ``size`` recent records; when none comes back, raise
    all their counters. Returns one row per selected record."""
    sel = materialise(tweets.lambda_selection(ws.tweet_store.read(), as_of, size))
    looked = sel.join(snapshot.select("status_id", F.col("favorite_count").alias("snapshot_count")),
                      "status_id", "left")
    looked = materialise(looked)
    found = looked.where(F.col("snapshot_count").isNotNull()).limit(1).count() > 0
    if not found:
        ws.tweet_store.replace(tweets.lambda_increment(sel))
        looked = looked.withColumn("favorite_count_lambda", (F.col("favorite_count_lambda") + 1).cast("int"))
    return looked.select("doc_id", "status_id", "snapshot_count", "favorite_count_lambda")


def retag(ws: Workspace, statuses: DataFrame, keywords: DataFrame) -> DataFrame:
    """Tag the stored records anew from all deliveries of their posts; returns the store with ``changed``.

    A record without a delivery keeps its countries. Only days that hold a
    changed record are rewritten, and a second run changes nothing.
    """
    stored = ws.tweet_store.read()
    changes = materialise(tweets.retagged(stored, st.delivered_countries(statuses, keywords)))
    if not changes.isEmpty():
        ws.tweet_store.replace(changes)
    marks = changes.select("doc_id", F.lit(True).alias("changed"))
    return ws.tweet_store.read().join(marks, "doc_id", "left").withColumn("changed", F.coalesce("changed", F.lit(False)))


# -- favourite refresh -------------------------------------------------------
def favorite_refresh(ws: Workspace, snapshot: DataFrame, keywords: DataFrame, as_of,
                     cap: int | None = 30000) -> DataFrame:
    """The hourly refresh: store favourite rises and credit them as votes.

    Returns the vote rows appended (one per dictionary label, zeros included).
    A refresh that was stopped halfway is completed first.
    """
    for run in ws.runs.unfinished("refresh"):
        _write_refresh(ws, run)
    changes = materialise(favorites.refresh_changes(ws.tweet_store.read(), snapshot, as_of, cap))
    # Other stored repeats of a changed status collapse into the updated record.
    repeats = ws.tweet_store.read().join(changes.select("status_id"), "status_id", "left_semi") \
        .join(changes.select("doc_id"), "doc_id", "left_anti").select("doc_id", "received_at")
    run = ws.runs.open("refresh", counts=changes.select("doc_id", "new_count"), repeats=repeats,
                       votes=favorites.refresh_votes(changes, keywords, as_of))
    return _write_refresh(ws, run)


def _write_refresh(ws: Workspace, run: str) -> DataFrame:
    """Write a saved refresh; writing it twice changes nothing more."""
    # Records are read anew: other jobs may have changed them since a stopped run.
    raised = favorites.raised_records(ws.tweet_store.read(), ws.runs.saved(run, "counts"))
    ws.tweet_store.replace(materialise(raised), ws.runs.saved(run, "repeats"))
    votes = ws.runs.saved(run, "votes")
    ws.votes.append(votes, run, "refresh")
    ws.runs.close(run)
    return votes


# -- vote table --------------------------------------------------------------
def mention_votes(statuses: DataFrame, keywords: DataFrame,
                  pane_seconds: int = PANE_SECONDS) -> DataFrame:
    """Raw vote rows of mentions: per pane start and label with a positive count."""
    m = mentions.country_mentions(statuses, keywords, pane_seconds)
    return m.select("country", F.col("window_start").alias("ts"), "count",
                    F.lit(RAW).alias("granularity"))


def append_votes(ws: Workspace, rows: DataFrame, batch: str) -> None:
    ws.votes.append(rows, batch)


def rollup_job(ws: Workspace, keywords: DataFrame, granularity: str, as_of, tz: str = "UTC") -> DataFrame:
    """Recompute buckets from each country's high-water mark and upsert them.

    Only days from the earliest mark on are read, once every label of the dictionary
    has a bucket; a label without one may have votes on any day. Returns the rows written.
    """
    marks = materialise(ws.votes.high_water(granularity.upper()))
    fresh = materialise(rollup.rollup_from(open_votes(ws, marks, keywords, granularity, as_of, tz), marks, granularity, as_of, tz))
    ws.votes.replace_buckets(fresh, granularity)
    return fresh


def open_votes(ws: Workspace, marks: DataFrame, keywords: DataFrame, granularity: str, as_of, tz: str = "UTC") -> DataFrame:
    """The raw votes that a rollup from ``marks`` needs."""
    start = F.unix_seconds(bucket_start(F.col("high_water"), granularity, tz))
    first = labels(keywords).join(marks, "country", "full").agg(F.min(start).alias("start"), F.bool_or(start.isNull()).alias("new")).first()
    since = None if first.new or first.start is None else dt.datetime.fromtimestamp(first.start, dt.timezone.utc)
    return ws.votes.raw_votes(since, as_timestamp(as_of))


def upsert_daily(ws: Workspace, as_of=None, tz: str = "UTC") -> DataFrame:
    """Replace stored DAY buckets with ones recomputed from raw rows."""
    fresh = materialise(rollup.rollup_daily(ws.votes.read(), as_of, tz))
    ws.votes.replace_buckets(fresh, "DAY")
    return fresh


def ingest_vote_posts(ws: Workspace, posts: DataFrame, keywords: DataFrame) -> DataFrame:
    """Append accepted vote posts as raw rows and quarantine rejected ones.

    Posts already ingested (by post_id) are skipped. An ingestion that was
    stopped halfway is completed first, so its posts are in the ledger before
    new ones are picked.
    """
    ws.post_ledger.create()
    ws.post_quarantine.create()
    for run in ws.runs.unfinished("posts"):
        _write_posts(ws, run)
    fresh = posts.join(ws.post_ledger.raw().select("post_id"), "post_id", "left_anti")
    return _write_posts(ws, ws.runs.open("posts", classified=vp.classify(fresh, keywords)))


def _write_posts(ws: Workspace, run: str) -> DataFrame:
    """Write saved posts; writing them twice changes nothing more."""
    classified = ws.runs.saved(run, "classified")
    rows = vp.vote_rows(classified)
    ws.votes.append(rows.select("country", "ts", "count", "granularity"), run, "posts")
    ws.post_quarantine.write_batch(vp.quarantine(classified), run)
    ws.post_ledger.write_batch(classified.select("post_id"), run)
    ws.runs.close(run)
    return rows


# -- live views ----------------------------------------------------------------
def publish_views(statuses: DataFrame, as_of, global_views: bool = True) -> dict[str, DataFrame]:
    """Publish ``tweets`` and ``users`` for the window ending at ``as_of``.

    Global temporary views are visible to every session of the application;
    the same views are also registered in the calling session.
    """
    views = {"tweets": leaderboards.window_popularity(statuses, as_of),
             "users": leaderboards.window_user_counts(statuses, as_of)}
    for name, df in views.items():
        if global_views:
            df.createOrReplaceGlobalTempView(name)
        df.createOrReplaceTempView(name)
    return views


def sql_json(spark: SparkSession, query: str) -> DataFrame:
    """Run SQL and return each result row as compact JSON, with its 1-based
    position in the result order (numbered without gathering the rows)."""
    res = spark.sql(query)
    js = res.select(F.to_json(F.struct(*[F.col(f"`{c}`") for c in res.columns])).alias("json"))
    return number_rows(js, None, "pos", 1, "int").select("pos", "json")


def view_counts(spark: SparkSession, views: dict[str, DataFrame]) -> DataFrame:
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).withColumn("view", F.lit(name))
             for name, df in views.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("view", F.col("row_count").cast("long").alias("row_count"))


def report_rows(ws: Workspace) -> DataFrame:
    """The vote table without ids."""
    return ws.votes.read().select(*[c for c in REPORT_FIELDS if c != "id"])


# DuckDB statements stating what the writing jobs leave behind (independent
# checks), at the default report time 2025-11-02 22:00 UTC and cap 30000.
def _sqls():
    from ..operators import mentions as m, statuses as s, tweets as t
    store_no_doc = ("SELECT status_id, received_at AT TIME ZONE 'UTC' AS received_at, favorite_count, "
                    "favorite_count_lambda, countries FROM tweet_store")
    built = "SELECT * FROM (" + s.TWEET_DOCUMENTS_SQL + ")"
    append = store_no_doc + " UNION ALL " + built
    upsert = (
        "WITH b AS (" + s.TWEET_DOCUMENTS_SQL + "), n AS (SELECT * FROM (SELECT *, row_number() OVER "
        "(PARTITION BY status_id ORDER BY favorite_count DESC, received_at, "
        "array_to_string(countries, ',') ASC NULLS FIRST) AS rn FROM b) WHERE rn = 1) "
        "SELECT status_id, received_at AT TIME ZONE 'UTC' AS received_at, favorite_count, "
        "favorite_count_lambda, countries FROM tweet_store "
        "WHERE status_id IS NULL OR status_id NOT IN (SELECT status_id FROM n) "
        "UNION ALL SELECT status_id, received_at, favorite_count, favorite_count_lambda, countries FROM n")
    delete = ("SELECT doc_id, status_id, received_at AT TIME ZONE 'UTC' AS received_at, favorite_count, "
              "favorite_count_lambda, countries FROM tweet_store WHERE status_id IS NOT NULL")
    sel = t.LAMBDA_SELECTION_SQL
    increment = ("SELECT doc_id, status_id, received_at AT TIME ZONE 'UTC' AS received_at, favorite_count, "
                 "favorite_count_lambda + 1 AS favorite_count_lambda, countries FROM (" + sel + ")")
    sweep = (
        "WITH sel AS (" + sel + "), j AS (SELECT sel.doc_id, sel.status_id, f.favorite_count AS snapshot_count, "
        "sel.favorite_count_lambda FROM sel LEFT JOIN favorite_snapshot f USING (status_id)), "
        "found AS (SELECT count(snapshot_count) AS n FROM j) "
        "SELECT doc_id, status_id, snapshot_count, CASE WHEN found.n = 0 THEN favorite_count_lambda + 1 "
        "ELSE favorite_count_lambda END AS favorite_count_lambda FROM j, found")
    refresh = (
        "WITH c AS (" + t.REFRESH_CANDIDATES_SQL.replace("SELECT " + t._TWEET_COLS_SQL, "SELECT *") + "), "
        "c2 AS (SELECT * FROM c WHERE countries IS NOT NULL), "
        "r AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY status_id ORDER BY favorite_count DESC, "
        "doc_id) AS rn FROM c2) WHERE rn = 1), "
        "d AS (SELECT r.countries, CAST(f.favorite_count AS BIGINT) - r.favorite_count AS delta FROM r "
        "JOIN favorite_snapshot f USING (status_id) WHERE f.favorite_count > 0 AND f.favorite_count > r.favorite_count), "
        "e AS (SELECT unnest(list_distinct(countries)) AS country, delta FROM d), "
        "l AS (SELECT DISTINCT country FROM country_keywords WHERE country IS NOT NULL) "
        "SELECT l.country, TIMESTAMP '2025-11-02 22:00:00' AS ts, coalesce(sum(e.delta), 0)::BIGINT AS count, "
        "'MILLISECOND' AS granularity FROM l LEFT JOIN e USING (country) GROUP BY l.country")
    mention_votes = ("SELECT country, window_start AS ts, count, 'MILLISECOND' AS granularity FROM ("
                     + m.COUNTRY_MENTIONS_SQL + ")")
    report_append = ("SELECT country, ts AT TIME ZONE 'UTC' AS ts, count, granularity FROM report_data "
                     "UNION ALL " + mention_votes)
    vote_posts = (
        "WITH p AS (SELECT DISTINCT ON (post_id) * FROM vote_posts), "
        "l AS (SELECT DISTINCT country FROM country_keywords WHERE country IS NOT NULL), "
        "e AS (SELECT post_id, posted_at, unnest(votes) AS v, generate_subscripts(votes, 1) AS i FROM p), "
        "bad AS (SELECT DISTINCT post_id FROM e WHERE v.count IS NULL OR v.country IS NULL "
        "OR v.country NOT IN (SELECT country FROM l)), "
        "ok AS (SELECT * FROM e WHERE post_id NOT IN (SELECT post_id FROM bad)), "
        "last AS (SELECT post_id, v.country AS country, arg_max(v.count, i) AS count, any_value(posted_at) AS posted_at "
        "FROM ok GROUP BY ALL) "
        "SELECT post_id, country, to_timestamp(floor(epoch(posted_at))) AT TIME ZONE 'UTC' AS ts, "
        "count::BIGINT AS count, 'MILLISECOND' AS granularity FROM last")
    live = (
        "SELECT 'tweets' AS view, count(*)::BIGINT AS row_count FROM (" + _lb().WINDOW_POPULARITY_SQL + ") "
        "UNION ALL SELECT 'users', count(*)::BIGINT FROM (" + _lb().WINDOW_USER_COUNTS_SQL + ")")
    votes = ("SELECT 'mention' AS source, * FROM (" + mention_votes + ") UNION ALL "
             "SELECT 'favorite' AS source, * FROM (" + refresh + ")")
    return (append, upsert, delete, increment, sweep, refresh, mention_votes, report_append,
            vote_posts, live, votes)


def _lb():
    from ..operators import leaderboards
    return leaderboards


(TWEET_STORE_APPEND_SQL, TWEET_STORE_UPSERT_SQL, TWEET_STORE_DELETE_SQL, LAMBDA_INCREMENT_SQL,
 LAMBDA_SWEEP_SQL, FAVORITE_REFRESH_SQL, MENTION_VOTES_SQL, REPORT_APPEND_SQL,
 VOTE_POST_INGEST_SQL, LIVE_VIEWS_SQL, VOTES_SQL) = _sqls()
