"""Writing jobs run end to end over a folder of input tables.

Each function opens a fresh workspace under the session's checkpoint folder,
loads the existing stores from the folder's ``tweet_store`` and
``report_data`` tables where the job needs them, runs the job, and returns
its result read back from the stores. Signature: (spark, root, **params).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import leaderboards, mentions
from ..schemas import DAY, HOUR, TWEET_FIELDS
from ..session import new_run_dir
from ..sources.tables import Tables
from ..streaming import jobs as sj
from ..streaming.traffic import stream_traffic
from . import defaults as D
from . import jobs


def _ws(spark: SparkSession, label: str, t: Tables, tweets: bool = False,
        votes: bool = False) -> jobs.Workspace:
    ws = jobs.Workspace(spark, new_run_dir(spark, label))
    return ws.seed(t.tweet_store() if tweets else None, t.report_data() if votes else None)


def _no_doc(df: DataFrame) -> DataFrame:
    return df.select(*[c for c in TWEET_FIELDS if c != "doc_id"])


def tweet_store_append(spark: SparkSession, root: str) -> DataFrame:
    """Append store records of the posts to the stored tweets (twice, to show a
    retried batch adds nothing) and return the store without doc ids."""
    t = Tables(spark, root)
    ws = _ws(spark, "tweet-append", t, tweets=True)
    kw = t.country_keywords()
    jobs.append_tweets(ws, t.statuses(), kw, "b0")
    jobs.append_tweets(ws, t.statuses(), kw, "b0")
    return _no_doc(ws.tweet_store.read())


def tweet_store_upsert(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    ws = _ws(spark, "tweet-upsert", t, tweets=True)
    jobs.upsert_tweets(ws, t.statuses(), t.country_keywords())
    return _no_doc(ws.tweet_store.read())


def tweet_store_delete(spark: SparkSession, root: str) -> DataFrame:
    """Delete the records that carry no status id."""
    t = Tables(spark, root)
    ws = _ws(spark, "tweet-delete", t, tweets=True)
    keys = ws.tweet_store.read().where(F.col("status_id").isNull()).select("doc_id")
    jobs.delete_tweets(ws, keys)
    return ws.tweet_store.read()


def store_retag(spark: SparkSession, root: str) -> DataFrame:
    """Tag the stored records anew with the current dictionary."""
    t = Tables(spark, root)
    return jobs.retag(_ws(spark, "store-retag", t, tweets=True), t.statuses(), t.country_keywords())


def lambda_increment(spark: SparkSession, root: str, as_of: str = D.AS_OF, size: int = 100) -> DataFrame:
    t = Tables(spark, root)
    ws = _ws(spark, "lambda-increment", t, tweets=True)
    return jobs.lambda_increment(ws, as_of, size)


def lambda_sweep(spark: SparkSession, root: str, as_of: str = D.AS_OF, size: int = 100) -> DataFrame:
    t = Tables(spark, root)
    ws = _ws(spark, "lambda-sweep", t, tweets=True)
    return jobs.lambda_sweep(ws, t.favorite_snapshot(), as_of, size)


def favorite_refresh(spark: SparkSession, root: str, as_of: str = D.AS_OF,
                     cap: int | None = D.REFRESH_CAP) -> DataFrame:
    t = Tables(spark, root)
    ws = _ws(spark, "favorite-refresh", t, tweets=True, votes=True)
    return jobs.favorite_refresh(ws, t.favorite_snapshot(), t.country_keywords(), as_of, cap)


def report_append(spark: SparkSession, root: str) -> DataFrame:
    """Append the posts' mention votes as raw rows (the same batch twice)."""
    t = Tables(spark, root)
    ws = _ws(spark, "report-append", t, votes=True)
    rows = jobs.mention_votes(t.statuses(), t.country_keywords())
    jobs.append_votes(ws, rows, "m0")
    jobs.append_votes(ws, rows, "m0")
    return jobs.report_rows(ws)


def report_upsert(spark: SparkSession, root: str, as_of: str = D.AS_OF) -> DataFrame:
    t = Tables(spark, root)
    ws = _ws(spark, "report-upsert", t, votes=True)
    jobs.upsert_daily(ws, as_of)
    return jobs.report_rows(ws)


def hourly_rollup_job(spark: SparkSession, root: str, as_of: str = D.AS_OF, tz: str = "UTC") -> DataFrame:
    t = Tables(spark, root)
    ws = _ws(spark, "hourly-rollup", t, votes=True)
    jobs.rollup_job(ws, t.country_keywords(), HOUR, as_of, tz)
    return jobs.report_rows(ws).where(F.col("granularity") == HOUR)


def daily_rollup_job(spark: SparkSession, root: str, as_of: str = D.DAILY_AS_OF, tz: str = "UTC") -> DataFrame:
    t = Tables(spark, root)
    ws = _ws(spark, "daily-rollup", t, votes=True)
    jobs.rollup_job(ws, t.country_keywords(), DAY, as_of, tz)
    return jobs.report_rows(ws).where(F.col("granularity") == DAY)


def vote_post_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Ingest the vote posts (then replay them, which adds nothing)."""
    t = Tables(spark, root)
    ws = _ws(spark, "vote-posts", t, votes=True)
    rows = jobs.ingest_vote_posts(ws, t.vote_posts(), t.country_keywords())
    jobs.ingest_vote_posts(ws, t.vote_posts(), t.country_keywords())
    return rows


def live_views(spark: SparkSession, root: str, as_of: str = D.AS_OF) -> DataFrame:
    views = jobs.publish_views(Tables(spark, root).statuses(), as_of)
    return jobs.view_counts(spark, views)


def sql_json(spark: SparkSession, root: str, as_of: str = D.AS_OF,
             query: str = "SELECT * FROM users ORDER BY tweet_count DESC, user LIMIT 20") -> DataFrame:
    jobs.publish_views(Tables(spark, root).statuses(), as_of)
    return jobs.sql_json(spark, query)


def console_preview(spark: SparkSession, root: str, as_of: str = D.AS_OF) -> DataFrame:
    """Print per-pane status counts, the active-user count and the top 20
    users to the console; returns the per-pane counts."""
    st = Tables(spark, root).statuses()
    counts = mentions.batch_counts(st)
    counts.orderBy("window_start").show(20, truncate=False)
    leaderboards.window_active_users(st, as_of).show()
    leaderboards.top_users(st, as_of).show(20, truncate=False)
    return counts


def _stream_dirs(spark: SparkSession, label: str) -> tuple[str, str]:
    run = new_run_dir(spark, label)
    return run, f"{run}/_checkpoint"


def stream_mentions(spark: SparkSession, root: str) -> DataFrame:
    """Run the mention stream over the post table to the end and return its counts."""
    t = Tables(spark, root)
    run, cp = _stream_dirs(spark, "stream-mentions")
    q, partials = sj.stream_mentions(spark, t.path("statuses"), t.country_keywords(),
                                     f"{run}/mentions", cp, trigger={"availableNow": True})
    sj.run_to_end(q)
    return partials.totals()


def stream_fanout(spark: SparkSession, root: str) -> DataFrame:
    """Run the fan-out stream to the end; returns the mention votes it wrote."""
    t = Tables(spark, root)
    run, cp = _stream_dirs(spark, "stream-fanout")
    ws = jobs.Workspace(spark, run).seed()
    q = sj.stream_fanout(spark, t.path("statuses"), t.country_keywords(), ws, cp,
                         trigger={"availableNow": True})
    sj.run_to_end(q)
    return sj.fanout_votes(ws)


def restarted_mentions(spark: SparkSession, root: str) -> DataFrame:
    """Mention votes of a stream that is stopped and restarted after each of its four tables.

    Every start offers all tables that have arrived so far; those read before add nothing.
    """
    t = Tables(spark, root)
    run, cp = _stream_dirs(spark, "stream-restarts")
    ws = jobs.Workspace(spark, run).seed()
    for last in range(1, 5):
        arrived = ",".join(str(i) for i in range(1, last + 1))
        sj.run_to_end(sj.stream_votes(spark, t.path(f"arrivals_{{{arrived}}}"), t.country_keywords(), ws, cp,
                                      trigger={"availableNow": True}))
    return sj.fanout_votes(ws)


def status_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Parse the raw feed as a stream to the end; returns the parsed statuses."""
    t = Tables(spark, root)
    run, cp = _stream_dirs(spark, "status-ingest")
    q, tables = sj.stream_ingest(spark, t.path("status_messages"), run, cp,
                                 trigger={"availableNow": True})
    sj.run_to_end(q)
    return tables.statuses.raw().drop("batch")


def votes(spark: SparkSession, root: str, as_of: str = D.AS_OF,
          cap: int | None = D.REFRESH_CAP) -> DataFrame:
    """Mention votes of the stream and the refresh's favourite votes, as one raw series."""
    mention = stream_fanout(spark, root).withColumn("source", F.lit("mention"))
    fav = favorite_refresh(spark, root, as_of, cap).withColumn("source", F.lit("favorite"))
    cols = ["source", "country", "ts", "count", "granularity"]
    return mention.select(*cols).unionByName(fav.select(*cols))


def stream_traffic_stats(spark: SparkSession, root: str) -> DataFrame:
    """Traffic statistics per label, kept as state of a stream over the post table."""
    t = Tables(spark, root)
    run, cp = _stream_dirs(spark, "traffic")
    q, totals = stream_traffic(spark, t.path("statuses"), t.country_keywords(), f"{run}/traffic", cp, {"availableNow": True})
    sj.run_to_end(q)
    return totals.stats()


def status_source_stream(spark: SparkSession, root: str) -> DataFrame:
    """Read the post table as a stream into a memory-free Parquet copy and return it."""
    t = Tables(spark, root)
    run, cp = _stream_dirs(spark, "status-source")
    src = sj.read_stream(spark, t.path("statuses"), t.read("statuses").schema)
    q = (src.writeStream.format("parquet").option("path", f"{run}/statuses")
         .option("checkpointLocation", cp).trigger(availableNow=True).start())
    sj.run_to_end(q)
    return spark.read.schema(t.read("statuses").schema).parquet(f"{run}/statuses")

