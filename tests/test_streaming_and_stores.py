"""Stream equals batch across a restart; writes are idempotent; incremental equals full."""

import datetime as dt

from pyspark.sql import functions as F

from exitpulse import schemas
from exitpulse.operators import mentions, rollup
from exitpulse.plans import jobs
from exitpulse.session import new_run_dir
from exitpulse.sources import feed
from exitpulse.sources.tables import SchemaMismatch, Tables, read_table
from exitpulse.streaming import jobs as sj

from .helpers import spark_rows


def _split_statuses(spark, src_root, out, parts):
    """Write the post table as ``parts`` files, in created_at order, late rows kept in place."""
    st = Tables(spark, src_root).statuses()
    st.withColumn("__part", F.pmod(F.xxhash64("status_id", "created_at"), F.lit(parts))) \
        .repartition(parts, "__part").drop("__part").write.parquet(out)
    return sorted(p for p in spark.read.parquet(out).inputFiles())


def test_stream_mentions_restart_equals_batch(spark, sf001):
    run = new_run_dir(spark, "test-stream")
    staged = f"{run}/staged"
    files = _split_statuses(spark, sf001, staged, 4)
    assert len(files) >= 2
    kw = Tables(spark, sf001).country_keywords()
    cp = f"{run}/_checkpoint"
    # First run sees only the first half of the files, one file per batch.
    first = f"{run}/source"
    half = len(files) // 2
    spark.read.schema(schemas.STATUSES).parquet(*files[:half]).write.parquet(f"{first}/part=a")
    q, partials = sj.stream_mentions(spark, f"{first}/part=a", kw, f"{run}/out", cp,
                                     trigger={"availableNow": True}, max_files_per_trigger=1)
    sj.run_to_end(q)
    # Restart from the checkpoint after more files arrive in the same folder.
    spark.read.schema(schemas.STATUSES).parquet(*files[half:]).write.mode("append").parquet(f"{first}/part=a")
    q, partials = sj.stream_mentions(spark, f"{first}/part=a", kw, f"{run}/out", cp,
                                     trigger={"availableNow": True}, max_files_per_trigger=1)
    sj.run_to_end(q)
    batch = mentions.country_mentions(Tables(spark, sf001).statuses(), kw)
    assert spark_rows(partials.totals()) == spark_rows(batch)


def test_fanout_writes_every_output(spark, sf001):
    t = Tables(spark, sf001)
    run = new_run_dir(spark, "test-fanout")
    ws = jobs.Workspace(spark, run).seed()
    q = sj.stream_fanout(spark, t.path("statuses"), t.country_keywords(), ws, f"{run}/_cp",
                         trigger={"availableNow": True})
    sj.run_to_end(q)
    originals = t.statuses().where(F.col("retweeted_status").isNull()).count()
    assert ws.tweet_store.read().count() == originals
    assert spark.sql("SELECT count(*) FROM global_temp.users").first()[0] > 0
    assert spark_rows(sj.fanout_votes(ws).drop("granularity")) == spark_rows(
        mentions.country_mentions(t.statuses(), t.country_keywords())
        .select("country", F.col("window_start").alias("ts"), "count"))


def test_retried_batch_adds_nothing(spark, sf001):
    t = Tables(spark, sf001)
    ws = jobs.Workspace(spark, new_run_dir(spark, "test-retry")).seed()
    rows = jobs.mention_votes(t.statuses(), t.country_keywords())
    jobs.append_votes(ws, rows, "b7")
    once = spark_rows(jobs.report_rows(ws))
    jobs.append_votes(ws, rows, "b7")
    assert spark_rows(jobs.report_rows(ws)) == once


def test_refresh_twice_gives_zeros(spark, sf001):
    t = Tables(spark, sf001)
    ws = jobs.Workspace(spark, new_run_dir(spark, "test-refresh")).seed(t.tweet_store(), t.report_data())
    first = jobs.favorite_refresh(ws, t.favorite_snapshot(), t.country_keywords(), "2025-11-02 22:00:00")
    assert first.agg(F.sum("count")).first()[0] > 0
    store_after = spark_rows(ws.tweet_store.read())
    second = jobs.favorite_refresh(ws, t.favorite_snapshot(), t.country_keywords(), "2025-11-02 22:00:00")
    assert second.where(F.col("count") != 0).count() == 0
    assert second.count() == first.count()
    assert spark_rows(ws.tweet_store.read()) == store_after


def test_upsert_rerun_changes_nothing(spark, sf001):
    t = Tables(spark, sf001)
    ws = jobs.Workspace(spark, new_run_dir(spark, "test-upsert")).seed(t.tweet_store())
    jobs.upsert_tweets(ws, t.statuses(), t.country_keywords())
    once = spark_rows(ws.tweet_store.read())
    jobs.upsert_tweets(ws, t.statuses(), t.country_keywords())
    assert spark_rows(ws.tweet_store.read()) == once


def test_hourly_rollup_incremental_equals_single_run(spark, sf001):
    t = Tables(spark, sf001)
    kw = t.country_keywords()
    a = jobs.Workspace(spark, new_run_dir(spark, "test-roll-a")).seed(None, t.report_data())
    jobs.rollup_job(a, kw, "HOUR", "2025-11-02 21:00:00")
    jobs.rollup_job(a, kw, "HOUR", "2025-11-02 22:00:00")
    b = jobs.Workspace(spark, new_run_dir(spark, "test-roll-b")).seed(None, t.report_data())
    jobs.rollup_job(b, kw, "HOUR", "2025-11-02 22:00:00")
    hours_a = spark_rows(jobs.report_rows(a).where(F.col("granularity") == "HOUR"))
    assert hours_a == spark_rows(jobs.report_rows(b).where(F.col("granularity") == "HOUR"))
    jobs.rollup_job(b, kw, "HOUR", "2025-11-02 22:00:00")
    assert spark_rows(jobs.report_rows(b).where(F.col("granularity") == "HOUR")) == hours_a
    raw_untouched = spark_rows(jobs.report_rows(b).where(F.col("granularity") != "HOUR"))
    assert raw_untouched == spark_rows(t.report_data().where(F.col("granularity") != "HOUR").drop("id"))


def test_raw_hourly_daily_totals_agree(spark, sf001):
    rep = Tables(spark, sf001).report_data()
    as_of = "2025-11-02 22:00:00"
    raw = rollup.raw_rows(rep, as_of).agg(F.sum("count")).first()[0]
    assert rollup.rollup_hourly(rep, as_of).agg(F.sum("count")).first()[0] == raw
    assert rollup.rollup_daily(rep, as_of).agg(F.sum("count")).first()[0] == raw


def test_results_do_not_depend_on_partitioning(spark, sf001):
    t = Tables(spark, sf001)
    kw = t.country_keywords()
    a = spark_rows(mentions.country_mentions(t.statuses(), kw))
    b = spark_rows(mentions.country_mentions(t.statuses().repartition(7), kw))
    assert a == b


def test_declared_schema_mismatch_fails(spark):
    run = new_run_dir(spark, "test-schema")
    spark.createDataFrame([(1, "x")], "status_id string, text string").write.parquet(f"{run}/bad")
    try:
        read_table(spark, f"{run}/bad", schemas.STATUSES, "statuses")
    except SchemaMismatch:
        return
    raise AssertionError("a mismatched schema was accepted")


def test_feed_parsing(spark):
    # Made-up feed messages for the test: one good status with an escaped
    # non-ASCII character and a retweet, and several kinds of bad messages.
    good = ('{"created_at": "Mon Oct 20 01:55:41 +0000 2025", "id": 1980066554624901121, '
            '"id_str": "1980066554624901121", "text": "caf\\u00e9 polxodus", "user": {"name": "A"}, '
            '"entities": {"hashtags": [{"text": "x"}, {"text": "y"}]}, "favorite_count": 3, '
            '"retweet_count": 1, "favorited": false, "retweeted": true, "extra": 1, '
            '"retweeted_status": {"created_at": "Sun Oct 19 10:00:00 +0000 2025", "id": 7, '
            '"text": "orig", "user": {"name": "B"}, "favorite_count": 9, "retweet_count": 0, '
            '"favorited": false, "retweeted": false}}')
    msgs = [(0, good), (1, '{"limit": {"track": 5}}'), (2, '{"delete": {"status": {"id": 1}}}'),
            (3, '{"created_at": "Mon Oct 20 01:55:41 +0000 2025", "id": 5'), (4, ""), (5, None),
            (6, '{"created_at": "Mon Oct 20 01:55:41 +0000 2025", "id": 6, "favorite_count": "5"}'),
            (7, '{"id": 8, "text": "no time"}'), (8, good),
            (9, '{"created_at": "Mon Oct 20 01:55:41 +0000 2025", "id": 9, "text": 12}')]
    now = dt.datetime(2025, 10, 20, 2)
    df = spark.createDataFrame([(o, now, p) for o, p in msgs], schemas.STATUS_MESSAGES)
    parsed = feed.parse_messages(df)
    ok = feed.accepted(parsed).orderBy("msg_offset").collect()
    assert [r["msg_offset"] for r in ok] == [0, 8]
    r = ok[0]
    assert r["status_id"] == 1980066554624901121
    assert r["text"] == "café polxodus" and r["hashtags"] == ["x", "y"]
    assert r["created_at"] == dt.datetime(2025, 10, 20, 1, 55, 41)
    assert r["retweeted_status"]["status_id"] == 7 and r["retweeted_status"]["user_name"] == "B"
    bad = {x["msg_offset"]: x["reason"] for x in feed.rejected(parsed).collect()}
    assert set(bad) == {1, 2, 3, 4, 5, 6, 7, 9}


def test_batch_plans_stay_in_the_jvm(spark, sf001):
    from exitpulse.plans import reads
    for fn in (reads.country_mentions, reads.top_users, reads.popularity_history, reads.dedupe_tweets):
        plan = fn(spark, sf001)._jdf.queryExecution().executedPlan().toString()
        assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_time_filter_reaches_scan(spark, sf001):
    from exitpulse.plans import reads
    plan = reads.top_tweets(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(created_at), GreaterThanOrEqual(created_at" in plan


def test_stream_histories_equal_batch(spark, sf001):
    from exitpulse.operators import leaderboards
    t = Tables(spark, sf001)
    run = new_run_dir(spark, "test-stream-history")
    staged = f"{run}/staged"
    _split_statuses(spark, sf001, staged, 3)
    ws = jobs.Workspace(spark, run).seed()
    q = sj.stream_fanout(spark, staged, t.country_keywords(), ws, f"{run}/_cp",
                         trigger={"availableNow": True}, max_files_per_trigger=1)
    sj.run_to_end(q)
    panes = sj.LeaderboardPanes(spark, f"{ws.root}/panes")
    assert spark_rows(panes.popularity_history()) == spark_rows(leaderboards.popularity_history(t.statuses()))
    assert spark_rows(panes.user_history()) == spark_rows(leaderboards.user_leaderboard_history(t.statuses()))


def test_vote_posts_rules(spark):
    from exitpulse.sources import vote_posts as vp
    kw = spark.createDataFrame([("POLAND", "p"), ("SPAIN", "s")], schemas.COUNTRY_KEYWORDS)
    t = dt.datetime(2025, 10, 20, 10, 0, 0, 500000)
    posts = spark.createDataFrame([
        (1, t, [("POLAND", 2), ("SPAIN", -1), ("POLAND", 5)]),   # later entry wins
        (2, t, [("poland", 1)]),                                # label case matters
        (3, t, [("SPAIN", None)]),                              # missing count
        (4, t, []),                                             # accepted, no rows
        (5, t, None),                                           # no list
        (6, t, [None, ("SPAIN", 1)]),                           # NULL entry
        (1, t, [("POLAND", 2), ("SPAIN", -1), ("POLAND", 5)]),   # repeated post
    ], schemas.VOTE_POSTS)
    c = vp.classify(posts, kw)
    rows = sorted((r["post_id"], r["country"], r["count"], r["ts"]) for r in vp.vote_rows(c).collect())
    assert rows == [(1, "POLAND", 5, dt.datetime(2025, 10, 20, 10)), (1, "SPAIN", -1, dt.datetime(2025, 10, 20, 10))]
    assert sorted(r["post_id"] for r in vp.quarantine(c).collect()) == [2, 3, 5, 6]


def test_stream_traffic_equals_batch(spark, sf001):
    t = Tables(spark, sf001)
    run = new_run_dir(spark, "test-traffic")
    q, partials = sj.stream_mentions(spark, t.path("statuses"), t.country_keywords(), f"{run}/out",
                                     f"{run}/_cp", trigger={"availableNow": True})
    sj.run_to_end(q)
    last = t.statuses().agg(F.max(F.unix_micros(
        F.timestamp_seconds(F.floor(F.unix_seconds("created_at") / 10) * 10)))).first()[0]
    assert spark_rows(partials.traffic_stats(last)) == spark_rows(
        mentions.traffic_stats(t.statuses(), t.country_keywords()))
