"""Store writes lose and repeat nothing; messages and rankings at their edges. All posts are made up."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from exitpulse import schemas
from exitpulse.operators import leaderboards
from exitpulse.plans import jobs
from exitpulse.session import new_run_dir
from exitpulse.sources import feed
from exitpulse.streaming import jobs as sj

NOW = dt.datetime(2025, 10, 21, 12, 0, 0)


def _posts(spark, ids, favorites=1):
    rows = [(i, NOW, f"polexodus {i}", None, "ann", favorites, 0, False, False, None) for i in ids]
    return spark.createDataFrame(rows, schemas.STATUSES)


def _keywords(spark):
    return spark.createDataFrame([("POLAND", "polexodus")], "country string, keyword string")


def _stored(ws):
    return sorted(r.status_id for r in ws.tweet_store.read().collect())


def test_upserts_of_one_time_keep_each_other(spark):
    ws = jobs.Workspace(spark, new_run_dir(spark, "test-upserts")).seed()
    for i in (101, 102, 103):
        jobs.upsert_tweets(ws, _posts(spark, [i]), _keywords(spark))
    assert _stored(ws) == [101, 102, 103]


def test_replay_after_a_rewrite_adds_nothing(spark):
    ws = jobs.Workspace(spark, new_run_dir(spark, "test-replay")).seed()
    jobs.append_tweets(ws, _posts(spark, [1, 2]), _keywords(spark), "b1")
    jobs.upsert_tweets(ws, _posts(spark, [2], favorites=9), _keywords(spark))
    jobs.append_tweets(ws, _posts(spark, [1, 2]), _keywords(spark), "b1")
    assert _stored(ws) == [1, 2]


def test_rewrite_keeps_a_batch_that_arrives_meanwhile(spark, monkeypatch):
    ws = jobs.Workspace(spark, new_run_dir(spark, "test-meanwhile")).seed()
    jobs.append_tweets(ws, _posts(spark, [1]), _keywords(spark), "b1")
    rewrite = ws.tweet_store.table.rewrite

    def late(*args, **kwargs):
        jobs.append_tweets(ws, _posts(spark, [2]), _keywords(spark), "b2")
        return rewrite(*args, **kwargs)

    monkeypatch.setattr(ws.tweet_store.table, "rewrite", late)
    jobs.upsert_tweets(ws, _posts(spark, [1], favorites=5), _keywords(spark))
    assert _stored(ws) == [1, 2]


def test_history_ranks_missing_popularity_last(spark):
    rows = [(1, "a", 5), (1, "b", None), (1, "c", 7)]
    out = leaderboards.popularity_history_from_panes(spark.createDataFrame(rows, "pane long, tweet_id string, popularity int"))
    assert {(r["rank"], r.tweet_id) for r in out.collect()} == {(1, "c"), (2, "a"), (3, "b")}


def test_messages_at_the_edge_of_validity(spark):
    good = {"id": 5, "created_at": "Mon Oct 20 01:55:41 +0000 2025", "text": "x"}
    payloads = ["\n" + json.dumps(good), json.dumps(good | {"retweeted_status": {"text": "only text"}}),
                json.dumps(good) + " trailing", json.dumps(good | {"id_str": 5}), "\n", json.dumps(good) * 2, json.dumps(good) + " junk }",
                json.dumps(good | {"entities": {"hashtags": [{"text": "x"}, {"text": 5}]}}),
                json.dumps(good | {"retweeted_status": {"entities": {"hashtags": [{"text": True}]}}})]
    rows = spark.createDataFrame([(i, NOW, p) for i, p in enumerate(payloads)], schemas.STATUS_MESSAGES)
    parsed = feed.parse_messages(rows)
    assert sorted(r.msg_offset for r in feed.accepted(parsed).collect()) == [0, 1]
    nested = feed.accepted(parsed).where(F.col("msg_offset") == 1).first().retweeted_status
    assert (nested.status_id, nested.created_at, nested.text) == (None, None, "only text")


def test_jobs_that_append_at_once_share_no_id(spark):
    root, kw = new_run_dir(spark, "test-writers"), _keywords(spark)
    one, two = jobs.Workspace(spark, root).seed(), jobs.Workspace(spark, root)
    votes = [(1, NOW, [("POLAND", 2)]), (2, NOW, [("POLAND", 5)])]
    # Both look up the largest stored id before either writes.
    assert one.votes.next_id() == two.votes.next_id()
    jobs.ingest_vote_posts(one, spark.createDataFrame(votes, schemas.VOTE_POSTS), kw)
    jobs.favorite_refresh(two, spark.createDataFrame([], schemas.FAVORITE_SNAPSHOT), kw, NOW)
    ids = [r.id for r in one.votes.read().collect()]
    assert len(ids) == len(set(ids)) == 3


def _stop(*args, **kwargs):
    raise RuntimeError("stopped")


def test_refresh_stopped_between_its_writes_loses_no_vote(spark, monkeypatch):
    ws = jobs.Workspace(spark, new_run_dir(spark, "test-stopped-refresh")).seed()
    jobs.append_tweets(ws, _posts(spark, [1, 2]), _keywords(spark), "b1")  # stored with a count of 0
    snapshot = spark.createDataFrame([(1, 10), (2, 3)], schemas.FAVORITE_SNAPSHOT)
    with monkeypatch.context() as m:
        m.setattr(ws.votes, "append", _stop)
        with pytest.raises(RuntimeError):
            jobs.favorite_refresh(ws, snapshot, _keywords(spark), "2025-10-21 13:00:00")
    again = jobs.favorite_refresh(ws, snapshot, _keywords(spark), "2025-10-21 14:00:00")
    assert [r["count"] for r in again.collect()] == [0]
    assert sorted(r["count"] for r in ws.votes.read().collect()) == [0, 13]
    assert sorted(r.favorite_count for r in ws.tweet_store.read().collect()) == [3, 10]


def test_posted_votes_count_once_after_a_stop(spark, monkeypatch):
    ws = jobs.Workspace(spark, new_run_dir(spark, "test-stopped-posts")).seed()
    one, two, bad = (1, NOW, [("POLAND", 2)]), (2, NOW, [("POLAND", 5)]), (3, NOW, [("ATLANTIS", 1)])
    with monkeypatch.context() as m:
        m.setattr(ws.post_ledger, "write_batch", _stop)
        with pytest.raises(RuntimeError):
            jobs.ingest_vote_posts(ws, spark.createDataFrame([one], schemas.VOTE_POSTS), _keywords(spark))
    for _ in range(2):
        jobs.ingest_vote_posts(ws, spark.createDataFrame([one, two, bad], schemas.VOTE_POSTS), _keywords(spark))
    assert sorted(r["count"] for r in ws.votes.read().collect()) == [2, 5]
    assert [(r.post_id, r.votes[0].country) for r in ws.post_quarantine.raw().collect()] == [(3, "ATLANTIS")]


def test_posts_get_separate_batches(spark):
    # The short sums of these two ids' hashes are equal.
    ws = jobs.Workspace(spark, new_run_dir(spark, "test-post-batches")).seed()
    for i in (28664, 231264):
        jobs.ingest_vote_posts(ws, spark.createDataFrame([(i, NOW, [("POLAND", 1)])], schemas.VOTE_POSTS), _keywords(spark))
    assert ws.votes.read().count() == 2


def test_stream_stores_one_row_per_bucket_beside_other_votes(spark):
    run = new_run_dir(spark, "test-buckets")
    for i in (1, 2, 3):
        _posts(spark, [i]).coalesce(1).write.mode("append").parquet(f"{run}/posts")
    ws = jobs.Workspace(spark, run).seed()
    jobs.ingest_vote_posts(ws, spark.createDataFrame([(1, NOW, [("POLAND", 50)])], schemas.VOTE_POSTS), _keywords(spark))
    sj.run_to_end(sj.stream_fanout(spark, f"{run}/posts", _keywords(spark), ws, f"{run}/_cp",
                                   trigger={"availableNow": True}, max_files_per_trigger=1))
    jobs.append_votes(ws, sj.fanout_votes(ws), "later")
    assert [(r.country, r.ts, r["count"]) for r in sj.fanout_votes(ws).collect()] == [("POLAND", NOW, 3)]
    ids = [r.id for r in ws.votes.read().collect()]
    assert len(ids) == len(set(ids)) == 3
