"""Late posts: what waiting less would lose, and what a stream that waits keeps. All posts are made up."""

import collections
import datetime as dt
import math
import random

from exitpulse import schemas
from exitpulse.operators import lateness
from exitpulse.plans import reads, runs
from exitpulse.session import new_run_dir
from exitpulse.streaming import jobs as sj

from .helpers import spark_rows

START = dt.datetime(2025, 10, 20, 12)
KEYWORDS = [("POLAND", "polexodus"), ("SPAIN", "spexit")]


def _post(i, at, text, retweet=False):
    inner = (i + 10**6, at, text, None, "bob", 0, 0, False, False) if retweet else None
    return (i, at, text, None, "ann", 0, 0, False, False, inner)


def test_losses_match_a_walk_through_the_feed(spark, monkeypatch):
    monkeypatch.setattr(lateness, "RUN_BITS", 4)
    rng = random.Random(3)
    texts = {"polexodus spexit": 2, "spexit": 1, "nothing": 0}
    feed, delays = [], collections.defaultdict(lambda: [0, 0])
    latest = None
    for offset in sorted(rng.sample(range(1000), 200)):
        at = START + dt.timedelta(seconds=offset * 7 - (rng.randrange(3000) if rng.random() < 0.3 else 0))
        text, retweet = rng.choice(list(texts)), rng.random() < 0.4
        feed.append((offset, *_post(offset, at, text, retweet)))
        lag = max(0, (latest - at).total_seconds()) if latest else 0
        delays[math.ceil(lag / 60)][0] += 1
        delays[math.ceil(lag / 60)][1] += 0 if retweet else texts[text]
        latest = max(latest or at, at)
    schema = schemas.T.StructType([schemas.T.StructField("msg_offset", schemas.T.LongType()), *schemas.STATUSES.fields])
    rng.shuffle(feed)
    out = lateness.late_losses(spark.createDataFrame(feed, schema), spark.createDataFrame(KEYWORDS, schemas.COUNTRY_KEYWORDS))
    assert sorted(tuple(r) for r in out.collect()) == [
        (d, delays[d][0], sum(n for e, (n, _) in delays.items() if e > d), sum(v for e, (_, v) in delays.items() if e > d)) for d in sorted(delays)]
    assert lateness.late_losses(spark.createDataFrame([], schema), spark.createDataFrame(KEYWORDS, schemas.COUNTRY_KEYWORDS)).count() == 0


def test_losses_cover_all_parsed_messages(spark, sf001):
    rows = reads.late_losses(spark, sf001).orderBy("delay_minutes").collect()
    assert sum(r.posts for r in rows) == runs.status_ingest(spark, sf001).count()
    assert rows[0].lost_posts == sum(r.posts for r in rows[1:]) and rows[-1].lost_votes == 0


def test_waiting_stream_writes_closed_buckets_once(spark):
    run = new_run_dir(spark, "test-waiting")
    minutes = [[0, 1], [30], [25, 2], [90], [200]]  # minute 2 comes after a later post by more than 10 minutes
    out, cp = f"{run}/out", f"{run}/_cp"
    for i, batch in enumerate(minutes):
        rows = [_post(100 * i + k, START + dt.timedelta(minutes=m), "polexodus") for k, m in enumerate(batch)]
        spark.createDataFrame(rows, schemas.STATUSES).coalesce(1).write.mode("append").parquet(f"{run}/posts")
        kw = spark.createDataFrame(KEYWORDS, schemas.COUNTRY_KEYWORDS)
        sj.run_to_end(sj.stream_final_mentions(spark, f"{run}/posts", kw, out, cp, "10 minutes", {"availableNow": True}))
    got = [((r.window_start - START).total_seconds() / 60, r["count"]) for r in spark.read.parquet(out).collect()]
    assert sorted(got) == [(0, 1), (1, 1), (25, 1), (30, 1), (90, 1)]


def test_post_table_reads_the_same_as_a_stream(spark, sf001):
    assert spark_rows(runs.status_source_stream(spark, sf001)) == spark_rows(reads.status_source(spark, sf001))
