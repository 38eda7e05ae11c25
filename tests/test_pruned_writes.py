"""Rollups and store changes read only the days they need. All rows are made up."""

import datetime as dt

from pyspark.sql import functions as F

from exitpulse import schemas
from exitpulse.plans import jobs
from exitpulse.session import new_run_dir


def _keywords(spark):
    return spark.createDataFrame([("POLAND", "polexodus"), ("SPAIN", "spexit")], schemas.COUNTRY_KEYWORDS)


def _votes(spark, days, label="POLAND", count=1):
    rows = [(label, dt.datetime(2025, 10, d, h, 30), count, "MILLISECOND") for d in days for h in (5, 6)]
    return spark.createDataFrame(rows, "country string, ts timestamp, count long, granularity string")


def _partition_filters(df):
    df.sparkSession.conf.set("spark.sql.maxMetadataStringLength", "1000")
    plan = df._jdf.queryExecution().executedPlan().toString()
    df.sparkSession.conf.unset("spark.sql.maxMetadataStringLength")
    return plan[plan.index("PartitionFilters"):plan.index("PushedFilters")]


def _hours(ws):
    rows = jobs.report_rows(ws).where(F.col("granularity") == "HOUR").collect()
    return {(r.country, r.ts.day, r.ts.hour): r["count"] for r in rows}


def test_rollup_reads_days_from_the_earliest_mark_on(spark):
    ws, kw = jobs.Workspace(spark, new_run_dir(spark, "test-marks")).seed(), _keywords(spark)

    def needed(as_of):
        return _partition_filters(jobs.open_votes(ws, ws.votes.high_water("HOUR"), kw, "HOUR", as_of))

    jobs.append_votes(ws, _votes(spark, range(1, 6)), "a")
    jobs.rollup_job(ws, kw, "HOUR", "2025-10-05 07:00:00")
    # A label without a bucket may have votes on any day.
    assert ">= " not in needed("2025-10-06 07:00:00")
    jobs.append_votes(ws, _votes(spark, [2, 6], "SPAIN"), "b")
    jobs.rollup_job(ws, kw, "HOUR", "2025-10-06 07:00:00")
    jobs.append_votes(ws, _votes(spark, [5, 6, 7], count=10), "c")
    assert ">= 2025-10-05" in needed("2025-10-07 07:00:00") and "<= 2025-10-07" in needed("2025-10-07 07:00:00")
    jobs.rollup_job(ws, kw, "HOUR", "2025-10-07 07:00:00")
    expected = {("POLAND", d, h): 1 for d in range(1, 6) for h in (5, 6)} | {("SPAIN", d, h): 1 for d in (2, 6) for h in (5, 6)}
    # From the last bucket on, late votes count; before it they don't.
    assert _hours(ws) == expected | {("POLAND", 5, 6): 11} | {("POLAND", d, h): 10 for d in (6, 7) for h in (5, 6)}


def test_rollup_keeps_buckets_that_arrive_meanwhile(spark, monkeypatch):
    ws, kw = jobs.Workspace(spark, new_run_dir(spark, "test-meanwhile-votes")).seed(), _keywords(spark)
    jobs.append_votes(ws, _votes(spark, [1]), "a")
    rewrite = ws.votes.table.rewrite
    other = spark.createDataFrame([("SPAIN", dt.datetime(2025, 10, 1, 9), 7, "HOUR")], "country string, ts timestamp, count long, granularity string")

    def late(*args, **kwargs):
        jobs.append_votes(ws, other, "b")
        return rewrite(*args, **kwargs)

    monkeypatch.setattr(ws.votes.table, "rewrite", late)
    jobs.rollup_job(ws, kw, "HOUR", "2025-10-01 07:00:00")
    assert _hours(ws) == {("POLAND", 1, 5): 1, ("POLAND", 1, 6): 1, ("SPAIN", 1, 9): 7}


def test_changed_records_read_only_their_days(spark, monkeypatch):
    ws = jobs.Workspace(spark, new_run_dir(spark, "test-days")).seed()
    rows = [(f"{i:024x}", i, dt.datetime(2025, 10, 1 + i, 8) if i else None, 0, 0, ["POLAND"]) for i in range(6)]
    ws.tweet_store.seed(spark.createDataFrame(rows, schemas.TWEET_STORE))
    seen = []
    rewrite = ws.tweet_store.table.rewrite
    monkeypatch.setattr(ws.tweet_store.table, "rewrite", lambda content, touched, snapshot: (
        seen.append(sorted(str(r.day) for r in snapshot.select("day").distinct().collect())), rewrite(content, touched, snapshot)))
    jobs.lambda_increment(ws, "2025-10-05 09:00:00")
    jobs.delete_tweets(ws, spark.createDataFrame([(rows[0][0],), (rows[2][0],), ("absent",)], "doc_id string"))
    assert seen == [["2025-10-05"], ["2025-10-03", "None"]]
    assert sorted((r.status_id, r.favorite_count_lambda) for r in ws.tweet_store.read().collect()) == [(1, 0), (3, 0), (4, 1), (5, 0)]
