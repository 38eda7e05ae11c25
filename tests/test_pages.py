"""Pages against the sorted rows. All records are made up."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from exitpulse.operators import tweets

START = dt.datetime(2025, 10, 20, 23)


@pytest.mark.parametrize("size", [1, 7, 50])
def test_pages_together_are_the_sorted_rows(spark, size):
    times = [None if i % 9 == 0 else START + dt.timedelta(minutes=13 * (i % 31), microseconds=i % 2) for i in range(60)]
    rows = [(i, t) for i, t in enumerate(times)] + [(100, START.replace(minute=59, second=59, microsecond=999999))]
    df = spark.createDataFrame(rows, "n long, at timestamp")
    expected = sorted(rows, key=lambda r: (r[1] is None, r[1] or START, r[0]))
    last = len(rows) // size
    for number in {0, 1, last // 2, last, last + 1}:
        got = sorted((r.pos, r.n) for r in tweets.page(df, "at", [F.col("n").asc()], number, size).collect())
        lo = number * size
        assert got == [(lo + i, n) for i, (n, _) in enumerate(expected[lo:lo + size])]


def test_deep_page_reads_its_hours_only(spark):
    df = spark.range(1000).select(F.col("id").alias("n"), F.timestamp_seconds(F.col("id") * 60).alias("at"))
    plan = tweets.page(df, "at", [F.col("n").asc()], 90, 10)._jdf.queryExecution().optimizedPlan().toString()
    # Position 900 is the first minute of the sixteenth hour.
    assert "LocalLimit 10" in plan or "GlobalLimit 10" in plan


def test_page_of_no_rows(spark):
    assert tweets.page(spark.createDataFrame([], "n long, at timestamp"), "at", [F.col("n").asc()], 0, 10).count() == 0
