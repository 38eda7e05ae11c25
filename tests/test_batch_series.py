"""Streams keep few folders however many batches they write. All rows are made up."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from exitpulse.session import new_run_dir
from exitpulse.sources import series
from exitpulse.sources.store import PartitionedTable

DAY = dt.date(2025, 10, 20)


def _table(spark, name, keys=True):
    data = T.StructType([T.StructField("word", T.StringType()), T.StructField("n", T.LongType())])
    table = PartitionedTable(spark, new_run_dir(spark, name), data, [T.StructField("day", T.DateType())] if keys else [], marker="word")
    table.create()
    return table


def _rows(spark, number):
    days = [DAY] if number % 3 else [DAY, DAY - dt.timedelta(days=1)]
    return spark.createDataFrame([(w, number, d) for w in ("a", "b") for d in days], "word string, n long, day date"), days


def _folders(table):
    return table.snapshot().select("day", "batch").distinct().count()


def _total(rows):
    return rows.groupBy("word", "day").agg(F.sum("n").alias("n"))


def test_places_are_empty_before_they_are_used_again(monkeypatch):
    monkeypatch.setattr(series, "FAN", 3)
    held = {}
    for number in range(500):
        for places, target in series.merges_due(number):
            assert series._place(0, number) not in places and not held.get(target)
            held[target] = [i for p in places for i in held.pop(p, [])]
        assert not held.get(series._place(0, number))
        held[series._place(0, number)] = [number]
        assert sorted(i for numbers in held.values() for i in numbers) == list(range(number + 1))
    # 500 batches take six levels of at most six places.
    assert len(held) < 25


def test_folders_stay_few_and_rows_stay_whole(spark, monkeypatch):
    monkeypatch.setattr(series, "FAN", 2)
    table = _table(spark, "test-series")
    written = series.BatchSeries(table, _total)
    sizes = []
    for number in range(20):
        if number == 9:  # a restart that repeats the last batch
            written = series.BatchSeries(table, _total)
            written.write(_rows(spark, 8)[0], 8, [DAY])
        rows, days = _rows(spark, number)
        written.write(rows, number, days)
        sizes.append(_folders(table))
    got = {(r.word, r.day): r.n for r in _total(table.raw()).collect()}
    expected = {DAY: sum(range(20)), DAY - dt.timedelta(days=1): sum(range(0, 20, 3))}
    assert got == {(w, d): n for w in "ab" for d, n in expected.items()}
    # Without merging there would be 27 folders; 4 places a level and day at most.
    assert max(sizes) <= 2 * 4 * 4 and table.raw().count() < 40


def test_stopped_merge_is_completed(spark, monkeypatch):
    monkeypatch.setattr(series, "FAN", 2)
    table = _table(spark, "test-stopped-merge")
    written = series.BatchSeries(table, _total)
    for number in range(2):
        written.write(_rows(spark, number)[0], number)

    def stop(*args):
        raise RuntimeError("stopped")

    with monkeypatch.context() as m:
        m.setattr(series.BatchSeries, "_finish", stop)
        with pytest.raises(RuntimeError):
            written.write(_rows(spark, 2)[0], 2)
    # Half of the merge took effect: one of the merged places was emptied.
    table.write_partitions(table.markers(table.read_places(["n0-0"])))
    again = series.BatchSeries(table, _total)
    again.write(_rows(spark, 2)[0], 2)
    assert sorted((r.word, r.n) for r in table.raw().groupBy("word").agg(F.sum("n").alias("n")).collect()) == [("a", 3), ("b", 3)]


def test_tables_without_days(spark, monkeypatch):
    monkeypatch.setattr(series, "FAN", 2)
    table = _table(spark, "test-no-days", keys=False)
    written = series.BatchSeries(table)
    for number in range(7):
        written.write(_rows(spark, number)[0].drop("day").limit(number % 2 * 2), number)
    assert sorted(r.n for r in table.raw().collect()) == [1, 1, 3, 3, 5, 5]
