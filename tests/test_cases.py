"""Hand-worked cases: tagging, time buckets, leaderboards, refresh, rollup, traffic."""

import datetime as dt

from pyspark.sql import functions as F

from exitpulse import schemas
from exitpulse.functions.time import day_start, epoch_millis, hour_start
from exitpulse.operators import favorites, leaderboards, mentions, rollup, tagging

KW = [("POLAND", "polexit"), ("POLAND", "visegradexit"), ("HUNGARY", "visegradexit"),
      ("GERMANY", "dexit"), ("UNITED_KINGDOM", "brexit"), ("UNITED_KINGDOM", "ukexit"),
      ("FRANCE", "frexit"), ("GREECE", "grexit"), ("EU", "uexit"), ("EU", "LeaveEU"),
      ("LITHUANIA", "lithuexit"), ("HUNGARY", "huexit"), ("SPAIN", "spexit"),
      ("PORTUGAL", "pexit"), ("CZECH_REPUBLIC", "visegradexit"), ("SLOVAKIA", "visegradexit"),
      ("ITALY", "itexit"), ("POLAND", "polexit")]


def _kw(spark):
    return spark.createDataFrame(KW, schemas.COUNTRY_KEYWORDS)


def _posts(spark, rows):
    base = dt.datetime(2025, 10, 20, 10, 0, 0)
    data = [(i, base, text, tags, "u", 0, 0, False, False, None) for i, (text, tags) in enumerate(rows)]
    return spark.createDataFrame(data, schemas.STATUSES)


def _tags(spark, rows):
    out = tagging.tag_countries(_posts(spark, rows), _kw(spark)).orderBy("status_id").collect()
    return [r["countries"] for r in out]


def test_substring_inside_token(spark):
    assert "POLAND" in _tags(spark, [("abc_polexit_abc", None)])[0]


def test_tagging_edge_cases(spark):
    got = _tags(spark, [
        ("BREXIT brexit ukexit", None), ("see tags", ["Frexit"]), (None, ["grexit"]),
        ("visegradexit", None), ("lithuexit", None), ("spexit", None), ("LeaveEU", None),
        ("x", ["bre", "xit"]), ("nothing", None), ("VİSEGRADEXIT", None), ("polexıt", None),
        ("brex it", None)])
    assert got == [
        ["UNITED_KINGDOM"], ["FRANCE"], ["GREECE"],
        ["CZECH_REPUBLIC", "GERMANY", "HUNGARY", "POLAND", "SLOVAKIA"],
        ["EU", "HUNGARY", "LITHUANIA"], ["PORTUGAL", "SPAIN"], ["EU"], None, None,
        ["CZECH_REPUBLIC", "GERMANY", "HUNGARY", "POLAND", "SLOVAKIA"], ["POLAND"], None]


def test_large_dictionary_is_matched_the_same_way(spark):
    rows = [("abc_polexit_abc", None), ("see tags", ["Frexit"]), ("VİSEGRADEXIT", None),
            ("x", ["bre", "xit"]), (None, None), ("lithuexit and spexit", ["grexit"])]
    posts = _posts(spark, rows)
    # Made-up keywords that no post holds.
    more = spark.range(2500).selectExpr("'EU' AS country", "concat('unusedterm', id) AS keyword")
    small = tagging.with_countries(posts, _kw(spark)).orderBy("status_id").collect()
    large = tagging.with_countries(posts, _kw(spark).select("country", "keyword").unionByName(more)).orderBy("status_id").collect()
    assert [r["countries"] for r in small] == [r["countries"] for r in large]


def test_track_filter_splits_at_marks_that_are_no_digits(spark):
    got = tagging.track_filter(_posts(spark, [("polexit½", None), ("polexit\u0345 x", None), ("polexit7", None)]), _kw(spark)).collect()
    assert sorted(r["status_id"] for r in got) == [0, 1]


def test_track_filter_whole_terms(spark):
    rows = [("ka_polexit_ri", None), ("polexitx", None), ("#Polexit now", None),
            ("nothing", ["POLEXIT"]), ("nothing", ["polexitx"]), (None, None)]
    got = tagging.track_filter(_posts(spark, rows), _kw(spark)).select("status_id").collect()
    assert sorted(r[0] for r in got) == [0, 2, 3]


def _ms(spark, millis, fn, tz):
    df = spark.createDataFrame([(millis,)], "m long").select(F.timestamp_millis("m").alias("ts"))
    return df.select(epoch_millis(fn(F.col("ts"), tz))).first()[0]


def test_time_bucket_known_cases(spark):
    assert _ms(spark, 1514775845000, hour_start, "Europe/Warsaw") == 1514775600000
    assert _ms(spark, 1514775845000, day_start, "Europe/Warsaw") == 1514761200000
    assert _ms(spark, 1514775845000, day_start, "UTC") == 1514764800000


def test_repeated_autumn_hour_merges(spark):
    assert _ms(spark, 1540686600000, hour_start, "Europe/Warsaw") == 1540684800000
    assert _ms(spark, 1540690200000, hour_start, "Europe/Warsaw") == 1540684800000


def _status(i, t, user, fav, rts, rt=None):
    ts = dt.datetime.fromisoformat("2025-10-20 " + t)
    return (i, ts, "x", None, user, fav, rts, False, False, rt)


def test_leaderboard_example(spark):
    def orig2(fav, rts):
        return (2, dt.datetime(2025, 10, 20, 10, 0), "x", None, "a", fav, rts, False, False)

    rows = [_status(1, "09:59:59", "a", 90, 0), _status(2, "10:00:00", "a", 0, 0),
            _status(3, "10:10:00", "b", 0, 0, orig2(5, 1)), _status(4, "10:20:00", "c", 0, 0, orig2(2, 2)),
            _status(5, "10:59:59", "b", 1, 0), _status(6, "11:00:00", "c", 50, 0)]
    st = spark.createDataFrame(rows, schemas.STATUSES)
    as_of = "2025-10-20 11:00:00"
    tweets = {r[0]: r[1] for r in leaderboards.window_popularity(st, as_of).collect()}
    users = {r[0]: r[1] for r in leaderboards.window_user_counts(st, as_of).collect()}
    assert tweets == {"2": 6, "5": 1}
    assert users == {"a": 3, "b": 1}
    assert leaderboards.window_active_users(st, as_of).first()[0] == 2


def test_history_matches_direct_windows(spark):
    # A made-up burst: many posts in few panes plus sparse ones, with ties.
    rows = []
    for i in range(200):
        sec = (i * 7) % 5400
        t = (dt.datetime(2025, 10, 20, 10) + dt.timedelta(seconds=sec)).time().isoformat()
        rows.append(_status(i, t, f"user{i % 13}", (i * 37) % 11, i % 3))
    st = spark.createDataFrame(rows, schemas.STATUSES)
    hist = leaderboards.popularity_history(st, k=3).collect()
    by_end = {}
    for r in hist:
        by_end.setdefault(r["window_end"], []).append((r["rank"], r["tweet_id"], r["popularity"]))
    for end in list(by_end)[::37]:
        direct = leaderboards.top_tweets(st, end, k=3).orderBy("rank").collect()
        assert sorted(by_end[end]) == [(r["rank"], r["tweet_id"], r["popularity"]) for r in direct]
    uh = leaderboards.user_leaderboard_history(st, k=3).collect()
    ub = {}
    for r in uh:
        ub.setdefault(r["window_end"], []).append((r["rank"], r["user"], r["tweet_count"]))
    for end in list(ub)[::41]:
        direct = leaderboards.top_users(st, end, k=3).orderBy("rank").collect()
        assert sorted(ub[end]) == [(r["rank"], r["user"], r["tweet_count"]) for r in direct]


def _store(spark, rows):
    return spark.createDataFrame(rows, schemas.TWEET_STORE)


def test_refresh_example(spark):
    def ts(h, m=0):
        return dt.datetime(2025, 10, 20, h, m)
    store = _store(spark, [
        ("d1", 1, ts(1), 0, 0, ["POLAND"]), ("d2", 2, ts(2), 3, 0, ["HUNGARY", "POLAND"]),
        ("d3", 3, ts(3), 8, 0, ["FRANCE"]), ("d4", 4, ts(0, 30), 0, 0, None),
        ("d5", 5, ts(0), 0, 0, ["ITALY"]), ("d6", 6, ts(5), 1, 0, ["SPAIN"])])
    snap = spark.createDataFrame([(1, 5), (2, 10), (3, 6), (4, 9), (5, 4)], schemas.FAVORITE_SNAPSHOT)
    kw = _kw(spark)
    changes = favorites.refresh_changes(store, snap, "2025-10-20 12:00:00", None)
    votes = {r["country"]: r["count"] for r in favorites.refresh_votes(changes, kw, "2025-10-20 12:00:00").collect()}
    assert votes["POLAND"] == 12 and votes["HUNGARY"] == 7
    assert sum(votes.values()) == 19 and len(votes) == len({c for c, _ in KW})
    capped = favorites.refresh_changes(store, snap, "2025-10-20 12:00:00", 2)
    assert {r["status_id"]: r["delta"] for r in capped.collect()} == {1: 5}


def test_rollup_recomputes(spark):
    def raw(t, c):
        return (0, "POLAND", dt.datetime.fromisoformat("2025-10-20 " + t), c, "MILLISECOND")
    rows = [raw("10:00:10", 2), raw("10:59:59", 3), raw("11:20:00", 4),
            (1, "POLAND", dt.datetime(2025, 10, 20, 10), 10, "HOUR")]
    rep = spark.createDataFrame(rows, schemas.REPORT_DATA)
    got = {r["ts"].hour: r["count"] for r in rollup.rollup_hourly(rep, "2025-10-20 12:00:00").collect()}
    assert got == {10: 5, 11: 4}
    assert rollup.rollup_daily(rep, "2025-10-20 12:00:00").first()["count"] == 9
    merged = rollup.rollup_merge(rep, rollup.rollup_hourly(rep, "2025-10-20 12:00:00"))
    assert sorted((r["ts"].hour, r["count"]) for r in merged.collect()) == [(10, 5), (11, 4)]


def test_traffic_stats_worked_case(spark):
    # Pane counts 3, 0, 5, 2 for one label.
    base = dt.datetime(2025, 10, 20, 10, 0, 0)
    rows = []
    i = 0
    for pane, n in enumerate([3, 0, 5, 2]):
        for _ in range(n):
            rows.append((i, base + dt.timedelta(seconds=10 * pane), "polexit", None, "u", 0, 0,
                         False, False, None))
            i += 1
    st = spark.createDataFrame(rows, schemas.STATUSES)
    r = mentions.traffic_stats(st, _kw(spark)).where(F.col("key") == "POLAND").first()
    assert (r["count"], r["avg"], r["max"]) == (4, 2.5, 5)
