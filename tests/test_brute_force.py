"""Queries without a SQL statement, checked against plain-Python versions."""

import datetime as dt
import json
import re
from zoneinfo import ZoneInfo

import pyarrow.parquet as pq
import pytest

from exitpulse.plans import reads, runs

from .conftest import data_root
from .helpers import norm

DAYS = "Mon|Tue|Wed|Thu|Fri|Sat|Sun"
MONTHS = "Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec"
CREATED = re.compile(rf"^({DAYS}) ({MONTHS}) \d{{2}} \d{{2}}:\d{{2}}:\d{{2}} [+-]\d{{4}} \d{{4}}$")


def _typed(v, kind):
    if v is None:
        return True
    if kind == "int":
        return isinstance(v, int) and not isinstance(v, bool)
    if kind == "bool":
        return isinstance(v, bool)
    if kind == "str":
        return isinstance(v, str)
    return True


def _status(o, nested=False):
    """The nine status fields of a JSON object, or None when it is not a valid status.

    Only the message itself needs an id and a creation time, not the post nested in it."""
    if not isinstance(o, dict):
        return None
    ca = o.get("created_at")
    if not (nested and ca is None) and (not isinstance(ca, str) or not CREATED.match(ca)):
        return None
    id_str = o.get("id_str")
    if id_str is not None:
        if not isinstance(id_str, str) or not re.fullmatch(r"-?\d{1,19}", id_str):
            return None
        sid = int(id_str)
    else:
        sid = o.get("id")
        if not (nested and sid is None) and (not isinstance(sid, int) or isinstance(sid, bool)):
            return None
    for key, kind in (("favorite_count", "int"), ("retweet_count", "int"), ("favorited", "bool"),
                      ("retweeted", "bool"), ("id", "int"), ("text", "str")):
        if not _typed(o.get(key), kind):
            return None
    when = None if ca is None else dt.datetime.strptime(ca[4:], "%b %d %H:%M:%S %z %Y").astimezone(dt.timezone.utc).replace(tzinfo=None)
    ent = o.get("entities")
    tags = None
    if isinstance(ent, dict) and ent.get("hashtags") is not None:
        tags = [h.get("text") for h in ent["hashtags"]]
    user = o.get("user")
    name = user.get("name") if isinstance(user, dict) else None
    if not _typed(name, "str"):
        return None
    text = o.get("text")
    return (sid, when, text, tags, name, o.get("favorite_count"), o.get("retweet_count"),
            o.get("favorited"), o.get("retweeted"))


def _expected_ingest(root):
    rows = pq.read_table(f"{root}/status_messages.parquet").to_pylist()
    out = []
    for r in rows:
        p = r["payload"]
        if p is None or not p.strip().startswith("{"):
            continue
        try:
            o = json.loads(p)
        except ValueError:
            continue
        if "limit" in o or "delete" in o:
            continue
        st = _status(o)
        if st is None:
            continue
        rt = None
        if o.get("retweeted_status") is not None:
            rt = _status(o["retweeted_status"], nested=True)
            if rt is None:
                continue
        out.append(norm((r["msg_offset"],) + st + (rt,)))
    return sorted(out, key=repr)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_status_ingest(spark, scale):
    root = f"{data_root()}/{scale}"
    got = sorted((norm(tuple(r)) for r in runs.status_ingest(spark, root).collect()), key=repr)
    want = _expected_ingest(root)
    assert len(got) == len(want)
    assert got == want


def _floor(ts: dt.datetime, tz: str, unit: str) -> dt.datetime:
    z = ZoneInfo(tz)
    local = ts.replace(tzinfo=dt.timezone.utc).astimezone(z)
    wall = local.replace(minute=0, second=0, microsecond=0, tzinfo=None)
    if unit == "day":
        wall = wall.replace(hour=0)
    # Earliest instant showing that wall time (fold=0 is the first pass).
    return wall.replace(tzinfo=z, fold=0).astimezone(dt.timezone.utc).replace(tzinfo=None)


def test_time_bucket(spark):
    root = f"{data_root()}/sf0.01"
    got = {r["id"]: (r["hour_start"], r["day_start"]) for r in reads.time_bucket(spark, root).collect()}
    rows = pq.read_table(f"{root}/report_data.parquet").to_pylist()
    for r in rows:
        ts = r["ts"].astimezone(dt.timezone.utc).replace(tzinfo=None)
        assert got[r["id"]] == (_floor(ts, "Europe/Warsaw", "hour"), _floor(ts, "Europe/Warsaw", "day")), r


def test_sql_json(spark):
    root = f"{data_root()}/sf0.01"
    got = [(r["pos"], r["json"]) for r in runs.sql_json(spark, root).orderBy("pos").collect()]
    top = reads.top_users(spark, root).orderBy("rank").collect()
    want = []
    for r in top:
        obj = {"user": r["user"], "tweet_count": r["tweet_count"]}
        obj = {k: v for k, v in obj.items() if v is not None}
        want.append((r["rank"], json.dumps(obj, separators=(",", ":"), ensure_ascii=False)))
    assert got == want
