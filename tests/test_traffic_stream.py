"""Traffic statistics as streaming state. All posts are made up."""

import datetime as dt
import random

from exitpulse import schemas
from exitpulse.operators import mentions
from exitpulse.session import new_run_dir
from exitpulse.streaming.jobs import run_to_end
from exitpulse.streaming.traffic import stream_traffic

START = dt.datetime(2025, 10, 20, 22, 30)
KEYWORDS = [("POLAND", "polexodus"), ("SPAIN", "spexit")]


def test_state_survives_restarts_and_equals_the_batch_query(spark):
    run = new_run_dir(spark, "test-traffic")
    rng = random.Random(6)
    kw = spark.createDataFrame(KEYWORDS, schemas.COUNTRY_KEYWORDS)
    texts = (["polexodus", "polexodus spexit", None], ["polexodus", "nothing"], ["spexit"], ["nothing"])
    for batch, choice in enumerate(texts):
        rows = []
        for i in range(60):
            at = START + dt.timedelta(seconds=rng.randrange(6000)) + dt.timedelta(minutes=20 * batch)
            inner = (i, at, "polexodus", None, "bob", 0, 0, False, False) if rng.random() < 0.2 else None
            rows.append((i, at, rng.choice(choice), ["Spexit"] if batch == 0 and i < 3 else None, "ann", 0, 0, False, False, inner))
        spark.createDataFrame(rows, schemas.STATUSES).coalesce(1).write.mode("append").parquet(f"{run}/posts")
        # Started anew for each batch, with nothing but the checkpoint and the table to go on from.
        query, totals = stream_traffic(spark, f"{run}/posts", kw, f"{run}/traffic", f"{run}/_cp", {"availableNow": True})
        run_to_end(query)
        expected = mentions.traffic_stats(spark.read.schema(schemas.STATUSES).parquet(f"{run}/posts"), kw)
        assert sorted(map(tuple, totals.stats().collect())) == sorted(map(tuple, expected.collect()))
    touched = {(r.version, r.key) for r in totals.table.raw().select("version", "key").distinct().collect()}
    assert {k for v, k in touched if v == 2} == {"", "SPAIN"} and {k for v, k in touched if v == 3} == {""}
