"""The favourite refresh: stored tweets joined with current favourite counts.

Votes are mentions plus favourite gains: each rise of a stored tweet's
favourite count is credited in full to every country of the tweet. Counts
never fall. The lookup is a shuffle equi-join on status_id (AQE turns it into
a broadcast join when the snapshot side is measured small at run time).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.time import as_timestamp, floor_to_second
from ..schemas import RAW
from .dictionary import labels
from .tweets import refresh_candidates


def favorite_lookup(store: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Inner join of records (non-NULL id) with the snapshot: old and new counts."""
    s = store.where(F.col("status_id").isNotNull()).select(
        "doc_id", "status_id", F.col("favorite_count").alias("old_count"), "countries")
    n = snapshot.select("status_id", F.col("favorite_count").alias("new_count"))
    return s.join(n, "status_id", "inner").select(
        "doc_id", "status_id", "old_count", "new_count", "countries")


def favorite_deltas(looked_up: DataFrame) -> DataFrame:
    """Rows whose count rose (new > 0 and new > old), with delta = new - old."""
    return looked_up.where((F.col("new_count") > 0) & (F.col("new_count") > F.col("old_count"))) \
        .withColumn("delta", F.col("new_count").cast("long") - F.col("old_count").cast("long"))


def favorite_votes(deltas: DataFrame, keywords: DataFrame) -> DataFrame:
    """Each delta credited in full to every distinct dictionary label of its row, summed."""
    credited = deltas.where(F.col("countries").isNotNull()).select(
        F.explode(F.array_distinct("countries")).alias("country"), "delta")
    sums = credited.groupBy("country").agg(F.sum("delta").cast("long").alias("votes"))
    return sums.join(labels(keywords), "country", "left_semi")


def country_zero_fill(votes: DataFrame, keywords: DataFrame, value: str = "votes") -> DataFrame:
    """Every dictionary label with its total, 0 when it had none."""
    return (labels(keywords).join(votes, "country", "left")
            .select("country", F.coalesce(F.col(value), F.lit(0)).cast("long").alias(value)))


def refresh_changes(store: DataFrame, snapshot: DataFrame, as_of, cap: int | None = 30000,
                    hours: int = 12) -> DataFrame:
    """The records a refresh changes, one per status id, with old and new counts.

    Candidates are the oldest ``cap`` records of the look-back window; those
    without countries are dropped; per status id the record with the highest
    stored count (then smallest doc_id) represents it. Output: doc_id,
    status_id, received_at, old favorite_count, favorite_count_lambda,
    countries, new_count and delta.
    """
    cands = refresh_candidates(store, as_of, cap, hours).where(
        F.col("countries").isNotNull() & F.col("status_id").isNotNull())
    # Highest stored count first, then smallest doc_id: a min over a struct,
    # aggregated partially on the map side.
    rec_cols = ("doc_id", "received_at", "favorite_count", "favorite_count_lambda", "countries")
    best = cands.groupBy("status_id").agg(F.min(F.struct(
        (-F.col("favorite_count").cast("long")).alias("k1"), F.col("doc_id").alias("k2"),
        F.struct(*[F.col(c) for c in rec_cols]).alias("rec"))).alias("__b"))
    reps = best.select("status_id", *[F.col("__b.rec").getField(c).alias(c) for c in rec_cols])
    looked = reps.join(snapshot.select("status_id", F.col("favorite_count").alias("new_count")),
                       "status_id", "inner")
    return looked.where((F.col("new_count") > 0) & (F.col("new_count") > F.col("favorite_count"))) \
        .withColumn("delta", F.col("new_count").cast("long") - F.col("favorite_count").cast("long"))


def refresh_votes(changes: DataFrame, keywords: DataFrame, as_of) -> DataFrame:
    """The refresh's raw vote rows: one per dictionary label, zeros included."""
    sums = favorite_votes(changes.select("countries", "delta"), keywords)
    filled = country_zero_fill(sums, keywords)
    return filled.select("country", floor_to_second(as_timestamp(as_of)).alias("ts"),
                         F.col("votes").alias("count"), F.lit(RAW).alias("granularity"))


def raised_records(store: DataFrame, counts: DataFrame) -> DataFrame:
    """The store records named in ``counts`` (doc_id, new_count) with their favourite count raised to it."""
    return store.join(counts, "doc_id").withColumn(
        "favorite_count", F.greatest("favorite_count", F.col("new_count").cast("int"))).select(*store.columns)


# DuckDB statements stating what the refresh steps compute (independent checks).
FAVORITE_LOOKUP_SQL = (
    "SELECT t.doc_id, t.status_id, t.favorite_count AS old_count, f.favorite_count AS new_count, "
    "t.countries FROM tweet_store t JOIN favorite_snapshot f ON t.status_id = f.status_id")

FAVORITE_DELTAS_SQL = (
    "SELECT *, CAST(new_count AS BIGINT) - old_count AS delta FROM (" + FAVORITE_LOOKUP_SQL
    + ") WHERE new_count > 0 AND new_count > old_count")

FAVORITE_VOTES_SQL = (
    "WITH d AS (SELECT unnest(list_distinct(countries)) AS country, delta FROM ("
    + FAVORITE_DELTAS_SQL + ") WHERE countries IS NOT NULL) "
    "SELECT country, sum(delta)::BIGINT AS votes FROM d "
    "WHERE country IN (SELECT country FROM country_keywords) GROUP BY country")

COUNTRY_ZERO_FILL_SQL = (
    "SELECT l.country, coalesce(v.votes, 0)::BIGINT AS votes FROM "
    "(SELECT DISTINCT country FROM country_keywords WHERE country IS NOT NULL) l "
    "LEFT JOIN (" + FAVORITE_VOTES_SQL + ") v USING (country)")
