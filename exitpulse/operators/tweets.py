"""Queries over stored tweet records: filters, lookups, paging, de-duplication."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from ..functions.time import as_timestamp
from ..schemas import TWEET_FIELDS

REFRESH_LOOKBACK_HOURS = 12


def tweets_after(store: DataFrame, t) -> DataFrame:
    """Records received strictly after ``t``."""
    return store.where(F.col("received_at") > as_timestamp(t))


def tweets_before(store: DataFrame, t) -> DataFrame:
    """Records received strictly before ``t``."""
    return store.where(F.col("received_at") < as_timestamp(t))


def tweets_lambda_above(store: DataFrame, n: int = 0) -> DataFrame:
    """Records whose auxiliary counter exceeds ``n``."""
    return store.where(F.col("favorite_count_lambda") > F.lit(n))


def tweets_untagged(store: DataFrame, t) -> DataFrame:
    """Records after ``t`` that matched no country (countries NULL)."""
    return store.where(F.col("countries").isNull() & (F.col("received_at") > as_timestamp(t)))


def tweets_by_countries(store: DataFrame, wanted) -> DataFrame:
    """Records whose country set equals ``wanted`` exactly (order and repeats ignored)."""
    want = sorted(set(wanted))
    lit = F.array(*[F.lit(c) for c in want]).cast("array<string>")
    return store.where(F.col("countries").isNotNull()
                       & (F.array_sort(F.array_distinct("countries")) == lit))


def tweet_by_id(store: DataFrame, x: int) -> DataFrame:
    """Point lookup on the full 64-bit status id."""
    return store.where(F.col("status_id") == F.lit(int(x)).cast("long"))


def tweets_refreshable(store: DataFrame) -> DataFrame:
    """Records that can take part in a favourite refresh: countries and id present."""
    return store.where(F.col("countries").isNotNull() & F.col("status_id").isNotNull())


def recent_window(store: DataFrame, as_of, hours: int = REFRESH_LOOKBACK_HOURS) -> DataFrame:
    """Records with ``as_of - hours < received_at <= as_of``."""
    end = as_timestamp(as_of)
    start = end - F.expr(f"INTERVAL {int(hours)} HOURS")
    return store.where((F.col("received_at") > start) & (F.col("received_at") <= end))


def oldest_first(store: DataFrame, cap: int | None) -> DataFrame:
    """The first ``cap`` records by received_at, status_id, doc_id (all if None).

    With a cap Spark plans a distributed top-k (per-partition partial top-k,
    then a merge of at most ``cap`` rows per partition).
    """
    order = [F.col("received_at").asc_nulls_last(), F.col("status_id").asc_nulls_last(),
             F.col("doc_id").asc()]
    if cap is None:
        return store
    return store.orderBy(*order).limit(int(cap))


def refresh_candidates(store: DataFrame, as_of, cap: int | None = 30000,
                       hours: int = REFRESH_LOOKBACK_HOURS) -> DataFrame:
    """The oldest stored records of the last ``hours`` hours, up to ``cap``."""
    return oldest_first(recent_window(store, as_of, hours), cap).select(*TWEET_FIELDS)


def dedupe_tweets(store: DataFrame) -> DataFrame:
    """One record per non-NULL status id: earliest received_at (NULL latest),
    then highest favorite_count, then smallest doc_id.

    A ``min`` over a struct ordered by the tie-break keys: a hash aggregate
    with map-side partial aggregation, so a status stored many times never
    gathers in one task.
    """
    key = F.struct(
        F.col("received_at").isNull().alias("k0"),
        F.col("received_at").alias("k1"),
        (-F.col("favorite_count").cast("long")).alias("k2"),
        F.col("doc_id").alias("k3"),
        F.struct(*[F.col(c) for c in TWEET_FIELDS]).alias("rec"))
    best = store.where(F.col("status_id").isNotNull()).groupBy("status_id") \
        .agg(F.min(key).alias("__best"))
    return best.select(*[F.col("__best.rec").getField(c).alias(c) for c in TWEET_FIELDS])


def latest_tweets(store: DataFrame) -> DataFrame:
    """The newest record and the newest untagged record (latest received_at,
    then smallest status_id, then smallest doc_id)."""
    order = [F.col("received_at").desc(), F.col("status_id").asc_nulls_last(), F.col("doc_id").asc()]
    dated = store.where(F.col("received_at").isNotNull())
    newest = dated.orderBy(*order).limit(1).withColumn("kind", F.lit("newest"))
    untagged = dated.where(F.col("countries").isNull()).orderBy(*order).limit(1) \
        .withColumn("kind", F.lit("newest_untagged"))
    return newest.unionByName(untagged).select("kind", *TWEET_FIELDS)


def page(df: DataFrame, time: str, then: list[Column], page_no: int, size: int) -> DataFrame:
    """Rows at 0-based positions ``page_no*size .. page_no*size+size-1``, with their position as ``pos``.

    Rows are in the order of the timestamp ``time``, nulls last, and of ``then``. The
    rows of each hour are counted first, which reads one column; then only the hours
    that hold the page are read and sorted, so a deep page costs what a first one does.
    """
    lo, hi = int(page_no) * int(size), (int(page_no) + 1) * int(size)
    hour = F.floor(F.unix_seconds(time) / 3600)
    # One row per hour of the table's span.
    counts = sorted(((r.hour is None, r.hour or 0, r["count"]) for r in df.groupBy(hour.alias("hour")).count().collect()))
    before, skipped, held = 0, 0, []
    for missing, number, count in counts:
        if before + count <= lo:
            skipped += count
        elif before < hi:
            held.append((missing, number))
        before += count
    stamped = [n for missing, n in held if not missing]
    here = F.lit(False)
    if stamped:
        here = F.col(time).between(F.timestamp_seconds(F.lit(stamped[0] * 3600)), F.timestamp_micros(F.lit((stamped[-1] + 1) * 3600 * 10**6 - 1)))
    if len(held) > len(stamped):
        here = here | F.col(time).isNull()
    order = [F.col(time).asc_nulls_last(), *then]
    top = df.where(here).orderBy(*order).limit(hi - skipped)
    pos = (F.row_number().over(Window.orderBy(*order)) - 1 + skipped).cast("long")
    return top.withColumn("pos", pos).where(F.col("pos") >= lo)


def tweet_store_page(store: DataFrame, page_no: int = 3, size: int = 100) -> DataFrame:
    """One page of records sorted by received_at, status_id (NULLs last), doc_id."""
    then = [F.col("status_id").asc_nulls_last(), F.col("doc_id").asc()]
    return page(store, "received_at", then, page_no, size).select("pos", *TWEET_FIELDS)


def retagged(store: DataFrame, found: DataFrame) -> DataFrame:
    """Stored records whose set of countries differs from the one in ``found`` (status_id, countries), updated.

    Order, repeats and NULL entries don't count; NULL equals an empty list.
    """
    def as_set(c: Column) -> Column:
        none = F.array(F.lit(None).cast("string"))
        return F.array_sort(F.array_except(F.coalesce(c, F.array().cast("array<string>")), none))

    new = found.select("status_id", F.col("countries").alias("__new"))
    return (store.join(new, "status_id").where(as_set(F.col("countries")) != as_set(F.col("__new")))
            .withColumn("countries", F.col("__new")).select(*store.columns))


def status_lookup(store: DataFrame, statuses: DataFrame) -> DataFrame:
    """Resolve each stored status id against the post stream.

    Both sides are reduced to one row per id before the join (stream side:
    a count per id with partial aggregation), so a hot id joins once.
    """
    ids = store.where(F.col("status_id").isNotNull()).select("status_id").distinct()
    seen = statuses.groupBy("status_id").agg(F.count(F.lit(1)).alias("matches"))
    j = ids.join(seen, "status_id", "left")
    m = F.coalesce(F.col("matches"), F.lit(0)).cast("long")
    return j.select("status_id", m.alias("matches"),
                    F.when(m == 0, "missing").when(m == 1, "found").otherwise("duplicate").alias("state"))


def lambda_selection(store: DataFrame, as_of, size: int = 100,
                     hours: int = REFRESH_LOOKBACK_HOURS) -> DataFrame:
    """The oldest ``size`` records of the look-back window (the lambda sweep's selection)."""
    return oldest_first(recent_window(store, as_of, hours), size).select(*TWEET_FIELDS)


def lambda_increment(selection: DataFrame) -> DataFrame:
    """Add one to the auxiliary counter of the selected records."""
    return selection.withColumn("favorite_count_lambda",
                                (F.col("favorite_count_lambda") + 1).cast("int"))


# DuckDB statements stating what the store queries compute (independent checks),
# at the default report time 2025-11-02 22:00 UTC.
_TWEET_COLS_SQL = ("doc_id, status_id, received_at AT TIME ZONE 'UTC' AS received_at, favorite_count, "
                   "favorite_count_lambda, countries")
_AS_OF_SQL = "TIMESTAMPTZ '2025-11-02 22:00:00+00'"

TWEET_STORE_SCAN_SQL = "SELECT " + _TWEET_COLS_SQL + " FROM tweet_store"

TWEETS_AFTER_SQL = ("SELECT " + _TWEET_COLS_SQL + " FROM tweet_store WHERE received_at > "
                    + _AS_OF_SQL + " - INTERVAL 12 HOUR")

TWEETS_BEFORE_SQL = ("SELECT " + _TWEET_COLS_SQL
                     + " FROM tweet_store WHERE received_at < TIMESTAMPTZ '2025-10-21 00:00:00+00'")

TWEETS_LAMBDA_ABOVE_SQL = "SELECT " + _TWEET_COLS_SQL + " FROM tweet_store WHERE favorite_count_lambda > 0"

TWEETS_UNTAGGED_SQL = ("SELECT " + _TWEET_COLS_SQL + " FROM tweet_store WHERE countries IS NULL "
                       "AND received_at > " + _AS_OF_SQL + " - INTERVAL 24 HOUR")

TWEETS_BY_COUNTRIES_SQL = ("SELECT " + _TWEET_COLS_SQL + " FROM tweet_store WHERE countries IS NOT NULL "
                           "AND list_sort(list_distinct(countries)) = ['HUNGARY', 'POLAND']")

TWEET_BY_ID_SQL = ("SELECT " + _TWEET_COLS_SQL + " FROM tweet_store "
                   "WHERE status_id = (SELECT min(status_id) FROM tweet_store)")

TWEETS_REFRESHABLE_SQL = ("SELECT " + _TWEET_COLS_SQL
                          + " FROM tweet_store WHERE countries IS NOT NULL AND status_id IS NOT NULL")

DEDUPE_TWEETS_SQL = (
    "SELECT " + _TWEET_COLS_SQL + " FROM (SELECT *, row_number() OVER (PARTITION BY status_id "
    "ORDER BY received_at ASC NULLS LAST, favorite_count DESC, doc_id) AS rn FROM tweet_store "
    "WHERE status_id IS NOT NULL) WHERE rn = 1")

_RECENT_SQL = ("FROM tweet_store WHERE received_at > " + _AS_OF_SQL + " - INTERVAL 12 HOUR "
               "AND received_at <= " + _AS_OF_SQL + " ORDER BY received_at, status_id, doc_id")

REFRESH_CANDIDATES_SQL = "SELECT " + _TWEET_COLS_SQL + " " + _RECENT_SQL + " LIMIT 30000"

LATEST_TWEETS_SQL = (
    "(SELECT 'newest' AS kind, " + _TWEET_COLS_SQL + " FROM tweet_store WHERE received_at IS NOT NULL "
    "ORDER BY received_at DESC, status_id ASC NULLS LAST, doc_id LIMIT 1) UNION ALL "
    "(SELECT 'newest_untagged' AS kind, " + _TWEET_COLS_SQL + " FROM tweet_store "
    "WHERE received_at IS NOT NULL AND countries IS NULL "
    "ORDER BY received_at DESC, status_id ASC NULLS LAST, doc_id LIMIT 1)")

TWEET_STORE_PAGE_SQL = (
    "SELECT * FROM (SELECT (row_number() OVER (ORDER BY received_at ASC NULLS LAST, "
    "status_id ASC NULLS LAST, doc_id) - 1)::BIGINT AS pos, " + _TWEET_COLS_SQL
    + " FROM tweet_store) WHERE pos >= 300 AND pos < 400")

STATUS_LOOKUP_SQL = (
    "WITH ids AS (SELECT DISTINCT status_id FROM tweet_store WHERE status_id IS NOT NULL), "
    "c AS (SELECT status_id, count(*) AS n FROM statuses GROUP BY status_id) "
    "SELECT ids.status_id, coalesce(c.n, 0)::BIGINT AS matches, CASE WHEN coalesce(c.n, 0) = 0 "
    "THEN 'missing' WHEN c.n = 1 THEN 'found' ELSE 'duplicate' END AS state "
    "FROM ids LEFT JOIN c USING (status_id)")

LAMBDA_SELECTION_SQL = "SELECT * " + _RECENT_SQL + " LIMIT 100"
