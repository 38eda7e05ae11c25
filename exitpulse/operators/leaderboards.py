"""Sliding-window leaderboards: popular posts and active authors.

The live form looks at one window, ``[as_of - 60 min, as_of)``: a range filter
(pushed to the Parquet scan) and one hash aggregate. The history form ranks
every 10-second slide of the 60-minute window. It never expands rows with a
sliding ``F.window`` (360 copies of every row); it aggregates rows into
10-second panes first and only then assigns panes to the windows that hold
them. For popularity (a max) the panes are pruned exactly before that step:
a post can only reach a window's top k from a pane where it is itself in the
pane's top k. Top-k per window uses two-level ranking with a salt so a hot
pane or window never sorts in a single task beyond k candidates per salt.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from ..functions.time import MICROS_PER_SECOND, PANE_SECONDS, WINDOW_SECONDS, as_timestamp, pane_index
from .statuses import popularity_expr, resolve_retweets

TOP_K = 20
_SALTS = 16


def in_window(statuses: DataFrame, as_of, window_seconds: int = WINDOW_SECONDS) -> DataFrame:
    """Rows with ``as_of - window <= created_at < as_of`` (delivered time)."""
    end = as_timestamp(as_of)
    start = end - F.expr(f"INTERVAL {int(window_seconds)} SECONDS")
    return statuses.where((F.col("created_at") >= start) & (F.col("created_at") < end))


def _resolved(statuses: DataFrame) -> DataFrame:
    r = resolve_retweets(statuses)
    return r.select("created_at", "status_id", "user_name",
                    popularity_expr(F.col("favorite_count"), F.col("retweet_count")).alias("popularity"))


def window_popularity(statuses: DataFrame, as_of,
                      window_seconds: int = WINDOW_SECONDS) -> DataFrame:
    """Highest popularity of each resolved post id in the window (the ``tweets`` view)."""
    r = _resolved(in_window(statuses, as_of, window_seconds))
    return (r.groupBy("status_id").agg(F.max("popularity").alias("popularity"))
            .select(F.col("status_id").cast("string").alias("tweet_id"), "popularity"))


def window_user_counts(statuses: DataFrame, as_of, window_seconds: int = WINDOW_SECONDS,
                       key: str = "user_name") -> DataFrame:
    """Rows per resolved author name in the window (the ``users`` view).

    A retweet counts for the original's author; names compare exactly.
    """
    r = resolve_retweets(in_window(statuses, as_of, window_seconds))
    return (r.groupBy(F.col(key).alias("user")).agg(F.count(F.lit(1)).alias("tweet_count")))


def window_active_users(statuses: DataFrame, as_of,
                        window_seconds: int = WINDOW_SECONDS) -> DataFrame:
    """Exact number of distinct resolved author names (NULL counts as one)."""
    return window_user_counts(statuses, as_of, window_seconds) \
        .agg(F.count(F.lit(1)).alias("all_users"))


def _tweet_order() -> list[Column]:
    return [F.col("popularity").desc(), F.col("tweet_id").asc_nulls_first()]


def _user_order() -> list[Column]:
    return [F.col("tweet_count").desc(), F.col("user").asc_nulls_first()]


def _rank_small(df: DataFrame, order: list[Column], k: int) -> DataFrame:
    """Global top-k: a partial top-k per partition, then k rows ranked."""
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_tweets(statuses: DataFrame, as_of, k: int = TOP_K,
               window_seconds: int = WINDOW_SECONDS) -> DataFrame:
    """The k most popular posts of the window; ties by tweet id as text."""
    ranked = _rank_small(window_popularity(statuses, as_of, window_seconds), _tweet_order(), k)
    return ranked.select("rank", "tweet_id", "popularity")


def top_users(statuses: DataFrame, as_of, k: int = TOP_K,
              window_seconds: int = WINDOW_SECONDS) -> DataFrame:
    """The k most active author names; ties by name in code-point order, NULL first."""
    ranked = _rank_small(window_user_counts(statuses, as_of, window_seconds), _user_order(), k)
    return ranked.select("rank", "user", "tweet_count")


def top_k_per_group(df: DataFrame, group: str, item: str, order: list[Column], k: int,
                    salts: int = _SALTS) -> DataFrame:
    """Rows ranked 1..k within each ``group`` by ``order``, with column ``rank``.

    First keeps the top k within (group, hash(item) % salts), so a hot group
    is ranked by many tasks, then ranks the at most ``k * salts`` survivors.
    """
    salted = df.withColumn("__salt", F.pmod(F.xxhash64(F.col(item)), F.lit(salts)))
    w1 = Window.partitionBy(group, "__salt").orderBy(*order)
    first = salted.withColumn("__r", F.row_number().over(w1)).where(F.col("__r") <= k) \
        .drop("__r", "__salt")
    w2 = Window.partitionBy(group).orderBy(*order)
    return first.withColumn("rank", F.row_number().over(w2).cast("int")).where(F.col("rank") <= k)


def _piece_windows(level: int, block: Column, n: int, parent: int | None,
                   shared_parent: bool = False) -> Column:
    """Window ends (in pane units) whose canonical cover uses this piece.

    A window of ``n`` panes is covered by its whole blocks of the largest
    size, then whole blocks of the next size not inside those, then single
    panes. A piece of size ``level`` starting at pane ``s`` lies in the
    windows ending in ``[s + level, s + n]``; it is used by those of them in
    which its parent block (size ``parent``) is not whole.
    """
    s = block * F.lit(level)
    lo, hi = s + F.lit(level), s + F.lit(n)
    if parent is None:
        return F.sequence(lo, hi)
    ps = F.floor(s / F.lit(parent)).cast("long") * F.lit(parent)
    left_hi = F.least(hi, ps + F.lit(parent - 1))
    # A shared parent is counted whole only for the window ends whose own
    # parent-sized block lies 1..(n/parent - 1) blocks after it.
    right_lo = F.greatest(lo, ps + F.lit(n if shared_parent else n + 1))
    left = F.when(left_hi >= lo, F.sequence(lo, left_hi)).otherwise(F.array().cast("array<long>"))
    right = F.when(hi >= right_lo, F.sequence(right_lo, hi)).otherwise(F.array().cast("array<long>"))
    return F.concat(left, right)


def _shared_top_blocks(top: DataFrame, size: int, n: int, k: int) -> DataFrame:
    """Candidates from the largest blocks, shared by window ends of one block.

    Every window ending in block E holds the blocks E-m+1 .. E-1 whole
    (m = n / size). Their top k are merged once per E (at most k*(m-1)
    candidates, ranked inside a hash aggregate) and the merged top k are
    handed to the ``size`` window ends of E, instead of each block's list
    going to every window that holds it.
    """
    m = n // size
    per_end_block = (top.select(F.explode(F.sequence(F.col("pane") + 1, F.col("pane") + F.lit(m - 1)))
                                .alias("E"), "tweet_id", "popularity")
                     .groupBy("E", "tweet_id").agg(F.max("popularity").alias("popularity")))
    best = per_end_block.groupBy("E").agg(F.slice(F.array_sort(F.collect_list(F.struct(
        F.col("popularity").isNull().alias("none"), (-F.col("popularity")).alias("neg"), F.col("tweet_id").alias("tweet_id")))), 1, k).alias("top"))
    rows = best.select("E", F.explode("top").alias("t"))
    return rows.select(F.explode(F.sequence(F.col("E") * F.lit(size),
                                            F.col("E") * F.lit(size) + F.lit(size - 1))).alias("we"),
                       F.col("t.tweet_id").alias("tweet_id"), (-F.col("t.neg")).alias("popularity"))


# Piece sizes (in panes) of the window cover: single panes, minutes, ten minutes.
COVER_LEVELS = (1, 6, 60)


def popularity_history(statuses: DataFrame, k: int = TOP_K, pane_seconds: int = PANE_SECONDS,
                       window_seconds: int = WINDOW_SECONDS,
                       levels: tuple[int, ...] = COVER_LEVELS) -> DataFrame:
    """Top-k posts at every pane-aligned window end over the whole stream.

    Each window is covered by whole aligned blocks (ten minutes, then one
    minute, then single panes). Only a block's own top k can reach the top k
    of a window the block lies in, and a maximum over overlapping-free
    blocks equals the window maximum, so each window ranks at most
    ``k * pieces`` candidates however dense the stream is: the work per
    window is bounded, and only pane aggregation grows with the data.
    """
    r = _resolved(statuses).select(pane_index(F.col("created_at"), pane_seconds).alias("pane"),
                                   F.col("status_id").cast("string").alias("tweet_id"),
                                   "popularity")
    return popularity_history_from_panes(r, k, pane_seconds, window_seconds, levels)


def popularity_history_from_panes(pane_rows: DataFrame, k: int = TOP_K, pane_seconds: int = PANE_SECONDS,
                                  window_seconds: int = WINDOW_SECONDS,
                                  levels: tuple[int, ...] = COVER_LEVELS) -> DataFrame:
    """The popularity history from (pane, tweet_id, popularity) rows or partials.

    Partials written per micro-batch by the streaming job can be passed as
    they are (maxima combine), so a late row revises exactly its windows.
    """
    n = window_seconds // pane_seconds
    pane_max = pane_rows.groupBy("pane", "tweet_id").agg(F.max("popularity").alias("popularity"))
    sizes = [lv for lv in levels if lv <= n]
    top_size = sizes[-1]
    share = len(sizes) > 1 and n % top_size == 0 and n // top_size >= 2
    parts = []
    for i, lv in enumerate(sizes):
        parent = sizes[i + 1] if i + 1 < len(sizes) else None
        blocks = pane_max if lv == 1 else (
            pane_max.groupBy(F.floor(F.col("pane") / F.lit(lv)).cast("long").alias("pane"), "tweet_id")
            .agg(F.max("popularity").alias("popularity")))
        top = top_k_per_group(blocks, "pane", "tweet_id", _tweet_order(), k).drop("rank")
        if share and parent is None:
            parts.append(_shared_top_blocks(top, top_size, n, k))
            continue
        shared_parent = share and parent == top_size
        parts.append(top.select(
            F.explode(_piece_windows(lv, F.col("pane"), n, parent, shared_parent)).alias("we"),
            "tweet_id", "popularity"))
    cands = parts[0]
    for p in parts[1:]:
        cands = cands.unionByName(p)
    per_window = cands.groupBy("we", "tweet_id").agg(F.max("popularity").alias("popularity"))
    # At most k * pieces candidates per window: rank them inside one hash
    # aggregate instead of sorting all windows' candidates.
    best = per_window.groupBy("we").agg(F.slice(F.array_sort(F.collect_list(F.struct(
        F.col("popularity").isNull().alias("none"), (-F.col("popularity")).alias("neg"), F.col("tweet_id").alias("tweet_id")))), 1, k).alias("top"))
    ranked = best.select("we", F.posexplode("top").alias("pos", "t")).select(
        "we", (F.col("pos") + 1).cast("int").alias("rank"), F.col("t.tweet_id").alias("tweet_id"),
        (-F.col("t.neg")).alias("popularity"))
    return ranked.select(
        F.timestamp_micros(F.col("we") * F.lit(pane_seconds * MICROS_PER_SECOND)).alias("window_end"),
        "rank", "tweet_id", "popularity")


def user_leaderboard_history(statuses: DataFrame, k: int = TOP_K, pane_seconds: int = PANE_SECONDS,
                             window_seconds: int = WINDOW_SECONDS) -> DataFrame:
    """Top-k author names at every pane-aligned window end over the whole stream.

    Rows are counted per (pane, name) first; each pane count is then credited
    to the windows holding the pane and summed with map-side partial
    aggregation.
    """
    r = resolve_retweets(statuses).select(
        pane_index(F.col("created_at"), pane_seconds).alias("pane"), F.col("user_name").alias("user"))
    return user_history_from_panes(r.groupBy("pane", "user").agg(F.count(F.lit(1)).alias("c")),
                                   k, pane_seconds, window_seconds)


def user_history_from_panes(pane_counts: DataFrame, k: int = TOP_K, pane_seconds: int = PANE_SECONDS,
                            window_seconds: int = WINDOW_SECONDS, block: int | None = None) -> DataFrame:
    """The author history from (pane, user, c) counts or per-batch partials (counts add).

    Exact pruning before the expensive step. Window ends are grouped into
    blocks of ``block`` panes (default a sixth of the window). For every
    window end in block E, an author's count lies between the sum of the
    blocks wholly inside the window (E-w+1 .. E-1) and the sum of the blocks
    it touches (E-w .. E), where w is window/block. The k-th largest lower
    bound is a floor under every such window's k-th count, so authors whose
    upper bound is below it can never rank there and are dropped. Only the
    remaining (author, block) candidates are credited pane by pane to their
    windows. Bounds cost a few rows per (author, block); the crediting step
    shrinks with how concentrated activity is.
    """
    n = window_seconds // pane_seconds
    if block is None:
        b = max(d for d in range(1, max(1, n // 6) + 1) if n % d == 0)
    else:
        b = block
    if n % b:
        raise ValueError("block must divide the panes per window")
    w = n // b              # blocks a window spans
    per_pane = pane_counts.groupBy("pane", "user").agg(F.sum("c").alias("c"))
    blocks = per_pane.groupBy(F.floor(F.col("pane") / F.lit(b)).cast("long").alias("blk"), "user") \
        .agg(F.sum("c").alias("cb"))
    # Each block contributes to the bounds of window-end blocks E in [blk, blk + w].
    spread = blocks.select("user", "cb", "blk",
                           F.explode(F.sequence(F.col("blk"), F.col("blk") + F.lit(w))).alias("E"))
    inside = (F.col("blk") >= F.col("E") - F.lit(w - 1)) & (F.col("blk") <= F.col("E") - 1)
    bounds = spread.groupBy("E", "user").agg(
        F.sum(F.when(inside, F.col("cb")).otherwise(F.lit(0))).alias("lb"), F.sum("cb").alias("ub"))
    kth = (top_k_per_group(bounds, "E", "user", [F.col("lb").desc(), F.col("user").asc_nulls_first()], k)
           .where(F.col("rank") == k).select("E", F.col("lb").alias("floor")))
    cands = (bounds.join(kth, "E", "left")
             .where(F.col("ub") >= F.coalesce(F.col("floor"), F.lit(0)))
             .select(F.col("E").alias("cE"), F.col("user").alias("cu")))
    # A pane p lies in windows ending in [p + 1, p + n], i.e. in blocks E of those ends.
    lo, hi = F.col("pane") + 1, F.col("pane") + F.lit(n)
    staged = per_pane.select("pane", "user", "c", F.explode(F.sequence(
        F.floor(lo / F.lit(b)).cast("long"), F.floor(hi / F.lit(b)).cast("long"))).alias("E"))
    kept = staged.join(cands, (staged["E"] == cands["cE"]) & staged["user"].eqNullSafe(cands["cu"]),
                       "left_semi")
    ends = F.sequence(F.greatest(lo, F.col("E") * F.lit(b)),
                      F.least(hi, F.col("E") * F.lit(b) + F.lit(b - 1)))
    per_window = (kept.select(F.explode(ends).alias("we"), "user", "c")
                  .groupBy("we", "user").agg(F.sum("c").alias("tweet_count")))
    ranked = top_k_per_group(per_window, "we", "user", _user_order(), k)
    return ranked.select(
        F.timestamp_micros(F.col("we") * F.lit(pane_seconds * MICROS_PER_SECOND)).alias("window_end"),
        "rank", "user", F.col("tweet_count").cast("long").alias("tweet_count"))


# DuckDB statements stating what the leaderboards compute (independent checks),
# for the window ending 2025-11-02 22:00 UTC. The histories expand every row
# into its 360 windows directly, which is the definition the pane plan must match.
AS_OF_SQL = "TIMESTAMPTZ '2025-11-02 22:00:00+00'"

_RESOLVED_SQL = (
    "SELECT created_at, "
    "CASE WHEN retweeted_status IS NOT NULL THEN retweeted_status.status_id ELSE status_id END AS sid, "
    "CASE WHEN retweeted_status IS NOT NULL THEN retweeted_status.user_name ELSE user_name END AS uname, "
    "CASE WHEN retweeted_status IS NOT NULL THEN CAST(retweeted_status.favorite_count AS BIGINT) "
    "+ retweeted_status.retweet_count ELSE CAST(favorite_count AS BIGINT) + retweet_count END AS pop "
    "FROM statuses")

_IN_WINDOW_SQL = ("(" + _RESOLVED_SQL + ") WHERE created_at >= " + AS_OF_SQL
                  + " - INTERVAL 60 MINUTE AND created_at < " + AS_OF_SQL)

WINDOW_POPULARITY_SQL = ("SELECT CAST(sid AS VARCHAR) AS tweet_id, max(pop) AS popularity FROM "
                         + _IN_WINDOW_SQL + " GROUP BY sid")

WINDOW_USER_COUNTS_SQL = ("SELECT uname AS user, count(*)::BIGINT AS tweet_count FROM "
                          + _IN_WINDOW_SQL + " GROUP BY uname")

WINDOW_ACTIVE_USERS_SQL = "SELECT count(*)::BIGINT AS all_users FROM (" + WINDOW_USER_COUNTS_SQL + ")"

TOP_TWEETS_SQL = (
    "SELECT CAST(row_number() OVER (ORDER BY popularity DESC, tweet_id ASC NULLS FIRST) AS INTEGER) AS rank, "
    "tweet_id, popularity FROM (" + WINDOW_POPULARITY_SQL + ") "
    "ORDER BY popularity DESC, tweet_id ASC NULLS FIRST LIMIT 20")

TOP_USERS_SQL = (
    "SELECT CAST(row_number() OVER (ORDER BY tweet_count DESC, user ASC NULLS FIRST) AS INTEGER) AS rank, "
    "user, tweet_count FROM (" + WINDOW_USER_COUNTS_SQL + ") "
    "ORDER BY tweet_count DESC, user ASC NULLS FIRST LIMIT 20")

_EXPANDED_SQL = ("SELECT unnest(range(floor(epoch(created_at) / 10)::BIGINT + 1, "
                 "floor(epoch(created_at) / 10)::BIGINT + 361)) AS we, sid, uname, pop FROM ("
                 + _RESOLVED_SQL + ")")

POPULARITY_HISTORY_SQL = (
    "WITH w AS (SELECT we, CAST(sid AS VARCHAR) AS tweet_id, max(pop) AS popularity FROM ("
    + _EXPANDED_SQL + ") GROUP BY ALL), "
    "r AS (SELECT *, row_number() OVER (PARTITION BY we ORDER BY popularity DESC, tweet_id ASC NULLS FIRST) AS rk FROM w) "
    "SELECT to_timestamp(we * 10) AT TIME ZONE 'UTC' AS window_end, CAST(rk AS INTEGER) AS rank, tweet_id, popularity "
    "FROM r WHERE rk <= 20")

USER_LEADERBOARD_HISTORY_SQL = (
    "WITH w AS (SELECT we, uname AS user, count(*) AS tweet_count FROM (" + _EXPANDED_SQL + ") GROUP BY ALL), "
    "r AS (SELECT *, row_number() OVER (PARTITION BY we ORDER BY tweet_count DESC, user ASC NULLS FIRST) AS rk FROM w) "
    "SELECT to_timestamp(we * 10) AT TIME ZONE 'UTC' AS window_end, CAST(rk AS INTEGER) AS rank, user, "
    "tweet_count::BIGINT AS tweet_count FROM r WHERE rk <= 20")
