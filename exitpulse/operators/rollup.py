"""Rollups of raw vote rows into local hours and days.

Rollups are recomputed, never added to stored sums: a bucket's value is the
sum of all raw rows in it up to ``as_of``. The incremental form restricts the
recomputation to buckets at or after each country's last written bucket
(the high-water mark); the merge replaces stored buckets with fresh ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.time import as_timestamp, bucket_start
from ..schemas import DAY, HOUR, RAW
from .dictionary import labels

EPOCH = "1970-01-01 00:00:00"


def raw_rows(report: DataFrame, as_of=None) -> DataFrame:
    rows = report.where(F.col("granularity") == RAW)
    if as_of is not None:
        rows = rows.where(F.col("ts") <= as_timestamp(as_of))
    return rows


def rollup(report: DataFrame, granularity: str, as_of=None, tz: str = "UTC") -> DataFrame:
    """Per-country bucket sums of raw rows with ``ts <= as_of``.

    ``granularity`` is 'HOUR' or 'DAY'; day totals come from raw rows, never
    from hourly ones. Zero-count buckets give 0.
    """
    g = granularity.upper()
    return (raw_rows(report, as_of)
            .groupBy("country", bucket_start(F.col("ts"), g, tz).alias("ts"))
            .agg(F.sum("count").cast("long").alias("count"))
            .withColumn("granularity", F.lit(g)))


def rollup_hourly(report: DataFrame, as_of=None, tz: str = "UTC") -> DataFrame:
    return rollup(report, "HOUR", as_of, tz)


def rollup_daily(report: DataFrame, as_of=None, tz: str = "UTC") -> DataFrame:
    return rollup(report, "DAY", as_of, tz)


def rollup_high_water(report: DataFrame, keywords: DataFrame, granularity: str = "HOUR") -> DataFrame:
    """Each dictionary label's latest written bucket at ``granularity``; the epoch if none."""
    marks = report.where(F.col("granularity") == granularity.upper()) \
        .groupBy("country").agg(F.max("ts").alias("high_water"))
    return (labels(keywords).join(marks, "country", "left")
            .select("country", F.coalesce("high_water", as_timestamp(EPOCH)).alias("high_water")))


def rollup_incremental(report: DataFrame, keywords: DataFrame, granularity: str = "HOUR",
                       as_of=None, tz: str = "UTC") -> DataFrame:
    """Buckets from each label's high-water bucket on, recomputed whole.

    Countries outside the dictionary start at the epoch.
    """
    return rollup_from(report, rollup_high_water(report, keywords, granularity), granularity, as_of, tz)


def rollup_from(report: DataFrame, marks: DataFrame, granularity: str, as_of=None, tz: str = "UTC") -> DataFrame:
    """Buckets from the one that holds each country's ``high_water`` on; countries without a mark start at the epoch.

    The marks are one row per country; adaptive execution broadcasts them once
    measured small. Older raw rows are dropped before anything is summed.
    """
    g = granularity.upper()
    start = marks.select("country", bucket_start(F.col("high_water"), g, tz).alias("__start"))
    rows = raw_rows(report, as_of).join(start, "country", "left")
    return rollup(rows.where(F.col("ts") >= F.coalesce("__start", as_timestamp(EPOCH))), g, None, tz)


def rollup_merge(stored: DataFrame, fresh: DataFrame, granularity: str = "HOUR") -> DataFrame:
    """Stored rows of ``granularity`` with fresh buckets replacing every stored
    row of the same (country, ts), and new buckets inserted."""
    g = granularity.upper()
    old = stored.where(F.col("granularity") == g).select("country", "ts", "count")
    kept = old.join(fresh.select("country", "ts"), ["country", "ts"], "left_anti")
    return kept.withColumn("granularity", F.lit(g)).unionByName(
        fresh.select("country", "ts", "count", F.lit(g).alias("granularity")))


def rollup_audit(report: DataFrame, as_of=None, tz: str = "UTC") -> DataFrame:
    """Stored hourly and daily totals that disagree with the raw votes for good.

    Scheduled rollups rewrite only a country's newest bucket and later ones, so
    all buckets before it are compared with a fresh rollup. ``fault`` is
    'missing' (nothing stored), 'orphan' (no raw votes), 'repeated' (several
    rows stored) or 'wrong' (another total).
    """
    checked = []
    for g in (HOUR, DAY):
        stored = report.where(F.col("granularity") == g).groupBy("country", "ts").agg(
            F.count(F.lit(1)).alias("stored_rows"), F.sum("count").alias("stored"))
        newest = stored.groupBy("country").agg(F.max("ts").alias("newest"))
        fresh = rollup(report, g, as_of, tz).select("country", "ts", F.col("count").alias("expected"))
        checked.append(stored.join(fresh, ["country", "ts"], "full").join(newest, "country")
                       .where(F.col("ts") < F.col("newest")).withColumn("granularity", F.lit(g)))
    rows = F.coalesce("stored_rows", F.lit(0)).cast("long")
    fault = (F.when(rows == 0, "missing").when(F.col("expected").isNull(), "orphan")
             .when(rows > 1, "repeated").when(F.col("stored") != F.col("expected"), "wrong"))
    return (checked[0].unionByName(checked[1]).withColumn("fault", fault).where(F.col("fault").isNotNull())
            .select("country", "granularity", "ts", rows.alias("stored_rows"), "stored", "expected", "fault"))


# DuckDB statements stating what the rollups compute (independent checks), in
# UTC at the default report time 2025-11-02 22:00 UTC.
_AS_OF_SQL = "TIMESTAMPTZ '2025-11-02 22:00:00+00'"


def _rollup_sql(unit: str, g: str, as_of: str = _AS_OF_SQL) -> str:
    return ("SELECT country, date_trunc('" + unit + "', ts AT TIME ZONE 'UTC') AS ts, sum(count)::BIGINT AS count, '"
            + g + "' AS granularity FROM report_data WHERE granularity = 'MILLISECOND' AND ts <= "
            + as_of + " GROUP BY ALL")


ROLLUP_HOURLY_SQL = _rollup_sql("hour", "HOUR")

ROLLUP_DAILY_SQL = _rollup_sql("day", "DAY")

ROLLUP_HIGH_WATER_SQL = (
    "SELECT l.country, coalesce(m.hw, TIMESTAMP '1970-01-01 00:00:00') AS high_water FROM "
    "(SELECT DISTINCT country FROM country_keywords WHERE country IS NOT NULL) l LEFT JOIN "
    "(SELECT country, max(ts) AT TIME ZONE 'UTC' AS hw FROM report_data WHERE granularity = 'HOUR' "
    "GROUP BY country) m USING (country)")


def _incremental_sql(unit: str, g: str, as_of: str = _AS_OF_SQL) -> str:
    return (
        "WITH hw AS (SELECT country, date_trunc('" + unit + "', max(ts) AT TIME ZONE 'UTC') AS st "
        "FROM report_data WHERE granularity = '" + g + "' GROUP BY country), "
        "f AS (" + _rollup_sql(unit, g, as_of) + ") "
        "SELECT f.* FROM f LEFT JOIN hw USING (country) "
        "WHERE f.ts >= coalesce(hw.st, TIMESTAMP '1970-01-01 00:00:00')")


ROLLUP_INCREMENTAL_SQL = _incremental_sql("hour", "HOUR")


def _merge_sql(fresh: str, g: str) -> str:
    return (
        "WITH f AS (" + fresh + "), o AS (SELECT country, ts AT TIME ZONE 'UTC' AS ts, count "
        "FROM report_data WHERE granularity = '" + g + "') "
        "SELECT o.country, o.ts, o.count, '" + g + "' AS granularity FROM o "
        "WHERE NOT EXISTS (SELECT 1 FROM f WHERE f.country = o.country AND f.ts = o.ts) "
        "UNION ALL SELECT country, ts, count, granularity FROM f")


ROLLUP_MERGE_SQL = _merge_sql(ROLLUP_HOURLY_SQL, "HOUR")

HOURLY_ROLLUP_JOB_SQL = _merge_sql(ROLLUP_INCREMENTAL_SQL, "HOUR")

DAILY_ROLLUP_JOB_SQL = _merge_sql(_incremental_sql("day", "DAY", "TIMESTAMPTZ '2025-11-02 00:00:00+00'"), "DAY")

REPORT_UPSERT_SQL = (
    "SELECT country, ts AT TIME ZONE 'UTC' AS ts, count, granularity FROM report_data "
    "WHERE granularity <> 'DAY' UNION ALL SELECT * FROM (" + _merge_sql(ROLLUP_DAILY_SQL, "DAY") + ")")


def _audit_sql(unit: str, g: str) -> str:
    return (
        "SELECT country, '" + g + "' AS granularity, ts, coalesce(stored_rows, 0) AS stored_rows, stored, expected, "
        "CASE WHEN stored_rows IS NULL THEN 'missing' WHEN expected IS NULL THEN 'orphan' "
        "WHEN stored_rows > 1 THEN 'repeated' ELSE 'wrong' END AS fault FROM "
        "(SELECT country, ts AT TIME ZONE 'UTC' AS ts, count(*) AS stored_rows, sum(count)::BIGINT AS stored FROM report_data "
        "WHERE granularity = '" + g + "' GROUP BY ALL) FULL JOIN "
        "(SELECT country, ts, count AS expected FROM (" + _rollup_sql(unit, g) + ")) USING (country, ts) "
        "WHERE ts < (SELECT max(r.ts AT TIME ZONE 'UTC') FROM report_data r WHERE r.granularity = '" + g + "' "
        "AND r.country = country) AND NOT coalesce(stored_rows = 1 AND stored = expected, false)")


ROLLUP_AUDIT_SQL = _audit_sql("hour", "HOUR") + " UNION ALL " + _audit_sql("day", "DAY")
