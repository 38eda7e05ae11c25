"""Vote-series reports: per-country selections, chart series and census.

All countries come from one scan; filters on country, granularity and time
reach the Parquet scan (and prune ``granularity``/``day`` partitions of a
partitioned vote table).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from ..functions.time import as_timestamp, epoch_millis
from ..schemas import RAW, REPORT_FIELDS
from .dictionary import UNION_LABEL, labels, supported_countries
from .ordering import number_rows
from .tweets import page

REPORT_LOOKBACK_HOURS = 24


class UnknownCountry(ValueError):
    pass


def validate_country(keywords: DataFrame, country: str) -> str:
    """Upper-case ``country`` and check it is a dictionary label; raise otherwise."""
    name = (country or "").upper()
    found = keywords.where(F.col("country") == F.lit(name)).limit(1).count()
    if not found:
        raise UnknownCountry(f"unknown country: {country}")
    return name


def report_series(report: DataFrame, country: str, granularity: str) -> DataFrame:
    """Rows of one (already validated) country and granularity, all columns."""
    return report.where((F.col("country") == F.lit(country))
                        & (F.col("granularity") == F.lit(granularity)))


def report_since(report: DataFrame, country: str, granularity: str, begin) -> DataFrame:
    """The series from ``begin`` on (inclusive, no upper bound)."""
    return report_series(report, country, granularity).where(F.col("ts") >= as_timestamp(begin))


def report_between(report: DataFrame, country: str, granularity: str, begin, end) -> DataFrame:
    """The series inside ``[begin, end]``, both ends inclusive."""
    return report_series(report, country, granularity).where(
        F.col("ts").between(as_timestamp(begin), as_timestamp(end)))


def _positioned(df: DataFrame) -> DataFrame:
    """1-based position by (ts, id), as column ``pos`` (see :mod:`.ordering`)."""
    return number_rows(df, [F.col("ts").asc(), F.col("id").asc()], "pos", 1, "int")


def full_report(report: DataFrame, country: str, granularity: str = "HOUR") -> DataFrame:
    """One whole series in time order (ties by id): pos, ts, count."""
    return _positioned(report_series(report, country, granularity)).select("pos", "ts", "count")


def report_pairs(report: DataFrame, country: str, granularity: str = "HOUR") -> DataFrame:
    """The same series as chart pairs: epoch milliseconds and count, as doubles."""
    return full_report(report, country, granularity).select(
        "pos", epoch_millis(F.col("ts")).cast("double").alias("epoch_ms"),
        F.col("count").cast("double").alias("value"))


def report_24h(report: DataFrame, country: str, as_of,
               hours: int = REPORT_LOOKBACK_HOURS) -> DataFrame:
    """Raw rows of the last ``hours`` hours (no upper bound), in time order."""
    begin = as_timestamp(as_of) - F.expr(f"INTERVAL {int(hours)} HOURS")
    rows = report_series(report, country, RAW).where(F.col("ts") >= begin)
    return _positioned(rows).select("pos", "ts", "count")


def report_page(report: DataFrame, country: str, granularity: str, begin, end,
                page_no: int = 0, size: int = 100) -> DataFrame:
    """One page of a country's rows inside ``[begin, end]`` sorted by ts, id."""
    rows = report_between(report, country, granularity, begin, end)
    return page(rows, "ts", [F.col("id").asc()], page_no, size) \
        .select("pos", *REPORT_FIELDS)


def dashboard_series(report: DataFrame, keywords: DataFrame,
                     union_label: str = UNION_LABEL) -> DataFrame:
    """Every charted country's stored hourly rows at once (stored repeats kept)."""
    charted = supported_countries(keywords, union_label)
    return report.where(F.col("granularity") == "HOUR") \
        .join(charted, "country", "left_semi").select("country", "ts", "count")


def stacked_series(report: DataFrame, keywords: DataFrame,
                   union_label: str = UNION_LABEL) -> DataFrame:
    """Stack charted countries' hourly counts at each timestamp.

    stacked = running sum over labels in code-point order at the same ts.
    Each ts holds at most one row per label, so the window's groups are
    bounded by the dictionary size.
    """
    per = dashboard_series(report, keywords, union_label) \
        .groupBy("country", "ts").agg(F.sum("count").alias("count"))
    w = Window.partitionBy("ts").orderBy("country").rowsBetween(Window.unboundedPreceding, 0)
    return per.select("country", "ts", "count", F.sum("count").over(w).cast("long").alias("stacked"))


def report_census(report: DataFrame, keywords: DataFrame) -> DataFrame:
    """Raw rows (not votes) per dictionary label, 0 when none."""
    counts = report.where(F.col("granularity") == RAW).groupBy("country") \
        .agg(F.count(F.lit(1)).alias("raw_rows"))
    return (labels(keywords).join(counts, "country", "left")
            .select("country", F.coalesce("raw_rows", F.lit(0)).cast("long").alias("raw_rows")))


def store_totals(report: DataFrame, store: DataFrame) -> DataFrame:
    """Row counts of the vote table and the tweet store, as one row."""
    ones = report.select(F.lit(1).alias("r"), F.lit(0).alias("t")).unionByName(
        store.select(F.lit(0).alias("r"), F.lit(1).alias("t")))
    return ones.agg(F.coalesce(F.sum("r"), F.lit(0)).cast("long").alias("report_rows"),
                    F.coalesce(F.sum("t"), F.lit(0)).cast("long").alias("tweet_rows"))


# DuckDB statements stating what the reports compute (independent checks), at
# their default parameters (POLAND; report time 2025-11-02 22:00 UTC).
_REPORT_COLS_SQL = "id, country, ts AT TIME ZONE 'UTC' AS ts, count, granularity"
_BETWEEN_SQL = ("FROM report_data WHERE country = 'POLAND' AND granularity = 'MILLISECOND' "
                "AND ts BETWEEN TIMESTAMPTZ '2025-10-25 00:00:00+00' AND TIMESTAMPTZ '2025-10-28 00:00:00+00'")

REPORT_SERIES_SQL = ("SELECT " + _REPORT_COLS_SQL
                     + " FROM report_data WHERE country = 'POLAND' AND granularity = 'HOUR'")

REPORT_SINCE_SQL = ("SELECT " + _REPORT_COLS_SQL + " FROM report_data WHERE country = 'POLAND' "
                    "AND granularity = 'MILLISECOND' AND ts >= TIMESTAMPTZ '2025-11-01 22:00:00+00'")

REPORT_BETWEEN_SQL = "SELECT " + _REPORT_COLS_SQL + " " + _BETWEEN_SQL

REPORT_PAGE_SQL = ("SELECT * FROM (SELECT (row_number() OVER (ORDER BY ts, id) - 1)::BIGINT AS pos, "
                   + _REPORT_COLS_SQL + " " + _BETWEEN_SQL + ") WHERE pos < 100")

FULL_REPORT_SQL = ("SELECT CAST(row_number() OVER (ORDER BY ts, id) AS INTEGER) AS pos, "
                   "ts AT TIME ZONE 'UTC' AS ts, count FROM report_data "
                   "WHERE country = 'POLAND' AND granularity = 'HOUR'")

REPORT_PAIRS_SQL = ("SELECT CAST(row_number() OVER (ORDER BY ts, id) AS INTEGER) AS pos, "
                    "CAST(epoch_us(ts) // 1000 AS DOUBLE) AS epoch_ms, CAST(count AS DOUBLE) AS value "
                    "FROM report_data WHERE country = 'POLAND' AND granularity = 'HOUR'")

REPORT_24H_SQL = ("SELECT CAST(row_number() OVER (ORDER BY ts, id) AS INTEGER) AS pos, "
                  "ts AT TIME ZONE 'UTC' AS ts, count FROM report_data WHERE country = 'POLAND' "
                  "AND granularity = 'MILLISECOND' AND ts >= TIMESTAMPTZ '2025-11-01 22:00:00+00'")

DASHBOARD_SERIES_SQL = ("SELECT country, ts AT TIME ZONE 'UTC' AS ts, count FROM report_data "
                        "WHERE granularity = 'HOUR' AND country <> 'EU' "
                        "AND country IN (SELECT country FROM country_keywords)")

STACKED_SERIES_SQL = (
    "WITH p AS (SELECT country, ts, sum(count) AS count FROM (" + DASHBOARD_SERIES_SQL + ") GROUP BY ALL) "
    "SELECT country, ts, count::BIGINT AS count, sum(count) OVER (PARTITION BY ts ORDER BY country "
    "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::BIGINT AS stacked FROM p")

REPORT_CENSUS_SQL = (
    "SELECT l.country, coalesce(c.n, 0)::BIGINT AS raw_rows FROM "
    "(SELECT DISTINCT country FROM country_keywords WHERE country IS NOT NULL) l LEFT JOIN "
    "(SELECT country, count(*) AS n FROM report_data WHERE granularity = 'MILLISECOND' GROUP BY country) c "
    "USING (country)")

STORE_TOTALS_SQL = ("SELECT (SELECT count(*) FROM report_data)::BIGINT AS report_rows, "
                    "(SELECT count(*) FROM tweet_store)::BIGINT AS tweet_rows")


def country_totals(report: DataFrame, keywords: DataFrame, as_of=None) -> DataFrame:
    """Whole-series vote totals per dictionary label from raw rows (up to
    ``as_of`` when given), with each label's share of all votes; 0 for a
    label without votes. The headline numbers behind the dashboard's chart."""
    rows = report.where(F.col("granularity") == RAW)
    if as_of is not None:
        rows = rows.where(F.col("ts") <= as_timestamp(as_of))
    sums = rows.groupBy("country").agg(F.sum("count").alias("votes"))
    filled = labels(keywords).join(sums, "country", "left") \
        .select("country", F.coalesce("votes", F.lit(0)).cast("long").alias("votes"))
    total = F.sum("votes").over(Window.partitionBy(F.lit(0)))
    # The window holds one row per dictionary label only.
    return filled.select("country", "votes", F.when(total != 0, F.col("votes") / total)
                         .otherwise(F.lit(0.0)).cast("double").alias("share"))


COUNTRY_TOTALS_SQL = (
    "WITH s AS (SELECT country, sum(count) AS v FROM report_data WHERE granularity = 'MILLISECOND' "
    "GROUP BY country), l AS (SELECT DISTINCT country FROM country_keywords WHERE country IS NOT NULL), "
    "f AS (SELECT l.country, coalesce(s.v, 0)::BIGINT AS votes FROM l LEFT JOIN s USING (country)) "
    "SELECT country, votes, CASE WHEN sum(votes) OVER () <> 0 THEN votes / sum(votes) OVER () "
    "ELSE 0.0 END AS share FROM f")
