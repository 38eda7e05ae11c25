"""Parquet-backed stores written by the jobs: the tweet store and the vote table.

Layout: Hive-style partitions ``<keys...>/batch=<id>``. Every write replaces
exactly the partitions it names (dynamic partition overwrite), so a retried
write of the same batch id replaces its own output instead of adding it
twice. Rewrites (upserts, deletes, rollup merges) consolidate the touched key
partitions into one fresh batch and blank the batches they superseded with a
single marker row (all data columns NULL) that reads skip; nothing outside
Spark's own commit protocol deletes files.

Rewrites read the partitions they replace, so their new content is first
materialised with a reliable ``checkpoint()`` in the session's checkpoint
folder, cutting the lineage to the old files.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import schemas
from ..functions.time import DAY_MICROS

#: Ids of mention votes start here; those of all other vote rows stay below.
MENTION_IDS = 1 << 62
#: Jobs that may write votes at the same time; one run of each at a time.
WRITERS = ("other", "refresh", "posts", schemas.HOUR, schemas.DAY)
#: The batch that holds a day's mention votes.
MENTIONS = "mentions"


def utc_day(ts) -> "F.Column":
    """UTC calendar date of a timestamp, independent of the session zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(DAY_MICROS)).cast("int"))


class PartitionedTable:
    """A Parquet table of ``data`` columns partitioned by ``keys`` and ``batch``.

    ``marker`` is a data column that is never NULL in real rows; marker rows
    (used to blank superseded partitions) have it NULL.
    """

    def __init__(self, spark: SparkSession, path: str, data: T.StructType,
                 keys: list[T.StructField], marker: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.data = data
        self.keys = keys
        self.key_names = [k.name for k in keys]
        self.marker = marker
        self.full_schema = T.StructType(list(data.fields) + list(keys)
                                        + [T.StructField("batch", T.StringType())])

    # -- reading ---------------------------------------------------------
    def raw(self) -> DataFrame:
        """All rows with partition columns, marker rows excluded."""
        return (self.spark.read.schema(self.full_schema).parquet(self.path)
                .where(F.col(self.marker).isNotNull()))

    def read_batch(self, batch: str) -> DataFrame:
        """Rows of one batch, listing only that batch's folders."""
        glob = "/".join(["*"] * len(self.key_names) + [f"batch={batch}"])
        return (self.spark.read.schema(self.full_schema).option("basePath", self.path)
                .parquet(f"{self.path}/{glob}").where(F.col(self.marker).isNotNull()))

    def read_days(self, days: list[dt.date]) -> DataFrame:
        """Rows of some days of a table whose first key is ``day``, listing only those days' folders.

        At least one of the days must be stored.
        """
        named = ",".join(sorted(d.isoformat() for d in days))
        return (self.spark.read.schema(self.full_schema).option("basePath", self.path)
                .parquet(f"{self.path}/day={{{named}}}").where(F.col(self.marker).isNotNull()))

    def read_places(self, batches: list[str], days: set[dt.date] | None = None) -> DataFrame:
        """Rows and markers of some batches, listing only their folders; ``days`` names the days to look in, where known."""
        named = f"batch={{{','.join(batches)}}}"
        keys = ["*"] * len(self.key_names)
        if days and self.key_names[:1] == ["day"]:
            keys[0] = f"day={{{','.join(sorted(d.isoformat() for d in days))}}}"
        return self.spark.read.schema(self.full_schema).option("basePath", self.path).parquet("/".join([self.path, *keys, named]))

    def markers(self, rows: DataFrame) -> DataFrame:
        """One marker row for each partition that holds any of ``rows``."""
        null_data = [F.lit(None).cast(f.dataType).alias(f.name) for f in self.data.fields]
        return rows.select(*self.key_names, "batch").distinct().select(*null_data, *self.key_names, "batch")

    def create(self) -> None:
        """Create the table (idempotent: appending no rows only marks the folder)."""
        empty = self.spark.createDataFrame([], self.full_schema)
        empty.write.mode("append").partitionBy(*self.key_names, "batch").parquet(self.path)

    # -- writing ---------------------------------------------------------
    def write_partitions(self, df: DataFrame) -> None:
        """Replace exactly the partitions that ``df`` has rows for."""
        (df.select(*[f.name for f in self.full_schema.fields])
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(*self.key_names, "batch").parquet(self.path))

    def write_batch(self, rows: DataFrame, batch: str, repeated: bool = True) -> None:
        """Write ``rows`` (data and key columns) as batch ``batch``; a retry replaces it.

        Partitions of this batch that a rewrite has merged since are left out:
        their rows are in the merged partition already. Finding them lists the
        table's folders; a caller that knows the batch to be new says so with ``repeated``.
        """
        if not repeated:
            self.write_partitions(rows.withColumn("batch", F.lit(str(batch))))
            return
        glob = "/".join(["*"] * len(self.key_names) + [f"batch={batch}"])
        try:
            own = self.spark.read.schema(self.full_schema).option("basePath", self.path).parquet(f"{self.path}/{glob}")
            merged = own.where(F.col(self.marker).isNull()).select(*self.key_names).distinct()
            if not merged.isEmpty():
                rows = semi_join_keys(rows, merged, self.key_names, "left_anti")
        except AnalysisException:  # nothing of this batch is stored
            pass
        self.write_partitions(rows.withColumn("batch", F.lit(str(batch))))

    def snapshot(self) -> DataFrame:
        """All files stored now, marker rows included; batches written later don't appear in it."""
        return self.spark.read.schema(self.full_schema).parquet(self.path)

    def rewrite(self, content: DataFrame, touched: DataFrame, seen: DataFrame | None = None) -> str:
        """Replace the key partitions listed in ``touched`` with ``content``.

        ``content`` must hold the complete new rows of those partitions and
        must not depend lazily on this table (checkpoint it first). ``seen`` is
        the snapshot that it was made from: only batches in it are superseded.
        Returns the batch id of the consolidated partitions.
        """
        batch = "r" + uuid.uuid4().hex[:16]
        old_parts = semi_join_keys(
            (seen if seen is not None else self.snapshot()).select(*self.key_names, "batch").distinct(),
            touched.select(*self.key_names).distinct(), self.key_names)
        fresh = content.withColumn("batch", F.lit(batch))
        self.write_partitions(fresh.unionByName(self.markers(old_parts)))
        return batch


def semi_join_keys(left: DataFrame, keys: DataFrame, names: list[str], how: str = "left_semi") -> DataFrame:
    """Rows of ``left`` whose ``names`` match a row of ``keys``; NULL matches NULL
    (rows without a date live in the default partition)."""
    if not names:
        return left
    k = keys.select(*[F.col(n).alias(f"__k_{n}") for n in names])
    cond = None
    for n in names:
        c = left[n].eqNullSafe(k[f"__k_{n}"])
        cond = c if cond is None else cond & c
    return left.join(k, cond, how)


def listed_days(rows: DataFrame) -> list[dt.date | None]:
    """The distinct values of ``day``: few, however many rows there are."""
    return [r.day for r in rows.select("day").distinct().collect()]


def on_days(days: list[dt.date | None]) -> Column:
    """Whether a row's ``day`` is one of ``days``, as a condition that selects partitions before they are read."""
    known = F.col("day").isin([d for d in days if d is not None])
    return known | F.col("day").isNull() if None in days else known


def materialise(df: DataFrame) -> DataFrame:
    """Write ``df`` as a Parquet staging table under the session's checkpoint
    folder and read it back: the lineage to the inputs is cut, the copy
    survives the loss of executors, and later steps read it column-wise."""
    from ..session import new_staging_dir
    path = new_staging_dir(df.sparkSession, "stage")
    df.write.mode("append").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class TweetStore:
    """Stored tweet records, partitioned by UTC day of ``received_at``."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = PartitionedTable(spark, path, schemas.TWEET_STORE,
                                      [T.StructField("day", T.DateType())], marker="doc_id")
        self.spark = spark

    def read(self) -> DataFrame:
        return self.table.raw().select(*schemas.TWEET_FIELDS)

    @staticmethod
    def _with_day(df: DataFrame) -> DataFrame:
        return df.withColumn("day", utc_day(F.col("received_at")))

    def seed(self, records: DataFrame, batch: str = "seed") -> None:
        """Load existing records (with their doc_ids) as one batch."""
        self.table.create()
        self.table.write_batch(self._with_day(records.select(*schemas.TWEET_FIELDS)), batch)

    @staticmethod
    def new_doc_ids(records: DataFrame, batch: str, key: str | None = None) -> DataFrame:
        """Give new records deterministic 24-hex document ids.

        The first 8 hex digits are the seconds of ``received_at``; the rest is
        a hash of the batch id and the row's position in the batch, so a
        retried batch reproduces the same ids. ``key`` names a column that is
        unique among all records written this way and takes the position's place.
        """
        secs = F.coalesce(F.unix_seconds("received_at"), F.lit(0))
        tail = F.lower(F.lpad(F.hex(F.xxhash64(F.lit(str(batch)), F.col(key) if key else F.monotonically_increasing_id())), 16, "0"))
        return records.withColumn("doc_id", F.concat(F.lower(F.lpad(F.hex(secs), 8, "0")), tail))

    def append(self, records: DataFrame, batch: str, repeated: bool = True) -> None:
        """Append new records (no doc_id yet) as batch ``batch``; idempotent per batch.

        ``repeated`` is false for a batch that can't have been written before.
        """
        with_ids = self.new_doc_ids(records, batch)
        self.table.write_batch(self._with_day(with_ids.select(*schemas.TWEET_FIELDS)), batch, repeated)

    def located(self, doc_ids: DataFrame) -> DataFrame:
        """``doc_id`` and ``received_at`` of the stored records among ``doc_ids``; reads those two columns of all days."""
        return self.read().select("doc_id", "received_at").join(doc_ids.select("doc_id"), "doc_id", "left_semi")

    def replace(self, updated: DataFrame, removed: DataFrame | None = None) -> None:
        """Replace records by doc_id with ``updated`` and drop ``removed`` (doc_id, received_at as stored).

        Only the UTC days that hold a touched record are read and rewritten. A record
        whose ``received_at`` changes must be in ``removed`` too, or its old day would
        keep it.
        """
        upd = self._with_day(updated.select(*schemas.TWEET_FIELDS))
        gone = upd.select("doc_id", "day")
        if removed is not None:
            gone = gone.unionByName(self._with_day(removed).select("doc_id", "day"))
        days = listed_days(gone)
        if not days:
            return
        seen = self.table.snapshot().where(on_days(days))
        keep = (seen.where(F.col(self.table.marker).isNotNull()).select(*schemas.TWEET_FIELDS, "day")
                .join(gone.select("doc_id"), "doc_id", "left_anti"))
        content = materialise(keep.unionByName(upd))
        touched = self.spark.createDataFrame([(d,) for d in days], "day date")
        self.table.rewrite(content, touched, seen)


class VoteTable:
    """The vote time series, partitioned by granularity and UTC day of ``ts``."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = PartitionedTable(
            spark, path, T.StructType([f for f in schemas.REPORT_DATA.fields if f.name != "granularity"]),
            [T.StructField("granularity", T.StringType()), T.StructField("day", T.DateType())],
            marker="id")
        #: Each country's latest bucket by granularity, as of the last rollup.
        self.marks = PartitionedTable(spark, f"{path}_marks", T.StructType([
            T.StructField("country", T.StringType()), T.StructField("high_water", T.TimestampType())]),
            [T.StructField("granularity", T.StringType())], marker="country")
        self.spark = spark
        self._next: int | None = None

    def read(self) -> DataFrame:
        return self.table.raw().select(*schemas.REPORT_FIELDS)

    def raw_votes(self, since: dt.datetime | None, until: Column) -> DataFrame:
        """Raw rows of the days from ``since`` (a UTC time; None: the first) to ``until``; other days aren't read."""
        rows = self.table.raw().where((F.col("granularity") == schemas.RAW) & (F.col("day") <= utc_day(until)))
        if since is not None:
            rows = rows.where(F.col("day") >= F.lit(since.date()))
        return rows.select(*schemas.REPORT_FIELDS)

    def high_water(self, granularity: str) -> DataFrame:
        """Each country's latest stored bucket (country, high_water).

        Stored by every rollup; a table without marks is searched for them. A mark that
        is too early, after a stop between two writes, costs work and changes nothing.
        """
        try:
            stored = self.marks.read_places(["all"]).where(F.col("granularity") == granularity)
            if not stored.isEmpty():
                return stored.select("country", "high_water")
        except AnalysisException as e:
            if e.getCondition() != "PATH_NOT_FOUND":
                raise
        return (self.table.raw().where(F.col("granularity") == granularity)
                .groupBy("country").agg(F.max("ts").alias("high_water")))

    @staticmethod
    def _with_day(df: DataFrame) -> DataFrame:
        return df.withColumn("day", utc_day(F.col("ts")))

    def seed(self, rows: DataFrame) -> None:
        """Load an existing vote table, keeping its ids."""
        self.table.create()
        self.table.write_batch(self._with_day(rows.select(*schemas.REPORT_FIELDS)), "seed")

    def next_id(self) -> int:
        """The next free id: one scan of the id column on first use, then
        advanced by each append from the batch it wrote."""
        if self._next is None:
            m = self.table.raw().where(F.col("id") < MENTION_IDS).agg(F.max("id")).first()[0]
            self._next = 0 if m is None else int(m) + 1
        return self._next

    def _with_ids(self, rows: DataFrame, writer: str) -> DataFrame:
        """Ids after the largest stored one. Each writer has its own remainder, so two that start from the same one share no id."""
        base = -(-self.next_id() // len(WRITERS)) * len(WRITERS) + WRITERS.index(writer)
        return rows.withColumn("id", F.lit(base) + F.monotonically_increasing_id() * len(WRITERS))

    def append(self, rows: DataFrame, batch: str, writer: str = "other") -> None:
        """Append (country, ts, count, granularity) rows as batch ``batch``.

        A retry with the same batch id replaces the earlier attempt. Ids
        continue after the largest stored id, in write order.
        """
        data = self._with_ids(rows.select("country", "ts", "count", "granularity"), writer)
        self.table.write_batch(self._with_day(data), str(batch))
        try:
            m = self.table.read_batch(str(batch)).agg(F.max("id")).first()[0]
        except AnalysisException:  # the batch wrote no rows, so it has no folder
            m = None
        if m is not None:
            self._next = max(self._next or 0, int(m) + 1)

    def replace_mentions(self, rows: DataFrame) -> None:
        """Store mention votes (country, ts, count) that are complete for every day they touch.

        A day is one folder and is replaced whole, so a bucket has one row per
        label however often it is revised; labels and buckets bound its size, not
        the posts. Ids are made from the bucket and the label's place in it: they
        can't meet those of jobs that write meanwhile.
        """
        place = F.row_number().over(Window.partitionBy("ts").orderBy("country"))
        numbered = (rows.withColumn("id", F.lit(MENTION_IDS) + F.shiftleft(F.unix_seconds("ts"), 20) + place)
                    .withColumn("granularity", F.lit(schemas.RAW)).withColumn("batch", F.lit(MENTIONS)))
        self.table.write_partitions(self._with_day(numbered).repartition("day"))

    def mentions(self) -> DataFrame:
        """The rows stored by :meth:`replace_mentions`."""
        return self.table.raw().where(F.col("batch") == MENTIONS).select(*schemas.REPORT_FIELDS)

    def replace_buckets(self, fresh: DataFrame, granularity: str) -> None:
        """Upsert rollup buckets: every stored row of a fresh (country, ts) at
        ``granularity`` is replaced by the fresh row; new buckets are inserted."""
        g = granularity.upper()
        fresh = materialise(self._with_day(
            fresh.select("country", "ts", "count").withColumn("granularity", F.lit(g))))
        days = listed_days(fresh)
        if not days:
            return
        marks = materialise(self.high_water(g).unionByName(fresh.select("country", F.col("ts").alias("high_water")))
                            .groupBy("country").agg(F.max("high_water").alias("high_water")))
        seen = self.table.snapshot().where((F.col("granularity") == g) & on_days(days))
        keep = (seen.where(F.col(self.table.marker).isNotNull()).select(*schemas.REPORT_FIELDS, "day")
                .join(fresh.select("country", "ts"), ["country", "ts"], "left_anti"))
        # Existing rows keep their ids; fresh rows get new ones after the last id.
        new_rows = self._with_ids(fresh.select("country", "ts", "count", "granularity", "day"), g)
        content = materialise(keep.unionByName(new_rows))
        self.table.rewrite(content, fresh.select("granularity", "day").distinct(), seen)
        self.marks.write_partitions(marks.coalesce(1).withColumn("granularity", F.lit(g)).withColumn("batch", F.lit("all")))
        m = content.where(F.col("id") < MENTION_IDS).agg(F.max("id")).first()[0]
        if m is not None:
            self._next = max(self._next or 0, int(m) + 1)
