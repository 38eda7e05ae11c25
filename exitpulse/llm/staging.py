"""Shared steps of the operators: table reads and staged intermediate results."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import new_staging_dir

#: One word: a maximal run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def staged(df: DataFrame) -> DataFrame:
    """Write ``df`` to a new folder under the shared checkpoint folder and read it back.

    The result has no lineage to recompute, outlives lost executors, and is
    computed once however often later steps read it. The folder goes when the
    session's process ends.
    """
    path = new_staging_dir(df.sparkSession, "llm")
    df.write.mode("append").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def numbered(rows: DataFrame, name: str = "__row") -> DataFrame:
    """Stored ``rows`` with a number of their own, the same in every pass: their file's, and their place in it.

    ``rows`` must come from Parquet files unchanged, so that no copy is needed.
    """
    path, place = F.col("_metadata.file_path"), F.col("_metadata.row_index")
    files = rows.select(path.alias("__path")).distinct()
    # One row per file, not per document.
    files = files.withColumn("__file", F.row_number().over(Window.orderBy("__path")).cast("long"))
    placed = rows.select("*", path.alias("__path"), place.alias("__place"))
    return (placed.join(F.broadcast(files), "__path").withColumn(name, F.shiftleft("__file", 40) + F.col("__place"))
            .drop("__path", "__file", "__place"))


def release(spark: SparkSession) -> None:
    """Let Spark drop the shuffle files of finished steps.

    Its cleaner acts when the driver's JVM collects garbage, which a driver
    that only waits for executors may not do for a long time.
    """
    import gc
    gc.collect()
    spark.sparkContext._jvm.System.gc()


def small_batches(spark: SparkSession, rows: int = 1000) -> None:
    """Hand at most ``rows`` rows at once to Python, so that a batch of long texts fits a task."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(name, "10000")) <= rows:
        spark.conf.set(name, str(rows))


def flagged_id() -> list[Column]:
    """``doc_id`` as a number without nulls, and ``no_id``; ``words.with_nulls`` puts both together again."""
    return [F.coalesce(F.col("doc_id").cast("long"), F.lit(0)).alias("doc_id"), F.col("doc_id").isNull().alias("no_id")]


def word_count(text: Column) -> Column:
    """Words in a text; null counts as none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")
