"""Global row positions without moving all rows into one task.

The rows are sorted (range-partitioned) and tagged with
``monotonically_increasing_id``, which grows with the row's place inside its
partition and with the partition's place in the sort. That tagged copy is
checkpointed (so every later read sees the same ids, and Spark removes it once
the result is out of use), the rows per partition
are counted (one row per partition), and each row's position is its
partition's offset plus its place in the partition. Everything runs in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from ..session import checkpoint_root

_LOW_BITS = (1 << 33) - 1


def number_rows(df: DataFrame, order: list[Column] | None, name: str = "pos", start: int = 1,
                cast: str = "long") -> DataFrame:
    """Add ``name``: the 0- or 1-based position of each row in ``order``.

    With ``order`` None the rows keep the order the plan already produces
    (e.g. a query ending in ORDER BY).
    """
    checkpoint_root(df.sparkSession)
    ordered = df.orderBy(*order) if order else df
    tagged = ordered.withColumn("__mono", F.monotonically_increasing_id()).checkpoint()
    part = F.shiftright(F.col("__mono"), 33)
    counts = tagged.groupBy(part.alias("__part")).agg(F.count(F.lit(1)).alias("__n"))
    # One row per partition: the window over all of them is small.
    offsets = counts.select("__part", (F.sum("__n").over(
        Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1))).alias("__off"))
    j = tagged.withColumn("__part", part).join(offsets, "__part")
    pos = (F.coalesce(F.col("__off"), F.lit(0)) + F.col("__mono").bitwiseAND(F.lit(_LOW_BITS))
           + F.lit(start)).cast(cast)
    return j.withColumn(name, pos).drop("__part", "__off", "__mono")
