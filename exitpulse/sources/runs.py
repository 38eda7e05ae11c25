"""A log of runs that write several tables, so that a stopped run can be completed."""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class RunLog:
    """Saves what a run is going to write before it writes anything.

    A job saves its results with :meth:`open`, writes them to its tables under
    the run's name, and ends with :meth:`close`. A run that is still open when
    the job starts again was stopped in between: writing the saved results
    once more under the same name completes it. One run of a job at a time.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _mark(self, run: str, done: bool) -> None:
        (self.spark.range(1).select(F.lit(run).alias("run"), F.lit(done).alias("done"))
         .write.mode("append").parquet(f"{self.path}/marks"))

    def open(self, job: str, **results: DataFrame) -> str:
        """Save ``results`` by name; returns the new run's name."""
        run = f"{job}-{uuid.uuid4().hex}"
        for name, df in results.items():
            df.write.parquet(f"{self.path}/{run}/{name}")
        self._mark(run, False)
        return run

    def saved(self, run: str, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.path}/{run}/{name}")

    def close(self, run: str) -> None:
        self._mark(run, True)

    def unfinished(self, job: str) -> list[str]:
        """Names of the job's runs that were opened and never closed."""
        try:
            marks = self.spark.read.schema("run string, done boolean").parquet(f"{self.path}/marks")
        except AnalysisException as e:
            if e.getCondition() != "PATH_NOT_FOUND":
                raise
            return []
        left = (marks.where(F.col("run").startswith(f"{job}-")).groupBy("run")
                .agg(F.max("done").alias("done")).where(~F.col("done")))
        return sorted(r.run for r in left.collect())
