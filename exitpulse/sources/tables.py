"""Declared-schema reads of the input tables.

Every table is read with its declared schema (never inferred), after checking
that the stored schema agrees with it, so a drifted file fails loudly instead
of silently yielding NULL columns. Reads are lazy: Catalyst prunes columns and
pushes filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from .. import schemas


class SchemaMismatch(ValueError):
    """The stored schema of a table differs from its declared schema."""


def _same_type(a: T.DataType, b: T.DataType) -> bool:
    if isinstance(a, T.StructType) and isinstance(b, T.StructType):
        fa = {f.name: f.dataType for f in a.fields}
        fb = {f.name: f.dataType for f in b.fields}
        return fa.keys() == fb.keys() and all(_same_type(fa[k], fb[k]) for k in fa)
    if isinstance(a, T.ArrayType) and isinstance(b, T.ArrayType):
        return _same_type(a.elementType, b.elementType)
    if isinstance(a, T.MapType) and isinstance(b, T.MapType):
        return _same_type(a.keyType, b.keyType) and _same_type(a.valueType, b.valueType)
    return a == b


def check_schema(stored: T.StructType, declared: T.StructType, name: str) -> None:
    """Raise :class:`SchemaMismatch` when a declared column is missing or typed differently."""
    have = {f.name: f.dataType for f in stored.fields}
    problems = []
    for f in declared.fields:
        if f.name not in have:
            problems.append(f"missing column {f.name}")
        elif not _same_type(have[f.name], f.dataType):
            problems.append(f"{f.name}: stored {have[f.name].simpleString()}, "
                            f"declared {f.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, path: str, schema: T.StructType,
               name: str = "table", strict: bool = True) -> DataFrame:
    """Read Parquet at ``path`` with ``schema``; with ``strict`` verify the footer first.

    The check reads one file footer on the driver (metadata only, no rows).
    """
    if strict:
        check_schema(spark.read.parquet(path).schema, schema, name)
    return spark.read.schema(schema).parquet(path)


class Tables:
    """The input tables of one folder, each read with its declared schema."""

    def __init__(self, spark: SparkSession, root: str, strict: bool = True):
        self.spark = spark
        self.root = root
        self.strict = strict

    def path(self, name: str) -> str:
        return table_path(self.root, name)

    def read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.path(name), schemas.TABLES[name],
                          name, self.strict)

    def statuses(self) -> DataFrame:
        return self.read("statuses")

    def status_messages(self) -> DataFrame:
        return self.read("status_messages")

    def country_keywords(self) -> DataFrame:
        return self.read("country_keywords")

    def tweet_store(self) -> DataFrame:
        return self.read("tweet_store")

    def favorite_snapshot(self) -> DataFrame:
        return self.read("favorite_snapshot")

    def report_data(self) -> DataFrame:
        return self.read("report_data")

    def vote_posts(self) -> DataFrame:
        return self.read("vote_posts")
