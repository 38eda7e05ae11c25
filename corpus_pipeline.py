"""Prepare ``documents`` for training: five stages, each written before the next one reads it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from exitpulse.llm.languages import UNKNOWN, identify, train
from exitpulse.llm.mixing import resample
from exitpulse.llm.near_duplicates import near_duplicates
from exitpulse.llm.packing import pack, pieces
from exitpulse.llm.pseudonyms import pseudonym_key, pseudonymise
from exitpulse.llm.staging import numbered, staged, table


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language can't be told: no letters, or two languages level."""
    model = train(docs.select(F.col("doc_id").alias("id"), "text", "lang"))
    found = identify(docs.select(F.struct(*docs.columns).alias("row"), "text"), model)
    return found.filter((F.col("lang_pred") != UNKNOWN) & ~F.col("ambiguous")).select("row.*")


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each near-duplicate group, the one with the smallest id.

    Rows are told apart by their places in the files of ``docs``, so a null or repeated id loses no text.
    """
    rows = numbered(docs)
    groups = near_duplicates(rows.select(F.col("__row").alias("doc_id"), "text"), words=5, percent=80)
    named = groups.select(F.col("doc_id").alias("__row"), "component_id").join(rows.select("__row", "doc_id"), "__row")
    first = named.groupBy("component_id").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "__row")).alias("first"))
    return rows.join(first.select("first.__row"), "__row", "left_semi").select(*docs.columns)


def without_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put keyed pseudonyms in place of personal data."""
    return pseudonymise(docs, pseudonym_key(spark)).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources have their target weights."""
    return resample(docs)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise and place every document in sequences of 4096 tokens; ``ids`` holds each piece's tokens."""
    return pack(staged(pieces(docs, with_ids=True)))


STAGES = [
    ("language", known_language),
    ("near duplicates", one_of_each_group),
    ("personal data", without_personal_data),
    ("mixing", mixed),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir))
    return docs
