"""Find credentials, and tell live ones from copied examples by who else holds them.

A key from a tutorial turns up in many places; a real one stays with its owner. So
every candidate value is hashed and counted over the whole corpus: in how many
repositories it occurs, and how many owners these have. Values of few owners that
also look random count as live, others as examples.

Three base kinds are always reported. Four wider kinds (keys with a known prefix,
passwords in addresses, private keys and long mixed runs) would report much that is
harmless; they are reported only where the corpus says that the value is live.

Matches are placed by the lengths of the texts between them, summed over rows, so
that time grows in step with a text. Values never leave the first step: later
steps see hashes. A value of many rows is one of at most ``FREQUENT`` such values,
and these are broadcast instead of shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .staging import staged, table

ASSIGN = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
#: Kind, pattern, and the group that holds the value. Kinds up to ``hex`` are always reported.
KINDS = [
    ("assign", ASSIGN, 1),
    ("access", r"AKIA[A-Z0-9]{16,}", 0),
    ("hex", r"[0-9a-f]{24,}", 0),
    ("prefix", r"(?:gh[opsur]_|github_pat_|glpat-|xox[abeoprs]-|sk[-_]|rk_live_|hf_|npm_|AIza)[A-Za-z0-9_-]{16,}", 0),
    ("address", r"[a-z][a-z0-9+.-]{1,20}://[^\s:/@]{1,100}:([^\s:/@]{6,100})@", 1),
    ("private", r"-----BEGIN [A-Z ]{0,30}PRIVATE KEY-----[A-Za-z0-9+/=\s]+", 0),
    ("mixed", r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}", 0),
]
BASE = 3
#: A live value has at most this many owners.
OWNERS = 2
#: A random-looking value has at least this many different characters.
VARIETY = 8
#: At most this many values are broadcast.
FREQUENT = 1 << 16


def _found(text: Column, kind: int) -> Column:
    """Matches of one kind in order: text before each since the last one, length, hash of the value, and its looks."""
    _, pattern, group = KINDS[kind]
    value = (lambda m: F.regexp_extract(m, pattern, group)) if group else (lambda m: m)
    pairs = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match"))
    rows = F.transform(pairs, lambda p, i: F.struct(
        F.lit(kind).alias("kind"), i.alias("place"), F.length(p["gap"]).alias("gap"), F.length(p["match"]).alias("size"),
        F.sha2(value(p["match"]), 256).alias("value"), _reported(kind, value(p["match"])).alias("reported")))
    # After the last match follows the rest of the text.
    return F.filter(rows, lambda r: r["size"].isNotNull())


def _reported(kind: int, value: Column) -> Column:
    name = KINDS[kind][0]
    if name == "assign":
        return F.length(value) >= 6
    if kind < BASE:
        return F.lit(True)
    varied = F.size(F.array_distinct(F.split(value, ""))) > VARIETY
    # Long words and paths are no keys; keys mix digits with letters throughout.
    return varied & F.regexp_like(value, F.lit(r"[0-9].*[A-Za-z].*[0-9].*[A-Za-z]")) if name == "mixed" else varied


def candidates(docs: DataFrame, owner: Column, repository: Column) -> DataFrame:
    """One row per document: ``row``, ``doc_id``, ``owner``, ``repository``, and the array ``found`` of matches of all kinds."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return docs.select("doc_id", owner.alias("owner"), repository.alias("repository"),
                       F.concat(*[_found(text, k) for k in range(len(KINDS))]).alias("found")).withColumn("row", F.monotonically_increasing_id())


def ownership(found: DataFrame) -> DataFrame:
    """Repositories and owners of each ``value``; every step adds up partial counts first."""
    return (found.groupBy("value", "owner", "repository").agg(F.count(F.lit(1)).alias("n"))
            .groupBy("value", "owner").agg(F.count(F.lit(1)).alias("repositories"), F.sum("n").alias("n"))
            .groupBy("value").agg(F.sum("repositories").alias("repositories"), F.count(F.lit(1)).alias("owners"), F.sum("n").alias("n")))


def spans(rows: DataFrame) -> DataFrame:
    """Every reported span of :func:`candidates`, which must be stored: ``row``, ``kind`` (place in ``KINDS``), ``start``, ``end``, ``live``.

    Positions count characters from 0, the end not included.
    """
    each = rows.select("row", "owner", "repository", F.inline("found"))
    before = Window.partitionBy("row", "kind").orderBy("place")
    end = F.sum(F.col("gap") + F.col("size")).over(before)
    placed = staged(each.withColumn("end", end).withColumn("start", F.col("end") - F.col("size")).filter("reported")
                    .select("row", "owner", "repository", "kind", "start", "end", "value"))
    total = placed.count()
    owners = staged(ownership(placed))
    often = F.col("n") * FREQUENT >= total
    frequent = F.broadcast(owners.filter(often))
    marked = (placed.join(frequent, "value").unionByName(
        placed.join(frequent.select("value"), "value", "left_anti").join(owners.filter(~often), "value")))
    base = F.col("kind") < BASE
    # A wider span inside a base one says nothing new.
    covered = F.max(F.when(base, F.col("end"))).over(Window.partitionBy("row").orderBy("start", "kind"))
    return (marked.select("row", "kind", "start", "end", (F.col("owners") <= OWNERS).alias("live")).withColumn("covered", covered)
            .filter(base | F.col("live") & (F.coalesce("covered", F.lit(0)) < F.col("end"))).drop("covered"))


def listed(found: Column) -> Column:
    """Spans as text: ``kind:start:end`` by start and kind, joined by commas."""
    names = F.array(*[F.lit(k) for k, *_ in KINDS])
    return F.array_join(F.transform(F.array_sort(found), lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def scan(docs: DataFrame, owner: Column, repository: Column) -> DataFrame:
    """Credentials of every document.

    Returns ``doc_id``, the counts ``n_assign``, ``n_access`` and ``n_hex``,
    ``base`` and ``spans`` (the base spans, and all spans, as :func:`listed` writes
    them), and ``n_live`` and ``n_copied``: spans whose value few or many owners hold.

    A null text is empty; a null owner or repository counts as one of its own;
    repeated rows each get their result; other columns are ignored.
    """
    rows = staged(candidates(docs, owner, repository))
    span, base = F.struct("start", "kind", "end"), F.col("kind") < BASE
    of_row = spans(rows).groupBy("row").agg(
        *[F.count_if(F.col("kind") == k).alias(f"n_{KINDS[k][0]}") for k in range(BASE)],
        F.collect_list(F.when(base, span)).alias("base"), F.collect_list(span).alias("spans"),
        F.count_if("live").alias("n_live"), F.count_if(~F.col("live")).alias("n_copied"))
    counts = [f"n_{KINDS[k][0]}" for k in range(BASE)]
    return rows.join(of_row, "row", "left").select(
        "doc_id", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts],
        *[F.coalesce(listed(F.col(c)), F.lit("")).alias(c) for c in ("base", "spans")],
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_live", "n_copied")])


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Credentials in ``documents``: a source stands for an owner, each of its documents for a repository."""
    found = scan(table(spark, root, "documents"), F.col("source"), F.col("doc_id"))
    return found.select("doc_id", "n_assign", "n_access", "n_hex", F.sha2("base", 256).alias("base_sha256"), "spans", "n_live", "n_copied")
