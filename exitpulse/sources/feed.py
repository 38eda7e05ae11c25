"""Parsing the raw status feed into typed status rows.

Each message's payload is parsed with ``from_json`` against a declared schema
(JVM-side, no Python). A message becomes a status row only when it is a JSON
object with a well-formed ``created_at`` and an id and every present field
has its JSON type; everything else (control messages, empty, truncated or
mistyped payloads) is set aside with a reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import schemas

_HASHTAGS = T.StructType([T.StructField("hashtags", T.ArrayType(
    T.StructType([T.StructField("text", T.StringType())])))])

_CORE = [
    T.StructField("created_at", T.StringType()),
    T.StructField("id", T.LongType()),
    T.StructField("id_str", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("user", T.StructType([T.StructField("name", T.StringType())])),
    T.StructField("entities", _HASHTAGS),
    T.StructField("favorite_count", T.IntegerType()),
    T.StructField("retweet_count", T.IntegerType()),
    T.StructField("favorited", T.BooleanType()),
    T.StructField("retweeted", T.BooleanType()),
]

# Declared payload schema: the fields we read, one nested retweet level, and
# the control-message keys; unknown keys are ignored.
PAYLOAD = T.StructType(list(_CORE) + [
    T.StructField("retweeted_status", T.StructType(list(_CORE))),
    T.StructField("limit", T.StringType()),
    T.StructField("delete", T.StringType()),
    T.StructField("_corrupt_record", T.StringType()),
])

# The feed's created_at form, e.g. "Mon Oct 20 01:55:41 +0000 2025". Spark
# parses the part after the day name; the day name is checked by pattern.
CREATED_AT_RE = (r"^(Mon|Tue|Wed|Thu|Fri|Sat|Sun) "
                 r"(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) "
                 r"\d{2} \d{2}:\d{2}:\d{2} [+-]\d{4} \d{4}$")
CREATED_AT_FORMAT = "MMM dd HH:mm:ss Z yyyy"

_DIGITS = r"^-?\d{1,19}$"


def parse_created_at(s: Column) -> Column:
    ok = s.rlike(CREATED_AT_RE)
    return F.when(ok, F.try_to_timestamp(F.substring(s, 5, 64), F.lit(CREATED_AT_FORMAT)))


def _status_id(obj: Column) -> Column:
    id_str = obj.getField("id_str")
    from_str = F.when(id_str.rlike(_DIGITS), id_str.try_cast("long"))
    return F.when(id_str.isNotNull(), from_str).otherwise(obj.getField("id"))


def _status_struct(obj: Column) -> list[Column]:
    tags = obj.getField("entities").getField("hashtags")
    return [
        _status_id(obj).alias("status_id"),
        parse_created_at(obj.getField("created_at")).alias("created_at"),
        obj.getField("text").alias("text"),
        F.transform(tags, lambda h: h.getField("text")).alias("hashtags"),
        obj.getField("user").getField("name").alias("user_name"),
        obj.getField("favorite_count").alias("favorite_count"),
        obj.getField("retweet_count").alias("retweet_count"),
        obj.getField("favorited").alias("is_favorited"),
        obj.getField("retweeted").alias("is_retweeted"),
    ]


def _valid(obj: Column) -> Column:
    return (obj.isNotNull() & _status_id(obj).isNotNull()
            & parse_created_at(obj.getField("created_at")).isNotNull()
            & (obj.getField("id_str").isNull() | obj.getField("id_str").rlike(_DIGITS)))


def _well_formed(obj: Column) -> Column:
    """A nested status: its id and creation time may be absent, but not malformed."""
    created, id_str = obj.getField("created_at"), obj.getField("id_str")
    return (obj.isNotNull() & (created.isNull() | parse_created_at(created).isNotNull())
            & (id_str.isNull() | _status_id(obj).isNotNull()))


# String fields whose JSON type the declared schema cannot enforce (Spark's
# reader turns any scalar into text for a string field); checked on the
# payload parsed as a VARIANT.
STRING_PATHS = ("$.text", "$.user.name", "$.id_str", "$.retweeted_status.text", "$.retweeted_status.user.name",
                "$.retweeted_status.id_str")


HASHTAG_PATHS = ("$.entities.hashtags", "$.retweeted_status.entities.hashtags")


def _strings_typed(payload: Column) -> Column:
    def text_at(variant: Column, path: str) -> Column:
        t = F.schema_of_variant(F.try_variant_get(variant, path, "variant"))
        return t.isNull() | t.isin("STRING", "VOID")

    v = F.try_parse_json(payload)
    ok = F.lit(True)
    for path in STRING_PATHS:
        ok = ok & text_at(v, path)
    for path in HASHTAG_PATHS:
        tags = F.try_variant_get(v, path, "array<variant>")
        ok = ok & F.coalesce(F.forall(tags, lambda tag: text_at(tag, "$.text")), F.lit(True))
    return ok


def _one_value(payload: Column) -> Column:
    """Whether a payload is one JSON value with nothing after it: the reader itself stops at the first one's end."""
    return F.coalesce(F.json_array_length(F.concat(F.lit("["), payload, F.lit("]"))) == 1, F.lit(False))


def parse_messages(messages: DataFrame) -> DataFrame:
    """Parse payloads; adds ``status`` (the typed row, NULL when rejected) and ``reason``."""
    p = F.col("payload")
    j = F.from_json(p, PAYLOAD, {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt_record"})
    parsed = messages.withColumn("__j", j)
    obj = F.col("__j")
    rt = obj.getField("retweeted_status")
    has_rt = F.get_json_object(p, "$.retweeted_status").isNotNull()
    reason = (F.when(p.isNull() | ~p.rlike(r"\S"), "empty")
              .when(~p.rlike(r"\A\s*\{"), "not_an_object")
              .when(obj.getField("_corrupt_record").isNotNull(), "malformed_or_mistyped")
              .when(~_one_value(p), "text_after_object")
              .when(~_strings_typed(p), "mistyped")
              .when(obj.getField("limit").isNotNull() | obj.getField("delete").isNotNull(), "control")
              .when(obj.getField("created_at").isNull(), "missing_created_at")
              .when(parse_created_at(obj.getField("created_at")).isNull(), "bad_created_at")
              .when(~_valid(obj), "missing_id")
              .when(has_rt & ~_well_formed(rt), "bad_retweeted_status"))
    status = F.struct(*_status_struct(obj), F.when(
        rt.isNotNull(), F.struct(*_status_struct(rt))).alias("retweeted_status"))
    return parsed.withColumn("reason", reason).withColumn(
        "status", F.when(F.col("reason").isNull(), status)).drop("__j")


def accepted(parsed: DataFrame) -> DataFrame:
    """Typed status rows keyed by msg_offset."""
    return parsed.where(F.col("reason").isNull()).select(
        "msg_offset", *[F.col("status").getField(f.name).alias(f.name) for f in schemas.STATUSES.fields])


def rejected(parsed: DataFrame) -> DataFrame:
    """Quarantined messages: msg_offset, arrived_at, payload and a reason."""
    return parsed.where(F.col("reason").isNotNull()).select("msg_offset", "arrived_at", "payload", "reason")


def status_ingest(messages: DataFrame) -> DataFrame:
    return accepted(parse_messages(messages))
