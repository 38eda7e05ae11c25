"""Declared schemas of every table the jobs read or write."""

from pyspark.sql import types as T

_STATUS_FIELDS = [
    T.StructField("status_id", T.LongType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("text", T.StringType()),
    T.StructField("hashtags", T.ArrayType(T.StringType())),
    T.StructField("user_name", T.StringType()),
    T.StructField("favorite_count", T.IntegerType()),
    T.StructField("retweet_count", T.IntegerType()),
    T.StructField("is_favorited", T.BooleanType()),
    T.StructField("is_retweeted", T.BooleanType()),
]

STATUS_FIELDS = [f.name for f in _STATUS_FIELDS]

RETWEETED_STATUS = T.StructType(list(_STATUS_FIELDS))

STATUSES = T.StructType(list(_STATUS_FIELDS) + [
    T.StructField("retweeted_status", RETWEETED_STATUS)])

STATUS_MESSAGES = T.StructType([
    T.StructField("msg_offset", T.LongType()),
    T.StructField("arrived_at", T.TimestampType()),
    T.StructField("payload", T.StringType()),
])

COUNTRY_KEYWORDS = T.StructType([
    T.StructField("country", T.StringType()),
    T.StructField("keyword", T.StringType()),
])

TWEET_STORE = T.StructType([
    T.StructField("doc_id", T.StringType()),
    T.StructField("status_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("favorite_count", T.IntegerType()),
    T.StructField("favorite_count_lambda", T.IntegerType()),
    T.StructField("countries", T.ArrayType(T.StringType())),
])

TWEET_FIELDS = [f.name for f in TWEET_STORE.fields]

FAVORITE_SNAPSHOT = T.StructType([
    T.StructField("status_id", T.LongType()),
    T.StructField("favorite_count", T.IntegerType()),
])

REPORT_DATA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("country", T.StringType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("count", T.LongType()),
    T.StructField("granularity", T.StringType()),
])

REPORT_FIELDS = [f.name for f in REPORT_DATA.fields]

VOTE_POSTS = T.StructType([
    T.StructField("post_id", T.LongType()),
    T.StructField("posted_at", T.TimestampType()),
    T.StructField("votes", T.ArrayType(T.StructType([
        T.StructField("country", T.StringType()),
        T.StructField("count", T.LongType()),
    ]))),
])

TABLES = {
    "statuses": STATUSES,
    "status_messages": STATUS_MESSAGES,
    "country_keywords": COUNTRY_KEYWORDS,
    "tweet_store": TWEET_STORE,
    "favorite_snapshot": FAVORITE_SNAPSHOT,
    "report_data": REPORT_DATA,
    "vote_posts": VOTE_POSTS,
}

# Granularity labels of the vote table: raw rows, hourly and daily rollups.
RAW = "MILLISECOND"
HOUR = "HOUR"
DAY = "DAY"
GRANULARITIES = (RAW, HOUR, DAY)
