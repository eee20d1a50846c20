"""Explicit schemas of every input and stored shape. Nothing is inferred."""

from pyspark.sql import types as T

# Raw record of the live topic (and of its file stand-in).
MESSAGE_SCHEMA = T.StructType([
    T.StructField("msg_offset", T.LongType()),
    T.StructField("msg_partition", T.IntegerType()),
    T.StructField("arrival_ts", T.TimestampType()),
    T.StructField("value", T.StringType()),
])

_LIVE_USER = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("screenName", T.StringType()),
    T.StructField("location", T.StringType()),
    T.StructField("followersCount", T.IntegerType()),
])

_LIVE_ENTITIES = T.StructType([
    # entries are kept as text and read one by one, so that a bad one costs no other
    T.StructField("hashTags", T.ArrayType(T.StringType())),
])

# The fields of one live message that the jobs read. Field names follow the
# client library's getters; keep every mapping of them in this one place.
LIVE_MESSAGE_JSON = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("text", T.StringType()),
    T.StructField("languageCode", T.StringType()),
    T.StructField("favoriteCount", T.IntegerType()),
    T.StructField("user", _LIVE_USER),
    T.StructField("entities", _LIVE_ENTITIES),
    T.StructField("retweetedStatus", T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField("retweetCount", T.IntegerType()),
    ])),
])

# The fields of one archived line (snake_case, as the archive stores them).
ARCHIVE_LINE_JSON = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("text", T.StringType()),
    T.StructField("entities", T.StructType([
        T.StructField("hashtags", T.ArrayType(T.StringType())),
    ])),
    T.StructField("user", T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("screen_name", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("followers_count", T.IntegerType()),
    ])),
])

DOCUMENT_USER = T.StructType([
    T.StructField("_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("followersCount", T.StringType()),
    T.StructField("location", T.StringType()),
    T.StructField("screenName", T.StringType()),
])

# A stored document of the current or the archive collection.
DOCUMENT_SCHEMA = T.StructType([
    T.StructField("_id", T.LongType()),
    T.StructField("text", T.StringType()),
    T.StructField("hashtag", T.StringType()),
    T.StructField("lang", T.StringType()),
    T.StructField("retweetCount", T.IntegerType()),
    T.StructField("favouriteCount", T.IntegerType()),
    T.StructField("user", DOCUMENT_USER),
])

# The flat working shape of a post.
ARCHIVE_LINE_SCHEMA = T.StructType([
    T.StructField("file_path", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])
