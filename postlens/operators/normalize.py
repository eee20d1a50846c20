"""Parsing raw records into posts, and reshaping posts to and from documents.

Three post sources meet here:

* live messages (camelCase JSON from the topic),
* archived lines (snake_case JSON from minute files),
* stored documents (the collections' own layout, tags packed as ``#a#b``).

Each parser keeps the record key next to the parsed fields so a reject can
be traced back to its record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, StructField, StructType

from postlens.functions.text import pack_tags, unpack_tags
from postlens.schemas import ARCHIVE_LINE_JSON, LIVE_MESSAGE_JSON

# Stored default of a missing author location (the ingest's own spelling).
UNKNOWN_LOCATION = "Unkown"

MALFORMED = "malformed"
MISSING_FIELDS = "missing_fields"


def _entity_tags(entity_list) -> F.Column:
    """Texts of a hashtag entity list, order kept; entries without a text are left out."""
    texts = F.transform(F.coalesce(entity_list, F.array().cast("array<string>")),
                        lambda e: F.get_json_object(e, "$.text"))
    return F.filter(texts, lambda t: t.isNotNull() & (t != ""))


def parse_object(df: DataFrame, text: str, schema: StructType, name: str) -> DataFrame:
    """Add the fields of a JSON object as column ``name``, null unless the text is one object and nothing else.

    The record parser stops at the end of the first value. So the text is
    parsed as the first entry of a list that a marker ends: whatever follows
    the object keeps the marker from being the second and last entry. Single
    quotes and raw control characters are refused; repeated keys are not.
    """
    marked = ArrayType(StructType([*schema.fields, StructField("_end", BooleanType())]))
    listed = F.from_json(F.concat(F.lit("["), F.col(text), F.lit(',{"_end":true}]')), marked, {"allowSingleQuotes": "false"})
    alone = (F.size("_listed") == 2) & F.get("_listed", F.lit(1))["_end"]
    return df.withColumn("_listed", listed).withColumn(name, F.when(alone, F.get("_listed", F.lit(0)))).drop("_listed")


# ---------------------------------------------------------------- live messages

def parse_live(messages: DataFrame, value_col: str = "value") -> DataFrame:
    """Add ``msg``, the parsed live message, and ``is_post``.

    A record yields a live post when its value parses as a JSON object with
    an integer ``id`` and a ``user`` object.
    """
    parsed = parse_object(messages, value_col, LIVE_MESSAGE_JSON, "msg")
    return parsed.withColumn("is_post", F.col("msg.id").isNotNull() & F.col("msg.user").isNotNull())


def live_posts(messages: DataFrame) -> DataFrame:
    """Flat live posts from records, one per record that yields a post (see ``flat_live_posts``)."""
    return flat_live_posts(parse_live(messages).drop("value"))


def flat_live_posts(parsed: DataFrame) -> DataFrame:
    """Flat live posts from parsed records; the record's other columns stay in front.

    Defaults: missing text, name and screen name are ``""``, a missing
    location is ``"Unkown"``, missing counts are 0. ``retweet_count`` is the
    retweeted original's count, 0 for an original post; the message's own
    count is never used.
    """
    keep = [c for c in parsed.columns if c not in ("msg", "is_post")]
    parsed = parsed.where("is_post")
    m = F.col("msg")
    retweets = F.when(m["retweetedStatus"].isNotNull(),
                      F.coalesce(m["retweetedStatus"]["retweetCount"], F.lit(0))).otherwise(F.lit(0))
    return parsed.select(
        *keep,
        m["id"].alias("id"),
        F.coalesce(m["text"], F.lit("")).alias("text"),
        _entity_tags(m["entities"]["hashTags"]).alias("hashtags"),
        F.coalesce(m["languageCode"], F.lit("")).alias("lang"),
        retweets.cast("int").alias("retweet_count"),
        F.coalesce(m["favoriteCount"], F.lit(0)).cast("int").alias("favorite_count"),
        m["user"]["id"].alias("user_id"),
        F.coalesce(m["user"]["name"], F.lit("")).alias("user_name"),
        F.coalesce(m["user"]["screenName"], F.lit("")).alias("screen_name"),
        F.coalesce(m["user"]["location"], F.lit(UNKNOWN_LOCATION)).alias("location"),
        F.coalesce(m["user"]["followersCount"], F.lit(0)).cast("int").alias("followers_count"),
    )


def message_rejects(messages: DataFrame) -> DataFrame:
    """Records that yield no post, with a reason.

    ``malformed``: null, empty or not a JSON object. ``missing_fields``: an
    object without an integer id or a user object.
    """
    parsed = parse_live(messages).where(~F.col("is_post"))
    reason = F.when(F.col("msg").isNotNull(), F.lit(MISSING_FIELDS)).otherwise(F.lit(MALFORMED))
    return parsed.select("msg_partition", "msg_offset", "arrival_ts",
                         reason.alias("reason"), "value")


def filter_language(posts: DataFrame, lang: str = "en", column: str = "lang") -> DataFrame:
    """Posts whose language code equals ``lang`` exactly (no case folding)."""
    return posts.where(F.col(column) == F.lit(lang))


# ---------------------------------------------------------------- documents

def to_documents(posts: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Flat posts -> stored document layout (tags packed, author nested)."""
    user = F.struct(
        F.col("user_id").alias("_id"),
        F.col("user_name").alias("name"),
        F.col("followers_count").cast("string").alias("followersCount"),
        F.col("location").alias("location"),
        F.col("screen_name").alias("screenName"),
    )
    return posts.select(
        *(keep or []),
        F.col("id").alias("_id"),
        F.col("text"),
        pack_tags("hashtags").alias("hashtag"),
        F.col("lang"),
        F.col("retweet_count").alias("retweetCount"),
        F.col("favorite_count").alias("favouriteCount"),
        user.alias("user"),
    )


def followers_from_text(c) -> F.Column:
    """Follower count kept as text -> int: spaces trimmed, fraction dropped, else 0."""
    as_decimal = F.regexp_replace(F.trim(c), r"\.\d*$", "").try_cast("decimal(38,6)")
    return F.coalesce(as_decimal.try_cast("int"), F.lit(0))


def drop_userless(docs: DataFrame) -> DataFrame:
    """Documents with an author (``user`` and ``user._id`` present)."""
    return docs.where(F.col("user").isNotNull() & F.col("user._id").isNotNull())


def from_documents(docs: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Stored documents -> flat posts; documents without an author are dropped.

    A missing location reads as ``""`` ("Unkown" stays as stored), missing
    strings as ``""``, missing counts as 0; the follower count is parsed
    from its text form. ``columns`` selects a subset of the post columns so
    the scan reads only what the caller needs.
    """
    exprs = {
        "id": F.col("_id"),
        "text": F.coalesce(F.col("text"), F.lit("")),
        "hashtags": unpack_tags("hashtag"),
        "lang": F.coalesce(F.col("lang"), F.lit("")),
        "retweet_count": F.coalesce(F.col("retweetCount"), F.lit(0)).cast("int"),
        "favorite_count": F.coalesce(F.col("favouriteCount"), F.lit(0)).cast("int"),
        "user_id": F.col("user._id"),
        "user_name": F.coalesce(F.col("user.name"), F.lit("")),
        "screen_name": F.coalesce(F.col("user.screenName"), F.lit("")),
        "location": F.coalesce(F.col("user.location"), F.lit("")),
        "followers_count": followers_from_text(F.col("user.followersCount")),
    }
    wanted = columns or list(exprs)
    return drop_userless(docs).select(*[exprs[c].alias(c) for c in wanted])


# ---------------------------------------------------------------- archive lines

def parse_archive(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Add ``rec``, the parsed archive line, and ``is_post``.

    A line yields a post when it is a JSON object with an integer id, a
    non-null text, a user object with an integer id and a hashtag list.
    """
    ok = (F.col("rec.id").isNotNull() & F.col("rec.text").isNotNull()
          & F.col("rec.user").isNotNull() & F.col("rec.user.id").isNotNull()
          & F.col("rec.entities.hashtags").isNotNull())
    return parse_object(lines, line_col, ARCHIVE_LINE_JSON, "rec").withColumn("is_post", ok)


def archive_posts(lines: DataFrame) -> DataFrame:
    """Flat posts from archive lines, one per line that yields a post (see ``flat_archive_posts``)."""
    return flat_archive_posts(parse_archive(lines).drop("line"))


def flat_archive_posts(parsed: DataFrame) -> DataFrame:
    """Flat posts from parsed archive lines; the line's other columns stay in front.

    Archive posts carry language ``"N/D"`` and zero counts whatever the
    line says; a missing location is ``"Unkown"``, a missing follower count
    0, and 64-bit user ids are kept.
    """
    keep = [c for c in parsed.columns if c not in ("rec", "is_post")]
    r = F.col("rec")
    return parsed.where("is_post").select(
        *keep,
        r["id"].alias("id"),
        r["text"].alias("text"),
        _entity_tags(r["entities"]["hashtags"]).alias("hashtags"),
        F.lit("N/D").alias("lang"),
        F.lit(0).alias("retweet_count"),
        F.lit(0).alias("favorite_count"),
        r["user"]["id"].alias("user_id"),
        F.coalesce(r["user"]["name"], F.lit("")).alias("user_name"),
        F.coalesce(r["user"]["screen_name"], F.lit("")).alias("screen_name"),
        F.coalesce(r["user"]["location"], F.lit(UNKNOWN_LOCATION)).alias("location"),
        F.coalesce(r["user"]["followers_count"], F.lit(0)).cast("int").alias("followers_count"),
    )


def archive_rejects(lines: DataFrame) -> DataFrame:
    """Archive lines that yield no post, with a reason (see ``message_rejects``)."""
    parsed = parse_archive(lines).where(~F.col("is_post"))
    reason = F.when(F.col("rec").isNotNull(), F.lit(MISSING_FIELDS)).otherwise(F.lit(MALFORMED))
    return parsed.select("file_path", "line_no", reason.alias("reason"), "line")


__all__ = [
    "MALFORMED", "MISSING_FIELDS", "UNKNOWN_LOCATION", "archive_posts", "archive_rejects",
    "drop_userless", "filter_language", "followers_from_text", "from_documents", "live_posts",
    "flat_archive_posts", "flat_live_posts", "message_rejects", "parse_archive", "parse_live", "parse_object", "to_documents",
]
