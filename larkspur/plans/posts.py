"""Post-stream transforms over the message log (``msg_id, msg_partition, msg_offset,
msg_ts, value``).  They accept batch or streaming DataFrames alike, except where noted.

Redelivered copies (same payload, new ``msg_id``) are kept unless a transform removes them.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larkspur.functions.posts import (MUSIC_HOST, TRACKED_TERMS, created_at_ts, is_music_link,
                                      item_link, matched_terms, music_link_posts,
                                      parse_messages, url_host, valid_posts)
from larkspur.operators.dedup import earliest_per_key

# Reasons a message is set aside, in the order they are tested.
QUARANTINE_REASONS = ("invalid_json", "notice", "no_text", "no_link")


def message_positions(messages: DataFrame) -> DataFrame:
    """Audit listing of every message: payload, partition and offset."""
    return messages.select("value", "msg_partition", "msg_offset")


def offset_audit(messages: DataFrame) -> DataFrame:
    """Per topic partition: messages, bytes of payload, first and last offset, and how many offsets
    between those two no message has.  Distinct offsets are counted by Spark over all tasks, so one
    partition may hold most of the log."""
    per_offset = messages.groupBy("msg_partition", "msg_offset").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.octet_length("value").cast("bigint")).alias("bytes"))
    span = F.max("msg_offset") - F.min("msg_offset") + 1
    return per_offset.groupBy("msg_partition").agg(
        F.sum("n").alias("n_messages"), F.coalesce(F.sum("bytes"), F.lit(0).cast("bigint")).alias("n_bytes"),
        F.min("msg_offset").alias("first_offset"), F.max("msg_offset").alias("last_offset"),
        F.coalesce(span - F.count("msg_offset"), F.lit(0).cast("bigint")).alias("n_missing"))


def post_fields(messages: DataFrame) -> DataFrame:
    """Every message with its validity and parsed post id, author, first link and link count."""
    return parse_messages(messages).select("msg_id", "is_valid", "post_id", "user_name",
                                           "first_url", "n_urls")


def posts_with_links(messages: DataFrame) -> DataFrame:
    """Valid posts whose link array has at least one entry (even one without a URL)."""
    return (valid_posts(parse_messages(messages)).where(F.col("n_urls") > 0)
            .select("msg_id", "post_id", "n_urls"))


def music_posts(messages: DataFrame, host: str = MUSIC_HOST) -> DataFrame:
    """Valid posts whose first link passes the loose music-link test."""
    return (music_link_posts(parse_messages(messages), host)
            .select("msg_id", "post_id", "user_name", "first_url"))


def music_posts_strict(messages: DataFrame, host: str = MUSIC_HOST) -> DataFrame:
    """Valid posts whose first link is an absolute URL on exactly ``host`` (any case)."""
    parsed = valid_posts(parse_messages(messages)).withColumn("host", url_host(F.col("first_url")))
    return (parsed.where(F.col("host") == F.lit(host.lower()))
            .select("msg_id", "post_id", "user_name", "first_url", "host"))


def term_tracked_posts(messages: DataFrame, terms: Iterable[str] = TRACKED_TERMS) -> DataFrame:
    """Valid posts mentioning a tracked term as a whole word in the text or any link."""
    parsed = valid_posts(parse_messages(messages))
    hits = parsed.select("msg_id", "post_id",
                         matched_terms(F.col("text"), F.col("urls"), terms).alias("matched_terms"))
    return hits.where(F.size("matched_terms") > 0)


def tracked_link_posts(messages: DataFrame, terms: Iterable[str] = TRACKED_TERMS,
                       host: str = MUSIC_HOST) -> DataFrame:
    """Parsed messages to forward: a JSON object whose first link is a music link and whose
    text or links mention a tracked term."""
    return parse_messages(messages).where(
        F.col("is_valid") & is_music_link(F.col("first_url"), host)
        & (F.size(matched_terms(F.col("text"), F.col("urls"), terms)) > 0))


def ingest_filter(messages: DataFrame, terms: Iterable[str] = TRACKED_TERMS,
                  host: str = MUSIC_HOST) -> DataFrame:
    """Raw messages to forward (:func:`tracked_link_posts`).  The payload is passed on byte for
    byte."""
    return tracked_link_posts(messages, terms, host).select("msg_id", "value")


def quarantine(messages: DataFrame) -> DataFrame:
    """Messages that are not usable posts, with the first reason that applies:
    ``invalid_json``, ``notice`` (limit/delete), ``no_text`` or ``no_link``."""
    parsed = parse_messages(messages)
    reason = (F.when(~F.col("is_valid"), F.lit("invalid_json"))
              .when(F.col("is_notice"), F.lit("notice"))
              .when(~F.col("has_text"), F.lit("no_text"))
              .when(F.col("first_url").isNull(), F.lit("no_link")))
    return (parsed.select("msg_id", "msg_ts", "value", reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def music_posts_by_time(messages: DataFrame, host: str = MUSIC_HOST) -> DataFrame:
    """Music-link posts with their posting time ``created_ts`` (rows without one dropped)
    and item link; redelivered copies kept."""
    parsed = music_link_posts(parse_messages(messages), host)
    return (parsed.select("msg_id", "msg_ts", "post_id", "user_id",
                          item_link(F.col("first_url")).alias("link"),
                          created_at_ts(F.col("created_at")).alias("created_ts"))
            .where(F.col("created_ts").isNotNull()))


# --- batch-only rankings and rollups --------------------------------------------------------

def first_delivery_posts(messages: DataFrame, host: str = MUSIC_HOST,
                         with_user: bool = False) -> DataFrame:
    """One row per post id among music-link posts: its earliest message (smallest msg_ts,
    then msg_id).  Posts without an id are left out, and ``with_user`` messages without a user id
    too, before the earliest is picked."""
    parsed = music_link_posts(parse_messages(messages), host).where(F.col("post_id").isNotNull())
    if with_user:
        parsed = parsed.where(F.col("user_id").isNotNull())
    staged = parsed.select("post_id", "msg_id", "msg_ts", "user_id", "user_name",
                           item_link(F.col("first_url")).alias("link"))
    return earliest_per_key(staged, "post_id", [F.col("msg_ts"), F.col("msg_id")],
                            ["msg_id", "msg_ts", "user_id", "user_name", "link"])


def ranked(df: DataFrame, order: list, k: int) -> DataFrame:
    """The first ``k`` rows by ``order`` with ``rank`` 1..k.  The limit runs as a per-task
    top-k plus a merge of at most k rows per task; only those k rows are ranked."""
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_linked_items(messages: DataFrame, k: int = 20, host: str = MUSIC_HOST) -> DataFrame:
    """The ``k`` item links with the most distinct posts, with their distinct users."""
    posts = first_delivery_posts(messages, host)
    per_link = posts.groupBy("link").agg(F.count(F.lit(1)).alias("n_posts"),
                                          F.countDistinct("user_id").alias("n_users"))
    out = ranked(per_link, [F.col("n_posts").desc(), F.col("link").asc()], k)
    return out.select("rank", "link", "n_posts", "n_users")


def user_link_activity(messages: DataFrame, host: str = MUSIC_HOST) -> DataFrame:
    """Per author: music-link posts, distinct item links, first and last post time."""
    posts = first_delivery_posts(messages, host, with_user=True)
    return posts.groupBy("user_id").agg(
        F.min_by("user_name", F.struct("msg_ts", "msg_id")).alias("user_name"),
        F.count(F.lit(1)).alias("n_posts"),
        F.countDistinct("link").alias("n_links"),
        F.min("msg_ts").alias("first_post_at"),
        F.max("msg_ts").alias("last_post_at"))


def first_deliveries(messages: DataFrame) -> DataFrame:
    """Per post id: its first delivery (smallest msg_ts, then msg_id) and delivery count."""
    parsed = valid_posts(parse_messages(messages)).where(F.col("post_id").isNotNull())
    return earliest_per_key(parsed.select("post_id", "msg_id", "msg_ts"), "post_id",
                            [F.col("msg_ts"), F.col("msg_id")], ["msg_id", "msg_ts"],
                            count_name="n_deliveries")


def top_links_per_hour(hour_link_counts: DataFrame, k: int = 5) -> DataFrame:
    """From ``(window_start, link, n_posts)``: the ``k`` links with most posts per hour.

    The window is partitioned by hour, so each task ranks one hour's links."""
    w = Window.partitionBy("window_start").orderBy(F.col("n_posts").desc(), F.col("link").asc())
    return (hour_link_counts.withColumn("rank", F.row_number().over(w).cast("int"))
            .where(F.col("rank") <= k).select("window_start", "rank", "link", "n_posts"))


# A post is late when it arrives more than this many seconds after posting.
LATE_AFTER_SECONDS = 3600


def late_post_share(messages: DataFrame, host: str = MUSIC_HOST) -> DataFrame:
    """Per UTC day of posting: music-link posts by their first delivery, and the share of them
    that arrived late.  Posts without an id or a readable posting time are left out."""
    parsed = music_link_posts(parse_messages(messages), host).where(F.col("post_id").isNotNull())
    first = earliest_per_key(
        parsed.select("post_id", "msg_id", "msg_ts", created_at_ts(F.col("created_at")).alias("posted")),
        "post_id", [F.col("msg_ts"), F.col("msg_id")], ["msg_ts", "posted"])
    delay = F.unix_micros("msg_ts") - F.unix_micros("posted")
    day = F.date_from_unix_date(F.floor(F.unix_seconds("posted") / 86400).cast("int"))
    return (first.where(F.col("posted").isNotNull()).groupBy(day.alias("day"))
            .agg(F.count(F.lit(1)).alias("n_posts"),
                 F.count_if(delay > LATE_AFTER_SECONDS * 1_000_000).alias("n_late"))
            .withColumn("late_share", F.col("n_late") / F.col("n_posts")))
