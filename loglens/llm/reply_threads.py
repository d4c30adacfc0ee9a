"""Conversations rebuilt from messages that quote each other.

Lines that begin with ``>`` quote another message, more deeply with every further
``>``.  Quoted passages are hashed and joined to the latest earlier message of the
same thread with that passage, or line by line if none has it, and the message that
most of the shallowest quoted lines lead to is the one replied to.  The result lists
each message without its quotes, under the first message of its conversation and
with its distance from it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loglens.llm.staging import staged, text_or_empty
from loglens.storage import cut_lineage

_QUOTE = r"^\s*((?:>\s?)+)"


def passages(messages: DataFrame) -> DataFrame:
    """Unbroken runs of lines quoted equally deep: thread, message_id, level, lines, hash.

    ``level`` is 0 for a message's own text, ``lines`` holds a hash of every line and
    ``hash`` is that of the whole passage.  Case, punctuation and spacing do not
    matter; lines without letters or digits are left out.
    """

    def line(raw: Column) -> Column:
        level = F.length(F.regexp_replace(F.regexp_extract(raw, _QUOTE, 1), r"\s", ""))
        plain = F.trim(F.regexp_replace(F.lower(F.regexp_replace(raw, _QUOTE, "")), r"[^\p{L}\p{N}]+", " "))
        return F.struct(level.alias("level"), F.when(plain != "", F.xxhash64(plain)).alias("hash"))

    split = messages.select("thread", "message_id", F.transform(F.split(text_or_empty(), "\n", -1), line).alias("all"))
    lines = split.select("thread", "message_id", F.filter("all", lambda x: x["hash"].isNotNull()).alias("all"))
    is_start = lambda x, i: (i == 0) | (F.get("all", i - 1)["level"] != x["level"])
    starts = F.filter(F.transform("all", lambda x, i: F.when(is_start(x, i), i)), lambda at: at.isNotNull())
    run = lambda at, i: F.slice("all", at + 1, F.coalesce(F.get("starts", i + 1), F.size("all")) - at)
    runs = lines.withColumn("starts", starts).select(
        "thread", "message_id", F.explode(F.transform("starts", run)).alias("run")
    )
    return runs.select(
        "thread", "message_id", F.get("run", F.lit(0))["level"].alias("level"), F.col("run.hash").alias("lines"),
        F.xxhash64("run.hash").alias("hash"),
    )


def _with_holders(quoted: DataFrame, own: DataFrame) -> DataFrame:
    """``quoted`` with the first and the latest earlier message of the thread whose own text has the hash."""
    holders = own.select("thread", "message_id", "hash", F.col("message_id").alias("holder"))
    earlier = Window.partitionBy("thread", "hash").orderBy("message_id").rangeBetween(Window.unboundedPreceding, -1)
    return (
        quoted.unionByName(holders, allowMissingColumns=True)
        .select("*", F.min("holder").over(earlier).alias("first"), F.max("holder").over(earlier).alias("latest"))
        .filter("holder is null")
        .drop("holder")
    )


def reply_links(found: DataFrame) -> DataFrame:
    """The message each message replies to: thread, message_id, reply_to.

    Only earlier messages (smaller message_id) of the same thread count.  A quoted
    passage leads to the latest message with just this passage.  Only where there is
    none, as in shortened quotes, its lines are looked up one by one; those that a
    single message has written tell more than greetings and signatures that many share.
    Where the originals of the shallowest quotes are missing, deeper ones decide; among
    several originals the one with most quoted lines wins, then the latest.
    """
    known = found.filter("message_id is not null")
    own = known.filter("level = 0")
    quoted = staged(_with_holders(known.filter("level > 0"), own), "quotes")
    whole = quoted.filter("latest is not null").withColumn("n", F.size("lines")).withColumn("sure", F.col("n"))

    unmatched = quoted.filter("latest is null").drop("first", "latest")
    threads = unmatched.select(F.col("thread").alias("t")).distinct()
    candidates = own.join(threads, own.thread.eqNullSafe(threads.t), "left_semi")
    by_line = _with_holders(
        unmatched.withColumn("hash", F.explode("lines")), candidates.withColumn("hash", F.explode("lines"))
    ).filter("latest is not null")
    single = by_line.withColumn("n", F.lit(1)).withColumn("sure", (F.col("first") == F.col("latest")).cast("int"))

    votes = whole.unionByName(single).groupBy("thread", "message_id", "level", "latest").agg(
        F.sum("sure").alias("sure"), F.sum("n").alias("n")
    )
    best = F.min(F.struct("level", -F.col("sure"), -F.col("n"), (-F.col("latest")).alias("original")))
    return votes.groupBy("thread", "message_id").agg(best.alias("best")).select(
        "thread", "message_id", (-F.col("best.original")).alias("reply_to")
    )


def conversation_starts(replies: DataFrame) -> DataFrame:
    """Follow replies to their first message: thread, message_id, start, depth.

    ``replies(thread, message_id, reply_to)`` leads from larger to smaller ids within
    a thread.  Every round doubles the distance covered, so a conversation of n replies
    takes log n rounds.  Messages that have arrived are set aside, and a round reads
    only threads that still hold others: one long thread does not keep all rows busy.
    """
    under_way = cut_lineage(
        replies.select("thread", "message_id", F.col("reply_to").alias("start"), F.lit(1).cast("long").alias("depth"))
    )
    known, arrived = under_way, []
    settled = under_way.limit(0)
    while True:
        further = known.select(
            F.col("thread").alias("t"), F.col("message_id").alias("m"), F.col("start").alias("s"), F.col("depth").alias("d")
        )
        moved = cut_lineage(
            under_way.join(further, under_way.thread.eqNullSafe(further.t) & (under_way.start == further.m), "left").select(
                "thread", "message_id", F.coalesce("s", "start").alias("start"),
                (F.col("depth") + F.coalesce("d", F.lit(0))).alias("depth"), F.col("m").isNull().alias("at_start"),
            )
        )
        at_start = moved.filter("at_start").drop("at_start")
        arrived.append(at_start)
        under_way = moved.filter("not at_start").drop("at_start")
        if under_way.isEmpty():
            return reduce(DataFrame.unionByName, arrived).select("thread", "message_id", "start", "depth")
        open_threads = under_way.select(F.col("thread").alias("t")).distinct()
        settled = settled.unionByName(at_start)
        settled = cut_lineage(settled.join(open_threads, settled.thread.eqNullSafe(open_threads.t), "left_semi"))
        known = under_way.unionByName(settled)


def reply_ordered_conversations(messages: DataFrame) -> DataFrame:
    """Every message in its conversation, without quotes.

    ``messages(thread, message_id, role, text)``: ids ascend with time and are unique in
    their thread; messages without a thread share one.  Returns thread, conversation
    (message_id that starts it), depth (replies since then), message_id, reply_to, role,
    text and chat, the text between role markers.  Ordering by thread, conversation,
    depth and message_id puts replies after what they answer.  Other columns are ignored.
    Messages that quote nothing known start a conversation; a null role reads as
    ``user``, and rows without message_id are conversations of their own.
    """
    messages = messages.select(
        "thread", F.col("message_id").cast("long").alias("message_id"), "role", text_or_empty().alias("text")
    )
    links = staged(reply_links(staged(passages(messages), "passages")), "replies")
    starts = conversation_starts(links).withColumnsRenamed({"thread": "t", "message_id": "id"})
    parents = links.select(F.col("thread").alias("of"), F.col("message_id").alias("own"), "reply_to")
    placed = messages.join(starts, messages.thread.eqNullSafe(starts.t) & (messages.message_id == starts.id), "left").join(
        parents, messages.thread.eqNullSafe(parents.of) & (messages.message_id == parents.own), "left"
    )
    own = F.filter(F.split("text", "\n", -1), lambda line: ~line.rlike(_QUOTE))
    text = F.btrim(F.array_join(own, "\n"), F.lit(" \t\r\n"))
    role = F.coalesce("role", F.lit("user"))
    return placed.select(
        "thread",
        F.coalesce("start", "message_id").alias("conversation"),
        F.coalesce("depth", F.lit(0).cast("long")).alias("depth"),
        "message_id",
        "reply_to",
        role.alias("role"),
        text.alias("text"),
    ).withColumn("chat", F.concat(F.lit("<|"), "role", F.lit("|>\n"), "text", F.lit("\n")))
