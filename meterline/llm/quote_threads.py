"""Conversations rebuilt from the quotations in their messages.

Replies quote what they answer behind ``>`` marks, one mark per level. The lines of
a level are its passage; passages are normalised, hashed and joined to the messages
that wrote them. The links form reply trees, which are the conversations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterline.llm.storage import stored

_MARKS = r"^(?:[ \t]*>)+"


def _passages(messages: DataFrame) -> DataFrame:
    """Quote level and normalised text of the lines of every message, without
    empty ones, and the hash of all lines of each level, the message's own first."""
    def parse(raw):
        marks = F.regexp_extract(raw, _MARKS, 0)
        plain = F.trim(F.regexp_replace(F.lower(F.regexp_replace(raw, _MARKS, "")), r"\s+", " "))
        return F.struct((F.length(marks) - F.length(F.replace(marks, F.lit(">"), F.lit("")))).alias("level"),
                        plain.alias("plain"))

    lines = F.filter(F.transform(F.split("text", "\r?\n"), parse), lambda line: line["plain"] != "")
    deepest = F.array_max(F.transform("lines", lambda line: line["level"]))
    of_level = lambda level: F.array_join(F.transform(
        F.filter("lines", lambda line: line["level"] == level), lambda line: line["plain"]), "\n")
    return (messages.where("text is not null").select("message_id", lines.alias("lines")).where("size(lines) > 0")
            .withColumn("passages", F.transform(F.sequence(F.lit(0), deepest), lambda level: F.xxhash64(of_level(level)))))


def _latest_earlier(written: DataFrame, asked: DataFrame) -> DataFrame:
    """Add ``parent_id`` to ``asked`` (message_id, key, ...): the latest message
    before it that wrote the key. Rows without one are left out.

    Writers and askers of a key are merged in order. Range partitions cut a common
    passage into blocks, and each block takes up where those before it ended.
    """
    rows = written.select("key", "message_id", F.lit(True).alias("writes")).unionByName(
        asked.withColumn("writes", F.lit(False)), allowMissingColumns=True)
    # A message that writes what it quotes is no parent of itself.
    order = ["message_id", "writes"]
    rows = stored(rows.repartitionByRange("key", *order).withColumn("block", F.spark_partition_id()), "quote-keys")
    writer = F.when(F.col("writes"), F.col("message_id"))
    ends = rows.groupBy("key", "block").agg(F.max(writer).alias("last"))
    before = Window.partitionBy("key").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    ends = ends.select("key", "block", F.max("last").over(before).alias("carried"))
    within = Window.partitionBy("key", "block").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    found = rows.withColumn("near", F.max(writer).over(within)).where("not writes").join(ends, ["key", "block"])
    return (found.withColumn("parent_id", F.coalesce("near", "carried")).where("parent_id is not null")
            .select(*asked.columns, "parent_id"))


def link_replies(messages: DataFrame) -> DataFrame:
    """(message_id, parent_id) of every message that quotes an earlier one.

    The parent wrote the whole quoted passage and, if such a message exists, quoted
    in turn what is quoted below it; of several the latest before the reply is
    taken, so copied conversations and common lines keep their own replies. If no
    message wrote the passage, the next level is tried: a reply to a lost message is
    linked to what that one quoted. A message that quotes only parts of passages is
    linked by its single lines, to the message that wrote most of them.
    """
    passages = stored(_passages(messages), "quote-passages")
    key = lambda parts: F.xxhash64(F.size(parts), parts)
    levels = F.size("passages")
    written = passages.select("message_id", F.explode(F.transform(
        F.sequence(F.lit(1), levels), lambda n: key(F.slice("passages", F.lit(1), n)))).alias("key"))
    quoting = passages.where(levels > 1)
    asked = quoting.select("message_id", F.explode(F.sequence(F.lit(1), levels - 1)).alias("level"), "passages").select(
        "message_id", "level", F.inline(F.array(*(
            F.struct(F.lit(whole).alias("whole"), key(F.slice("passages", F.col("level") + 1, count)).alias("key"))
            for whole, count in ((True, levels), (False, F.lit(1)))))))
    nearest = F.max_by("parent_id", F.struct(-F.col("level"), "whole"))
    replies = stored(_latest_earlier(written, asked).groupBy("message_id").agg(nearest.alias("parent_id")), "quote-replies")

    lines = lambda rows: rows.select("message_id", F.inline("lines")).select(
        "message_id", "level", F.xxhash64("plain").alias("key"))
    parts = lines(quoting.join(replies, "message_id", "left_anti")).where("level > 0").distinct()
    own = lines(passages).where("level = 0").select("message_id", "key").distinct()
    votes = _latest_earlier(own.join(parts.select("key").distinct(), "key", "left_semi"), parts).groupBy(
        "message_id", "level", "parent_id").count()
    best = F.max_by("parent_id", F.struct(-F.col("level"), F.col("count"), F.col("parent_id")))
    return replies.unionByName(votes.groupBy("message_id").agg(best.alias("parent_id")))


def rebuild_conversations(messages: DataFrame) -> DataFrame:
    """Group messages into conversations in reply order, without quotations.

    ``messages`` has a unique integer message_id that grows with time, and
    text. Returns one row per message: (conversation_id, depth, message_id,
    parent_id, text), sorted by the first three; the conversation is named after
    its first message, depth counts replies from there, and text is what the
    message itself wrote. Null and empty texts stay as they are and start
    conversations of their own. Messages without an id are left out. Other
    columns are not read.
    """
    messages = messages.select(F.col("message_id").cast("long").alias("message_id"), "text").where("message_id is not null")
    parents = stored(link_replies(messages), "quote-links")
    # Each pass doubles the number of replies that an open link spans. A link is
    # closed once it reaches the first message; short conversations soon are.
    spans = parents.select("message_id", F.col("parent_id").alias("root"), F.lit(1).cast("long").alias("depth"),
                           F.lit(True).alias("open"))
    while not spans.where("open").isEmpty():
        further = spans.select(F.col("message_id").alias("root"), F.col("root").alias("next"), F.col("depth").alias("more"),
                               F.col("open").alias("goes_on"))
        longer = spans.where("open").join(further, "root", "left").select(
            "message_id", F.coalesce("next", "root").alias("root"), (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"),
            F.coalesce("goes_on", F.lit(False)).alias("open"))
        spans = stored(longer.unionByName(spans.where("not open")), "quote-spans")
    own = F.filter(F.split("text", "\r?\n"), lambda line: ~line.rlike(_MARKS))
    return (messages.select("message_id", F.regexp_replace(F.array_join(own, "\n"), r"\s+$", "").alias("text"))
            .join(parents, "message_id", "left").join(spans.drop("open"), "message_id", "left")
            .select(F.coalesce("root", "message_id").alias("conversation_id"), F.coalesce("depth", F.lit(0)).alias("depth"),
                    "message_id", "parent_id", "text")
            .orderBy("conversation_id", "depth", "message_id"))
