"""Conversations from messages that quote each other.

Mail and forum archives often lack reply links, but replies quote what they
answer. Lines are parsed into nested quote levels, and runs of lines of one level
into passages. A quoted passage is looked up by the hash of its normalised text
among the passages that others wrote themselves, which gives each message the one
it replies to. Only built-in column functions are used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from atelier.llm.storage import stored

QUOTE = r"^(?:[ \t]*>)+"


def passages(messages: DataFrame) -> DataFrame:
    """Every passage of ``messages(message_id, text)``: its quote ``level`` (0: own words) and the ``hash`` of its text.

    A passage ends where the level changes or at a blank line. Its text counts in
    lower case and with single spaces.
    """
    lines = messages.select("message_id", F.posexplode(F.split("text", r"\r?\n")).alias("line", "raw"))
    marks = F.regexp_extract("raw", QUOTE, 0)
    lines = lines.select("message_id", "line", F.length(F.regexp_replace(marks, "[^>]", "")).alias("level"), F.trim(F.regexp_replace(F.regexp_replace("raw", QUOTE, ""), r"\s+", " ")).alias("words"))
    order = Window.partitionBy("message_id").orderBy("line")
    kind = F.struct("level", F.col("words") == "")
    lines = lines.withColumn("new", F.coalesce(F.lag(kind).over(order) != kind, F.lit(True)).cast("int"))
    lines = lines.withColumn("run", F.sum("new").over(order)).where("words <> ''")
    text = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("line", "words"))), lambda x: x["words"]), " ")
    return lines.groupBy("message_id", "run", "level").agg(F.md5(F.lower(text)).alias("hash")).drop("run")


def replies(messages: DataFrame) -> DataFrame:
    """``(message_id, reply_to)`` for each of ``messages(message_id, mailbox, sent, text)`` that quotes an earlier one.

    A quoted passage comes from the latest message before the reply, in the same
    mailbox, that has it as its own words, so each quotation has one source,
    however common its text. The nearest quote level with a known source decides.
    Within it the source of the rarest passage wins, by the number of earlier
    messages that have it, so greetings and signatures count only between sources
    that are otherwise equal; then the later message.
    """
    found = passages(messages).distinct().join(messages.select("message_id", "mailbox", "sent").where("sent IS NOT NULL"), "message_id")
    own = F.col("level") == 0
    # Of messages sent together, those that quote come first and so don't see the others.
    before = Window.partitionBy("mailbox", "hash").orderBy("sent", own, "message_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    source = F.last(F.when(own, F.struct("sent", "message_id")), ignorenulls=True).over(before)
    quoted = found.select("message_id", "level", source.alias("source"), F.count(F.when(own, 1)).over(before).alias("owners")).where("level > 0 AND source IS NOT NULL")
    # Arrays compare item by item, so the rarest passages decide first.
    counted = quoted.groupBy("message_id", "level", "source").agg(F.sort_array(F.collect_list(-F.col("owners")), asc=False).alias("shared"))
    best = F.max(F.struct(-F.col("level"), "shared", "source.sent", F.col("source.message_id").alias("reply_to")))
    return counted.groupBy("message_id").agg(best.alias("best")).select("message_id", "best.reply_to")


def link_conversations(messages: DataFrame) -> DataFrame:
    """Order messages into conversations by what they quote, and take the quotes out.

    Takes ``messages(message_id, mailbox, sent, text)``, where ``sent`` orders the
    messages of a mailbox; other columns are ignored. Rows that repeat a
    ``message_id`` count once (the first by sending, then text). Returns
    ``message_id, conversation_id`` (the message that began it), ``depth`` (replies
    above it: ordering by it puts every message behind the one it answers),
    ``reply_to`` and ``text`` without quoted lines. A message without a known
    quotation, a null text or a null ``sent`` begins a conversation; a null text
    stays null. Messages with a null ``mailbox`` share one mailbox of their own. An
    empty table gives an empty result.
    """
    first = F.min(F.struct("sent", "text", "mailbox")).alias("m")
    texts = messages.selectExpr("message_id", "mailbox", "sent", "string(text) AS text").where("message_id IS NOT NULL")
    texts = stored(texts.groupBy("message_id").agg(first).select("message_id", "m.mailbox", "m.sent", "m.text"))
    links = stored(texts.select("message_id").join(replies(texts), "message_id", "left"))
    root = F.col("reply_to").isNull()
    above = links.select("message_id", F.coalesce("reply_to", "message_id").alias("top"), F.when(root, 0).otherwise(1).alias("depth"), root.alias("done")).checkpoint()
    while not above.where("NOT done").isEmpty():
        # Every pass doubles the steps taken; messages that have reached the beginning sit it out.
        higher = above.select(F.col("message_id").alias("top"), F.col("top").alias("next"), F.col("depth").alias("more"), F.col("done").alias("reached"))
        climbed = above.where("NOT done").join(higher, "top").select("message_id", F.col("next").alias("top"), (F.col("depth") + F.col("more")).alias("depth"), F.col("reached").alias("done"))
        above = above.where("done").union(climbed).checkpoint()
    own = F.regexp_replace(F.regexp_replace("text", r"(?m)^[ \t]*>.*(?:\r?\n|$)", ""), r"^\s+|\s+$", "")
    placed = above.select("message_id", F.col("top").alias("conversation_id"), "depth")
    return placed.join(links, "message_id").join(texts.select("message_id", own.alias("text")), "message_id")
