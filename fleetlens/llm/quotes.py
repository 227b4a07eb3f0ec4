"""Conversations in reply order, from messages that quote earlier ones.

Quoted lines are marked by ``>`` once for each level.  Their normalised text is
hashed and looked up among the lines that earlier messages of the conversation
wrote themselves; the message that most of the outermost quotes come from is
the one replied to.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.llm.common import written

_MARKS = r"^(?:\s*>)+"
#: A line that announces a quotation, such as "On Monday Kim wrote:".
_ANNOUNCEMENT = r"(?i)^\s*on .+ wrote:\s*$"


def _said(line: Column) -> Column:
    """A line's text without quote marks, in lower case with single spaces."""
    return F.lower(F.trim(F.regexp_replace(F.regexp_replace(line, _MARKS, ""), r"\s+", " ")))


def message_lines(messages: DataFrame) -> DataFrame:
    """``(conv_id, turn, level, chars, passage)`` for every line with text:
    level 0 for a message's own lines, 1 for what it quotes, 2 for quotes in
    the quote; ``passage`` is the hash of the text in lower case with single spaces."""
    line = F.col("line")
    return (
        messages.where("conv_id IS NOT NULL AND turn IS NOT NULL")
        .select("conv_id", "turn", F.explode(F.split("text", "\n")).alias("line"))
        .select(
            "conv_id",
            "turn",
            F.length(F.regexp_replace(F.regexp_extract(line, _MARKS, 0), r"\s", "")).alias("level"),
            _said(line).alias("said"),
        )
        .where("said <> ''")
        .select("conv_id", "turn", "level", F.length("said").alias("chars"), F.xxhash64("said").alias("passage"))
    )


def quote_links(messages: DataFrame) -> DataFrame:
    """``(conv_id, turn, reply_to, n_quoted, n_linked, linked)`` for messages with
    quotes: the earlier turn replied to, or null if no quoted line is found in
    any, the number of quoted lines, how many of them were found, and the hashes
    of those.

    A line that several earlier messages wrote belongs to the latest.  Of
    several quoted messages the one with most quoted characters at the
    outermost level counts, then the latest.
    """
    lines = message_lines(messages)
    # rows of one passage in order of turns: the latest own line before a quote, without pairing them
    earlier = (
        Window.partitionBy("conv_id", "passage").orderBy("turn").rangeBetween(Window.unboundedPreceding, -1)
    )
    source = F.max(F.when(F.col("level") == 0, F.col("turn"))).over(earlier)
    quoted = lines.withColumn("source", source).where("level > 0")
    by_source = quoted.groupBy("conv_id", "turn", "level", "source").agg(
        F.sum("chars").alias("chars"), F.count("*").alias("n"), F.collect_set("passage").alias("passages")
    )
    found = F.collect_list(F.when(F.col("source").isNotNull(), F.col("passages")))
    best = F.max(
        F.when(F.col("source").isNotNull(), F.struct(-F.col("level"), F.col("chars"), F.col("source").alias("source")))
    )
    return by_source.groupBy("conv_id", "turn").agg(
        best["source"].alias("reply_to"),
        F.sum("n").alias("n_quoted"),
        F.coalesce(F.sum(F.when(F.col("source").isNotNull(), F.col("n"))), F.lit(0)).alias("n_linked"),
        F.flatten(found).alias("linked"),
    )


def reply_chains(links: DataFrame) -> DataFrame:
    """``(conv_id, turn, thread, depth)`` for messages that reply to another:
    the turn that began their chain of replies and the number of replies since.
    Each step doubles the distance looked back and goes on only with messages
    that have not come to the beginning, so that a few long chains cost little."""
    moving = written(
        links.where("reply_to IS NOT NULL").select(
            "conv_id", "turn", F.col("reply_to").alias("thread"), F.lit(1).alias("depth"), F.lit(False).alias("done")
        ),
        "chains",
    )
    finished = moving.where("done")
    while not moving.isEmpty():
        above = moving.union(finished).select(
            "conv_id",
            F.col("turn").alias("thread"),
            F.col("thread").alias("up"),
            F.col("depth").alias("more"),
            F.col("done").alias("top"),
        )
        stepped = written(
            moving.join(above, ["conv_id", "thread"], "left").select(
                "conv_id",
                "turn",
                F.coalesce("up", "thread").alias("thread"),
                (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"),
                F.coalesce("top", F.lit(True)).alias("done"),
            ),
            "chains",
        )
        finished, moving = finished.union(stepped.where("done")), stepped.where("NOT done")
    return finished.drop("done")


def link_quotes(messages: DataFrame) -> DataFrame:
    """One row per message of ``messages(conv_id, turn, role, text)`` with its
    text freed of quotes and its place among the replies.

    ``reply_to`` is the turn it answers by its quotes, ``thread`` the turn that
    began the chain and ``depth`` its number of replies; sorted by ``conv_id,
    thread, turn`` every message follows the one it answers.  Messages without
    linked quotes, and those without conv_id or turn, begin threads of their
    own.  Only quoted lines that were found in earlier messages are taken out,
    with the announcements of these quotes: other lines that begin with ``>``
    are the message's own.  A null text gives null content; repeated rows are kept.
    """

    def taken_over(line: Column) -> Column:
        text = _said(line)
        quote = line.rlike(_MARKS) & ((text == "") | F.array_contains("linked", F.xxhash64(text)))
        return quote | line.rlike(_ANNOUNCEMENT)

    lines = F.split("text", "\n")
    own = F.when(F.col("n_linked") > 0, F.filter(lines, lambda line: ~taken_over(line))).otherwise(lines)
    links = written(quote_links(messages), "quote-links")
    return (
        messages.select("conv_id", "turn", "role", "text")
        .join(links, ["conv_id", "turn"], "left")
        .withColumn("content", F.trim(F.array_join(own, "\n")))
        .join(reply_chains(links), ["conv_id", "turn"], "left")
        .select(
            "conv_id",
            "turn",
            "role",
            "content",
            "reply_to",
            F.coalesce("thread", "turn").alias("thread"),
            F.coalesce("depth", F.lit(0)).alias("depth"),
            F.coalesce("n_quoted", F.lit(0)).alias("n_quoted"),
            F.coalesce("n_linked", F.lit(0)).alias("n_linked"),
        )
    )
