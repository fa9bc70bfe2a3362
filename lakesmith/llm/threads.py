"""Rebuild conversations from messages that quote each other.

A message's quoted passages are told apart by their level of nesting, put into a
normal form and hashed, and joined to the messages whose own text they repeat. Where no
message was quoted as a whole, lines, sentences and runs of sentences are joined.
"""

from __future__ import annotations

import re
from functools import reduce
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakesmith.llm.shared import stored

#: Messages of a conversation from which on the uses of one passage are ordered in parts.
LONG_CONVERSATION = 50_000

QUOTED = re.compile(r"(?:[ \t]*>)+ ?")
SENTENCE_END = re.compile(r"(?<=[.!?…])\s+|(?<=[。！？])|\n\s*\n")


def split_quotes(text: str) -> tuple[str, list[tuple[int, str]]]:
    """A message's own text, and for each level of quoting (1: quoted directly) all that is quoted there."""
    levels: dict[int, list[str]] = {0: []}
    for line in text.split("\n"):
        marks = QUOTED.match(line)
        levels.setdefault(marks[0].count(">") if marks else 0, []).append(line[marks.end() :] if marks else line)
    texts = {level: "\n".join(lines).strip() for level, lines in sorted(levels.items())}
    return texts.pop(0), [(level, quoted) for level, quoted in texts.items() if quoted]


def text_parts(text: str) -> dict[int, int]:
    """Hashes of a text's lines, sentences and runs of 2, 4, 8, ... sentences, each with
    its length, without regard to case and white space."""

    def hashed(part: str) -> tuple[int, int]:
        return int.from_bytes(blake2b(part.encode(), digest_size=8).digest(), "little", signed=True), len(part)

    def plain(parts: list[str]) -> list[str]:
        return [p for p in (" ".join(part.split()) for part in parts) if p]

    text = text.lower()
    found = dict(map(hashed, plain(text.split("\n"))))
    runs, step = list(map(hashed, plain(SENTENCE_END.split(text)))), 1
    while runs:
        found.update(runs)
        runs = [((a * 0x9E3779B97F4A7C15 + b + (1 << 63)) % (1 << 64) - (1 << 63), m + n) for (a, m), (b, n) in zip(runs, runs[step:])]
        step *= 2
    return found


def parts_of(text: str) -> Column:
    """The parts of each text and their lengths."""

    @F.arrow_udf("array<struct<key:bigint,size:bigint>>")
    def parts(texts: pa.Array) -> pa.Array:
        keys, sizes, ends = [], [], [0]
        for one in texts:
            found = text_parts(one.as_py() or "")
            keys += found.keys()
            sizes += found.values()
            ends.append(len(keys))
        columns = pa.StructArray.from_arrays([pa.array(keys, pa.int64()), pa.array(sizes, pa.int64())], ["key", "size"])
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), columns)

    return parts(text)


def passage_key(text: str | Column) -> Column:
    """Hash of a passage without regard to case and white space; null for an empty one."""
    plain = F.trim(F.regexp_replace(F.lower(text), r"\s+", " "))
    return F.when(plain != "", F.xxhash64(plain))


def same_message(message_id: str, of_conv: str, of_message: str) -> Column:
    """Join condition: a message of the row's conversation; a null conv_id is a conversation too."""
    return F.col("conv_id").eqNullSafe(F.col(of_conv)) & (F.col(message_id) == F.col(of_message))


def latest_earlier(originals: DataFrame, quotes: DataFrame, width: int | None = None) -> DataFrame:
    """``quotes`` (conv_id, message_id, key and ``quote``) with ``original``: the latest message
    before each that has the key in ``originals`` (conv_id, message_id, key). Quotes without one are left out.

    With ``width``, ids are cut into ranges so wide, so that no task orders all uses of a frequent key.
    """
    kind = quotes.schema["quote"].dataType
    own = originals.select("conv_id", "key", "message_id", F.lit(None).cast(kind).alias("quote"), F.col("message_id").alias("own"))
    both = own.union(quotes.select("conv_id", "key", "message_id", "quote", F.lit(None).cast("long"))).where("key is not null")
    if not width:
        # A message's quotes come before its own text, which they cannot repeat.
        order = Window.partitionBy("conv_id", "key").orderBy("message_id", F.col("own").asc_nulls_first())
        found = both.withColumn("original", F.last("own", ignorenulls=True).over(order))
    else:
        ranged = both.withColumn("part", F.floor(F.col("message_id") / width))
        order = Window.partitionBy("conv_id", "key", "part").orderBy("message_id", F.col("own").asc_nulls_first())
        parts = Window.partitionBy("conv_id", "key").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
        ends = ranged.groupBy("conv_id", "key", "part").agg(F.max("own").alias("end"))
        ends = ends.select(F.col("conv_id").alias("of_conv"), F.col("key").alias("of_key"), F.col("part").alias("of_part"), F.max("end").over(parts).alias("earlier"))
        same = F.col("conv_id").eqNullSafe(F.col("of_conv")) & (F.col("key") == F.col("of_key")) & (F.col("part") == F.col("of_part"))
        within = ranged.withColumn("original", F.last("own", ignorenulls=True).over(order))
        found = within.join(ends.where("earlier is not null"), same, "left").withColumn("original", F.coalesce("original", "earlier"))
    return found.where("own is null and original is not null").select("conv_id", "message_id", "key", "quote", "original")


def range_width(messages: DataFrame) -> int | None:
    """Width of id ranges that cut the longest conversation into parts of about
    ``LONG_CONVERSATION`` messages; None if it is no longer than that."""
    sizes = messages.groupBy("conv_id").agg(F.count("*").alias("n"), (F.max("message_id") - F.min("message_id")).alias("span"))
    longest = sizes.orderBy(F.desc("n")).first()
    return longest["span"] * LONG_CONVERSATION // longest["n"] + 1 if longest and longest["n"] > LONG_CONVERSATION else None


def in_reply_order(messages: DataFrame, width: int | None = None) -> DataFrame:
    """Add ``position``: numbers from 0 without gaps through each thread (conv_id, thread_id),
    by message_id, so that every message comes after the one it answers.

    With ``width``, ids are cut into ranges so wide, so that no task orders all of a long thread.
    """
    thread = ["conv_id", "thread_id"]
    if not width:
        return messages.withColumn("position", F.row_number().over(Window.partitionBy(*thread).orderBy("message_id")) - 1)
    ranged = messages.withColumn("part", F.floor(F.col("message_id") / width))
    before = Window.partitionBy(*thread).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = ranged.groupBy(*thread, "part").agg(F.count("*").alias("n")).withColumn("earlier", F.coalesce(F.sum("n").over(before), F.lit(0)))
    sizes = sizes.select(F.col("conv_id").alias("of_conv"), F.col("thread_id").alias("of_thread"), F.col("part").alias("of_part"), "earlier")
    within = F.row_number().over(Window.partitionBy(*thread, "part").orderBy("message_id")) - 1
    same = same_message("thread_id", "of_conv", "of_thread") & (F.col("part") == F.col("of_part"))
    numbered = ranged.withColumn("within", within).join(sizes, same)
    return numbered.select(*messages.columns, (F.col("within") + F.col("earlier")).cast("int").alias("position"))


def link_quotes(messages: DataFrame) -> DataFrame:
    """Order messages by who replies to whom and take the quotes out of their texts.

    ``messages`` has conv_id, message_id (its number in the conversation; later messages
    have greater ones), role and text. Returns conv_id, message_id, ``parent_id`` (the message it answers), ``thread_id``
    (the first message of its chain of replies), ``depth`` (how many messages that chain has
    before it), role, the text without quotes, and ``position``: sorted by it, a thread reads
    as one conversation, without gaps and with every answer after what it answers. A message answers the one that it quotes at the lowest
    level found among earlier messages of its conversation: the one that holds most of what
    is quoted there, and of equals the latest. Each part of a quote counts for the last
    message before it that has that part. Messages that quote nothing known begin threads. Rows
    without message_id are left out; ids repeated in a conversation count once.
    """

    @F.arrow_udf("struct<own:string,passages:array<struct<level:int,text:string>>>")
    def parse(texts: pa.Array) -> pa.Array:
        parts = [split_quotes(t.as_py() or "") for t in texts]
        rows = [{"own": own, "passages": [{"level": n, "text": t} for n, t in quoted]} for own, quoted in parts]
        return pa.array(rows, pa.struct([("own", pa.string()), ("passages", pa.list_(pa.struct([("level", pa.int32()), ("text", pa.string())])))]))

    rows = messages.where("message_id is not null").groupBy("conv_id", "message_id").agg(F.min(F.struct("role", "text")).alias("m"))
    parsed = stored(rows.select("conv_id", "message_id", "m.role", parse("m.text").alias("p")).select("conv_id", "message_id", "role", "p.*"), "messages")
    width = range_width(parsed)
    originals = parsed.select("conv_id", "message_id", passage_key("own").alias("key"))
    nearest = parsed.where("size(passages) > 0").select("conv_id", "message_id", passage_key(F.col("passages")[0]["text"]).alias("key"), F.lit(1).alias("quote"))
    whole = stored(latest_earlier(originals, nearest, width).select("conv_id", "message_id", F.col("original").alias("parent_id")), "whole-quotes")

    settled = whole.select(F.col("conv_id").alias("of_conv"), F.col("message_id").alias("of_message"))
    others = parsed.where("size(passages) > 0").join(settled, same_message("message_id", "of_conv", "of_message"), "left_anti")
    quoted = others.select("conv_id", "message_id", F.inline("passages")).select("conv_id", "message_id", "level", F.explode(parts_of("text")).alias("part"))
    quoted = quoted.select("conv_id", "message_id", "part.key", F.struct("level", "part.size").alias("quote"))
    parts = parsed.select("conv_id", "message_id", F.explode(parts_of("own")).alias("part")).select("conv_id", "message_id", "part.key")
    shared = latest_earlier(parts, quoted, width).groupBy("conv_id", "message_id", "quote.level", "original").agg(F.sum("quote.size").alias("size"))
    best = shared.groupBy("conv_id", "message_id").agg(F.max(F.struct(-F.col("level"), "size", "original")).alias("best"))
    parents = whole.union(best.select("conv_id", "message_id", "best.original"))

    # Each pass doubles how far up a message sees. Those that see the head of their
    # thread are done: later passes look them up but do not move them again.
    done, going = [], stored(parents.select("conv_id", "message_id", "parent_id", F.col("parent_id").alias("above"), F.lit(1).alias("steps")), "chains")
    while True:
        seen = reduce(DataFrame.union, done, going)
        up = seen.select(F.col("conv_id").alias("of_conv"), F.col("message_id").alias("of_message"), F.col("above").alias("further"), F.col("steps").alias("more"))
        moved = going.join(up, same_message("above", "of_conv", "of_message"), "left").select(
            "conv_id",
            "message_id",
            "parent_id",
            F.coalesce("further", "above").alias("above"),
            (F.col("steps") + F.coalesce("more", F.lit(0))).alias("steps"),
            F.col("further").isNotNull().alias("moved"),
        )
        moved = stored(moved, "chains")
        done.append(moved.where("not moved").drop("moved"))
        going = moved.where("moved").drop("moved")
        if not going.limit(1).count():
            break
    chains = reduce(DataFrame.union, done).withColumnsRenamed({"conv_id": "of_conv", "message_id": "of_message"})
    linked = parsed.join(chains, same_message("message_id", "of_conv", "of_message"), "left").select(
        "conv_id",
        "message_id",
        "parent_id",
        F.coalesce("above", "message_id").alias("thread_id"),
        F.coalesce("steps", F.lit(0)).alias("depth"),
        "role",
        F.col("own").alias("text"),
    )
    return in_reply_order(linked, width)
