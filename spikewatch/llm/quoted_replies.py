"""Conversations from messages that quote what they answer.

Mail and forum messages carry earlier ones as quotes, nested by ``>`` marks.
The passages of every level are normalised and hashed, and each is joined to
the latest earlier message that wrote it.  Those links give every message its
parent; following them gives conversations, in which each message stands after
the one it answers and without the quotes.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spikewatch.llm import components, frames

_MARKS = re.compile(r"^(?:[ \t]*>)+[ \t]?")
#: A line that introduces a quote, as common mail programs write it.
_INTRODUCES = re.compile(r"(?:wrote|writes|schrieb|a écrit|escribió)\s*:\s*$", re.IGNORECASE)

#: Messages whose positions share this many leading units are placed together; no task orders more.
SLICE = 1 << 16


def parse_quotes(text: str) -> tuple[str, list[tuple[int, str]]]:
    """The text without quotes, and all passages with their quote level (0: written here).

    A passage ends at an empty line or where the level changes.  Its white
    space and case are normalised, so wrapped lines don't matter.  Lines that
    introduce a quote belong to no passage.
    """
    lines = []
    for line in text.split("\n"):
        marks = _MARKS.match(line)
        lines.append((marks[0].count(">"), line[marks.end() :]) if marks else (0, line))
    own, passages, current = [], [], (0, [])
    for k, (level, line) in enumerate([*lines, (-1, "")]):
        follows = next((x for x, rest in lines[k + 1 : k + 3] if rest.strip()), -1)
        if _INTRODUCES.search(line) and follows > level:
            line, introduces = "", True
        else:
            introduces = False
        if level != current[0] or not line.strip():
            if current[1]:
                passages.append((current[0], " ".join(" ".join(current[1]).split()).lower()))
            current = (level, [])
        if line.strip():
            current[1].append(line)
        if level == 0 and not introduces:
            own.append(line)
    return re.sub(r"\n{3,}", "\n\n", "\n".join(own)).strip(), passages


def _parsed(batch: pa.RecordBatch) -> Iterator[dict]:
    for start in range(0, batch.num_rows, 1000):
        rows = batch.slice(start, 1000)
        found = [parse_quotes(text or "") for text in rows.column("text").to_pylist()]
        passages = [[{"level": level, "digest": hashlib.blake2b(p.encode(), digest_size=16).digest(), "size": len(p)} for level, p in own] for _, own in found]
        yield {"message_id": rows.column("message_id"), "at": rows.column("at"), "own_text": [own for own, _ in found], "passages": passages}


def _slice(at: str = "at") -> Column:
    return F.floor(F.coalesce(F.col(at), F.lit(0)) / SLICE)


def _latest_author(passages: DataFrame) -> DataFrame:
    """For each quoted passage the latest message before it that wrote the same.

    A passage may be written and quoted very often.  Its rows are looked
    through in slices of time; what a slice needs from earlier ones is one row
    for each slice.
    """
    wrote = F.when(F.col("level") == 0, F.struct("at", "message_id"))
    cut = passages.withColumn("slice", _slice())
    last = cut.groupBy("digest", "slice").agg(F.max(wrote).alias("last"))
    before = Window.partitionBy("digest").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    earlier = last.select(F.col("digest").alias("d"), F.col("slice").alias("s"), F.max("last").over(before).alias("earlier"))
    inside = Window.partitionBy("digest", "slice").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    found = cut.withColumn("inside", F.max(wrote).over(inside)).where("level > 0")
    found = found.join(earlier, F.expr("digest = d and slice = s"), "left")
    return found.withColumn("author", F.coalesce("inside", "earlier")).where("author is not null")


def thread_messages(messages: DataFrame) -> DataFrame:
    """``conversation_id, position, message_id, parent_id, own_text`` for every message.

    ``messages`` has ``message_id`` and ``at`` (whole numbers; ``at`` orders
    messages in time) and ``text``.  The parent is the message that wrote most
    of the least nested quotes found; of equal ones, the latest.  A message
    that quotes nothing known starts a conversation, which has the smallest
    message id in it.  ``position`` counts from 1 in order of time, so a reply
    follows its parent.  Null and empty texts are messages without quotes; a
    null ``at`` comes first.  Rows that repeat a message id are one message,
    of which the greatest row stays; other columns are ignored.  Each row
    without a message id is a message that nothing can name: it stands alone,
    at position 1 of a conversation without an id.
    """
    rows = messages.select(F.col("message_id").cast("bigint"), F.coalesce(F.col("at").cast("bigint"), F.lit(-(1 << 62))).alias("at"), F.col("text").cast("string"))
    nameless = rows.where("message_id is null")
    rows = rows.where("message_id is not null").groupBy("message_id").agg(F.max(F.struct("at", "text")).alias("row")).select("message_id", "row.*")
    kind = "message_id bigint, at bigint, own_text string, passages array<struct<level: int, digest: binary, size: int>>"
    parsed = frames.written(frames.map_arrow(rows.union(nameless), _parsed, kind), "parsed-messages")
    none = F.lit(None).cast("bigint")
    alone = parsed.where("message_id is null").select(none.alias("conversation_id"), F.lit(1).cast("bigint").alias("position"), "message_id", none.alias("parent_id"), "own_text")
    parsed = parsed.where("message_id is not null")
    found = _latest_author(parsed.select("message_id", "at", F.inline("passages")))
    shares = found.groupBy("message_id", "level", F.col("author.message_id").alias("parent_id")).agg(F.sum("size").alias("size"), F.max("author.at").alias("parent_at"))
    best = F.max_by("parent_id", F.struct(-F.col("level"), "size", "parent_at", "parent_id"))
    parents = frames.written(shares.groupBy("message_id").agg(best.alias("parent_id")), "message-parents")
    member = components.components(parents.select(F.col("message_id").alias("a"), F.col("parent_id").alias("b")))
    threads = parsed.drop("passages").join(parents, "message_id", "left").join(member.withColumnRenamed("node", "message_id"), "message_id", "left")
    threads = threads.withColumn("conversation_id", F.coalesce("component", "message_id")).withColumn("slice", _slice())
    # Positions: those of a slice of time, after all of the slices before it.
    before = Window.partitionBy("conversation_id").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    sizes = threads.groupBy("conversation_id", "slice").agg(F.count("*").alias("n")).withColumn("before", F.coalesce(F.sum("n").over(before), F.lit(0)))
    inside = F.row_number().over(Window.partitionBy("conversation_id", "slice").orderBy("at", "message_id"))
    placed = threads.withColumn("inside", inside).join(sizes.drop("n"), ["conversation_id", "slice"])
    return placed.select("conversation_id", (F.col("before") + F.col("inside")).alias("position"), "message_id", "parent_id", "own_text").union(alone)
