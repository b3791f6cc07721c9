"""Conversations rebuilt from messages that quote each other.

Replies repeat what they answer on lines that start with ``>``, one mark for each
level. A quoted passage, without its marks, line breaks and case, hashes to the
same value as in the message that first wrote it. That links replies to the
messages they answer, and the links make up the conversations.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.store import keep, slices

MARKS = re.compile(r"(?:[ \t]?>)+")
#: The line that mail programs put above a quotation.
ATTRIBUTION = re.compile(r".{0,300}\b(wrote|writes|schrieb|escribió|a écrit)\b.{0,80}:\s*")


def quote_levels(text: str) -> list[tuple[int, str]]:
    """The passages of a message with their quote levels, 0 for its own words. Blank
    lines and changes of level part passages; lines that introduce a quotation go."""
    lines = []
    for line in text.splitlines():
        marks = MARKS.match(line)
        lines.append((marks[0].count(">"), line[marks.end():]) if marks else (0, line))
    passages: list[tuple[int, list[str]]] = []
    open_ = False
    for i, (level, line) in enumerate(lines):
        following = next((other for other, rest in lines[i + 1:i + 3] if rest.strip()), level)
        if not line.strip() or following > level and ATTRIBUTION.fullmatch(line.strip()):
            open_ = False
            continue
        if not open_ or passages[-1][0] != level:
            passages.append((level, []))
        passages[-1][1].append(line.strip() if level else line.rstrip())
        open_ = True
    return [(level, "\n".join(own)) for level, own in passages]


def _digest(passages: list[tuple[int, str]]) -> bytes:
    normal = "\n".join(f"{level} {' '.join(text.casefold().split())}" for level, text in passages)
    return hashlib.blake2b(normal.encode("utf-8", "surrogatepass"), digest_size=16).digest()


def linked_conversations(messages: DataFrame, id_col: str = "message_id", text_col: str = "text") -> DataFrame:
    """(conversation_id, depth, id, parent_id, text) for every row of ``messages``,
    ordered by conversation, depth and id, so that answers follow what they answer.

    Ids grow with the time of sending. A message answers the latest of the earlier
    messages that first wrote what it quotes: the whole message with its own
    quotations if there is one, else a passage quoted at the first level.
    ``conversation_id`` is the message that a conversation starts with, ``depth`` the
    number of answers up to this one, and ``text`` the message without quotations.

    Equal messages can't be told apart by quotation; the first of them gets the
    answers. Null and empty texts start conversations of their own, as do rows
    without an id, whose conversation is null. Rows that share an id share a place.
    Other columns are not read.
    """
    texts = messages.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))

    def parse(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for part in slices(frame, "text"):
                rows = []
                for text in part["text"]:
                    passages = quote_levels(text or "")
                    own = [text for level, text in passages if level == 0]
                    inner = [(level - 1, text) for level, text in passages if level]
                    rows.append(("\n\n".join(own),
                                 list({_digest(passages), *(_digest([(0, t)]) for t in own)}) if own else [],
                                 _digest(inner) if inner else None,
                                 list({_digest([(0, t)]) for level, t in inner if level == 0})))
                yield pd.DataFrame(rows, columns=["own", "wrote", "answered", "quoted"]).assign(id=part["id"].astype("Int64").to_numpy())

    parsed = keep(texts.mapInPandas(parse, "own string, wrote array<binary>, answered binary, quoted array<binary>, id long"))
    known = parsed.filter("id is not null")
    first = known.select("id", F.explode("wrote").alias("key")).groupBy("key").agg(F.min("id").alias("source"))
    asked = known.select("id", F.col("answered").alias("key"), F.lit(True).alias("whole")).filter("key is not null").union(
        known.select("id", F.explode("quoted"), F.lit(False)))
    links = asked.join(first, "key").filter("source < id").groupBy("id").agg(F.max(F.struct("whole", "source")).alias("best"))
    places = known.select("id").distinct().join(links, "id", "left").select("id", F.col("best.source").alias("parent"))
    places = keep(places)

    # Each round, a message that has not found its conversation's start yet looks twice as far up.
    start = F.col("parent").isNull()
    above = places.select("id", F.coalesce("parent", "id").alias("top"), F.when(start, 0).otherwise(1).alias("depth"), start.alias("found"))
    settled, moving = above.filter("found"), above.filter("not found")
    while not moving.isEmpty():
        upper = settled.union(moving).select(F.col("id").alias("top"), F.col("top").alias("next"), F.col("depth").alias("more"), F.col("found").alias("ends"))
        further = keep(moving.join(upper, "top").select("id", F.col("next").alias("top"), (F.col("depth") + F.col("more")).alias("depth"), F.col("ends").alias("found")))
        settled, moving = settled.union(further.filter("found")), further.filter("not found")
    above = settled.drop("found")
    return parsed.select("id", "own").join(places, "id", "left").join(above, "id", "left").select(
        F.col("top").alias("conversation_id"), F.coalesce("depth", F.lit(0)).alias("depth"), F.col("id").alias(id_col),
        F.col("parent").alias("parent_id"), F.col("own").alias("text")).orderBy("conversation_id", "depth", id_col)
