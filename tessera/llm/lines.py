"""Fuzzy removal of repeated lines across a corpus, in DataFrame operations only.

Lines that are nearly the same form groups, and each group keeps its first line:

1. The character shingles of each distinct line give a MinHash signature. They
   hold eight characters and start at each word, within long words at each
   character after the sixth, and at each character of scripts without spaces. So
   every character of a line is in a shingle, also in addresses and code.
2. Signatures are cut into bands. Lines that agree in a band are compared with
   the least and the greatest line of that band, so a band with many lines costs
   a few rows a line, not all pairs.
3. A compared pair counts if the Jaccard similarity of its shingle sets is high
   enough, and connected components join the pairs into groups.
4. Other lines of a band may be near copies of each other while both ends are
   unlike them. Those that are in different groups so far are compared with each
   other, in blocks of bounded size, until each pair of a band is joined or compared.
"""

from __future__ import annotations

import random

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.store import keep, small
from tessera.operators.components import connected_components

#: Eight bands of four values find a pair of similarity 0.8 in 98.5 % of cases, one of 0.9 nearly always.
BANDS, BAND_ROWS = 8, 4
SIMILARITY = 0.8
#: Lines on each side of a block of the second search.
BLOCK_LINES = 500
SHINGLE = r"(?s)(?:(?<![\x21-\x{24F}])|(?<=\S{6}))(?=(\S.{0,7}))"


def _shingles(line: Column) -> Column:
    return F.regexp_extract_all(line, F.lit(SHINGLE), F.lit(1))


def _lines(docs: DataFrame) -> DataFrame:
    """(doc, place, line, key) for each line that is not blank."""
    lines = docs.filter("doc is not null").select("doc", F.posexplode(F.split("text", "\n")).alias("place", "line"))
    return lines.withColumn("line", F.lower(F.trim("line"))).filter(F.col("line").rlike(r"[^\s\p{Z}]")).withColumn(
        "key", F.xxhash64("line"))


def similar_lines(lines: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """(node, component) for the distinct lines (``key``, ``line``) that have a near copy."""
    salts = random.Random(11)
    hashes = lines.select("key", F.explode(_shingles(F.col("line"))).alias("shingle")).select("key", F.hash("shingle").alias("h"))
    signed = hashes.groupBy("key").agg(*[
        F.min(F.col("h").bitwiseXOR(F.lit(salts.getrandbits(32) - 2 ** 31))).alias(f"m{i}") for i in range(BANDS * BAND_ROWS)])
    bands = keep(signed.select("key", F.array(*[
        F.xxhash64(F.lit(b), *[f"m{b * BAND_ROWS + i}" for i in range(BAND_ROWS)]) for b in range(BANDS)]).alias("bands")))
    members = bands.select("key", F.explode("bands").alias("band"))
    ends = keep(members.groupBy("band").agg(F.min("key").alias("low"), F.max("key").alias("high"), F.count("*").alias("n")).filter("low < high"))
    pairs = members.join(ends, "band").select("key", F.explode(F.array("low", "high")).alias("other"))
    pairs = keep(pairs.filter("key <> other").select(F.least("key", "other").alias("a"), F.greatest("key", "other").alias("b")).distinct())
    sets = _sets(lines, pairs.select(F.explode(F.array("a", "b")).alias("key")).distinct())
    near = keep(_near(pairs, sets, similarity))
    groups = keep(connected_components(near))

    inner = members.join(small(ends.filter("n > 3")), "band").filter("key <> low and key <> high").select("band", "key")
    inner = keep(_grouped(inner, groups))
    more = keep(_search(inner, lines, similarity))
    return groups if more.isEmpty() else connected_components(near.union(more))


def _grouped(keys: DataFrame, groups: DataFrame) -> DataFrame:
    """``keys`` with the ``kind`` of each key: its component, or itself."""
    return keys.join(small(groups), keys.key == groups.node, "left").select(*keys.columns, F.coalesce("component", "key").alias("kind"))


def _sets(lines: DataFrame, keys: DataFrame) -> DataFrame:
    """(key, set): the hashed shingles of the lines in ``keys``."""
    return keep(lines.join(small(keep(keys)), "key", "left_semi").groupBy("key").agg(F.min("line").alias("line")).select(
        "key", F.array_distinct(F.transform(_shingles(F.col("line")), lambda s: F.xxhash64(s))).alias("set")))


def _near(pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """(src, dst) for the pairs (``a``, ``b``) that are similar enough."""
    both = pairs.join(sets.toDF("a", "a_set"), "a").join(sets.toDF("b", "b_set"), "b").withColumn(
        "common", F.size(F.array_intersect("a_set", "b_set")))
    return both.filter(F.col("common") >= similarity * (F.size("a_set") + F.size("b_set") - F.col("common"))).select(
        F.col("a").alias("src"), F.col("b").alias("dst"))


def _search(members: DataFrame, lines: DataFrame, similarity: float) -> DataFrame:
    """(src, dst) for the kinds that similar lines of a band join; ``members`` has
    (band, key, kind). Pairs are compared within the join and never stored."""
    # The lines of a band's largest kind need no search among themselves.
    kinds = members.groupBy("band", "kind").agg(F.count("*").alias("n")).groupBy("band").agg(
        F.max_by("kind", F.struct("n", "kind")).alias("main"), F.sum("n").alias("n"), F.count("*").alias("kinds")).filter("kinds > 1")
    met = keep(members.join(kinds.select("band", "main", F.ceil(F.col("n") / BLOCK_LINES).cast("int").alias("parts")), "band"))
    met = met.join(_sets(lines, met.select("key").distinct()), "key")
    part, parts = F.pmod(F.xxhash64("key"), F.col("parts")).cast("int"), F.sequence(F.lit(0), F.col("parts") - 1)
    asks = met.filter("kind <> main").withColumn("row", part).withColumn("column", F.explode(parts)).alias("x")
    others = met.withColumn("column", part).withColumn("row", F.explode(parts)).alias("y")
    common, sizes = F.size(F.array_intersect("x.set", "y.set")), (F.size("x.set"), F.size("y.set"))
    return asks.join(others, ["band", "row", "column"]).filter(
        (F.col("x.kind") != F.col("y.kind")) & ((F.col("y.kind") == F.col("y.main")) | (F.col("x.key") < F.col("y.key")))
        & (F.least(*sizes) >= similarity * F.greatest(*sizes) - 1e-6)
        & (common >= similarity * (sizes[0] + sizes[1] - common))).select(
        F.col("x.kind").alias("src"), F.col("y.kind").alias("dst")).distinct()


def repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", similarity: float = SIMILARITY) -> DataFrame:
    """(id, repeated, compared): the places (from 0) of the lines of each document that
    go, and how many of its lines are not blank; only for documents that lose lines.

    Of each group of lines the one with the least (id, place) stays. Lines are
    compared without regard to case and outer blanks. Blank lines stay, as do all
    lines of rows without an id. Rows that share an id count as one document.
    """
    lines = _lines(docs.select(F.col(id_col).alias("doc"), F.col(text_col).alias("text")))
    found = keep(lines.select("doc", "place", "key"))
    groups = keep(similar_lines(lines.select("key", "line"), similarity))
    grouped = found.join(small(groups), found.key == groups.node, "left").select(
        "doc", "place", F.coalesce("component", "key").alias("kind"))
    first = grouped.groupBy("kind").agg(F.min(F.struct("doc", "place")).alias("first"), F.count("*").alias("n")).filter("n > 1")
    gone = grouped.join(first, "kind").filter(F.struct("doc", "place") != F.col("first")).groupBy("doc").agg(
        F.sort_array(F.collect_set("place")).alias("repeated"))
    counts = found.groupBy("doc").agg(F.countDistinct("place").alias("compared"))
    return gone.join(counts, "doc").withColumnRenamed("doc", id_col)


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without repeated lines, with the same columns.

    Documents with no line left but blank ones go altogether; all others stay,
    also those with null or empty texts.
    """
    gone = keep(repeated_lines(docs, id_col, text_col).withColumnRenamed(id_col, "doc"))
    repeated, text = gone["repeated"], docs[text_col]
    joined = docs.join(small(gone), docs[id_col] == gone["doc"], "left").filter(
        repeated.isNull() | (F.size(repeated) < gone["compared"]))
    rest = F.filter(F.split(text, "\n"), lambda line, place: ~F.array_contains(repeated, place))
    shorter = F.when(repeated.isNull(), text).otherwise(F.array_join(rest, "\n")).alias(text_col)
    return joined.select(*[shorter if c == text_col else docs[c] for c in docs.columns])
