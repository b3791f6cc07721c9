"""Benchmark passages in a corpus, also with other names, numbers or units.

Texts become words, and words that a question could swap become typed
placeholders: names, numbers and units. The five-word windows at every word of
the documents are joined to those of the benchmark by the hash of their words,
and by that of their template if it has enough plain words. A passage is found
where two windows that do not overlap match in line with each other and each
swapped value of the benchmark stands for one value in the document. An item
too short for two such windows is found where all its windows match, with
swapped values only if enough of its words are plain. Only DataFrame operations
are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.store import keep, small

WINDOW = 5
#: Units of measurement that follow a number.
UNITS = "mm|cm|m|km|mg|g|kg|ml|cl|l|s|min|h|hours?|minutes?|seconds?|days?|weeks?|years?|miles?|feet|inches|pounds?|dollars?|euros?|percent"
NAME, SLOT = r"@\p{L}[\p{L}\p{M}\p{N}]*", "@"


def _words(text: Column) -> Column:
    """Words parted by single blanks; a capitalised word within a sentence is marked as a name,
    but not at the start of a line, where sentences begin too."""
    marked = F.regexp_replace(F.translate(text, "@", " "), r"(?<=[\p{L}\p{N},;:] )(?=\p{Lu})", "@")
    return F.trim(F.regexp_replace(marked, r"[^\p{L}\p{M}\p{N}@]+", " "))


def _template(words: Column) -> Column:
    """The words with placeholders, one for each swapped word."""
    named = F.regexp_replace(words, NAME, "@name")
    numbers = F.regexp_replace(named, r"\p{N}+", "0")
    return F.lower(F.regexp_replace(numbers, rf"(?<=0 ?)(?:{UNITS})(?![\p{{L}}])", "@unit"))


def _slots(window: Column) -> Column:
    """The swapped values of a window, in order."""
    values = F.regexp_extract_all(window, F.lit(rf"{NAME}|\p{{N}}+|(?<=\p{{N}} ?)(?:{UNITS})(?![\p{{L}}])"), F.lit(0))
    return F.when(window.rlike(r"[@\p{N}]"), F.transform(values, F.lower)).otherwise(F.array().cast("array<string>"))


def _swapped(template: Column) -> Column:
    """How many placeholders a template has."""
    return F.length(template) - F.length(F.replace(F.replace(template, F.lit("@"), F.lit("")), F.lit("0"), F.lit("")))


def _windows(texts: DataFrame, width: int = WINDOW) -> DataFrame:
    """(.., at, window, exact, key) for ``width`` words from every word of ``words``:
    a row for the words themselves and, for whole windows with swapped values and
    three plain words or more, one for their template."""
    cut = lambda words: F.regexp_extract_all(words, F.lit(rf"(?<!\S)(?=(\S+(?: \S+){{{width - 1}}})(?!\S))"), F.lit(1))
    both = F.arrays_zip(cut(F.col("words")).alias("window"), cut(_template(F.col("words"))).alias("template"))
    rest = [c for c in texts.columns if c != "words"]
    found = texts.select(*rest, F.posexplode(both).alias("at", "both")).select(*rest, "at", "both.window", "both.template")
    own = F.xxhash64(F.lower(F.replace("window", F.lit("@"), F.lit(""))))
    like = F.when(_swapped(F.col("template")).between(1, width - 3), F.xxhash64("template"))
    return found.select(*rest, "at", "window", F.posexplode(F.array(own, like)).alias("kind", "key")).filter(
        "key is not null").withColumn("exact", F.col("kind") == 0).drop("kind")


def benchmark_passages(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       item_col: str = "item_id", item_text: str = "text") -> DataFrame:
    """(id, item, windows, changed) for each document and benchmark item that share a passage.

    Shared passages of 10 words are always found, and so are whole copies of
    shorter items, down to a single word. Those with five plain words or more, at
    least three in every window, are found with other values too. ``windows`` counts the matching windows,
    ``changed`` says whether values were swapped. Rows with a null id or text give
    nothing. Other columns are not read.
    """
    texts = docs.select(F.col(id_col).alias("doc"), _words(F.col(text_col)).alias("words")).filter("doc is not null")
    items = benchmark.select(F.col(item_col).alias("item"), _words(F.col(item_text)).alias("words")).filter(
        "item is not null and words <> ''").withColumn("length", F.size(F.split("words", " "))).withColumn(
        "plain", F.col("length") - _swapped(_template(F.col("words"))))
    brief = [r.length for r in items.filter(F.col("length") < WINDOW).select("length").distinct().collect()]
    asked, found = _windows(items.filter(F.col("length") >= WINDOW)), _windows(texts)
    for width in brief:
        asked = asked.union(_windows(items.filter(F.col("length") == width), width))
        found = found.union(_windows(texts, width))
    asked = keep(asked.select("item", "length", "plain", "at", F.col("window").alias("own"), "exact", "key").distinct())
    theirs, ours = _slots(F.col("own")), _slots(F.col("window"))
    hits = found.withColumnRenamed("at", "nth").join(small(asked), ["key", "exact"]).select(
        "doc", "item", "length", "plain", "at", "exact", (F.col("at") - F.col("nth")).alias("line"),
        F.arrays_zip(theirs.alias("theirs"), F.when(F.col("exact"), theirs).otherwise(ours).alias("ours")).alias("slots"))
    passages = hits.groupBy("doc", "item", "length", "plain", "line").agg(
        F.collect_set("at").alias("places"), F.collect_set(F.when(F.col("exact"), F.col("at"))).alias("equal"),
        F.array_distinct(F.flatten(F.collect_set("slots"))).alias("slots"))
    steady = F.size(F.array_distinct(F.col("slots.theirs"))) == F.size("slots")
    apart = F.array_max("places") - F.array_min("places") >= WINDOW
    windows = F.greatest(F.col("length") - WINDOW + 1, F.lit(1))
    whole = (F.size("equal") == windows) | ((F.size("places") == windows) & steady & (F.col("plain") >= WINDOW))
    return passages.filter(F.when(F.col("length") < 2 * WINDOW, whole).otherwise(apart & steady)).groupBy("doc", "item").agg(
        F.sum(F.size("places")).alias("windows"), F.max(F.exists("slots", lambda s: s["theirs"] != s["ours"])).alias("changed")).select(
        F.col("doc").alias(id_col), F.col("item").alias(item_col), "windows", "changed")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the documents that hold a passage of ``benchmark``; same columns.
    Rows with a null id or text stay."""
    hit = keep(benchmark_passages(docs, benchmark, id_col, text_col).select(F.col(id_col).alias("doc")).distinct())
    return docs.join(small(hit), docs[id_col] == hit["doc"], "left_anti")
