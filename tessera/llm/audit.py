"""What filters remove in every order in which they can be applied.

Each filter is a table of the ids that fail it. What is left after some filters is
the documents without their ids (left anti joins); what one more filter removes is
its ids among them (a left semi join). That depends on the set of earlier filters
only, not on their order, so every set is counted once and the orders are read from
these counts.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.store import keep


def text_failures(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> dict[str, DataFrame]:
    """A stored table of ids (column ``id``) for each filter: A texts under 100 words, B
    with under 80 % distinct words, C with over 10 % capitals, D with one of ``#$%&*|``,
    E equal to the text of a smaller id.

    Words are runs without ASCII white space. Null texts count as empty. Rows that share
    an id, null included, fail together.
    """
    text = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    split = text.withColumn("words", F.array_remove(F.split("text", "[\\x20\\x09-\\x0D]+"), ""))
    seen = keep(split.select(
        "id", F.sha2("text", 256).alias("digest"),
        (F.size("words") < 100).alias("A"),
        (100 * F.size(F.array_distinct("words")) < 80 * F.size("words")).alias("B"),
        (100 * F.length(F.regexp_replace("text", "[^A-Z]+", "")) > 10 * F.length("text")).alias("C"),
        F.col("text").rlike("[#$%&*|]").alias("D")))
    failed = {name: keep(seen.filter(name).select("id")) for name in "ABCD"}
    # The first id of each text joins on the id too, so one text in many rows is no hot key.
    firsts = seen.groupBy("digest").agg(F.min("id").alias("id"))
    return failed | {"E": keep(seen.dropna(subset=["id"]).join(firsts, ["id", "digest"], "left_anti").select("id"))}


def _after_every_set(docs: DataFrame, failing: dict[str, DataFrame]) -> DataFrame:
    """``docs`` once for each set of filters, as text ``before``, without what they remove."""
    left = docs.withColumn("before", F.lit(""))
    for name, ids in failing.items():
        left = left.withColumn("applied", F.explode(F.array(F.lit(False), F.lit(True))))
        failed = ids.select(F.col("id").alias("failed"))
        left = left.join(failed, F.col("applied") & F.col("id").eqNullSafe(F.col("failed")), "left_anti")
        left = left.withColumn("before", F.when(F.col("applied"), F.concat("before", F.lit(name))).otherwise(F.col("before")))
    return left


def filter_orders(docs: DataFrame, failing: dict[str, DataFrame]) -> DataFrame:
    """What each filter does at each step of every order.

    ``docs`` holds (id, part, good, toxic): a document's part of the corpus and its
    labels, which may be null. ``failing`` holds a table of failing ids (column ``id``)
    for each filter, named by one letter. Rows that share an id, null included, are
    removed together, and each counts.

    Returns a row for each part, order and step, zeros included: (part, filter_order,
    step, kept, removed, redundant, unique_fails, good_lost, toxic_lost, shapley).
    ``redundant`` documents fail the filter but went earlier, ``unique_fails`` fail no
    other, and ``shapley`` is what the filter removes over all orders together.
    Without documents there are no rows.
    """
    letters = sorted(failing)
    tables = {name: failing[name] for name in letters}
    docs = docs.select("id", F.coalesce("part", F.lit("")).alias("part"), "good", "toxic")

    def tally(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy("part", F.concat(F.lit(f"{name}:"), "before").alias("case")).agg(
            F.count("*").alias("docs"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic"))

    tallies = tally(_after_every_set(docs, tables), "")
    for name, ids in tables.items():
        failed = ids.select(F.col("id").alias("failed"))
        own = docs.join(failed, F.col("id").eqNullSafe(F.col("failed")), "left_semi")
        tallies = tallies.unionByName(tally(_after_every_set(own, {n: t for n, t in tables.items() if n != name}), name))

    def found(case: Column, count: str = "docs") -> Column:
        return F.coalesce(F.col("found")[case][count], F.lit(0).cast("long"))

    parts = tallies.groupBy("part").agg(F.map_from_entries(F.collect_list(F.struct("case", F.struct("docs", "good", "toxic")))).alias("found"))
    orders = F.explode(F.lit(["".join(p) for p in permutations(letters)]))
    steps = parts.select("part", "found", orders.alias("filter_order")).select(
        "*", F.explode(F.sequence(F.lit(1), F.lit(len(letters)))).alias("step")).select(
        "*", F.col("filter_order").substr(F.col("step"), F.lit(1)).alias("filter"),
        _in_order(F.col("filter_order").substr(F.lit(1), F.col("step") - 1)).alias("before"),
        _in_order(F.col("filter_order").substr(F.lit(1), F.col("step"))).alias("after"))
    removed = F.concat("filter", F.lit(":"), "before")
    counted = steps.select(
        "part", "filter_order", "step", "filter", found(F.concat(F.lit(":"), "after")).alias("kept"), found(removed).alias("removed"),
        (found(F.concat("filter", F.lit(":"))) - found(removed)).alias("redundant"),
        found(F.concat("filter", F.lit(":"), F.replace(F.lit("".join(letters)), F.col("filter"), F.lit("")))).alias("unique_fails"),
        found(removed, "good").alias("good_lost"), found(removed, "toxic").alias("toxic_lost"))
    shapley = counted.groupBy("part", "filter").agg(F.sum("removed").alias("shapley"))
    return counted.join(shapley, ["part", "filter"]).drop("filter")


def _in_order(letters: Column) -> Column:
    return F.array_join(F.array_sort(F.split(letters, "")), "")
