"""Exact top-k search by inner product, without scoring every pair in full.

Candidates are put into classes by length and read from the longest down. The
longest ones give each query a first bound: its k-th best score so far. As an
inner product is at most the product of the lengths, shorter classes that cannot
reach a query's bound are never sent to it. Within a block, vectors are rotated
onto the singular vectors of the data, so that few leading components hold most
of each product; what the rest can add is at most the product of the remaining
lengths (Cauchy-Schwarz). Only pairs that may still enter the result are scored,
in whole numbers.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.store import keep

BLOCK_ROWS = 1024
#: Vectors that the rotation is fitted on at most. It changes speed, not results.
ROTATION_ROWS = 10_000
LENGTH_STEP = 1.1
STEP_ROWS = 256


def rotation(vectors: np.ndarray) -> np.ndarray:
    """An orthogonal matrix whose first columns hold most of ``vectors``."""
    return np.linalg.eigh(vectors.T @ vectors)[1][:, ::-1]


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of whole-numbered vectors."""
    if np.abs(a).max(initial=0) * np.abs(b).max(initial=0) * a.shape[1] < 2 ** 53:
        return (a @ b.T).astype(np.int64)
    return a.astype(np.int64) @ b.astype(np.int64).T


def best_of_block(query_ids: np.ndarray, queries: np.ndarray, bounds: np.ndarray, ids: np.ndarray, vectors: np.ndarray,
                  k: int, turn: np.ndarray) -> list[tuple[int, int, int]]:
    """(query, candidate, score) of the best ``k`` candidates of a block for each
    query, as far as they reach its bound."""
    lengths = np.linalg.norm(vectors, axis=1)
    order = np.argsort(-lengths, kind="stable")
    ids, vectors, lengths = ids[order], vectors[order], lengths[order]
    head = max(1, turn.shape[1] // 4)
    q_turned, c_turned = queries @ turn, vectors @ turn
    q_length = np.linalg.norm(queries, axis=1)
    q_rest, c_rest = np.linalg.norm(q_turned[:, head:], axis=1), np.linalg.norm(c_turned[:, head:], axis=1)
    least = np.iinfo(np.int64).min
    scores = np.full((len(queries), k), least)
    found = np.full((len(queries), k), np.iinfo(np.int64).max)
    for a in range(0, len(ids), STEP_ROWS):
        b = a + STEP_ROWS
        bound = np.maximum(bounds, np.where(scores[:, -1] == least, -np.inf, scores[:, -1]))
        slack = 1 + 1e-9 * q_length * lengths[a]
        alive = np.flatnonzero(q_length * lengths[a] + slack >= bound)
        if not len(alive):
            break
        most = q_turned[alive, :head] @ c_turned[a:b, :head].T + np.outer(q_rest[alive], c_rest[a:b]) + slack[alive, None]
        able = (most >= bound[alive, None]) & (query_ids[alive, None] != ids[None, a:b])
        rows, columns = np.flatnonzero(able.any(axis=1)), np.flatnonzero(able.any(axis=0))
        if not len(rows):
            continue
        to, able = alive[rows], able[np.ix_(rows, columns)]
        exact = np.where(able, _products(queries[to], vectors[a:b][columns]), least)
        all_scores = np.concatenate([scores[to], exact], axis=1)
        all_ids = np.concatenate([found[to], np.broadcast_to(ids[a:b][columns], exact.shape)], axis=1)
        first = np.lexsort((all_ids, ~all_scores), axis=-1)[:, :k]
        scores[to], found[to] = np.take_along_axis(all_scores, first, 1), np.take_along_axis(all_ids, first, 1)
    good = (scores != least) & (scores >= bounds[:, None])
    return list(zip(np.repeat(query_ids, good.sum(axis=1)).tolist(), found[good].tolist(), scores[good].tolist()))


def top_inner_products(vectors: DataFrame, asks: Column, k: int = 5, scale: int = 256, id_col: str = "vec_id",
                       vector_col: str = "embedding") -> DataFrame:
    """(query_id, rank, id, score): for each row where ``asks`` holds, the ``k``
    other rows with the greatest inner product; ties go to the smaller id.

    Components are floor(scale * x), so scores are whole numbers, exact as long as
    they fit 64 bits. Vectors that are null, or hold a null or non-finite component,
    and rows without an id take no part. Rows that share an id count once, with the
    least of their vectors. Shorter vectors count as padded with zeros.
    """
    spark = vectors.sparkSession
    finite = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = vectors.filter(F.col(id_col).isNotNull() & finite).select(
        F.col(id_col).cast("long").alias("id"), asks.alias("asks"),
        F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale).cast("double")).alias("v"))
    whole = whole.groupBy("id").agg(F.min("v").alias("v"), F.max("asks").alias("asks"))
    length = F.sqrt(F.aggregate("v", F.lit(0.0), lambda total, x: total + x * x))
    base = keep(whole.withColumn("length", length).withColumn("class", F.floor(F.log1p("length") / np.log(LENGTH_STEP)).cast("int")))
    classes = base.groupBy("class").agg(F.count("*").alias("n"), F.max("length").alias("top"), F.max(F.size("v")).alias("size"),
                                        F.count_if("asks").alias("asked")).orderBy(F.desc("class")).collect()
    size, parts_asked = max((r["size"] for r in classes), default=0), sum(r["asked"] for r in classes) // BLOCK_ROWS + 1
    out = f"query_id long, rank int, {id_col} long, score long"
    if size < 1 or len(classes) == 1 and classes[0]["n"] < 2:
        return spark.createDataFrame([], out)

    def matrix(column: pd.Series) -> np.ndarray:
        filled = np.zeros((len(column), size))
        for i, v in enumerate(column):
            filled[i, :len(v)] = v
        return filled

    turn = rotation(matrix(base.select("v").orderBy(F.xxhash64("id")).limit(ROTATION_ROWS).toPandas()["v"]))
    seeds, rows = [], 0
    for r in classes:
        if rows > k:
            break
        seeds.append(r)
        rows += r["n"]

    def search(queries: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        found = best_of_block(queries["id"].to_numpy(), matrix(queries["v"]), queries["bound"].to_numpy(), block["id"].to_numpy(),
                              matrix(block["v"]), k, turn) if len(queries) and len(block) else []
        return pd.DataFrame(found, columns=["query_id", "id", "score"], dtype="int64")

    def against(queries: DataFrame, chosen: list) -> DataFrame:
        """Best candidates of the ``chosen`` classes, in blocks."""
        places = F.array(*[F.struct(F.lit(r["class"]).alias("class"), F.lit(r["top"]).alias("top"),
                                    F.lit(r["n"] // BLOCK_ROWS + 1).alias("parts")) for r in chosen])
        sent = queries.withColumn("to", F.explode(places)).filter(
            F.col("length") * F.col("to.top") * (1 + 1e-9) + 1 >= F.col("bound")).select(
            "id", "v", "bound", F.col("to.class").alias("class"), F.explode(F.sequence(F.lit(0), F.col("to.parts") - 1)).alias("part"),
            F.pmod(F.xxhash64("id"), F.lit(parts_asked)).alias("asked"))
        held = base.join(F.broadcast(spark.createDataFrame([(r["class"], r["n"] // BLOCK_ROWS + 1) for r in chosen], "class int, parts int")), "class").select(
            "id", "v", "class", F.pmod(F.xxhash64("id", F.lit(1)), F.col("parts")).cast("int").alias("part"),
            F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts_asked - 1))).alias("asked"))
        held = held.toDF(*held.columns)  # both sides come from one table: give this one columns of its own
        keys = ["class", "part", "asked"]
        return sent.groupBy(keys).cogroup(held.groupBy(keys)).applyInPandas(search, "query_id long, id long, score long")

    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    asked = base.filter("asks").select("id", "v", "length")
    first = keep(against(asked.withColumn("bound", F.lit(float("-inf"))), seeds))
    bounds = first.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") == k).select(
        F.col("query_id").alias("id"), F.col("score").cast("double").alias("bound"))
    rest = classes[len(seeds):]
    if rest:
        first = first.union(against(asked.join(bounds, "id", "left").fillna(float("-inf"), ["bound"]), rest))
    return first.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k).select(
        "query_id", "rank", F.col("id").alias(id_col), "score")
