"""Exact top-k co-occurrence: for each item, the other items shared by the most users.

The textbook plan self-joins the (user, item) table on the user and shuffles a
row for every pair, which is the sum of squared user degrees. This operator
sends baskets instead of pairs.

* Items are dealt into blocks. A user's items go, as a list, to each block in
  which the user has an item, so a basket is sent once per block at most. The
  block's task counts the partners of its items and passes on the k best.
  Where all holdings are too many for one task, partners are dealt into blocks
  as well, and the lists of several tasks are merged.
* A user with very many items would still make too many pairs to count. Such
  heavy users (the ``max_heavy`` highest degrees above ``min_heavy_degree``)
  are few. An item's signature is the set of heavy users who hold it, so the
  heavy part of a pair's count is the overlap of two signatures.

For item ``a`` let ``L(a)`` be its partners among light users and ``T(a)`` its k
best partners by heavy overlap alone (ties by lower id). Every partner outside
``L(a)`` scores its heavy overlap only, and each member of ``T(a)`` scores
at least as much as any item it displaces, so the exact top k of ``a`` lies
in ``L(a) ∪ T(a)``. ``T(a)`` is found by the blocked top-k search over
distinct signatures, where each signature keeps only its k + 1 smallest item
ids (the k best of a group that shares one overlap value, plus room to drop
``a`` itself). The hot account's millions of items therefore collapse into a
handful of signatures instead of a quadratic pair list.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.neighbours import top_k_exact
from tessera.session import materialize

#: Pairs that a task counts at once, and items whose partners it ranks at once.
STEP_PAIRS = 1 << 21
STEP_ITEMS = 1 << 16


def heavy_users(holdings: DataFrame, max_heavy: int, min_heavy_degree: int) -> list:
    """The ``max_heavy`` users holding the most items, above ``min_heavy_degree``.

    The list is bounded by ``max_heavy`` so it is safe to bring to the driver.
    """
    degree = holdings.groupBy("user").agg(F.count("*").alias("degree"))
    top = (
        degree.filter(F.col("degree") > min_heavy_degree)
        .orderBy(F.col("degree").desc(), F.col("user")).limit(max_heavy)
    )
    return [r.user for r in top.collect()]


def top_k_cooccurring(holdings: DataFrame, k: int = 10, max_heavy: int = 512, min_heavy_degree: int = 65_536,
                      block_rows: int = 32_768, most_held: int = 1 << 23) -> DataFrame:
    """Per item, the k other items held by the most common users.

    ``holdings``: (user, item) rows, duplicates allowed. Returns (item, other,
    users, rank) with rank 1..k ordered by users descending, then other. A task
    holds about ``most_held`` holdings at most. The distinct holdings are read
    several times, so they are computed once (see ``tessera.session.materialize``).
    """
    spark = holdings.sparkSession
    held = materialize(holdings.select("user", "item").dropna().distinct())
    heavy = heavy_users(held, max_heavy, min_heavy_degree)
    index = spark.createDataFrame([(u, i) for i, u in enumerate(heavy)], "user bigint, hidx int")
    tagged = held.join(F.broadcast(index), "user", "left")

    partner_blocks = max(1, math.ceil(held.count() / most_held))
    item_blocks = max(partner_blocks, math.ceil(2 * spark.sparkContext.defaultParallelism / partner_blocks))
    found = _baskets(tagged, item_blocks, partner_blocks).mapInArrow(
        _count_partners(k, len(heavy)), "item long, other long, users long, rank int")
    if heavy:
        sigs = (
            tagged.filter(F.col("hidx").isNotNull()).groupBy("item")
            .agg(F.array_sort(F.collect_list("hidx")).alias("sig"))
        )
        # a pair found both ways has its whole count from the baskets, which is never less
        found = found.select("item", "other", "users").unionByName(
            _heavy_partners(sigs, len(heavy), k, block_rows)).repartition("item").groupBy("item", "other").agg(
            F.max("users").alias("users"))
    elif partner_blocks == 1:
        return found
    w = Window.partitionBy("item").orderBy(F.col("users").desc(), F.col("other"))
    return found.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)


def _baskets(tagged: DataFrame, item_blocks: int, partner_blocks: int) -> DataFrame:
    """(hidx, own, partners): each user's items of an item block beside those of a
    partner block, in the partition of that pair of blocks."""
    def lists(blocks: int, block: str, name: str) -> DataFrame:
        return dealt.groupBy("user", "hidx", F.pmod(F.xxhash64("item"), F.lit(blocks)).cast("int").alias(block)).agg(
            F.collect_list("item").alias(name))

    dealt = tagged.repartition("user")
    both = lists(item_blocks, "i", "own").join(lists(partner_blocks, "p", "partners").drop("hidx"), "user")
    alone = (F.size("own") == 1) & (F.size("partners") == 1) & (F.col("own")[0] == F.col("partners")[0])
    return both.filter(~alone).select(
        "hidx", "own", "partners", (F.col("i") * F.lit(partner_blocks) + F.col("p")).alias("part")).repartitionById(
        item_blocks * partner_blocks, "part")


def _spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The places of all spans, one span after another."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(lengths.sum())


def _count_partners(k: int, heavy: int):
    """Task that counts the partners of its own items and returns the k best of each."""
    def signatures(codes: np.ndarray, items: int, lengths: np.ndarray, hidx: np.ndarray) -> np.ndarray:
        """A bit of each item's row for every heavy user who holds it."""
        bits, users = np.zeros((items, -(-heavy // 64)), "uint64"), np.repeat(hidx, lengths)
        at = np.flatnonzero(users >= 0)
        np.bitwise_or.at(bits, (codes[at], users[at] // 64), np.uint64(1) << (users[at] % 64).astype("uint64"))
        return bits

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = [batch for batch in batches if len(batch)]
        if not batches:
            return
        rows = pa.Table.from_batches(batches).combine_chunks()
        del batches
        own, partners = rows["own"].chunk(0), rows["partners"].chunk(0)
        hidx = rows["hidx"].chunk(0).fill_null(-1).to_numpy(zero_copy_only=False)
        sizes, lengths = own.value_lengths().to_numpy().astype("int64"), partners.value_lengths().to_numpy().astype("int64")
        items, item = np.unique(own.flatten().to_numpy(), return_inverse=True)
        others, other = np.unique(partners.flatten().to_numpy(), return_inverse=True)
        other = other.astype("int32")
        if heavy:
            item_bits, other_bits = signatures(item, len(items), sizes, hidx), signatures(other, len(others), lengths, hidx)
        itself = np.minimum(np.searchsorted(others, items), len(others) - 1)
        itself[others[itself] != items] = -1

        # the baskets of each item, one item after another; those of heavy users are in the signatures
        basket = np.repeat(np.arange(len(sizes)), sizes)
        order = np.argsort(item, kind="stable")
        order = order[hidx[basket[order]] < 0]
        item, basket, starts = item[order], basket[order], np.cumsum(lengths) - lengths
        first = np.searchsorted(item, np.arange(len(items) + 1))
        pairs = np.concatenate([[0], np.cumsum(lengths[basket])])[first]

        a = 0
        while a < len(items):
            b = min(max(a + 1, np.searchsorted(pairs, pairs[a] + STEP_PAIRS, "right") - 1), a + STEP_ITEMS, len(items))
            if b == a + 1:  # maybe more pairs than fit at once
                users = np.zeros(len(others), "int64")
                step = max(1, int(STEP_PAIRS * (first[b] - first[a]) // max(1, pairs[b] - pairs[a])))
                for i in range(first[a], first[b], step):
                    met = basket[i:min(i + step, first[b])]
                    users += np.bincount(other[_spans(starts[met], lengths[met])], minlength=len(others))
                partner = np.flatnonzero(users)
                place, users = np.zeros(len(partner), "int64"), users[partner]
            else:
                met = basket[first[a]:first[b]]
                key = np.repeat(item[first[a]:first[b]] - a, lengths[met]) * len(others) + other[_spans(starts[met], lengths[met])]
                key.sort()
                ends = np.flatnonzero(np.concatenate([key[1:] != key[:-1], [True]])) if len(key) else np.zeros(0, "int64")
                users = np.diff(ends, prepend=-1)
                place, partner = np.divmod(key[ends], len(others))
            good = partner != itself[a + place]
            place, partner, users = place[good], partner[good], users[good]
            if len(place):
                if heavy:
                    users = users + np.bitwise_count(item_bits[a + place] & other_bits[partner]).sum(axis=1, dtype="int64")
                # most users first, then the lower id, in one number
                most = users.max() + 1
                key = (place * most + most - 1 - users) * len(others) + partner
                key.sort()
                begins = np.searchsorted(place, np.arange(b - a + 1))
                kept = np.minimum(np.diff(begins), k)
                rank = _spans(np.zeros(b - a, "int64"), kept)
                best, partner = np.divmod(key[_spans(begins[:-1], kept)], len(others))
                place, fewer = np.divmod(best, most)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(items[a + place]), pa.array(others[partner]), pa.array(most - 1 - fewer),
                     pa.array((rank + 1).astype("int32"))], ["item", "other", "users", "rank"])
            a = b

    return count


def _heavy_partners(sigs: DataFrame, dims: int, k: int, block_rows: int) -> DataFrame:
    """(item, other, users) for the k best partners of each item by heavy overlap alone."""
    keyed = sigs.withColumn("sid", F.xxhash64("sig"))
    distinct = keyed.select("sid", "sig").distinct()
    clashes = distinct.groupBy("sid").count().filter("count > 1").limit(1).count()
    if clashes:
        raise RuntimeError("two item signatures share a hash; widen the signature key")
    # a bit for each heavy user: the search makes vectors of them where it needs them
    eight = F.transform(F.sequence(F.lit(0), F.lit((dims - 1) // 8)), lambda byte: F.aggregate(
        F.filter("sig", lambda i: F.floor(i / 8) == byte), F.lit(0).cast("long"),
        lambda total, i: total + F.pow(F.lit(2), 7 - i % 8).cast("long")))
    vec = F.unhex(F.array_join(F.transform(eight, lambda byte: F.lpad(F.hex(byte), 2, "0")), ""))
    w = Window.partitionBy("sid").orderBy("item")
    reps = keyed.withColumn("r", F.row_number().over(w)).filter(F.col("r") <= k + 1)
    best = top_k_exact(
        distinct.select(F.col("sid").alias("qid"), vec.alias("unit")),
        reps.select(F.col("item").alias("cid"), vec.alias("unit")),
        k + 1, exclude_self=False, block_rows=block_rows,
    ).filter(F.col("score") > 0)
    return (
        keyed.select("item", "sid")
        .join(best.select(F.col("qid").alias("sid"), F.col("cid").alias("other"),
                          F.col("score").cast("long").alias("users")), "sid")
        .filter(F.col("item") != F.col("other"))
        .select("item", "other", "users")
    )
