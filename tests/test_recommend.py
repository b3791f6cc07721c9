import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tessera.sources.tables import Tables


def test_block_search_matches_bruteforce_with_ties(spark):
    from tessera.operators.neighbours import top_k_exact
    import itertools
    # small made-up vectors with exact ties (duplicates) and a same-group exclusion
    vecs = {1: [1.0, 0.0], 2: [1.0, 0.0], 3: [0.0, 1.0], 4: [0.6, 0.8], 5: [-1.0, 0.0], 6: [0.6, 0.8]}
    groups = {1: 1, 2: 1, 3: 2, 4: 2, 5: 3, 6: 3}
    df = spark.createDataFrame([(i, v, groups[i]) for i, v in vecs.items()], "id bigint, unit array<double>, grp bigint")
    got = top_k_exact(df.select(F.col("id").alias("qid"), "unit", "grp"),
                      df.select(F.col("id").alias("cid"), "unit", "grp"), 2, block_rows=2)
    got = {(r.qid, r.rank): r.cid for r in got.collect()}
    for q in vecs:
        cands = [c for c in vecs if c != q and groups[c] != groups[q]]
        best = sorted(cands, key=lambda c: (-sum(a * b for a, b in zip(vecs[q], vecs[c])), c))[:2]
        assert [got[(q, 1)], got[(q, 2)]] == best


def test_cooccurrence_bruteforce_with_hot_user(spark):
    from tessera.operators.cooccurrence import top_k_cooccurring
    import collections
    import random
    rng = random.Random(3)
    # made-up holdings: user 0 holds most items (the hot account), user 1 a
    # large share, the rest a few each; repeated rows included
    rows = [(0, i) for i in range(60)] + [(1, i) for i in range(0, 60, 2)] + [(1, 5), (1, 5)]
    for u in range(2, 40):
        rows += [(u, rng.randrange(70)) for _ in range(rng.randrange(1, 6))]
    df = spark.createDataFrame(rows, "user bigint, item bigint")
    held = collections.defaultdict(set)
    for u, i in rows:
        held[u].add(i)
    counts = collections.Counter()
    for items in held.values():
        for a in items:
            for b in items:
                if a != b:
                    counts[(a, b)] += 1
    for max_heavy, min_degree in [(1, 10), (2, 10), (5, 0), (0, 0)]:
        got = top_k_cooccurring(df, 3, max_heavy=max_heavy, min_heavy_degree=min_degree, block_rows=7)
        got = {(r.item, r.rank): (r.other, r.users) for r in got.collect()}
        want = {}
        for a in {a for a, _ in counts}:
            best = sorted(((b, c) for (x, b), c in counts.items() if x == a), key=lambda p: (-p[1], p[0]))[:3]
            for r, p in enumerate(best, 1):
                want[(a, r)] = p
        assert got == want, (max_heavy, min_degree)


@pytest.mark.parametrize("most_held,step,max_heavy", [(1 << 23, 1 << 21, 0), (60, 50, 0), (60, 50, 2)])
def test_cooccurrence_sends_baskets_not_pairs(spark, monkeypatch, most_held, step, max_heavy):
    import collections
    from tessera.operators import cooccurrence
    monkeypatch.setattr(cooccurrence, "STEP_PAIRS", step)
    # made-up holdings: a few users with many items, an item that everyone holds, rows without user or item
    rng = np.random.default_rng(11)
    held = {u: {500, *rng.integers(0, 80, 40 if u < 3 else 4).tolist()} for u in range(40)}
    rows = [(u, i) for u, items in held.items() for i in items] + [(None, 1), (None, 2), (1, None), (1, 500)]
    got = cooccurrence.top_k_cooccurring(spark.createDataFrame(rows, "user bigint, item bigint"), 4, max_heavy=max_heavy,
                                         min_heavy_degree=10, most_held=most_held)
    users = collections.Counter((a, b) for items in held.values() for a in items for b in items if a != b)
    want = set()
    for a in {a for a, _ in users}:
        best = sorted((-n, b) for (x, b), n in users.items() if x == a)[:4]
        want |= {(a, b, -n, rank) for rank, (n, b) in enumerate(best, 1)}
    assert {tuple(r) for r in got.collect()} == want
    # no shuffle deals out rows by pairs of items
    assert not re.search(r"hashpartitioning\(item#\w+, (item|other)#", got._jdf.queryExecution().executedPlan().toString())

    # the same task in steps of few pairs, over all baskets at once
    lists = [sorted(items) for items in held.values()]
    batch = pa.RecordBatch.from_arrays([pa.array([None] * len(lists), "int32"), pa.array(lists), pa.array(lists)], ["hidx", "own", "partners"])
    found = pa.Table.from_batches(cooccurrence._count_partners(4, 0)(iter([batch])))
    assert set(zip(*(found[name].to_pylist() for name in ("item", "other", "users", "rank")))) == want


@pytest.mark.parametrize("block_rows", [7, 4096])
def test_search_within_cells_matches_brute_force(spark, block_rows):
    from tessera.operators.neighbours import top_k_within
    rng = np.random.default_rng(5)
    # made up: cell 0 holds most rows, cell 3 has queries only, cell 4 candidates only
    asked = [(int(c), i, rng.normal(size=4).tolist()) for i, c in enumerate([0] * 40 + [1] * 5 + [2] + [3] * 3)]
    held = [(int(c), 20 + i, rng.normal(size=4).tolist()) for i, c in enumerate([0] * 50 + [1] * 2 + [2] * 9 + [4] * 8)]
    got = top_k_within(spark.createDataFrame(asked, "cell long, qid long, unit array<double>"),
                       spark.createDataFrame(held, "cell long, cid long, unit array<double>"), 3, block_rows=block_rows)
    want = set()
    for cell, qid, q in asked:
        scored = sorted((-float(np.dot(q, v)), cid) for other, cid, v in held if other == cell and cid != qid)
        want |= {(qid, cid, rank) for rank, (_, cid) in enumerate(scored[:3], 1)}
    assert {(r.qid, r.cid, r["rank"]) for r in got.collect()} == want


def test_search_sends_vectors_to_few_blocks(spark):
    from tessera.operators.neighbours import _in_blocks
    units = spark.range(60_000).select(F.col("id").alias("qid"), F.array(F.lit(1.0)).alias("unit"))
    tasks = 2 * spark.sparkContext.defaultParallelism
    assert _in_blocks(units, units.withColumnRenamed("qid", "cid"), 10, 131_072).count() <= 60_000 * (1 + tasks)


def test_search_leaves_out_skipped_candidates_and_orders_late_ones(spark):
    from tessera.operators.neighbours import top_k_exact
    rng = np.random.default_rng(8)
    # made up: whole-numbered vectors with many ties, and candidates that get better and better
    held = [rng.integers(-3, 4, 5) * (1 + i // 300) for i in range(1500)]
    asked = [(i, rng.integers(-3, 4, 5), rng.choice(1500, 400 * (i % 3), replace=False)) for i in range(30)]
    got = top_k_exact(
        spark.createDataFrame([(i, v.astype(float).tolist(), s.tolist() if len(s) else None) for i, v, s in asked],
                              "qid long, unit array<double>, skip array<long>"),
        spark.createDataFrame([(i, v.astype(float).tolist()) for i, v in enumerate(held)], "cid long, unit array<double>"), 20)
    want = {(q, c, rank) for q, v, s in asked for rank, (_, c) in enumerate(
        sorted((-int(v @ x), c) for c, x in enumerate(held) if c != q and c not in set(s.tolist()))[:20], 1)}
    assert {(r.qid, r.cid, r["rank"]) for r in got.collect()} == want


def test_lists_found_in_one_task_are_not_sent_again(spark):
    from tessera.operators.neighbours import top_k_exact
    # made up: enough queries for a block in every task, two of them with the same id
    units = spark.range(60_000).select((F.col("id") % 59_999).alias("qid"), F.array(F.cos("id"), F.sin("id")).alias("unit"))
    found = top_k_exact(units, units.filter("qid < 40").withColumnRenamed("qid", "cid"), 3)
    assert "Window" not in found._jdf.queryExecution().executedPlan().toString()
    got = found.filter("qid = 0").orderBy("rank").collect()
    angles = [(0, 0.0), (0, 59_999.0)]
    want = sorted((-np.cos(a - b), c) for _, a in angles for c, b in [*((i, float(i)) for i in range(40)), (0, 59_999.0)] if c != 0)[:3]
    assert [(r.cid, r["rank"]) for r in got] == [(c, i) for i, (_, c) in enumerate(want, 1)]
