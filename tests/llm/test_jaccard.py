import re

from pyspark.sql import functions as F

from tessera.llm import jaccard
from tessera.llm.jaccard import similar_documents

SCHEMA = "doc_id long, text string, component_id string, node int"


def brute_force(rows, percent=85):
    """{id: (set size, least id reachable)} by comparing all pairs."""
    sets = {}
    for i, text, *_ in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        words = re.findall(r"[^\x20\x09-\x0D]+", lower)
        sets[i] = {tuple(words[k:k + 4]) for k in range(max(1, len(words) - 3))} if words else set()
    label = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                if label[a] < label[b] and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                    label[b], changed = label[a], True
    return {i: (len(sets[i]), label[i]) for i in sets}


def edited(prose, text, changes):
    words = text.split()
    for _ in range(changes):
        words[prose.rng.randrange(len(words))] = prose(1)
    return " ".join(words)


def texts(prose):
    rows = []
    for size in (1, 3, 4, 9, 12, 60, 200, 700):
        base = prose(size)
        rows += [base, base, base.upper(), edited(prose, base, 1), edited(prose, base, max(1, size // 40)), edited(prose, base, size // 12)]
    shared = prose(60)
    rows += [shared + " " + prose(20) for _ in range(10)] + [shared + "\n" + prose(3) for _ in range(10)]
    rows += [None, "", "  \n", " ", "x" * 100_000, prose(20_000)]
    prose.rng.shuffle(rows)
    return [(100 + i, t, "other", i) for i, t in enumerate(rows)]


def test_matches_all_pairs_comparison(spark, prose):
    rows = texts(prose)
    got = similar_documents(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == brute_force(rows)
    assert len(got) == len(rows)


def test_large_group_is_searched_in_slices(spark, prose, monkeypatch):
    monkeypatch.setattr(jaccard, "CELL_ROWS", 25)
    base = prose(150)
    rows = [(i, edited(prose, base, prose.rng.randint(1, 6)), "", i) for i in range(160)]
    got = similar_documents(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == brute_force(rows)


def test_missing_and_repeated_ids_and_no_rows(spark):
    rows = [(None, "a b c d e", "", 1), (4, "a b c d e", "", 1), (4, "a b c d e", "", 1), (None, "z", "", 1), (7, None, None, None)]
    got = sorted((r.doc_id or 0, r.component_id or 0) for r in similar_documents(spark.createDataFrame(rows, SCHEMA)).collect())
    assert got == [(0, 0), (0, 4), (4, 4), (4, 4), (7, 7)]
    assert similar_documents(spark.createDataFrame([], SCHEMA).withColumn("x", F.lit(1))).count() == 0


def test_short_near_copies_are_all_found(spark, prose, monkeypatch):
    monkeypatch.setattr(jaccard, "FREQUENT_SHINGLES", 1000)
    rows = []
    for n in range(3000):
        text = prose(9 + n % 60)
        rows += [(2 * n, text, "", 0), (2 * n + 1, f"{text} {prose(1)}", "", 0)]
    got = {r.doc_id: r.component_id for r in similar_documents(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {i: i - i % 2 for i in got} and len(got) == 6000


def test_unlike_texts_with_a_common_passage_are_searched_in_blocks(spark, prose, monkeypatch):
    monkeypatch.setattr(jaccard, "CELL_ROWS", 20)
    passage, rows = prose(40), []
    for n in range(60):
        text = f"{passage} {prose(12)}"
        rows += [(2 * n, text, "", 0), (2 * n + 1, f"{text} {prose(1)}", "", 0)]
    got = similar_documents(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == brute_force(rows)
