"""Filter audits against filters applied one after the other."""

import random
import re
from collections import Counter
from itertools import permutations

from pyspark.sql import functions as F

from tessera.llm.audit import filter_orders, text_failures


def failures(rows):
    """The letters of the filters that each (id, text) fails."""
    first = {}
    for key, text in rows:
        first[text or ""] = min(key, first.get(text or "", key))
    found = []
    for key, text in rows:
        text = text or ""
        words = re.findall("[^\x20\x09-\x0d]+", text)
        tests = {"A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words),
                 "C": 100 * sum("A" <= c <= "Z" for c in text) > 10 * len(text), "D": any(c in "#$%&*|" for c in text), "E": first[text] < key}
        found.append({name for name, fails in tests.items() if fails})
    return found


def made_up_rows(prose):
    rng, texts = random.Random(1), [None, "", "a|b", "  \x0b \x1c ", "É" * 30]
    for _ in range(60):
        text = prose(rng.choice([40, 99, 100, 130]))
        texts.append(rng.choice([text, text.upper(), text + " #", " ".join(text.split()[:60] * 2), rng.choice(texts) or ""]))
    return [(n * 3, rng.choice(["en", "de", None]), t, rng.choice([None, True, False]), rng.choice([None, True, False])) for n, t in enumerate(texts)]


def audit(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string, good boolean, toxic boolean").withColumn("before", F.lit(1))
    failing = text_failures(docs)
    parts = docs.select(F.col("doc_id").alias("id"), F.col("lang").alias("part"), "good", "toxic", "before")
    return failing, filter_orders(parts, failing)


def test_every_order_equals_filters_applied_in_turn(spark, prose):
    rows = made_up_rows(prose)
    found = failures([(r[0], r[2]) for r in rows])
    failing, audited = audit(spark, rows)
    for name, ids in failing.items():
        assert sorted(r.id for r in ids.collect()) == [r[0] for r, own in zip(rows, found) if name in own]
    expected, shapley = {}, Counter()
    for part in {r[1] or "" for r in rows}:
        own = [(r, f) for r, f in zip(rows, found) if (r[1] or "") == part]
        for order in permutations("ABCDE"):
            left = own
            for step, name in enumerate(order, 1):
                gone, left_before = [(r, f) for r, f in left if name in f], left
                left = [(r, f) for r, f in left if name not in f]
                expected[part, "".join(order), step] = (
                    len(left), len(gone), sum(name in f for _, f in own) - len(gone), sum(f == {name} for _, f in own),
                    sum(r[3] is True for r, _ in gone), sum(r[4] is True for r, _ in gone))
                shapley[part, name] += len(left_before) - len(left)
    result = {(r.part, r.filter_order, r.step): r for r in audited.collect()}
    assert result.keys() == expected.keys()
    for key, r in result.items():
        assert (r.kept, r.removed, r.redundant, r.unique_fails, r.good_lost, r.toxic_lost) == expected[key]
        assert r.shapley == shapley[key[0], key[1][key[2] - 1]]


def test_rows_that_share_an_id_go_together_and_empty_tables_have_no_rows(spark, prose):
    rows = [(None, "en", "a|b", None, None), (None, "en", prose(120), None, None), (4, "en", prose(120), None, None)]
    _, audited = audit(spark, rows)
    first = audited.filter("filter_order = 'DABCE' and step = 1").first()
    assert (first.kept, first.removed) == (1, 2)
    assert audit(spark, rows[:0])[1].count() == 0
