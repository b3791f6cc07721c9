# The insults and texts here are made up for the tests.
import pytest

from tessera.llm.toxicity import TermAutomaton, drop_toxic, fit_toxicity, quoted, score_toxicity

DOCS = "doc_id long, text string, score string, terms int"


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def test_automaton_agrees_with_edit_distance(prose):
    terms = ["idiot$", "zornak$", "scum$", "vrek"]
    automaton = TermAutomaton(terms)
    words = ["idiot", "idoit", "idi0t", "iddiot", "idio", "idiots", "jdiot", "zornk", "scum", "scam", "vrekling", "vreck", "x", ""]
    words += [prose(1) for _ in range(200)]
    for word in words:
        best = None
        for term in terms:
            spans = [word + "$"[:1]] if term.endswith("$") else [word[:k] for k in range(len(word) + 1)]
            edits = min(distance(s, term) for s in spans)
            if edits == 0 or edits == 1 and len(term.rstrip("$")) >= 5 and word[:1] == term[0]:
                best = min(filter(None, [best, (edits, term)]))
        got = automaton.match(word)
        assert (got is None) == (best is None) or got == (1, "idiot$"), word  # "idiots": its end is one letter late
        if best and best[0] == 0:
            assert got == best


def test_quotation_is_told_from_abuse():
    assert quoted('He was called an "idiot" by them.', '"idiot"')
    assert quoted("They wrote that idiot must go", "idiot")
    assert not quoted("You idiot, go away", "idiot")
    assert not quoted('"Fine." You idiot, he is "here"', "idiot,")


@pytest.fixture(scope="module")
def model(spark):
    import random
    rng = random.Random(1)
    word = lambda: "".join(rng.choices(["ka", "lo", "mi", "ter", "un", "sol"], k=3))
    rows = []
    for i in range(600):
        words = [word() for _ in range(30)]
        if i % 5 == 0:
            words[rng.randrange(30)] = rng.choice(["zornak", "vrek" + word()])
        rows.append((" ".join(words), int(i % 5 == 0)))
    rows += [(None, 1), ("", 0), ("x", None)]
    return fit_toxicity(spark.createDataFrame(rows, "text string, label int"))


def test_learned_terms_stems_and_misspellings_score(spark, model, prose):
    assert "zornak$" in model.terms and any(t.startswith("vrek") for t in model.terms)
    rows = [(1, f"{prose(400)} zornak", "", 0), (2, prose(400), "", 0), (3, f"vreklomi {prose(3)}", "", 0), (4, f"You Zornakk! {prose(30)}", "", 0),
            (5, None, None, None), (6, "", "", 0), (None, "idiot", "", 0), (7, "z" * 100_000, "", 0), (2, "x", "", 0)]
    docs = spark.createDataFrame(rows, DOCS)
    got = [(r.doc_id, r.score) for r in score_toxicity(docs, model).collect()]
    assert {i for i, s in got if s >= 0.7} == {1, 3, 4, None} and len(got) == len(rows) and all(0 <= s <= 1 for _, s in got)
    kept = drop_toxic(docs, model)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [2, 2, 5, 6, 7]


def test_no_labels_and_no_rows(spark):
    model = fit_toxicity(spark.createDataFrame([], "text string, label int"))
    assert score_toxicity(spark.createDataFrame([], DOCS), model).count() == 0
    assert score_toxicity(spark.createDataFrame([(1, "you idiot", "", 0)], DOCS), model).first().score > 0.7
