import numpy as np
import pytest

from tessera.llm.language import LETTERS, LetterModel, fit_languages, identify_languages, letter_grams

DOCS = "doc_id long, text string, lang_pred string, score int"
PARTS = {"aa": ["ka", "lo", "mi", "ter", "un"], "bb": ["sch", "ung", "ein", "ver", "ß"], "цц": ["при", "вет", "ска", "зка", "ый"]}


def write(rng, lang, words):
    return " ".join("".join(rng.choices(PARTS[lang], k=rng.randint(1, 4))) for _ in range(words))


def test_chances_after_any_history_sum_to_one():
    model = LetterModel({"banana": 3, "band": 1, "nab": 2, "a": 5})
    alphabet = "band\x03z"  # z stands for all letters never seen
    for past in ("", "b", "ban", "anan", "dddd"):
        total = 0
        for letter in alphabet:
            word = past + letter if letter != "\x03" else past
            grams, before, _ = letter_grams([word])
            at = len(past)
            total += np.exp(-model.surprise(grams[:, at:at + 1], before[:, at:at + 1])[0]) * (LETTERS - 5 if letter == "z" else 1)
        assert total == pytest.approx(1)


def test_held_out_texts(spark, prose):
    rng = prose.rng
    langs = list(PARTS)
    labelled = [(write(rng, lang, 40), lang) for lang in langs for _ in range(60)] + [(None, "aa"), ("x", None), ("123", "dd")]
    model = fit_languages(spark.createDataFrame(labelled, "text string, lang string"))
    rows = [(i, write(rng, langs[i % 3], 1 + i), "", 0) for i in range(3, 60)]
    odd = [(100, None, None, None), (101, "", "", 0), (102, "12 34 !? _", "", 0), (None, write(rng, "bb", 9), "", 0), (103, "q" * 100_000, "", 0)]
    got = identify_languages(spark.createDataFrame(rows + odd, DOCS), model).collect()
    by_id = {r.doc_id: r for r in got}
    assert len(got) == len(rows) + len(odd) and all(0 <= r.score <= 1 for r in got)
    assert np.mean([by_id[i].lang_pred == langs[i % 3] for i, *_ in rows]) > 0.97
    assert [by_id[i].lang_pred for i in (100, 101, 102, None)] == ["und", "und", "und", "bb"]
    assert not by_id[103].accepted and by_id[103].lang_pred in langs


def test_nothing_learned(spark):
    model = fit_languages(spark.createDataFrame([], "text string, lang string"))
    assert identify_languages(spark.createDataFrame([(1, "word", "", 0)], DOCS), model).first().lang_pred == "und"
