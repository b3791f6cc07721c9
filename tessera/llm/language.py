"""Language identification with a character language model for each language.

The models are interpolated Kneser-Ney over the letters of words. Each keeps
its n-grams as sorted arrays of hashes, found by binary search. A text gets the
language with the lowest cross-entropy a letter, and is accepted if that is no
worse than nearly all the labelled texts of the language had.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.shingles import mix
from tessera.llm.store import keep, slices
from tessera.llm.words import WordMemo

ORDER = 4
DISCOUNT = 0.75
LETTERS = 5000  # characters that may follow any other, for those never seen
#: Labelled texts a language that a model learns from, about.
TEXTS_PER_LANGUAGE = 1000
NOT_LETTERS = re.compile(r"[\W\d_]+")


def letter_grams(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the grams that end at each letter (row n: its n-gram), hashes of
    the letters before it (row n: the last n), and the letters of each word. The
    end of a word counts as a letter."""
    pad = "\x02" * (ORDER - 1)
    text = "".join(f"{pad}{w}\x03" for w in words)
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32).astype(np.uint64)
    lengths = np.array([len(w) + 1 for w in words], dtype=np.int64)
    starts = np.cumsum(lengths + ORDER - 1) - (lengths + ORDER - 1)
    letters = np.ones(len(codes), dtype=bool)
    for k in range(ORDER - 1):
        letters[starts + k] = False
    at = np.flatnonzero(letters)
    grams, before = np.zeros((2, ORDER + 1, len(at)), dtype=np.uint64)
    with np.errstate(over="ignore"):
        for n in range(1, ORDER + 1):
            grams[n] = mix(grams[n - 1] + codes[at - n + 1] + np.uint64(n << 32))
        for n in range(1, ORDER):
            before[n] = mix(before[n - 1] + codes[at - n] + np.uint64(n << 32))
    return grams, before, lengths


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


class LetterModel:
    """Interpolated Kneser-Ney over letters, from {word: count}."""

    def __init__(self, counts: dict[str, int]):
        words = list(counts)
        grams, before, lengths = letter_grams(words)
        seen = np.repeat(np.array([counts[w] for w in words], dtype=np.float64), lengths)
        self.grams: list[tuple[np.ndarray, np.ndarray]] = []
        self.backoffs: list[tuple[np.ndarray, np.ndarray]] = []
        tallies = []
        for order in range(ORDER, 0, -1):  # lower orders count the different letters before a gram
            keys, first, place = np.unique(grams[order], return_index=True, return_inverse=True)
            count = np.bincount(place, seen)
            tallies.append((order, keys, first, count))
            seen = np.zeros(grams.shape[1])
            seen[first] = 1
        lower = np.full(grams.shape[1], 1 / LETTERS)
        for order, keys, first, count in reversed(tallies):
            pasts, place = np.unique(before[order - 1][first], return_inverse=True)
            total, kinds = np.bincount(place, count), np.bincount(place)
            backoff = DISCOUNT * kinds / total
            chance = np.maximum(count - DISCOUNT, 0) / total[place] + backoff[place] * lower[first]
            self.grams.append((keys, np.log(chance)))
            self.backoffs.append((pasts, np.log(backoff)))
            at, _ = _find(keys, grams[order])
            lower = chance[at]

    def surprise(self, grams: np.ndarray, before: np.ndarray) -> np.ndarray:
        """Minus the log chance of each letter."""
        out, open_ = np.zeros(grams.shape[1]), np.arange(grams.shape[1])
        for order in range(ORDER, 0, -1):
            keys, logs = self.grams[order - 1]
            at, found = _find(keys, grams[order][open_])
            out[open_[found]] -= logs[at[found]]
            open_ = open_[~found]
            keys, logs = self.backoffs[order - 1]
            at, found = _find(keys, before[order - 1][open_])
            out[open_[found]] -= logs[at[found]]
        out[open_] += np.log(LETTERS)
        return out


@dataclass
class LanguageModel:
    """A letter model and an acceptance limit for each language."""

    letters: dict[str, LetterModel]
    limits: dict[str, float] = field(default_factory=dict)


class Entropies:
    """Sums over texts: letters, and surprise in each language."""

    def __init__(self, models: list[LetterModel]):
        self.models = models
        self.memo = WordMemo(self._describe)

    def _describe(self, words: list[str]) -> np.ndarray:
        clean = [NOT_LETTERS.sub("", w).lower() for w in words]
        sums = np.zeros((len(words), len(self.models) + 1), dtype=np.float32)
        full = [i for i, w in enumerate(clean) if w]
        if full:
            grams, before, lengths = letter_grams([clean[i] for i in full])
            sums[full, 0] = lengths
            for k, model in enumerate(self.models, 1):
                sums[full, k] = np.add.reduceat(model.surprise(grams, before), np.cumsum(lengths) - lengths)
        return sums

    def __call__(self, texts: list[str | None]) -> np.ndarray:
        words = [(t or "").split() for t in texts]
        self.memo.meet(words)
        distinct = list(set().union(*words))
        values = np.array([self.memo[w] for w in distinct]).reshape(-1, len(self.models) + 1)
        place = dict(zip(distinct, range(len(distinct))))
        return np.array([values[[place[w] for w in own]].sum(axis=0, dtype=np.float64) if own else np.zeros(values.shape[1])
                         for own in words])


def fit_languages(labelled: DataFrame, per_language: int = TEXTS_PER_LANGUAGE) -> LanguageModel:
    """Learn from (text, lang) rows; those with a null are left out.

    About ``per_language`` texts of each language are used, picked by hash.
    """
    rows = labelled.select("text", "lang").dropna().withColumn("pick", F.pmod(F.xxhash64("text"), F.lit(1_000_000)))
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageModel({})
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, 1_000_000 * per_language // n + 1)])
    rows = keep(rows.filter(F.col("pick") < share[F.col("lang")]).select("text", "lang"))

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for part in slices(frame, "text"):
                seen = Counter((lang, w) for text, lang in zip(part["text"], part["lang"]) for w in text.split())
                yield pd.DataFrame([(lang, NOT_LETTERS.sub("", w).lower(), n) for (lang, w), n in seen.items()],
                                   columns=["lang", "word", "n"])

    words = rows.mapInPandas(count, "lang string, word string, n long").filter("word <> ''").groupBy("lang", "word").agg(
        F.sum("n").alias("n")).toPandas()
    model = LanguageModel({lang: LetterModel(dict(zip(own["word"], own["n"]))) for lang, own in words.groupby("lang")})
    if not model.letters:
        return model
    langs = list(model.letters)

    def own_entropy(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals = Entropies(list(model.letters.values()))
        for frame in frames:
            for part in slices(frame, "text"):
                sums = totals(part["text"].tolist())
                own = [sums[i, langs.index(lang) + 1] / max(1, sums[i, 0]) if lang in langs else 0.0 for i, lang in enumerate(part["lang"])]
                yield pd.DataFrame({"lang": part["lang"], "entropy": own})

    limits = rows.mapInPandas(own_entropy, "lang string, entropy double").groupBy("lang").agg(
        F.percentile_approx("entropy", 0.99, 1000).alias("limit")).collect()
    model.limits = {r["lang"]: r["limit"] + 0.5 for r in limits}
    return model


def identify_languages(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, lang_pred, score, accepted) for every row of ``docs``.

    ``score`` is the share of the language among all learned ones, and half of
    that for texts unlike any of them, which are not accepted. Texts that are
    null or have no letter are ``und`` with score 0. Other columns are not read.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    langs = np.array([*model.letters, "und"], dtype=object)
    limits = np.array([model.limits.get(x, np.inf) for x in model.letters] + [0.0])

    def predict(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals = Entropies(list(model.letters.values()))
        for frame in frames:
            for part in slices(frame, "text"):
                sums = totals(part["text"].tolist())
                letters = sums[:, 0]
                known = (letters > 0) & (len(model.letters) > 0)
                best, least, score = np.full(len(part), len(langs) - 1), np.full(len(part), np.inf), np.zeros(len(part))
                if known.any():
                    entropy = sums[known, 1:] / letters[known, None]
                    best[known], least[known] = entropy.argmin(axis=1), entropy.min(axis=1)
                    weight = np.minimum(letters[known], 50)[:, None]
                    score[known] = 1 / np.exp((least[known, None] - entropy) * weight).sum(axis=1)
                accepted = least <= limits[best]
                yield pd.DataFrame({"id": part["id"].to_numpy(), "lang_pred": langs[best], "score": np.where(accepted, score, score / 2),
                                    "accepted": accepted})

    id_type = texts.schema["id"].dataType.simpleString()
    return texts.mapInPandas(predict, f"id {id_type}, lang_pred string, score double, accepted boolean").withColumnRenamed("id", id_col)
