"""Toxicity scores from a learned lexicon that also catches misspelled terms.

The lexicon holds whole words and word stems that mark toxic texts. It is a
trie; intersecting it with Levenshtein automata gives one automaton that reads a
word once and knows every term within one edit. Its states are made as words
call for them. How much a term says, exact or misspelled, quoted or not, is
learned from labelled texts.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.shingles import shingle_sets
from tessera.llm.store import keep, slices
from tessera.llm.words import WordMemo

#: Insults that count before any text is labelled; "$" ends a word, other terms are stems.
BASE_TERMS = ["idiot$", "moron$", "stupid$", "scum$", "loser$", "pathetic$", "worthless$", "disgusting$"]
#: Labelled texts that a model learns from at most.
LABELLED_ROWS = 20_000
#: Chance that a text is toxic, by (edits, quoted), before the labels say more.
BELIEF = {(0, False): 0.95, (1, False): 0.75, (0, True): 0.4, (1, True): 0.25}
BELIEF_WEIGHT = 4
WORD = re.compile(r"\w+")
REPORTING = re.compile(r"\b(said|says|called|wrote|writes|quoted?|cited?|the word|the term)\b[^.!?\n]*$", re.I)
OPENING, CLOSING = "\"“„«", "\"”“»"


class TermAutomaton:
    """Finds the terms that a word starts with, give or take one edit.

    The first letter has to be right, and terms under five letters have to be
    exact.
    """

    def __init__(self, terms: list[str]):
        self.children: list[dict[str, int]] = [{}]
        self.term: dict[int, str] = {}
        for term in terms:
            node = 0
            for letter in term:
                if letter not in self.children[node]:
                    self.children[node][letter] = len(self.children)
                    self.children.append({})
                node = self.children[node][letter]
            self.term[node] = term
        self.states: dict[tuple, int] = {}
        self.accepts: list[tuple[int, str] | None] = []
        self.members: list[tuple] = []
        self.steps: list[dict[str, int]] = []
        self.dead, self.start = self._state({}), self._state({0: 0})

    def _state(self, edits: dict[int, int]) -> int:
        key = tuple(sorted(edits.items()))
        if key not in self.states:
            self.states[key] = len(self.members)
            self.members.append(key)
            self.steps.append({})
            found = [(e, self.term[n]) for n, e in key if n in self.term and (e == 0 or len(self.term[n].rstrip("$")) >= 5)]
            self.accepts.append(min(found, default=None))
        return self.states[key]

    def _step(self, state: int, letter: str) -> int:
        after: dict[int, int] = {}

        def reach(node: int, edits: int) -> None:
            if edits < after.get(node, 2):
                after[node] = edits

        for node, edits in self.members[state]:
            below = self.children[node]
            if letter in below:
                reach(below[letter], edits)
            if edits == 0 and node:
                reach(node, 1)  # a letter too many
                for child in below.values():
                    reach(child, 1)  # a wrong letter
                    if letter in self.children[child]:
                        reach(self.children[child][letter], 1)  # a missing letter
        return self._state(after)

    def match(self, word: str) -> tuple[int, str] | None:
        """(edits, term) of the best term, or None."""
        state, best = self.start, None
        for letter in word + "$":
            following = self.steps[state].get(letter)
            if following is None:
                following = self.steps[state][letter] = self._step(state, letter)
            state = following
            if state == self.dead:
                break
            found = self.accepts[state]
            if found and (best is None or found < best):
                best = found
        return best


@dataclass
class ToxicityModel:
    """Terms, the chance of toxicity that each kind of hit stands for, and the
    chance without any hit."""

    terms: list[str]
    chances: dict[tuple[str, int, bool], float] = field(default_factory=dict)
    without: float = 0.02

    def chance(self, hit: tuple[str, int, bool]) -> float:
        return self.chances.get(hit, BELIEF[hit[1:]])

    def score(self, hits: set[tuple[str, int, bool]]) -> float:
        """The chance of the strongest hit, a little less if there are few."""
        return max([self.without, *(self.chance(h) * (1 - 0.02 / len(hits)) for h in hits)])


class TermFinder:
    """Hits of a lexicon in texts."""

    def __init__(self, terms: list[str]):
        self.automaton = TermAutomaton(terms)
        self.memo = WordMemo(lambda words: [
            min(filter(None, map(self.automaton.match, WORD.findall(w.lower()))), default=None) for w in words])

    def hits(self, texts: list[str | None]) -> Iterator[set[tuple[str, int, bool]]]:
        """For each text its (term, edits, quoted) hits."""
        words = [(t or "").split() for t in texts]
        self.memo.meet(words)
        for text, own in zip(texts, words):
            found = {(w, hit) for w in set(own) if (hit := self.memo[w])}
            yield {(hit[1], hit[0], quoted(text, word)) for word, hit in found}


def quoted(text: str, word: str, window: int = 120) -> bool:
    """Whether each occurrence of ``word`` is reported rather than said: between
    quotation marks, or after a reporting word of its sentence."""
    at = text.find(word)
    while at >= 0:
        before, after = text[max(0, at - window):at + 1], text[at + len(word) - 1:at + len(word) + window]
        marks = max(map(before.rfind, OPENING))
        between = marks >= 0 and any(c in after for c in CLOSING) and before.count('"') % 2 == (before[marks] == '"')
        if not between and not REPORTING.search(before[:-1]):
            return False
        at = text.find(word, at + len(word))
    return True


def choose_terms(counts: pd.DataFrame, toxic: int, clean: int) -> list[str]:
    """Stems and words that mark toxic texts beyond chance.

    ``counts`` has (term, bad, good): in how many toxic and clean texts a word
    starts so. Of nested stems the shortest decides, lengthened for as long as
    nearly all its texts agree.
    """
    rate = max(1, toxic) / max(2, toxic + clean)
    least = max(3, math.ceil(math.log(1e-7) / math.log(rate))) if rate < 1 else math.inf
    able = counts[(counts.bad >= least) & (counts.bad >= 0.9 * (counts.bad + counts.good))]
    support = dict(zip(able.term, able.bad))
    chosen: list[str] = []
    for stem in sorted(support, key=lambda t: (len(t), t)):
        if any(stem[:k] in support for k in range(1, len(stem))):
            continue
        longer = [t for t in support if t.startswith(stem) and support[t] >= 0.95 * support[stem]]
        chosen.append(max(longer, key=lambda t: (len(t), t)))
    return chosen


def fit_toxicity(labelled: DataFrame, most: int = LABELLED_ROWS) -> ToxicityModel:
    """Learn from (text, label) rows; label 1 is toxic, others with null label or text are left out.

    At most ``most`` rows are used, those with the least hash. Of near copies
    (equal least shingle) one counts.
    """

    def sketch(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for part in slices(frame, "text", 400_000):
                firsts = [int(s[0]) >> 1 if len(s) else 0 for s in shingle_sets(part["text"].tolist())]
                yield part.assign(sketch=firsts)

    rows = labelled.select("text", F.col("label").cast("int").alias("label")).dropna()
    rows = rows.mapInPandas(sketch, "text string, label int, sketch long").dropDuplicates(["sketch", "label"])
    rows = keep(rows.orderBy("sketch").limit(most).repartition("sketch").select("text", "label"))

    def stems(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for part in slices(frame, "text", 400_000):
                seen = {0: Counter(), 1: Counter()}
                for text, label in zip(part["text"], part["label"]):
                    words = {w + "$" for w in WORD.findall(text.lower())}
                    seen[int(label == 1)].update({w[:k] for w in words for k in range(3, min(len(w), 12) + 1)} | words)
                terms = list(seen[0].keys() | seen[1].keys())
                yield pd.DataFrame({"term": terms, "bad": [seen[1][t] for t in terms], "good": [seen[0][t] for t in terms]})

    sizes = {r["toxic"]: r["count"] for r in rows.groupBy((F.col("label") == 1).alias("toxic")).count().collect()}
    toxic, clean = sizes.get(True, 0), sizes.get(False, 0)
    counts = rows.mapInPandas(stems, "term string, bad long, good long").groupBy("term").agg(
        F.sum("bad").alias("bad"), F.sum("good").alias("good")).filter("bad >= 3 and bad >= 9 * good").toPandas()
    chosen = choose_terms(counts, toxic, clean)
    terms = sorted({*chosen, *BASE_TERMS})

    def weigh(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        finder = TermFinder(terms)
        for frame in frames:
            for part in slices(frame, "text"):
                yield pd.DataFrame([(*hit, int(label == 1)) for hits, label in zip(finder.hits(part["text"].tolist()), part["label"])
                                    for hit in hits or {("", 0, False)}], columns=["term", "edits", "quoted", "bad"])

    told = rows.mapInPandas(weigh, "term string, edits int, quoted boolean, bad int").groupBy("term", "edits", "quoted").agg(
        F.sum("bad").alias("bad"), F.count("*").alias("n")).collect()
    model = ToxicityModel(terms)
    for r in told:
        if r.term:
            belief = BELIEF[r.edits, r.quoted]
            model.chances[r.term, r.edits, r.quoted] = (r.bad + BELIEF_WEIGHT * belief) / (r.n + BELIEF_WEIGHT)
        else:
            model.without = min(0.3, (r.bad + 0.1) / (r.n + 5))
    return model


def drop_toxic(docs: DataFrame, model: ToxicityModel, least: float = 0.7, text_col: str = "text") -> DataFrame:
    """``docs`` without the rows whose text scores ``least`` or more; same columns."""

    @F.pandas_udf("boolean")
    def clean(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        finder = TermFinder(model.terms)
        for batch in batches:
            parts = [finder.hits(part["text"].tolist()) for part in slices(batch.to_frame("text"), "text")]
            yield pd.Series([model.score(hits) < least for part in parts for hits in part], dtype=bool)

    return docs.filter(clean(F.col(text_col)))


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, score, terms) for every row of ``docs``. Null and empty texts score as texts
    without a hit. Other columns are not read."""
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def score(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        finder = TermFinder(model.terms)
        for frame in frames:
            for part in slices(frame, "text"):
                hits = list(finder.hits(part["text"].tolist()))
                yield pd.DataFrame({
                    "id": part["id"].to_numpy(),
                    "score": [model.score(h) for h in hits],
                    "terms": [sorted({t.rstrip("$") for t, _, _ in h}) for h in hits]})

    id_type = texts.schema["id"].dataType.simpleString()
    return texts.mapInPandas(score, f"id {id_type}, score double, terms array<string>").withColumnRenamed("id", id_col)
