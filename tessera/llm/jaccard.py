"""Documents that share most of their word shingles, joined exactly.

1. *Signatures.* The hash range is cut into segments. Two sets that differ in
   at most D shingles leave one of D + 1 segments alike, so equal segment
   hashes lead to every pair that can reach the required similarity. Large sets
   get fewer segments, as long as a pair at the very limit is missed less than
   once in 10^9 cases. Segments of sets under 64 shingles may be empty, so these
   take their rarest shingles instead: in one order of all shingles, two sets with
   the required overlap share one of their first ones (prefix filter).
2. *Groups.* Documents with an equal segment gather around the least of them,
   their leader. That takes a minimum and a join, never pairs within a group.
3. *T-occurrence search.* Each leader looks for its members in cells of bounded
   size: an inverted index maps shingles to documents, the short lists are
   merged and counted, and the long ones are only probed (by binary search) for
   documents that can still reach the overlap, as in DivideSkip.
4. Members that their leader did not reach search their whole group in the same
   way, blocks of them against blocks of the group. So each pair of a group is
   either connected already or is compared, and no task holds a whole group.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.shingles import mix, shingle_sets
from tessera.llm.store import keep, slices, small
from tessera.operators.components import connected_components

CELL_ROWS = 2000
#: Sets with fewer shingles are found by their rarest ones.
SMALL_SET = 64
#: Shingles of small sets that are broadcast at most, as rows of two numbers.
FREQUENT_SHINGLES = 500_000


def segment_count(size: int, percent: int) -> int:
    """Segments for sets of up to ``size`` shingles."""
    differ = (100 - percent) * 2 * size // (100 + percent)
    most = differ + 1
    return next((m for m in range(1, most) if m * math.exp(-differ / m) >= 20.7), most)


def signatures(shingles: np.ndarray, percent: int) -> np.ndarray:
    """Hashes of the segments of a sorted set: for its size class (sizes from
    2^c to 2^(c+1)), and for the next one if a similar set can lie there.
    Classes of small sets have none."""
    size, found = len(shingles), []
    if not size:
        return np.zeros(0, np.int64)
    own = size.bit_length() - 1
    with np.errstate(over="ignore"):
        total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(shingles))])
        for c in (own, own + 1) if 100 * size >= percent << (own + 1) else (own,):
            if 2 << c <= SMALL_SET:
                continue
            m = _segments(c, percent)
            edges = (np.arange(1, m, dtype=np.float64) * (2.0 ** 64 / m)).astype(np.uint64)
            cuts = np.concatenate([[0], np.searchsorted(shingles, edges), [size]])
            sums = total[cuts[1:]] - total[cuts[:-1]]
            salt = np.arange(m, dtype=np.uint64) + np.uint64(c << 40)
            found.append(mix(sums + mix(salt))[cuts[1:] > cuts[:-1]])
    return np.concatenate([np.zeros(0, np.uint64), *found]).view(np.int64)


def rarest_shingles(sets: DataFrame, percent: int) -> DataFrame:
    """(node, key): the first shingles of each small set (``node``, ``shingles``) in an
    order that puts frequent ones last. Any two sets similar enough share a key."""
    counts = keep(sets.select(F.explode("shingles").alias("key")).groupBy("key").agg(F.count("*").alias("n")).filter("n > 1"))
    # No more than FREQUENT_SHINGLES can have this count; all rarer ones are in order of their hashes.
    least = 2 + (counts.agg(F.sum("n")).first()[0] or 0) // FREQUENT_SHINGLES
    ranked = sets.select("node", F.explode("shingles").alias("key")).join(F.broadcast(counts.filter(F.col("n") >= least)), "key", "left")
    size = F.size("order")
    first = ranked.groupBy("node").agg(F.sort_array(F.collect_list(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "key"))).alias("order"))
    return first.select("node", F.explode(F.slice("order", F.lit(1), size - F.ceil(size * percent / 100).cast("int") + 1)).alias("first")).select(
        "node", "first.key")


_COUNTS: dict[tuple[int, int], int] = {}


def _segments(size_class: int, percent: int) -> int:
    key = (size_class, percent)
    if key not in _COUNTS:
        _COUNTS[key] = segment_count(2 << size_class, percent)
    return _COUNTS[key]


class OccurrenceIndex:
    """Inverted lists of one cell's documents."""

    def __init__(self, sets: list[np.ndarray]):
        self.sizes = np.array([len(s) for s in sets], dtype=np.int64)
        tokens = np.concatenate(sets)
        docs = np.repeat(np.arange(len(sets)), self.sizes)
        order = np.argsort(tokens, kind="stable")
        self.docs = docs[order]
        self.tokens, self.starts = np.unique(tokens[order], return_index=True)
        self.ends = np.append(self.starts[1:], len(tokens))
        self.places = np.repeat(np.arange(len(self.tokens)), self.ends - self.starts) * len(sets) + self.docs

    def search(self, query: np.ndarray, percent: int) -> np.ndarray:
        """Documents whose set has a similarity to ``query`` of ``percent`` or more."""
        at = np.searchsorted(self.tokens, query)
        at[at == len(self.tokens)] = 0
        lists = at[self.tokens[at] == query]
        least = -(-percent * len(query) // 100)
        if len(lists) < least:
            return np.zeros(0, np.int64)
        lengths = self.ends[lists] - self.starts[lists]
        lists = lists[np.argsort(lengths, kind="stable")]
        skipped = min(least - 1, int(least / (1 + 0.1 * math.log2(lengths.max() + 1))))
        merged, probed = lists[:len(lists) - skipped], lists[len(lists) - skipped:]
        spans = self.ends[merged] - self.starts[merged]
        within = np.arange(spans.sum()) - np.repeat(np.cumsum(spans) - spans, spans)
        counts = np.bincount(self.docs[np.repeat(self.starts[merged], spans) + within], minlength=len(self.sizes))
        able = np.flatnonzero(counts >= least - skipped)
        overlap = counts[able]
        if skipped and len(able):
            wanted = (probed[:, None] * len(self.sizes) + able[None, :]).ravel()
            place = np.minimum(np.searchsorted(self.places, wanted), len(self.places) - 1)
            overlap = overlap + (self.places[place] == wanted).reshape(len(probed), -1).sum(axis=0)
        return able[100 * overlap >= percent * (len(query) + self.sizes[able] - overlap)]


def _search_cell(rows: pd.DataFrame, percent: int) -> pd.DataFrame:
    """Links that connect the documents of one cell: enough to join all that
    are similar, not all pairs."""
    ids = rows["node"].to_numpy()
    sets = [np.frombuffer(b, np.uint64) for b in rows["shingles"]]
    parent = np.arange(len(ids))

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    index, links = OccurrenceIndex(sets), []
    for q in np.flatnonzero(rows["asks"].to_numpy()):
        for d in index.search(sets[q], percent):
            a, b = root(q), root(d)
            if a != b:
                parent[b] = a
                links.append((ids[q], ids[d]))
    return pd.DataFrame(links, columns=["src", "dst"], dtype="int64")


def _links(tasks: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Search cells: ``tasks`` has (leader, node, asks). The nodes of a group that ask are
    cut into rows, all its others into columns, and each row meets each column."""
    def parts(rows):
        return F.ceil(F.count_if(rows) / CELL_ROWS).cast("int")

    sizes = tasks.groupBy("leader").agg(parts(F.col("asks")).alias("rows"), parts(~F.col("asks")).alias("columns")).filter(
        "rows > 0 and columns > 0")

    def block(count: str, own):
        """The node's own part, or all parts for nodes of the other side."""
        return F.explode(F.when(own, F.array(F.pmod(F.xxhash64("node"), F.col(count)).cast("int"))).otherwise(
            F.sequence(F.lit(0), F.col(count) - 1)))

    placed = tasks.join(sizes, "leader").withColumn("row", block("rows", F.col("asks"))).withColumn("column", block("columns", ~F.col("asks")))
    cells = max(1, tasks.count() // CELL_ROWS)
    placed = placed.select("node", "asks", F.when(F.col("rows") * F.col("columns") > 1, F.xxhash64("leader", "row", "column")).otherwise(
        F.pmod(F.xxhash64("leader"), F.lit(cells))).alias("cell"))
    placed = keep(placed.groupBy("cell", "node").agg(F.max("asks").alias("asks")))
    return sets.join(small(placed), "node").groupBy("cell").applyInPandas(
        lambda rows: _search_cell(rows, percent), "src long, dst long")


def similar_documents(docs: DataFrame, percent: int = 85, width: int = 4,
                      id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_shingles, component_id) for every row of ``docs``.

    Two texts link when ``100 * intersection >= percent * union`` of their
    shingle sets (see :func:`tessera.llm.shingles.shingle_sets`). The component
    is the least id reachable by links. Null and empty texts have no shingles,
    link with nothing and are their own component. Rows that share an id count
    as separate texts. A row without an id takes the component of its equals,
    or null. Other columns are not read.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("node"), F.col(text_col).alias("text"))

    def describe(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for part in slices(frame, "text", 400_000):
                sets = shingle_sets(part["text"].tolist(), width)
                yield pd.DataFrame({
                    "node": part["node"].astype("Int64"), "n_shingles": [len(s) for s in sets],
                    "digest": [hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets],
                    "signatures": [signatures(s, percent) for s in sets],
                    "shingles": [s.view(np.int64) if len(s) < SMALL_SET else s[:0].view(np.int64) for s in sets]})

    described = keep(texts.mapInPandas(
        describe, "node long, n_shingles long, digest binary, signatures array<long>, shingles array<long>"))
    rows = described.select("node", "n_shingles", "digest")
    equal = keep(rows.filter("digest is not null").groupBy("digest").agg(F.min("node").alias("first")))
    copies = keep(rows.join(equal, "digest").filter("node <> first").select("node").distinct())
    single = described.filter("node is not null").join(small(copies), "node", "left_anti")
    keys = single.select("node", F.explode("signatures").alias("key")).union(rarest_shingles(single.select("node", "shingles"), percent))
    leaders = keys.groupBy("key").agg(F.min("node").alias("leader"), F.max("node").alias("last")).filter("leader < last")
    groups = keep(keys.join(leaders.select("key", "leader"), "key").filter("node <> leader").select("leader", "node").distinct())

    def pack(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for part in slices(frame, "text", 400_000):
                sets = shingle_sets(part["text"].tolist(), width)
                yield pd.DataFrame({"node": part["node"], "shingles": [s.tobytes() for s in sets]})

    members = keep(groups.select("node").union(groups.select("leader")).distinct())
    sets = keep(texts.join(small(members), "node", "left_semi").mapInPandas(pack, "node long, shingles binary"))
    asked = groups.select("leader", F.col("leader").alias("node"), F.lit(True).alias("asks")).distinct()
    near = keep(_links(asked.union(groups.select("leader", "node", F.lit(False))), sets, percent))
    labels = connected_components(near)

    of = lambda name: labels.select(F.col("node").alias(name), F.col("component").alias(f"{name}_component"))
    told = groups.join(of("node"), "node", "left").join(of("leader"), "leader", "left").withColumn(
        "asks", ~F.coalesce(F.col("node_component") == F.col("leader_component"), F.lit(False)))
    told = keep(told.select("leader", "node", "asks"))
    open_groups = told.groupBy("leader").agg(F.max("asks").alias("open"), F.count("*").alias("n")).filter("open and n > 1")
    rest = told.join(open_groups.select("leader"), "leader", "left_semi")
    rest = keep(rest.filter("asks").union(rest.withColumn("asks", F.lit(False))))
    more = _links(rest, sets, percent)
    labels = connected_components(near.union(more))

    classes = equal.join(labels, F.col("first") == F.col("node"), "left").select(
        "digest", F.coalesce("component", "first").alias("class"))
    return rows.join(classes, "digest", "left").select(
        F.col("node").alias(id_col), "n_shingles", F.coalesce("class", "node").alias("component_id"))


def keep_one_of_each(docs: DataFrame, percent: int = 80, width: int = 5, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with only the least id of each group of similar documents; same
    columns. Rows without an id stay."""
    groups = similar_documents(docs, percent, width, id_col, text_col)
    copies = keep(groups.filter(F.col(id_col) != F.col("component_id")).select(F.col(id_col).alias("copy")).distinct())
    return docs.join(small(copies), docs[id_col] == copies["copy"], "left_anti")
