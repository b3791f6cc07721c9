"""Top-k search over vectors.

``top_k_exact`` cuts queries and candidates into blocks. Every pair of blocks is
one partition, whose task holds the query block and reads the candidates past it,
so memory follows the query block and no pair is ever written out as a row. As
blocks are large, each vector is sent to a few partitions only. Where queries alone
make enough blocks, each meets all candidates in one task and its list is done
there; only otherwise are lists of several tasks merged. Products are
first taken in single precision; only those that may reach a query's k-th best
score so far are computed in double precision and compared exactly.

``top_k_lists`` is the same search with one row per query. Notes on queries and
candidates travel with the vectors, so long lists need no joins afterwards.

``top_k_ivf`` is an inverted-file search: k-means centroids partition the
candidates, and each query meets the candidates of its nearest cells only.

``top_k_within`` searches among candidates of the query's own cell.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Rows of a block at most, and bytes that the lists of a query block may take.
BLOCK_ROWS = 131_072
LIST_BYTES = 192 << 20
#: Products that are computed at once: few enough to stay in a processor's cache.
TILE = 1 << 18
STEP_ROWS = 1024
NO_ID = np.iinfo("int64").min  # stands for null


def unit_vectors(df: DataFrame, vector: str = "vector", dims: int | None = None) -> DataFrame:
    """Rows with a non-null, non-zero vector, divided by its Euclidean norm (double)."""
    v = F.col(vector)
    norm = F.sqrt(F.aggregate(v, F.lit(0.0), lambda acc, x: acc + x.cast("double") * x.cast("double")))
    ok = v.isNotNull() & (norm > 0)
    if dims is not None:
        ok = ok & (F.size(v) == dims)
    return df.filter(ok).withColumn("unit", F.transform(v, lambda x: F.try_divide(x.cast("double"), norm)))


def list_width(k: int) -> int:
    """Places for the candidates of a query: the k best and some that came since."""
    return k + k // 2 + 16


class QueryBlock:
    """Queries and the ``k`` best candidates that each has met so far."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int, exclude_self: bool = True,
                 groups: np.ndarray | None = None, skipped: tuple[np.ndarray, np.ndarray] | None = None):
        self.ids, self.vectors, self.k, self.exclude_self, self.groups = ids, vectors, k, exclude_self, groups
        self.single = vectors.astype("float32")
        self.lengths = np.sqrt(np.einsum("ij,ij->i", vectors, vectors))
        self.scores = np.full((len(ids), list_width(k)), -np.inf)
        self.found = np.full(self.scores.shape, NO_ID)
        self.filled = np.zeros(len(ids), "int64")
        self.bounds = np.full(len(ids), -np.inf)
        self.met = 0
        self.notes: list[tuple[np.ndarray, pa.Array]] = []
        self.skipped_ids = None
        if skipped is not None and len(skipped[1]):
            self.skipped_ids, place = np.unique(skipped[1], return_inverse=True)
            self.skipped_pairs = np.unique(skipped[0] * len(self.skipped_ids) + place)

    def meet(self, ids: np.ndarray, vectors: np.ndarray, groups: np.ndarray | None = None,
             rows: np.ndarray | None = None) -> None:
        """Let the queries (only those at ``rows``, if given) meet more candidates."""
        single = vectors.astype("float32")
        # how far a product in single precision may lie from the true one, for a query of length 1
        error = np.sqrt(np.einsum("ij,ij->i", vectors, vectors).max(initial=0)) * (vectors.shape[1] + 8) * 2.0 ** -23
        rows = np.arange(len(self.ids)) if rows is None else rows
        everyone, products, near = len(rows) == len(self.ids), np.empty(TILE, "float32"), np.zeros(TILE + 8, bool)
        a = 0
        while a < len(ids):
            b = min(len(ids), a + min(STEP_ROWS, max(64, self.met)))
            tile, hits, waiting = TILE // (b - a), [], 0
            for start in range(0, len(rows), tile):
                at = slice(start, start + tile) if everyone else rows[start:start + tile]
                asked = self.single[at]
                size = len(asked) * (b - a)
                scores = np.matmul(asked, single[a:b].T, out=products[:size].reshape(len(asked), b - a))
                least = (self.bounds[at] - self.lengths[at] * error).astype("float32")
                np.greater_equal(scores, least[:, None], out=near[:size].reshape(scores.shape))
                near[size:size + 8] = False
                words = np.flatnonzero(near[:size + -size % 8].view("uint64"))  # hits are rare: look at eight at once
                word, byte = np.nonzero(near[:size + -size % 8].reshape(-1, 8)[words])
                hits.append(words[word] * 8 + byte + start * (b - a))
                waiting += len(hits[-1])
                if waiting > TILE or start + tile >= len(rows):
                    row, column = np.divmod(np.concatenate(hits), b - a)
                    for i in range(0, waiting, TILE // 8):
                        part = slice(i, i + TILE // 8)
                        self._take(rows[row[part]], column[part] + a, ids, vectors, groups)
                    hits, waiting = [], 0
            self.met += b - a
            a = b

    def _take(self, rows: np.ndarray, columns: np.ndarray, ids: np.ndarray, vectors: np.ndarray,
              groups: np.ndarray | None) -> None:
        """Add the pairs of ascending ``rows`` and ``columns`` that may be among the best."""
        # summed row by row, so that equal vectors get equal scores wherever they stand
        scores, found = (self.vectors[rows] * vectors[columns]).sum(axis=1), ids[columns]
        good = scores >= self.bounds[rows]
        if self.exclude_self:
            good &= (found != self.ids[rows]) | (found == NO_ID)
        if groups is not None and self.groups is not None:
            good &= (groups[columns] != self.groups[rows]) | (groups[columns] == NO_ID)
        if self.skipped_ids is not None:
            place = np.minimum(np.searchsorted(self.skipped_ids, found), len(self.skipped_ids) - 1)
            pair = rows * len(self.skipped_ids) + place
            at = np.minimum(np.searchsorted(self.skipped_pairs, pair), len(self.skipped_pairs) - 1)
            good &= (self.skipped_ids[place] != found) | (self.skipped_pairs[at] != pair)
        while good.any():
            rows, scores, found = rows[good], scores[good], found[good]
            first = np.flatnonzero(np.concatenate([[True], rows[1:] != rows[:-1]]))
            counts = np.diff(first, append=len(rows))
            place = np.arange(len(rows)) - np.repeat(first, counts) + self.filled[rows]
            fits = place < self.scores.shape[1]
            self.scores[rows[fits], place[fits]] = scores[fits]
            self.found[rows[fits], place[fits]] = found[fits]
            own = rows[first]
            self.filled[own] = np.minimum(self.filled[own] + counts, self.scores.shape[1])
            self._shorten(own[(self.filled[own] == self.scores.shape[1])
                              | (self.filled[own] >= self.k) & (self.bounds[own] == -np.inf)])
            good = ~fits & (scores >= self.bounds[rows])

    def _shorten(self, rows: np.ndarray) -> None:
        """Keep the k best candidates of ``rows``, in order; ties go to the lower id."""
        step = max(1, TILE // self.scores.shape[1])
        for start in range(0, len(rows), step):
            own = rows[start:start + step]
            scores, found = self.scores[own], self.found[own]
            order = np.lexsort((found, -scores), axis=-1)[:, :self.k]
            self.scores[own, self.k:] = -np.inf
            self.scores[own, :self.k] = np.take_along_axis(scores, order, 1)
            self.found[own, :self.k] = np.take_along_axis(found, order, 1)
            self.filled[own] = np.minimum(self.filled[own], self.k)
            self.bounds[own] = self.scores[own, self.k - 1]

    def _merge_copies(self) -> None:
        """Give queries of the same id one list."""
        order = np.argsort(self.ids, kind="stable")
        first = np.flatnonzero(np.concatenate([[True], self.ids[order][1:] != self.ids[order][:-1]]))
        counts = np.diff(first, append=len(order))
        for start, copies in zip(first[counts > 1], counts[counts > 1]):
            rows = order[start:start + copies]
            scores, found = self.scores[rows, :self.k].ravel(), self.found[rows, :self.k].ravel()
            best = np.lexsort((found, -scores))[:self.k]
            self.scores[rows[0], :self.k], self.found[rows[0], :self.k] = scores[best], found[best]
            self.filled[rows[0]] = min(self.k, self.filled[rows].sum())
            self.filled[rows[1:]] = 0

    def best(self, about: pa.Array | None = None) -> Iterator[pa.RecordBatch]:
        """The k best candidates of every query that has any, best first, with the
        notes taken of them and those ``about`` the queries."""
        self._shorten(np.arange(len(self.ids)))
        self._merge_copies()
        if self.notes:
            known = np.concatenate([ids for ids, _ in self.notes])
            places = np.argsort(known, kind="stable")
            known, notes = known[places], pa.chunked_array([note for _, note in self.notes]).combine_chunks()
        answered = np.flatnonzero(self.filled)
        step = max(1, (TILE // 4) // self.k)
        for a in range(0, len(answered), step):
            rows = answered[a:a + step]
            held = np.arange(self.k) < self.filled[rows, None]
            found = self.found[rows, :self.k][held]
            fields = {"cid": pa.array(found, mask=found == NO_ID), "score": pa.array(self.scores[rows, :self.k][held])}
            if self.notes:
                fields["cnote"] = notes.take(pa.array(places[np.searchsorted(known, found)]))
            ends = np.concatenate([[0], np.cumsum(self.filled[rows])]).astype("int32")
            columns = {"qid": pa.array(self.ids[rows], mask=self.ids[rows] == NO_ID)}
            if about is not None:
                columns["qnote"] = about.take(pa.array(rows))
            columns["found"] = pa.ListArray.from_arrays(pa.array(ends), pa.StructArray.from_arrays(list(fields.values()), list(fields)))
            yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))


def _numbers(column: pa.Array) -> np.ndarray:
    return column.fill_null(NO_ID).to_numpy(zero_copy_only=False)


def _matrix(column: pa.Array) -> np.ndarray:
    """Vectors as rows; binary ones hold a component of 0 or 1 in each bit."""
    if pa.types.is_binary(column.type) or pa.types.is_large_binary(column.type):
        bits = np.frombuffer(b"".join(column.to_pylist()), "uint8").reshape(len(column), -1)
        return np.unpackbits(bits, axis=1).astype("float64")
    return column.flatten().to_numpy(zero_copy_only=False).astype("float64", copy=False).reshape(len(column), -1)


def _runs(batch: pa.RecordBatch, keys: list[str]) -> Iterator[pa.RecordBatch]:
    """Slices of ``batch`` whose rows agree in ``keys``."""
    changes = np.zeros(max(0, len(batch) - 1), bool)
    for key in keys:
        column = batch.column(key)
        changes |= pc.not_equal(column[1:], column[:-1]).to_numpy(zero_copy_only=False)
    ends = [0, *(np.flatnonzero(changes) + 1).tolist(), len(batch)]
    for a, b in zip(ends, ends[1:]):
        if b > a:
            yield batch.slice(a, b - a)


def _search(k: int, exclude_self: bool, cells=None, probes: int = 0):
    """Task that reads rows sorted by ``part``, each part's queries before its candidates.

    With ``cells`` (broadcast centroids) a query meets the candidates of its
    ``probes`` nearest cells only, and candidates are sorted by their ``cell``.
    """
    def block_of(asked: list[pa.RecordBatch]) -> tuple[QueryBlock, pa.Array | None]:
        rows = pa.Table.from_batches(asked).combine_chunks()
        column = {name: rows[name].chunk(0) for name in rows.column_names}
        skipped = None
        if "skip" in column:
            skipped = pc.list_parent_indices(column["skip"]).to_numpy().astype("int64"), column["skip"].flatten().to_numpy()
        return QueryBlock(_numbers(column["id"]), _matrix(column["unit"]), k, exclude_self,
                          _numbers(column["grp"]) if "grp" in column else None, skipped), column.get("qnote")

    def nearest_cells(block: QueryBlock) -> np.ndarray:
        """A row of bits for each cell: which queries probe it."""
        probed = np.zeros((len(cells.value), -(-len(block.ids) // 8)), "uint8")
        step = 8 * max(1, TILE // len(cells.value) // 8)
        for a in range(0, len(block.ids), step):
            near = np.argpartition(-(block.vectors[a:a + step] @ cells.value.T), probes - 1, axis=1)[:, :probes]
            chosen = np.zeros((len(near), len(cells.value)), bool)
            np.put_along_axis(chosen, near, True, axis=1)
            probed[:, a // 8:a // 8 + -(-len(near) // 8)] = np.packbits(chosen.T, axis=1)
        return probed

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, asked, block, probed, about = None, [], None, None, None
        for batch in batches:
            for run in _runs(batch, ["part", "is_candidate"] + (["cell"] if cells else [])):
                if run["part"][0].as_py() != part:
                    if block is not None:
                        yield from block.best(about)
                    part, asked, block = run["part"][0].as_py(), [], None
                if not run["is_candidate"][0].as_py():
                    asked.append(run)
                    continue
                if block is None:
                    if not asked:
                        continue
                    (block, about), asked = block_of(asked), []
                    probed = nearest_cells(block) if cells else None
                rows = np.flatnonzero(np.unpackbits(probed[run["cell"][0].as_py()], count=len(block.ids))) if cells else None
                block.meet(_numbers(run["id"]), _matrix(run["unit"]), _numbers(run["grp"]) if "grp" in run.schema.names else None, rows)
                if "cnote" in run.schema.names:
                    block.notes.append((_numbers(run["id"]), run["cnote"]))
        if block is not None:
            yield from block.best(about)

    return search


def _fresh(df: DataFrame) -> DataFrame:
    """Re-alias every column so both sides of a self-join stay distinct."""
    return df.select(*[F.col(c).alias(c) for c in df.columns])


def _keep_best(pairs: DataFrame, k: int) -> DataFrame:
    w = Window.partitionBy("qid").orderBy(F.col("score").desc(), F.col("cid"))
    return pairs.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= k).select(
        "qid", "cid", "score", "rank")


def _together(queries: DataFrame, candidates: DataFrame) -> DataFrame:
    """Both sides (part, qid or cid, unit, ...) as rows of one table."""
    return queries.withColumnRenamed("qid", "id").withColumn("is_candidate", F.lit(False)).unionByName(
        candidates.withColumnRenamed("cid", "id").withColumn("is_candidate", F.lit(True)), allowMissingColumns=True)


def _found(both: DataFrame, search) -> DataFrame:
    """A row (qid[, qnote], found) for every query and partition in which it finds any."""
    noted = {field.name: field.dataType for field in both.schema if field.name in ("qnote", "cnote")}
    pair = T.StructType().add("cid", "long").add("score", "double")
    row = T.StructType().add("qid", "long")
    if "cnote" in noted:
        pair.add("cnote", noted["cnote"])
    if "qnote" in noted:
        row.add("qnote", noted["qnote"])
    return both.mapInArrow(search, row.add("found", T.ArrayType(pair)))


def _split(asked: int, held: int, k: int, tasks: int, block_rows: int) -> tuple[int, int]:
    """Numbers of query and candidate blocks: work for every task where there is
    enough, then as little as possible to send. A vector weighs about as much as
    eight pairs, which are sent only where lists have to be merged."""
    rows = max(1, min(block_rows, LIST_BYTES // (16 * list_width(k))))

    def price(blocks: tuple[int, int]):
        qb, cb = blocks
        return -min(tasks, qb * cb), asked * cb + held * qb + (asked * cb * k // 8 if cb > 1 else 0)

    # few queries are still cut into a block for every task
    return min(((max(1, math.ceil(asked / rows), min(math.ceil(tasks / cb), math.ceil(asked / STEP_ROWS))), cb)
                for cb in range(1, min(tasks, max(1, math.ceil(held / block_rows))) + 1)), key=price)


def _dealt(queries: DataFrame, candidates: DataFrame, k: int, block_rows: int, whole: bool = False) -> tuple[DataFrame, bool]:
    """Both sides, with a partition (``part``) for each pair of blocks, and whether every
    query meets all candidates in one of them (always if ``whole``)."""
    queries, candidates = _fresh(queries), _fresh(candidates)
    tasks = 2 * queries.sparkSession.sparkContext.defaultParallelism
    held = 0 if whole else candidates.count()
    qb, cb = _split(queries.count(), held, k, tasks, block_rows)

    def every(blocks: int):
        return F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))

    q = queries.withColumn("q", F.pmod(F.xxhash64("qid"), F.lit(qb)).cast("int")).withColumn("c", every(cb))
    c = candidates.withColumn("c", F.pmod(F.xxhash64("cid"), F.lit(cb)).cast("int")).withColumn("q", every(qb))
    both = _together(q, c).withColumn("part", F.col("q") * F.lit(cb) + F.col("c")).drop("q", "c")
    return both.repartitionById(qb * cb, "part"), cb == 1


def _in_blocks(*sides, **options) -> DataFrame:
    """The rows of ``_dealt`` alone."""
    return _dealt(*sides, **options)[0]


def _pairs(lists: DataFrame, k: int, done: bool) -> DataFrame:
    """(qid, cid, score, rank) of found candidates, merged over tasks unless ``done``."""
    if not done:
        return _keep_best(lists.select("qid", F.inline("found")), k)
    return lists.select("qid", F.posexplode("found").alias("place", "pair")).select(
        "qid", "pair.cid", "pair.score", (F.col("place") + 1).alias("rank"))


def top_k_exact(queries: DataFrame, candidates: DataFrame, k: int, exclude_self: bool = True,
                block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Exact k best candidates per query by dot product (ties: lower cid).

    ``queries``: (qid, unit[, skip][, grp]) where ``skip`` lists candidates that the
    query must not get; ``candidates``: (cid, unit[, grp]). With ``grp`` on both
    sides a candidate of the query's own group is skipped. Returns (qid, cid,
    score, rank); a qid may repeat only if the caller passes it twice.
    """
    both, done = _dealt(queries, candidates, k, block_rows)
    return _pairs(_found(both.sortWithinPartitions("part", "is_candidate"), _search(k, exclude_self)), k, done)


def top_k_lists(queries: DataFrame, candidates: DataFrame, k: int, exclude_self: bool = True,
                block_rows: int = BLOCK_ROWS) -> DataFrame:
    """The search of ``top_k_exact`` with a row (qid, found) for each query that finds
    any: ``found`` lists (cid, score) from the best on.

    A column ``qnote`` of the queries comes with the row, a column ``cnote`` of the
    candidates with each one found. A task holds the notes of all candidates, so they
    should be short.
    """
    both = _in_blocks(queries, candidates, k, block_rows, whole=True)
    return _found(both.sortWithinPartitions("part", "is_candidate"), _search(k, exclude_self))


def top_k_ivf(queries: DataFrame, candidates: DataFrame, k: int, centroids: np.ndarray, probes: int,
              exclude_self: bool = True, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Approximate k best candidates per query, probing ``probes`` cells.

    ``centroids`` (cells × dims) come from k-means over the candidates; each
    candidate belongs to its nearest cell. Queries are sent to blocks, as in the
    exact search, not to each cell that they probe. Scores are exact dot products
    of the returned pairs.
    """
    cells = queries.sparkSession.sparkContext.broadcast(centroids.astype("float64"))

    @F.pandas_udf("int")
    def nearest(units: pd.Series) -> pd.Series:
        found = [np.argmax(np.stack(units[a:a + STEP_ROWS]) @ cells.value.T, axis=1) for a in range(0, len(units), STEP_ROWS)]
        return pd.Series(np.concatenate(found) if found else [], dtype="int32")

    both, done = _dealt(queries, candidates.withColumn("cell", nearest("unit")), k, block_rows)
    return _pairs(_found(both.fillna(0, ["cell"]).sortWithinPartitions("part", "is_candidate", "cell"),
                         _search(k, exclude_self, cells, min(probes, len(centroids)))), k, done)


def top_k_within(queries: DataFrame, candidates: DataFrame, k: int, exclude_self: bool = True,
                 block_rows: int = BLOCK_ROWS) -> DataFrame:
    """k best candidates per query among candidates of the same ``cell``.

    A query row may appear under several cells. Large cells are cut into blocks of
    queries and of candidates, and every pair of blocks is searched on its own, so
    one crowded cell never lands in one task; the table of cell sizes has one row
    per cell and is broadcast.
    """
    queries, candidates = _fresh(queries), _fresh(candidates)
    rows = max(1, min(block_rows, LIST_BYTES // (16 * list_width(k))))

    def blocks(df: DataFrame, name: str, most: int) -> DataFrame:
        return df.groupBy("cell").agg(F.ceil(F.count("*") / F.lit(most)).cast("int").alias(name))

    sizes = F.broadcast(blocks(queries, "qb", rows).join(blocks(candidates, "cb", block_rows), "cell"))

    def placed(df: DataFrame, id_col: str, own: str, other: str) -> DataFrame:
        return df.join(sizes, "cell").withColumn("own", F.pmod(F.xxhash64(id_col), F.col(own)).cast("int")).withColumn(
            "other", F.explode(F.sequence(F.lit(0), F.col(other) - 1))).drop("qb", "cb")

    def part(*names: str) -> F.Column:
        return F.concat_ws(":", *[F.col(name).cast("string") for name in names])

    q = placed(queries, "qid", "qb", "cb").withColumn("part", part("own", "other", "cell"))
    c = placed(candidates, "cid", "cb", "qb").withColumn("part", part("other", "own", "cell"))
    both = _together(q.drop("own", "other", "cell"), c.drop("own", "other", "cell"))
    return _pairs(_found(both.repartition("part").sortWithinPartitions("part", "is_candidate"), _search(k, exclude_self)), k, False)
