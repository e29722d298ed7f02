"""Approximate nearest neighbours by largest inner product: NN-descent graphs, greedy search.

Building one graph over all vectors would shuffle them many times over. They are dealt once to cells
of near vectors instead. A task builds the graph of a cell, and searches it for the queries that may
have neighbours there.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from restock.llm.scratch import Scratch

#: Neighbours kept per vector, and links from others followed beside them.
DEGREE = 20
REVERSE = 12
#: Vectors compared with each other to start a graph, and how often.
LEAF = 256
FORESTS = 2
#: A graph is done once a round changes less than this share of its neighbours.
FEW_CHANGES = 0.02
#: Rounds after which it is used as it is; a wider search makes up for what it lacks.
MOST_ROUNDS = 20
#: Usual vectors of a cell. Small tables have smaller cells, down to the second number, for up to so many tasks.
CELL, SMALL_CELL, TASKS = 32_768, 4_096, 16
#: Vectors to which the cells are fitted, at least, and per cell.
FITTED, FITTED_PER_CELL = 4_096, 64
#: Nodes a search starts from (half of them the longest), and queries that search together.
ENTRIES = 64
BLOCK = 64
#: Both the cells that a query visits and the search in each are widened until they hold this share
#: of the true answers to so many queries.
RECALL = 0.98
SAMPLE = 100


def usable(vectors: DataFrame) -> DataFrame:
    """Vectors of the usual length, with finite components that are not all zero."""
    good = vectors.select("vec_id", "embedding").where(
        F.coalesce(~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
                   & F.exists("embedding", lambda x: x != 0), F.lit(False)))
    usual = good.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return good.where(F.size("embedding") == (usual.n if usual else 0))


def _stacked(vectors: pd.Series) -> np.ndarray:
    return np.stack(vectors.to_list())


def _level(x: np.ndarray, longest: float) -> np.ndarray:
    """One more component makes all vectors as long as the longest: the nearest then have the largest products."""
    x = x.astype(np.float64) / longest
    return np.hstack([x, np.sqrt(np.maximum(0, 1 - np.square(x).sum(axis=1, keepdims=True)))])


class _Cells:
    """Centres of near vectors, fitted to a sample by k-means. Cells that turn out too large are cut in parts."""

    def __init__(self, sample: np.ndarray, count: int, longest: float):
        self.longest = longest
        x = _level(sample, longest)
        self.centres = x[:count]
        for _ in range(10):
            cell = self.of(sample)
            sums = np.zeros_like(self.centres)
            np.add.at(sums, cell, x)
            sizes = np.bincount(cell, minlength=len(sums))[:, None]
            self.centres = np.where(sizes > 0, sums / np.maximum(sizes, 1), self.centres)
        self.parts = np.ones(len(self.centres), np.int64)

    def of(self, x: np.ndarray) -> np.ndarray:
        return np.argmax(2 * _level(x, self.longest) @ self.centres.T - np.square(self.centres).sum(axis=1), axis=1)

    def order(self, queries: np.ndarray) -> np.ndarray:
        """The cells from the most to the least promising one, for each query."""
        return np.argsort(-(queries.astype(np.float64) @ self.centres[:, :-1].T), axis=1, kind="stable")

    def parts_of(self, cells: np.ndarray) -> np.ndarray:
        """The numbers of all parts of some cells."""
        ends = np.cumsum(self.parts)
        return np.concatenate([np.arange(ends[c] - self.parts[c], ends[c]) for c in cells])


def _nearest_of(ids: np.ndarray, near: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The nearest of each row's candidates, each once."""
    order = np.argsort(ids, axis=1, kind="stable")
    ids, near = np.take_along_axis(ids, order, 1), np.take_along_axis(near, order, 1)
    near[:, 1:][ids[:, 1:] == ids[:, :-1]] = -np.inf
    top = np.argpartition(-near, most - 1, axis=1)[:, :most]
    return np.take_along_axis(ids, top, 1), np.take_along_axis(near, top, 1)


def _around(links: np.ndarray, near: np.ndarray) -> np.ndarray:
    """The neighbours of each node, and the nearest of the nodes that have it as theirs (or itself, for want of more)."""
    n, degree = links.shape
    of, other = np.repeat(np.arange(n), degree), links.ravel()
    order = np.lexsort((-near.ravel(), other))
    of, other = of[order], other[order]
    nth = np.arange(len(other)) - np.searchsorted(other, other)
    back = np.repeat(np.arange(n)[:, None], REVERSE, axis=1)
    back[other[nth < REVERSE], nth[nth < REVERSE]] = of[nth < REVERSE]
    return np.hstack([links, back])


def neighbour_graph(x: np.ndarray) -> np.ndarray:
    """NN-descent (Dong et al., 2011): for each row of x, the numbers of near rows to go on to.

    Groups of rows on the same sides of random planes give each row its first neighbours. Each round
    then compares it with its neighbours' neighbours, which are often neighbours too.
    """
    n, draw = len(x), np.random.default_rng(7)
    degree = min(DEGREE, n - 1)
    if not degree:
        return np.zeros((n, 1), np.int64)
    squares = np.square(x).sum(axis=1)
    links, near = np.zeros((n, 0), np.int64), np.zeros((n, 0), np.float32)
    for _ in range(FORESTS):
        sides = (x - x.mean(axis=0)) @ draw.normal(size=(x.shape[1], 16)).astype(np.float32) > 0
        found, found_near = np.zeros((n, degree), np.int64), np.zeros((n, degree), np.float32)
        for leaf in np.array_split(np.lexsort(sides.T), max(1, n // LEAF)):
            each = 2 * x[leaf] @ x[leaf].T - squares[leaf]
            np.fill_diagonal(each, -np.inf)
            top = np.argpartition(-each, degree - 1, axis=1)[:, :degree]
            found[leaf], found_near[leaf] = leaf[top], np.take_along_axis(each, top, 1)
        links, near = _nearest_of(np.hstack([links, found]), np.hstack([near, found_near]), degree)
    for _ in range(MOST_ROUNDS):
        around, changes = _around(links, near), 0
        for start in range(0, n, BLOCK):
            rows = np.arange(start, min(n, start + BLOCK))
            ids = np.sort(around[around[rows]].reshape(len(rows), -1), axis=1)
            each = 2 * (x[ids] @ x[rows][:, :, None])[:, :, 0] - squares[ids]
            each[ids == rows[:, None]] = -np.inf
            ids, each = _nearest_of(np.hstack([links[rows], ids]), np.hstack([near[rows], each]), degree)
            changes += (each > near[rows].min(axis=1, keepdims=True)).sum() - (near[rows] > near[rows].min(axis=1, keepdims=True)).sum()
            links[rows], near[rows] = ids, each
        if changes <= FEW_CHANGES * degree * n:
            break
    return _around(links, near)


class _Cell:
    """The vectors of a cell and their graph, in which equal vectors are one node."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, most: int):
        order = np.argsort(ids, kind="stable")
        self.ids, self.vectors, self.most = ids[order], vectors[order], most
        nodes, node = np.unique(self.vectors, axis=0, return_inverse=True)
        self.rows = np.argsort(node.ravel(), kind="stable")  # of each node, by id
        self.sizes = np.bincount(node.ravel())
        lengths = np.sqrt(np.square(nodes.astype(np.float64)).sum(axis=1))
        level = _level(nodes, lengths.max())
        self.around = neighbour_graph((level - level.mean(axis=0)).astype(np.float32))
        self.nodes = (nodes / lengths.max()).astype(np.float32)
        some = np.random.default_rng(7).permutation(len(nodes))[:ENTRIES // 2]
        self.entries = np.union1d(np.argsort(-lengths, kind="stable")[:ENTRIES // 2], some)
        self.width = 0

    def reached(self, queries: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Greedy search: the best nodes for each query that lead on from the entries, and their products.

        What one query reaches is scored for all of them. The search ends once it has followed the
        best ``width`` nodes of every query.
        """
        seen, followed = np.zeros((2, len(self.nodes)), bool)
        best, near, fresh = np.zeros((len(queries), 0), np.int64), np.zeros((len(queries), 0), np.float32), self.entries
        while len(fresh):
            seen[fresh] = True
            best = np.hstack([best, np.tile(fresh, (len(queries), 1))])
            near = np.hstack([near, queries @ self.nodes[fresh].T])
            if best.shape[1] > width:
                top = np.argpartition(-near, width - 1, axis=1)[:, :width]
                best, near = np.take_along_axis(best, top, 1), np.take_along_axis(near, top, 1)
            ahead = np.unique(best[~followed[best]])
            followed[ahead] = True
            fresh = np.unique(self.around[ahead])
            fresh = fresh[~seen[fresh]]
        return best, near

    def _wide_enough(self, queries: np.ndarray) -> int:
        width, most = 2 * self.most, min(self.most, len(self.nodes))
        last = -np.partition(-(queries @ self.nodes.T), most - 1, axis=1)[:, most - 1:most]
        while width < len(self.nodes):
            right = sum((self.reached(queries[k:k + 1], width)[1] >= last[k] - 1e-6).sum().clip(max=most) for k in range(len(queries)))
            if right >= RECALL * most * len(queries):
                break
            width *= 2
        return width

    def search(self, ids: np.ndarray, vectors: np.ndarray) -> Iterator[pd.DataFrame]:
        """The best rows for each query but its own: (query_id, found), with exact products."""
        queries = (vectors / np.sqrt(np.square(vectors.astype(np.float64)).sum(axis=1, keepdims=True))).astype(np.float32)
        self.width = self.width or self._wide_enough(queries[:SAMPLE])
        copies = np.arange(min(self.most + 1, self.sizes.max()))
        first = np.cumsum(self.sizes) - self.sizes
        for k in range(0, len(ids), BLOCK):
            own, x = ids[k:k + BLOCK, None], vectors[k:k + BLOCK].astype(np.float64)
            best, near = self.reached(queries[k:k + BLOCK], self.width)
            best = np.take_along_axis(best, np.argsort(-near, axis=1, kind="stable")[:, :2 * self.most], 1)[:, :, None]
            there = (copies < self.sizes[best]).reshape(len(x), -1)
            rows = self.rows[np.where(copies < self.sizes[best], first[best] + copies, 0)].reshape(len(x), -1)
            scores = (self.vectors[rows].astype(np.float64) @ x[:, :, None])[:, :, 0]
            scores[~there | (self.ids[rows] == own)] = -np.inf
            order = np.lexsort((self.ids[rows], -scores), axis=1)[:, :self.most]
            found = zip(own[:, 0].tolist(), np.take_along_axis(scores, order, 1).tolist(), self.ids[np.take_along_axis(rows, order, 1)].tolist())
            yield pd.DataFrame([(q, [{"less": -s, "vec_id": i} for s, i in zip(each, other) if s > -np.inf]) for q, each, other in found],
                               columns=["query_id", "found"])


def _searched(most: int):
    """For ``mapInPandas``: rows come by part, in each the vectors before the queries."""
    def searched(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part, held, cell = None, [], None
        for batch in batches:
            for (number, query), rows in batch.groupby(["part", "query"]):
                if number != part:
                    part, held, cell = number, [], None
                some = rows["vec_id"].to_numpy(), _stacked(rows["embedding"])
                if not query:
                    held.append(some)
                elif held or cell:
                    if not cell:
                        cell, held = _Cell(*map(np.concatenate, zip(*held)), most), []
                    yield from cell.search(*some)
    return searched


def nearest(vectors: DataFrame, query_ids: DataFrame, most: int = 20) -> DataFrame:
    """The vectors with the largest inner product for each query: query_id, rank, vec_id, score.

    vectors: vec_id and embedding; query_ids: vec_id of the rows to search for, whose own row is
    no answer. All vectors are in a graph; equal ones are one node, of which enough rows are
    listed. The search is approximate: it is widened until it finds RECALL of the true answers to a
    sample of the queries. The scores are exact, and ties go to the smaller vec_id.
    Vectors that are null, zero, of unusual length or not finite take no part. Other columns are
    ignored; vec_id is taken to be unique. Without usable vectors the result is empty.
    """
    asked = query_ids.select("vec_id", F.lit(True).alias("asked")).distinct()
    good = Scratch(vectors.sparkSession, "neighbours").save(
        usable(vectors).join(asked, "vec_id", "left"), **{"parquet.enable.dictionary": "false"})
    squares = F.aggregate("embedding", F.lit(0.0), lambda s, x: s + x.cast("double") * x)
    count, longest = good.agg(F.count(F.lit(1)), F.max(F.sqrt(squares))).first()
    size = min(CELL, max(SMALL_CELL, count // TASKS))
    wanted = count // size + 1

    def some(rows: DataFrame, n: int) -> pd.DataFrame:
        return rows.select("vec_id", "embedding").orderBy(F.xxhash64("vec_id"), "vec_id").limit(n).toPandas()

    fitted = some(good, max(FITTED, FITTED_PER_CELL * wanted))
    cells = _Cells(_stacked(fitted["embedding"]) if count else np.zeros((1, 1)), wanted, longest or 1.0)
    visited = _cells_to_visit(good, some(good.where("asked"), SAMPLE), cells, most)

    @F.pandas_udf("long")
    def cell(x: pd.Series) -> pd.Series:
        return pd.Series(cells.of(_stacked(x)) if len(x) else [], dtype="int64")

    for number, n in good.groupBy(cell("embedding")).count().collect():
        cells.parts[number] = -(-n // (2 * size))

    @F.pandas_udf("long")
    def part(x: pd.Series, draw: pd.Series) -> pd.Series:
        own = cells.of(_stacked(x)) if len(x) else np.zeros(0, np.int64)
        return pd.Series(np.cumsum(cells.parts)[own] - 1 - draw.to_numpy() % cells.parts[own], dtype="int64")

    @F.pandas_udf("array<long>")
    def parts(x: pd.Series) -> pd.Series:
        return pd.Series([cells.parts_of(c[:visited]) for c in cells.order(_stacked(x))] if len(x) else [], dtype=object)

    dealt = good.select(part("embedding", F.xxhash64("vec_id")).alias("part"), F.lit(False).alias("query"), "vec_id", "embedding").union(
        good.where("asked").select(F.explode(parts("embedding")), F.lit(True), "vec_id", "embedding"))
    found = (dealt.repartition(int(cells.parts.sum()), "part").sortWithinPartitions("part", "query")
             .mapInPandas(_searched(most), "query_id long, found array<struct<less:double,vec_id:long>>"))
    return (found.groupBy("query_id").agg(F.slice(F.sort_array(F.flatten(F.collect_list("found"))), 1, most).alias("found"))
            .select("query_id", F.posexplode("found").alias("nth", "x"))
            .select("query_id", (F.col("nth") + 1).alias("rank"), "x.vec_id", (-F.col("x.less")).alias("score")))


def _cells_to_visit(good: DataFrame, sample: pd.DataFrame, cells: _Cells, most: int) -> int:
    """In how many cells a query has RECALL of its true answers, by comparing a few queries with all vectors."""
    if not len(sample):
        return 1
    ids, queries = sample["vec_id"].to_numpy(), _stacked(sample["embedding"]).astype(np.float64)
    turn = np.argsort(cells.order(queries), axis=1)

    def best(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                x = _stacked(batch["embedding"])
                near = queries @ x.astype(np.float64).T
                near[ids[:, None] == batch["vec_id"].to_numpy()] = -np.inf
                top = np.argsort(-near, axis=1, kind="stable")[:, :most]
                yield pd.DataFrame({"query_id": np.repeat(ids, top.shape[1]), "score": np.take_along_axis(near, top, 1).ravel(),
                                    "turn": np.take_along_axis(turn, cells.of(x)[top], 1).ravel()})

    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "turn")
    turns = (good.select("vec_id", "embedding").mapInPandas(best, "query_id long, score double, turn long")
             .where("score > double('-infinity')").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
             .groupBy("turn").count().orderBy("turn").collect())
    held = np.cumsum([r["count"] for r in turns])
    return turns[int(np.searchsorted(held, RECALL * held[-1]))].turn + 1 if turns else 1
