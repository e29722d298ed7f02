"""Groups of nearly equal vectors, found by an epsilon grid order join (Boehm et al., 2001).

The vectors, scaled to length one, are sorted by the cells of a grid over the directions in which
they differ most, and cut into blocks. Long intervals of that order are compared first: where two
are provably further apart than the limit, none of their blocks meet. The others are halved again
and again, down to single blocks, whose vectors are then compared.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from restock.llm.components import connected_components
from restock.llm.scratch import Scratch

BLOCK = 1024
#: Grid directions, and how many bits of its place a block gains with each step down.
DIRECTIONS = 8
_STEP = 3


def _usable() -> Column:
    """Whether a vector can link: no null, NaN or infinite component, and not all of them zero."""
    odd = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~odd & F.exists("embedding", lambda x: x != 0), F.lit(False))


def _units(vectors: pa.Array) -> np.ndarray:
    """Lists of components as rows of length one in double precision."""
    x = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.sqrt(np.square(x).sum(axis=1, keepdims=True))


def _directions(vectors: DataFrame, width: int) -> np.ndarray:
    """The orthogonal directions in which the vectors vary most, from sums over all of them."""
    def sums(batches):
        total = np.zeros((width + 1, width + 1))
        for batch in batches:
            x = np.hstack([_units(batch.column("embedding")), np.ones((batch.num_rows, 1))])
            total += x.T @ x
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["k", "x"])

    cells = vectors.select("embedding").mapInArrow(sums, "k long, x double").groupBy("k").agg(F.sum("x")).collect()
    total = np.zeros((width + 1, width + 1))
    for k, x in cells:
        total.flat[k] = x
    mean = total[-1, :-1] / max(total[-1, -1], 1)
    spread = total[:-1, :-1] / max(total[-1, -1], 1) - np.outer(mean, mean)
    return np.linalg.eigh(spread)[1][:, ::-1][:, :DIRECTIONS]


def _blocks(ordered: DataFrame, directions: np.ndarray) -> DataFrame:
    """Cuts every partition into blocks of one label, each with the box that holds its vectors."""
    def blocks(batches):
        part, nth, open_rows = TaskContext.get().partitionId(), 0, None
        names = ["part", "nth", "label", "ids", "copies", "vectors", "low", "high"]

        def block(rows):
            x = _units(rows.column("embedding").combine_chunks())
            at = x @ directions
            return pa.RecordBatch.from_arrays(
                [pa.array([part]), pa.array([nth]), rows.column("label").combine_chunks()[:1],
                 *(pa.array([v.tobytes()]) for v in (rows.column("id").to_numpy(), rows.column("copies").to_numpy(), x)),
                 pa.array([at.min(axis=0).tolist()]), pa.array([at.max(axis=0).tolist()])], names)

        for batch in batches:
            rows = pa.Table.from_batches([batch])
            open_rows = rows if open_rows is None else pa.concat_tables([open_rows, rows])
            while open_rows.num_rows:
                labels = open_rows.column("label").to_numpy()
                end = min(BLOCK, int(np.argmax(np.append(labels != labels[0], True))))
                if end == open_rows.num_rows < BLOCK:
                    break
                yield block(open_rows[:end])
                open_rows, nth = open_rows[end:], nth + 1
        if open_rows is not None and open_rows.num_rows:
            yield block(open_rows)

    return ordered.mapInArrow(blocks, "part long, nth long, label long, ids binary, copies binary, vectors binary, "
                                      "low array<double>, high array<double>")


def _near_blocks(blocks: DataFrame, reach: float, width: int, scratch: Scratch) -> DataFrame:
    """Pairs (a, b) of places of blocks that may hold vectors within ``reach`` of each other."""
    parts, longest = (n or 0 for n in blocks.agg(F.max("part"), F.max("nth")).first())
    bits = longest.bit_length()
    place = F.shiftleft("part", bits) + F.col("nth")
    steps = math.ceil((parts.bit_length() + bits) / _STEP)
    pairs = blocks.sparkSession.createDataFrame([(0, 0)], "a long, b long")
    for step in reversed(range(steps + 1)):
        boxes = blocks.groupBy(F.shiftright(place, step * _STEP).alias("at")).agg(
            F.min("label").alias("first"), F.max("label").alias("last"),
            *(F.min(F.col("low")[k]).alias(f"low{k}") for k in range(width)),
            *(F.max(F.col("high")[k]).alias(f"high{k}") for k in range(width)))
        boxes = boxes.withColumn("within", F.shiftright("at", _STEP) if step < steps else F.lit(0))
        x, y = boxes.alias("x"), boxes.alias("y")
        apart = sum((F.pow(F.greatest(F.col(f"x.low{k}") - F.col(f"y.high{k}"), F.col(f"y.low{k}") - F.col(f"x.high{k}"),
                                      F.lit(0.0)), 2) for k in range(width)), F.lit(0.0))
        pairs = scratch.save(
            pairs.join(x, F.col("a") == F.col("x.within")).join(y, F.col("b") == F.col("y.within"))
            .where("x.at <= y.at and x.first <= y.last and y.first <= x.last")
            .where(apart <= reach * reach).select(F.col("x.at").alias("a"), F.col("y.at").alias("b")))
    return pairs.select(*(F.struct(F.shiftright(c, bits).alias("part"), F.col(c).bitwiseAND((1 << bits) - 1).alias("nth"))
                          .alias(c) for c in ("a", "b")))


def _links(pairs: DataFrame, least: float) -> DataFrame:
    """What each vector links with in a pair of blocks: (id, n, other).

    n counts the links, copies included. The rows of a group of linked vectors name the same other.
    """
    def compared(batches):
        for batch in batches:
            for row in batch.to_pylist():
                (ids, copies, x), (other_ids, other_copies, y) = (
                    (np.frombuffer(row[s + "ids"], np.int64), np.frombuffer(row[s + "copies"], np.int64),
                     np.frombuffer(row[s + "vectors"]).reshape(len(row[s + "ids"]) // 8, -1)) for s in ("", "other_"))
                linked = x @ y.T >= least
                same = row["same"]
                if same:
                    np.fill_diagonal(linked, True)
                # Groups: everyone takes the lowest number among those it is linked with, until none falls.
                left = np.arange(len(ids))
                right = left if same else np.full(len(other_ids), len(ids))
                while True:
                    new_right = np.minimum(right, np.where(linked, left[:, None], len(ids)).min(axis=0))
                    new_left = np.minimum(left, np.where(linked, new_right, len(ids)).min(axis=1))
                    if (new_left == left).all() and (new_right == right).all():
                        break
                    left, right = new_left, new_left if same else new_right
                n = linked @ other_copies
                found = [(ids, n - 1 if same else n, left)]
                if not same:
                    found.append((other_ids, copies @ linked, right))
                for who, count, group in found:
                    some = np.flatnonzero(count)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(who[some]), pa.array(count[some]), pa.array(ids[group[some]])], ["id", "n", "other"])

    return pairs.mapInArrow(compared, "id long, n long, other long")


def near_equal_vectors(vectors: DataFrame, least: float = 0.98) -> DataFrame:
    """Which vectors of the same label have a cosine of ``least`` or more.

    vectors: vec_id (whole numbers, unique), embedding and label; other columns are ignored. One row per
    input row: vec_id, n_links (vectors linked with it), component_id (smallest vec_id reachable by
    links, its own included) and kept, true for that one. Equal vectors are compared once, and a
    repeated row is one more vector. Without a label or vec_id, and if null, zero, not finite or of
    an unusual length, a vector links with nothing. All pairs are found. No pair is ever written:
    two blocks yield a row per linked vector.
    """
    scratch = Scratch(vectors.sparkSession, "near-vectors")
    rows = vectors.select("vec_id", "embedding", F.col("label").cast("long").alias("label"))
    good = rows.where(_usable() & F.col("vec_id").isNotNull() & F.col("label").isNotNull())
    usual = good.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    width = usual.n if usual else 1
    nodes = scratch.save(good.where(F.size("embedding") == width).groupBy("label", "embedding")
                         .agg(F.min("vec_id").cast("long").alias("id"), F.count(F.lit(1)).alias("copies")))
    directions = _directions(nodes, width)
    reach = math.sqrt(max(0.0, 2 - 2 * least)) + 1e-9

    @F.pandas_udf("array<int>")
    def cells(embedding):
        at = _units(pa.array(embedding, pa.list_(pa.float64()))) @ directions if len(embedding) else np.zeros((0, 1))
        return type(embedding)(list(np.floor(at / reach).astype(np.int32)), dtype=object)

    order = ["label", "cells", "id"]
    parts = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = nodes.withColumn("cells", cells("embedding")).repartitionByRange(parts, *order).sortWithinPartitions(*order)
    blocks = scratch.save(_blocks(ordered.select("label", "id", "copies", "embedding"), directions))
    side = F.struct("part", "nth")
    held = ("ids", "copies", "vectors")
    pairs = (_near_blocks(blocks.select("part", "nth", "label", "low", "high"), reach, min(width, DIRECTIONS), scratch)
             .join(blocks.select(side.alias("a"), F.col("label").alias("own"), *held), "a")
             .join(blocks.select(side.alias("b"), "label", *(F.col(c).alias("other_" + c) for c in held)), "b")
             .where("own = label").select((F.col("a") == F.col("b")).alias("same"), *held, *("other_" + c for c in held)))
    links = scratch.save(_links(pairs, least))
    groups = connected_components(links.select(F.col("id").alias("a"), F.col("other").alias("b")), scratch)
    found = (nodes.join(links.groupBy("id").agg(F.sum("n").alias("n_links")), "id")
             .join(groups.withColumnRenamed("node", "id"), "id", "left")
             .select(F.col("label").alias("l"), F.col("embedding").alias("e"), "n_links", F.coalesce("root", "id").alias("root")))
    return (rows.join(found, (F.col("label") == F.col("l")) & (F.col("embedding") == F.col("e"))
                      & F.col("vec_id").isNotNull(), "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
                    F.coalesce("root", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("component_id").eqNullSafe(F.col("vec_id"))))
