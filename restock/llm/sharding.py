"""Reproducible shuffle into shards: a Feistel permutation of global row numbers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

NUMBERING_BUCKETS = 16384
FEISTEL_ROUNDS = 6
#: Steps of cycle walking. At most 1 in sqrt(rows) numbers leaves the range at a step, so for
#: any table all are back within a few; a number that is not stops the job.
WALK_STEPS = 32


def shard_rows(rows: DataFrame, key: str = "doc_id", shards: int = 8, seed: int = 0) -> DataFrame:
    """Adds ``shard`` (0 to shards - 1) and ``slot`` (0, 1, ... within the shard) to every row.

    Rows get global numbers 0 to n - 1 (by hash bucket of the key, then by key), a keyed Feistel
    permutation of those numbers shuffles them, and the permuted number p goes to shard
    ``p % shards``, slot ``p // shards``. Shard sizes so differ by one row at most, and the same
    rows, shard count and seed always give the same places.

    Null keys are ordered first like any other value. Rows that share a key are ordered by their
    other columns; rows equal in every column are interchangeable. An empty table gives an empty
    result. Columns named shard or slot in the input are replaced.
    """
    others = [c for c in rows.columns if c not in ("shard", "slot")]
    rows = rows.select(*others)
    bucket = F.pmod(F.xxhash64(F.col(key)), F.lit(NUMBERING_BUCKETS))

    # At most NUMBERING_BUCKETS rows, whatever the size of the table.
    counts = rows.groupBy(bucket.alias("__bucket")).agg(F.count(F.lit(1)).alias("__rows"))
    everything = Window.orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        F.col("__bucket"),
        F.coalesce(F.sum("__rows").over(everything), F.lit(0)).alias("__offset"),
        F.sum("__rows").over(Window.partitionBy()).alias("__n"))

    in_bucket = Window.partitionBy("__bucket").orderBy(F.col(key), F.xxhash64(*others))
    numbered = (rows.withColumn("__bucket", bucket)
                .withColumn("__place", F.row_number().over(in_bucket) - 1)
                .join(F.broadcast(offsets), "__bucket"))
    place = permuted(F.col("__offset") + F.col("__place"), F.col("__n"), seed)
    return (numbered.withColumn("__p", place)
            .select(*others, F.pmod("__p", F.lit(shards)).cast("int").alias("shard"),
                    F.floor(F.col("__p") / shards).cast("long").alias("slot")))


def permuted(number: Column, n: Column, seed: int) -> Column:
    """A pseudo-random permutation of 0 .. n - 1.

    The number is written as two digits (left, right) of a grid that just holds n; each round
    shifts one digit by a hash of the other, which can be undone, so the grid is permuted. Cycle
    walking applies the permutation again while the result lies beyond n.
    """
    width = F.ceil(F.sqrt(n.cast("double"))).cast("long")
    height = F.ceil(n / width).cast("long")

    def once(x: Column) -> Column:
        digits = F.struct(F.floor(x / width).cast("long").alias("left"),
                          F.pmod(x, width).alias("right"))
        rounds = F.sequence(F.lit(seed), F.lit(seed + FEISTEL_ROUNDS - 1))
        mixed = F.aggregate(rounds, digits, lambda d, k: F.struct(
            F.when(k % 2 == 0, F.pmod(d["left"] + F.pmod(F.xxhash64(d["right"], k), height), height))
            .otherwise(d["left"]).alias("left"),
            F.when(k % 2 == 0, d["right"])
            .otherwise(F.pmod(d["right"] + F.pmod(F.xxhash64(d["left"], k), width), width))
            .alias("right")), lambda d: d["left"] * width + d["right"])
        return mixed

    walked = F.aggregate(F.sequence(F.lit(1), F.lit(WALK_STEPS)), once(number),
                         lambda x, _: F.when(x < n, x).otherwise(once(x)))
    return F.when(walked < n, walked).otherwise(
        F.raise_error(F.lit("cycle walking did not return to the row range")).cast("long"))
