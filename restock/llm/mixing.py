"""Mixing sources to target weights by nested hash thresholds, without sorting."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from restock.llm.scratch import Scratch

LEVEL_BITS = 12
LEVELS = 4
_SPOTS = 1 << (LEVEL_BITS * LEVELS)

RESULT = ("size", "source_size", "target", "copies")


def word_count(text: Column) -> Column:
    """Number of words, runs of anything but a space, tab or line break; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5,
                most_copies: int = 2) -> DataFrame:
    """Adds to every document how many copies of it the mix takes.

    The mix holds ``share`` times all words. Sources, ordered by code point with null last, get
    the weights in turn, repeating; a source's target is its weighted part, but at most
    ``most_copies`` times its own size, and what it cannot take goes to the others by weight.

    Each document has a fixed hash spot. A source takes all its documents as often as its target
    holds them whole, and the documents below a threshold spot once more. The threshold is found
    from word sums per source and hash bucket: only the bucket in which the budget runs out is
    divided further, four times in all. A larger budget keeps every document of a smaller one.

    Columns: those of docs, then size (words), source_size, target, copies; input columns of these
    names are replaced. Null texts and texts without words have size 0. Documents equal in doc_id
    and text share one spot and so one fate. An empty table gives an empty result.
    """
    scratch = Scratch(docs.sparkSession, "mix")
    sized = (docs.drop(*RESULT)
             .withColumn("size", word_count(F.col("text")))
             .withColumn("__spot", F.pmod(F.xxhash64("doc_id", "text"), F.lit(_SPOTS))))
    measured = scratch.save(sized.select("source", "size", "__spot"))
    targets = _targets(measured, weights, share, most_copies)
    limits = _thresholds(measured, targets, scratch)
    scratch.drop(measured)

    limits = limits.withColumnRenamed("source", "__source")
    mixed = sized.join(limits, F.col("source").eqNullSafe(F.col("__source")))
    copies = F.col("__whole") + (F.col("__spot") < F.col("__limit")).cast("int")
    return mixed.select(*[c for c in docs.columns if c not in RESULT], "size", "source_size",
                        "target", copies.alias("copies"))


def repeated(mixed: DataFrame, columns: list[str]) -> DataFrame:
    """The mix itself: every document as many times as it is taken."""
    return (mixed.where("copies > 0")
            .withColumn("__copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
            .select(*columns))


def _targets(measured: DataFrame, weights, share, most_copies) -> DataFrame:
    """One row per source: its size, its target, whole copies and words left for a part copy."""
    sources = measured.groupBy("source").agg(F.sum("size").alias("source_size"))
    order = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          (order % len(weights) + 1).cast("int"))
    most = F.col("source_size") * float(most_copies)
    # Sources fill up in the order of the level (words per weight) at which they are full. The
    # first one that the remaining budget does not fill sets the level of all after it; levels
    # worked out from later ones are lower.
    by_full = Window.orderBy("__full", F.col("source").asc_nulls_last())
    before, rest = by_full.rowsBetween(Window.unboundedPreceding, -1), \
        by_full.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    budget = F.sum("source_size").over(Window.partitionBy()) * share
    level = (budget - F.coalesce(F.sum("__most").over(before), F.lit(0.0))) / F.sum("__w").over(rest)
    final = F.max(F.when(F.col("__level") <= F.col("__full"), F.col("__level"))).over(Window.partitionBy())
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    return (sources.withColumn("__w", weight).withColumn("__most", most)
            .withColumn("__full", F.col("__most") / F.col("__w"))
            .withColumn("__level", level).withColumn("__final", final)
            .withColumn("target", F.least("__most", F.coalesce(F.col("__final") * F.col("__w"), "__most")))
            .withColumn("__whole", F.floor(ratio).cast("int"))
            .withColumn("__left", F.col("target") - F.col("__whole") * F.col("source_size"))
            .select("source", "source_size", "target", "__whole", "__left"))


def _thresholds(measured: DataFrame, targets: DataFrame, scratch: Scratch) -> DataFrame:
    """Adds ``__limit``: the spot below which documents are taken once more."""
    found = scratch.save(targets.withColumn("__limit", F.lit(0).cast("long")))
    for level in range(LEVELS):
        width = 1 << (LEVEL_BITS * (LEVELS - 1 - level))
        left = found.select(F.col("source").alias("__s"), "__limit", "__left")
        inside = measured.join(left, F.col("source").eqNullSafe(F.col("__s"))
                               & (F.col("__spot") >= F.col("__limit"))
                               & (F.col("__spot") < F.col("__limit") + width * (1 << LEVEL_BITS)))
        bucket = F.floor((F.col("__spot") - F.col("__limit")) / width).cast("long")
        sums = inside.groupBy("__s", "__limit", "__left", bucket.alias("__b")).agg(F.sum("size").alias("__sum"))
        upto = F.sum("__sum").over(Window.partitionBy("__s").orderBy("__b"))
        # The bucket where the budget runs out, with what is left for it.
        edge = (sums.withColumn("__upto", upto).where(F.col("__upto") > F.col("__left"))
                .groupBy("__s").agg(F.min_by(F.struct("__b", "__sum", "__upto"), "__b").alias("__e")))
        found = found.join(edge, F.col("source").eqNullSafe(F.col("__s")), "left")
        rest = F.col("__left") - (F.col("__e.__upto") - F.col("__e.__sum"))
        start = F.col("__limit") + F.col("__e.__b") * width
        if level == LEVELS - 1:  # the last bucket is taken whole if that comes nearer
            start = start + F.when(rest * 2 > F.col("__e.__sum"), width).otherwise(0)
        found = scratch.save(found.select(
            "source", "source_size", "target", "__whole",
            F.when(F.col("__e").isNull(), 0.0).otherwise(rest).alias("__left"),
            # Without such a bucket the budget holds all that is left of the range.
            F.when(F.col("__e").isNull(), F.when(F.col("__left") > 0, F.col("__limit") + width * (1 << LEVEL_BITS))
                   .otherwise(F.col("__limit"))).otherwise(start).alias("__limit")))
    return found.drop("__left")
