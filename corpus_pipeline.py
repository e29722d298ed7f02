"""Prepares a text corpus for training: filter, deduplicate, mix and pack.

Each stage takes (spark, docs, tables_dir) and returns the documents that go on, with the columns
they came with; the last returns their places in training sequences.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from restock.llm import line_dedup, mixing, packing, quality_classifier, queries, simhash
from restock.llm.scratch import Scratch


def keep_good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality model, fitted on the labelled ones, scores 0.7 or more."""
    model = queries.fitted_quality(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    return docs.where(model.score(quality_classifier.statistics(F.col("text"))) >= queries.QUALITY_THRESHOLD)


def _set_aside(docs: DataFrame, *used: str) -> DataFrame:
    """Keeps the columns that a stage does not use in one column, so that their names cannot clash with its own."""
    others = [c for c in docs.columns if c not in used]
    return docs.select(*used, F.struct(F.lit(True).alias("_"), *others).alias("others"))


def _restored(docs: DataFrame, columns: list[str], *used: str) -> list[Column]:
    """The original columns, in their order."""
    return [docs[c] if c in used else docs["others"][c].alias(c) for c in columns]


def drop_common_blocks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Texts without the blocks of lines that an earlier document has; emptied documents go.

    Documents without a text stay as they are, and rows equal in doc_id and text share one fate.
    """
    shorter = line_dedup.delete_common_blocks(_set_aside(docs, "doc_id", "text")).where("removed_lines is null or trim(text) != ''")
    kept = shorter.select("removed_lines", *(c.alias(f"_{k}") for k, c in enumerate(_restored(shorter, docs.columns, "doc_id", "text"))))
    columns = {c: F.col(f"_{k}") for k, c in enumerate(docs.columns)}
    if "n_chars" in columns:
        length = F.length(columns["text"]).cast(docs.schema["n_chars"].dataType)
        columns["n_chars"] = F.when(F.col("removed_lines").isNull(), columns["n_chars"]).otherwise(length)
    return kept.select(*(column.alias(c) for c, column in columns.items()))


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return simhash.keep_one_of_each(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The sources in their target proportions; a document taken twice is there twice.

    Texts without words count for nothing and are taken with their source; null is a source too.
    """
    used = "doc_id", "text", "source"
    mix = mixing.repeated(mixing.mix_sources(_set_aside(docs, *used)), [*used, "others"])
    return mix.select(*_restored(mix, docs.columns, *used))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The place of every document's tokens in the training sequences."""
    return packing.pack(docs, queries.tokenizer_path())


STAGES = [
    ("quality classifier", keep_good_quality),
    ("line dedup", drop_common_blocks),
    ("near dedup", drop_near_copies),
    ("source mix", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applies the stages to the documents table, each written and read again by the next."""
    scratch = Scratch(spark, "pipeline")
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = scratch.save(stage(spark, docs, tables_dir))
    return docs
