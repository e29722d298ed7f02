"""Ready-made jobs over a folder of tables, each a function of (spark, tables_dir)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from restock.llm import (chat, collocations, line_dedup, mixing, neighbours, packing, quality_classifier, repetition,
                         sharding, simhash, substring_dedup, token_alignment, vector_dedup)

QUALITY_THRESHOLD = 0.7


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def tokenizer_path() -> str:
    """The byte-level BPE in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def line_deduplicated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deletes from every document the blocks of lines it has in common with an earlier one."""
    return line_dedup.delete_common_blocks(_table(spark, tables_dir, "documents")).select(
        "doc_id", "text", "removed_lines")


def held_out() -> Column:
    """A quarter of the documents, by a checksum of their id; never used in fitting."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def fitted_quality(docs: DataFrame, labels: DataFrame) -> quality_classifier.QualityModel:
    """The quality model of the labelled documents that are not held out."""
    known = (labels.where(F.coalesce(~held_out(), F.lit(False)))
             .select("doc_id", F.col("quality").alias("label")))
    stats = docs.select("doc_id", quality_classifier.statistics(F.col("text")).alias("stats"))
    return quality_classifier.fit(stats.join(known, "doc_id").select("stats", "label"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores every document's quality from 0 to 1, with the documents held out marked."""
    docs = _table(spark, tables_dir, "documents")
    model = fitted_quality(docs, _table(spark, tables_dir, "labels"))
    score = model.score(quality_classifier.statistics(F.col("text")))
    return (docs.select("doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), score.alias("score"))
            .withColumn("predicted", (F.col("score") >= QUALITY_THRESHOLD).cast("int")))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Places every document's tokens in training sequences of 1024 tokens."""
    return packing.pack(_table(spark, tables_dir, "documents"), tokenizer_path())


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups near-identical documents by SimHash fingerprint."""
    return simhash.near_duplicates(_table(spark, tables_dir, "documents"))


def shuffled_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deals all documents into eight shards in a reproducible random order."""
    docs = _table(spark, tables_dir, "documents").select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"))
    return sharding.shard_rows(docs).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def without_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Removes long passages that occur earlier in the corpus, and says where they were."""
    return substring_dedup.remove_repeats(_table(spark, tables_dir, "documents")).select("doc_id", "text", "removed")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest others of every 20th embedding, by inner product."""
    vectors = _table(spark, tables_dir, "embeddings")
    return neighbours.nearest(vectors, vectors.where("vec_id % 20 = 0"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mixes the sources 3 : 1 : 2 into one and a half times the corpus."""
    mixed = mixing.mix_sources(_table(spark, tables_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target",
                        (F.col("size") * F.col("copies")).alias("taken"))


def repetition_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Finds documents that repeat themselves too much, or are too short, to train on."""
    measured = (_table(spark, tables_dir, "documents")
                .select("doc_id", repetition.repetition(F.col("text")).alias("m")))
    return measured.select(
        "doc_id", "m.n_words", "m.word_chars", "m.n_symbols", "m.n_dup_lines", "m.n_repeat_words",
        repetition.base_failed(F.col("m")).alias("base_failed"), repetition.kept(F.col("m")).alias("kept"),
        "m.covered_words", "m.longest_repeat")


def near_equal_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups the embeddings of a label whose cosine is 0.98 or more, and keeps one of each group."""
    return vector_dedup.near_equal_vectors(_table(spark, tables_dir, "embeddings"), 0.98)


def common_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2000 strongest phrases of each language, of two to five words and 100 occurrences."""
    return collocations.collocations(_table(spark, tables_dir, "documents"), least=100, longest=5, most=2000)


def aligned_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Aligns the byte-level BPE's tokens of every document with those of the sentencepiece model."""
    pieces = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    aligned = token_alignment.align_tokens(_table(spark, tables_dir, "documents"), tokenizer_path(), pieces)
    return aligned.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum",
                          F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256)).alias("groups_sha256"))


def chat_digests(turns: DataFrame) -> DataFrame:
    """Formats conversations for training and digests what the formatted examples say."""
    back = chat.read_back(chat.prefix_examples(turns))
    said = F.array_join(F.transform("turns", lambda t: F.concat(
        t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    loss = F.array_join("losses", "")
    return back.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
        F.length(loss).cast("long").alias("loss_chars"), F.sha2(loss, 256).alias("loss_sha256"),
        "formatted_chars")
