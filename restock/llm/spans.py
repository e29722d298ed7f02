"""Naming documents and cutting spans out of their texts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def document_ref() -> Column:
    """Names a document by doc_id and text, in the order of doc_id with null last.

    Rows equal in both are one document: they share its result.
    """
    return F.struct(F.col("doc_id").isNull().alias("unnamed"), F.col("doc_id").alias("id"),
                    F.xxhash64("text").alias("text"))


def with_found(docs: DataFrame, found: DataFrame, column: str) -> DataFrame:
    """Adds a column of ``found`` (ref, column) to the documents; null where there is none."""
    return (docs.drop(column).withColumn("__ref", document_ref())
            .join(found.select(F.col("ref").alias("__ref"), column), "__ref", "left").drop("__ref"))


def without_spans(text: Column, spans: Column) -> Column:
    """The text without its spans: ordered, separate structs of start and end in code points."""
    edges = F.concat(F.array(F.lit(0)), F.transform(spans, lambda s: s["end"]))
    kept = F.transform(edges, lambda e, k: F.substring(
        text, e + 1, F.coalesce(F.get(spans, k)["start"], F.length(text)) - e))
    return F.when(F.size(spans) > 0, F.array_join(kept, "")).otherwise(text)
