"""Shared steps of the document operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelens.session import cut_lineage, small

# Tables about documents up to this size are broadcast to the texts; larger
# ones are joined by a shuffle.
SMALL_BYTES = 16 * 1024 * 1024


def identified(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``id``, ``text`` and ``text_hash`` of each document. Id and hash
    together name a row even where ids are missing or repeated; rows equal in
    both are copies of one row and fare alike."""
    text = F.col(text_column).cast("string")
    return docs.select(F.col(id_column).cast("long").alias("id"), text.alias("text"), F.xxhash64(text).alias("text_hash"))


def join_on_identity(docs: DataFrame, facts: DataFrame, how: str) -> DataFrame:
    """Join a table with at most one row per (``id``, ``text_hash``) to the
    documents. Broadcast if small, so that the texts stay where they are."""
    facts = facts.withColumnsRenamed({"id": "fact_id", "text_hash": "fact_hash"})
    same = F.col("id").eqNullSafe(F.col("fact_id")) & (F.col("text_hash") == F.col("fact_hash"))
    return docs.join(small(facts, SMALL_BYTES), same, how).drop("fact_id", "fact_hash")


def match_rows(docs: DataFrame, rows: DataFrame, how: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Join documents with all their columns to distinct pairs of ``id`` and
    ``text_hash``: ``left_semi`` keeps them, ``left_anti`` the others."""
    rows = rows.select(F.col("id").alias("_row_id"), F.col("text_hash").alias("_row_hash"))
    same = docs[id_column].cast("long").eqNullSafe(rows["_row_id"]) & F.xxhash64(docs[text_column].cast("string")).eqNullSafe(rows["_row_hash"])
    return docs.join(small(rows, SMALL_BYTES), same, how)


def without(docs: DataFrame, rows: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` but for the rows that the pairs name."""
    return match_rows(docs, cut_lineage(rows, "left-out"), "left_anti", id_column, text_column)
