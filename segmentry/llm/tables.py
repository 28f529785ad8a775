"""The corpus tables these operators read; ``staged`` writes intermediate ones to the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from segmentry.sources.tables import read_table, staged

__all__ = ["DOCUMENT_COLUMNS", "NOT_WORD", "WORD", "documents", "pages", "staged"]

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]

# A word is a run of characters other than space, tab, line feed, vertical tab, form feed and carriage return.
WORD = r"[^\x20\x09-\x0D]+"
NOT_WORD = r"[\x20\x09-\x0D]+"


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "documents")


def pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "pages")
