"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept, and its decisions
take effect on them. All but the last return the columns of ``documents``.
The result of a stage is written as Parquet before the next one reads it, so a
run that loses executors repeats tasks, never stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segmentry.llm.languages import learn_languages, letters_of, with_language
from segmentry.llm.lines import without_repeated_lines
from segmentry.llm.near_duplicates import with_groups
from segmentry.llm.packing import pack_documents
from segmentry.llm.personal_data import masked
from segmentry.llm.tables import DOCUMENT_COLUMNS, documents, staged
from segmentry.llm.token_counts import word_tokenizer_path


def _with_length(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("long")).select(*DOCUMENT_COLUMNS)


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Set ``lang`` to the language of the text; texts without any letter go.

    Where no row has a language to learn from, ``lang`` stays as it is.
    """
    model = learn_languages(docs)
    docs = docs.select(*DOCUMENT_COLUMNS).filter(letters_of(F.col("text")) != "")
    if not model.languages:
        return docs
    return with_language(docs, model).withColumn("lang", F.col("lang_pred")).select(*DOCUMENT_COLUMNS)


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that occur earlier in the corpus; documents that consist of such lines go."""
    return _with_length(without_repeated_lines(docs.select(*DOCUMENT_COLUMNS)))


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group that shares at least 80 % of its runs of five words: the one with the smallest id.

    Rows are told apart by a number of their own, as ids may be null or repeated.
    """
    rows = staged(docs.select(*DOCUMENT_COLUMNS).withColumn("_row", F.monotonically_increasing_id()), "numbered")
    groups = with_groups(rows.select(F.col("_row").alias("doc_id"), "text")).select(F.col("doc_id").alias("_row"), "component_id")
    smallest = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_row"))
    kept = rows.select("doc_id", "_row").join(groups, "_row").groupBy("component_id").agg(smallest.alias("kept"))
    return rows.join(kept.select("kept._row"), "_row", "left_semi").select(*DOCUMENT_COLUMNS)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data and credentials by the name of their kind."""
    return _with_length(docs.withColumn("text", masked("text")))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of all documents, placed in sequences of at most 4,096 tokens."""
    return pack_documents(docs, word_tokenizer_path())


STAGES = [
    ("languages", identify_languages),
    ("repeated_lines", remove_repeated_lines),
    ("near_duplicates", remove_near_duplicates),
    ("personal_data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents`` in ``sf_dir``."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name)
    return docs
