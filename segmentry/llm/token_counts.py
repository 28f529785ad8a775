"""Token counts per document from one count per distinct pre-token.

A corpus repeats its words, so running the tokenizer over every text repeats
its work. Here each distinct pre-token (a run of characters without ASCII
white space) is tokenized once; documents only count their pre-tokens, and
the two are joined and summed. No token id is ever stored.

The join has two parts. The most frequent pre-tokens, at most
``resident_words`` short ones, travel to every task as a dictionary: they are
the hot keys of the join and most of its rows. All other pre-tokens are
joined through a shuffle, so the result is exact at any vocabulary size.
"""

from __future__ import annotations

import os
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segmentry.llm.tables import NOT_WORD, documents, staged

RESIDENT_WORDS = 200_000
RESIDENT_LENGTH = 40
CONTEXT_TOKENS = 2048

_tokenizers: dict[str, object] = {}


def load_tokenizer(path: str):
    """The tokenizer stored at ``path``, loaded once per process, without truncation or padding.

    Spark runs a process per core, so each tokenizer keeps to one thread.
    """
    if path not in _tokenizers:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(path)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        _tokenizers[path] = tokenizer
    return _tokenizers[path]


def word_tokenizer_path(folder: str | None = None) -> str:
    """The lower-casing word tokenizer in ``folder`` (by default the one TOKENIZER_DIR names)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def pre_token_pieces(texts: DataFrame, tokenizer_path: str) -> DataFrame:
    """Each distinct pre-token of ``text`` with its occurrences ``n`` and its number of ``pieces``."""
    words = (
        texts.select(F.explode(F.split("text", NOT_WORD)).alias("word"))
        .filter("word <> ''")
        .groupBy("word")
        .agg(F.count("*").alias("n"))
    )

    def count_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = load_tokenizer(tokenizer_path)
        for batch in batches:
            encoded = tokenizer.encode_batch_fast(batch.column("word").to_pylist(), add_special_tokens=False)
            pieces = pa.array([len(e) for e in encoded], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("word"), batch.column("n"), pieces], ["word", "n", "pieces"])

    return words.mapInArrow(count_pieces, "word string, n long, pieces long")


def frequent_words(vocabulary: DataFrame, most: int) -> dict[str, int]:
    """Pieces of the most frequent short pre-tokens, at most ``most`` of them.

    The cut is a power of two of the occurrences, read from a histogram of at
    most 64 rows, so no sort and no large result pass through the driver.
    """
    short = vocabulary.filter(F.length("word") <= RESIDENT_LENGTH)
    level = F.floor(F.log2("n")).cast("int")
    histogram = short.groupBy(level.alias("level")).count().collect()
    total, lowest = 0, None
    for row in sorted(histogram, key=lambda r: -r["level"]):
        total += row["count"]
        if total > most:
            break
        lowest = row["level"]
    if lowest is None:
        return {}
    return {r["word"]: r["pieces"] for r in short.filter(level >= lowest).select("word", "pieces").toLocalIterator()}


def with_token_counts(docs: DataFrame, tokenizer_path: str, resident_words: int = RESIDENT_WORDS) -> DataFrame:
    """``doc_id``, ``n_bytes`` and ``n_tokens`` for every row of ``docs``.

    The tokenizer must drop white space, as word tokenizers do: then the
    tokens of a text are those of its pre-tokens. A null text counts as empty
    (0 bytes, 0 tokens); repeated rows and repeated or null ids each keep
    their own row; an empty table gives an empty result.
    """
    spark = docs.sparkSession
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    vocabulary = staged(pre_token_pieces(texts, tokenizer_path), "pre-tokens")
    resident = spark.sparkContext.broadcast(frequent_words(vocabulary, resident_words))

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, split = resident.value, re.compile(NOT_WORD).split
        for batch in batches:
            sums, rare = [], []
            for text in batch.column("text").to_pylist():
                total, others = 0, []
                for word, n in Counter(split(text)).items():
                    pieces = known.get(word)
                    if pieces is not None:
                        total += n * pieces
                    elif word:
                        others.append((word, n))
                sums.append(total)
                rare.append(others)
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), batch.column("doc_id"), batch.column("n_bytes"), pa.array(sums, pa.int64()),
                 pa.array(rare, pa.map_(pa.string(), pa.int64()))],
                ["row", "doc_id", "n_bytes", "resident_tokens", "rare"],
            )

    numbered = texts.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"),
                            F.octet_length("text").cast("long").alias("n_bytes"), "text")
    counted = staged(
        numbered.mapInArrow(
            count_words, "row long, doc_id long, n_bytes long, resident_tokens long, rare map<string, long>"
        ),
        "word-counts",
    )
    rare = (
        counted.select("row", F.explode("rare").alias("word", "times"))
        .join(vocabulary.select("word", "pieces"), "word")
        .groupBy("row")
        .agg(F.sum(F.col("times") * F.col("pieces")).alias("rare_tokens"))
    )
    n_tokens = F.col("resident_tokens") + F.coalesce("rare_tokens", F.lit(0))
    return counted.drop("rare").join(rare, "row", "left").select("doc_id", "n_bytes", n_tokens.alias("n_tokens"))


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 2,048 tokens."""
    counts = with_token_counts(documents(spark, tables_dir), word_tokenizer_path())
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)
