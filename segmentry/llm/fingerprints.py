"""Document fingerprints (SimHash), and the search for close ones.

Every pair of neighbouring words in a text is a term. A term's hash votes for
or against each of 128 bits, with a weight that grows slowly with how often
the term occurs; the signs of the sums are the fingerprint. Texts that share
most of their terms get fingerprints that differ in few bits.

The search finds every fingerprint within a Hamming radius. The bits are cut
into two blocks more than the radius, so at least two blocks of close
fingerprints are equal. There is one table per pair of blocks, keyed by their
bits, and only fingerprints with an equal key in some table are compared.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from segmentry.llm.tables import NOT_WORD, documents, staged

BITS = 128
RADIUS = 6
FINGERPRINT = "struct<high long, low long>"


def _mixed(values: np.ndarray, seed: int) -> np.ndarray:
    """Well spread 64-bit hashes of 64-bit numbers."""
    x = values + np.uint64(seed)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def simhash(words: np.ndarray) -> tuple[int, int]:
    """The two halves of the fingerprint of a text, given the hashes of its words in order."""
    if not len(words):
        return 0, 0
    words = words.view(np.uint64)
    pairs = words[:-1] * np.uint64(0x9E3779B97F4A7C15) + words[1:] if len(words) > 1 else words
    terms, times = np.unique(pairs, return_counts=True)
    weights = (1 + np.log(times)).astype(np.float32)
    hashes = np.stack([_mixed(terms, 0x632BE59BD9B4E019), _mixed(terms, 0x2545F4914F6CDD1D)], axis=1)
    votes = np.zeros(BITS, np.float64)
    for at in range(0, len(terms), 4096):  # so that very long texts need little memory
        bits = np.unpackbits(hashes[at:at + 4096].view(np.uint8), axis=1)
        votes += weights[at:at + 4096] @ bits.astype(np.float32)
    halves = np.packbits(votes * 2 > weights.sum(dtype=np.float64)).view(np.int64)
    return int(halves[0]), int(halves[1])


def fingerprint(text: Column) -> Column:
    """The fingerprint of a text as two 64-bit numbers. Null and empty texts have all bits 0."""

    @F.arrow_udf(FINGERPRINT)
    def vote(words: pa.Array) -> pa.Array:
        values, ends = words.values.to_numpy(False), words.offsets.to_numpy()
        halves = np.array([simhash(values[a:b]) for a, b in zip(ends[:-1], ends[1:])], np.int64).reshape(-1, 2)
        return pa.StructArray.from_arrays([pa.array(halves[:, 0].copy()), pa.array(halves[:, 1].copy())], ["high", "low"])

    words = F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), NOT_WORD), lambda w: w != "")
    return vote(F.transform(words, lambda w: F.xxhash64(w)))


def distance(a: Column, b: Column) -> Column:
    """In how many bits two fingerprints differ."""
    return sum((F.bit_count(a[half].bitwiseXOR(b[half])) for half in ("high", "low")), F.lit(0))


def likeness(a: Column, b: Column) -> Column:
    """The share of bits that two fingerprints have in common, 0 to 1."""
    return 1 - distance(a, b) / BITS


def as_text(value: Column) -> Column:
    """A fingerprint as 32 hexadecimal digits."""
    return F.lower(F.concat(*[F.lpad(F.hex(value[half]), 16, "0") for half in ("high", "low")]))


def block_keys(value: Column, radius: int) -> Column:
    """The keys of a fingerprint in every table: the table's number and the bits of its two blocks."""
    blocks = radius + 2
    ends = [BITS * i // blocks for i in range(blocks + 1)]
    bits = F.concat(*[F.lpad(F.bin(value[half]), 64, "0") for half in ("high", "low")])
    part = lambda i: F.substring(bits, ends[i] + 1, ends[i + 1] - ends[i])
    return F.array(*[F.xxhash64(F.lit(n), part(a), part(b)) for n, (a, b) in enumerate(combinations(range(blocks), 2))])


def within_radius(queries: DataFrame, prints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """All pairs of fingerprints from ``queries`` and ``prints`` that differ in at most ``radius`` bits.

    Both have a column ``fingerprint``. Returns each pair of different values
    once, as ``query``, ``found`` and ``bits`` (0 for an equal one). Documents
    with equal fingerprints share a row; join on the value to list them.
    """
    keyed = lambda df, name: df.select(F.col("fingerprint").alias(name)).distinct().select(
        name, F.explode(block_keys(F.col(name), radius)).alias("key")
    )
    pairs = keyed(queries, "query").join(keyed(prints, "found"), "key")
    bits = distance(F.col("query"), F.col("found"))
    return pairs.select("query", "found", bits.alias("bits")).filter(F.col("bits") <= radius).distinct()


def close_documents(prints: DataFrame, asked: Column, radius: int = RADIUS) -> DataFrame:
    """For each row of ``prints`` (``doc_id``, ``fingerprint``) that is ``asked`` for, how many others are within ``radius``.

    Equal fingerprints are searched once and counted as often as they occur,
    so exact copies make no pairs. Texts without a word are close to each other.
    """
    prints = staged(prints.select("doc_id", "fingerprint"), "fingerprints")
    values = prints.groupBy("fingerprint").agg(F.count("*").alias("n"))
    queries = prints.filter(asked)
    pairs = within_radius(queries, values, radius)
    n_close = pairs.join(values, F.col("found") == F.col("fingerprint")).groupBy("query").agg((F.sum("n") - 1).alias("n_close"))
    return queries.join(n_close, F.col("fingerprint") == F.col("query")).select("doc_id", as_text(F.col("fingerprint")).alias("fingerprint"), "n_close")


def document_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many of all documents are close to each one whose id is divisible by 20."""
    prints = documents(spark, tables_dir).select("doc_id", fingerprint(F.col("text")).alias("fingerprint"))
    return close_documents(prints, F.col("doc_id") % 20 == 0)
