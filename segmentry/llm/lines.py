"""Removing repeated lines from a corpus, also where a word differs.

Two lines are alike if they are equal, or if one word was inserted, deleted or
replaced in a line of at least NEAR_WORDS words. Of lines that are alike, the
earliest stays (by document, then by place). Equal lines count at any length:
boilerplate is often short, and scripts without spaces have one word a line.

Lines a word apart are found through their deletion neighbourhood: each line
emits the hash of itself and of every variant without one word. Lines with an
equal key are joined, and their edit distance is verified. Where a word was
replaced, both lines lack it at the same place, so that place is part of the
key, and the earliest line of a key stands for all of them: no pairs arise
within a group.

Few lines have such a neighbour. A single edit leaves the first or the last
half of a line as it was, so only lines that share a half with a different
line emit their neighbourhood.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from segmentry.llm.tables import NOT_WORD, documents, staged

NEAR_WORDS = 8
SLICE_WORDS = 200_000  # words that a task hashes at once, but for longer documents
BASE = 0x9E3779B97F4A7C15 | 1
INVERSE = pow(BASE, -1, 1 << 64)


def _powers(base: int, n: int) -> np.ndarray:
    return np.cumprod(np.concatenate([[np.uint64(1)], np.full(n, np.uint64(base))]), dtype=np.uint64)


def _spread(x: np.ndarray, salt: np.ndarray | int = 0) -> np.ndarray:
    """A well mixed signed hash of a sum and a number such as a length or place."""
    x = (x + np.asarray(salt).astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93)) * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(31)
    return (x * np.uint64(0x94D049BB133111EB)).view(np.int64)


def _word_hashes(line: Column) -> Column:
    return F.transform(F.filter(F.split(line, NOT_WORD), lambda w: w != ""), lambda w: F.xxhash64(w))


def numbered_lines(docs: DataFrame) -> DataFrame:
    """One row per document with the word hashes of its lines."""
    text = F.coalesce("text", F.lit(""))
    return docs.select(
        F.col("doc_id").cast("long"), F.xxhash64(text).alias("version"), F.transform(F.split(text, "\n"), _word_hashes).alias("lines")
    )


def _parts(batch: pa.RecordBatch) -> Iterator[tuple[pa.RecordBatch, pa.Array, np.ndarray, np.ndarray]]:
    """Slices of ``batch`` with SLICE_WORDS words, or one document: their lines, and where documents and lines begin and end."""
    lines = batch.column("lines")
    words = lines.values.offsets.to_numpy()[lines.offsets.to_numpy()].astype(np.int64)
    cuts = np.flatnonzero(np.diff((words[1:] - words[0]) // SLICE_WORDS)) + 1
    for start, end in itertools.pairwise([0, *cuts.tolist(), len(batch)]):
        part = batch.slice(start, end - start)
        lines = part.column("lines")
        inner = lines.flatten()
        doc_ends, ends = lines.offsets.to_numpy().astype(np.int64), inner.offsets.to_numpy().astype(np.int64)
        yield part, inner.flatten(), doc_ends - doc_ends[0], ends - ends[0]


def hashed_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of :func:`line_keys` for batches of :func:`numbered_lines`, a limited number of words at a time."""
    for part, words, doc_ends, ends in itertools.chain.from_iterable(map(_parts, batches)):
        hashes = words.to_numpy(False).view(np.uint64)
        owner = np.repeat(np.arange(len(part)), np.diff(doc_ends))
        number = np.arange(doc_ends[-1]) - doc_ends[:-1][owner]
        start, size = ends[:-1], np.diff(ends)
        longest = int(size.max(initial=0))
        powers, inverse = _powers(BASE, longest), _powers(INVERSE, longest)
        place = np.arange(len(hashes)) - np.repeat(start, size)
        sums = np.concatenate([[np.uint64(0)], np.cumsum(hashes * powers[place], dtype=np.uint64)])
        whole = _spread(sums[start + size] - sums[start], size)
        halves = []
        for half in (size // 2, (size - 1).clip(0) // 2):
            head = sums[start + half] - sums[start]
            tail = (sums[start + size] - sums[start + size - half]) * inverse[size - half]
            halves += [_spread(head, 2 * half), _spread(tail, 2 * half + 1)]
        halves = np.stack(halves, axis=1)
        some = np.flatnonzero(size > 0)
        yield pa.RecordBatch.from_arrays(
            [
                part.column("doc_id").take(pa.array(owner[some])), part.column("version").take(pa.array(owner[some])),
                pa.array(number[some].astype(np.int32)), pa.array(size[some].astype(np.int32)), pa.array(whole[some]),
                pa.ListArray.from_arrays(np.arange(0, 4 * len(some) + 1, 4, dtype=np.int32), pa.array(halves[some].ravel())),
            ],
            ["doc_id", "version", "line", "n_words", "whole", "halves"],
        )


def line_keys(docs: DataFrame) -> DataFrame:
    """Every line with a word: its document, ``line`` number, ``n_words``, ``whole`` hash and ``halves``."""
    return numbered_lines(docs).mapInArrow(
        hashed_lines, "doc_id long, version long, line int, n_words int, whole long, halves array<long>"
    )


def neighbourhood(candidates: DataFrame) -> DataFrame:
    """The keys of each of ``candidates`` (``whole``, ``words``): itself, and each variant without one word.

    ``kind`` tells how a key may match: a whole line (0) meets lines with one
    word more (1), and lines with a word replaced at the same place meet (2).
    """

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = batch.column("words")
            ends, hashes = words.offsets.to_numpy(), words.values.to_numpy(False).view(np.uint64)
            wholes = batch.column("whole").to_numpy(False)
            powers = _powers(BASE, int(np.diff(ends).max(initial=0)))
            keys, kinds, owners = [], [], []
            for i, (a, b) in enumerate(zip(ends[:-1], ends[1:])):
                terms, n = hashes[a:b] * powers[:b - a], b - a
                sums = np.cumsum(terms, dtype=np.uint64)
                before = sums - terms
                without = before + (sums[-1] - sums) * np.uint64(INVERSE)
                keys += [[wholes[i]], _spread(without, n - 1), _spread(_spread(without, n - 1).view(np.uint64), np.arange(1, n + 1))]
                kinds += [[0], np.full(n, 1), np.full(n, 2)]
                owners.append(np.full(2 * n + 1, wholes[i]))
            if keys:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(keys)), pa.array(np.concatenate(kinds).astype(np.int32)), pa.array(np.concatenate(owners))],
                    ["key", "kind", "whole"],
                )

    return candidates.select("whole", "words").mapInArrow(emit, "key long, kind int, whole long")


def one_edit_apart() -> Column:
    """Whether the word lists ``words`` and ``other_words`` differ by one word inserted, deleted or replaced at most."""

    @F.arrow_udf("boolean")
    def verify(a: pa.Array, b: pa.Array) -> pa.Array:
        out = []
        for x, y in zip(a, b):
            x, y = x.values.to_numpy(False), y.values.to_numpy(False)
            n = min(len(x), len(y))
            same, tail = x[:n] == y[:n], x[len(x) - n:] == y[len(y) - n:]
            head = n if same.all() else int(same.argmin())
            foot = n if tail.all() else int(tail[::-1].argmin())
            out.append(abs(len(x) - len(y)) <= 1 and head + foot >= max(len(x), len(y)) - 1)
        return pa.array(out, pa.bool_())

    return verify("words", "other_words")


def earlier_neighbours(docs: DataFrame, lines: DataFrame) -> DataFrame:
    """For each different line (``whole``) the earliest line one word apart from it, as ``near``."""
    order = F.struct("doc_id", "version", "line")
    different = lines.filter(F.col("n_words") >= NEAR_WORDS).groupBy("whole").agg(
        F.min(order).alias("first"), F.first("halves").alias("halves")
    )
    different = staged(different, "different-lines")
    halves = different.select("whole", F.explode(F.array_distinct("halves")).alias("half"))
    shared = halves.groupBy("half").agg(F.min("whole").alias("a"), F.max("whole").alias("b")).filter("a <> b").select("half")
    chosen = halves.join(shared, "half").select("whole").distinct().join(different.select("whole", "first"), "whole")
    wanted = chosen.groupBy("first.doc_id", "first.version").agg(F.collect_list(F.struct("first.line", "whole")).alias("wanted"))
    text = F.coalesce("text", F.lit(""))
    versions = docs.select(F.col("doc_id").cast("long"), F.xxhash64(text).alias("version"), text.alias("text"))
    same = versions["doc_id"].eqNullSafe(wanted["doc_id"]) & (versions["version"] == wanted["version"])
    candidates = versions.join(wanted, same).select(
        versions["doc_id"], versions["version"], F.split("text", "\n").alias("lines"), F.explode("wanted").alias("w")
    ).select(
        F.col("w.whole").alias("whole"),
        F.struct("doc_id", "version", F.col("w.line").alias("line")).alias("first"),
        _word_hashes(F.get("lines", F.col("w.line"))).alias("words"),
    ).dropDuplicates(["whole"])
    candidates = staged(candidates, "line-candidates")
    keys = neighbourhood(candidates).join(candidates.select("whole", "first"), "whole")
    earliest = lambda kind: F.min(F.when(F.col("kind") == kind, F.struct("first", "whole")))
    meeting = keys.groupBy("key").agg(
        F.count("*").alias("n"), *[earliest(kind).alias(f"first_{kind}") for kind in (0, 1, 2)]
    ).filter("n > 1").drop("n")
    partner = F.when(F.col("kind") == 0, F.col("first_1")).when(F.col("kind") == 1, F.col("first_0")).otherwise(F.col("first_2"))
    found = keys.join(meeting, "key").select("whole", "first", partner.alias("partner")).filter("partner.first < first")
    pairs = found.select("whole", F.col("partner.whole").alias("other"), F.col("partner.first").alias("near")).distinct()
    words = candidates.select("whole", "words")
    return (
        pairs.join(words, "whole")
        .join(words.withColumnsRenamed({"whole": "other", "words": "other_words"}), "other")
        .filter(one_edit_apart())
        .groupBy("whole")
        .agg(F.min("near").alias("near"))
    )


def repeated_lines(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``version`` (a hash of the text) and the numbers of the lines to remove (``removed``, from 0).

    Only documents that lose a line have a row. Null texts have no lines.
    Rows that repeat both id and text count as one document.
    """
    lines = staged(line_keys(docs), "lines")
    order = F.struct("doc_id", "version", "line")
    first = lines.groupBy("whole").agg(F.min(order).alias("first"), F.count("*").alias("n"))
    near = earlier_neighbours(docs, lines)
    first = first.join(near, "whole", "left").filter("n > 1 or near is not null")
    first = first.select("whole", F.least("first", F.coalesce("near", "first")).alias("first"))
    return (
        lines.select("doc_id", "version", "line", "whole").join(first, "whole")
        .filter(order > F.col("first"))
        .groupBy("doc_id", "version")
        .agg(F.array_sort(F.collect_set("line")).alias("removed"))
    )


def without_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated lines removed from ``text``; documents that lose all their words go."""
    removed = repeated_lines(docs).withColumnsRenamed({"doc_id": "_doc_id", "version": "_version", "removed": "_removed"})
    same = docs["doc_id"].cast("long").eqNullSafe(F.col("_doc_id")) & (F.xxhash64(F.coalesce(docs["text"], F.lit(""))) == F.col("_version"))
    left = F.array_join(F.filter(F.split("text", "\n"), lambda line, i: ~F.array_contains("_removed", i)), "\n")
    text = F.when(F.col("_removed").isNull(), F.col("text")).otherwise(left)
    return (
        docs.join(removed, same, "left")
        .withColumn("text", text)
        .filter(F.col("_removed").isNull() | F.col("text").rlike(r"[^\x20\x09-\x0D]"))
        .select(*docs.columns)
    )


def document_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The lines that each document loses because they, or lines a word apart, occur earlier in the corpus."""
    return repeated_lines(documents(spark, tables_dir)).select("doc_id", F.size("removed").alias("n_removed"), "removed")
