"""Packing tokenized documents into training sequences of a fixed capacity.

The packing follows the linear grouping scheme. Large lengths are sorted and
cut into groups of equal cardinality, and each group's lengths are rounded up
to its largest. With so few sizes left, good combinations of them can be
searched for and repeated many times. The real documents then take the places
of the rounded ones, and small documents go into the space that is left, each
where it fits best.

All of this needs only the number of documents per length, at most one number
per length up to the capacity, however large the corpus is. The plan says, for
runs of documents of one length, which sequences take them. Documents are
numbered per length in parallel and look up their own place.
"""

from __future__ import annotations

import re
from array import array
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from segmentry.llm.tables import NOT_WORD, documents, staged
from segmentry.llm.token_counts import load_tokenizer, word_tokenizer_path

CAPACITY = 4096
END_OF_TEXT = 1
GROUPS = 64  # groups of large lengths
LARGE = 8  # lengths above a LARGE-th of the capacity are large
CACHED_WORDS = 800_000  # words whose ids a process remembers
CACHED_LENGTH = 48  # characters of the longest word that it remembers, which bounds their bytes

_known: dict[str, dict[str, bytes]] = {}  # by tokenizer: the ids of words


def token_pieces(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY, end_id: int = END_OF_TEXT) -> DataFrame:
    """The token ids of every text and ``end_id``, cut into pieces where they exceed ``capacity``.

    Returns ``doc_id``, ``piece`` (from 0), ``start`` (the document's ids
    before it), ``length`` and ``ids`` as little-endian unsigned 32-bit
    numbers. A null or empty text consists of the end id alone. The tokenizer
    must drop white space; a process tokenizes a word once for as long as it remembers it.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, split = load_tokenizer(tokenizer_path), re.compile(NOT_WORD).split
        end, known = np.array([end_id], "<u4").tobytes(), _known.setdefault(tokenizer_path, {"": b""})
        for batch in batches:
            columns: tuple[list, ...] = ([], [], [], [], [])
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                words = split(text or "")
                if len(known) > CACHED_WORDS:
                    known.clear()
                    known[""] = b""
                found = list(map(known.get, words))
                if None in found:
                    new = list({w for w, ids in zip(words, found) if ids is None})
                    encoded = tokenizer.encode_batch_fast(new, add_special_tokens=False)
                    ids_of = {word: array("I", e.ids).tobytes() for word, e in zip(new, encoded)}
                    known.update((word, ids) for word, ids in ids_of.items() if len(word) <= CACHED_LENGTH)
                    found = [ids_of[w] if ids is None else ids for w, ids in zip(words, found)]
                ids = b"".join([*found, end])
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at:at + 4 * capacity]
                    for column, value in zip(columns, (doc_id, piece, at // 4, len(part) // 4, part)):
                        column.append(value)
            types = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary())
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, types)], ["doc_id", "piece", "start", "length", "ids"]
            )

    texts = docs.select(F.col("doc_id").cast("long"), "text")
    return texts.mapInArrow(encode, "doc_id long, piece int, start long, length long, ids binary")


@dataclass
class Plan:
    """Places for runs of documents of one length.

    A run covers the documents numbered from ``first`` on; ``each`` of them go
    into every sequence from ``sequence`` on, one after another from ``offset``.
    """

    capacity: int
    sequences: int = 0
    runs: list[tuple[int, int, int, int, int]] = field(default_factory=list)
    placed: dict[int, int] = field(default_factory=lambda: defaultdict(int))
    free: dict[int, list[tuple[int, int]]] = field(default_factory=lambda: defaultdict(list))

    def place(self, length: int, each: int, sequence: int, n: int, offset: int) -> None:
        """Put the next ``each * n`` documents of ``length`` into ``n`` sequences."""
        self.runs.append((length, self.placed[length], sequence, each, offset))
        self.placed[length] += each * n

    def open(self, n: int) -> int:
        self.sequences += n
        return self.sequences - n


def best_combination(sizes: list[int], left: list[int], capacity: int) -> list[int]:
    """How many of each size fill a sequence best, with at least one of the largest size that is left."""
    largest = next(i for i, n in enumerate(left) if n)
    reached = {capacity - sizes[largest]: {largest: 1}}  # space left: the combination
    for i in range(largest, len(sizes)):
        spare = left[i] - (i == largest)
        for space, parts in sorted(reached.items(), reverse=True):
            for n in range(1, min(spare, space // sizes[i]) + 1):
                rest = space - n * sizes[i]
                if rest not in reached:
                    reached[rest] = parts | {i: parts.get(i, 0) + n}
        if 0 in reached:
            break
    best = reached[min(reached)]
    return [best.get(i, 0) for i in range(len(sizes))]


def _pack_large(plan: Plan, counts: dict[int, int]) -> None:
    lengths = sorted((n for n in counts if n * LARGE > plan.capacity), reverse=True)
    total = sum(counts[n] for n in lengths)
    group_size = -(-total // GROUPS) or 1
    groups: list[list[list[int]]] = []  # per group its [length, documents], longest first
    room = 0
    for length in lengths:
        n = counts[length]
        while n:
            if not room:
                groups.append([])
                room = group_size
            taken = min(n, room)
            groups[-1].append([length, taken])
            n, room = n - taken, room - taken
    sizes, left = [g[0][0] for g in groups], [sum(n for _, n in g) for g in groups]
    while any(left):
        combination = best_combination(sizes, left, plan.capacity)
        times = min(n // used for n, used in zip(left, combination) if used)
        # Sequences alike so far: [first, number of them, tokens used].
        alike = [(plan.open(times), times, 0)]
        for i, used in enumerate(combination):
            left[i] -= used * times
            for _ in range(used):
                after = []
                for first, n, offset in alike:
                    while n:
                        length, there = groups[i][0]
                        taken = min(n, there)
                        plan.place(length, 1, first, taken, offset)
                        after.append((first, taken, offset + length))
                        first, n = first + taken, n - taken
                        groups[i][0][1] -= taken
                        if not groups[i][0][1]:
                            groups[i].pop(0)
                alike = after
        for first, n, offset in alike:
            plan.free[plan.capacity - offset].append((first, n))


def _pack_small(plan: Plan, counts: dict[int, int]) -> None:
    for length in sorted((n for n in counts if n * LARGE <= plan.capacity), reverse=True):
        left = counts[length]
        for space in range(length, plan.capacity + 1):
            if not left:
                break
            fitting = plan.free.get(space)
            while fitting and left:
                first, n = fitting.pop()
                each = min(space // length, left)
                taken = min(n, left // each)
                plan.place(length, each, first, taken, plan.capacity - space)
                plan.free[space - each * length].append((first, taken))
                left -= each * taken
                if taken < n:
                    fitting.append((first + taken, n - taken))
        while left:
            each = min(plan.capacity // length, left)
            n = left // each
            plan.place(length, each, first := plan.open(n), n, 0)
            plan.free[plan.capacity - each * length].append((first, n))
            left -= each * n


def plan_sequences(counts: dict[int, int], capacity: int = CAPACITY) -> Plan:
    """Places for ``counts`` documents per length (1 to ``capacity``)."""
    if any(not 1 <= length <= capacity for length in counts):
        raise ValueError(f"lengths must lie between 1 and the capacity of {capacity}")
    plan = Plan(capacity)
    _pack_large(plan, counts)
    _pack_small(plan, counts)
    return plan


def _numbered(pieces: DataFrame) -> DataFrame:
    """``pieces`` with a ``_number`` among those of equal length in their ``_part``, which is the task that writes them."""

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, seen = TaskContext.get().partitionId(), defaultdict(int)
        for batch in batches:
            lengths = batch.column("length").to_numpy(False)
            order = np.argsort(lengths, kind="stable")
            values, first, times = np.unique(lengths[order], return_index=True, return_counts=True)
            numbers = np.empty(len(lengths), np.int64)
            numbers[order] = np.arange(len(lengths)) - np.repeat(first - [seen[v] for v in values.tolist()], times)
            for value, n in zip(values.tolist(), times.tolist()):
                seen[value] += n
            yield batch.append_column("_part", pa.array(np.full(len(lengths), part))).append_column("_number", pa.array(numbers))

    schema = StructType([*pieces.schema.fields, StructField("_part", LongType()), StructField("_number", LongType())])
    return pieces.mapInArrow(number, schema)


def packed(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``; every sequence is filled from 0 without gaps.

    ``pieces`` needs a column ``length``; all others are carried along (but
    for earlier places), and repeated rows are packed like any others. An empty
    table stays empty.
    """
    spark = pieces.sparkSession
    names = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    rows = staged(_numbered(pieces.select(names)), "pieces")
    counts = staged(rows.groupBy("length", "_part").agg(F.count("*").alias("n")), "lengths")
    # Numbers per length: after those of earlier parts.
    earlier = Window.partitionBy("length").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("length", "_part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("_before"))
    plan = plan_sequences({r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}, capacity)
    runs = np.array(sorted(plan.runs), np.int64).reshape(-1, 5)
    shared = spark.sparkContext.broadcast(runs)

    @F.arrow_udf("struct<sequence_id long, offset long>")
    def place(length: pa.Array, number: pa.Array) -> pa.Array:
        length, number, runs = length.to_numpy(False), number.to_numpy(False), shared.value
        begin = np.searchsorted(runs[:, 0], length)
        keys = runs[:, 0] * (1 << 48) + runs[:, 1]
        at = np.maximum(np.searchsorted(keys, length * (1 << 48) + number, side="right") - 1, begin)
        _, first, sequence, each, offset = runs[at].T
        inside = number - first
        return pa.StructArray.from_arrays(
            [pa.array(sequence + inside // each), pa.array(offset + inside % each * length)], ["sequence_id", "offset"]
        )

    placed = rows.join(before, ["length", "_part"]).withColumn(
        "_place", place(F.col("length").cast("long"), F.col("_number") + F.col("_before"))
    )
    return placed.select(*names, "_place.sequence_id", "_place.offset")


def sequences(placed: DataFrame) -> DataFrame:
    """The finished sequences: ``sequence_id`` and the ``ids`` of its pieces in order.

    A sequence holds at most its capacity of ids, so no group grows with the corpus.
    """
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return placed.groupBy("sequence_id").agg(
        F.aggregate(parts, F.lit(b""), lambda done, part: F.concat(done, part["ids"])).alias("ids")
    )


def pack_documents(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """The pieces of every document with their ids and places; ``sequences`` joins them into finished sequences."""
    return packed(token_pieces(docs, tokenizer_path))


def document_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where all documents go in sequences of at most 4,096 tokens, with a checksum of their ids in place of the ids."""
    pieces = token_pieces(documents(spark, tables_dir), word_tokenizer_path())
    return packed(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))
