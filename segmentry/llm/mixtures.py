"""Mixing the sources of a corpus to target weights by pivotal dependent rounding.

A source that should give ``t`` words out of ``s`` takes each of its documents
``t / s`` times on average. The whole part of that number is taken as it is.
The rest is a probability, and drawing documents independently would miss the
target by chance. So documents are paired: one gives words to the other until
one of the two is taken or left for certain. Which of them gives is drawn so
that nobody's probability changes on average. The source's total stays exact
until its last document, which is rounded to the nearer side.

The pairing runs as a tree. Documents are dealt to small groups, a group
streams through a task with one undecided document in hand, and what is left
of up to FAN_IN groups forms a group of the next level. Groups and draws
depend on hashes of the documents, so a rerun gives the same mix.
"""

from __future__ import annotations

import math
import random
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from segmentry.llm.tables import WORD, documents, staged
from segmentry.operators.running import with_sums_before

WEIGHTS = (5, 2, 1)  # of the sources in code-point order, repeating
MOST_COPIES = 3
GROUP_ROWS = 4096
FAN_IN = 1024
CERTAIN = 1e-9  # probabilities this close to 0 or 1 are rounding errors


def n_words(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sized: DataFrame, weights: Sequence[float] = WEIGHTS, most: float = MOST_COPIES) -> DataFrame:
    """``source``, ``source_size`` and ``target``: the words that each source of ``sized`` should give.

    All targets add up to the size of the corpus, in proportion to
    ``weights``, which repeat over the sources in code-point order (null
    last). No target exceeds ``most`` times its source; the others share
    what it can't give.
    """
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("_docs"))
    place = [F.col("source").isNull(), F.col("source")]
    ranked = with_sums_before(sources, [], place, {"_place": F.lit(1)})
    weight = F.get(F.array(*[F.lit(float(w)) for w in weights]), (F.col("_place") % len(weights)).cast("int"))
    ranked = staged(ranked.withColumn("weight", weight), "sources")
    # A source is full where its share reaches its limit. Filling sources raises the
    # share of the others, so the full ones only become more, until none is added.
    limit = most * F.col("source_size")
    share, n_full = 0.0, -1
    while True:
        full = F.col("weight") * share >= limit if share else F.lit(False)
        row = ranked.agg(
            F.sum("source_size").alias("total"), F.count_if(full).alias("n_full"),
            F.sum(F.when(full, limit).otherwise(0.0)).alias("given"), F.sum(F.when(~full, F.col("weight"))).alias("open"),
        ).first()
        if row["n_full"] == n_full or not row["open"]:
            break
        n_full, share = row["n_full"], (row["total"] - row["given"]) / row["open"]
    target = F.least(limit.cast("double"), F.col("weight") * share)
    return ranked.select("source", "source_size", target.alias("target"), "_docs", "_place")


def _settled(rows: DataFrame, last: bool) -> DataFrame:
    """Decide ``_extra`` (0 or 1) for all ``rows`` but at most one of each ``_place`` and ``_bucket``.

    That one keeps its new ``_chance`` and a null ``_extra``, or is rounded if this is the ``last`` level.
    """

    def pair_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, draw, held = None, random.Random(), None

        for batch in batches:
            if held is not None:  # the undecided row of the batch before comes first
                batch = pa.Table.from_batches([held, batch]).combine_chunks().to_batches()[0]
            places, buckets, sizes, chances, extras = (
                batch.column(c).to_pylist() for c in ("_place", "_bucket", "size", "_chance", "_extra")
            )
            own = None
            for i in range(len(sizes)):
                if (places[i], buckets[i]) != group:
                    if own is not None and last:
                        extras[own] = round(chances[own])
                    own, group = None, (places[i], buckets[i])
                    draw.seed(repr(group))
                if not sizes[i] or not CERTAIN < chances[i] < 1 - CERTAIN:
                    extras[i] = round(chances[i])
                elif own is None:
                    own = i
                else:
                    gain = min(sizes[i] * (1 - chances[i]), sizes[own] * chances[own])
                    loss = min(sizes[i] * chances[i], sizes[own] * (1 - chances[own]))
                    moved = gain if draw.random() * (gain + loss) < loss else -loss
                    chances[i] += moved / sizes[i]
                    chances[own] -= moved / sizes[own]
                    pair, own = (own, i), None
                    for j in pair:
                        if CERTAIN < chances[j] < 1 - CERTAIN:
                            own = j
                        else:
                            extras[j] = round(chances[j])
            for name, values in (("_chance", pa.array(chances, pa.float64())), ("_extra", pa.array(extras, pa.int32()))):
                batch = batch.set_column(batch.schema.get_field_index(name), name, values)
            held = None
            if own is not None:
                held = batch.slice(own, 1)
                batch = pa.Table.from_batches([batch.slice(0, own), batch.slice(own + 1)]).combine_chunks()
                yield from batch.to_batches()
            else:
                yield batch
        if held is not None:
            rounded = pa.array([round(held.column("_chance")[0].as_py()) if last else None], pa.int32())
            yield held.set_column(held.schema.get_field_index("_extra"), "_extra", rounded)

    order = [F.xxhash64("doc_id", "size"), F.col("doc_id"), F.col("size")]
    dealt = rows.repartition("_place", "_bucket").sortWithinPartitions("_place", "_bucket", *order)
    return dealt.mapInArrow(pair_up, rows.schema)


def with_copies(sized: DataFrame, weights: Sequence[float] = WEIGHTS, most: int = MOST_COPIES) -> DataFrame:
    """How many ``copies`` of each row of ``sized`` (``doc_id``, ``source``, ``size`` in words) the mix takes.

    Adds ``source_size``, ``target`` and ``copies``, which replace columns of
    these names; all other columns stay. A row is taken at most ``most``
    times. A source's words differ from its target by at most half of its
    largest document. A null source is a source of its own, and a null text
    has no words. Rows may repeat, and ids may be null: each row is drawn by
    itself. An empty table gives an empty result.
    """
    sized = sized.drop("source_size", "target", "copies")
    sources = source_targets(sized, weights, most).withColumnRenamed("source", "_source")
    times = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    n_buckets = F.ceil(F.col("_docs") / GROUP_ROWS)
    rows = sized.join(sources, sized["source"].eqNullSafe(F.col("_source"))).select(
        *sized.columns, "source_size", "target", "_place",
        F.floor(times).cast("int").alias("_whole"), (times - F.floor(times)).alias("_chance"),
        F.pmod(F.xxhash64("doc_id", "size"), n_buckets).alias("_bucket"), F.lit(None).cast("int").alias("_extra"),
    )
    largest = sources.agg(F.max("_docs")).first()[0] or 0
    n_groups, decided = math.ceil(largest / GROUP_ROWS), []
    while n_groups > 1:
        level = staged(_settled(rows, last=False), "decided-documents")
        decided.append(level.filter("_extra is not null"))
        rows = level.filter("_extra is null").withColumn("_bucket", F.floor(F.col("_bucket") / FAN_IN))
        n_groups = math.ceil(n_groups / FAN_IN)
    result = _settled(rows, last=True)
    for level in decided:
        result = result.unionByName(level)
    return result.select(*sized.columns, "source_size", "target", (F.col("_whole") + F.col("_extra")).alias("copies"))


def mixed(docs: DataFrame, weights: Sequence[float] = WEIGHTS, most: int = MOST_COPIES) -> DataFrame:
    """The mixed corpus: the rows of ``docs``, each as often as the mix takes it."""
    taken = with_copies(docs.withColumn("size", n_words(F.col("text"))), weights, most)
    return taken.select(*docs.columns, F.explode(F.array_repeat(F.lit(0), F.col("copies"))).alias("_copy")).drop("_copy")


def document_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The words that a mix of all sources takes from every document (``taken``, repeats counted)."""
    sized = staged(documents(spark, tables_dir).select("doc_id", "source", n_words(F.col("text")).alias("size")), "document-sizes")
    return with_copies(sized).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken")
    )
