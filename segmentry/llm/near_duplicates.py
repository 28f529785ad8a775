"""Near-duplicate documents: MinHash signatures joined through an inverted index of their coordinates.

Texts become sets of word shingles, and equal sets one class, so exact copies
cost nothing further. Each class gets a signature of COORDINATES minima and is
posted under every pair of coordinate and value.

Classes as similar as asked for agree in at least MATCHES coordinates, all but
one time in a million. Any such pair must then share one of the rarest
``COORDINATES - MATCHES + 1`` postings of each (prefix merging), so the other
postings, among them all very common ones, are skipped. A class whose
postings are mostly its own can have no partner and drops out at once.

What is wanted are groups, so pairs that are connected already need no test.
First each posting names the member that meets most others over all its
postings: in a group of edited copies that is the text with the fewest edits,
to which the others are closest. Each class is compared with the closest of
the members named, which joins most of a large group at a cost linear in its
size. All postings that named the same member then form one region, and what
is still apart in a region is compared in tiles of bounded size: a tile counts
matching coordinates, compares the full sets of those with enough of them, and
returns links only, so that no pair of a large group becomes a row.
"""

from __future__ import annotations

import hashlib
import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from segmentry.llm.tables import NOT_WORD, documents, staged
from segmentry.operators.graphs import components

COORDINATES = 64
MATCHES = 36
DIFFERENT_BITS = 20  # similar signatures differ in at most so many of their last bits, but for one pair in a million
TILE_SHINGLES = 1 << 20  # a side of a tile holds about so many shingles
MEMBER_SHINGLES = 128  # and a member counts as at least so many more
SIMILAR_PERCENT = 80
SHINGLE_WORDS = 5
_SEEDS = np.random.default_rng(7).integers(1, 1 << 63, (2, COORDINATES), dtype=np.uint64) | np.uint64(1)


def shingle_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """The sorted different hashes of all runs of ``width`` words; of the whole text if it is shorter."""
    words = words.view(np.uint64)
    if not len(words):
        return words
    width = min(width, len(words))
    runs = np.zeros(len(words) - width + 1, np.uint64)
    for i in range(width):
        runs = (runs ^ words[i:len(words) - width + 1 + i]) * np.uint64(0x9E3779B97F4A7C15)
        runs ^= runs >> np.uint64(32)
    return np.unique(runs)


def _signature(shingles: np.ndarray) -> np.ndarray:
    least = np.full(COORDINATES, np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(shingles), 2048):
        least = np.minimum(least, (shingles[at:at + 2048, None] * _SEEDS[0] + _SEEDS[1]).min(axis=0))
    return (least >> np.uint64(32)).astype(np.uint32).view(np.int32)


def _packed(shingles: np.ndarray) -> bytes:
    """The upper 40 bits of each hash, five bytes apiece."""
    return np.ascontiguousarray(shingles.view(np.uint8).reshape(-1, 8)[:, 3:]).tobytes()


def _word_hashes(text: Column) -> Column:
    lower = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.transform(F.filter(F.split(lower, NOT_WORD), lambda w: w != ""), lambda w: F.xxhash64(w))


def sketches(text: Column, width: int) -> Column:
    """``digest`` of the set of shingles (null for an empty one), its ``size``, its ``signature`` and the ``bits`` of that."""

    @F.arrow_udf("struct<digest binary, size long, signature array<int>, bits long>")
    def sketch(words: pa.Array) -> pa.Array:
        values, ends = words.values.to_numpy(False), words.offsets.to_numpy()
        digests, sizes, signatures = [], [], []
        for a, b in zip(ends[:-1], ends[1:]):
            shingles = shingle_hashes(values[a:b], width)
            digests.append(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest() if len(shingles) else None)
            sizes.append(len(shingles))
            signatures.append(_signature(shingles) if len(shingles) else None)
        bits = [None if s is None else int(np.packbits(s & 1).view(np.int64)[0]) for s in signatures]
        return pa.StructArray.from_arrays(
            [pa.array(digests, pa.binary()), pa.array(sizes, pa.int64()), pa.array(signatures, pa.list_(pa.int32())), pa.array(bits, pa.int64())],
            ["digest", "size", "signature", "bits"],
        )

    return sketch(_word_hashes(text))


def shingle_sets(text: Column, width: int) -> Column:
    """``digest`` and the packed ``shingles`` of the set, for the final comparison."""

    @F.arrow_udf("struct<digest binary, shingles binary>")
    def collect(words: pa.Array) -> pa.Array:
        values, ends = words.values.to_numpy(False), words.offsets.to_numpy()
        sets = [shingle_hashes(values[a:b], width) for a, b in zip(ends[:-1], ends[1:])]
        digests = [hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets]
        return pa.StructArray.from_arrays(
            [pa.array(digests, pa.binary()), pa.array([_packed(s) for s in sets], pa.binary())], ["digest", "shingles"]
        )

    return collect(_word_hashes(text))


def _numbers(packed: bytes) -> np.ndarray:
    wide = np.zeros((len(packed) // 5, 8), np.uint8)
    wide[:, 3:] = np.frombuffer(packed, np.uint8).reshape(-1, 5)
    return wide.view(np.uint64).ravel()


def common_shingles() -> Column:
    """How many shingles the packed sets ``shingles_a`` and ``shingles_b`` share."""

    @F.arrow_udf("long")
    def count(a: pa.Array, b: pa.Array) -> pa.Array:
        shared = [np.intersect1d(_numbers(x.as_py()), _numbers(y.as_py()), assume_unique=True) for x, y in zip(a, b)]
        return pa.array([len(x) for x in shared], pa.int64())

    return count("shingles_a", "shingles_b")


def rare_postings(classes: DataFrame) -> DataFrame:
    """The postings through which each of ``classes`` must meet its partners.

    Columns: ``id``, ``size``, ``bits``, ``key`` and ``reach``, how many
    members all postings of the class have.
    """
    postings = classes.select("id", F.posexplode("signature").alias("coordinate", "value")).select(
        "id", (F.shiftleft(F.col("coordinate").cast("long"), 32) + F.col("value")).alias("key")
    )
    shared = postings.groupBy("key").agg(F.count("*").alias("n")).filter("n > 1")
    # Postings that a class has to itself are its rarest; only the rest of the prefix is left to search.
    prefix = COORDINATES - MATCHES + 1
    own = F.lit(COORDINATES) - F.size("shared")
    searched = F.slice(F.array_sort("shared"), F.lit(1), F.greatest(F.lit(prefix) - own, F.lit(0)))
    return (
        postings.join(shared, "key")
        .groupBy("id")
        .agg(F.collect_list(F.struct("n", "key")).alias("shared"))  # at most COORDINATES entries
        .withColumn("reach", F.aggregate("shared", F.lit(0).cast("long"), lambda total, posting: total + posting["n"]))
        .select("id", "reach", F.explode(searched).alias("posting"))
        .select("id", "reach", F.col("posting.key").alias("key"))
        .join(classes.select("id", "size", "bits"), "id")
    )


def confirmed(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Those of ``pairs`` (``a``, ``b``) whose full sets are similar enough."""
    side = lambda x: sets.select(
        F.col("id").alias(x), F.col("size").alias(f"size_{x}"), F.col("shingles").alias(f"shingles_{x}")
    )
    common = F.col("common")
    return (
        pairs.join(side("a"), "a").join(side("b"), "b")
        .select("a", "b", "size_a", "size_b", common_shingles().alias("common"))
        .filter(100 * common >= SIMILAR_PERCENT * (F.col("size_a") + F.col("size_b") - common))
        .select("a", "b")
    )


def _bits_apart(other: str) -> Column:
    return F.bit_count(F.col("bits").bitwiseXOR(F.col(f"{other}.bits")))


def _may_match(other: str) -> Column:
    """Whether sizes and bits allow a posting's class to be similar to the one in the struct ``other``."""
    size, other_size = F.col("size"), F.col(f"{other}.size")
    return (
        (F.col("component") != F.col(f"{other}.component"))
        & (100 * F.least(size, other_size) >= SIMILAR_PERCENT * F.greatest(size, other_size))
        & (_bits_apart(other) <= DIFFERENT_BITS)
    )


def _matching_members(tile: pa.Table) -> Iterator[tuple[int, np.ndarray]]:
    """Each member that asks, with those of other components that answer and agree in enough coordinates."""
    components = tile["component"].to_numpy()
    asks, answers = tile["asks"].to_numpy(), tile["answers"].to_numpy()
    signatures = tile["signature"].combine_chunks().flatten().to_numpy().reshape(-1, COORDINATES)
    for a in np.flatnonzero(asks):
        others = np.flatnonzero(answers & (components != components[a]))
        others = others[(signatures[others] == signatures[a]).sum(axis=1) >= MATCHES]
        if len(others):
            yield a, others


def tile_candidates(tile: pa.Table) -> pa.Table:
    """The members of a tile that have a match in it; only their full sets need to be read."""
    matched = np.zeros(len(tile), bool)
    for a, others in _matching_members(tile):
        matched[a] = matched[others] = True
    return tile.filter(pa.array(matched))


def tile_links(tile: pa.Table) -> pa.Table:
    """Links (``a``, ``b``) from each member that asks to one similar member of each other component that answers."""
    ids, components, sizes = (tile[name].to_numpy() for name in ("id", "component", "size"))
    values, codes = np.unique(_numbers(b"".join(tile["shingles"].to_pylist())), return_inverse=True)
    ends = np.cumsum(sizes)
    marked = np.zeros(len(values), np.int32)
    links = [np.empty((0, 2), np.int64)]
    for a, others in _matching_members(tile):
        own, held = codes[ends[a] - sizes[a]:ends[a]], np.cumsum(sizes[others])
        at = np.arange(held[-1]) + np.repeat(ends[others] - held, sizes[others])
        marked[own] = 1
        common = np.add.reduceat(marked[codes[at]], held - sizes[others])
        marked[own] = 0
        similar = others[100 * common >= SIMILAR_PERCENT * (sizes[a] + sizes[others] - common)]
        found = ids[similar[np.unique(components[similar], return_index=True)[1]]]
        links.append(np.column_stack([np.full(len(found), ids[a]), found]))
    a, b = np.concatenate(links).T
    return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})


def tiles(regions: DataFrame) -> DataFrame:
    """Spread the members of ``regions`` (``region``, ``id``, ``component``, ``size``) over the tiles that compare them.

    A region is cut into parts of bounded size, and each part asks each part.
    Members of its largest component only answer; a region that is all one
    component needs no tile.
    """
    weight = F.sum(F.col("size") + MEMBER_SHINGLES).alias("weight")
    by_component = regions.groupBy("region", "component").agg(F.count("*").alias("n"), weight)
    whole = by_component.groupBy("region").agg(
        F.max_by("component", F.struct("n", "component")).alias("largest"),
        F.count("*").alias("components"),
        F.ceil(F.sum("weight") / TILE_SHINGLES).alias("parts"),
    )
    part, other = F.expr("pmod(xxhash64(id), parts)"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))
    spread = (
        regions.join(whole.filter("components > 1"), "region")
        .select("region", "id", "component", (F.col("component") != F.col("largest")).alias("apart"), part.alias("part"), other.alias("other"))
    )
    answering = spread.select(
        "region", F.col("other").alias("asking"), F.col("part").alias("answering"), "id", "component",
        (F.col("apart") & (F.col("part") == F.col("other"))).alias("asks"), F.lit(True).alias("answers"),
    )
    asking = spread.filter("apart and part <> other").select(
        "region", F.col("part").alias("asking"), F.col("other").alias("answering"), "id", "component",
        F.lit(True).alias("asks"), F.lit(False).alias("answers"),
    )
    return answering.union(asking)


def class_links(classes: DataFrame, sets: DataFrame, postings: DataFrame) -> DataFrame:
    """Links that connect all classes with a chain of similar ones between them."""
    member = F.struct("id", "size", "bits", F.col("id").alias("component"))
    named = postings.groupBy("key").agg(F.max_by(member, F.struct("reach", "id")).alias("other"))
    met = postings.withColumn("component", F.col("id")).join(named, "key")
    met = staged(met.select("id", "size", "bits", "component", "other").distinct(), "regions")
    nearest = met.filter(_may_match("other")).groupBy("id").agg(
        F.min_by("other.id", F.struct(_bits_apart("other"), "other.id")).alias("other")
    )
    star = nearest.select(F.greatest("id", "other").alias("a"), F.least("id", "other").alias("b")).distinct()
    links = staged(confirmed(star, sets), "links")
    regions = met.select("id", "size", F.col("other.id").alias("region")).join(components(links), "id", "left")
    regions = staged(regions.withColumn("component", F.coalesce("component", "id")), "regions")
    members = tiles(regions).join(classes.select("id", "signature"), "id")
    tile = ["region", "asking", "answering"]
    candidates = staged(members.groupBy(*tile).applyInArrow(tile_candidates, members.schema), "candidates")
    rest = candidates.join(sets, "id").groupBy(*tile).applyInArrow(tile_links, "a long, b long")
    return links.union(staged(rest, "links"))


def with_groups(docs: DataFrame, width: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every row of ``docs``.

    ``component_id`` is the smallest id in a row's group of near duplicates;
    that row is kept. Rows without a word, or with a null text, form groups
    of their own. Rows that repeat an id are kept together. A row with a null
    id belongs to the group of its text and is kept only if no row of that
    group has an id.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    # Tells rows apart, whether or not they have an id of their own.
    texts = texts.withColumn("row", F.xxhash64("doc_id", "text"))
    sketch = F.struct(sketches(F.col("text"), width).alias("s")).alias("x")
    rows = staged(texts.select("doc_id", "row", sketch).select("doc_id", "row", "x.s.*"), "sketches")
    classes = rows.filter("digest is not null").groupBy("digest").agg(
        F.min("doc_id").alias("first"), F.min("row").alias("row"), F.first("size").alias("size"), F.first("signature").alias("signature"), F.first("bits").alias("bits")
    )
    classes = staged(classes.withColumn("id", F.monotonically_increasing_id()), "classes")
    postings = staged(rare_postings(classes), "postings")
    searched = postings.select("id").distinct().join(classes.select("id", "digest", "size", "row"), "id")
    # One row stands for each class, so that many copies of a text do not meet in one task.
    shingles = F.struct(shingle_sets(F.col("text"), width).alias("s")).alias("x")
    sets = texts.join(searched, "row").select("row", "id", "size", F.col("digest").alias("of"), shingles)
    own = F.when(F.col("x.s.digest") == F.col("of"), F.col("x.s.shingles"))
    sets = sets.groupBy("row", "id", "size").agg(F.first(own, ignorenulls=True).alias("shingles"))
    sets = staged(sets.drop("row"), "sets")
    groups = components(class_links(classes, sets, postings))
    member = classes.select("id", "digest", "first").join(groups, "id", "left")
    member = member.withColumn("component", F.coalesce("component", "id"))
    smallest = member.groupBy("component").agg(F.min("first").alias("component_id"))
    found = rows.select("doc_id", "digest", "size").join(
        member.join(smallest, "component").select("digest", "component_id"), "digest", "left"
    )
    component_id = F.when(F.col("digest").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))
    return found.select("doc_id", F.col("size").alias("n_shingles"), component_id.alias("component_id")).withColumn(
        "kept", F.col("doc_id").eqNullSafe(F.col("component_id"))
    )


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share at least 80 % of their pairs of neighbouring words."""
    return with_groups(documents(spark, tables_dir), width=2)
