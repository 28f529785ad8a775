"""Grouping spelling variants: rare words that are one letter away from a much more frequent one.

Two words are near if exactly one letter is inserted, deleted or replaced.
Near words are found through asymmetric chunks. The longer word (either, if
both have the same length) is cut into two disjoint chunks, and one edit
leaves at least one of them whole. The other word offers its positional grams:
a chunk may lie at its own place or, where a letter is missing before it, one
place to the left. Only grams that can meet a chunk within that shift are
written, so each word has a handful of keys. Words with a key in common are
then verified.

Some chunks are very frequent. Where more than CROWDED words share a key, the
part outside the chunk, which holds the edit, is cut into two chunks again, and
so on until few words are left or a single letter remains open. The words
compared with each other are thus bounded by CROWDED or by the alphabet.
"""

from __future__ import annotations

import math
import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from segmentry.llm.tables import staged

LETTERS = r"[A-Za-zÀ-ÿ]"
SHORTEST = 7  # letters of the shortest word that is compared
FEWEST = 2  # occurrences of the rarest word that is compared
TIMES = 10  # how much more frequent the usual form is than its variant
CROWDED = 100


def letter_runs(text: Column, shortest: int = SHORTEST) -> Column:
    """The maximal runs of Latin letters in ``text`` that have at least ``shortest`` of them; none for null."""
    return F.coalesce(F.regexp_extract_all(text, F.lit(f"{LETTERS}{{{shortest},}}"), F.lit(0)), F.array().cast("array<string>"))


def lower_ascii(word: Column) -> Column:
    """``word`` with only A to Z in lower case."""
    plain = F.octet_length(word) == F.length(word)
    return F.when(plain, F.lower(word)).otherwise(F.translate(word, string.ascii_uppercase, string.ascii_lowercase))


def document_words(docs: DataFrame) -> DataFrame:
    """One row per ``word`` of at least SHORTEST letters in the ``text`` of ``docs``."""
    return docs.select(F.explode(letter_runs(F.col("text"))).alias("word")).select(lower_ascii(F.col("word")).alias("word"))


def frequent_words(words: DataFrame) -> DataFrame:
    """Each different ``word`` that is long and frequent enough, with its occurrences ``n``."""
    return words.filter(F.length("word") >= SHORTEST).groupBy("word").agg(F.count("*").alias("n")).filter(F.col("n") >= FEWEST)


def _keyed(rows: DataFrame) -> DataFrame:
    """Add ``key``: a hash of what lies outside the open part from ``low`` to ``high`` of a word of ``longer`` letters."""
    after = F.col("longer") - F.col("high")
    head = F.substring("word", F.lit(1), F.col("low"))
    tail = F.substring(F.col("word"), F.length("word") - after + 1, after)
    return rows.withColumn("key", F.xxhash64("longer", "low", head, tail))


def _halved(rows: DataFrame) -> DataFrame:
    """Keep one half of the open part of each row as a chunk, in a row for either half."""
    middle = F.floor((F.col("low") + F.col("high")) / 2).cast("int")
    parts = F.array(
        F.struct(F.col("low").alias("low"), middle.alias("high")), F.struct(middle.alias("low"), F.col("high").alias("high"))
    )
    return _keyed(rows.select("word", "n", "longer", F.explode(parts).alias("part")).select("word", "n", "longer", "part.*"))


def _verified(keyed: DataFrame) -> DataFrame:
    """Pairs of near words with a common ``key``."""
    chunks = keyed.filter(F.length("word") == F.col("longer")).select("key", "word", "n")
    grams = keyed.select("key", F.col("word").alias("other"), F.col("n").alias("other_n"))
    once = (F.length("other") < F.length("word")) | (F.col("other") < F.col("word"))
    return chunks.join(grams, "key").filter(once & (F.levenshtein("word", "other", 1) == 1)).drop("key")


def near_pairs(words: DataFrame) -> DataFrame:
    """All pairs of near words (``word``, ``n``, ``other``, ``other_n``), in one order; ``words`` has distinct ones."""
    size = F.length("word")
    rows = words.select("word", "n", F.explode(F.array(size, size + 1)).alias("longer"))
    rows = _halved(rows.withColumn("low", F.lit(0)).withColumn("high", F.col("longer")))
    found = []
    while True:
        crowded = rows.filter("high - low > 1").groupBy("key").count().filter(F.col("count") > CROWDED).select("key")
        crowded = staged(crowded, "crowded-chunks")
        if crowded.isEmpty():
            found.append(_verified(rows))
            break
        found.append(_verified(rows.join(crowded, "key", "left_anti")))
        rows = staged(_halved(rows.join(crowded, "key", "left_semi")), "finer-chunks")
    pairs = found[0]
    for more in found[1:]:
        pairs = pairs.unionByName(more)
    return pairs.distinct()


def spelling_forms(words: DataFrame) -> DataFrame:
    """The usual form of each different word among ``words`` (a column ``word``, one row per occurrence).

    Only words of at least SHORTEST letters and FEWEST occurrences (``n``)
    count. ``form`` is the most frequent of a word's ``n_near`` near words
    (of equal ones the first in code-point order) if it occurs at least TIMES
    as often, else null; ``form_n`` are its occurrences. ``root`` is reached
    by going from form to form until a word has none. Null words are left out,
    other columns don't matter, and an empty table gives an empty result.
    """
    words = staged(frequent_words(words), "words")
    pairs = near_pairs(words)
    sides = F.array(
        F.struct("word", F.col("other").alias("near"), F.col("other_n").alias("near_n")),
        F.struct(F.col("other").alias("word"), F.col("word").alias("near"), F.col("n").alias("near_n")),
    )
    near = pairs.select(F.inline(sides)).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("rank"), "near")).alias("best")
    )
    usual = -F.col("best.rank") >= TIMES * F.col("n")
    forms = staged(
        words.join(near, "word", "left").select(
            "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(usual, F.col("best.near")).alias("form"), F.when(usual, -F.col("best.rank")).alias("form_n"),
        ),
        "spelling-forms",
    )
    # Each step multiplies the occurrences by TIMES, which bounds the number of steps.
    most = forms.agg(F.max("form_n")).first()[0] or 0
    steps = int(math.log(max(most / FEWEST, 1), TIMES) + 1e-9)
    next_form = forms.filter("form is not null").select(F.col("word").alias("root"), F.col("form").alias("next"))
    rooted = forms.withColumn("root", F.coalesce("form", "word"))
    for _ in range(steps - 1):
        rooted = rooted.join(next_form, "root", "left").withColumn("root", F.coalesce("next", "root")).drop("next")
    return rooted.select("word", "form", "root", "n", "n_near", "form_n")
