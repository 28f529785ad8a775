"""Quality filtering by weak supervision.

Each rule looks at one trait of a text and votes that it is good (1), poor
(-1), or abstains (0). Rules are never trusted equally: expectation-
maximisation estimates, from how the rules agree with one another over the
whole corpus, how often each one votes either way on good and on poor texts.
A text is kept by its posterior probability of being good, so one mild fault
doesn't reject it, and several together do.

The measures, votes and posterior are column expressions. What reaches the
driver is the number of texts per combination of votes, at most 3 to the
power of the number of rules, whatever the size of the corpus.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from segmentry.llm.tables import WORD, documents, staged

SYMBOLS = "#*$%&|<>"
PLAIN_WORD = r"(?<!\S)[\p{L}'’-]++[.,;:!?]?+(?!\S)"  # letters, and one punctuation mark at most
BLANKS = " \t\n\x0b\f\r"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once per row, however often ``use`` refers to it."""
    return F.transform(F.array(value), use)[0]


def repeated_words(words: Column) -> Column:
    """How many words lie in a window of three words that the text holds at least twice.

    Windows are sorted by hash, so equal ones become neighbours; the positions
    of those are sorted again, and each adds the words that its successor
    doesn't cover. Both steps take n log n time in long texts.
    """
    window = lambda i: F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2))
    starts = F.when(F.size(words) >= 3, F.sequence(F.lit(0), F.size(words) - 3)).otherwise(
        F.array().cast("array<int>")
    )
    by_hash = F.array_sort(F.transform(starts, lambda i: F.struct(window(i).alias("hash"), i.alias("start"))))
    repeated = let(
        by_hash,
        lambda all_windows: F.filter(
            all_windows,
            lambda w, i: (w["hash"] == F.get(all_windows, i - 1)["hash"])
            | (w["hash"] == F.get(all_windows, i + 1)["hash"]),
        ),
    )
    covered = let(
        F.array_sort(F.transform(repeated, lambda w: w["start"])),
        lambda at: F.transform(at, lambda start, i: F.least(F.lit(3), F.coalesce(F.get(at, i + 1) - start, F.lit(3)))),
    )
    return F.aggregate(covered, F.lit(0), lambda total, n: total + n)


def measured(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the measures of every text: a null text has no words, lines or symbols."""
    text = F.col("text")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    text_length = F.length(text)
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).select(
        "doc_id",
        let(
            F.regexp_extract_all(text, F.lit(WORD), F.lit(0)),
            lambda words: F.struct(F.size(words).alias("n"), repeated_words(words).alias("repeated")),
        ).alias("words"),
        F.length(F.translate(text, BLANKS, "")).cast("long").alias("word_chars"),
        (text_length - F.length(F.translate(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
        let(lines, lambda x: F.struct(F.size(x).alias("n"), F.size(F.array_distinct(x)).alias("different"))).alias("lines"),
        (text_length - F.length(F.translate(text, "!?", ""))).alias("n_shouts"),
        (text_length - F.length(F.regexp_replace(text, r"\p{Lu}+", ""))).alias("n_capitals"),
        F.regexp_count(text, F.lit(PLAIN_WORD)).alias("n_plain_words"),
    ).select(
        "doc_id",
        F.col("words.n").cast("long").alias("n_words"),
        "word_chars",
        "n_symbols",
        (F.col("lines.n") - F.col("lines.different")).cast("long").alias("n_dup_lines"),
        F.col("words.repeated").cast("long").alias("n_repeat_words"),
        F.col("lines.n").alias("n_lines"),
        "n_shouts",
        "n_capitals",
        "n_plain_words",
    )


def _vote(value: Column, good_to: float, poor_from: float) -> Column:
    """1 up to ``good_to``, -1 from ``poor_from``, 0 between them and where there is nothing to measure."""
    return F.when(value <= good_to, 1).when(value >= poor_from, -1).otherwise(0)


def votes() -> dict[str, Column]:
    """The rules, as expressions over the measures."""
    words, letters = F.nullif("n_words", F.lit(0)), F.nullif("word_chars", F.lit(0))
    mean_length = F.col("word_chars") / words
    return {
        "symbols": _vote(F.col("n_symbols") / words, 0.02, 0.1),
        "repeated_lines": _vote(F.when(F.col("n_lines") > 1, F.col("n_dup_lines") / F.col("n_lines")), 0.1, 0.3),
        "repeated_words": _vote(F.col("n_repeat_words") / words, 0.1, 0.3),
        "shouting": _vote(F.col("n_shouts") / words, 0.1, 0.3),
        "capitals": _vote(F.col("n_capitals") / letters, 0.15, 0.4),
        "plain_words": _vote(1 - F.col("n_plain_words") / words, 0.15, 0.4),
        "word_length": F.when(mean_length.between(3.5, 8), 1).when(~mean_length.between(2.5, 12), -1).otherwise(0),
    }


def estimate_rules(patterns: list[tuple[tuple[int, ...], int]], rounds: int = 50) -> tuple[float, list[dict[int, float]]]:
    """Expectation-maximisation over the number of texts per combination of votes.

    Returns the prior log odds that a text is good, and for each rule what
    each of its votes adds to them. The first guess calls a text good where
    no rule objects. A few imagined earlier texts settle the estimates in a
    tiny corpus: there a rule objected to 1 good text in 100, but to only one
    poor text in three, since each rule looks for one kind of fault.
    """
    rules = len(patterns[0][0]) if patterns else 0
    good = [0.02 if -1 in votes else 0.98 for votes, _ in patterns]
    prior, weights = 0.0, [{-1: 0.0, 0: 0.0, 1: 0.0} for _ in range(rules)]
    for _ in range(rounds):
        total = sum(n for _, n in patterns)
        share = (sum(g * n for g, (_, n) in zip(good, patterns)) + 9) / (total + 10)
        prior = math.log(share / (1 - share))
        for rule in range(rules):
            seen = {True: {-1: 1.0, 0: 5.0, 1: 94.0}, False: {-1: 5.0, 0: 5.0, 1: 5.0}}
            for g, (votes, n) in zip(good, patterns):
                seen[True][votes[rule]] += g * n
                seen[False][votes[rule]] += (1 - g) * n
            sums = {side: sum(seen[side].values()) for side in seen}
            weights[rule] = {
                v: math.log(seen[True][v] / sums[True]) - math.log(seen[False][v] / sums[False]) for v in (-1, 0, 1)
            }
        odds = [prior + sum(w[v] for w, v in zip(weights, votes)) for votes, _ in patterns]
        good = [1 / (1 + math.exp(-max(-500.0, min(500.0, o)))) for o in odds]
    return prior, weights


def with_quality(docs: DataFrame, threshold: float = 0.5) -> DataFrame:
    """The measures of every row of ``docs``, ``quality`` (posterior probability) and the verdict.

    ``base_failed`` marks texts that are too short or mostly repeat themselves;
    they are never kept. Null and empty texts are among them. An empty table
    gives an empty result.
    """
    rules = votes()
    # Measures are narrow; written once, they serve both the estimate and the verdict.
    table = staged(measured(docs).withColumns({f"vote_{name}": vote for name, vote in rules.items()}), "quality")
    names = [f"vote_{name}" for name in rules]
    base_failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")
    )
    patterns = [(tuple(r[:-1]), r[-1]) for r in table.filter(~base_failed).groupBy(*names).count().collect()]
    prior, weights = estimate_rules(sorted(patterns))
    evidence = [
        F.when(F.col(name) == 1, weight[1]).when(F.col(name) == -1, weight[-1]).otherwise(weight[0])
        for name, weight in zip(names, weights)
    ]
    odds = reduce(lambda a, b: a + b, evidence, F.lit(prior))
    quality = 1 / (1 + F.exp(-odds))
    return table.select("doc_id", *MEASURES, base_failed.alias("base_failed"), quality.alias("quality")).withColumn(
        "kept", ~F.col("base_failed") & (F.col("quality") >= threshold)
    )


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures and verdict for every document."""
    return with_quality(documents(spark, tables_dir)).select("doc_id", *MEASURES, "base_failed", "kept", "quality")
