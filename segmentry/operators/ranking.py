"""Ranks and ranking quality over whole segments, from counts of equal records.

Equal records are counted before they are put in order, so no task holds a
whole segment, however many rows it has or share a record.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from segmentry.operators.running import with_sums_before


def with_shared_ranks(df: DataFrame, group: str, record: dict[str, str], name: str = "rank") -> DataFrame:
    """Add the rank of each row within its ``group``: 1 plus the number of rows with a better ``record``.

    ``record`` maps the columns that count, the most important first, to
    ``asc`` or ``desc``, whichever puts the better first. Rows equal in all of
    them share a rank.
    """
    keys = [group, *record]
    order = [F.col(c).desc() if direction == "desc" else F.col(c).asc() for c, direction in record.items()]
    counts = df.groupBy(*keys).agg(F.count("*").alias("_n"))
    ranks = with_sums_before(counts, [group], order, {"_better": F.col("_n")})
    ranks = ranks.select(*[F.col(k).alias(f"_{k}") for k in keys], (F.col("_better") + 1).alias(name))
    same = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys])
    return df.join(ranks, same).select(*df.columns, name)


def ranking_quality(df: DataFrame, group: str, score: str, positive: Column, counts: dict[str, Column] | None = None) -> DataFrame:
    """Per ``group``, the exact area under the curve (``auc``) of ``score``, and sums of ``counts``.

    It is the share of pairs of a ``positive`` and another row in which the
    positive one has the higher score; a pair with equal scores counts half.
    It is null without such pairs. ``positive`` must not be null.
    """
    by_score = df.groupBy(group, score).agg(
        F.count_if(positive).alias("_positive"), F.count_if(~positive).alias("_other"),
        *[c.alias(name) for name, c in (counts or {}).items()],
    )
    below = with_sums_before(by_score, [group], [F.col(score)], {"_below": F.col("_other")})
    # Twice the pairs won, so that halves are whole numbers; decimals keep their sum exact.
    whole = lambda c: c.cast("decimal(19,0)")
    won = F.sum(whole(F.col("_positive")) * whole(2 * F.col("_below") + F.col("_other"))).cast("double")
    pairs = F.sum("_positive").cast("double") * F.sum("_other")
    return below.groupBy(group).agg(
        *[F.sum(name).alias(name) for name in counts or {}], F.when(pairs > 0, won / (2 * pairs)).alias("auc")
    )
