"""Cleaning rules, segment labels and the winner label as Column expressions.

All rules are native predicates, so Catalyst can push them into Parquet
scans and fuse them into whole-stage generated code. They follow SQL null
logic: a predicate that evaluates to null does not keep a row. Spark orders
NaN above every number and treats it as equal to itself, so NaN counts as
non-zero and as greater than 2400, and ``-0.0`` equals ``0.0``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from segmentry.schema import SEGMENT_COLUMN, SEGMENTS

# Longest plausible survival time in seconds; exactly this value passes.
MAX_SURVIVE_SECONDS = 2400


def moved() -> Column:
    """The player rode or walked some distance (either distance non-zero)."""
    return (F.col("player_dist_ride") != 0) | (F.col("player_dist_walk") != 0)


def plausible_time() -> Column:
    return F.col("player_survive_time") <= MAX_SURVIVE_SECONDS


def active() -> Column:
    """The activity rule: moved and survived no longer than the match can last."""
    return moved() & plausible_time()


def ranked() -> Column:
    """Active with a real team placement (placement 0 marks an unranked row)."""
    return active() & (F.col("team_placement") > 0)


def is_true(predicate: Column) -> Column:
    """A predicate with null read as false, for counting and flag columns."""
    return F.coalesce(predicate, F.lit(False))


def in_segments(segments=None) -> Column:
    """Rows of the modelled segments (party_size 1, 2 or 4 by default)."""
    values = sorted(SEGMENTS) if segments is None else sorted(segments)
    return F.col(SEGMENT_COLUMN).isin(values)


def segment_name() -> Column:
    """'solo', 'duo' or 'squad' from party_size; null for any other size."""
    expr = None
    for size, name in SEGMENTS.items():
        cond = F.col(SEGMENT_COLUMN) == size
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


def won() -> Column:
    """1 when the team placed first, 0 for any other placement, null when unknown."""
    return (F.col("team_placement") == 1).cast("int")


def violation_counts() -> dict[str, Column]:
    """One count per cleaning rule; a null value never counts as a violation."""
    ride, walk = F.col("player_dist_ride"), F.col("player_dist_walk")
    return {
        "placement_zero": F.count_if(is_true(F.col("team_placement") == 0)),
        "no_movement": F.count_if(is_true((ride == 0) & (walk == 0))),
        "over_time": F.count_if(is_true(F.col("player_survive_time") > MAX_SURVIVE_SECONDS)),
    }
