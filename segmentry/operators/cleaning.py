"""Row selection, segmentation, projections and de-duplication of player rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segmentry.functions import rules
from segmentry.functions.vectors import usable
from segmentry.schema import LANDING_COLUMNS, MATCH_START, PLAYER_COLUMNS, SEGMENT_COLUMN, SEGMENTS

LANDING_ORDER = ["loaded_at", "file_name"]


def active_rows(df: DataFrame) -> DataFrame:
    """Rows that moved and whose survival time is plausible; other columns untouched."""
    return df.filter(rules.active())


def ranked_rows(df: DataFrame) -> DataFrame:
    """Active rows with a real team placement."""
    return df.filter(rules.ranked())


def segment_rows(df: DataFrame, segments=None) -> DataFrame:
    """Rows of the modelled segments only (party_size 1, 2, 4 unless given)."""
    return df.filter(rules.in_segments(segments))


def with_segment(df: DataFrame) -> DataFrame:
    """Label rows 'solo', 'duo' or 'squad'; rows of other party sizes are dropped."""
    return segment_rows(df).withColumn("segment", rules.segment_name())


def active_segment_rows(df: DataFrame, features: list[str] | None = None) -> DataFrame:
    """Active rows of the modelled segments, optionally with usable (non-null, non-NaN) features."""
    out = active_rows(segment_rows(df))
    return out.filter(usable(features)) if features else out


def ranked_segment_rows(df: DataFrame, features: list[str] | None = None) -> DataFrame:
    out = ranked_rows(segment_rows(df))
    return out.filter(usable(features)) if features else out


def with_winner_label(df: DataFrame, name: str = "survived") -> DataFrame:
    """Add the training label: 1 when the team won, 0 otherwise, null without a placement."""
    return df.withColumn(name, rules.won())


def movement_projection(df: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Segment, ride and walk distance and placement (plus ``keep`` columns)."""
    cols = [SEGMENT_COLUMN, "player_dist_ride", "player_dist_walk", "team_placement"]
    return df.select(*(keep or []), *cols)


def combat_projection(df: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Combat features of each row's own segment and placement.

    Solo rows have no assists or knockdowns in the combat model, so those
    columns are null for them; each row's segment decides, not the first row.
    """
    solo = F.col(SEGMENT_COLUMN) == 1
    return df.select(
        *(keep or []),
        SEGMENT_COLUMN,
        F.when(~solo, F.col("player_assists")).alias("player_assists"),
        F.when(~solo, F.col("player_dbno")).alias("player_dbno"),
        "player_dmg",
        "player_kills",
        "team_placement",
    )


def earliest_copies(df: DataFrame) -> DataFrame:
    """One row per group of copies (equal in all 15 player columns), keeping the earliest landing.

    Grouping keys treat null as equal to null and NaN as equal to NaN. The
    kept copy has the smallest (loaded_at, file_name); ``n_copies`` counts the
    group. Most rows are no copies, so rows are dealt out as they are, by
    match: the sort that grouping needs then works on small, even parts, not
    on whole splits of the table, and a placeholder handle is no hot key.
    """
    first = F.min(F.struct(*[F.col(c) for c in LANDING_COLUMNS])).alias("first_landing")
    grouped = df.repartition(*MATCH_START).groupBy(*PLAYER_COLUMNS).agg(first, F.count(F.lit(1)).alias("n_copies"))
    return grouped.select(
        *PLAYER_COLUMNS,
        *[F.col(f"first_landing.{c}").alias(c) for c in LANDING_COLUMNS],
        "n_copies",
    )


def rows_of_first_files(df: DataFrame, n: int, order: list[str] = LANDING_ORDER) -> DataFrame:
    """The rows of as many files as hold ``n`` rows, the first ones in ``order``; all rows if there are fewer.

    Taking n rows from these moves little to one task, whereas a limit on the
    whole table moves n rows of each of its partitions. The choice is a range
    of ``order``, which the scan can skip by. Of the files, at most n are looked at.
    """
    files = df.groupBy(*order).count().orderBy(*order).limit(n).collect()
    total, last = 0, None
    for last in files:
        total += last["count"]
        if total >= n:
            break
    if total < n:
        return df
    within = F.lit(True)
    for column in reversed(order):
        within = (F.col(column) < last[column]) | ((F.col(column) == last[column]) & within)
    return df.filter(within)


def segment_sizes(df: DataFrame) -> dict[int, int]:
    """Row count per modelled segment (one small aggregate collected to the driver)."""
    rows = df.groupBy(SEGMENT_COLUMN).count().collect()
    counts = {r[SEGMENT_COLUMN]: r["count"] for r in rows}
    return {size: int(counts.get(size, 0)) for size in SEGMENTS}


def require_segments(df: DataFrame, what: str) -> dict[int, int]:
    """Count rows per segment and fail, naming them, when any segment is empty."""
    sizes = segment_sizes(df)
    empty = [f"{SEGMENTS[s]} (party_size {s})" for s, n in sizes.items() if n == 0]
    if empty:
        raise ValueError(f"{what}: no rows for segment(s) {', '.join(empty)}")
    return sizes
