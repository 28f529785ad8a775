"""Feature frames: assembled, per-column scaled and per-row normalised vectors.

Per-segment statistics come from one grouped aggregation whose result has at
most one row per modelled segment (three rows), so joining it back is a
broadcast of a frame whose size is bounded by the segment list, never by
the data. No window partitioned by segment is used: that would put a whole
segment into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from segmentry.functions import rules
from segmentry.functions.vectors import as_double, assemble, l2_normalized, present, scaled, usable
from segmentry.operators.cleaning import active_segment_rows, ranked_segment_rows
from segmentry.schema import (
    COMBAT_FEATURES_SOLO,
    COMBAT_FEATURES_TEAM,
    MOVEMENT_FEATURES,
    SEGMENT_COLUMN,
    WINNER_FEATURES,
)


def scale_column(feature: str) -> str:
    return f"scale__{feature}"


def segment_scales(df: DataFrame, features: list[str]) -> DataFrame:
    """Per segment, the sample standard deviation of each feature (``scale__<feature>``)."""
    return df.groupBy(SEGMENT_COLUMN).agg(*[F.stddev_samp(as_double(f)).alias(scale_column(f)) for f in features])


def with_segment_scales(df: DataFrame, features: list[str]) -> DataFrame:
    """Attach each row's segment deviations for rows of the modelled segments.

    The statistics come from rows of the modelled segments only, so the
    broadcast frame has at most one row per segment (three rows).
    """
    rows = df.filter(rules.in_segments())
    stats = segment_scales(rows, features)
    return rows.join(F.broadcast(stats), on=SEGMENT_COLUMN, how="inner")


def assembled(df: DataFrame, features: list[str] = WINNER_FEATURES, name: str = "features") -> DataFrame:
    """Rows whose features are all usable, with the features packed into one array."""
    return df.filter(usable(features)).withColumn(name, assemble(features))


def normalized(df: DataFrame, features: list[str] = WINNER_FEATURES, name: str = "normalized") -> DataFrame:
    """Rows whose features are all usable, with the feature vector divided by its length."""
    return df.filter(usable(features)).withColumn(name, l2_normalized(features))


def movement_scaled(df: DataFrame) -> DataFrame:
    """Active segment rows with usable distances, scaled per segment by refitted deviations."""
    rows = active_segment_rows(df, MOVEMENT_FEATURES)
    joined = with_segment_scales(rows, MOVEMENT_FEATURES)
    return joined.select(
        *df.columns,
        scaled(as_double("player_dist_ride"), F.col(scale_column("player_dist_ride"))).alias("scaled_ride"),
        scaled(as_double("player_dist_walk"), F.col(scale_column("player_dist_walk"))).alias("scaled_walk"),
    )


def has_combat_features() -> Column:
    """The combat features of the row's segment are all present."""
    solo = F.col(SEGMENT_COLUMN) == 1
    return F.when(solo, present(COMBAT_FEATURES_SOLO)).otherwise(present(COMBAT_FEATURES_TEAM))


def combat_rows(df: DataFrame) -> DataFrame:
    """Active segment rows whose segment's combat features are all present."""
    return active_segment_rows(df).filter(has_combat_features())


def _per_segment_array(solo: list[Column], team: list[Column]) -> Column:
    return F.when(F.col(SEGMENT_COLUMN) == 1, F.array(*solo)).otherwise(F.array(*team))


def combat_feature_frame(df: DataFrame) -> DataFrame:
    """Combat clustering frame: raw and scaled vectors per row, in the segment's feature order."""
    rows = combat_rows(df)
    joined = with_segment_scales(rows, COMBAT_FEATURES_TEAM)

    def scaled_of(f: str) -> Column:
        return scaled(as_double(f), F.col(scale_column(f)))

    solo = F.col(SEGMENT_COLUMN) == 1
    return joined.select(
        SEGMENT_COLUMN,
        F.when(~solo, F.col("player_assists")).alias("player_assists"),
        F.when(~solo, F.col("player_dbno")).alias("player_dbno"),
        "player_dmg",
        "player_kills",
        "team_placement",
        _per_segment_array(
            [as_double(f) for f in COMBAT_FEATURES_SOLO], [as_double(f) for f in COMBAT_FEATURES_TEAM]
        ).alias("unscaled_features"),
        _per_segment_array([scaled_of(f) for f in COMBAT_FEATURES_SOLO], [scaled_of(f) for f in COMBAT_FEATURES_TEAM]).alias(
            "features"
        ),
    )


def classifier_feature_frame(df: DataFrame) -> DataFrame:
    """Winner training frame: ranked segment rows, raw and normalised vectors, and the label."""
    rows = ranked_segment_rows(df, WINNER_FEATURES)
    return rows.select(
        *df.columns,
        assemble(WINNER_FEATURES).alias("feature_unnormalized"),
        l2_normalized(WINNER_FEATURES).alias("features"),
        F.when(F.col("team_placement") == 1, F.lit(1)).otherwise(F.lit(0)).alias("survived"),
    )
