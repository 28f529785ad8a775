"""Jobs over the historic player table: selection, labels, counts and profiles.

Each job takes ``(spark, tables_dir)``, reads the Parquet tables it needs and
returns a lazy DataFrame; nothing runs until the caller acts on it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from segmentry.operators import cleaning, features, quality
from segmentry.operators.cleaning import active_segment_rows, ranked_segment_rows
from segmentry.schema import SEGMENT_COLUMN, TABLE_COLUMNS, WINNER_FEATURES
from segmentry.session import new_work_dir
from segmentry.sources.tables import match_stats

HEAD_ROWS = 1_000
# Sort order of the repeatable sample: landing first, then identity, then the rest in table order.
HEAD_ORDER = ["loaded_at", "file_name", "match_id", "team_id", "player_name"]


def filter_active(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Player rows that moved and whose survival time is plausible."""
    return cleaning.active_rows(match_stats(spark, tables_dir))


def filter_ranked(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active player rows that also have a real team placement."""
    return cleaning.ranked_rows(match_stats(spark, tables_dir))


def split_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every row of a modelled segment, labelled solo, duo or squad."""
    return cleaning.with_segment(match_stats(spark, tables_dir))


def project_movement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active segment rows reduced to segment, distances and placement."""
    return cleaning.movement_projection(active_segment_rows(match_stats(spark, tables_dir)))


def project_combat(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active segment rows reduced to their segment's combat features and placement."""
    return cleaning.combat_projection(active_segment_rows(match_stats(spark, tables_dir)))


def winner_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every row with the training label ``survived`` (the team won)."""
    return cleaning.with_winner_label(match_stats(spark, tables_dir))


def head_sample(spark: SparkSession, tables_dir: str, n: int = HEAD_ROWS) -> DataFrame:
    """The first ``n`` rows in a fixed total order, numbered by ``rank``.

    The order begins with the landing, so only the files that landed first are
    sorted, and not the table.
    """
    df = cleaning.rows_of_first_files(match_stats(spark, tables_dir), n)
    order = HEAD_ORDER + [c for c in TABLE_COLUMNS if c not in HEAD_ORDER]
    keys = [F.col(c).asc_nulls_first() for c in order]
    top = df.orderBy(*keys).limit(n)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*keys)).cast("int"))
    return ranked.select("rank", *TABLE_COLUMNS)


def dedupe_player_rows(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Write the table with repeated rows and redeliveries removed; return it as read back.

    Each group of copies keeps its earliest landed copy and counts its copies.
    """
    out = out_path or new_work_dir(spark, "deduplicated")
    cleaning.earliest_copies(match_stats(spark, tables_dir)).write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def row_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.row_counts(match_stats(spark, tables_dir))


def distinct_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact distinct rows, matches and handles."""
    return quality.distinct_counts(match_stats(spark, tables_dir))


def column_sum(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.combat_sums(match_stats(spark, tables_dir))


def rule_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.rule_violations(match_stats(spark, tables_dir))


def cleaning_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.cleaning_report(match_stats(spark, tables_dir))


def column_null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per column: nulls, NaN, padded and empty text, and exact distinct values."""
    return quality.column_profile(match_stats(spark, tables_dir))


def invalid_feature_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.invalid_features(cleaning.segment_rows(match_stats(spark, tables_dir)))


def feature_stddev(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.feature_deviations(active_segment_rows(match_stats(spark, tables_dir)))


def segment_feature_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = ranked_segment_rows(match_stats(spark, tables_dir))
    labelled = rows.withColumn("survived", F.when(F.col("team_placement") == 1, 1).otherwise(0))
    return quality.feature_summary(labelled, [SEGMENT_COLUMN, "survived"])


def majority_baseline(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.majority_rates(ranked_segment_rows(match_stats(spark, tables_dir)))


def late_landing_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.late_landings(match_stats(spark, tables_dir))


def approx_distinct_players(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.approx_distinct_handles(match_stats(spark, tables_dir))


def approx_feature_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.feature_quantiles(active_segment_rows(match_stats(spark, tables_dir)))


def assemble_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every row with usable winner features, packed into ``features``."""
    return features.assembled(match_stats(spark, tables_dir), WINNER_FEATURES, "features")


def l2_normalize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every row with usable winner features, the vector divided by its length."""
    return features.normalized(match_stats(spark, tables_dir), WINNER_FEATURES, "normalized")


def standard_scale(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Movement distances scaled per segment by their sample deviation, without centring."""
    return features.movement_scaled(match_stats(spark, tables_dir))


def cluster_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The combat clustering frame: raw and scaled vectors per active segment row."""
    return features.combat_feature_frame(match_stats(spark, tables_dir))


def classifier_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The winner training frame: raw and normalised vectors and the label."""
    return features.classifier_feature_frame(match_stats(spark, tables_dir))
