"""Movement and combat styles from the stored k-means models.

The stored centres and scales (a few dozen numbers per segment) are loaded
once and inlined into a nearest-centre expression, so assigning styles is a
narrow map over the player table; reports add one grouped aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segmentry.models import CentreModel, centre_models_from_tables
from segmentry.operators import clustering
from segmentry.operators.features import scale_column
from segmentry.schema import MOVEMENT_FEATURES, SEGMENT_COLUMN
from segmentry.sources.tables import match_stats, read_table

MOVEMENT_MEANS = {"mean_ride": "player_dist_ride", "mean_walk": "player_dist_walk"}
COMBAT_MEANS = {
    "mean_dmg": "player_dmg",
    "mean_kills": "player_kills",
    "mean_assists": "player_assists",
    "mean_dbno": "player_dbno",
}
# Distances are multiplied by this factor to test scale invariance.
RESCALE_FACTOR = 10.0


def stored_models(spark: SparkSession, tables_dir: str) -> dict[tuple[str, int], CentreModel]:
    return centre_models_from_tables(read_table(spark, tables_dir, "model_centres"), read_table(spark, tables_dir, "model_scales"))


def assign_movement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each active row with usable distances and its nearest stored movement centre."""
    return clustering.assign_movement(match_stats(spark, tables_dir), stored_models(spark, tables_dir))


def assign_combat(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each active row with present combat features and its nearest stored combat centre."""
    return clustering.assign_combat(match_stats(spark, tables_dir), stored_models(spark, tables_dir))


def assign_movement_refit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Movement centres after scaling by deviations refitted on this batch."""
    return clustering.assign_movement_refit(match_stats(spark, tables_dir), stored_models(spark, tables_dir))


def scaler_drift_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per segment: how many movement assignments change when the scaler is refitted.

    Both assignments are computed in the same row pass (the refitted scales
    arrive by a broadcast of one row per segment), so no join of the two
    assignments is needed.
    """
    models = stored_models(spark, tables_dir)
    refit = clustering.assign_movement_refit(match_stats(spark, tables_dir), models)
    stored = clustering.nearest_stored_centre(clustering.models_for(models, "movement"))
    both = refit.withColumn("stored_cluster", stored["cluster"])
    agg = both.groupBy(SEGMENT_COLUMN).agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if(F.col("cluster") != F.col("stored_cluster")).alias("n_changed")
    )
    return agg.withColumn("share_changed", F.col("n_changed") / F.col("n_rows"))


def cluster_cost(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per model and segment: assigned rows and their summed squared distance to the nearest centre."""
    return clustering.cost_by_segment(clustering.assign_all(match_stats(spark, tables_dir), stored_models(spark, tables_dir)))


def cluster_centres(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored centre coordinate in scaled and in original units.

    Both inputs are model tables; the scales side is broadcast after a
    size check on the number of model parameters.
    """
    centres = read_table(spark, tables_dir, "model_centres")
    scales = read_table(spark, tables_dir, "model_scales")
    stored_models(spark, tables_dir)  # validates that both are model-sized
    joined = centres.join(F.broadcast(scales), on=["model", SEGMENT_COLUMN, "feature"], how="left")
    return joined.select(
        "model", SEGMENT_COLUMN, "cluster", "feature", "position",
        F.col("value").alias("scaled_value"), (F.col("value") * F.col("scale")).alias("value"),
    )


def movement_style_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    models = stored_models(spark, tables_dir)
    assigned = clustering.assign_movement(match_stats(spark, tables_dir), models)
    grid = clustering.centre_grid(spark, clustering.models_for(models, "movement"))
    return clustering.style_profile(assigned, grid, MOVEMENT_MEANS)


def combat_style_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    models = stored_models(spark, tables_dir)
    assigned = clustering.assign_combat(match_stats(spark, tables_dir), models)
    grid = clustering.centre_grid(spark, clustering.models_for(models, "combat"))
    return clustering.style_profile(assigned, grid, COMBAT_MEANS)


def style_winner_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often players of each stored style win."""
    models = stored_models(spark, tables_dir)
    return clustering.winner_rates(clustering.assign_all(match_stats(spark, tables_dir), models), clustering.model_grid(spark, models))


def style_drift_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share and fit of each stored style per landing day, to see when stored models stop fitting new data."""
    models = stored_models(spark, tables_dir)
    return clustering.styles_by_day(clustering.assign_all(match_stats(spark, tables_dir), models), clustering.model_grid(spark, models))


def scale_invariance_check(spark: SparkSession, tables_dir: str, factor: float = RESCALE_FACTOR) -> DataFrame:
    """Stored scales see a change of distance units; scales refitted per batch do not.

    The rows of :func:`assign_movement` and a copy with distances multiplied
    by ``factor`` are each assigned with the stored scales and with scales
    refitted on their own batch. One aggregate computes the deviations of
    both batches per segment (one row per segment, broadcast back), and all
    four assignments are made in one pass over the rows.
    """
    models = stored_models(spark, tables_dir)
    movement = clustering.models_for(models, "movement")
    rows = clustering.movement_rows(match_stats(spark, tables_dir))
    k = F.lit(float(factor))

    def copy_scale(f: str) -> str:
        return f"copy_scale__{f}"

    stats = rows.groupBy(SEGMENT_COLUMN).agg(
        *[F.stddev_samp(F.col(f)).alias(scale_column(f)) for f in MOVEMENT_FEATURES],
        *[F.stddev_samp(F.col(f) * k).alias(copy_scale(f)) for f in MOVEMENT_FEATURES],
    )
    joined = rows.join(F.broadcast(stats), on=SEGMENT_COLUMN)
    own_scales = {s: [F.col(scale_column(f)) for f in m.features] for s, m in movement.items()}
    first = joined.select(
        SEGMENT_COLUMN,
        clustering.nearest_stored_centre(movement)["cluster"].alias("stored_original"),
        clustering.nearest_stored_centre(movement, own_scales)["cluster"].alias("refit_original"),
        *[(F.col(f) * k).alias(f) for f in MOVEMENT_FEATURES],
        *[F.col(copy_scale(f)).alias(scale_column(f)) for f in MOVEMENT_FEATURES],
    )
    compared = first.select(
        SEGMENT_COLUMN,
        "stored_original",
        "refit_original",
        clustering.nearest_stored_centre(movement)["cluster"].alias("stored_copy"),
        clustering.nearest_stored_centre(movement, own_scales)["cluster"].alias("refit_copy"),
    )
    return compared.groupBy(SEGMENT_COLUMN).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("stored_original") != F.col("stored_copy")).alias("n_changed_stored"),
        F.count_if(F.col("refit_original") != F.col("refit_copy")).alias("n_changed_refit"),
    )
