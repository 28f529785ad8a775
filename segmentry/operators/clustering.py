"""k-means styles per segment: assignment to stored centres, costs, profiles and training.

Assignment evaluates the nearest-centre expression of
:mod:`segmentry.functions.scoring` on every row independently. Training calls
MLlib's distributed k-means once per segment (segments fit concurrently from
a small driver thread pool); only centres, scales and counts reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from segmentry.functions.scoring import nearest_of, nearest_stored_centre
from segmentry.functions.vectors import as_double, scaled, usable
from segmentry.models import CentreModel
from segmentry.operators.cleaning import active_segment_rows
from segmentry.operators.features import combat_rows, has_combat_features, scale_column, with_segment_scales
from segmentry.schema import KMEANS_PRESETS, KMEANS_SEED, MOVEMENT_FEATURES, SEGMENT_COLUMN, SEGMENTS

# Iteration cap for training. Fits stop earlier once centres move less than
# the tolerance; the cap is above MLlib's default of 20 so that final centres
# are (near) the means of their members.
KMEANS_MAX_ITER = 100
KMEANS_TOLERANCE = 1e-4  # MLlib's default
START_ROWS = 250_000  # of a segment, for the first centres of a sweep


def models_for(models: dict[tuple[str, int], CentreModel], name: str) -> dict[int, CentreModel]:
    return {size: m for (model, size), m in models.items() if model == name}


def movement_rows(df: DataFrame) -> DataFrame:
    """Active segment rows with non-null, non-NaN ride and walk distances."""
    return active_segment_rows(df, MOVEMENT_FEATURES)


def assign_with(df: DataFrame, models: dict[int, CentreModel]) -> DataFrame:
    """Add ``cluster`` and ``distance`` (squared, scaled units) from the stored models."""
    best = nearest_stored_centre(models)
    return df.withColumn("_nearest", best).select(
        *df.columns, F.col("_nearest.cluster").alias("cluster"), F.col("_nearest.distance").alias("distance")
    )


def assign_movement(df: DataFrame, models: dict[tuple[str, int], CentreModel]) -> DataFrame:
    return assign_with(movement_rows(df), models_for(models, "movement"))


def assign_combat(df: DataFrame, models: dict[tuple[str, int], CentreModel]) -> DataFrame:
    return assign_with(combat_rows(df), models_for(models, "combat"))


def assign_all(df: DataFrame, models: dict[tuple[str, int], CentreModel]) -> DataFrame:
    """Each active row with its style under either model: a row with ``model``, ``cluster`` and ``distance`` for each.

    These are the rows of :func:`assign_movement` and :func:`assign_combat`, from one pass.
    """
    fits = {"movement": usable(MOVEMENT_FEATURES), "combat": has_combat_features()}
    rows = active_segment_rows(df).withColumns({f"_{m}": nearest_stored_centre(models_for(models, m)) for m in fits})
    styles = [
        F.when(fit, F.struct(F.lit(m).alias("model"), F.col(f"_{m}.cluster").alias("cluster"), F.col(f"_{m}.distance").alias("distance")))
        for m, fit in fits.items()
    ]
    return rows.select(*df.columns, F.inline(F.array_compact(F.array(*styles))))


def assign_movement_refit(df: DataFrame, models: dict[tuple[str, int], CentreModel]) -> DataFrame:
    """Nearest stored movement centre after scaling by deviations refitted on this batch.

    A row's cluster depends on the batch it arrives with; kept to reproduce
    and measure the behaviour of scoring jobs that refit their scaler.
    """
    movement = models_for(models, "movement")
    rows = movement_rows(df)
    joined = with_segment_scales(rows, MOVEMENT_FEATURES)
    scale_cols = {size: [F.col(scale_column(f)) for f in m.features] for size, m in movement.items()}
    best = nearest_stored_centre(movement, scale_cols)
    return joined.withColumn("_nearest", best).select(
        *df.columns, F.col("_nearest.cluster").alias("cluster"), F.col("_nearest.distance").alias("distance")
    )


def model_grid(spark, models: dict[tuple[str, int], CentreModel]) -> DataFrame:
    """(model, party_size, cluster) for every stored centre."""
    rows = [(name, size, c) for (name, size), m in sorted(models.items()) for c in sorted(m.centres)]
    return spark.createDataFrame(rows, "model string, party_size int, cluster int")


def centre_grid(spark, models: dict[int, CentreModel]) -> DataFrame:
    """(party_size, cluster) for every stored centre, to keep empty clusters in reports."""
    rows = [(size, c) for size, m in sorted(models.items()) for c in sorted(m.centres)]
    return spark.createDataFrame(rows, "party_size int, cluster int")


def style_profile(assigned: DataFrame, grid: DataFrame, means: dict[str, str]) -> DataFrame:
    """Rows, averages and share per stored centre, including centres with no rows.

    The data is aggregated once, to one row per stored centre. The grid join
    and the per-segment totals then work on that model-sized frame (a
    broadcast and a window over a few dozen rows), never on the data.
    """
    per_cluster = assigned.groupBy(SEGMENT_COLUMN, "cluster").agg(
        F.count(F.lit(1)).alias("n_rows"), *[F.avg(as_double(src)).alias(out) for out, src in means.items()]
    )
    full = grid.join(F.broadcast(per_cluster), on=[SEGMENT_COLUMN, "cluster"], how="left")
    full = full.withColumn("n_rows", F.coalesce("n_rows", F.lit(0)).cast("bigint"))
    segment_rows = F.sum("n_rows").over(Window.partitionBy(SEGMENT_COLUMN))
    share = F.when(segment_rows > 0, F.col("n_rows") / segment_rows)
    return full.select(SEGMENT_COLUMN, "cluster", "n_rows", *means.keys(), share.alias("share"))


def winner_rates(assigned: DataFrame, grid: DataFrame) -> DataFrame:
    """Rows, winners and win rate per model and stored centre, including centres with no rows."""
    keys = ["model", SEGMENT_COLUMN, "cluster"]
    per_cluster = assigned.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if(F.col("team_placement") == 1).alias("n_winners")
    )
    full = grid.join(F.broadcast(per_cluster), keys, "left").fillna(0, ["n_rows", "n_winners"])
    return full.select(*keys, "n_rows", "n_winners", F.when(F.col("n_rows") > 0, F.col("n_winners") / F.col("n_rows")).alias("win_rate"))


def cost_by_segment(assigned: DataFrame) -> DataFrame:
    return assigned.groupBy("model", SEGMENT_COLUMN).agg(F.count(F.lit(1)).alias("n_rows"), F.sum("distance").alias("cost"))


def styles_by_day(assigned: DataFrame, grid: DataFrame) -> DataFrame:
    """Per landing day (UTC): rows, share and mean distance of each stored centre of a model and segment with rows that day.

    The data is aggregated once, to one row per day and centre; the rest works on those.
    """
    # Whole days since 1970 in UTC, whatever the session's time zone.
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.unix_seconds("loaded_at") / 86_400).cast("int"))
    group = ["landing_day", "model", SEGMENT_COLUMN]
    per_cluster = assigned.withColumn("landing_day", day).groupBy(*group, "cluster").agg(
        F.count("*").alias("n_rows"), F.avg("distance").alias("mean_distance")
    )
    days = per_cluster.groupBy(*group).agg(F.sum("n_rows").alias("n_day"))
    full = days.join(grid, ["model", SEGMENT_COLUMN]).join(per_cluster, [*group, "cluster"], "left").fillna(0, ["n_rows"])
    return full.select(*group, "cluster", "n_rows", (F.col("n_rows") / F.col("n_day")).alias("share"), "mean_distance")


# ---------------------------------------------------------------- training


def fit_segment(rows: DataFrame, model: str, size: int, features: list[str], k: int, seed: int = KMEANS_SEED,
                max_iter: int = KMEANS_MAX_ITER):
    """Fit scaler and k-means on one segment's rows; return (PipelineModel, CentreModel).

    The scaler divides by the sample standard deviation without centring
    (a zero deviation scales to 0), as the stored models expect.
    """
    seg = rows.filter(F.col(SEGMENT_COLUMN) == size).select(*[as_double(f).alias(f) for f in features])
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=features, outputCol="unscaled_features"),
            StandardScaler(inputCol="unscaled_features", outputCol="features", withMean=False, withStd=True),
            KMeans(k=k, seed=seed, maxIter=max_iter, featuresCol="features"),
        ]
    )
    fitted = pipeline.fit(seg)
    std = list(fitted.stages[1].std.toArray())
    centres = {i: [float(v) for v in c] for i, c in enumerate(fitted.stages[2].clusterCenters())}
    return fitted, CentreModel(model=model, party_size=size, features=list(features), scales=std, centres=centres)


def fit_preset(rows: DataFrame, preset: str, name: str | None = None, segments=None, parallel: bool = True):
    """Fit one model per segment with the preset's features and k; {party_size: (PipelineModel, CentreModel)}."""
    spec = KMEANS_PRESETS[preset]
    sizes = sorted(spec if segments is None else segments)

    def run(size: int):
        features, k = spec[size]
        return size, fit_segment(rows, name or preset, size, features, k)

    if parallel:
        with ThreadPoolExecutor(max_workers=len(sizes)) as pool:
            return dict(pool.map(run, sizes))
    return dict(run(s) for s in sizes)


def membership(rows: DataFrame, models: dict[int, CentreModel]) -> DataFrame:
    """Members per fitted centre: every row goes to its nearest centre, ties to the lower number."""
    assigned = assign_with(rows, models)
    return assigned.groupBy(SEGMENT_COLUMN, "cluster").agg(F.count(F.lit(1)).alias("n_members"))


def centre_table(spark, models: dict[int, CentreModel], members: DataFrame) -> DataFrame:
    """One row per segment, cluster and feature: centre, scale and member count."""
    rows = [
        (size, cluster, feat, pos, float(m.centres[cluster][pos]), float(m.scales[pos]))
        for size, m in sorted(models.items())
        for cluster in sorted(m.centres)
        for pos, feat in enumerate(m.features)
    ]
    params = spark.createDataFrame(
        rows, "party_size int, cluster int, feature string, position int, centre double, scale double"
    )
    joined = params.join(F.broadcast(members), on=[SEGMENT_COLUMN, "cluster"], how="left")
    return joined.select(
        SEGMENT_COLUMN, "cluster", "feature", "position", "centre", "scale",
        F.coalesce("n_members", F.lit(0)).cast("bigint").alias("n_members"),
    )


def nearest_sums(points: DataFrame, features: list[str], scales: list[float], fits: dict[int, np.ndarray]) -> dict[int, np.ndarray]:
    """For the centres of each of ``fits``: how many ``points`` are nearest, their squared distances and features summed.

    All fits share one pass. Tasks sum up their own points, so only a few numbers per centre are moved.
    """
    width = 2 + len(features)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = {k: np.zeros((len(centres), width)) for k, centres in fits.items()}
        for batch in batches:
            xs = [batch.column(f).to_numpy(zero_copy_only=False) / s if s else np.zeros(len(batch)) for f, s in zip(features, scales)]
            for k, centres in fits.items():
                least, nearest = np.full(len(batch), np.inf), np.zeros(len(batch), np.int64)
                for i, centre in enumerate(centres):
                    distance = sum((x - c) ** 2 for x, c in zip(xs, centre))
                    nearest[distance < least] = i
                    np.minimum(least, distance, out=least)
                for column, values in enumerate([None, least, *xs]):
                    totals[k][:, column] += np.bincount(nearest, values, len(centres))
        rows = [(k, i, *row) for k, total in totals.items() for i, row in enumerate(total.tolist())]
        yield pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*rows)], ["k", "cluster", *columns])

    columns = [f"sum_{i}" for i in range(width)]
    sums = points.select(*features).mapInArrow(add_up, "k long, cluster long, " + ", ".join(f"{c} double" for c in columns))
    found = {k: np.zeros((len(centres), width)) for k, centres in fits.items()}
    for k, cluster, *row in sums.groupBy("k", "cluster").agg(*[F.sum(c) for c in columns]).collect():
        found[k][cluster] = row
    return found


def settled_costs(points: DataFrame, features: list[str], scales: list[float], fits: dict[int, np.ndarray],
                  max_iter: int = KMEANS_MAX_ITER) -> dict[int, float]:
    """The cost of each of ``fits`` over all ``points``, once its centres are the means of the points nearest to them.

    Centres move until none moves further than KMEANS_TOLERANCE, or ``max_iter`` times.
    """
    fits, costs = dict(fits), {}
    for step in range(max_iter + 1):
        for k, sums in nearest_sums(points, features, scales, fits).items():
            n = sums[:, :1]
            means = np.where(n > 0, sums[:, 2:] / np.maximum(n, 1), fits[k])
            if step == max_iter or np.linalg.norm(means - fits[k], axis=1).max() <= KMEANS_TOLERANCE:
                costs[k] = float(sums[:, 1].sum())
                del fits[k]
            else:
                fits[k] = means
        if not fits:
            break
    return costs


def elbow_costs(rows: DataFrame, features: list[str], ks=range(2, 10), seed: int = KMEANS_SEED,
                max_iter: int = KMEANS_MAX_ITER, segments=None, start_rows: int = START_ROWS):
    """Cost of a k-means fit for each k per segment, over the segment's scaled points.

    Each segment's points are persisted once and reused by all fits. Where
    there are more than ``start_rows``, MLlib finds the first centres on about
    so many of them; the fits of all k then go on together over all points.
    Returns a list of (party_size, k, n_rows, cost).
    """
    sizes = sorted(SEGMENTS if segments is None else segments)
    spark = rows.sparkSession

    def run(size: int):
        seg = rows.filter(F.col(SEGMENT_COLUMN) == size).select(*[as_double(f).alias(f) for f in features])
        points = seg.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            n_rows = points.count()
            scaler = Pipeline(stages=[
                VectorAssembler(inputCols=features, outputCol="unscaled_features"),
                StandardScaler(inputCol="unscaled_features", outputCol="features", withMean=False, withStd=True),
            ]).fit(points)
            some = points.sample(start_rows / n_rows, seed) if n_rows > start_rows else points
            some = scaler.transform(some).select("features").persist(StorageLevel.MEMORY_AND_DISK)
            try:
                start = lambda k: KMeans(k=k, seed=seed, maxIter=max_iter, featuresCol="features").fit(some).clusterCenters()
                fits = {k: np.array(start(k)) for k in ks}
            finally:
                some.unpersist()
            more = max_iter if n_rows > start_rows else 0  # these fits have seen all points
            costs = settled_costs(points, features, list(scaler.stages[1].std.toArray()), fits, more)
            return [(size, k, n_rows, costs[k]) for k in ks]
        finally:
            points.unpersist()

    with ThreadPoolExecutor(max_workers=len(sizes)) as pool:
        out = [row for part in pool.map(run, sizes) for row in part]
    return spark.createDataFrame(out, "party_size int, k int, n_rows bigint, cost double")
