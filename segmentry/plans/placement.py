"""Models of how far up a player's team finished, from first (0) to last (1) place."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import PolynomialExpansion, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segmentry.functions.vectors import as_double
from segmentry.operators import classification as clf
from segmentry.operators.cleaning import ranked_segment_rows, require_segments
from segmentry.schema import SEGMENT_COLUMN, SEGMENTS, TABLE_COLUMNS, WINNER_FEATURES
from segmentry.session import new_work_dir
from segmentry.sources import model_store
from segmentry.sources.tables import match_stats


def placed_rows(df: DataFrame) -> DataFrame:
    """Ranked rows of matches with several teams, with their ``split`` side and ``place``."""
    rows = clf.with_split(ranked_segment_rows(df, WINNER_FEATURES))
    rows = rows.filter((F.col("game_size") > 1) & (F.col("game_size") >= F.col("team_placement")))
    return rows.withColumn("place", (F.col("team_placement") - 1) / (F.col("game_size") - 1))


def placement_pipeline() -> Pipeline:
    """Least squares on the winner features, their squares and products.

    It includes every linear function of the features, so it fits the training
    rows at least as well as the best of these.
    """
    return Pipeline(stages=[
        VectorAssembler(inputCols=WINNER_FEATURES, outputCol="_features"),
        PolynomialExpansion(degree=2, inputCol="_features", outputCol="_terms"),
        LinearRegression(featuresCol="_terms", labelCol="place", predictionCol="_predicted"),
    ])


def fit_placement(rows: DataFrame) -> dict[int, PipelineModel]:
    """One model per segment, fitted on the 'train' side of ``rows``."""
    train = rows.filter("split = 'train'").select(SEGMENT_COLUMN, *[as_double(f).alias(f) for f in WINNER_FEATURES], "place")
    train = train.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        require_segments(train, "predict_placement")
        fit = lambda size: (size, placement_pipeline().fit(train.filter(F.col(SEGMENT_COLUMN) == size)))
        with ThreadPoolExecutor(max_workers=len(SEGMENTS)) as pool:
            return dict(pool.map(fit, SEGMENTS))
    finally:
        train.unpersist()


def with_predicted_place(rows: DataFrame, models: dict[int, PipelineModel]) -> DataFrame:
    """Add ``predicted_place``, from 0 to 1, by the model of each row's segment."""
    place = F.greatest(F.lit(0.0), F.least(F.lit(1.0), F.col("_predicted"))).alias("predicted_place")
    scored = [m.transform(rows.filter(F.col(SEGMENT_COLUMN) == size)).select(*rows.columns, place) for size, m in models.items()]
    return reduce(DataFrame.unionByName, scored)


def placement_errors(scored: DataFrame) -> DataFrame:
    """Per segment, the mean absolute error on 'test' rows, and that of always answering the mean of the 'train' rows."""
    test = F.col("split") == "test"
    means = scored.groupBy(SEGMENT_COLUMN).agg(F.avg(F.when(~test, F.col("place"))).alias("train_mean"))
    error = lambda answer: F.avg(F.when(test, F.abs(F.col(answer) - F.col("place"))))
    return scored.join(F.broadcast(means), SEGMENT_COLUMN).groupBy(SEGMENT_COLUMN).agg(
        F.count_if(test).alias("n_test"), error("predicted_place").alias("mean_error"), error("train_mean").alias("mean_error_of_mean")
    )


def predict_placement(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Every row with the place that its segment's model predicts; models and their errors are stored."""
    rows = placed_rows(match_stats(spark, tables_dir))
    models = fit_placement(rows)
    set_dir = model_store.add_models(spark, store or new_work_dir(spark, "placement-models"), pipelines={"placement": models})
    scored = with_predicted_place(rows, models)
    placement_errors(scored).write.parquet(f"{set_dir}/reports/placement")
    return scored.select(*TABLE_COLUMNS, "split", "place", "predicted_place")
