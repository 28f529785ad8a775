"""Winner models beyond a single setting: a search for logistic regression, and models of whole teams."""

from __future__ import annotations

import itertools
from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import Normalizer, VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from segmentry.functions.vectors import as_double, assemble, l2_normalized
from segmentry.operators import classification as clf
from segmentry.operators.cleaning import require_segments
from segmentry.operators.ranking import ranking_quality
from segmentry.schema import LOGISTIC_MAX_ITER, PLAYER_COLUMNS, SEGMENT_COLUMN, SEGMENTS, WINNER_FEATURES
from segmentry.session import new_work_dir
from segmentry.sources import model_store
from segmentry.sources.tables import match_stats

PENALTIES = (0.0, 0.01, 0.1)
FORMS = ("normalized", "raw")  # the better one of equally good settings comes first
N_FOLDS = 3

TEAM_KEY = [SEGMENT_COLUMN, "match_id", "team_id"]
TEAM_FEATURES = [f"{how}_{f.removeprefix('player_')}" for how in ("sum", "max") for f in WINNER_FEATURES]


def logistic_pipeline(columns: list[str], form: str = "raw", penalty: float = 0.0) -> Pipeline:
    """Logistic regression on ``columns`` as they are, or divided by the row's Euclidean length."""
    stages = [VectorAssembler(inputCols=columns, outputCol="raw")]
    if form == "normalized":
        stages.append(Normalizer(inputCol="raw", outputCol="normalized", p=2.0))
    return Pipeline(stages=[*stages, LogisticRegression(featuresCol=form, labelCol=clf.LABEL, regParam=penalty, maxIter=LOGISTIC_MAX_ITER)])


def _margin(model: PipelineModel, form: str) -> Column:
    """The model's log odds from the vector ``form``, which rank rows as its probability does."""
    total = F.lit(float(model.stages[-1].intercept))
    for i, weight in enumerate(model.stages[-1].coefficients):
        total += F.col(form)[i] * F.lit(float(weight))
    return total


def _areas(scored: list[DataFrame]) -> dict[str, float | None]:
    """The area under the curve of each ``case`` in the frames of (case, score, survived)."""
    rows = scored[0]
    for more in scored[1:]:
        rows = rows.unionByName(more)
    return {r["case"]: r["auc"] for r in ranking_quality(rows, "case", "score", F.col(clf.LABEL) == 1).collect()}


def _scored(rows: DataFrame, models: dict[str, tuple[PipelineModel, str]]) -> DataFrame:
    """``rows`` once for each of ``models`` (by case), with its score."""
    scores = F.array(*[F.struct(F.lit(case).alias("case"), _margin(m, form).alias("score")) for case, (m, form) in models.items()])
    vectors = rows.select(clf.LABEL, assemble(WINNER_FEATURES).alias("raw"), l2_normalized(WINNER_FEATURES).alias("normalized"))
    return vectors.select(clf.LABEL, F.inline(scores))


def search_logistic(rows: DataFrame, folds: int = N_FOLDS) -> tuple[list[tuple], dict[int, PipelineModel]]:
    """Cross-validate every setting per segment on the 'train' side of ``rows``, and refit the best.

    ``rows`` have the winner features, the label, ``split`` and ``fold``.
    Returns (party_size, form, penalty, cv_auc, chosen, test_auc) and the
    chosen models. Test rows only measure a choice that is already made.
    """
    settings = list(itertools.product(FORMS, PENALTIES))
    train, test = rows.filter("split = 'train'"), rows.filter("split = 'test'")
    cached = train.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        present = {(r[SEGMENT_COLUMN], r["fold"]) for r in train.select(SEGMENT_COLUMN, "fold").distinct().collect()}

        def fit(case: tuple) -> tuple:
            size, fold, form, penalty = case
            own = cached.filter((F.col(SEGMENT_COLUMN) == size) & (F.col("fold") != fold))
            return case, logistic_pipeline(WINNER_FEATURES, form, penalty).fit(own)

        # A fold can be judged if it has rows, and others to learn from.
        judged = [(s, f) for s, f in sorted(present) if any(o == s and g != f for o, g in present)]
        with ThreadPoolExecutor(max_workers=8) as pool:
            fitted = dict(pool.map(fit, [(s, f, *setting) for s, f in judged for setting in settings]))
            held_out = []
            for size, fold in judged:
                own = cached.filter((F.col(SEGMENT_COLUMN) == size) & (F.col("fold") == fold))
                held_out.append(_scored(own, {repr((size, fold, *s)): (fitted[size, fold, *s], s[0]) for s in settings}))
            areas = _areas(held_out) if held_out else {}
            means = {}
            for size in SEGMENTS:
                for setting in settings:
                    own = [a for f in range(folds) if (a := areas.get(repr((size, f, *setting)))) is not None]
                    means[size, *setting] = sum(own) / len(own) if own else None
            best = {
                size: min(settings, key=lambda s: (means[size, *s] is None, -(means[size, *s] or 0), s[1], FORMS.index(s[0])))
                for size in SEGMENTS
            }
            models = {size: model for (size, *_), model in pool.map(fit, [(size, -1, *best[size]) for size in SEGMENTS])}
    finally:
        cached.unpersist()
    tested = _areas([_scored(test.filter(F.col(SEGMENT_COLUMN) == s), {str(s): (models[s], best[s][0])}) for s in SEGMENTS])
    report = [
        (size, form, penalty, means[size, form, penalty], best[size] == (form, penalty), tested.get(str(size)) if best[size] == (form, penalty) else None)
        for size in SEGMENTS for form, penalty in settings
    ]
    return report, models


def with_folds(rows: DataFrame, folds: int = N_FOLDS) -> DataFrame:
    """Add the ``fold`` of each row's match, so that a match is wholly in one."""
    return rows.withColumn("fold", F.pmod(F.xxhash64(F.lit("fold"), "match_id"), F.lit(folds)).cast("int"))


def tune_winner_logistic(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """The logistic regression setting per segment that ranks winners best; the chosen models are stored."""
    path = new_work_dir(spark, "tuning-rows")
    rows = with_folds(clf.winner_rows(match_stats(spark, tables_dir)))
    rows = rows.select(SEGMENT_COLUMN, *[as_double(f).alias(f) for f in WINNER_FEATURES], clf.LABEL, "split", "fold")
    rows.write.parquet(path)
    rows = spark.read.schema(rows.schema).parquet(path)
    require_segments(rows.filter("split = 'train'"), "tune_winner_logistic")
    report, models = search_logistic(rows)
    model_store.add_models(spark, store or new_work_dir(spark, "winner-models"), pipelines={"tuned_logistic": models})
    settings = spark.createDataFrame(
        report, f"{SEGMENT_COLUMN} int, features string, penalty double, cv_auc double, chosen boolean, test_auc double"
    )
    counts = clf.split_counts(rows).withColumnRenamed("n_test_rows", "n_test")
    return settings.join(counts, SEGMENT_COLUMN).select(
        SEGMENT_COLUMN, "features", "penalty", "n_train", "n_test", "cv_auc", "chosen", "test_auc"
    )


def team_rows(df: DataFrame) -> DataFrame:
    """One row per team of a match: sums and maxima of its players' winner features, the label and the split side."""
    rows = clf.winner_rows(df).filter("match_id is not null and team_id is not null").dropDuplicates(PLAYER_COLUMNS)
    features = [how(f).alias(f"{name}_{f.removeprefix('player_')}") for name, how in (("sum", F.sum), ("max", F.max)) for f in WINNER_FEATURES]
    return rows.groupBy(*TEAM_KEY).agg(
        F.count("*").alias("n_players"), *features, F.max(clf.LABEL).alias(clf.LABEL), F.max("split").alias("split")
    )


def team_winner_features(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Every team with its chance to win by its segment's team model; models and holdout accuracy are stored."""
    path = new_work_dir(spark, "teams")
    teams = team_rows(match_stats(spark, tables_dir))
    teams.write.parquet(path)
    teams = spark.read.schema(teams.schema).parquet(path)
    train = teams.filter("split = 'train'")
    require_segments(train, "team_winner_features")

    def fit(size: int) -> tuple[int, PipelineModel]:
        return size, logistic_pipeline(TEAM_FEATURES).fit(train.filter(F.col(SEGMENT_COLUMN) == size))

    with ThreadPoolExecutor(max_workers=len(SEGMENTS)) as pool:
        models = dict(pool.map(fit, SEGMENTS))
    set_dir = model_store.add_models(spark, store or new_work_dir(spark, "team-models"), pipelines={"team_logistic": models})
    scored = clf.predict(teams, models)
    clf.holdout_report(scored.filter("split = 'test'")).write.parquet(f"{set_dir}/reports/team_logistic")
    return scored.select(*TEAM_KEY, "n_players", *TEAM_FEATURES, clf.LABEL, "split", "probability", "prediction")
