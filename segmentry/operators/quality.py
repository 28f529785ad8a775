"""Counts, totals, profiles and data-quality reports over player rows.

Every report is one aggregation over the table (partial aggregation per
partition, then a small final merge). Per-feature reports aggregate wide,
one column per feature and statistic, and unpivot only the small result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from segmentry.functions import rules
from segmentry.functions.vectors import as_double
from segmentry.schema import MATCH_START, PLAYER_COLUMNS, SEGMENT_COLUMN, TABLE_COLUMNS, WINNER_FEATURES

# Digits and dashes of a calendar date at the start of the match date text.
DATE_PREFIX_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def number(name: str) -> Column:
    """The feature as a double with NaN read as missing."""
    x = as_double(name)
    return F.when(~F.isnan(x), x)


def long_by_feature(wide: DataFrame, keys: list[str], features: list[str], metrics: dict[str, T.DataType]) -> DataFrame:
    """Unpivot ``<feature>__<metric>`` columns into one row per key and feature."""
    entries = [
        F.struct(
            F.lit(f).alias("feature"),
            *[F.col(f"{f}__{m}").cast(t).alias(m) for m, t in metrics.items()],
        )
        for f in features
    ]
    exploded = wide.select(*keys, F.inline(F.array(*entries)))
    return exploded.select(*keys, "feature", *metrics.keys())


def row_counts(df: DataFrame) -> DataFrame:
    """Rows before cleaning, after the activity rule and after the ranked rule."""
    return df.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(rules.is_true(rules.active())).alias("n_active"),
        F.count_if(rules.is_true(rules.ranked())).alias("n_ranked"),
    )


def distinct_counts(df: DataFrame) -> DataFrame:
    """Exact distinct rows (player columns, all columns), matches and handles.

    Equal rows are grouped once, and both kinds of distinct rows are counted
    from the groups; matches and handles are counted from their own columns.
    Null fields are equal here, and NaN is one value.
    """
    # One move serves both groupings.
    same = df.select(*TABLE_COLUMNS).repartition(*MATCH_START).groupBy(*TABLE_COLUMNS).agg(F.count("*").alias("n"))
    players = same.groupBy(*PLAYER_COLUMNS).agg(F.sum("n").alias("n"), F.count("*").alias("n_all"))
    rows = players.agg(F.sum("n").alias("n_rows"), F.count("*").alias("n_distinct_rows"), F.sum("n_all").alias("n_distinct_all"))
    for column, name in (("match_id", "n_matches"), ("player_name", "n_handles")):
        values = df.select(column).distinct().agg(F.count(column).alias(name))
        rows = rows.unionByName(values, allowMissingColumns=True)
    names = ["n_rows", "n_distinct_rows", "n_distinct_all", "n_matches", "n_handles"]
    return rows.agg(*[F.coalesce(F.max(c), F.lit(0)).alias(c) for c in names])


def combat_sums(df: DataFrame) -> DataFrame:
    """64-bit totals of the integer combat columns, nulls skipped."""
    return df.agg(
        F.sum(F.col("player_kills").cast("bigint")).alias("sum_kills"),
        F.sum(F.col("player_dmg").cast("bigint")).alias("sum_dmg"),
        F.sum(F.col("player_assists").cast("bigint")).alias("sum_assists"),
        F.sum(F.col("player_dbno").cast("bigint")).alias("sum_dbno"),
        F.count("player_kills").alias("n_kills"),
    )


def rule_violations(df: DataFrame) -> DataFrame:
    """Per party size: rows and rows breaking each cleaning rule."""
    counts = rules.violation_counts()
    return df.groupBy(SEGMENT_COLUMN).agg(
        F.count(F.lit(1)).alias("n_rows"), *[c.alias(name) for name, c in counts.items()]
    )


def cleaning_report(df: DataFrame) -> DataFrame:
    """Per party size: all rows, active rows, ranked rows and ranked winners."""
    ranked = rules.is_true(rules.ranked())
    return df.groupBy(SEGMENT_COLUMN).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(rules.is_true(rules.active())).alias("n_active"),
        F.count_if(ranked).alias("n_ranked"),
        F.count_if(ranked & (F.col("team_placement") == 1)).alias("n_winners"),
    )


def column_profile(df: DataFrame) -> DataFrame:
    """Per column: nulls, NaN, padded and empty text, exact distinct values.

    Each cell becomes a narrow (number of the column, value) row. Equal values are counted
    where they lie before anything is shuffled, so a frequent value is no hot
    key, and no row is carried along once per distinct count. Columns of an
    empty table have a row of zeros.
    """
    fields = [f for f in df.schema.fields if f.name in TABLE_COLUMNS]
    def exact_text(field: T.StructField) -> Column:
        value = F.col(field.name)
        if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
            value = value + F.lit(0.0)  # negative zero equals zero
        if isinstance(field.dataType, T.TimestampType):
            value = F.unix_micros(value)  # as text, an hour repeats when clocks are set back
        return value.cast("string")

    cells = [
        F.struct(
            F.lit(i + 1).alias("ordinal"),
            exact_text(f).alias("value"),
        )
        for i, f in enumerate(fields)
    ]
    values = df.select(F.inline(F.array(*cells))).groupBy("ordinal", "value").agg(F.count(F.lit(1)).alias("n"))
    value, total = F.col("value"), lambda when: F.sum(F.when(when, F.col("n")).otherwise(0)).cast("bigint")
    of_type = lambda *types: F.col("ordinal").isin([i + 1 for i, f in enumerate(fields) if isinstance(f.dataType, types)])
    is_text = of_type(T.StringType)
    counts = values.groupBy("ordinal").agg(
        F.sum("n").cast("bigint").alias("n_rows"),
        total(value.isNull()).alias("n_null"),
        total(of_type(T.DoubleType, T.FloatType) & (value == "NaN")).alias("n_nan"),
        total(is_text & value.rlike(r"^\s|\s$")).alias("n_padded"),
        total(is_text & value.rlike(r"^\s*$")).alias("n_empty"),
        F.count("value").cast("bigint").alias("n_distinct"),
    )
    columns = df.sparkSession.createDataFrame([(i + 1, f.name) for i, f in enumerate(fields)], "ordinal int, column_name string")
    return columns.join(counts, "ordinal", "left").fillna(0)


def invalid_features(df: DataFrame, features: list[str] = WINNER_FEATURES) -> DataFrame:
    """Per segment and feature: nulls, NaN and negatives that would stop feature assembly."""
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    for f in features:
        x = as_double(f)
        aggs += [
            F.count_if(x.isNull()).alias(f"{f}__n_null"),
            F.count_if(F.isnan(x)).alias(f"{f}__n_nan"),
            F.count_if(x < 0).alias(f"{f}__n_negative"),
        ]
    wide = df.groupBy(SEGMENT_COLUMN).agg(*aggs)
    long = long_by_feature(
        wide, [SEGMENT_COLUMN, "n_rows"], features, {"n_null": T.LongType(), "n_nan": T.LongType(), "n_negative": T.LongType()}
    )
    return long.select(SEGMENT_COLUMN, "feature", "n_rows", "n_null", "n_nan", "n_negative")


def feature_deviations(df: DataFrame, features: list[str] = WINNER_FEATURES) -> DataFrame:
    """Per segment and feature: usable values and their sample standard deviation."""
    aggs = []
    for f in features:
        x = number(f)
        aggs += [F.count(x).alias(f"{f}__n"), F.stddev_samp(x).alias(f"{f}__stddev")]
    wide = df.groupBy(SEGMENT_COLUMN).agg(*aggs)
    return long_by_feature(wide, [SEGMENT_COLUMN], features, {"n": T.LongType(), "stddev": T.DoubleType()})


def feature_summary(df: DataFrame, keys: list[str], features: list[str] = WINNER_FEATURES) -> DataFrame:
    """Per key and feature: count, mean, minimum and maximum of usable values."""
    aggs = []
    for f in features:
        x = number(f)
        aggs += [
            F.count(x).alias(f"{f}__n"),
            F.avg(x).alias(f"{f}__mean"),
            F.min(x).alias(f"{f}__min_value"),
            F.max(x).alias(f"{f}__max_value"),
        ]
    wide = df.groupBy(*keys).agg(*aggs)
    metrics = {"n": T.LongType(), "mean": T.DoubleType(), "min_value": T.DoubleType(), "max_value": T.DoubleType()}
    return long_by_feature(wide, keys, features, metrics)


def feature_quantiles(df: DataFrame, features: list[str] = WINNER_FEATURES, accuracy: int = 10_000) -> DataFrame:
    """Per segment and feature: exact count and approximate median, 90th and 99th percentiles.

    ``percentile_approx`` keeps a bounded sketch per group (rank error at most
    n / accuracy), so memory does not grow with the rows of a segment.
    """
    aggs = []
    for f in features:
        x = number(f)
        aggs += [
            F.count(x).alias(f"{f}__n"),
            F.percentile_approx(x, [0.5, 0.9, 0.99], accuracy).alias(f"{f}__q"),
        ]
    wide = df.groupBy(SEGMENT_COLUMN).agg(*aggs)
    for f in features:
        q = F.col(f"{f}__q")
        wide = wide.withColumns({f"{f}__p50": q[0], f"{f}__p90": q[1], f"{f}__p99": q[2]})
    metrics = {"n": T.LongType(), "p50": T.DoubleType(), "p90": T.DoubleType(), "p99": T.DoubleType()}
    return long_by_feature(wide, [SEGMENT_COLUMN], features, metrics)


def approx_distinct_handles(df: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per party size: HyperLogLog++ estimate of distinct non-null handles (relative error ~rsd)."""
    return df.groupBy(SEGMENT_COLUMN).agg(
        F.approx_count_distinct("player_name", rsd).cast("double").alias("approx_players")
    )


def majority_rates(df: DataFrame, label: Column | None = None) -> DataFrame:
    """Per segment: rows, winners, and the accuracy of always predicting the larger class."""
    won = rules.won() if label is None else label
    counts = df.groupBy(SEGMENT_COLUMN).agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if(won == 1).alias("n_winners")
    )
    n, w = F.col("n_rows"), F.col("n_winners")
    return counts.select(
        SEGMENT_COLUMN,
        "n_rows",
        "n_winners",
        (F.greatest(w, n - w) / n).alias("majority_rate"),
        F.when(w > n - w, F.lit(1)).otherwise(F.lit(0)).alias("majority_class"),
    )


def late_landings(df: DataFrame) -> DataFrame:
    """Per landing day: rows, rows landing more than a day after the match, undated rows, worst delay."""
    prefix = F.substring("date", 1, 10)
    match_day = F.when(prefix.rlike(DATE_PREFIX_PATTERN), F.try_to_date(prefix, "yyyy-MM-dd"))
    # Whole days since 1970 in UTC, whatever the session's time zone.
    landing_day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.unix_seconds("loaded_at") / 86_400).cast("int"))
    dated = df.select(landing_day.alias("landing_day"), match_day.alias("match_day"))
    delay = F.datediff("landing_day", "match_day")
    return dated.groupBy("landing_day").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(rules.is_true(delay > 1)).alias("n_late"),
        F.count_if(F.col("match_day").isNull()).alias("n_no_date"),
        F.max(delay).cast("int").alias("max_delay_days"),
    )
