"""Playing figures by day, kept current as files land that may be days late.

The summary is a table that grows by parts. A refresh first adds the new rows to
the player table, then writes new figures of the days they touch: the stored
ones and what the new rows add to them. Known rows are only searched for the
matches and players of these days, and figures of other days aren't written.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segmentry.operators.cleaning import segment_rows
from segmentry.plans.players import is_player, match_time
from segmentry.plans.refresh import refresh
from segmentry.plans.schemas import landed_player_rows
from segmentry.schema import MATCH_START, PLAYER_COLUMNS, SEGMENT_COLUMN
from segmentry.session import new_work_dir
from segmentry.sources import parts
from segmentry.sources.tables import match_stats

DAY = ["match_day", SEGMENT_COLUMN]
HISTORY = "history"


def with_match_day(df: DataFrame) -> DataFrame:
    """Rows of the modelled segments with the UTC day of their match; rows without a readable date are left out."""
    day = F.to_date(F.substring(match_time(F.col("date")), 1, 10))
    return segment_rows(df).withColumn("match_day", day).filter("match_day is not null")


def daily_figures(rows: DataFrame) -> DataFrame:
    """The figures of each day and segment of ``rows`` (with ``match_day``); copies count once.

    Rows are dealt out by match, where copies meet and each match is counted
    nearly once. ``n_times`` is the number of values in the mean.
    """
    time = F.col("player_survive_time")
    time = F.when(~F.isnan(time), time)
    return rows.select("match_day", *PLAYER_COLUMNS).repartition(*MATCH_START).dropDuplicates(PLAYER_COLUMNS).groupBy(*DAY).agg(
        F.count("*").alias("n_rows"),
        F.count_distinct("match_id").alias("n_matches"),
        F.count_distinct(F.when(is_player(), F.col("player_name"))).alias("n_players"),
        F.sum(F.coalesce("player_kills", F.lit(0))).alias("kills"),
        F.avg(time).alias("mean_survive_time"),
        F.count(time).alias("n_times"),
    )


def _returning(rows: DataFrame, known: DataFrame, column: str, name: str) -> DataFrame:
    """Per day and segment of ``rows``, how many different values of ``column`` are also in ``known`` on that day."""
    keys = [*DAY, column]
    both = rows.select(*keys, F.lit(True).alias("new"), F.lit(False).alias("old")).unionByName(
        known.select(*keys, F.lit(False).alias("new"), F.lit(True).alias("old"))
    )
    values = both.filter(F.col(column).isNotNull()).groupBy(*keys).agg(F.max("new").alias("new"), F.max("old").alias("old"))
    return values.filter("new and old").groupBy(*DAY).agg(F.count("*").alias(name))


def figures_with(rows: DataFrame, known: DataFrame, stored: DataFrame) -> DataFrame:
    """The figures of the days of ``rows`` once these are added to the ``known`` ones, whose figures are ``stored``.

    No row may be in both. Sums add up; matches and players that were already
    there on a day are not counted again.
    """
    days = rows.select(*DAY).distinct()
    known = known.join(days, DAY, "left_semi")
    matches = rows.select(F.xxhash64("match_id").alias("match")).distinct()  # numbers keep this list small
    same_matches = known.join(matches, F.xxhash64(known["match_id"]) == matches["match"], "left_semi")
    players = lambda df: df.filter(is_player()).select(*DAY, "player_name")
    new = daily_figures(rows)
    for returning in (
        _returning(rows, same_matches, "match_id", "old_matches"), _returning(players(rows), players(known), "player_name", "old_players")
    ):
        new = new.join(returning, DAY, "left")
    before = stored.select(*DAY, *[F.col(c).alias(f"_{c}") for c in stored.columns if c not in DAY])
    both = new.join(before, DAY, "left")
    zero = F.lit(0)
    total = lambda c: F.col(c) + F.coalesce(f"_{c}", zero)
    times = lambda prefix: F.coalesce(F.col(f"{prefix}mean_survive_time") * F.col(f"{prefix}n_times"), zero)
    return both.select(
        *DAY, total("n_rows").alias("n_rows"),
        (total("n_matches") - F.coalesce("old_matches", zero)).alias("n_matches"),
        (total("n_players") - F.coalesce("old_players", zero)).alias("n_players"), total("kills").alias("kills"),
        F.when(total("n_times") > 0, (times("") + times("_")) / total("n_times")).alias("mean_survive_time"), total("n_times").alias("n_times"),
    )


def current_figures(spark: SparkSession, summary: str) -> DataFrame:
    """The newest figures of each day and segment: rows are only ever added, so those that count the most."""
    folders = list(parts.complete_parts(spark, summary).values())
    stored = spark.read.parquet(*folders)
    newest = F.max_by(F.struct(*stored.columns), "n_rows").alias("newest")
    return stored.groupBy(*DAY).agg(newest).select("newest.*")


def refresh_summary(new: DataFrame, history: DataFrame, root: str, name: str) -> DataFrame:
    """Bring landed rows (``new``) into the summary under ``root`` as the refresh ``name``; return the whole summary.

    A refresh that failed at any point is made up for by the next one, under
    its own name or another: figures are written for every part of added rows
    that has none yet.
    """
    spark = history.sparkSession
    players, summary = f"{root}/players", f"{root}/days"
    if HISTORY not in parts.complete_parts(spark, summary):
        parts.add_part(daily_figures(with_match_day(history)), summary, HISTORY)
    part = refresh(new, history, players, name)
    stored = parts.complete_parts(spark, summary)
    added = {f"after-{p}": folder for p, folder in parts.complete_parts(spark, players).items()}
    counted = [folder for figures, folder in added.items() if figures in stored]
    read = lambda folder: spark.read.schema(part.schema).parquet(folder).select(*PLAYER_COLUMNS)
    for figures, folder in added.items():
        if figures not in stored:
            known = reduce(DataFrame.unionByName, map(read, counted), history.select(*PLAYER_COLUMNS))
            new = figures_with(with_match_day(read(folder)), with_match_day(known), current_figures(spark, summary))
            parts.add_part(new, summary, figures)
            counted.append(folder)
    n_added = with_match_day(part).groupBy(*DAY).agg(F.count("*").alias("n_added"))
    return current_figures(spark, summary).join(n_added, DAY, "left").select(
        *DAY, "n_rows", F.coalesce("n_added", F.lit(0)).alias("n_added"), "n_matches", "n_players", "kills", "mean_survive_time"
    )


def refresh_daily_summary(spark: SparkSession, tables_dir: str, root: str | None = None, name: str = "landed") -> DataFrame:
    """The daily figures of the player table after newly landed rows came in."""
    new = landed_player_rows(spark, tables_dir)
    return refresh_summary(new, match_stats(spark, tables_dir), root or new_work_dir(spark, "daily-summary"), name)
