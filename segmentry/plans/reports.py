"""Reconciling the reports of several collectors about the same matches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from segmentry.plans.players import PLAYER_VALUES
from segmentry.schema import PLAYER_COLUMNS, SEGMENT_COLUMN
from segmentry.session import new_work_dir
from segmentry.sources.tables import read_table

MATCH_VALUES = ["date", "game_size", "match_mode", SEGMENT_COLUMN]
PLAYER_KEY = ["match_id", *PLAYER_VALUES]


def _written(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _most_votes(values: Column) -> Column:
    """The most frequent of an array's values, the largest of equally frequent ones; null without any."""
    votes = F.transform(F.array_distinct(values), lambda v: F.struct(F.size(F.filter(values, lambda x: x == v)).alias("n"), v.alias("value")))
    return F.array_max(votes)["value"]


def reconciled(reports: DataFrame, out_dir: str) -> DataFrame:
    """One agreed row per player and match, kept as a table under ``out_dir``.

    A value has one vote for each player and file that report it, so rows
    repeated in a file don't count twice. The match's own values are agreed by
    all its rows, a player's team by their rows, and a team's placement by the
    rows that carry the team. Votes are counted in steps, and only counts per
    match and value are brought together.
    """
    mode = F.lower(F.trim("match_mode"))
    rows = reports.filter("match_id is not null").withColumn("match_mode", mode)
    placed = F.when(F.col("team_id").isNotNull() & F.col("team_placement").isNotNull(), F.struct("team_id", "team_placement"))
    votes = rows.groupBy(*PLAYER_KEY, "file_name").agg(
        *[F.collect_set(c).alias(c) for c in [*MATCH_VALUES, "team_id"]], F.collect_set(placed).alias("placed")
    )
    votes = _written(votes, f"{out_dir}/votes")

    kinds = dict(reports.dtypes)

    def ballots(column: str) -> Column:
        """The votes on a column; text and numbers share a format, in which one of the two is null."""
        text, number = F.lit(None).cast("string"), F.lit(None).cast("int")
        as_value = lambda v: (v, number) if kinds[column] == "string" else (text, v)
        return F.transform(column, lambda v: F.struct(
            F.lit(column).alias("column"), *[x.alias(name) for x, name in zip(as_value(v), ("text", "number"))]
        ))

    counted = votes.select("match_id", F.inline(F.concat(*map(ballots, MATCH_VALUES)))).groupBy("match_id", "column", "text", "number").agg(F.count("*").alias("n"))
    winner = lambda c: F.max(F.when(F.col("column") == c, F.struct("n", "text", "number")))["text" if kinds[c] == "string" else "number"]
    matches = counted.groupBy("match_id").agg(*[winner(c).alias(c) for c in MATCH_VALUES])

    places = votes.select("match_id", F.inline("placed")).groupBy("match_id", "team_id", "team_placement").agg(F.count("*").alias("n"))
    places = places.groupBy("match_id", "team_id").agg(F.max(F.struct("n", "team_placement"))["team_placement"].alias("team_placement"))

    players = votes.groupBy(*PLAYER_KEY).agg(F.flatten(F.collect_list("team_id")).alias("teams"), F.count("*").alias("n_files"))
    players = players.withColumn("team_id", _most_votes(F.col("teams")))
    agreed = players.join(matches, "match_id", "left").join(places, ["match_id", "team_id"], "left")
    return _written(agreed.select(*PLAYER_COLUMNS, "n_files"), f"{out_dir}/players")


def reconcile_match_reports(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The collectors' reports as one agreed row per player and match."""
    return reconciled(read_table(spark, tables_dir, "match_reports"), out_dir or new_work_dir(spark, "reconciled"))
