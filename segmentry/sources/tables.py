"""Reading the stored tables a job works on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from segmentry.session import new_work_dir


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A Parquet table ``<tables_dir>/<name>.parquet``; filters and projections push into the scan."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def match_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The historic player-match table: 15 player columns, then file_name and loaded_at."""
    return read_table(spark, tables_dir, "match_stats")


def csv_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw lines of landed CSV files: file_name, line_no, line."""
    return read_table(spark, tables_dir, "csv_lines")


def staged(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once to the session's shared folder and read it back.

    Steps that repeat work start from such tables: a lost executor costs only
    its running tasks, and plans don't grow from one round to the next.
    """
    path = new_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
