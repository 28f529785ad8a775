"""Structured Streaming jobs: landed-file ingestion, style scoring and running segment counts.

Each job reads a file source, records its progress in a checkpoint folder,
and writes through a sink that is exactly-once across stops and restarts:

- Scored rows use Spark's file sink, whose commit log lets readers see only
  files of committed batches; the source log makes a restart skip files it
  already processed.
- Ingested lines and running counts add each batch as one part of a table
  (:mod:`segmentry.sources.parts`), which readers see once it is complete.
  The state of the counts has one row per group.

``run_until_caught_up`` processes everything available and stops, which
suits scheduled runs; ``start`` keeps a query running.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from segmentry.functions import rules
from segmentry.models import CentreModel
from segmentry.operators import clustering
from segmentry.schema import SEGMENT_COLUMN
from segmentry.session import list_in_few_tasks
from segmentry.sources import landed, parts
from segmentry.sources.files import numbered_lines, text_rows


def table_stream(spark: SparkSession, source_dir: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files arriving in ``source_dir`` as a stream under a fixed schema."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source_dir)


def _write_files(df: DataFrame, path: str, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = df.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start(path)


def ingest_landed_files(spark: SparkSession, landing_root: str, table: str, checkpoint: str, glob: str = "*.csv",
                        available_now: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Parse newly landed files under ``landing_root`` (a folder or wildcard) into ``table``, each line once.

    A batch takes whole files, however many splits they are read in. It becomes
    one part of ``table``, which holds good and malformed lines alike: see
    :func:`ingested_players` and :func:`ingested_quarantine`.
    """
    list_in_few_tasks(spark)
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))

    def add_batch(batch: DataFrame, batch_id: int) -> None:
        parts.add_part(landed.parsed_lines(numbered_lines(batch, landing_root)), table, f"{batch_id:012d}")

    writer = text_rows(reader, landing_root, glob).writeStream.option("checkpointLocation", checkpoint).foreachBatch(add_batch)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def ingested_lines(spark: SparkSession, table: str) -> DataFrame:
    no_lines = spark.createDataFrame([], "file_name string, line_no bigint, line string")
    return parts.read_parts(spark, table, landed.parsed_lines(no_lines).schema)


def ingested_players(spark: SparkSession, table: str) -> DataFrame:
    """The player rows that :func:`ingest_landed_files` has added to ``table``."""
    return landed.players_of(ingested_lines(spark, table))


def ingested_quarantine(spark: SparkSession, table: str) -> DataFrame:
    """The lines in ``table`` that can't be read cleanly."""
    return landed.quarantine_of(ingested_lines(spark, table))


def score_movement_stream(spark: SparkSession, source_dir: str, schema, models: dict[tuple[str, int], CentreModel],
                          output: str, checkpoint: str, available_now: bool = True,
                          max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Assign stored movement styles to rows as they land; each row is scored on its own."""
    rows = table_stream(spark, source_dir, schema, max_files_per_trigger)
    return _write_files(clustering.assign_movement(rows, models), output, checkpoint, available_now)


def segment_mode_counts(rows: DataFrame) -> DataFrame:
    """Active rows and wins per party size and normalised camera mode."""
    mode = F.lower(F.trim(F.col("match_mode")))
    active = rows.filter(rules.active()).select(SEGMENT_COLUMN, mode.alias("mode"), "team_placement")
    return active.groupBy(SEGMENT_COLUMN, "mode").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if(F.col("team_placement") == 1).alias("n_winners")
    )


def count_segments_stream(spark: SparkSession, source_dir: str, schema, output: str, checkpoint: str,
                          available_now: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep running counts per segment and mode; each batch writes the complete counts."""
    counts = segment_mode_counts(table_stream(spark, source_dir, schema, max_files_per_trigger))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        parts.add_part(batch, output, f"{batch_id:012d}")

    writer = counts.writeStream.outputMode("complete").option("checkpointLocation", checkpoint).foreachBatch(write_batch)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def latest_counts(spark: SparkSession, output: str) -> DataFrame:
    """The complete counts of the newest committed batch."""
    batches = list(parts.complete_parts(spark, output).values())
    if not batches:
        raise FileNotFoundError(f"no committed counts under {output}")
    return spark.read.parquet(batches[-1])


def run_until_caught_up(queries) -> None:
    """Wait for available-now queries to finish; surface any failure."""
    for q in queries if isinstance(queries, (list, tuple)) else [queries]:
        q.awaitTermination()
        if q.exception() is not None:
            raise RuntimeError(f"streaming query {q.name or q.id} failed: {q.exception()}")
