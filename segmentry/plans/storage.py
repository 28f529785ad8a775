"""Jobs that write and read back: extracts, compaction and the model store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from segmentry.models import centre_models_frame, centre_models_from_tables, networks_frame, networks_from_table
from segmentry.operators.cleaning import rows_of_first_files
from segmentry.schema import PLAYER_COLUMNS, TABLE_COLUMNS
from segmentry.session import new_work_dir
from segmentry.sources import files, model_store
from segmentry.sources.tables import match_stats, read_table

EXTRACT_ROWS = 10_000
MAX_COMPACT_FILES = 8


def export_extract(spark: SparkSession, tables_dir: str, path: str | None = None, n: int = EXTRACT_ROWS) -> DataFrame:
    """Write ``n`` player rows (15 columns) as one headed CSV file and read them back."""
    out = path or new_work_dir(spark, "extract")
    files.write_extract(rows_of_first_files(match_stats(spark, tables_dir), n).select(*PLAYER_COLUMNS), out, n)
    return files.read_extract(spark, out)


def compact_files(spark: SparkSession, tables_dir: str, path: str | None = None,
                  max_files: int = MAX_COMPACT_FILES) -> DataFrame:
    """Rewrite the player table into at most ``max_files`` files and read it back unchanged."""
    out = path or new_work_dir(spark, "compacted")
    files.compact(match_stats(spark, tables_dir), out, max_files)
    return spark.read.parquet(out).select(*TABLE_COLUMNS)


def cluster_model_store(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Save the six k-means models with their scales to a store and return them as loaded back."""
    root = store or new_work_dir(spark, "model-store")
    models = centre_models_from_tables(read_table(spark, tables_dir, "model_centres"), read_table(spark, tables_dir, "model_scales"))
    model_store.add_models(spark, root, models)
    loaded = model_store.load_centre_models(spark, root)
    return centre_models_frame(spark, loaded)


def classifier_model_store(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Save the three winner networks to a store and return their weights as loaded back."""
    root = store or new_work_dir(spark, "model-store")
    nets = networks_from_table(read_table(spark, tables_dir, "mlp_weights"))
    model_store.add_models(spark, root, networks=nets)
    return networks_frame(spark, model_store.load_networks(spark, root))

