"""segmentry: fit, apply and audit one model per segment of a player table on Spark.

The library reads per-player match statistics (typed tables or raw landed CSV
lines), cleans them with column predicates that Catalyst pushes into the scan,
splits players into solo / duo / squad segments by ``party_size``, builds
feature vectors, assigns movement and combat styles with k-means centres,
predicts winners with small feed-forward networks, and trains those models
with Spark MLlib.

Layout:

- ``functions``: reusable Column expressions (cleaning rules, vectors, CSV
  cells, hashing, nearest-centre and network scoring).
- ``sources``: readers and writers (tables, landed CSV lines, extracts,
  compaction, the model store).
- ``operators``: DataFrame -> DataFrame building blocks.
- ``plans``: whole jobs taking ``(spark, tables_dir)``.
- ``streaming``: Structured Streaming versions of landing and scoring jobs.
"""

__all__ = ["schema", "session"]
