"""The search for close fingerprints over whole tables, against all comparisons."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from segmentry.llm import fingerprints
from segmentry.llm.tables import documents


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_close_documents(spark, data_root, scale):
    tables_dir = f"{data_root}/{scale}"
    prints = documents(spark, tables_dir).select("doc_id", fingerprints.fingerprint(F.col("text")).alias("p"))
    rows = prints.select("doc_id", "p.high", "p.low").collect()
    halves = np.array([(r["high"], r["low"]) for r in rows], np.int64).view(np.uint64)
    want = {}
    for r, own in zip(rows, halves):
        if r["doc_id"] % 20 == 0:
            want[r["doc_id"]] = int((np.bitwise_count(halves ^ own).sum(axis=1) <= fingerprints.RADIUS).sum()) - 1
    assert {r["doc_id"]: r["n_close"] for r in fingerprints.document_neighbours(spark, tables_dir).collect()} == want
    assert max(want.values()) > 0


def test_no_documents(spark):
    empty = spark.createDataFrame([], f"doc_id long, fingerprint {fingerprints.FINGERPRINT}")
    assert fingerprints.close_documents(empty, F.lit(True)).collect() == []
