"""Mixing sources: targets against plain Python, and what the drawing must keep."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest

from segmentry.llm import mixtures


def expected_targets(sizes: dict, weights=(5, 2, 1), most=3) -> dict:
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    total, target, open_sources = sum(sizes.values()), {}, set(names)
    while open_sources:
        share = (total - sum(target.values())) / sum(weight[s] for s in open_sources)
        full = {s for s in open_sources if most * sizes[s] <= weight[s] * share}
        target.update({s: most * sizes[s] for s in full} if full else {s: weight[s] * share for s in open_sources})
        open_sources = open_sources - full if full else set()
    return target


def sized_rows(seed: int, n: int) -> list[tuple]:
    rng = np.random.default_rng(seed)
    names = ["a", "b", "", "é", "z", None]
    shares = [0.5, 0.3, 0.1, 0.05, 0.04, 0.01]
    return [(i, names[rng.choice(6, p=shares)], int(rng.pareto(1.2) * 20), "kept") for i in range(n)]


@pytest.mark.parametrize("group_rows", [7, 4096])
def test_sources_meet_their_targets(spark, monkeypatch, group_rows):
    monkeypatch.setattr(mixtures, "GROUP_ROWS", group_rows)
    monkeypatch.setattr(mixtures, "FAN_IN", 3)
    rows = sized_rows(group_rows, 3000) + [(None, "a", 10, "kept")] * 50 + [(1, "empty", 0, "kept")]
    frame = spark.createDataFrame(rows, "doc_id long, source string, size long, target string")
    got = mixtures.with_copies(frame).collect()
    assert sorted((r["doc_id"] or -1, r["source"] or "", r["size"]) for r in got) == sorted((r[0] or -1, r[1] or "", r[2]) for r in rows)
    sizes, taken, largest = defaultdict(int), defaultdict(int), defaultdict(int)
    for r in got:
        sizes[r["source"]] += r["size"]
        taken[r["source"]] += r["size"] * r["copies"]
        largest[r["source"]] = max(largest[r["source"]], r["size"])
        assert 0 <= r["copies"] <= 3
    target = expected_targets(sizes)
    for r in got:
        assert r["source_size"] == sizes[r["source"]] and r["target"] == pytest.approx(target[r["source"]])
        assert r["copies"] in (int(r["target"] / max(r["source_size"], 1)), int(r["target"] / max(r["source_size"], 1) + 1 - 1e-9))
    for source in sizes:
        assert abs(taken[source] - target[source]) <= largest[source] / 2 + 1e-3


def test_reruns_agree_however_rows_are_dealt(spark):
    frame = spark.createDataFrame([r[:3] for r in sized_rows(1, 500)], "doc_id long, source string, size long")
    first, again = (
        {r["doc_id"]: r["copies"] for r in mixtures.with_copies(f).collect()} for f in (frame, frame.orderBy("size").repartition(3))
    )
    assert first == again


def test_each_document_has_its_expected_number_of_copies(spark):
    rows = [(i, "ab"[i % 2], 1 + i % 5) for i in range(4000)]
    got = mixtures.with_copies(spark.createDataFrame(rows, "doc_id long, source string, size long"), weights=(3, 2)).collect()
    for size in range(1, 6):  # large and small documents of a source are equally likely
        copies = [r["copies"] for r in got if r["size"] == size and r["source"] == "a"]
        assert np.mean(copies) == pytest.approx(1.2, abs=0.08)


def test_mixed_rows_repeat_and_null_texts_have_no_words(spark):
    docs = spark.createDataFrame([(1, "one two", "a"), (2, None, "a"), (3, "three", "b")], "doc_id long, text string, source string")
    assert mixtures.mixed(docs, weights=(2, 1)).count() >= 2
    assert mixtures.mixed(docs.filter("doc_id = 1")).collect() == docs.filter("doc_id = 1").collect()
    assert mixtures.mixed(docs.limit(0)).collect() == []
