"""Near duplicates, repeated lines, fingerprints, web archives and the pipeline, against brute force."""

from __future__ import annotations

import hashlib
import itertools
import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from segmentry.llm import fingerprints, lines, near_duplicates, packing, token_counts, warc
from segmentry.session import new_work_dir

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def frame(spark, texts):
    return spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in enumerate(texts)], DOCS)


def made_up_texts(seed: int, n: int = 60) -> list[str | None]:
    """Random prose with exact copies, near copies at many distances, and shared passages (made up for the test)."""
    rng = np.random.default_rng(seed)
    vocabulary = [f"w{i}" for i in range(400)]
    texts: list[str | None] = [None, "", " \n", "Single", "single", "two words", "Two words"]
    shared = " ".join(rng.choice(vocabulary, 40))
    for _ in range(n):
        words = list(rng.choice(vocabulary, rng.integers(3, 120)))
        texts.append(" ".join(words))
        for _ in range(rng.integers(0, 4)):
            for at in rng.integers(0, len(words), rng.integers(0, 5)):
                words[at] = rng.choice(vocabulary)
            texts.append(" ".join(words))
        if rng.random() < 0.3:
            texts.append(f"{shared}\n{' '.join(rng.choice(vocabulary, 6))}")
    return texts


@pytest.mark.parametrize("width", [2, 5])
def test_groups_equal_brute_force(spark, width):
    texts = made_up_texts(width)
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets.append({tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))} if words else set())
    parent = list(range(len(texts)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a, b in itertools.combinations(range(len(texts)), 2):
        common = len(sets[a] & sets[b])
        if common and 100 * common >= 80 * (len(sets[a]) + len(sets[b]) - common):
            x, y = sorted((root(a), root(b)))
            parent[y] = x
    got = {r["doc_id"]: r for r in near_duplicates.with_groups(frame(spark, texts), width).collect()}
    assert {i: r["component_id"] for i, r in got.items()} == {i: root(i) for i in range(len(texts))}
    assert all(r["n_shingles"] == len(sets[i]) and r["kept"] == (i == root(i)) for i, r in got.items())


def test_tiles_of_any_size_give_the_same_groups(spark, monkeypatch):
    words = [f"w{i}" for i in range(120)]
    rng = np.random.default_rng(3)
    # Made-up copies of one text with up to twelve replaced words each.
    texts = [" ".join(f"x{n}" if rng.random() < n % 13 / 120 else w for w in words) for n in range(80)]
    groups = lambda: {r["doc_id"]: r["component_id"] for r in near_duplicates.with_groups(frame(spark, texts), 2).collect()}
    whole = groups()
    monkeypatch.setattr(near_duplicates, "TILE_SHINGLES", 2000)
    assert groups() == whole and 1 < len(set(whole.values())) < len(texts)


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(100, 140)] + [(1, i) for i in range(2, 40)] + [(39, 60), (7, 7)]
    found = near_duplicates.components(spark.createDataFrame(links, "a long, b long"))
    got = {r["id"]: r["component"] for r in found.collect()}
    assert all(got[i] == 100 for i in range(100, 141)) and all(got[i] == 1 for i in [*range(1, 40), 60])


def test_groups_of_no_and_repeated_rows(spark):
    assert near_duplicates.with_groups(frame(spark, [])).count() == 0
    twice = frame(spark, ["a b c d e f", "a b c d e f"]).withColumn("doc_id", F.lit(5))
    assert [r["component_id"] for r in near_duplicates.with_groups(twice).collect()] == [5, 5]


def test_repeated_lines_equal_brute_force(spark):
    base = [f"the {i} quick brown foxes jump over lazy dogs number {i * 7}" for i in range(12)]
    edits = [" ".join(b.split()[:k] + w + b.split()[k + 1:]) for k, (b, w) in enumerate(zip(base, ([], ["new"], ["a", "quick"]) * 4))]
    texts = ["\n".join(base), "\n".join(edits), "ok\nok\nyes", "ok", base[3] + "\n\n" + base[3], None, "", "fresh line of four"]
    seen: list[tuple] = []
    want = {}

    def one_apart(a, b):
        if min(len(a), len(b)) < 8 or abs(len(a) - len(b)) > 1:
            return False
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        a, b = sorted((a, b), key=len)
        return any(b[:i] + b[i + 1:] == a for i in range(len(b)))

    for doc, text in enumerate(texts):
        for number, line in enumerate((text or "").split("\n")):
            words = tuple(line.split())
            if words:
                if any(words == w or one_apart(words, w) for w in seen):
                    want.setdefault(doc, []).append(number)
                seen.append(words)
    got = {r["doc_id"]: r["removed"] for r in lines.repeated_lines(frame(spark, texts)).collect()}
    assert got == want
    kept = {r["doc_id"]: r["text"] for r in lines.without_repeated_lines(frame(spark, texts)).collect()}
    assert kept[0] == texts[0] and kept[2] == "ok\nyes" and 4 not in kept and kept[5] is None and 3 not in kept


def test_lines_are_hashed_a_limited_number_of_words_at_a_time():
    words = np.arange(4_000_000)  # 40,000 lines of 100 words in 4,000 documents
    inner = pa.ListArray.from_arrays(np.arange(0, 4_000_001, 100, dtype=np.int32), pa.array(words))
    nested = pa.ListArray.from_arrays(np.arange(0, 40_001, 10, dtype=np.int32), inner)
    ids = pa.array(np.arange(4_000))
    batch = pa.RecordBatch.from_arrays([ids, ids, nested], ["doc_id", "version", "lines"])
    alone = list(lines.hashed_lines(batch.slice(i, 1) for i in range(0, 4_000, 500)))
    tracemalloc.start()
    try:
        found = list(lines.hashed_lines(iter([batch])))
        most = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert most < words.nbytes
    rows = pa.Table.from_batches(found)
    assert rows.num_rows == 40_000
    assert pa.Table.from_batches(alone).to_pylist() == [r for r in rows.to_pylist() if r["doc_id"] % 500 == 0]


def test_short_and_unspaced_lines_are_removed_across_documents(spark):
    # Made-up texts that share boilerplate of three words, and a passage in a script without spaces.
    texts = ["All rights reserved.\nfirst", "second\nAll rights reserved.", "春天的花园里开满了花。\n一", "二\n春天的花园里开满了花。"]
    assert {r["doc_id"]: r["removed"] for r in lines.repeated_lines(frame(spark, texts)).collect()} == {1: [1], 3: [1]}


def test_fingerprints_and_their_search(spark):
    rng = np.random.default_rng(2)
    base = rng.integers(-(1 << 62), 1 << 62, (40, 2))
    rows = [tuple(map(int, b)) for b in base]
    for b in base:
        for n in (1, 4, 6, 7, 12):
            bits = np.unpackbits(b.view(np.uint8))
            bits[rng.choice(128, n, replace=False)] ^= 1
            rows.append(tuple(map(int, np.packbits(bits).view(np.int64))))
    df = spark.createDataFrame(rows, "high long, low long").select(F.struct("high", "low").alias("fingerprint"))
    got = {(tuple(r["query"]), tuple(r["found"])): r["bits"] for r in fingerprints.within_radius(df, df).collect()}
    differ = lambda a, b: sum(((x ^ y) & ((1 << 64) - 1)).bit_count() for x, y in zip(a, b))
    want = {(a, b): n for a in rows for b in rows if (n := differ(a, b)) <= 6}
    assert got == want


def test_fingerprints_follow_the_text(spark):
    rng = np.random.default_rng(4)
    words = rng.choice([f"w{i}" for i in range(900)], 400)
    texts = [" ".join(words), " ".join([*words[:390], *["x"] * 10]), " ".join(rng.permutation(words)), "", None]
    prints = [r[0] for r in frame(spark, texts).select(fingerprints.as_text(fingerprints.fingerprint(F.col("text")))).collect()]
    differ = lambda a, b: (int(prints[a], 16) ^ int(prints[b], 16)).bit_count()
    assert differ(0, 1) < 20 < 40 < differ(0, 2) and prints[3] == prints[4] == "0" * 32


def test_archives_round_trip(spark):
    # Made-up pages: empty, null, with record-like text, large, and repeated payloads on both sides of the limit.
    big, small = "<p>é</p>" * 200, "x" * 999
    htmls = ["", None, "WARC/1.1\r\n\r\nContent-Length: 9\r\n\r\n", big, big, small, small, "y" * 3_000_000, big]
    page_rows = spark.createDataFrame([(i, f"http://h/{i}\n", h) for i, h in enumerate(htmls)], "page_id long, url string, html string")
    folder = new_work_dir(spark, "warc-test")
    archives = warc.write_streams(warc.page_records(page_rows).coalesce(2), f"{folder}/a")
    index = warc.normalise(archives, f"{folder}/a", f"{folder}/b")
    got = {r["page_id"]: r for r in warc.read_records(index, f"{folder}/b").collect()}
    assert len(got) == len(htmls)
    for i, html in enumerate(htmls):
        payload, row = (html or "").encode(), got[i]
        revisit = i in (3, 4)
        assert (row["record_type"], row["refers_to"]) == (("revisit", 8) if revisit else ("response", None))
        assert row["payload_bytes"] == len(payload) and row["payload_digest"] == hashlib.sha1(payload).hexdigest()
        assert row["payload"] == (None if revisit else payload) and row["url"] == f"http://h/{i}"
    sidecars = spark.read.text(f"{folder}/b/*.index")
    assert sidecars.count() == len(htmls)


def test_many_small_archives_are_handled_by_many_tasks(spark):
    page_rows = spark.range(40).selectExpr("id AS page_id", "'u' AS url", "repeat('a', 50) AS html")
    folder = new_work_dir(spark, "warc-test")
    archives = warc.write_streams(warc.page_records(page_rows).repartition(40, "page_id"), f"{folder}/a")
    index = warc.normalise(archives, f"{folder}/a", f"{folder}/b")
    assert len(index.inputFiles()) > 4  # one written file per task
    read = warc.read_records(index, f"{folder}/b").withColumn("task", F.spark_partition_id())
    assert read.count() == 40 and read.select("task").distinct().count() > 4


def test_pipeline_keeps_clean_documents(spark):
    if not __import__("os").environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    import corpus_pipeline

    rng = np.random.default_rng(6)
    prose = [" ".join(rng.choice([f"{a}{b}" for a in "bcdfg" for b in ("al", "or", "in", "et")], 40)) for _ in range(12)]
    texts = [*prose, prose[0], "123 456", None, prose[1] + " mail jo@x.example.com"]
    docs = frame(spark, texts)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, "").cache()
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"], name
    kept = {r["doc_id"]: r["text"] for r in docs.collect()}
    assert set(range(12)) <= set(kept) and not {12, 13, 14} & set(kept)
    assert all("@" not in text for text in kept.values())
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, "")
    assert {r["doc_id"] for r in packed.collect()} == set(kept)
    tokenizer = token_counts.load_tokenizer(token_counts.word_tokenizer_path())
    want = sorted(i for text in kept.values() for i in [*tokenizer.encode(text, add_special_tokens=False).ids, packing.END_OF_TEXT])
    finished = [np.frombuffer(r["ids"], "<u4") for r in packing.sequences(packed).collect()]
    assert sorted(np.concatenate(finished).tolist()) == want and max(map(len, finished)) <= packing.CAPACITY


def test_pipeline_keeps_documents_without_labels(spark):
    import corpus_pipeline

    docs = frame(spark, ["some words", "123 456", None, "more of them"]).withColumn("lang", F.lit(None).cast("string"))
    kept = corpus_pipeline.identify_languages(spark, docs, "").collect()
    assert {(r["doc_id"], r["lang"]) for r in kept} == {(0, None), (3, None)}


def test_pipeline_keeps_one_row_of_repeated_ids(spark):
    import corpus_pipeline

    # Made-up deliveries: a row twice, rows without an id, a copy under a later id, and one id with two texts.
    a, b, c, d = ("a b c d e f g", "h i j k l m n", "o p q r s t u", "v w x y z a b")
    rows = [(7, a), (5, a), (5, a), (None, b), (None, b), (None, c), (9, c), (3, d), (3, "1 2 3 4 5 6 7")]
    docs = spark.createDataFrame([(i, t, "en", "s", len(t)) for i, t in rows], DOCS)
    kept = corpus_pipeline.remove_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    want = [(5, a), (None, b), (9, c), (3, d), (3, "1 2 3 4 5 6 7")]
    assert sorted((r["doc_id"], r["text"]) for r in kept.na.fill(-1).collect()) == sorted((-1 if i is None else i, t) for i, t in want)
