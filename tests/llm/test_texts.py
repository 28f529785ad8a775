"""Token counts, pieces, personal data, quality, languages and packing, against libraries and plain Python."""

from __future__ import annotations

import os
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from segmentry.llm import languages, packing, personal_data, pieces, quality, token_counts
from segmentry.llm.tables import documents

# Made up for the tests: odd spacing, marks outside the vocabularies, special strings, long runs.
ODD_TEXTS = [
    None, "", " ", "  two  blanks ", "tab\tand\nline\r\nends\x0b\x0c", "é𝒳 Ω ▁ ￿", "a<|endoftext|>b <|startoftext|>",
    "İstanbul ǅ ΟΔΟΣ", "x" * 3000, " " * 300 + "end", "it's we'll don't 1234", "=" * 70, "same", "same",
]
DOCS = "doc_id long, text string, lang string, n int"


def frame(spark, texts, lang=None):
    return spark.createDataFrame([(i, t, lang, i) for i, t in enumerate(texts)], DOCS)


@pytest.fixture(scope="module")
def folder():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.environ["TOKENIZER_DIR"]


def test_token_counts_equal_the_tokenizer(spark, folder):
    path = token_counts.word_tokenizer_path(folder)
    tokenizer = token_counts.load_tokenizer(path)
    for resident in (0, 5, 1000):  # all counts joined, some, none
        rows = token_counts.with_token_counts(frame(spark, ODD_TEXTS), path, resident).collect()
        got = {r["doc_id"]: (r["n_bytes"], r["n_tokens"]) for r in rows}
        want = {
            i: (len((t or "").encode()), len(tokenizer.encode(t or "", add_special_tokens=False)))
            for i, t in enumerate(ODD_TEXTS)
        }
        assert got == want
    assert token_counts.with_token_counts(frame(spark, []), path).count() == 0


def test_pieces_equal_the_library_and_decode(spark, folder):
    import sentencepiece

    path = pieces.model_path(folder)
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    rng = np.random.default_rng(3)
    texts = ODD_TEXTS + ["".join(rng.choice(list("abenrst  .é1="), 40)) for _ in range(300)]
    for row in pieces.with_pieces(frame(spark, texts), F.col("text"), path).collect():
        text = row["text"]
        assert row["ids"] == (None if text is None else library.encode(text))
        assert row["decoded"] == (None if text is None else library.decode(row["ids"]))


def test_personal_data_spans():
    text = "Mail jo@x.example.com or call +1 (555) 010-9999. Card 4111 1111 1111 1111, IBAN DE89 3704 0044 0532 0130 00."
    found = {kind: text[start:end] for kind, start, end, _ in personal_data.find_spans(text)}
    assert found["email"] == "jo@x.example.com" and found["phone"] == "+1 (555) 010-9999"
    assert found["card"] == "4111 1111 1111 1111"
    assert personal_data.find_spans("card 4111 1111 1111 1112, version 300.1.1.1") == []
    # A bare number needs a word that supports it.
    assert personal_data.find_spans("part 123-45-6789") == []
    assert personal_data.find_spans("SSN 123-45-6789")[0][0] == "national_id"
    assert personal_data.mod_97("DE89370400440532013000") and not personal_data.mod_97("DE88370400440532013000")


def test_bank_accounts_among_capitals_and_digits():
    accounts = ["DE89 3704 0044 0532 0130 00", "GB82WEST12345698765432", "NO93 8601 1117 947"]  # published examples
    for text in ("{} BIC COBADEFFXXX", "{} 2024 EUR", "NR12 KONTO {} BIC", "{}", "{} {}", "x{}. {} OK"):
        for account in accounts:
            filled = text.replace("{}", account)
            spans = [filled[a:b] for kind, a, b, _ in personal_data.find_spans(filled) if kind == "iban"]
            assert spans == [account] * (text.count("{}") - text.startswith("x")), filled
    assert personal_data.find_spans("DE88 3704 0044 0532 0130 00 BIC COBADEFFXXX") == []


def test_plain_spans_equal_the_plain_patterns():
    digits = lambda s: re.sub("[^0-9]", "", s)
    plain = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(p) <= 255 for p in s.split("."))),
        ("card", r"[0-9]([ -]?[0-9])+", lambda s: 16 <= len(digits(s)) <= 19 and personal_data.luhn(digits(s))),
        ("phone", r"\+[0-9][ ().0-9-]+[0-9]", lambda s: 8 <= len(digits(s)) <= 15),
    ]
    rng = np.random.default_rng(5)
    for _ in range(4000):
        text = "".join(rng.choice(list("ab@@..1234567890+- ()%"), 40))
        want = [(k, m.start(), m.end()) for k, p, ok in plain for m in re.finditer(p, text) if ok(m.group())]
        assert [s[:3] for s in personal_data.find_spans(text) if s[0] in personal_data.PLAIN_KINDS] == want


def test_masking_replaces_whole_spans(spark):
    rows = frame(spark, ["write to jo@x.example.com now", None, "nothing"]).select(personal_data.masked("text").alias("t"))
    assert [r["t"] for r in rows.collect()] == ["write to [EMAIL] now", None, "nothing"]


def test_quality_measures_equal_plain_counts(spark):
    texts = ["", None, "a b c a b c a", "one\ntwo\none\n\n \none", "x # $ | y\n" * 3, "a a a a a a", " ".join(map(str, range(300)))]
    rows = {r["doc_id"]: r for r in quality.with_quality(frame(spark, texts)).collect()}
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = Counter(tuple(words[k:k + 3]) for k in range(len(words) - 2))
        covered = {k + j for k in range(len(words) - 2) if windows[tuple(words[k:k + 3])] > 1 for j in range(3)}
        lines = [x for x in (text or "").split("\n") if x.strip()]
        row = rows[i]
        assert (row["n_words"], row["word_chars"]) == (len(words), sum(map(len, words)))
        assert row["n_symbols"] == len(re.findall(r"[#*$%&|<>]", text or ""))
        assert (row["n_dup_lines"], row["n_repeat_words"]) == (len(lines) - len(set(lines)), len(covered))
        assert row["base_failed"] == (len(words) < 50 or 2 * len(covered) > len(words))
        assert not (row["base_failed"] and row["kept"])
    assert quality.with_quality(frame(spark, [])).count() == 0


def test_quality_rejects_what_several_rules_object_to(spark):
    # Made-up prose, and the same with symbols after each word.
    rng = np.random.default_rng(1)
    words = [a + b + c for a in ("ri", "sto", "un", "li", "mo") for b in ("ver", "ne", "der") for c in ("ty", "s", "al")]
    prose = [" ".join(rng.choice(words, 80)) for _ in range(60)]
    poor = [" ".join(f"{w}###" for w in text.split()) for text in prose[:8]]
    texts = prose + poor
    kept = {r["doc_id"]: r["kept"] for r in quality.with_quality(frame(spark, texts)).collect() if not r["base_failed"]}
    assert kept == {i: i < len(prose) for i in range(len(texts))}


def test_languages_of_held_out_documents(spark, sf_medium):
    rows = languages.document_languages(spark, sf_medium).filter("held_out").join(documents(spark, sf_medium), "doc_id")
    right = [r["lang_pred"] == r["lang"] for r in rows.filter("lang is not null").collect()]
    assert len(right) > 200 and sum(right) / len(right) > 0.97


def test_languages_without_letters_or_labels(spark):
    model = languages.learn_languages(frame(spark, ["hello there my friend"] * 3, "en"))
    got = languages.with_language(frame(spark, [None, "", "12 :-)", "hello"]), model).orderBy("doc_id").collect()
    assert [r["lang_pred"] for r in got] == ["und", "und", "und", "en"] and got[3]["n"] == 3
    nothing = languages.learn_languages(frame(spark, ["hello"]))
    assert languages.with_language(frame(spark, ["hello"]), nothing).first()["lang_pred"] == "und"


def test_signs_with_marks_are_no_letters(spark):
    texts = ["\u2764\ufe0f \u2600\ufe0f 12", "\u0301\u0301", "e\u0301te\u0301 \u2764\ufe0f!", "\u0301a"]
    rows = frame(spark, texts, "x")
    got = [r[0] for r in rows.orderBy("doc_id").select(languages.letters_of(F.col("text"))).collect()]
    assert got == ["", "", "e\u0301te\u0301", "a"]
    judged = languages.with_language(rows.withColumn("score", F.lit(7)), languages.learn_languages(rows))
    assert [r["lang_pred"] for r in judged.orderBy("doc_id").collect()] == ["und", "und", "x", "x"] and judged.columns.count("score") == 1


def test_long_runs_without_letters(spark):
    # Made-up texts: a table of numbers, a ruled line and signs with marks, each longer than ordinary prose ever is.
    texts = ["a" + run * 60_000 + "b" for run in ("1 ", "-", "\u2764\ufe0f")]
    rows = frame(spark, texts, "x")
    assert [r[0] for r in rows.select(languages.letters_of(F.col("text"))).collect()] == ["a b"] * 3


def test_a_language_of_many_letters(spark):
    # Made-up languages: one of 5,000 ideographs that follow each other in pairs, one of few letters.
    rng = np.random.default_rng(1)
    signs = "".join(chr(0x4E00 + 2 * i) + chr(0x4E01 + 2 * i) for i in rng.integers(0, 2500, 60_000))
    rows = [(i, signs[i * 1000:(i + 1) * 1000], "many") for i in range(120)] + [(200 + i, f"hello my {i} friends " * 40, "few") for i in range(120)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = languages.learn_languages(docs.filter("doc_id % 3 <> 0"))
    assert sum(t.cells.nbytes + t.moves.nbytes + t.targets.nbytes for t in model.tables) < 60_000_000
    assert languages.with_language(docs.filter("doc_id % 3 = 0"), model).filter("lang <> lang_pred").count() == 0


def test_a_very_long_text_leaves_its_language_a_sample(spark, monkeypatch):
    monkeypatch.setattr(languages, "SAMPLE_CHARS", 400)
    monkeypatch.setattr(languages, "CALIBRATION_CHARS", 400)
    # Made-up texts: several languages of 20 short texts, each with one text that is far longer than all others.
    short = [(i, f"hello number {i} of my friends", f"l{i % 8}") for i in range(160)]
    long = [(1000 + i, "good morning " * 16_000, f"l{i}") for i in range(8)]
    rows = spark.createDataFrame(short + long, "doc_id long, text string, lang string")
    assert languages.learn_languages(rows).languages == [f"l{i}" for i in range(8)]


@pytest.mark.parametrize("columns", [64, 3])
def test_phrases_equal_a_plain_search(monkeypatch, columns):
    monkeypatch.setattr(languages, "COLUMNS", columns)
    sample, text = "the cat sat on the mat and the dog sat on the cat ", "a dog on the mat sat with the cattle"
    letters = np.unique(np.frombuffer(sample.encode("utf-32-le"), np.uint32))
    codes = (np.searchsorted(letters, np.frombuffer(sample.encode("utf-32-le"), np.uint32)) + 1).tolist()
    table = languages.parsing_table(languages.suffix_automaton(codes), len(letters) + 1)
    got = languages.phrase_counts([text, "", "t"], languages.LanguageModel(["x"], letters, [table], [1.0]))
    phrases, at = 0, 0
    while at < len(text):
        end = at + 1
        while end < len(text) and text[at:end + 1] in sample:
            end += 1
        phrases, at = phrases + 1, end
    assert got[:, 0].tolist() == [phrases, 0, 1]


@pytest.mark.parametrize("seed", range(4))
def test_packing_plan_is_gapless_and_tight(seed):
    rng = np.random.default_rng(seed)
    lengths = np.minimum(rng.lognormal(4 + seed / 2, 1.2, 3000).astype(int) + 1, 1000)
    counts = {int(n): int(c) for n, c in zip(*np.unique(lengths, return_counts=True))}
    plan = packing.plan_sequences(counts, 1000)
    assert plan.placed == counts
    used = Counter()
    spans: dict[int, list] = {}
    nexts = {(n, first): None for n, first, *_ in plan.runs}
    for n in counts:
        firsts = sorted(first for length, first in nexts if length == n) + [counts[n]]
        nexts |= {(n, a): b - a for a, b in zip(firsts, firsts[1:])}
    for n, first, sequence, each, offset in plan.runs:
        for i in range(nexts[n, first]):
            spans.setdefault(sequence + i // each, []).append((offset + i % each * n, n))
            used[sequence + i // each] += n
    for parts in spans.values():
        at = 0
        for offset, n in sorted(parts):
            assert offset == at
            at += n
        assert at <= 1000
    assert len(spans) == plan.sequences <= 1.03 * -(-lengths.sum() // 1000) + 1


def test_packed_sequences_hold_every_document(spark, folder):
    path = token_counts.word_tokenizer_path(folder)
    tokenizer = token_counts.load_tokenizer(path)
    texts = ODD_TEXTS + ["word " * 150]
    placed = packing.packed(packing.token_pieces(frame(spark, texts), path, capacity=64), capacity=64).collect()
    got: dict[int, list] = {}
    for row in sorted(placed, key=lambda r: (r["doc_id"], r["piece"])):
        assert row["start"] == len(got.setdefault(row["doc_id"], [])) and row["length"] <= 64
        got[row["doc_id"]] += np.frombuffer(row["ids"], "<u4").tolist()
    assert got == {i: tokenizer.encode(t or "", add_special_tokens=False).ids + [1] for i, t in enumerate(texts)}
    sequences = {r["sequence_id"]: r["ids"] for r in packing.sequences(spark.createDataFrame(placed)).collect()}
    for row in placed:
        part = sequences[row["sequence_id"]][4 * row["offset"]:4 * (row["offset"] + row["length"])]
        assert zlib.crc32(part) == zlib.crc32(row["ids"])
    with pytest.raises(ValueError):
        packing.plan_sequences({65: 1}, 64)


def test_credentials_of_any_length_are_found():
    # Made-up keys, the long ones longer than any that services hand out today.
    for n in (20, 200, 208, 100_000):
        key = ("a1B2" * (n // 4))[:n]
        text = f"the api key {key} expires"
        assert [(kind, text[a:b]) for kind, a, b, _ in personal_data.find_spans(text) if kind == "secret"] == [("secret", key)]
