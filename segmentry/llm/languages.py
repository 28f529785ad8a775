"""Language identification by cross-parsing entropy.

A bounded sample of labelled text per language becomes a suffix automaton,
which recognises every substring of its sample. A new text is parsed against
each automaton into the longest phrases that occur in the sample. Text in the
sample's language needs few, long phrases; the language that needs the fewest
phrases wins, after dividing by the phrases that its own texts need on
average, so that a language with a richer spelling is not at a disadvantage.

Parsing runs over many texts at once: automata are transition tables, and one
vectorised lookup advances all texts by a character.
"""

from __future__ import annotations

import sys
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from segmentry.llm.tables import documents

SAMPLE_CHARS = 40_000  # labelled text behind each automaton
CALIBRATION_CHARS = 40_000  # further text for the average phrases per character
MAX_LANGUAGES = 200
SLICE_CHARS = 2_000_000  # text that is parsed at once in a task
WINDOW = 1024  # texts are parsed in windows of so many letters, each beginning a new phrase
UNKNOWN = "und"
# Marks belong to the letter before them; those of emoji and other signs are no letters.
# No group is repeated: Java's matcher recurses for each repetition, and a long run would overflow the stack.
NOT_LETTERS = r"(?:[^\p{L}\p{M}]|^\p{M})\P{L}*+"
COLUMNS = 64  # letters of a language that have a column in its table


@dataclass
class ParsingTable:
    """Where parsing goes on after a letter: a cell is twice the next state's row, plus 1 where a phrase begins.

    The frequent letters of a language have a column each. Languages with
    thousands of letters use most of them in few places, so the moves for all
    others are kept in a sorted list.
    """

    width: int
    columns: np.ndarray  # by letter; 0 for letters without a column
    cells: np.ndarray
    begin: np.ndarray  # by letter: the cell where it begins a phrase
    moves: np.ndarray  # row and letter as one number, sorted
    targets: np.ndarray

    @property
    def start(self) -> int:
        return len(self.cells) - self.width

    def step(self, rows: np.ndarray, letters: np.ndarray) -> np.ndarray:
        """The next cell for each row and letter."""
        columns = self.columns[letters]
        cells = self.cells[rows + columns]
        if len(self.moves):
            other = np.flatnonzero(columns == 0)
            keys = rows[other] * len(self.begin) + letters[other]
            at = np.searchsorted(self.moves, keys).clip(max=len(self.moves) - 1)
            cells[other] = np.where(self.moves[at] == keys, self.targets[at], self.begin[letters[other]])
        return cells


@dataclass
class LanguageModel:
    languages: list[str]
    letters: np.ndarray  # sorted code points, numbered from 1; all others are 0
    tables: list[ParsingTable]
    usual_rate: list[float]  # phrases per character in a language's own texts


def suffix_automaton(text: list[int]) -> list[dict[int, int]]:
    """The automaton of all substrings of ``text``: the next state for each letter, by state."""
    link, length = [-1], [0]
    last, moves = 0, [{}]

    def add(out: dict[int, int], size: int, to: int) -> int:
        moves.append(out)
        length.append(size)
        link.append(to)
        return len(moves) - 1

    for letter in text:
        new = add({}, length[last] + 1, 0)
        at = last
        while at >= 0 and letter not in moves[at]:
            moves[at][letter] = new
            at = link[at]
        if at >= 0:
            found = moves[at][letter]
            if length[found] == length[at] + 1:
                link[new] = found
            else:
                copy = add(dict(moves[found]), length[at] + 1, link[found])
                while at >= 0 and moves[at].get(letter) == found:
                    moves[at][letter] = copy
                    at = link[at]
                link[found] = link[new] = copy
        last = new
    return moves


def parsing_table(moves: list[dict[int, int]], n_letters: int) -> ParsingTable:
    """The table for greedy parsing: where no phrase goes on, the next one begins with the same letter.

    The last row is where parsing starts, and where it goes on after a letter
    that the sample lacks, which is a phrase of its own. ``n_letters`` counts
    the letters of all languages and the one that stands for others.
    """
    sizes = np.fromiter(map(len, moves), np.int64, len(moves))
    states = np.repeat(np.arange(len(moves)), sizes)
    letters = np.fromiter((x for out in moves for x in out), np.int64, len(states))
    targets = np.fromiter((t for out in moves for t in out.values()), np.int64, len(states))
    used = np.bincount(letters, minlength=n_letters)
    own = np.argsort(-used, kind="stable")[:min(COLUMNS, np.count_nonzero(used))]
    columns = np.zeros(n_letters, np.int64)
    columns[own] = np.arange(1, len(own) + 1)
    width = len(own) + 1
    begin = np.full(n_letters, len(moves) * width * 2 + 1, np.int64)
    first = states == 0
    begin[letters[first]] = targets[first] * width * 2 + 1
    cells = np.empty((len(moves) + 1, width), np.int64)
    cells[:] = np.concatenate([[len(moves) * width * 2 + 1], begin[own]])
    dense = columns[letters] > 0
    cells[states[dense], columns[letters[dense]]] = targets[dense] * width * 2
    keys = states[~dense] * width * n_letters + letters[~dense]
    order = np.argsort(keys)
    return ParsingTable(width, columns, cells.ravel().astype(np.int32), begin, keys[order], targets[~dense][order] * width * 2)


def phrase_counts(texts: list[str], model: LanguageModel) -> np.ndarray:
    """Phrases that each text needs in each language (texts by languages)."""
    lengths = np.array([len(t) for t in texts], np.int64)
    points = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32)
    numbers = np.zeros(sys.maxunicode + 1, np.int32)
    numbers[model.letters] = np.arange(1, len(model.letters) + 1)
    codes = numbers[points]
    windows = -(-lengths // WINDOW)
    owner = np.repeat(np.arange(len(texts)), windows)
    first = np.cumsum(windows) - windows
    inside = (np.arange(len(owner)) - first[owner]) * WINDOW
    start = (np.cumsum(lengths) - lengths)[owner] + inside
    size = np.minimum(lengths[owner] - inside, WINDOW)
    order = np.argsort(-size, kind="stable")
    start, size, owner = start[order], size[order], owner[order]
    active = np.searchsorted(-size, -np.arange(WINDOW), side="left")  # windows longer than each offset
    counts = np.zeros((len(texts), len(model.tables)), np.int64)
    rows = [np.full(len(owner), table.start) for table in model.tables]
    phrases = [np.zeros(len(owner), np.int64) for _ in model.tables]
    for offset in range(int(size[0]) if len(size) else 0):
        n = active[offset]
        letters = codes[start[:n] + offset]
        for table, row, count in zip(model.tables, rows, phrases):
            cell = table.step(row[:n], letters)
            count[:n] += cell & 1
            row[:n] = cell >> 1
    for language, count in enumerate(phrases):
        np.add.at(counts[:, language], owner, count)
    return counts


def letters_of(text: Column) -> Column:
    """Lower-case letters with one space for everything between them; nothing for a text without any letter."""
    return F.trim(F.regexp_replace(F.lower(text), NOT_LETTERS, " "))


def learn_languages(labelled: DataFrame) -> LanguageModel:
    """Automata from the rows of ``labelled`` (``doc_id``, ``text``, ``lang``) that have text and a language.

    For each language the sample is at most SAMPLE_CHARS + CALIBRATION_CHARS
    characters, taken from texts in the order of a hash, so it does not depend
    on how the table is stored. Sums of what each text can add, by the bits of
    its hash, give the smallest range of hashes that fills the sample, and only
    that range is collected. A language with any letters always has a sample.
    """
    needed = SAMPLE_CHARS + CALIBRATION_CHARS
    texts = labelled.filter("lang is not null and text is not null").select(
        "lang", F.shiftrightunsigned(F.xxhash64(F.col("doc_id").cast("string"), "text"), 1).alias("spread"), "text"
    ).withColumn("bits", F.length(F.bin("spread")))
    # A text longer than the sample can add no more than the sample holds.
    adds = F.least(F.length(letters_of(F.col("text"))), F.lit(needed))
    sums = texts.groupBy("lang", "bits").agg(F.sum(adds).alias("chars"))
    totals = sums.groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("bits", "chars"))).alias("sums"))
    totals = totals.limit(MAX_LANGUAGES + 1).collect()
    if len(totals) > MAX_LANGUAGES:
        raise ValueError(f"more than {MAX_LANGUAGES} languages; their automata would not fit in a task's memory")
    enough = F.lit(False)
    for row in totals:
        chars = 0
        for bits, more in row["sums"]:
            chars += more
            if chars >= needed:
                break
        enough = enough | ((F.col("lang") == row["lang"]) & (F.col("bits") <= bits))
    sample: dict[str, str] = {row["lang"]: "" for row in totals}
    chosen = texts.filter(enough).select("lang", "spread", letters_of(F.col("text")).alias("letters"))
    chosen = chosen.filter("letters <> ''").withColumn("letters", F.substring("letters", 1, needed))
    for row in sorted(chosen.collect(), key=lambda r: (r["lang"], r["spread"], r["letters"])):
        if len(sample[row["lang"]]) < needed:
            sample[row["lang"]] += row["letters"] + " "
    languages = sorted(lang for lang, text in sample.items() if text)
    points = np.unique(np.frombuffer("".join(sample[x] for x in languages).encode("utf-32-le"), np.uint32))
    model = LanguageModel(languages, points if len(points) else np.zeros(1, np.uint32), [], [])
    calibration = []
    for language in languages:
        text = sample[language][:needed]
        cut = max(len(text) // 2, 1)
        codes = (np.searchsorted(points, np.frombuffer(text[:cut].encode("utf-32-le"), np.uint32)) + 1).tolist()
        model.tables.append(parsing_table(suffix_automaton(codes), len(points) + 1))
        calibration.append(text[cut:] or text)
    if languages:
        own = np.diag(phrase_counts(calibration, model))
        model.usual_rate = [float(n) / len(text) for n, text in zip(own, calibration)]
    return model


def with_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with new columns ``lang_pred``, ``score`` and ``strangeness``, judged by the text alone.

    ``score`` is the lead over the second language (0 to 1). ``strangeness``
    is the number of phrases relative to what the winner's own texts need:
    about 1 for ordinary prose, more for text unlike any learned language. A
    null text, or one without a letter, is ``und`` with score 0 and no
    strangeness, and so is every text where no language was learned.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("struct<lang_pred string, score double, strangeness double>")
    def judge(texts: pa.Array) -> pa.Array:
        model = shared.value
        out: list[dict] = [{"lang_pred": UNKNOWN, "score": 0.0, "strangeness": None}] * len(texts)
        lengths = pc.fill_null(pc.utf8_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64)
        known = np.flatnonzero(lengths)
        if len(known) and model.languages:
            lengths = lengths[known]
            slices = np.split(known, np.flatnonzero(np.diff(np.cumsum(lengths) // SLICE_CHARS)) + 1)
            counts = np.concatenate([phrase_counts(texts.take(pa.array(part)).to_pylist(), model) for part in slices])
            rates = counts / lengths[:, None] / np.array(model.usual_rate)
            best = rates.argmin(axis=1)
            ranked = np.sort(rates, axis=1)
            lead = 1 - ranked[:, 0] / ranked[:, 1] if rates.shape[1] > 1 else np.ones(len(known))
            for i, language, score, rate in zip(known, best, lead, ranked[:, 0]):
                out[i] = {"lang_pred": model.languages[language], "score": float(score), "strangeness": float(rate)}
        return pa.array(out, pa.struct([("lang_pred", pa.string()), ("score", pa.float64()), ("strangeness", pa.float64())]))

    judged = F.struct(judge(letters_of(F.col("text"))).alias("judged"))
    docs = docs.drop("lang_pred", "score", "strangeness")
    return docs.withColumn("_language", judged).select(*docs.columns, "_language.judged.*")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of them; ``held_out`` marks the rest."""
    docs = documents(spark, tables_dir)
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    model = learn_languages(docs.filter(~held_out))
    return with_language(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "strangeness"
    )
