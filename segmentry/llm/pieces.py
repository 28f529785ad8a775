"""Encoding texts into the pieces of a SentencePiece model, and back.

Encoding is a batched Viterbi search. The different words of a batch are
grouped by length, and all words of a group advance together, one character
at a time. At each position, hashes of the substrings that end there probe the
sorted keys of the model's pieces; the best piece that may end there becomes
the backpointer, for all words at once.

The models are of the merging kind: a text's pieces are the outcome of
merging neighbours in the order of the pieces' scores. A path is therefore
not scored by a sum. Two pieces may stand side by side only if no merge across
their border comes before the merges that made them, and exactly one path
through a word meets this at every border. The search follows that path, so
the ids equal those of the merging procedure itself.

Characters that the model lacks become their UTF-8 bytes. A word starts with
the white space before it.
"""

from __future__ import annotations

import os
import re
from array import array
from collections import defaultdict
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from segmentry.llm.tables import documents

SPACE = "▁"  # stands for a blank inside pieces
WORDS = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
BASE = np.uint64(0x9E3779B97F4A7C15)
ANSWERS = 1 << 20
OCCURRING_BITS = np.uint64((1 << 21) - 1)
NEVER = np.iinfo(np.int64).max
SLICE_CHARS = 4_000_000  # text whose words are searched together
CACHED_WORDS = 600_000  # words whose pieces a process remembers

_known: dict[str, dict[str, bytes]] = {}  # by model: the ids of words as 32-bit numbers


class PieceModel:
    """The pieces of one model in the form that the search needs; small enough to send to every task."""

    def __init__(self, path: str):
        import sentencepiece

        processor = sentencepiece.SentencePieceProcessor(model_file=path)
        self.path = path
        size = processor.get_piece_size()
        names = [processor.id_to_piece(i) for i in range(size)]
        self.bytes = [-1] * 256
        plain = {}
        self.surface = [b""] * size
        for i, name in enumerate(names):
            if processor.is_byte(i):
                self.bytes[int(name[1:-1], 16)] = i
                self.surface[i] = bytes([int(name[1:-1], 16)])
            elif not (processor.is_control(i) or processor.is_unknown(i) or processor.is_unused(i)):
                plain[name] = i
                self.surface[i] = name.replace(SPACE, " ").encode()
        self.unknown = size
        order = sorted(plain.values(), key=lambda i: (-processor.get_score(i), i))
        self.rank = np.full(size + 1, NEVER, np.int64)
        self.rank[order] = np.arange(len(order))
        self._ids, self._ranks = plain, {name: int(self.rank[i]) for name, i in plain.items()}
        self.length = np.array([len(n) for n in names] + [1])
        self.answers = None
        self._find_merges(plain)

    def _merge(self, symbols: list[str], until: int = 1) -> list[str]:
        """Merge the best neighbours, the leftmost of equals, until none fit or ``until`` symbols are left."""
        while len(symbols) > until:
            best = min(range(len(symbols) - 1), key=lambda i: self._ranks.get(symbols[i] + symbols[i + 1], NEVER))
            if symbols[best] + symbols[best + 1] not in self._ranks:
                break
            symbols[best:best + 2] = [symbols[best] + symbols[best + 1]]
        return symbols

    def _find_merges(self, plain: dict[str, int]) -> None:
        """Every possible merge with its rank, and for each piece the chain of pieces along either edge."""
        halves, usable = {}, {}
        for name, i in plain.items():
            # Runs of blanks have equal scores and never cross into a word; they are merged apart.
            if len(name) == 1:
                usable[name] = i
            elif name.strip(SPACE) and len(parts := self._merge(list(name), until=2)) == 2:
                halves[i] = (plain[parts[0]], plain[parts[1]])
                usable[name] = i
        merges = {
            plain[name[:k]] * (self.unknown + 1) + plain[name[k:]]: self._ranks[name]
            for name in usable
            for k in range(1, len(name))
            if name[:k] in plain and name[k:] in plain
        }
        self.merge_keys = np.array(sorted(merges), np.int64)
        self.merge_ranks = np.array([merges[k] for k in sorted(merges)], np.int64)
        self.edges = []
        for side in (0, 1):
            chains = []
            for i in range(self.unknown + 1):
                chain_, ends = [i], [NEVER]
                while chain_[-1] in halves:
                    ends.append(int(self.rank[chain_[-1]]))
                    chain_.append(halves[chain_[-1]][side])
                chains.append((chain_, ends))
            depth = max(len(c) for c, _ in chains)
            pieces = np.full((len(chains), depth), -1, np.int64)
            merged_at = np.zeros((len(chains), depth), np.int64)
            for i, (chain_, ends) in enumerate(chains):
                pieces[i, :len(chain_)], merged_at[i, :len(chain_)] = chain_, ends
            self.edges.append((pieces, merged_at))
        hashes = {int(self._prefix_hashes(np.array([[ord(c) for c in name]], np.uint64))[0, -1]): i for name, i in usable.items()}
        self.keys = np.array(sorted(hashes), np.uint64)
        self.occurring = np.zeros(int(OCCURRING_BITS) + 1, bool)
        self.occurring[self.keys & OCCURRING_BITS] = True
        self.key_pieces = np.array([hashes[int(k)] for k in self.keys], np.int64)
        self.widest = max(map(len, usable), default=1)
        self.powers = np.cumprod(np.concatenate([[np.uint64(1)], np.full(self.widest, BASE)]), dtype=np.uint64)

    @staticmethod
    def _prefix_hashes(codes: np.ndarray) -> np.ndarray:
        out = np.zeros((codes.shape[0], codes.shape[1] + 1), np.uint64)
        for i in range(codes.shape[1]):
            out[:, i + 1] = out[:, i] * BASE + codes[:, i]
        return out

    def may_meet(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Whether each piece of ``left`` can stand before that of ``right``; a process remembers most answers."""
        pairs = left * (self.unknown + 1) + right
        if self.answers is None:
            self.answers = np.full(ANSWERS, -1, np.int64), np.zeros(ANSWERS, bool)
        asked, fits = self.answers
        slots = (pairs.astype(np.uint64) * BASE >> np.uint64(40)).astype(np.int64) % ANSWERS
        out, new = fits[slots], np.flatnonzero(asked[slots] != pairs)
        if len(new):
            different, first, back = np.unique(pairs[new], return_index=True, return_inverse=True)
            decided = self._decide(different)
            out[new] = decided[back]
            places = slots[new[first]]
            # Of pairs with one place, only the last is kept, so that question and answer belong together.
            places, kept = np.unique(places[::-1], return_index=True)
            asked[places], fits[places] = different[::-1][kept], decided[::-1][kept]
        return out

    def _decide(self, pairs: np.ndarray) -> np.ndarray:
        """Whether no earlier merge joins the edges of each pair of pieces."""
        left, right = pairs // (self.unknown + 1), pairs % (self.unknown + 1)
        fits = np.ones(len(pairs), bool)
        (firsts, first_merged), (lasts, last_merged) = self.edges
        for i in range(lasts.shape[1]):
            rows = np.flatnonzero(fits & (lasts[left, i] >= 0))
            for j in range(firsts.shape[1]):
                rows = rows[firsts[right[rows], j] >= 0]
                if not len(rows):
                    break
                a, b = left[rows], right[rows]
                key = lasts[a, i] * (self.unknown + 1) + firsts[b, j]
                at = np.searchsorted(self.merge_keys, key).clip(max=len(self.merge_keys) - 1)
                rank = np.where(self.merge_keys[at] == key, self.merge_ranks[at], NEVER)
                # Of equal merges the left one comes first.
                crosses = (rank < last_merged[a, i]) & (rank <= first_merged[b, j]) & (rank < NEVER)
                fits[rows[crosses]] = False
                rows = rows[~crosses]
        return fits

    def search(self, words: list[str]) -> list[list[int]]:
        """The pieces of words of equal length; characters that the model lacks are `unknown`."""
        length = len(words[0])
        codes = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).reshape(len(words), length)
        hashes = self._prefix_hashes(codes.astype(np.uint64))
        last = np.full((len(words), length + 1), self.unknown, np.int64)
        for end in range(1, length + 1):
            widths = np.arange(1, min(self.widest, end) + 1)
            probes = hashes[:, end, None] - hashes[:, end - widths] * self.powers[widths]
            # Few substrings are pieces; a small table of hash bits rejects nearly all others before the search.
            rows, columns = np.nonzero(self.occurring[probes & OCCURRING_BITS])
            found = probes[rows, columns]
            at = np.searchsorted(self.keys, found).clip(max=len(self.keys) - 1)
            known = np.flatnonzero(self.keys[at] == found)
            rows, columns, pieces = rows[known], columns[known], self.key_pieces[at[known]]
            starts = end - widths[columns]
            fits = starts == 0
            inner = np.flatnonzero(~fits)
            fits[inner] = self.may_meet(last[rows[inner], starts[inner]], pieces[inner])
            fitting = np.flatnonzero(fits)
            ended, first = np.unique(rows[fitting], return_index=True)  # the shortest piece that fits, by row
            last[ended, end] = pieces[fitting[first]]
        steps, ends, rows = [], np.full(len(words), length), np.arange(len(words))
        while (ends > 0).any():
            piece = np.where(ends > 0, last[rows, ends], -2)
            steps.append(piece)
            ends = np.where(ends > 0, ends - self.length[piece], 0)
        return [[p for p in path if p != -2] for path in np.array(steps[::-1]).T.tolist()]

    def blanks(self, n: int) -> list[int]:
        """The pieces of ``n`` blanks that no word takes up; long runs consist of the longest such piece."""
        longest = max(len(name) for name in self._ranks if not name.strip(SPACE))
        head = max(0, n - 4 * longest) // longest if n > 8 * longest else 0
        return [self._ids[SPACE * longest]] * head + [self._ids[s] for s in self._merge([SPACE] * (n - head * longest))]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text. Words met before in this process are looked up, new ones searched for together."""
        split = [WORDS.findall(SPACE + t.replace(" ", SPACE)) if t else [] for t in texts]
        known = _known.setdefault(self.path, {})
        words = set(chain.from_iterable(split))
        if len(known) > CACHED_WORDS:
            known.clear()
        new = [w for w in words if w not in known]
        # A word takes up at most one of the blanks before it.
        extra = {w: len(w) - len(w.lstrip(SPACE)) - 1 for w in new if w.startswith(SPACE * 2)}
        by_length: dict[int, set[str]] = defaultdict(set)
        for word in new:
            core = word[extra.get(word, 0):]
            by_length[len(core)].add(core)
        for group in by_length.values():
            names = list(group)
            for name, ids in zip(names, self.search(names)):
                known[name] = self._packed(self._with_bytes(name, ids) if self.unknown in ids else ids)
        for word, n in extra.items():
            ids = np.frombuffer(known[word[n:]], np.int32).tolist()
            alone = ids[0] == self._ids[SPACE]
            known[word] = self._packed(self.blanks(n + alone) + ids[alone:])
        return [np.frombuffer(b"".join(map(known.__getitem__, x)), np.int32) for x in split]

    @staticmethod
    def _packed(ids: list[int]) -> bytes:
        return array("i", ids).tobytes()

    def _with_bytes(self, name: str, ids: list[int]) -> list[int]:
        out, at = [], 0
        for i in ids:
            width = int(self.length[i])
            out += [self.bytes[b] for b in name[at].encode()] if i == self.unknown else [i]
            at += width
        return out

    def decode(self, ids: list[int]) -> str:
        """The text of ``ids``; bytes that form no character become replacement characters."""
        return b"".join([self.surface[i] for i in ids]).decode("utf-8", "replace").removeprefix(" ")


def model_path(folder: str | None = None) -> str:
    """The piece model in ``folder`` (by default the one TOKENIZER_DIR names)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def codec(spark: SparkSession, path: str) -> tuple:
    """Two column functions for the model at ``path``: text to ids, and ids to text. Null stays null."""
    model = spark.sparkContext.broadcast(PieceModel(path))

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        values = texts.to_pylist()
        out: list[np.ndarray | None] = [None] * len(values)
        waiting, chars = [], 0
        for i, text in enumerate(values):
            if text is not None:
                waiting.append(i)
                chars += len(text)
            if chars > SLICE_CHARS or i == len(values) - 1:
                for k, ids in zip(waiting, model.value.encode([values[k] for k in waiting])):
                    out[k] = ids
                waiting, chars = [], 0
        return pa.array(out, pa.list_(pa.int32()))

    @F.arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        values, ends, given = ids.values.to_numpy(False), ids.offsets.to_numpy(), ids.is_valid().to_pylist()
        texts = [model.value.decode(values[a:b].tolist()) if ok else None for a, b, ok in zip(ends[:-1], ends[1:], given)]
        return pa.array(texts, pa.string())

    return encode, decode


def with_pieces(docs: DataFrame, text: Column, path: str) -> DataFrame:
    """``docs`` with the ids of ``text``, and the text that they decode to. Null gives null, empty text no ids."""
    encode, decode = codec(docs.sparkSession, path)
    return docs.withColumn("ids", encode(text)).withColumn("decoded", decode("ids"))


def document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's ids under the piece model, their number, and the decoded text."""
    encoded = with_pieces(documents(spark, tables_dir).select("doc_id", "text"), F.col("text"), model_path())
    return encoded.select("doc_id", F.coalesce(F.size("ids"), F.lit(0)).alias("n_ids"), "ids", "decoded")
