"""SentencePiece vocabularies of the merge type: encoding with a score-ordered agenda, and decoding.

A text falls into runs that no piece of the vocabulary reaches across, mostly single words, and each
different run is merged once.  The sentencepiece library checks every newly merged run, in batches; should
it ever disagree, it encodes those texts itself.
"""

from __future__ import annotations

import bisect
import hashlib
import heapq
import re
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField

from touchline.llm.arrow_text import add_columns

SPACE = "▁"
REMEMBERED = 100_000  # runs that a process keeps, for later tasks as well: some 20 MB
SHORT = 48  # runs of more characters are merged one by one and not kept
CHARACTERS = 0x110000
SYMBOLS = CHARACTERS + (1 << 20)
NEVER = 1 << 24


class Codec:
    """Encodes and decodes exactly as the library does with the same model file, without begin or end ids."""

    def __init__(self, model_file: str):
        self.library = lib = sentencepiece.SentencePieceProcessor(model_file=model_file)
        usual = [i for i in range(lib.vocab_size()) if not (lib.is_control(i) or lib.is_unknown(i) or lib.is_byte(i))]
        self.ids = {lib.id_to_piece(i): i for i in usual}
        ranks = {s: k for k, s in enumerate(sorted({lib.get_score(i) for i in usual}, reverse=True))}
        self.ranks = {piece: ranks[lib.get_score(i)] for piece, i in self.ids.items() if len(piece) > 1}
        self.bytes = [lib.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        # Spaces may only lead a piece, and no piece may hold a line feed, for the runs to be independent.
        crossed = any(re.search(f"[^{SPACE}]{SPACE}|\n", piece) for piece in self.ranks)
        self.runs = re.compile(".+" if crossed else f"\n|{SPACE}+[^{SPACE}\n]*|[^{SPACE}\n]+", re.S)
        self.known: dict[str, str] = {}
        self.piece_bytes = [b"" if lib.is_control(i) else " ⁇ ".encode() if lib.is_unknown(i) else lib.id_to_piece(i).replace(SPACE, " ").encode()
                            for i in range(lib.vocab_size())]
        for b, i in enumerate(self.bytes):
            self.piece_bytes[i] = bytes([b])
        self._table()
        self.line = self.merge("\n")

    def _table(self) -> None:
        """All pairs that merge, as numbers: a character is its code point, a longer piece its id after those."""
        number = lambda p: ord(p) if len(p) == 1 else CHARACTERS + self.ids[p]
        found = [(number(p[:i]) * SYMBOLS + number(p[i:]), rank, CHARACTERS + self.ids[p]) for p, rank in self.ranks.items()
                 for i in range(1, len(p)) if (i == 1 or p[:i] in self.ids) and (i == len(p) - 1 or p[i:] in self.ids)]
        self.pairs, self.pair_rank, self.pair_piece = np.array(sorted(found), np.int64).reshape(-1, 3).T.copy()

    def split(self, text: str) -> list[str]:
        return self.runs.findall(SPACE + text.replace(" ", SPACE)) if text else []

    def numbers(self, symbol: str) -> list[int]:
        """A symbol's id, or the ids of its bytes when the vocabulary lacks it."""
        i = self.ids.get(symbol)
        return [i] if i is not None else [self.bytes[b] for b in symbol.encode()]

    def merge(self, run: str) -> list[int]:
        """The ids of a run: of all adjacent pairs that form a piece, the best-scored one merges first, of
        equal ones the leftmost, until no pair is left."""
        symbols, ranks = list(run), self.ranks
        n = len(symbols)
        before, after = list(range(-1, n - 1)), [*range(1, n), -1]
        agenda = [(r, i, i + 1, 2) for i in range(n - 1) if (r := ranks.get(symbols[i] + symbols[i + 1])) is not None]
        heapq.heapify(agenda)
        while agenda:
            _, left, right, size = heapq.heappop(agenda)
            a, b = symbols[left], symbols[right]
            if not a or not b or len(a) + len(b) != size:
                continue  # one of the two has merged since
            symbols[left], symbols[right] = a + b, ""
            after[left] = following = after[right]
            if following >= 0:
                before[following] = left
            for x, y in ((left, following), (before[left], left)):
                if x >= 0 and y >= 0 and (r := ranks.get(symbols[x] + symbols[y])) is not None:
                    heapq.heappush(agenda, (r, x, y, len(symbols[x]) + len(symbols[y])))
        return [i for symbol in symbols if symbol for i in self.numbers(symbol)]

    def rank_pairs(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and merged symbol of each pair; rank NEVER for those that do not merge."""
        pair = left * SYMBOLS + right
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pair, self.pair_rank[at], NEVER), self.pair_piece[at]

    def merge_all(self, runs: list[str]) -> list[list[int]]:
        """``merge`` for many short runs together: each step takes the best pair of every run's agenda."""
        if not runs:
            return []
        out: list[list[int]] = [[]] * len(runs)
        symbol = np.frombuffer("".join(runs).encode("utf-32-le"), np.uint32).astype(np.int64)
        owner = np.repeat(np.arange(len(runs)), np.fromiter(map(len, runs), np.int64, len(runs)))
        rank, merged = self.rank_pairs(symbol, np.append(symbol[1:], 0))
        rank[np.append(owner[1:] != owner[:-1], True)] = NEVER
        while len(symbol):
            starts = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
            best = np.minimum.reduceat((rank << 32) + np.arange(len(rank)), starts)
            going = (best >> 32) < NEVER
            if not going.all():
                ends = np.append(starts[1:], len(symbol))
                values = symbol.tolist()
                for a, b in zip(starts[~going].tolist(), ends[~going].tolist()):
                    out[owner[a]] = [i for v in values[a:b] for i in ((v - CHARACTERS,) if v >= CHARACTERS else self.numbers(chr(v)))]
                stay = np.repeat(going, ends - starts)
                moved = np.cumsum(stay) - 1
                symbol, owner, rank, merged = symbol[stay], owner[stay], rank[stay], merged[stay]
                at = moved[best[going] & 0xFFFFFFFF]
            else:
                at = best & 0xFFFFFFFF
            if not len(at):
                break
            symbol[at] = merged[at]
            stay = np.ones(len(symbol), bool)
            stay[at + 1] = False
            at = (np.cumsum(stay) - 1)[at]
            symbol, owner, rank, merged = symbol[stay], owner[stay], rank[stay], merged[stay]
            for pair in (at, at[(at > 0) & (owner[at - 1] == owner[at])] - 1):
                inside = (pair + 1 < len(owner)) & (owner[np.minimum(pair + 1, len(owner) - 1)] == owner[pair])
                rank[pair] = NEVER
                rank[pair[inside]], merged[pair[inside]] = self.rank_pairs(symbol[pair[inside]], symbol[pair[inside] + 1])
        return out

    def decode(self, ids: Iterable[int]) -> str:
        """The text of some ids: their pieces side by side, without the space that encoding puts first."""
        return b"".join(map(self.piece_bytes.__getitem__, ids)).decode(errors="replace").removeprefix(" ")

    def round_trip(self, texts: list[str]) -> list[tuple[str, str]]:
        """For every text its ids, in decimal and joined by commas, and the text they decode to."""
        split, known = [self.split(t) for t in texts], self.known
        new = sorted({r for runs in split for r in runs if r not in known}, key=len)
        at = bisect.bisect_right(new, SHORT, key=len)
        ids = self.merge_all(new[:at]) + [self.merge(r) for r in new[at:]]
        # The library must encode the new runs alike, and their ids must decode to them.
        together = "".join(f"\n{r}" for r in new).replace(SPACE, " ")
        flat = self.merge(SPACE) + [i for own in ids for i in (*self.line, *own)]
        if new and not (self.library.encode(together) == flat and self.decode(flat) == together):
            return [(",".join(map(str, own)), self.library.decode(own)) for own in self.library.encode(texts)]
        fresh = {r: ",".join(map(str, own)) for r, own in zip(new, ids)}
        out = [(",".join([known.get(r) or fresh[r] for r in runs]), "".join(runs).replace(SPACE, " ")[1:]) for runs in split]
        if len(known) < REMEMBERED:
            known.update((r, fresh[r]) for r in new[:at])
        return out


def codec_of(model_file: str, made: dict[str, Codec] = {}) -> Codec:
    """This process's codec for a model file that Spark has handed out."""
    if model_file not in made:
        made[model_file] = Codec(SparkFiles.get(model_file))
    return made[model_file]


def _encoded(docs: DataFrame, model_file: str, fields: list[StructField], columns, keep: list[str] | None) -> DataFrame:
    docs.sparkSession.sparkContext.addFile(model_file)
    name = model_file.rstrip("/").rsplit("/", 1)[-1]
    return add_columns(docs, fields, lambda piece: columns(
        codec_of(name).round_trip([t or "" for t in piece.column("text").to_pylist()])), keep=keep)


def tokenize(docs: DataFrame, model_file: str, keep: list[str] | None = None) -> DataFrame:
    """``docs`` (or its columns ``keep``) with ``ids``, the token ids of each whole text; none for a null or
    empty text.  Rows are encoded one by one, so repeated rows stay."""
    return _encoded(docs, model_file, [StructField("ids", ArrayType(IntegerType()))],
                    lambda rows: [pa.array([np.fromstring(ids, np.int32, sep=",") for ids, _ in rows], pa.list_(pa.int32()))], keep)


def token_digests(docs: DataFrame, model_file: str, keep: list[str] | None = None) -> DataFrame:
    """``docs`` (or its columns ``keep``) with ``n_tokens``, the SHA-256 of the decimal ids joined by commas
    and the SHA-256 of the decoded text.  A null text counts as empty."""
    digests = lambda texts: pa.array([hashlib.sha256(t.encode()).hexdigest() for t in texts], pa.string())
    return _encoded(docs, model_file,
                    [StructField("n_tokens", LongType()), StructField("ids_sha256", StringType()), StructField("decoded_sha256", StringType())],
                    lambda rows: [pa.array([ids.count(",") + bool(ids) for ids, _ in rows], pa.int64()),
                                  digests(ids for ids, _ in rows), digests(text for _, text in rows)], keep)
