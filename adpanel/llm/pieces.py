"""Encode texts to SentencePiece ids by vectorised merge rounds, and decode.

A byte-pair model joins, again and again, the adjacent pair of symbols whose
joined piece scores best, the leftmost first among equals.  Here all distinct
words of a batch are merged together: their symbols lie in one flat array, each
round finds the best pair of every word with a segmented minimum, joins it
wherever that cannot change a later choice, and compacts the array, until no
word has a pair left.  The ids equal those of the sentencepiece library.

Defined results: a null text counts as empty; an empty text has no ids and
decodes to an empty text; characters without a piece become their UTF-8 bytes;
rows, their order of values and all other columns are kept.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adpanel.llm.words import WordArena, batches, ranges

SPACE = "▁"  # how pieces write a blank
NONE = np.iinfo(np.int32).max
LONG_WORD = 1000  # characters
_GROUPS = re.compile(r" +[^ \n]*|\n|[^ \n]+")


def split_words(text: str) -> list[str]:
    """Cut a text where no piece can span the cut: before each run of blanks
    and around line breaks.  The model puts one blank before the text."""
    if not text:
        return []
    text = " " + text.replace(SPACE, " ")
    if "\0" in text or "  " in text:
        return _GROUPS.findall(text)
    return [w for w in text.replace(" ", "\0 ").replace("\n", "\0\n\0").split("\0") if w]


@dataclass
class PieceModel:
    """Merge and decoding tables of one byte-pair SentencePiece model.

    Symbols are piece ids; a character that is no piece of its own is
    ``n_pieces`` plus its code point until it falls back to bytes."""

    n_pieces: int
    symbols: np.ndarray  # code point -> symbol
    pair_keys: np.ndarray  # sorted: left symbol << 32 | right symbol
    pair_ranks: np.ndarray  # 0 is merged first
    pair_pieces: np.ndarray
    byte_ids: np.ndarray  # byte -> id
    surfaces: np.ndarray  # the bytes of all pieces, end to end
    surface_starts: np.ndarray
    surface_lengths: np.ndarray

    @classmethod
    def load(cls, path: str) -> "PieceModel":
        from sentencepiece import sentencepiece_model_pb2 as pb

        proto = pb.ModelProto()
        with open(path, "rb") as f:
            proto.ParseFromString(f.read())
        trainer, normal = proto.trainer_spec, proto.normalizer_spec
        if trainer.model_type != trainer.BPE or not trainer.byte_fallback or normal.precompiled_charsmap \
                or normal.remove_extra_whitespaces or not normal.add_dummy_prefix:
            raise ValueError("expected a byte-pair model with byte fallback and identity normalisation")
        kind = pb.ModelProto.SentencePiece
        size = len(proto.pieces)
        ids = {p.piece: i for i, p in enumerate(proto.pieces) if p.type == kind.NORMAL}
        if any(SPACE in p.lstrip(SPACE) or "\n" in p for p in ids):
            raise ValueError("a piece spans the end of a word")
        order = {s: r for r, s in enumerate(sorted({proto.pieces[i].score for i in ids.values()}, reverse=True))}
        symbols = np.arange(0x110000, dtype=np.int64) + size
        for piece, i in ids.items():
            if len(piece) == 1:
                symbols[ord(piece)] = i
        symbols[ord(" ")] = symbols[ord(SPACE)]

        def symbol(part: str) -> int | None:
            return int(symbols[ord(part)]) if len(part) == 1 else ids.get(part)

        pairs = []
        for piece, i in ids.items():
            for cut in range(1, len(piece)):
                left, right = symbol(piece[:cut]), symbol(piece[cut:])
                if left is not None and right is not None:
                    pairs.append((left << 32 | right, order[proto.pieces[i].score], i))
        table = np.array(sorted(pairs), np.int64).reshape(-1, 3)
        surface, byte_ids = [], np.zeros(256, np.int64)
        for i, p in enumerate(proto.pieces):
            if p.type == kind.BYTE:
                byte_ids[int(p.piece[1:-1], 16)] = i
                surface.append(bytes([int(p.piece[1:-1], 16)]))
            elif p.type == kind.UNKNOWN:
                surface.append(trainer.unk_surface.encode())
            else:
                surface.append(b"" if p.type == kind.CONTROL else p.piece.replace(SPACE, " ").encode())
        lengths = np.array([len(s) for s in surface], np.int64)
        return cls(size, symbols, table[:, 0].copy(), table[:, 1].astype(np.int32), table[:, 2].copy(), byte_ids,
                   np.frombuffer(b"".join(surface), np.uint8), np.cumsum(lengths) - lengths, lengths)

    @cached_property
    def arena(self) -> WordArena:
        """Results per word, kept for all tasks of a worker."""
        return WordArena(self.encode_words)

    def pairs(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and joined piece of each pair; ``NONE`` where no piece joins it."""
        keys = left << 32 | right
        at = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
        return np.where(self.pair_keys[at] == keys, self.pair_ranks[at], NONE), self.pair_pieces[at]

    def _chosen(self, symbol, word, rank, piece, best) -> np.ndarray:
        """Positions whose pair is joined in this round."""
        at = np.flatnonzero(rank == best)
        first = np.concatenate([[True], word[at[1:]] != word[at[:-1]]])
        if first.all():
            return at
        # Of overlapping equal pairs, such as those of "aaaa", every other one is joined.
        run = np.concatenate([[True], at[1:] != at[:-1] + 1]) | first
        offset = np.arange(len(at)) - np.maximum.accumulate(np.where(run, np.arange(len(at)), 0))
        keep = offset % 2 == 0
        at, first = at[keep], first[keep]
        # A join may create a pair that goes before the word's other equal pairs: then these wait.
        n = len(symbol)
        before, after = np.maximum(at - 1, 0), np.minimum(at + 2, n - 1)
        joined_before = np.concatenate([[False], at[1:] == at[:-1] + 2])
        left = np.where(joined_before, np.concatenate([[0], piece[at[:-1]]]), symbol[before])
        to_left = np.where((at > 0) & (word[before] == word[at]), self.pairs(left, piece[at])[0], NONE)
        to_right = np.where((at + 2 < n) & (word[after] == word[at]), self.pairs(piece[at], symbol[after])[0], NONE)
        risky = np.minimum(to_left, to_right) <= rank[at]
        seen = np.cumsum(risky) - risky  # risky joins before this one, in all words
        return at[seen == np.maximum.accumulate(np.where(first, seen, 0))]

    @cached_property
    def _joins(self) -> dict[int, tuple[int, int]]:
        return dict(zip(self.pair_keys.tolist(), zip(self.pair_ranks.tolist(), self.pair_pieces.tolist())))

    def _merge_long(self, word: str) -> np.ndarray:
        """Symbols of one very long word.  Where every join brings up a better pair, as in
        a run of blanks, rounds would join one pair at a time; a heap finds each at once."""
        symbol = self.symbols[np.frombuffer(word.encode("utf-32-le"), "<u4")].tolist()
        end, joins = len(symbol), self._joins
        after, before, heap = list(range(1, end + 1)), list(range(-1, end - 1)), []

        def propose(i: int) -> None:
            if i >= 0 and after[i] < end and (join := joins.get(key := symbol[i] << 32 | symbol[after[i]])):
                heappush(heap, (join[0], i, key, join[1]))

        for i in range(end - 1):
            propose(i)
        while heap:
            _, i, key, piece = heappop(heap)
            j = after[i]
            if j >= end or symbol[i] << 32 | symbol[j] != key:
                continue  # one of the two has been joined since
            symbol[i], symbol[j], after[i] = piece, -1, after[j]
            if after[j] < end:
                before[after[j]] = i
            propose(i)
            propose(before[i])
        return np.array([s for s in symbol if s >= 0], np.int64)

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words, concatenated, and the number of ids of each."""
        done: list[tuple[np.ndarray, np.ndarray]] = []
        for i in [i for i, w in enumerate(words) if len(w) > LONG_WORD]:
            merged = self._merge_long(words[i])
            done.append((np.full(len(merged), i), merged))
            words = [*words[:i], "", *words[i + 1 :]]
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        points = np.frombuffer("".join(words).encode("utf-32-le"), "<u4")
        symbol, word = self.symbols[points], np.repeat(np.arange(len(words)), lengths)
        rank, piece = np.full(len(symbol), NONE, np.int32), np.zeros(len(symbol), np.int64)
        if len(symbol) > 1:
            rank[:-1], piece[:-1] = self.pairs(symbol[:-1], symbol[1:])
            rank[:-1][word[:-1] != word[1:]] = NONE
        while len(symbol):
            starts = np.flatnonzero(np.concatenate([[True], word[1:] != word[:-1]]))
            sizes = np.diff(np.append(starts, len(word)))
            best = np.minimum.reduceat(rank, starts)
            if (best == NONE).any():
                over = np.repeat(best == NONE, sizes)
                done.append((word[over], symbol[over]))
                go = ~over
                symbol, word, rank, piece = symbol[go], word[go], rank[go], piece[go]
                sizes, best = sizes[best != NONE], best[best != NONE]
                if not len(symbol):
                    break
            at = self._chosen(symbol, word, rank, piece, np.repeat(best, sizes))
            symbol[at] = piece[at]
            keep = np.ones(len(symbol), bool)
            keep[at + 1] = False
            at = at - np.arange(len(at))  # where the joined symbols lie after compaction
            symbol, word, rank, piece = symbol[keep], word[keep], rank[keep], piece[keep]
            changed = np.concatenate([at, at[at > 0] - 1])
            last = changed == len(symbol) - 1
            rank[changed[last]] = NONE
            changed = changed[~last]
            new_rank, piece[changed] = self.pairs(symbol[changed], symbol[changed + 1])
            rank[changed] = np.where(word[changed] == word[changed + 1], new_rank, NONE)
        if not done:
            return np.empty(0, np.int64), np.zeros(len(words), np.int64)
        word, symbol = (np.concatenate(x) for x in zip(*done))
        order = np.argsort(word, kind="stable")
        return self._with_bytes(symbol[order], word[order], len(words))

    def _with_bytes(self, symbol, word, n_words) -> tuple[np.ndarray, np.ndarray]:
        unknown = np.flatnonzero(symbol >= self.n_pieces)
        if len(unknown):
            points = symbol[unknown] - self.n_pieces
            sizes = 1 + (points > 0x7F) + (points > 0x7FF) + (points > 0xFFFF)
            repeats = np.ones(len(symbol), np.int64)
            repeats[unknown] = sizes
            starts = np.cumsum(repeats) - repeats
            symbol, word = np.repeat(symbol, repeats), np.repeat(word, repeats)
            text = points.astype("<u4").tobytes().decode("utf-32-le")
            symbol[ranges(starts[unknown], sizes)] = self.byte_ids[np.frombuffer(text.encode(), np.uint8)]
        return symbol, np.bincount(word, minlength=n_words)

    def decode(self, ids: np.ndarray, lengths: np.ndarray) -> list[str]:
        """The text of each run of ids; ``lengths`` gives the ids of each run."""
        sizes = self.surface_lengths[ids]
        data = self.surfaces[ranges(self.surface_starts[ids], sizes)].tobytes()
        ends = np.concatenate([[0], np.cumsum(sizes)])[np.concatenate([[0], np.cumsum(lengths)])].tolist()
        texts = (data[a:b].decode("utf-8", "replace") for a, b in zip(ends, ends[1:]))
        return [t[1:] if t[:1] == " " else t for t in texts]


def encode(docs: DataFrame, model_path: str, text_col: str = "text", ids_col: str = "ids", decoded_col: str | None = None) -> DataFrame:
    """Add ``ids_col``, the array of piece ids of each whole text, and, if named,
    ``decoded_col``, the text that these ids stand for.  Columns that have one of
    these names are replaced.

    The model file is read once, by the driver, and its tables (about 15 MB)
    are broadcast."""
    model = docs.sparkSession.sparkContext.broadcast(PieceModel.load(model_path))
    kept = [f for f in docs.schema if f.name not in (ids_col, decoded_col)]
    added = [T.StructField(ids_col, T.ArrayType(T.IntegerType()))]
    added += [T.StructField(decoded_col, T.StringType())] if decoded_col else []
    schema = T.StructType(kept + added)
    places, text_place = [docs.columns.index(f.name) for f in kept], docs.columns.index(text_col)

    def run(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            row = 0
            for texts in batches(batch.column(text_place).to_pylist(), 1_000_000):
                ids, sizes = model.value.arena.lookup([split_words(t) for t in texts])
                offsets = pa.array(np.append(0, np.cumsum(sizes)).astype(np.int32))
                columns = [batch.column(i)[row : row + len(texts)] for i in places]
                columns.append(pa.ListArray.from_arrays(offsets, pa.array(ids)))
                if decoded_col:
                    columns.append(pa.array(model.value.decode(ids, sizes), pa.string()))
                yield pa.RecordBatch.from_arrays(columns, schema.names)
                row += len(texts)

    return docs.mapInArrow(run, schema)


def decode(docs: DataFrame, model_path: str, ids_col: str = "ids", text_col: str = "decoded") -> DataFrame:
    """Add ``text_col``, the text that the array of ids in ``ids_col`` stands
    for (null: empty)."""
    model = docs.sparkSession.sparkContext.broadcast(PieceModel.load(model_path))

    def run(batches_in: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for lists in batches_in:
            lengths = lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
            ends = np.cumsum(lengths)
            ids = lists.flatten().to_numpy(zero_copy_only=False)
            texts, row = [], 0
            while row < len(lengths):  # about a million ids at a time
                until = max(row + 1, int(np.searchsorted(ends, ends[row] + 1_000_000)))
                own = lengths[row:until]
                texts += model.value.decode(ids[ends[row] - lengths[row] : ends[row] - lengths[row] + own.sum()], own)
                row = until
            yield pa.array(texts, pa.string())

    run.__annotations__ = {"batches_in": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return docs.withColumn(text_col, F.arrow_udf(run, "string")(F.col(ids_col)))
