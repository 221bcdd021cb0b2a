"""Align the tokens that two tokenizers cut the same texts into.

One tokenizer (a) is a byte-level byte-pair vocabulary, the other (b) a SentencePiece
model; both see the text after one blank.  Each token ends at some byte of its document.
Ends that both share cut the document into groups of tokens that say the same.  Between
two neighbouring ends, of either kind, lies exactly one token of each: these are the
links.  Everything is done on Arrow columns, a batch of documents at a time: lists are
flattened, lengths added up within documents, and a hash join on document and end pairs
the two sides.

How often each pair of ids is linked is counted over the whole corpus, in batches first.
``with_pair_counts`` then tells how many links of a document join an id of b with the id
of a that it meets most often.

Defined results: texts that are null or empty, or that either tokenizer does not give
back byte for byte, have no tokens, groups or links; strings of special tokens are plain
text; all rows are kept, and so are all other columns, but for those with names that are
added.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from adpanel.llm.pieces import PieceModel, split_words
from adpanel.llm.words import WordArena, batches
from adpanel.session import stored_once

#: How byte-level vocabularies of this kind cut a text before they merge bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The counts of so many pairs are sent to every worker (17 bytes each); more are joined by a shuffle.
BROADCAST_PAIRS = 8_000_000
#: Characters aligned at a time, and words that a worker remembers: with two vocabularies loaded, its memory is short.
BATCH_CHARS, KNOWN_WORDS = 250_000, 150_000
#: Bytes of links that are looked up at a time.
BATCH_LINKS = 1_000_000


def byte_alphabet() -> dict[str, int]:
    """The characters that stand for the 256 bytes: printable ones for themselves, the
    others in order from U+0100."""
    own = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in own]
    return {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(others)}


class Aligner:
    """Both vocabularies and what is derived from them, made once per worker."""

    def __init__(self, definition: str, pieces: PieceModel):
        self.definition, self.pieces = definition, pieces

    def __getstate__(self):
        return {"definition": self.definition, "pieces": self.pieces}

    @cached_property
    def ranks(self) -> dict[bytes, int]:
        model, alphabet = json.loads(self.definition)["model"], byte_alphabet()
        merges = [pair if isinstance(pair, str) else " ".join(pair) for pair in model["merges"]]
        if any(model["vocab"][pair.replace(" ", "")] != 256 + i for i, pair in enumerate(merges)):
            raise ValueError("expected ids in the order of the merges")
        return {bytes(alphabet[c] for c in token): i for token, i in model["vocab"].items()}

    @cached_property
    def encoder(self):
        from tiktoken import Encoding

        return Encoding("bytes", pat_str=PATTERN, mergeable_ranks=self.ranks, special_tokens={})

    @cached_property
    def slow_encoder(self):
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.encode_special_tokens = True
        return tokenizer

    def _byte_ids(self, text: str) -> np.ndarray:
        try:
            return self.encoder.encode_to_numpy(" " + text, disallowed_special=())
        except ValueError:  # its pattern gives up on some millions of blanks in a row
            return np.array(self.slow_encoder.encode(" " + text, add_special_tokens=False).ids, np.uint32)

    @cached_property
    def tokens(self) -> tuple[pa.Array, pa.Array]:
        """The bytes of each id of a, and of b."""
        own, p = sorted(self.ranks, key=self.ranks.get), self.pieces
        offsets = np.append(p.surface_starts, len(p.surfaces)).astype(np.int32)
        return pa.array(own, pa.binary()), pa.Array.from_buffers(
            pa.binary(), p.n_pieces, [None, pa.py_buffer(offsets.tobytes()), pa.py_buffer(p.surfaces.tobytes())])

    @cached_property
    def labels(self) -> pa.Array:
        """Each id in decimal, followed by each separator."""
        return pa.array([f"{i}{end}" for i in range(max(map(len, self.tokens))) for end in (",", "|", ";", "")])

    @cached_property
    def arena(self) -> WordArena:
        return WordArena(self.pieces.encode_words, KNOWN_WORDS)

    @property
    def n_b(self) -> int:
        return self.pieces.n_pieces

    @cached_property
    def pair_type(self) -> str:
        """Pairs are written as a * n_b + b."""
        return "<u4" if len(self.tokens[0]) * self.n_b <= 1 << 32 else "<u8"

    def _encode(self, texts: list[str]) -> list[tuple[np.ndarray, np.ndarray]]:
        """Ids and number of ids of each text, for a and b."""
        a = [self._byte_ids(t) if t else [] for t in texts]
        sides = [(np.concatenate([np.empty(0, np.uint32), *a]).astype(np.int64), np.fromiter(map(len, a), np.int64, len(a))),
                 self.arena.lookup([split_words(t) for t in texts])]
        # Texts that a side does not give back lose their tokens on both.
        want, good = [(" " + t).encode() if t else b"" for t in texts], np.ones(len(texts), bool)
        for tokens, (ids, sizes) in zip(self.tokens, sides):
            said = tokens.take(pa.array(ids))
            data, ends = b"".join(said.to_pylist()) if said.offset else said.buffers()[2].to_pybytes(), np.append(0, np.cumsum(sizes))
            ends = np.append(0, np.cumsum(pc.binary_length(said).to_numpy(), dtype=np.int64))[ends].tolist()
            if data[: ends[-1]] != b"".join(want):
                good &= [data[s:e] == w for s, e, w in zip(ends, ends[1:], want)]
        return [(ids[np.repeat(good, sizes)], np.where(good, sizes, 0)) for ids, sizes in sides]

    @staticmethod
    def _ends(tokens: pa.Array, ids: np.ndarray, sizes: np.ndarray, name: str) -> pa.Table:
        """``name``, the id of each token, by ``key``: its document and where it ends there."""
        lists = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes)).astype(np.int32)), pa.array(ids))
        document, flat = pc.list_parent_indices(lists), lists.flatten()
        total = pc.cumulative_sum(pc.binary_length(tokens.take(flat)).cast(pa.int64()))
        before = pa.concat_arrays([pa.array([0], pa.int64()), total]).take(lists.offsets[:-1])
        key = pc.add(pc.shift_left(document.cast(pa.int64()), 32), pc.subtract(total, before.take(document)))
        return pa.table({"key": key, name: flat})

    def align(self, texts: list[str]) -> dict[str, pa.Array]:
        """The columns ``n_a``, ``n_b``, ``n_groups``, ``n_links``, ``groups`` and ``links`` of some texts."""
        (a, a_sizes), (b, b_sizes) = self._encode(texts)
        links = self._ends(self.tokens[0], a, a_sizes, "a").join(
            self._ends(self.tokens[1], b, b_sizes, "b"), "key", join_type="full outer", use_threads=False).sort_by("key").combine_chunks()
        ends_a, ends_b = (links[c].is_valid().to_numpy() for c in "ab")
        both = ends_a & ends_b
        document = links["key"].to_numpy() >> 32
        n_links, n_groups = (np.bincount(d, minlength=len(texts)) for d in (document, document[both]))
        pairs = (pc.fill_null_backward(links["a"]).to_numpy() * self.n_b + pc.fill_null_backward(links["b"]).to_numpy()).astype(self.pair_type)

        # Every group lists its tokens of a, then those of b.
        group = np.cumsum(both) - both
        of_a, of_b = group[ends_a], group[ends_b]
        in_a, in_b = np.bincount(of_a), np.bincount(of_b)
        label = np.empty(len(a) + len(b), np.int64)
        label[np.arange(len(a)) + (np.cumsum(in_b) - in_b)[of_a]] = a * 4 + np.diff(of_a, append=-1).astype(bool)
        last = np.diff(of_b, append=-1).astype(bool) * 2
        last[np.cumsum(b_sizes)[b_sizes > 0] - 1] = 3
        label[np.arange(len(b)) + np.cumsum(in_a)[of_b]] = b * 4 + last
        text = self.labels.take(pa.array(label))
        text_ends = np.append(0, np.cumsum(pc.binary_length(text).to_numpy(), dtype=np.int64))[np.append(0, np.cumsum(a_sizes + b_sizes))]
        return {
            "n_a": pa.array(a_sizes), "n_b": pa.array(b_sizes), "n_groups": pa.array(n_groups), "n_links": pa.array(n_links),
            "groups": _cut(pa.string(), text_ends, text.buffers()[2]),
            "links": _cut(pa.binary(), np.append(0, np.cumsum(n_links)) * pairs.itemsize, pa.py_buffer(pairs.tobytes())),
        }


def _cut(kind: pa.DataType, ends: np.ndarray, data: pa.Buffer | None) -> pa.Array:
    return pa.Array.from_buffers(kind, len(ends) - 1, [None, pa.py_buffer(ends.astype(np.int32).tobytes()), data or pa.py_buffer(b"")])


def align(docs: DataFrame, byte_path: str, piece_path: str, text_col: str = "text") -> DataFrame:
    """Add for each whole text the numbers of tokens ``n_a`` and ``n_b``, of groups
    ``n_groups`` and of links ``n_links``; ``groups``, written like ``a1,a2|b1;a3|b2,b3``;
    and ``links``, the linked pairs in order (a * size of b + b, little-endian)."""
    with open(byte_path, encoding="utf-8") as f:
        shared = docs.sparkSession.sparkContext.broadcast(Aligner(f.read(), PieceModel.load(piece_path)))
    added = T.StructType().add("n_a", "long").add("n_b", "long").add("n_groups", "long").add("n_links", "long").add("groups", "string").add("links", "binary")
    kept = [f for f in docs.schema if f.name not in added.names]
    schema = T.StructType(kept + added.fields)
    arrow, places, text_place = to_arrow_schema(schema), [docs.columns.index(f.name) for f in kept], docs.columns.index(text_col)

    def run(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            row = 0
            for texts in batches(batch.column(text_place).to_pylist(), BATCH_CHARS):
                found = shared.value.align(texts)
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(i)[row : row + len(texts)] for i in places), *(found[c] for c in added.names)], arrow.names)
                row += len(texts)

    return docs.mapInArrow(run, schema)


def _runs(links: pa.Array, size: int = BATCH_LINKS) -> Iterator[slice]:
    """Consecutive documents with about ``size`` bytes of links, so that working arrays stay
    small whatever a batch holds."""
    ends, row = np.cumsum(pc.binary_length(links).to_numpy(), dtype=np.int64), 0
    while row < len(ends):
        until = max(row + 1, int(np.searchsorted(ends, (ends[row - 1] if row else 0) + size, "right")))
        yield slice(row, until)
        row = until


def _pairs(links: pa.Array, kind: str) -> np.ndarray:
    return np.frombuffer(b"".join(links.to_pylist()), kind).astype(np.int64)


def with_pair_counts(aligned: DataFrame, byte_path: str, piece_path: str, broadcast_pairs: int = BROADCAST_PAIRS) -> DataFrame:
    """Replace ``links`` by ``count_sum``, the corpus-wide counts of a document's linked
    pairs added up, and ``n_best``, its links whose pair is the most frequent one of its
    id of b."""
    with open(byte_path, encoding="utf-8") as f:
        vocabularies = Aligner(f.read(), PieceModel.load(piece_path))
    kind, n_b, spark = vocabularies.pair_type, vocabularies.n_b, aligned.sparkSession

    stored = stored_once(aligned.withColumn("__row", F.monotonically_increasing_id()), "alignment")

    def count(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for links in (batch.column(0)[run] for batch in rows for run in _runs(batch.column(0), 8 * BATCH_LINKS)):
            counts = pa.table({"pair": _pairs(links, kind)}).group_by("pair", use_threads=False).aggregate([([], "count_all")])
            yield from counts.select(["pair", "count_all"]).rename_columns(["pair", "n"]).to_batches()

    counts = stored.select("links").mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
    counts = stored_once(counts.withColumn("b", F.col("pair") % n_b), "pair-counts")
    highest = counts.groupBy("b").agg(F.max("n").alias("highest"))
    counts = counts.join(highest, "b").select("pair", "n", (F.col("n") == F.col("highest")).alias("best"))
    others = [f for f in stored.schema if f.name not in ("links", "__row", "n_best", "count_sum")]
    if counts.count() > broadcast_pairs:
        def per_document(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in (batch.slice(run.start, run.stop - run.start) for batch in rows for run in _runs(batch.column(1))):
                sizes = pc.binary_length(batch.column(1)).to_numpy() // np.dtype(kind).itemsize
                table = pa.table({"__row": np.repeat(batch.column(0).to_numpy(), sizes), "pair": _pairs(batch.column(1), kind)})
                yield from table.group_by(["__row", "pair"], use_threads=False).aggregate([([], "count_all")]).select(["__row", "pair", "count_all"]).to_batches()

        own = stored.select("__row", "links").mapInArrow(per_document, "__row long, pair long, times long").join(counts, "pair")
        sums = own.groupBy("__row").agg(F.sum(F.when(F.col("best"), F.col("times"))).alias("n_best"), F.sum(F.col("times") * F.col("n")).alias("count_sum"))
        zero = F.lit(0).cast("long")
        return stored.select("__row", *(f.name for f in others)).join(sums, "__row", "left").select(
            *(f.name for f in others), F.coalesce("n_best", zero).alias("n_best"), F.coalesce("count_sum", zero).alias("count_sum"))

    table = counts.orderBy("pair").toArrow()
    known = spark.sparkContext.broadcast([table[c].to_numpy() for c in ("pair", "n", "best")])

    def sums(batches_in: Iterator[pa.Array]) -> Iterator[pa.Array]:
        pair, n, best = known.value
        for batch in batches_in:
            found = [[np.empty(0, np.int64)], [np.empty(0, np.int64)]]
            for links in (batch[run] for run in _runs(batch)):
                at = np.searchsorted(pair, _pairs(links, kind))
                ends = np.append(0, np.cumsum(pc.binary_length(links).to_numpy(), dtype=np.int64) // np.dtype(kind).itemsize)
                for column, values in zip(found, (best, n)):
                    column.append(np.diff(np.append(0, np.cumsum(values[at], dtype=np.int64))[ends]))
            yield pa.StructArray.from_arrays([pa.array(np.concatenate(column)) for column in found], ["n_best", "count_sum"])

    # Only links go to Python workers; the other columns stay where they are.
    sums.__annotations__ = {"batches_in": Iterator[pa.Array], "return": Iterator[pa.Array]}
    added = stored.withColumn("__sums", F.arrow_udf(sums, "n_best long, count_sum long")("links"))
    return added.select(*(f.name for f in others), "__sums.n_best", "__sums.count_sum")
