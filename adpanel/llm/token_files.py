"""Store the token ids of a corpus as Huffman-coded blocks and read them back.

Ids are counted over the whole corpus, and each gets a canonical Huffman code of
limited length: frequent ids take few bits.  Documents lie in ascending order of
their id.  Blocks of consecutive documents are coded on their own and note the bit
offset of every ``CHECKPOINT``-th id, so any block can be read alone and all
stretches between checkpoints are decoded side by side, one table look-up per id.

The files are a folder with two Parquet tables, written by Spark's committer:
``codes`` (``id``, ``length`` in bits) and ``blocks`` (first position ``start`` in
the corpus; ``ids`` and ``n_tokens`` of its documents; ``checkpoints`` and the bit
stream ``payload``, most significant bit first in 32-bit little-endian words).

Defined results: a null or empty text holds the end id alone; documents with equal
ids keep their own rows, null ids come first; an empty corpus gives empty tables.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from adpanel.llm.words import WordArena, batches, ranges
from adpanel.session import new_run_dir

MAX_BITS = 16
CHECKPOINT = 512  # ids between noted bit offsets
BLOCK_TOKENS = 1_000_000
_PUNCTUATION = ".,;:!?*#$%&|"


class WordTokenizer:
    """A tokenizer whose tokens never span blanks, applied to distinct words."""

    def __init__(self, definition: str):
        self.definition = definition

    # Made on first use, so that a broadcast tokenizer travels as its definition
    # and serves all tasks of a worker.
    @cached_property
    def tokenizer(self):
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        return Tokenizer.from_str(self.definition)

    @cached_property
    def ends(self) -> np.ndarray:
        """Whether each id ends a word."""
        vocab = self.tokenizer.get_vocab(with_added_tokens=True)
        ends = np.zeros(max(vocab.values()) + 1, bool)
        ends[[i for token, i in vocab.items() if token.endswith("</w>")]] = True
        return ends

    @cached_property
    def arena(self) -> WordArena:
        return WordArena(self._encode)

    @cached_property
    def stems(self) -> WordArena:
        return WordArena(self._encode_stems)

    @cached_property
    def others(self) -> WordArena:
        return WordArena(self._encode_others, limit=100_000)

    @staticmethod
    def split(text: str) -> list[str]:
        """Words between blanks, in lower case where that is sure to agree with
        the tokenizer's own."""
        if _is_latin(text) and "<|" not in text:
            text = text.lower()
        return text.replace("\n", " ").split(" ")

    def _ids(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _encode_stems(self, stems: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of words of Latin letters: each is one unit that ends with an
        end-of-word token, so many can be encoded as one text."""
        joined = self._ids([" ".join(stems[i : i + 100]) for i in range(0, len(stems), 100)])
        ids = np.array([i for part in joined for i in part], np.int64)
        ends = np.flatnonzero(self.ends[ids]) + 1
        if len(ends) != len(stems):
            raise ValueError("the tokenizer does not mark the end of every word")
        return ids, np.diff(ends, prepend=0)

    def _encode_others(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids = self._ids(texts)
        return np.array([i for part in ids for i in part], np.int64), np.fromiter(map(len, ids), np.int64, len(ids))

    def _encode(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        # A run of punctuation after a stem is a unit of its own; any other word is encoded by itself.
        stems = [word.rstrip(_PUNCTUATION) for word in words]
        stems = [stem if stem.isalpha() and (stem.isascii() or _is_latin(stem)) else "" for stem in stems]
        others = [word[len(stem):] for word, stem in zip(words, stems)]
        sizes, parts, offset = np.zeros((len(words), 2), np.int64), [], 0
        starts = np.zeros_like(sizes)
        for k, (arena, own) in enumerate(((self.stems, stems), (self.others, others))):
            there = np.flatnonzero(np.fromiter(map(len, own), np.int64, len(own)))
            values, lengths = arena.each(filter(None, own), len(there))
            sizes[there, k], starts[there, k] = lengths, offset + np.cumsum(lengths) - lengths
            parts.append(values)
            offset += len(values)
        return np.concatenate(parts)[ranges(starts.ravel(), sizes.ravel())], sizes.sum(axis=1)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, concatenated, and the number of ids of each."""
        return self.arena.lookup([self.split(t) for t in texts])


def _is_latin(text: str) -> bool:
    try:
        text.encode("latin-1")
        return True
    except UnicodeEncodeError:
        return False


def code_lengths(counts: np.ndarray, max_bits: int = MAX_BITS) -> np.ndarray:
    """Lengths of an optimal prefix code with at most ``max_bits`` bits for the
    given positive counts (package-merge)."""
    n = len(counts)
    if n < 2:
        return np.ones(n, np.int64)
    if n > 1 << max_bits:
        raise ValueError(f"{n} ids need codes of more than {max_bits} bits")
    order = np.argsort(counts, kind="stable")
    weights = counts[order].astype(np.float64)
    packages, leaf_levels = np.empty(0), []
    for _ in range(max_bits):
        merged = np.concatenate([weights, packages])
        by_weight = np.argsort(merged, kind="stable")
        leaf_levels.append(by_weight < n)
        merged = merged[by_weight]
        even = len(merged) // 2 * 2
        packages = merged[0:even:2] + merged[1:even:2]
    lengths, taken = np.zeros(n, np.int64), 2 * n - 2
    for leaves in reversed(leaf_levels):
        own = int(leaves[:taken].sum())
        lengths[order[:own]] += 1
        taken = 2 * (taken - own)
    return lengths


class Codebook:
    """Canonical codes: shorter first, then by id."""

    def __init__(self, ids: np.ndarray, lengths: np.ndarray):
        order = np.lexsort((ids, lengths))
        ids, lengths = ids[order].astype(np.int64), lengths[order].astype(np.int64)
        self.bits = int(lengths.max(initial=1))
        steps = 1 << (self.bits - lengths)
        first = np.cumsum(steps) - steps
        size = int(ids.max(initial=0)) + 1
        self.code, self.length = np.zeros(size, np.uint64), np.zeros(size, np.int64)
        self.code[ids] = first >> (self.bits - lengths)
        self.length[ids] = lengths
        self.table = np.zeros(1 << self.bits, np.int64)  # next bits -> id << 8 | length
        self.table[: int(steps.sum())] = np.repeat(ids << 8 | lengths, steps)

    def encode(self, ids: np.ndarray) -> tuple[bytes, np.ndarray]:
        """The bit stream of the ids and the bit offsets of its checkpoints."""
        length = self.length[ids]
        offset = np.cumsum(length) - length
        at = offset >> 5
        window = self.code[ids] << (64 - (offset & 31) - length).astype(np.uint64)
        words = int((offset[-1] + length[-1] + 31) >> 5) + 2
        # Codes do not overlap, so sums of their 32-bit halves set each bit once.
        stream = np.bincount(at, (window >> np.uint64(32)).astype(np.float64), words)
        stream += np.bincount(at + 1, (window & np.uint64(0xFFFFFFFF)).astype(np.float64), words)
        return stream.astype("<u4").tobytes(), offset[::CHECKPOINT]

    def decode(self, payload: bytes, checkpoints: np.ndarray, n: int) -> np.ndarray:
        """The ``n`` ids of a bit stream, all stretches side by side."""
        words = np.frombuffer(payload, "<u4").astype(np.uint64)
        windows = words[:-1] << np.uint64(32) | words[1:]
        at, out = checkpoints.astype(np.int64), np.empty((CHECKPOINT, len(checkpoints)), np.int64)
        last, mask = len(windows) - 1, np.uint64((1 << self.bits) - 1)
        for step in out:
            # The last stretch may run past its end; what it reads there is cut off below.
            shift = (64 - self.bits - (at & 31)).astype(np.uint64)
            step[:] = self.table[windows[np.minimum(at >> 5, last)] >> shift & mask]
            at += step & 255
        return (out.T.ravel()[:n] >> 8)


def _tokenized(docs: DataFrame, tokenizer_path: str, id_col: str, text_col: str, end_id: int) -> DataFrame:
    """Ids of every text in ascending order of documents, stored: ``part`` and
    ``start`` in it give the place of each document.  One row of each part holds the
    ``counts`` of all its ids."""
    spark = docs.sparkSession
    with open(tokenizer_path, encoding="utf-8") as f:
        shared = spark.sparkContext.broadcast(WordTokenizer(f.read()))
    schema = T.StructType([
        T.StructField("part", T.IntegerType()), T.StructField("start", T.LongType()),
        T.StructField("id", docs.schema[id_col].dataType), T.StructField("n_tokens", T.IntegerType()),
        T.StructField("tokens", T.BinaryType()),
        T.StructField("counts", T.ArrayType(T.StructType().add("id", T.IntegerType()).add("count", T.LongType())))])
    counts_type = to_arrow_schema(schema).field("counts").type

    def run(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, total = None, np.zeros(len(shared.value.ends), np.int64)
        for columns, ids in encoded(rows):
            if held:
                yield pa.RecordBatch.from_arrays([*held, pa.nulls(len(held[0]), counts_type)], schema.names)
            held, total = columns, total + np.bincount(ids, minlength=len(total))
        if held:
            ids = np.flatnonzero(total)
            counts = [list(map(dict, ([("id", i), ("count", n)] for i, n in zip(ids.tolist(), total[ids].tolist()))))]
            yield pa.RecordBatch.from_arrays([*held, pa.array(counts + [None] * (len(held[0]) - 1), counts_type)], schema.names)

    def encoded(rows: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[pa.Array], np.ndarray]]:
        tokenizer, part, start = shared.value, TaskContext.get().partitionId(), 0
        for batch in rows:
            row = 0
            for texts in batches(batch.column(1).to_pylist()):
                ids, sizes = tokenizer.encode(texts)
                ends = np.cumsum(sizes)
                ids = np.insert(ids, ends, end_id).astype("<u4")
                sizes, ends = sizes + 1, np.cumsum(sizes + 1)
                # Ids below 65,536 take two bytes on disk here.
                small = ids.astype("<u2") if len(tokenizer.ends) <= 1 << 16 else ids
                width = small.itemsize
                tokens = pa.Array.from_buffers(pa.binary(), len(texts), [
                    None, pa.py_buffer(np.append(0, ends * width).astype(np.int32).tobytes()), pa.py_buffer(small.tobytes())])
                yield [pa.array(np.full(len(texts), part, np.int32)), pa.array(start + ends - sizes),
                       batch.column(0)[row : row + len(texts)], pa.array(sizes.astype(np.int32)), tokens], ids
                start, row = start + int(ends[-1]), row + len(texts)

    path = new_run_dir(spark, "tokens")
    ordered = docs.select(id_col, text_col).repartitionByRange(F.col(id_col)).sortWithinPartitions(id_col)
    ordered.mapInArrow(run, schema).write.option("compression", "zstd").parquet(path)
    return spark.read.schema(schema).parquet(path)


def _ids_of(tokens: pa.Array, sizes: np.ndarray) -> np.ndarray:
    """All ids of a column of token bytes."""
    data = b"".join(tokens.to_pylist())
    return np.frombuffer(data, "<u2" if len(data) == 2 * sizes.sum() else "<u4").astype(np.int64)


def write(docs: DataFrame, path: str, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text", end_id: int = 1) -> None:
    """Tokenize every whole text, append ``end_id`` and write the coded blocks to
    the new folder ``path``."""
    spark = docs.sparkSession
    stored = _tokenized(docs, tokenizer_path, id_col, text_col, end_id)

    def add_up(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in rows:
            ids, n = (c.to_numpy() for c in batch.column(0).flatten().flatten())
            total = np.pad(total, (0, max(0, int(ids.max(initial=-1)) + 1 - len(total))))
            np.add.at(total, ids, n)
        ids = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(total[ids])], ["id", "count"])

    # One row per id of the vocabulary and one per part reach the driver.
    counts = stored.where("counts is not null").select("counts").mapInArrow(add_up, "id long, count long").groupBy("id").agg(F.sum("count").alias("count")).toPandas()
    ids, lengths = counts["id"].to_numpy(np.int64), code_lengths(counts["count"].to_numpy(np.int64))
    parts = stored.groupBy("part").agg(F.sum("n_tokens").alias("n")).orderBy("part").collect()
    starts, at = {}, 0
    for part in parts:
        starts[part["part"]] = at
        at += part["n"]
    book = spark.sparkContext.broadcast((ids, lengths, starts))
    spark.createDataFrame([(int(i), int(n)) for i, n in zip(ids, lengths)], "id long, length int").coalesce(1).write.parquet(f"{path}/codes")

    schema = T.StructType([
        T.StructField("start", T.LongType()), T.StructField("ids", T.ArrayType(docs.schema[id_col].dataType)),
        T.StructField("n_tokens", T.ArrayType(T.IntegerType())), T.StructField("checkpoints", T.BinaryType()),
        T.StructField("payload", T.BinaryType())])

    def encode(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = Codebook(*book.value[:2])
        for batch in rows:
            part, start, sizes = (batch.column(i).to_numpy() for i in (0, 1, 3))
            ends, row = np.cumsum(sizes, dtype=np.int64), 0
            while row < len(sizes):  # a block ends with its part, or when it is full
                full = int(np.searchsorted(ends, ends[row] - sizes[row] + BLOCK_TOKENS))
                until = max(row + 1, min(full, int(np.searchsorted(part[row:], part[row], side="right")) + row))
                own = slice(row, until)
                payload, checkpoints = codes.encode(_ids_of(batch.column(4)[own], sizes[own]))
                yield pa.RecordBatch.from_arrays([
                    pa.array([book.value[2][int(part[row])] + int(start[row])], pa.int64()),
                    pa.ListArray.from_arrays([0, until - row], batch.column(2)[own]),
                    pa.array([sizes[own]], pa.list_(pa.int32())),
                    pa.array([checkpoints.astype("<i8").tobytes()], pa.binary()), pa.array([payload], pa.binary())], schema.names)
                row = until

    stored.drop("counts").mapInArrow(encode, schema).write.option("compression", "none").parquet(f"{path}/blocks")


def read(spark: SparkSession, path: str, id_col: str = "doc_id") -> DataFrame:
    """The documents of written files: ``id_col``, ``start`` (ids of all documents
    before it), ``n_tokens`` and ``tokens`` (little-endian unsigned 32-bit ids)."""
    codes = spark.read.parquet(f"{path}/codes").toPandas()
    book = spark.sparkContext.broadcast((codes["id"].to_numpy(np.int64), codes["length"].to_numpy(np.int64)))
    blocks = spark.read.parquet(f"{path}/blocks")
    schema = T.StructType([
        T.StructField(id_col, blocks.schema["ids"].dataType.elementType), T.StructField("start", T.LongType()),
        T.StructField("n_tokens", T.LongType()), T.StructField("tokens", T.BinaryType())])

    def decode(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = Codebook(*book.value)
        for batch in rows:
            for i in range(batch.num_rows):
                start, ids, sizes, checkpoints, payload = (batch.column(k)[i] for k in range(5))
                sizes = sizes.values.to_numpy().astype(np.int64)
                ends = np.cumsum(sizes)
                tokens = codes.decode(payload.as_py(), np.frombuffer(checkpoints.as_py(), "<i8"), int(ends[-1])).astype("<u4")
                data = pa.Array.from_buffers(pa.binary(), len(sizes), [
                    None, pa.py_buffer(np.append(0, ends * 4).astype(np.int32).tobytes()), pa.py_buffer(tokens.tobytes())])
                yield pa.RecordBatch.from_arrays(
                    [ids.values, pa.array(start.as_py() + ends - sizes), pa.array(sizes), data], schema.names)

    return blocks.select("start", "ids", "n_tokens", "checkpoints", "payload").mapInArrow(decode, schema)
