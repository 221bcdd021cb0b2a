"""Find benchmark passages in a corpus with a distributed positional index.

The index is split by documents: each block holds whole documents and, for every
term, the sorted word positions at which it occurs.  Blocks are built without a
shuffle and stored as Parquet in the shared folder, so a lost executor costs only
its own blocks.  A search takes the terms of a phrase from the rarest on: the
positions of the rarest term, shifted by its offset in the phrase, are the
candidates, and each further term keeps those it stands beside.  What is left after
all terms lie within ``slop`` words is a proximity match; where each stands at its
exact offset, it is a phrase match.

Defined results: words are runs of digits, letters and non-ASCII characters, with
A-Z in lower case.  Null and empty texts have no words and match nothing.  Rows with
repeated or null ids are indexed one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adpanel.llm.words import _Index, batches, ranges
from adpanel.session import new_run_dir

WINDOW = 10  # words of a test item that must occur in a row
SLOP = 15  # words around the rarest term that a proximity match may span
#: Test words that one search pass broadcasts (about 100 bytes each); more words take more passes.
PASS_WORDS = 1_000_000

_WORD_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32 for c in range(256))


def words(text: str | None) -> list[bytes]:
    """The words of a text as UTF-8."""
    return (text or "").encode().translate(_WORD_BYTES).split()


def build_index(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Index every whole text; returns the stored index, one row per block.

    Columns: ``block``; ``ids`` and ``n_words`` of its documents; ``terms``;
    ``starts``, where the positions of each term begin; ``positions``, counted
    through the whole block (the last two as little-endian integers)."""
    schema = T.StructType([
        T.StructField("block", T.LongType()),
        T.StructField("ids", T.ArrayType(docs.schema[id_col].dataType)),
        T.StructField("n_words", T.ArrayType(T.IntegerType())),
        T.StructField("terms", T.ArrayType(T.BinaryType())),
        T.StructField("starts", T.BinaryType()),
        T.StructField("positions", T.BinaryType()),
    ])

    def run(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        for batch in rows:
            ids, row = batch.column(0), 0
            for texts in batches(batch.column(1).to_pylist()):
                index = _Index()
                parts = [np.fromiter(map(index.__getitem__, w), np.int32, len(w)) for w in map(words, texts)]
                terms = np.concatenate(parts)
                columns = [
                    pa.array([block], pa.int64()),
                    pa.ListArray.from_arrays([0, len(texts)], ids[row : row + len(texts)]),
                    pa.array([[len(p) for p in parts]], pa.list_(pa.int32())),
                    pa.array([list(index)], pa.list_(pa.binary())),
                    pa.array([np.cumsum(np.bincount(terms, minlength=len(index)), dtype="<i4").tobytes()], pa.binary()),
                    pa.array([np.argsort(terms, kind="stable").astype("<i4").tobytes()], pa.binary()),
                ]
                yield pa.RecordBatch.from_arrays(columns, schema.names)
                block, row = block + 1, row + len(texts)

    path = new_run_dir(docs.sparkSession, "phrase-index")
    blocks = docs.select(id_col, text_col).mapInArrow(run, schema)
    blocks.write.option("compression", "zstd").parquet(path)
    return docs.sparkSession.read.schema(schema).parquet(path)


def _passes(items: DataFrame, id_col: str, text_col: str) -> Iterator[list[tuple]]:
    """The test items with their words, in parts of about ``PASS_WORDS``."""
    part, size = [], 0
    for row in items.select(id_col, text_col).toLocalIterator():
        own = words(row[1])
        if own:
            part.append((row[0], own))
            size += len(own)
        if size >= PASS_WORDS:
            yield part
            part, size = [], 0
    if part:
        yield part


class _Phrases:
    """All windows of the test items of one pass, in flat arrays."""

    def __init__(self, part: list[tuple], window: int):
        index = _Index()
        terms = [np.fromiter(map(index.__getitem__, w), np.int64, len(w)) for _, w in part]
        self.terms, self.items = list(index), [item for item, _ in part]
        rows, owner = [], []
        for i, t in enumerate(terms):
            n = min(window, len(t))
            own = np.lib.stride_tricks.sliding_window_view(t, n)
            rows.append(np.pad(own, ((0, 0), (0, window - n)), constant_values=-1))
            owner.append(np.full(len(own), i))
        self.windows, first = np.unique(np.column_stack([np.concatenate(owner), np.concatenate(rows)]), axis=0, return_index=True)
        self.owner, self.windows = self.windows[:, 0], self.windows[:, 1:]

    def search(self, terms: pa.Array, ends: np.ndarray, positions: np.ndarray, doc_ends: np.ndarray, slop: int):
        """(window, start, anchor, exact) of every occurrence in one block; ``start``
        and ``anchor``, the place of the rarest term, are word positions.  All terms
        lie in the document of the anchor."""
        at = pc.index_in(pa.array(self.terms, pa.binary()), value_set=terms).fill_null(-1).to_numpy()
        starts = np.where(at > 0, ends[at - 1], 0)
        counts = np.where(at >= 0, ends[at] - starts, 0)
        # Only postings of test terms are read; a sorted key finds a term at a position.
        own = positions[ranges(starts, counts)].astype(np.int64)
        keys = np.repeat(np.arange(len(at)), counts) << 32 | own
        first = np.cumsum(counts) - counts

        frequency = np.where(self.windows >= 0, counts[self.windows], np.iinfo(np.int64).max)
        alive = np.flatnonzero(frequency.min(axis=1) > 0)
        by_rarity = np.argsort(frequency[alive], axis=1, kind="stable")
        windows = self.windows[alive]
        rarest = windows[np.arange(len(alive)), by_rarity[:, 0]]
        row = np.repeat(np.arange(len(alive)), counts[rarest])
        anchor = own[ranges(first[rarest], counts[rarest])]
        slot = np.searchsorted(doc_ends, anchor, side="right")
        low = np.maximum(anchor - slop, np.concatenate([[0], doc_ends])[slot])
        high = np.minimum(anchor + slop, doc_ends[slot] - 1)
        for k in range(1, windows.shape[1]):  # within slop words of the rarest term
            term = windows[row, by_rarity[row, k]]
            near = np.searchsorted(keys, np.where(term >= 0, term << 32 | low, 0))
            found = keys[np.minimum(near, len(keys) - 1)] <= (term << 32 | high)
            keep = (term < 0) | found & (near < len(keys))
            row, anchor, low, high = row[keep], anchor[keep], low[keep], high[keep]
        start = anchor - by_rarity[row, 0]
        exact = start >= 0
        for k in range(windows.shape[1]):
            term = windows[row, k]
            key = term << 32 | np.maximum(start + k, 0)
            there = keys[np.minimum(np.searchsorted(keys, key), len(keys) - 1)] == key if len(keys) else exact
            exact &= (term < 0) | there
        return alive[row], start, anchor, exact


def find_matches(index: DataFrame, items: DataFrame, id_col: str = "item_id", text_col: str = "text",
                 window: int = WINDOW, slop: int = SLOP) -> DataFrame:
    """Where windows of the items occur: one row per indexed document, item and
    run of overlapping windows.

    Columns: ``block`` and ``slot`` of the document, ``item``, ``exact``, and
    ``start`` and ``end`` in words (null for proximity matches, which are listed
    once per document and item)."""
    spark = index.sparkSession
    schema = T.StructType([
        T.StructField("block", T.LongType()),
        T.StructField("slot", T.IntegerType()),
        T.StructField("item", items.schema[id_col].dataType),
        T.StructField("exact", T.BooleanType()),
        T.StructField("start", T.IntegerType()),
        T.StructField("end", T.IntegerType()),
    ])

    def searcher(phrases):
        def run(blocks: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in blocks:
                for i in range(batch.num_rows):
                    block, n_words, terms, starts, positions = (batch.column(k)[i] for k in range(5))
                    found = _in_block(phrases.value, n_words.values.to_numpy(), terms.values,
                                      np.frombuffer(starts.as_py(), "<i4").astype(np.int64),
                                      np.frombuffer(positions.as_py(), "<i4"), window, slop)
                    if found:
                        slot, owner, exact, start, end = found
                        item = pa.array([phrases.value.items[o] for o in owner], pa.int64() if isinstance(schema["item"].dataType, T.LongType) else None)
                        columns = [pa.array(np.full(len(slot), block.as_py())), pa.array(slot, pa.int32()), item, pa.array(exact),
                                   pa.array(start, pa.int32(), mask=~exact), pa.array(end, pa.int32(), mask=~exact)]
                        yield pa.RecordBatch.from_arrays(columns, schema.names)

        return run

    found = spark.createDataFrame([], schema)
    for n, part in enumerate(_passes(items, id_col, text_col)):
        phrases = spark.sparkContext.broadcast(_Phrases(part, window))
        own = index.select("block", "n_words", "terms", "starts", "positions").mapInArrow(searcher(phrases), schema)
        found = found.union(own) if n else own
    return found


def _in_block(phrases: _Phrases, n_words, terms, ends, positions, window, slop):
    if not len(positions):
        return None
    doc_ends = np.cumsum(n_words, dtype=np.int64)
    row, start, anchor, exact = phrases.search(terms, ends, positions, doc_ends, slop)
    size = (phrases.windows >= 0).sum(axis=1)[row]
    slot = np.searchsorted(doc_ends, anchor, side="right")
    doc_start = doc_ends[slot] - n_words[slot]
    exact &= (start >= doc_start) & (start + size <= doc_ends[slot])
    owner = phrases.owner[row]
    # Overlapping windows of one item in one document become one run.
    s, o, a = slot[exact], owner[exact], start[exact] - doc_start[exact]
    b = a + size[exact]
    order = np.lexsort((a, o, s))
    s, o, a, b = s[order], o[order], a[order], b[order]
    new = np.ones(len(s), bool)
    new[1:] = (s[1:] != s[:-1]) | (o[1:] != o[:-1]) | (a[1:] > b[:-1])
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(s)) - 1 if len(s) else first
    near = np.unique(np.column_stack([slot[~exact], owner[~exact]]), axis=0)
    none = np.zeros(len(near), np.int64)
    return (np.concatenate([s[first], near[:, 0]]), np.concatenate([o[first], near[:, 1]]),
            np.concatenate([np.ones(len(first), bool), np.zeros(len(near), bool)]),
            np.concatenate([a[first], none]), np.concatenate([b[last], none]))


def contamination(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  item_id_col: str = "item_id", item_text_col: str = "text",
                  window: int = WINDOW, slop: int = SLOP) -> DataFrame:
    """One row per document: its id, ``n_words``, ``spans`` (merged runs of words
    that belong to a test item), ``items`` that occur in it, and ``near_items``
    whose words only stand close together."""
    index = build_index(docs, id_col, text_col)
    found = find_matches(index, items, item_id_col, item_text_col, window, slop)
    runs = F.array_sort(F.collect_list(F.when(F.col("exact"), F.struct("start", "end"))))
    merged = F.aggregate(
        "runs", F.array().cast("array<struct<start:int,end:int>>"),
        lambda done, run: F.when(
            (F.size(done) > 0) & (run["start"] <= F.element_at(done, -1)["end"]),
            F.concat(F.slice(done, 1, F.size(done) - 1), F.array(F.struct(
                F.element_at(done, -1)["start"].alias("start"),
                F.greatest(F.element_at(done, -1)["end"], run["end"]).alias("end")))),
        ).otherwise(F.concat(done, F.array(run))))
    by_doc = (
        found.groupBy("block", "slot")
        .agg(runs.alias("runs"), F.collect_set(F.when(F.col("exact"), F.col("item"))).alias("items"),
             F.collect_set(F.when(~F.col("exact"), F.col("item"))).alias("near"))
        .select("block", "slot", merged.alias("spans"), "items", F.array_except("near", "items").alias("near_items")))
    rows = index.select("block", F.posexplode(F.arrays_zip("ids", "n_words")).alias("slot", "doc"))
    rows = rows.select("block", "slot", F.col("doc.ids").alias(id_col), F.col("doc.n_words").cast("long").alias("n_words"))
    return rows.join(by_doc, ["block", "slot"], "left").select(
        id_col, "n_words", *(F.coalesce(c, F.array().cast(by_doc.schema[c].dataType)).alias(c) for c in ("spans", "items", "near_items")))


def drop_contaminated(docs: DataFrame, items: DataFrame, text_col: str = "text") -> DataFrame:
    """The documents without any window of any item; columns are kept.

    Texts are matched by their digest, so that missing or repeated ids neither
    save nor condemn a document."""
    key = F.sha2(F.coalesce(F.col(text_col), F.lit("")), 256)
    texts = docs.select(key.alias("key"), F.col(text_col).alias("text"))
    found = contamination(texts, items, "key", "text").where(F.size("items") > 0).select(F.col("key").alias("found_key")).distinct()
    return docs.join(found, key == F.col("found_key"), "left_anti")
