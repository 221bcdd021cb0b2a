"""Find lines that many documents repeat and keep each of them in one document only.

Every long enough line is known by a hash.  The hashes are dealt to ranges and sorted
by hash, then by document (largest id first) and place, so that each task streams its
range once: the first document it meets for a hash keeps the line, the others lose it.
A range may end between two documents of one hash, so a line that a third of the
corpus repeats spreads over many tasks; only what lies at the ends of the ranges is
settled afterwards, at most four rows for each range and document version.

The result is a compressed bitmap of kept lines for each document; texts are cut by it
where they lie.

Defined results: a null or empty text is one empty line, and null stays null; rows with equal ids (or none)
count as one document, and each row loses lines by its own text; repeated lines within
one document stay or go together; a document without repeated lines has no bitmap; rows
and all other columns are kept.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from hashlib import blake2b
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from adpanel.session import stored_once

#: Lines of fewer characters are never dropped, nor lines in fewer documents.
MIN_CHARS, MIN_DOCS = 20, 3
BLANKS = b" \t\n\x0b\x0c\r"
_HASH_BYTES = 16  # enough that no two different lines of any corpus share one
# Most bytes of bitmaps that are broadcast, and about what a row takes besides its bitmap.
MAX_BITMAPS, _ROW_BYTES = 64_000_000, 100


def line_places(text: bytes, min_chars: int = MIN_CHARS) -> dict[bytes, list[int]]:
    """Hash of each long enough line and the places where it stands.  Blanks at
    either end and the case of A-Z do not count."""
    found: dict[bytes, list[int]] = {}
    for place, line in enumerate(text.split(b"\n")):
        key = line.strip(BLANKS).lower()
        if len(key) >= min_chars and (key.isascii() or len(key.decode()) >= min_chars):
            found.setdefault(blake2b(key, digest_size=_HASH_BYTES).digest(), []).append(place)
    return found


def _version(text_col: str) -> Column:
    """Tells apart the texts of rows with equal ids."""
    return F.xxhash64(F.coalesce(F.col(text_col), F.lit("")))


def _lines(docs: DataFrame, id_col: str, text_col: str, min_chars: int) -> DataFrame:
    """One row for each different line of every document."""
    schema = T.StructType([
        T.StructField("hash", T.BinaryType()), T.StructField("id", docs.schema[id_col].dataType),
        T.StructField("version", T.LongType()), T.StructField("places", T.ArrayType(T.IntegerType()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes, rows, places = [], [], []
            for row, text in enumerate(batch.column(2).cast(pa.binary())):
                found = line_places(text.as_py() or b"", min_chars)
                hashes += found
                places += found.values()
                rows += [row] * len(found)
            rows = pa.array(rows, pa.int64())
            yield pa.RecordBatch.from_arrays([
                pa.array(hashes, pa.binary()), batch.column(0).take(rows), batch.column(1).take(rows),
                pa.array(places, pa.list_(pa.int32()))], schema.names)

    return docs.select(id_col, _version(text_col), text_col).mapInArrow(run, schema)


def stream_range(rows, min_docs: int):
    """Go through the sorted rows ``(hash, id, ...)`` of one range and yield
    ``(row, rank, docs)`` for each row that loses its line for sure (``rank`` is None),
    or that the other ranges must settle: those of the first and last hash, with the
    document's ``rank`` and the number of ``docs`` in this range.

    Rows wait only until their hash has reached ``min_docs`` documents."""
    waiting, hash_, doc, docs, first = [], None, None, 0, True
    for row in rows:
        if row[0] != hash_ or not docs:
            if docs and first:
                yield from ((*w, docs) for w in waiting)
                first = False
            waiting, hash_, doc, docs = [], row[0], row[1], 1
        elif row[1] != doc:
            doc, docs = row[1], docs + 1
            if docs == min_docs:  # all documents after the first are now sure to lose the line
                yield from ((w, None, docs) for w, rank in waiting if rank)
                waiting = [w for w in waiting if not w[1]]
        if docs == 1 or docs < min_docs:
            waiting.append((row, docs - 1))
        else:
            yield row, None, docs
    yield from ((*w, docs) for w in waiting)


def _dropped(lines: DataFrame, min_docs: int) -> DataFrame:
    """``id``, ``version`` and ``places`` of the lines that a document loses."""
    schema = T.StructType([
        *lines.schema.fields, T.StructField("rank", T.IntegerType()), T.StructField("docs", T.LongType()),
        T.StructField("range", T.IntegerType())])
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        found = ((*row, rank, docs, part) for row, rank, docs in stream_range(rows, min_docs))
        while some := list(islice(found, 10_000)):
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*some), arrow)], schema=arrow)

    # Equal ids stay in one range, so that each range counts its own documents.
    by_document = [F.col("hash"), F.col("id").desc_nulls_last()]
    ranged = lines.repartitionByRange(*by_document).sortWithinPartitions(*by_document, "version")
    found = stored_once(ranged.mapInArrow(run, schema), "repeated-lines")
    # At the ends of the ranges, the documents of all ranges that share a hash count together.
    open_ = found.where(F.col("rank").isNotNull())
    ranges = open_.groupBy("hash", "range").agg(F.max("docs").alias("docs"))
    shared = ranges.groupBy("hash").agg(F.sum("docs").alias("all_docs"), F.min("range").alias("first_range"))
    late = open_.drop("docs").join(shared, "hash").where(
        (F.col("all_docs") >= min_docs) & ((F.col("rank") > 0) | (F.col("range") > F.col("first_range"))))
    return found.where(F.col("rank").isNull()).select("id", "version", "places").union(late.select("id", "version", "places"))


def pack_places(dropped: list[int]) -> bytes:
    """Compressed bitmap with a zero for each dropped line.  Lines past its end stay."""
    bits = np.ones(max(dropped) // 8 * 8 + 8, bool)
    bits[dropped] = False
    return zlib.compress(np.packbits(bits).tobytes())


def cut(text: str, keep: bytes) -> str:
    """The lines of a text that its bitmap keeps."""
    bits = np.unpackbits(np.frombuffer(zlib.decompress(keep), np.uint8))
    return "\n".join(line for place, line in enumerate(text.split("\n")) if place >= len(bits) or bits[place])


def keep_bitmaps(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 min_chars: int = MIN_CHARS, min_docs: int = MIN_DOCS) -> DataFrame:
    """``id``, ``version`` (a hash of the text), ``n_dropped`` and ``keep``, the compressed
    bitmap of kept lines, for each document that loses a line: those of at least
    ``min_chars`` characters that at least ``min_docs`` documents share stay only in the
    document with the largest id."""
    lines = stored_once(_lines(docs, id_col, text_col, min_chars), "lines")

    def pack(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for places in batches:
            yield pa.array(map(pack_places, places.to_pylist()), pa.binary())

    pack.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    places = F.array_distinct(F.flatten(F.collect_list("places"))).alias("places")
    dropped = _dropped(lines, min_docs).groupBy("id", "version").agg(places)
    return dropped.select("id", "version", F.size("places").cast("long").alias("n_dropped"),
                          F.arrow_udf(pack, "binary")("places").alias("keep"))


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        min_chars: int = MIN_CHARS, min_docs: int = MIN_DOCS, max_bitmaps: int = MAX_BITMAPS) -> DataFrame:
    """Cut every text by its bitmap and add ``n_lines``, the number of lines before, and
    ``n_dropped``.  Columns that have one of these names are replaced.

    Bitmaps of up to ``max_bitmaps`` bytes are sent to the texts, which then stay where
    they are; with more, both are shuffled once."""
    stored = stored_once(keep_bitmaps(docs, id_col, text_col, min_chars, min_docs), "keep-bitmaps")
    bitmaps = stored.select(
        F.col("id").alias("__id"), F.col("version").alias("__version"), F.col("n_dropped").alias("__dropped"), F.col("keep").alias("__keep"))
    size = stored.agg(F.sum(F.length("keep") + _ROW_BYTES)).first()[0] or 0
    bitmaps = F.broadcast(bitmaps) if size <= max_bitmaps else bitmaps

    def apply(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, bitmaps in batches:
            yield pa.array([t.as_py() if not k.is_valid else cut(t.as_py() or "", k.as_py()) for t, k in zip(texts, bitmaps)], pa.string())

    apply.__annotations__ = {"batches": Iterator[tuple[pa.Array, pa.Array]], "return": Iterator[pa.Array]}
    own = F.col(id_col).eqNullSafe(F.col("__id")) & (_version(text_col) == F.col("__version"))
    text = F.coalesce(F.col(text_col), F.lit(""))
    n_lines = F.char_length(text) - F.char_length(F.replace(text, F.lit("\n"))) + 1
    return docs.join(bitmaps, own, "left").withColumns({
        "n_lines": n_lines.cast("long"), "n_dropped": F.coalesce("__dropped", F.lit(0).cast("long")),
        text_col: F.arrow_udf(apply, "string")(text_col, "__keep"),
    }).drop("__id", "__version", "__dropped", "__keep")
