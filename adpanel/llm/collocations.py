"""Find phrases whose words occur together more often than chance, by dynamic itemset
counting.

The corpus is cut into shards that are scanned in turn, again and again.  Words count
from the first scan on.  A longer phrase starts to count as soon as both phrases that it
consists of, without its last and without its first word, have reached the threshold, in
the very next shard, and stops after one full cycle: then every shard has been seen once
and its count is exact.  Phrases of all lengths thus count side by side, and the scans
end when no phrase is left to count.

Tasks learn which phrases have reached the threshold from a table of fixed size, indexed
by a hash.  Two phrases may share a place in it; then longer phrases may start early and a
few more are counted, but no count changes: a phrase never starts before the phrases that
it consists of have started.

Defined results: words are what blanks and tabs separate, within pieces that punctuation
and line breaks end; A-Z counts as a-z; a null or empty text has no words; a null
language is ``und``; an empty corpus has no phrases.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import cached_property
from zlib import compress, crc32, decompress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adpanel.llm.words import batches
from adpanel.session import RunTable, new_run_dir, stored_once

#: Least occurrences and most words of a phrase, and phrases reported per language.
MIN_COUNT, MAX_WORDS, TOP = 100, 5, 2000
SHARDS = 3
SLOT_BITS = 24  # the table of reached phrases takes 16 MB
NEVER = 255
_PLAIN = bytes.maketrans(b"\t.,;:!?\x0b\x0c\r", b" " + b"\n" * 9)
_MIX = np.uint64(0x9E3779B97F4A7C15)
COUNTS = "lang string, phrase string, size int, since int, n long"


def to_block(texts: list[str]) -> tuple[bytes, bytes]:
    """The different words of some texts, one a line, and the place of each word of the
    texts among them; 0 is the break between two pieces or texts."""
    places = defaultdict()
    places.default_factory = places.__len__
    places[b"\n"] = 0
    words = "\n".join(texts).encode().lower().translate(_PLAIN).replace(b"\n", b" \n ").split(b" ")
    numbers = np.fromiter(map(places.__getitem__, words), np.int32, len(words))
    return b"\n".join(list(places)[1:]), numbers[numbers != places[b""]].tobytes()


def places(lang: str, phrases: list[str], shift: int) -> list[int]:
    """The place of each phrase in the table of reached ones, as ``Scanner`` finds it."""
    found, start, mix = [], crc32(lang.encode()), int(_MIX)
    for phrase in phrases:
        value = start
        for word in phrase.encode().split(b" "):
            value = (value + crc32(word)) * mix & 0xFFFFFFFFFFFFFFFF
        found.append(value >> shift)
    return found


class Scanner:
    """Counts the phrases that are due in one step of the scans.

    ``reached`` holds, for each hash, the step in which a phrase with this hash reached
    the threshold."""

    def __init__(self, reached: np.ndarray, step: int, shards: int, max_words: int):
        self.step, self.shards, self.max_words = step, shards, max_words
        self.shift = np.uint64(65 - len(reached).bit_length())
        self._packed = compress(reached.tobytes(), 1)  # it travels to every worker in every step

    @cached_property
    def reached(self) -> np.ndarray:
        return np.frombuffer(decompress(self._packed), np.uint8)

    def _since(self, slots: np.ndarray, since: np.ndarray) -> np.ndarray:
        """The step from which phrases count, by the places and steps of the shorter
        phrases that start at each word.  Another phrase may have filled a place before its
        own phrase counted at all, which must not date the longer phrase back."""
        reached = np.where(since < NEVER, np.maximum(self.reached[slots], since), NEVER)
        later = np.maximum(reached[:-1], reached[1:]).astype(np.int32)
        return later + (later < NEVER)

    @staticmethod
    def _distinct(numbers: np.ndarray, at: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        """One place of each different phrase of ``size`` words that starts at ``at``, and
        how often it occurs."""
        key = numbers[at].astype(np.int64)
        for word in range(1, size):
            if word > 1:
                key = np.unique(key, return_inverse=True)[1]
            key = key << 32 | numbers[at + word]
        _, first, counts = np.unique(key, return_index=True, return_counts=True)
        return at[first], counts

    def count(self, lang: str, words: bytes, numbers: bytes) -> Iterator[pa.RecordBatch]:
        """Rows of ``COUNTS`` for one block.  The empty phrase counts all words."""
        words, numbers = [b"\n", *words.split(b"\n")], np.frombuffer(numbers, np.int32)
        sums = np.fromiter(map(crc32, words), np.uint64, len(words))[numbers]
        hashes, since = (sums + np.uint64(crc32(lang.encode()))) * _MIX, np.where(numbers > 0, 0, NEVER)
        if self.step < self.shards:
            yield self._rows(lang, [b""], 0, np.zeros(1), np.array([np.count_nonzero(numbers)]))
        for size in range(1, self.max_words + 1):
            slots = (hashes >> self.shift).astype(np.int64)
            due = np.flatnonzero((since <= self.step) & (since > self.step - self.shards))
            if len(due):
                at, counts = self._distinct(numbers, due, size)
                columns = (map(words.__getitem__, numbers[at + word].tolist()) for word in range(size))
                yield self._rows(lang, list(map(b" ".join, zip(*columns))), size, since[at], counts)
            since = self._since(slots, since)
            if not (since < NEVER).any():
                return
            hashes = (hashes[:-1] + sums[size:]) * _MIX

    @staticmethod
    def _rows(lang, phrases, size, since, counts) -> pa.RecordBatch:
        n = len(phrases)
        return pa.RecordBatch.from_arrays([
            pa.array([lang] * n, pa.string()), pa.array(phrases, pa.binary()).cast(pa.string()), pa.array(np.full(n, size, np.int32)),
            pa.array(since.astype(np.int32)), pa.array(counts.astype(np.int64))], ["lang", "phrase", "size", "since", "n"])


def _blocks(docs: DataFrame, shards: int, text_col: str, lang_col: str) -> DataFrame:
    """All texts as blocks of numbered words, dealt to shards."""
    def run(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId()
        for batch in rows:
            for lang in batch.column(0).unique().to_pylist():
                own = batch.column(1).filter(pc.equal(batch.column(0), lang))
                for texts in batches(own.to_pylist()):
                    yield pa.RecordBatch.from_pylist([dict(zip(("lang", "words", "numbers", "shard"), (lang, *to_block(texts), shard % shards)))], schema)
                    shard += 1

    schema = pa.schema([("lang", pa.string()), ("words", pa.binary()), ("numbers", pa.binary()), ("shard", pa.int32())])
    texts = docs.select(F.coalesce(lang_col, F.lit("und")), text_col).where(F.length(text_col) > 0)
    return texts.mapInArrow(run, "lang string, words binary, numbers binary, shard int")


def _scan(blocks: DataFrame, scanner: Scanner) -> DataFrame:
    shared = blocks.sparkSession.sparkContext.broadcast(scanner)

    def run(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            for block in zip(*batch.columns):
                yield from shared.value.count(*(value.as_py() for value in block))

    return blocks.select("lang", "words", "numbers").mapInArrow(run, COUNTS)


def _reached_places(phrases: DataFrame, shift: int) -> DataFrame:
    """``slot`` and ``since`` of phrases.  Few phrases are frequent, so places are worked out
    for these rather than shuffled with all."""
    def run(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            for lang in batch.column(0).unique().to_pylist():
                own = batch.filter(pc.equal(batch.column(0), lang))
                slots = places(lang, own.column(1).to_pylist(), shift)
                yield pa.RecordBatch.from_arrays([pa.array(slots, pa.int32()), own.column(2)], ["slot", "since"])

    return phrases.select("lang", "phrase", "since").mapInArrow(run, "slot int, since int")


def phrase_counts(docs: DataFrame, min_count: int = MIN_COUNT, max_words: int = MAX_WORDS, shards: int = SHARDS,
                  text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """``lang``, ``phrase``, ``size`` in words and ``n`` for each phrase that occurs at
    least ``min_count`` times in texts of its language.  The empty phrase, of size 0,
    stands for all words."""
    spark = docs.sparkSession
    blocks, done = RunTable(_blocks(docs, shards, text_col, lang_col), "shards", partition_by="shard"), new_run_dir(spark, "phrases")
    reached, counting, step, last = np.full(1 << SLOT_BITS, NEVER, np.uint8), None, 0, -1
    while step < shards or step <= last + shards:
        scanner = Scanner(reached, step, shards, max_words)
        found = _scan(blocks.df.where(F.col("shard") == step % shards), scanner)
        if counting:
            found = found.unionByName(counting.df.where(F.col("since") > step - shards))
        keys = [F.col(c) for c in ("lang", "phrase", "size", "since")]
        counted = RunTable(found.groupBy(*keys).agg(F.sum("n").alias("n")), "phrase-counts")
        if counting:
            counting.discard()
        counting, frequent = counted, counted.df.where(F.col("n") >= min_count)
        frequent.where(F.col("since") == step - shards + 1).select("lang", "phrase", "size", "n").write.parquet(f"{done}/step={step}")
        # At most one number for each place of the table reaches the driver.
        found = _reached_places(frequent.where(F.col("size").between(1, max_words - 1)), int(scanner.shift))
        found = found.groupBy("slot").agg(F.max("since")).toArrow()
        slots, since = (column.to_numpy() for column in found.columns)
        reached[slots[reached[slots] == NEVER]] = step
        # The last step after which longer phrases start.
        step, last = step + 1, max(last, int(np.maximum(reached[slots], since).max(initial=-1)))
    counting.discard()
    blocks.discard()
    return spark.read.schema("lang string, phrase string, size int, n long").parquet(f"{done}/step=*")


def collocations(docs: DataFrame, top: int = TOP, min_count: int = MIN_COUNT, max_words: int = MAX_WORDS,
                 text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """The ``top`` phrases of each language by ``score``: how many thousand times more
    often a phrase occurs (``a``) than its two parts (``l`` and ``r`` times) would meet by
    chance among ``n`` words, at its weakest cut.  A phrase inside a longer one that
    occurs as often is left out."""
    counts = phrase_counts(docs, min_count, max_words, text_col=text_col, lang_col=lang_col)
    words = F.split("phrase", " ")
    phrases = counts.where("size > 1").withColumn("words", words)

    def part(start, length):
        return F.array_join(F.slice("words", start, length), " ")

    # What a longer phrase says as often: looking one word further is enough, as counts never rise with length.
    inner = phrases.where("size > 2").select("lang", "n", F.explode(F.array(
        part(F.lit(1), F.col("size") - 1), part(F.lit(2), F.col("size") - 1))).alias("phrase"))
    inner = inner.groupBy("lang", "phrase").agg(F.max("n").alias("longer"))
    cuts = phrases.select("lang", "phrase", F.col("n").alias("a"), F.explode(F.transform(
        F.sequence(F.lit(1), F.col("size") - 1),
        lambda k: F.struct(k.alias("k"), part(F.lit(1), k).alias("left"), part(k + 1, F.col("size") - k).alias("right")))).alias("cut"))
    single = counts.select("lang", F.col("phrase").alias("part"), "n")
    for side, count in (("left", "l"), ("right", "r")):
        cuts = cuts.withColumn("part", F.col(f"cut.{side}")).join(single.withColumnRenamed("n", count), ["lang", "part"]).drop("part")
    totals = stored_once(counts.where("size = 0").select("lang", "n"), "words-per-language")
    exact = {c: F.col(c).cast("decimal(38,0)") for c in "alrn"}
    scored = cuts.join(totals, "lang").select(
        "lang", "phrase", "a", "n", "l", "r", F.col("cut.k").alias("k"),
        F.call_function("div", exact["a"] * exact["n"] * F.lit(1000).cast("decimal(38,0)"), exact["l"] * exact["r"]).alias("score"))
    weakest = scored.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    kept = weakest.join(inner, ["lang", "phrase"], "left").where(F.coalesce(F.col("longer") < F.col("a"), F.lit(True)))
    kept = kept.select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
    # Each language is ranked in shares first, so that no task sees more than a few times ``top`` phrases of it.
    best = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    share = F.pmod(F.xxhash64("phrase"), F.lit(64))
    first = kept.withColumn("rank", F.row_number().over(Window.partitionBy("lang", share).orderBy(*best))).where(F.col("rank") <= top)
    ranked = first.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best)).cast("long"))
    return ranked.where(F.col("rank") <= top).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
