"""Score toxicity with class-conditional Kneser-Ney models.

Two models predict each character of a word from the six before it: one from toxic
documents, one from ordinary ones.  Both discount their own counts and leave the
freed weight to the same backoff model, which is built from the continuation counts
of both classes together.  Where a class has nothing of its own to say, the two
agree, so rare but harmless words hardly matter, while a rare toxic expression is
recognised by the parts it shares with others.

Log-likelihoods are compared per character, over the whole text and for its most
telling words; a small logistic regression turns these figures into a probability.  It
is fitted on documents that the counts it sees do not include (two folds).

The models count every labelled document, and the backoff model every document.
Spark aggregates hold these counts; what a task needs to score a text is one number for
each counted run of seven characters and one for each of their contexts.  Only the
regression, which has a few weights, is fitted on a sample of ``SAMPLE_PER_CLASS``
documents of either class.

Defined results: null and empty texts get the score of a text without evidence; with
labels of one class only, or none, every score is that class's share (0.5 without any).
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import cached_property, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adpanel.llm.labels import fit_logistic, known_labels, labelled_sample
from adpanel.llm.words import WordArena, batches
from adpanel.session import stored_once

SAMPLE_PER_CLASS = 20_000
#: Labels that are broadcast at most; with more, the texts are shuffled to them.
BROADCAST_LABELS = 2_000_000
#: Characters of distinct words that a task gathers before it hands on their counts.
GATHERED_CHARS = 2_000_000
ORDER = 7  # characters of an n-gram
BITS = 9  # per character in a packed n-gram; characters above U+01FF share codes
DISCOUNT = 0.75
_CLEAN = str.maketrans({c: " " for c in ".,;:!?\"'()[]{}<>|*#$%&=+-_/\\~^`0123456789"})
N_EVIDENCE = 7
_SCALE = 1000  # log ratios are cached as integers


def split(text: str) -> list[str]:
    """Words in lower case without punctuation and digits."""
    return text.lower().translate(_CLEAN).split()


def grams(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Packed n-grams that end at each character of ``word`` and at its end, and
    their number for each word.  The word is preceded by blanks."""
    pad = " " * (ORDER - 1)
    sizes = np.fromiter(map(len, words), np.int64, len(words)) + 1
    text = pad.join(["", *(w + " " for w in words)])
    points = np.frombuffer(text.encode("utf-32-le"), "<u4").astype(np.int64) & ((1 << BITS) - 1)
    packed = np.zeros(max(len(points) - ORDER + 1, 0), np.int64)
    for k in range(ORDER):
        packed = packed << BITS | points[k : k + len(packed)]
    width = sizes + ORDER - 1
    starts = np.cumsum(width) - width
    within = np.arange(len(packed)) - np.repeat(starts, width)[: len(packed)]
    return packed[within < np.repeat(sizes, width)[: len(packed)]], sizes


class ClassModels:
    """Log of the toxic over the ordinary probability of a character after six others:
    by n-gram, and by context for n-grams that neither class has.  There both models
    follow the shared one, which cancels out."""

    def __init__(self, grams: tuple[np.ndarray, np.ndarray], contexts: tuple[np.ndarray, np.ndarray]):
        self.grams, self.contexts = grams, contexts  # sorted keys and their values

    @cached_property
    def arena(self) -> WordArena:
        """Results per word, kept for all tasks of a worker."""
        return WordArena(self.encode)

    def log_ratio(self, packed: np.ndarray) -> np.ndarray:
        """Log ratio of each last character; 0 after a context that neither class knows."""
        distinct, inverse = np.unique(packed, return_inverse=True)
        ratio = np.zeros(len(distinct))
        for (keys, values), wanted in ((self.contexts, distinct >> BITS), (self.grams, distinct)):
            at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
            ratio = np.where(keys[at] == wanted, values[at], ratio)
        return ratio[inverse]

    def encode(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Log ratio and characters of each word."""
        packed, sizes = grams(words)
        ratio = np.add.reduceat(self.log_ratio(packed), np.cumsum(sizes) - sizes)
        return np.column_stack([np.rint(ratio * _SCALE).astype(np.int64), sizes]).ravel(), np.full(len(words), 2)


def evidence(arena: WordArena, texts: list[str]) -> np.ndarray:
    """What speaks for each text being toxic: the log ratio per character, the
    strongest word and the mean of the five strongest, and how far words exceed
    chance (in relation to the number of words), with that number."""
    values, sizes = arena.lookup([split(t) for t in texts])
    words, ends = values.reshape(-1, 2), np.cumsum(sizes // 2)
    ratio, out = words[:, 0] / _SCALE, np.zeros((len(texts), N_EVIDENCE))
    for row, start, end in zip(out, ends - sizes // 2, ends):
        n = end - start
        if n:
            own, chars = ratio[start:end], words[start:end, 1]
            notable = own[own > 2] - 2
            row[:] = (own.sum() / chars.sum(), (own / np.sqrt(chars)).max(), np.partition(own, -min(5, n))[-min(5, n):].sum() / 5,
                      notable.sum() / np.sqrt(n), np.log1p(notable.sum()), np.maximum(notable - 1, 0).sum() / n * 10, np.log(n))
    return out


class ToxicityModel:
    """Class models with the regression that turns evidence into a score."""

    def __init__(self, models: ClassModels | None, weights=None, intercept: float = 0.0, constant: float | None = None):
        self.models, self.weights, self.intercept, self.constant = models, weights, intercept, constant

    def score(self, arena: WordArena, texts: list[str]) -> np.ndarray:
        if self.constant is not None:
            return np.full(len(texts), self.constant)
        return 1 / (1 + np.exp(-np.clip(evidence(arena, texts) @ self.weights + self.intercept, -30, 30)))


def _count(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The n-grams of all texts, with their counts in each of the four labelled parts."""
    words: list[Counter[str]] = [Counter() for _ in range(5)]  # the last one is for texts without a label

    def counted() -> pa.RecordBatch:
        distinct = list(dict.fromkeys(w for own in words for w in own))
        packed, sizes = grams(distinct)
        keys, inverse = np.unique(packed, return_inverse=True)
        n = [np.bincount(inverse, np.repeat(np.fromiter((own[w] for w in distinct), np.int64, len(distinct)), sizes), len(keys)) for own in words[:4]]
        for own in words:
            own.clear()
        return pa.RecordBatch.from_arrays([pa.array(keys), *(pa.array(x.astype(np.int64)) for x in n)], ["gram", "n0", "n1", "n2", "n3"])

    for batch in rows:
        parts, at = batch.column(1).to_pylist(), 0
        for texts in batches(batch.column(0).to_pylist()):
            for text, part in zip(texts, parts[at : at + len(texts)]):
                words[part].update(split(text))
            at += len(texts)
            if sum(len(w) for own in words for w in own) > GATHERED_CHARS:
                yield counted()
    if any(words):
        yield counted()


def _shared(counts: DataFrame) -> DataFrame:
    """``suffix``, an n-gram without its first character, and its probability ``shared``
    in the backoff model: in how many different contexts a shorter n-gram continues one."""
    levels, longer = [], counts
    for order in range(ORDER - 1, 0, -1):
        longer = stored_once(longer.groupBy(F.col("gram").bitwiseAND((1 << BITS * order) - 1).alias("gram")).agg(F.count("*").alias("n")), "continuations")
        levels.append(longer)
    found = None
    for order, level in enumerate(reversed(levels), 1):
        # A context has one row for each character after it, so these windows are small.
        context = Window.partitionBy(F.shiftright("gram", BITS))
        level = level.select("gram", "n", F.sum("n").over(context).alias("total"), F.count("*").over(context).alias("kinds"))
        if found is None:
            level = level.withColumn("shared", F.lit(1 / 256))
        else:
            level = level.withColumn("suffix", F.col("gram").bitwiseAND((1 << BITS * (order - 1)) - 1)).join(found, "suffix")
        found = level.select(F.col("gram").alias("suffix"), ((F.col("n") - DISCOUNT + DISCOUNT * F.col("kinds") * F.col("shared")) / F.col("total")).alias("shared"))
    return found


#: Ordinary and toxic counts of the models: one for each fold, from the other's documents, and the final one.
_COUNTS = [(["n1"], ["n3"]), (["n0"], ["n2"]), (["n0", "n1"], ["n2", "n3"])]


def _class_models(counts: DataFrame) -> list[ClassModels]:
    """The models of ``_COUNTS`` from a table of n-grams and their counts."""
    own = counts.where("n0 + n1 + n2 + n3 > 0")
    sides = {f"{side}{k}": reduce(lambda a, b: a + b, map(F.col, columns)) for k, pair in enumerate(_COUNTS) for side, columns in zip("ot", pair)}
    contexts = own.groupBy(F.shiftright("gram", BITS).alias("context")).agg(
        *(F.sum(n).alias(f"total_{s}") for s, n in sides.items()), *(F.count_if(n > 0).alias(f"kinds_{s}") for s, n in sides.items()))
    contexts = stored_once(contexts, "contexts")

    def ratio(k: int, seen: bool):
        # One more observation of the shared model keeps contexts seen once from counting as certain.
        def p(s):
            rest = DISCOUNT * F.col(f"kinds_{s}") + 1
            return (F.greatest(sides[s] - DISCOUNT, F.lit(0.0)) + rest * F.col("shared") if seen else rest) / (F.col(f"total_{s}") + 1)

        return F.log(p(f"t{k}") / p(f"o{k}")).cast("float").alias(f"r{k}")

    def collected(df: DataFrame) -> list[tuple[np.ndarray, np.ndarray]]:
        table = df.toArrow()
        keys = table.column(0).to_numpy()
        order = np.argsort(keys)
        keys = keys[order]
        return [(keys, table.column(k + 1).to_numpy()[order]) for k in range(len(_COUNTS))]

    known = own.withColumn("context", F.shiftright("gram", BITS)).join(contexts, "context")
    known = known.withColumn("suffix", F.col("gram").bitwiseAND((1 << BITS * (ORDER - 1)) - 1)).join(_shared(counts), "suffix")
    by_gram = collected(known.select("gram", *(ratio(k, True) for k in range(len(_COUNTS)))))
    by_context = collected(contexts.select("context", *(ratio(k, False) for k in range(len(_COUNTS)))))
    return [ClassModels(*both) for both in zip(by_gram, by_context)]


def fit(docs: DataFrame, labels: DataFrame, label_col: str = "toxic", id_col: str = "doc_id", text_col: str = "text",
        per_class: int = SAMPLE_PER_CLASS) -> ToxicityModel:
    """Learn from the documents that ``labels`` marks 1 (toxic) or 0; ``per_class`` bounds
    the sample for the regression."""
    known = known_labels(labels, label_col, id_col)
    known = F.broadcast(known) if known.count() <= BROADCAST_LABELS else known
    # Equal texts fall into one fold, so that no copy is judged by counts of its own text.
    fold = F.pmod(F.xxhash64("text"), F.lit(2)).cast("int")
    parts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(known, F.col("id") == F.col("labelled_id"), "left")
    parts = parts.select("text", F.coalesce(2 * F.col("label").cast("int") + fold, F.lit(4)).alias("part"))
    counts = parts.mapInArrow(_count, "gram long, n0 long, n1 long, n2 long, n3 long")
    counts = stored_once(counts.groupBy("gram").agg(*(F.sum(f"n{g}").alias(f"n{g}") for g in range(4))), "toxicity-counts")
    ordinary, toxic = counts.agg(F.sum(F.col("n0") + F.col("n1")), F.sum(F.col("n2") + F.col("n3"))).first()
    if not ordinary or not toxic:
        return ToxicityModel(None, constant=float(bool(toxic)) if ordinary or toxic else 0.5)
    *by_fold, final = _class_models(counts)
    # Documents of one fold are judged by the counts of the other.
    folds = docs.sparkSession.sparkContext.broadcast(by_fold)
    sample = labelled_sample(docs, labels, label_col, per_class, id_col, text_col).select("text", F.col("label").cast("int"), fold.alias("fold"))

    def judge(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arenas = [m.arena for m in folds.value]
        for batch in rows:
            fold, texts = batch.column(2).to_numpy(), batch.column(0).to_pylist()
            for f in (0, 1):
                own = np.flatnonzero(fold == f)
                x = evidence(arenas[f], [texts[i] or "" for i in own])
                yield pa.RecordBatch.from_arrays([batch.column(1).take(pa.array(own)), pa.FixedSizeListArray.from_arrays(x.ravel(), N_EVIDENCE).cast(pa.list_(pa.float64()))], ["label", "x"])

    judged = sample.mapInArrow(judge, "label int, x array<double>").toArrow()
    found = judged["x"].combine_chunks().flatten().to_numpy().reshape(-1, N_EVIDENCE)
    weights, intercept = fit_logistic(found, judged["label"].to_numpy().astype(float))
    return ToxicityModel(final, weights, intercept)


def with_score(docs: DataFrame, model: ToxicityModel, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """Add ``score_col``, the probability that the whole text is toxic."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches_in: Iterator[pa.Array]) -> Iterator[pa.Array]:
        arena = shared.value.models.arena if shared.value.models else None
        for texts in batches_in:
            parts = [shared.value.score(arena, t) for t in batches(texts.to_pylist())]
            yield pa.array(np.concatenate([np.empty(0), *parts]))

    run.__annotations__ = {"batches_in": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return docs.withColumn(score_col, F.arrow_udf(run, "double")(F.col(text_col)))
