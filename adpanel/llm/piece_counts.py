"""Count the SentencePiece tokens of texts without making their ids.

Each distinct word is merged with a heap of adjacent pairs and a linked list of
symbols: the best pair is popped, its two symbols become one, and the pairs with
the new neighbours are pushed.  The count is the number of initial symbols less
the number of merges.

Defined results: a null or empty text has no tokens; a character without a
piece counts as its UTF-8 bytes; rows and all other columns are kept.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpanel.llm.pieces import SPACE, split_words
from adpanel.llm.words import DEFAULT_LIMIT


def load_ranks(model_path: str) -> dict[str, int]:
    """Merge rank of each piece, 0 first; equal scores share a rank."""
    from sentencepiece import sentencepiece_model_pb2 as pb

    proto = pb.ModelProto()
    with open(model_path, "rb") as f:
        proto.ParseFromString(f.read())
    scores = {p.piece.replace(SPACE, " "): p.score for p in proto.pieces if p.type == p.NORMAL}
    order = {s: r for r, s in enumerate(sorted(set(scores.values()), reverse=True))}
    return {piece: order[s] for piece, s in scores.items()}


def count_word(word: str, ranks: dict[str, int]) -> int:
    """Tokens of one word by heap and linked list."""
    end = len(word)
    symbols = end + sum(len(c.encode()) - 1 for c in word if c not in ranks)
    if end < 2:
        return symbols
    # The symbol that starts at i ends at stop[i]; before[i] is where its left neighbour starts.
    stop, before = list(range(1, end + 1)), list(range(-1, end - 1))
    heap = [(r, i, i + 2) for i in range(end - 1) if (r := ranks.get(word[i : i + 2])) is not None]
    heapify(heap)
    middle = {}  # of pairs that are not two single characters: where the right symbol starts
    while heap:
        _, i, j = heappop(heap)
        m = middle.get((i, j), i + 1)
        if stop[i] != m or m >= end or stop[m] != j:
            continue  # one of the two symbols has been merged since
        symbols -= 1
        stop[i], stop[m] = j, -1
        if j < end:
            before[j] = i
            k = stop[j]
            if (r := ranks.get(word[i:k])) is not None:
                middle[i, k] = j
                heappush(heap, (r, i, k))
        if (h := before[i]) >= 0 and (r := ranks.get(word[h:j])) is not None:
            middle[h, j] = i
            heappush(heap, (r, h, j))
    return symbols


class _Counts(dict):
    def __init__(self, ranks: dict[str, int]):
        super().__init__()
        self.ranks = ranks

    def __missing__(self, word: str) -> int:
        if len(self) >= DEFAULT_LIMIT:
            self.clear()
        n = self[word] = count_word(word, self.ranks)
        return n


def count_tokens(docs: DataFrame, model_path: str, text_col: str = "text", count_col: str = "n_tokens") -> DataFrame:
    """Add ``count_col``, the number of tokens of each whole text."""
    # The counts of words stay with the broadcast object for all tasks of a worker.
    counts = docs.sparkSession.sparkContext.broadcast(_Counts(load_ranks(model_path)))

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        count = counts.value.__getitem__
        for texts in batches:
            n = [sum(map(count, split_words(t.as_py() or ""))) for t in texts]
            yield pa.array(np.array(n, np.int64))

    run.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return docs.withColumn(count_col, F.arrow_udf(run, "long")(F.col(text_col)))
