"""Piece ids, counts and token files against the libraries and as round trips."""

import random

import numpy as np
import pytest

from adpanel.llm import piece_counts, pieces, token_files
from adpanel.llm.words import WordArena

MODEL, WORDS = "piece_bpe_32k.model", "word_bpe_49k.json"


def _texts():
    rng = random.Random(3)
    return ["", " ", "\n", "▁ a", "a\0b  c", "日本🙂", "<s></s><0x0A>", "=" * 99, "thing" * 200, " " * 20_001 + "a",
            "".join(rng.choices("thenig=", k=5000)), "é日" * 900] + [
        "".join(rng.choices(a, k=rng.randint(1, 60))) for a in ("hteing ", "abcdethin gs.,\n▁éñ日=-01") for _ in range(2000)]


def test_ids_counts_and_decoding_equal_the_library(vocabulary):
    from sentencepiece import SentencePieceProcessor

    library, texts = SentencePieceProcessor(model_file=vocabulary(MODEL)), _texts()
    model, ranks = pieces.PieceModel.load(vocabulary(MODEL)), piece_counts.load_ranks(vocabulary(MODEL))
    ids, sizes = WordArena(model.encode_words).lookup([pieces.split_words(t) for t in texts])
    ends = np.cumsum(sizes)
    want = library.encode(texts)
    assert [ids[e - n : e].tolist() for e, n in zip(ends, sizes)] == want
    assert model.decode(ids, sizes) == library.decode(want)
    assert [sum(piece_counts.count_word(w, ranks) for w in pieces.split_words(t)) for t in texts] == [len(w) for w in want]


def test_odd_rows_keep_their_columns(odd_docs, vocabulary):
    out = pieces.decode(pieces.encode(odd_docs, vocabulary(MODEL)), vocabulary(MODEL))
    out = piece_counts.count_tokens(out, vocabulary(MODEL))
    for row in out.collect():
        assert (row.decoded, len(row.ids), row.score) == (row.text or "", row.n_tokens, "kept")


def test_codes_are_short_enough_and_complete():
    counts = np.array([1 << min(i, 40) for i in range(60)])
    lengths = token_files.code_lengths(counts, 8)
    assert lengths.max() <= 8 and (0.5**lengths).sum() == 1
    assert token_files.code_lengths(np.array([5])).tolist() == [1]


@pytest.mark.parametrize("n", [1, 511, 512, 513, 5000])
def test_stream_round_trip(n):
    ids = np.random.default_rng(n).geometric(0.02, n).astype(np.int64)
    distinct, counts = np.unique(ids, return_counts=True)
    book = token_files.Codebook(distinct, token_files.code_lengths(counts))
    assert (book.decode(*book.encode(ids), n) == ids).all()


def test_files_hold_every_document_in_order(spark, odd_docs, vocabulary, scratch):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(vocabulary(WORDS))
    docs = odd_docs.where("doc_id is not null")
    token_files.write(docs, f"{scratch}/files", vocabulary(WORDS))
    start, rows = 0, {r.doc_id: r for r in token_files.read(spark, f"{scratch}/files").collect()}
    for doc in docs.orderBy("doc_id").collect():
        want = library.encode(doc.text or "", add_special_tokens=False).ids + [1]
        row = rows[doc.doc_id]
        assert (row.start, row.n_tokens, np.frombuffer(row.tokens, "<u4").tolist()) == (start, len(want), want)
        start += len(want)
    token_files.write(docs.limit(0), f"{scratch}/none", vocabulary(WORDS))
    assert token_files.read(spark, f"{scratch}/none").count() == 0
