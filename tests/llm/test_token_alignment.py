"""Aligned tokens against the libraries and a plain walk over their byte ranges."""

import random
from collections import Counter

import pyarrow as pa
import pytest

from adpanel.llm import token_alignment

PATHS = "byte_bpe_50k.json", "piece_bpe_32k.model"


def _plain(texts, vocabulary):
    """Groups and links of each text, by the libraries' own tokens."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    bytes_, pieces = Tokenizer.from_file(vocabulary(PATHS[0])), SentencePieceProcessor(model_file=vocabulary(PATHS[1]))
    bytes_.encode_special_tokens = True
    alphabet, found = token_alignment.byte_alphabet(), []
    for text in texts:
        a = bytes_.encode(" " + (text or ""), add_special_tokens=False).ids if text else []
        b = pieces.encode(text) if text else []
        a = [(i, bytes(alphabet[c] for c in bytes_.id_to_token(i))) for i in a]
        b = [(i, bytes([int(p[3:5], 16)]) if pieces.is_byte(i) else p.replace("▁", " ").encode()) for i in b for p in [pieces.id_to_piece(i)]]
        if not b"".join(t for _, t in a) == b"".join(t for _, t in b) == (" " + (text or "")).encode():
            a = b = []
        spans = []
        for side in (a, b):
            at, own = 0, []
            for i, token in side:
                own.append((i, at, at + len(token)))
                at += len(token)
            spans.append(own)
        shared = sorted({e for _, _, e in spans[0]} & {e for _, _, e in spans[1]})
        groups = ["|".join(",".join(str(i) for i, s, e in own if start <= s and e <= end) for own in spans)
                  for start, end in zip([0, *shared], shared)]
        links = [(i, j) for i, s, e in spans[0] for j, t, f in spans[1] if s < f and t < e]
        found.append((len(a), len(b), len(groups), links, ";".join(groups)))
    return found


def _texts():
    """Made-up texts, some of which the piece model does not give back."""
    rng = random.Random(4)
    return [None, "", " ", "\n\n a", "a ▁ b", "<s>", "<|endoftext|> it's", "日本🙂é\0", "x" * 3000, " " * 500, "same", "same"] + [
        "".join(rng.choices(a, k=rng.randint(1, 70))) for a in ("hteing ", "abcdethin gs.,\n▁éñ日=-01") for _ in range(150)]


@pytest.mark.parametrize("broadcast_pairs", [10**6, 0])
def test_groups_links_and_counts_equal_a_plain_walk(spark, vocabulary, broadcast_pairs):
    texts, paths = _texts(), tuple(map(vocabulary, PATHS))
    docs = spark.createDataFrame([(i, t, "kept", 5) for i, t in enumerate(texts)], "id int, text string, groups string, n_best int").repartition(3)
    found = {r.id: r for r in token_alignment.with_pair_counts(token_alignment.align(docs, *paths), *paths, broadcast_pairs).collect()}
    want = _plain(texts, vocabulary)
    counts = Counter(link for *_, links, _ in want for link in links)
    best = {}
    for (_, b), n in counts.items():
        best[b] = max(best.get(b, 0), n)
    assert len(found) == len(texts)
    for i, (n_a, n_b, n_groups, links, groups) in enumerate(want):
        row = found[i]
        assert (row.text, row.n_a, row.n_b, row.n_groups, row.n_links, row.groups) == (texts[i], n_a, n_b, n_groups, len(links), groups)
        assert (row.n_best, row.count_sum) == (sum(counts[p] == best[p[1]] for p in links), sum(counts[p] for p in links))


def test_no_documents(spark, vocabulary):
    paths = tuple(map(vocabulary, PATHS))
    docs = spark.createDataFrame([], "text string")
    assert token_alignment.with_pair_counts(token_alignment.align(docs, *paths), *paths).collect() == []


def test_millions_of_blanks(vocabulary):
    with open(vocabulary(PATHS[0]), encoding="utf-8") as f:
        aligner = token_alignment.Aligner(f.read(), token_alignment.PieceModel.load(vocabulary(PATHS[1])))
    found = aligner.align([" " * 1_500_000 + "a"])
    assert found["n_a"][0].as_py() > 0 and found["n_groups"][0].as_py() > 0


def test_links_are_looked_up_in_runs():
    links = pa.array([b"x" * n for n in (4, 0, 40, 4, 4, 0, 4)])
    runs = [links[run].to_pylist() for run in token_alignment._runs(links, 8)]
    assert sum(runs, []) == links.to_pylist()
    assert all(len(run) == 1 or sum(map(len, run)) <= 8 for run in runs)
    assert not list(token_alignment._runs(links[:0]))
