"""Phrase counts and scores against a plain count of every phrase."""

import random
import re
from collections import Counter

import pytest

from adpanel.llm import collocations


def _phrases(text, most=5):
    for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
        words = re.findall(r"[^\x20\x09]+", piece)
        for size in range(1, most + 1):
            yield from (tuple(words[i : i + size]) for i in range(len(words) - size + 1))


def _plain(rows, least, top):
    counts = {}
    for lang, text in rows:
        counts.setdefault(lang or "und", Counter()).update(_phrases(text))
    out = []
    for lang, f in counts.items():
        n, found = sum(c for p, c in f.items() if len(p) == 1), []
        frequent = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        for p, a in frequent.items():
            inside = any(len(q) > len(p) and b >= a and p in [q[i : i + len(p)] for i in range(len(q))] for q, b in frequent.items())
            score, _, l, r = min((1000 * a * n // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            if not inside:
                found.append((-score, -a, " ".join(p).encode(), l, r))
        out += [(lang, i + 1, p.decode(), -a, l, r, n, -s) for i, (s, a, p, l, r) in enumerate(sorted(found)[:top])]
    return sorted(out)


def _rows():
    """Made-up texts: set phrases among random words, some of which turn up late."""
    rng = random.Random(2)
    words = [f"w{i}" for i in range(30)] + ["É", "ab\0c", "日本"]
    phrases = ["of the same kind", "In The same", "a a a a a a", "one\ttwo  three, four", "x.y;z", "at once and for all time"]
    rows = []
    for i in range(900):
        text = " ".join(rng.choice(phrases if rng.random() < 0.3 else words) + rng.choice(["", "", "", ".", "\n", " !"]) for _ in range(rng.randint(0, 25)))
        rows.append((("en", "fr", None)[i % 7 % 3], text))
    return rows + [("en", None), ("en", ""), ("de", "alone"), ("en", " \t.\n")]


@pytest.mark.parametrize("least, top", [(9, 2000), (40, 7)])
def test_collocations_equal_a_plain_count(spark, least, top):
    rows = _rows()
    docs = spark.createDataFrame([(*r, "kept", 1) for r in rows], "lang string, text string, phrase string, n int").repartition(5)
    want = _plain(rows, least, top)
    assert len(want) > 10
    assert sorted(map(tuple, collocations.collocations(docs, top, least).collect())) == want


def test_counts_do_not_change_when_phrases_share_places(spark, monkeypatch):
    monkeypatch.setattr(collocations, "SLOT_BITS", 4)
    rows = _rows()[:300]
    docs = spark.createDataFrame(rows, "lang string, text string")
    want = Counter((lang or "und", " ".join(p)) for lang, text in rows for p in _phrases(text))
    found = {(r.lang, r.phrase): r.n for r in collocations.phrase_counts(docs, 12, shards=2).where("size > 0").collect()}
    assert found == {p: n for p, n in want.items() if n >= 12}


def test_late_phrases_count_in_full_when_early_ones_hold_their_places(spark, monkeypatch):
    monkeypatch.setattr(collocations, "SLOT_BITS", 10)
    early, late = [f"early{i}" for i in range(400)], [f"a{i} b{i} c{i} d{i}" for i in range(60)]
    shard = [("en", text) for text in early * 30 + late * 12]
    docs = spark.createDataFrame(spark.sparkContext.parallelize(shard * 3, 3), "lang string, text string")
    found = {r.phrase: r.n for r in collocations.phrase_counts(docs, 30).where("size > 1").collect()}
    assert found == {" ".join(p): 36 for text in late for p in _phrases(text) if len(p) > 1}


def test_no_documents(spark):
    assert collocations.collocations(spark.createDataFrame([], "lang string, text string")).collect() == []
