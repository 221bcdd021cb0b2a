"""Phrase search, near duplicates and classifiers."""

import random

import pytest
from pyspark.sql import functions as F

from adpanel.llm import jaccard_join, phrase_index, quality, toxicity

RNG = random.Random(11)
VOCABULARY = ["".join(RNG.choices("abcdefgh", k=5)) for _ in range(3000)]


def _prose(n):
    return RNG.choices(VOCABULARY, k=n)


def test_phrases_at_their_positions(spark, odd_docs):
    item, short = _prose(14), _prose(3)
    texts = [_prose(50) + item + _prose(5), _prose(20) + item[2:12], item[:9] + _prose(30), short, _prose(4) + item[:6] + ["x"] + item[6:], []]
    docs = spark.createDataFrame([(i, " ".join(t).upper()) for i, t in enumerate(texts)], "doc_id long, text string")
    items = spark.createDataFrame([(1, " ".join(item)), (2, " ".join(short)), (3, None)], "item_id long, text string")
    got = {r.doc_id: (r.n_words, [tuple(s) for s in r.spans], r["items"], r.near_items) for r in phrase_index.contamination(docs, items).collect()}
    assert got == {0: (69, [(50, 64)], [1], []), 1: (30, [(20, 30)], [1], []), 2: (39, [], [], []), 3: (3, [(0, 3)], [2], []),
                   4: (19, [], [], [1]), 5: (0, [], [], [])}
    assert sorted(r.doc_id for r in phrase_index.drop_contaminated(docs, items).collect()) == [2, 4, 5]
    assert phrase_index.contamination(odd_docs, items).count() == odd_docs.count()
    assert phrase_index.contamination(docs, items.limit(0)).where(F.size("spans") > 0).count() == 0


def test_phrases_equal_brute_force(spark):
    few = VOCABULARY[:4]
    texts = [RNG.choices(few, k=RNG.randint(0, 60)) for _ in range(120)]
    wanted = [RNG.choices(few, k=RNG.randint(0, 9)) for _ in range(12)] + [texts[0][:7], texts[-1][-3:]]

    def occurrences(text, item, window=5):
        n = min(window, len(item))
        windows = {tuple(item[i : i + n]) for i in range(len(item) - n + 1)} if n else set()
        return {p for i in range(len(text) - n + 1) if tuple(text[i : i + n]) in windows for p in range(i, i + n)}

    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string").coalesce(2)
    items = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(wanted)], "item_id long, text string")
    for r in phrase_index.contamination(docs, items, window=5).collect():
        hits = [occurrences(texts[r.doc_id], item) for item in wanted]
        assert {p for s in r.spans for p in range(s.start, s.end)} == set().union(*hits)
        assert sorted(r["items"]) == [i for i, h in enumerate(hits) if h]


def test_close_words_lie_in_one_document(spark):
    item = _prose(10)
    texts = [_prose(20) + item[:5], item[5:] + _prose(20), item[5:] + item[:5]]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string").coalesce(1)
    items = spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")
    assert {r.doc_id: r.near_items for r in phrase_index.contamination(docs, items).collect()} == {0: [], 1: [], 2: [1]}


@pytest.mark.parametrize("width,share,region", [(3, 90, 8_000_000), (5, 80, 8_000_000), (3, 90, 2000)])
def test_components_equal_brute_force(spark, width, share, region):
    texts = [_prose(n) for n in (1, 2, 3, 40, 200, 900)]
    for base in list(texts):
        for changes in (0, 1, 1, 2, 5, 12, 25):
            copy = list(base)
            for _ in range(changes):
                copy[RNG.randrange(len(copy))] = RNG.choice(VOCABULARY)
            texts.append(copy)
    sets = [{tuple(t[i : i + width]) for i in range(max(len(t) - width + 1, 1))} for t in texts]
    label = list(range(len(sets)))
    for i in range(len(sets)):
        for j in range(i):
            if 100 * len(sets[i] & sets[j]) >= share * len(sets[i] | sets[j]) and label[i] != label[j]:
                low, high = sorted((label[i], label[j]))
                label = [low if x == high else x for x in label]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    got = jaccard_join.near_duplicates(docs, width=width, share=share, region_shingles=region).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {i: (len(s), label[i]) for i, s in enumerate(sets)}


def test_near_duplicates_of_odd_rows(odd_docs):
    rows = {r.doc_id: r.component_id for r in jaccard_join.near_duplicates(odd_docs).collect()}
    assert rows == {None: None, **{i: i for i in range(1, 10)}, 10: 9}
    assert jaccard_join.keep_one(odd_docs).count() == odd_docs.count() - 1
    assert jaccard_join.near_duplicates(odd_docs.limit(0)).count() == 0


def _near_copies():
    words = _prose(300)
    return " ".join(words), " ".join(words[:-1] + ["other"])


def test_repeated_row_with_a_near_neighbour(spark):
    text, near = _near_copies()
    docs = spark.createDataFrame([(1, text), (1, text), (2, near)], "doc_id long, text string")
    for region in (8_000_000, 200):
        assert [r.component_id for r in jaccard_join.near_duplicates(docs, region_shingles=region).collect()] == [1, 1, 1]


def test_one_row_of_each_component_stays(spark):
    (text, near), other, unnamed = _near_copies(), " ".join(_prose(50)), " ".join(_prose(50))
    rows = [(5, near), (5, other), (1, text), (1, text), (None, unnamed), (None, unnamed), (None, text)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    kept = sorted(((r.doc_id, r.text) for r in jaccard_join.keep_one(docs).collect()), key=str)
    assert kept == sorted([(5, other), (1, text), (None, unnamed)], key=str)


def test_classifiers_on_held_out_documents(spark, odd_docs):
    # Made-up insults and junk stand in for toxic and poor documents.
    rows = []
    for i in range(600):
        words = _prose(RNG.randint(20, 200))
        toxic, poor = i % 4 == 0, i % 5 == 0
        if toxic:
            for _ in range(4):
                words[RNG.randrange(len(words))] = "zork" + RNG.choice(["", "ing", "ed", "ish"])
        if poor:
            words = [w.upper() + "!!" for w in words]
        rows.append((i, " ".join(words), int(toxic), int(not poor)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int, quality int")
    known = docs.where("doc_id % 3 > 0")
    for module, label in ((toxicity, "toxic"), (quality, "quality")):
        model = module.fit(docs.select("doc_id", "text"), known)
        test = module.with_score(docs.where("doc_id % 3 = 0"), model).select(((F.col("score") > 0.5).cast("int") == F.col(label)).alias("right"))
        assert test.where("right").count() >= 0.95 * test.count()
        scores = [r.p for r in module.with_score(odd_docs, model, score_col="p").collect()]
        assert len(scores) == odd_docs.count() and all(0 <= s <= 1 for s in scores)
        assert {r.score for r in module.with_score(docs, module.fit(docs, known.limit(0))).collect()} == {0.5}


def test_toxic_words_of_every_labelled_document_count(spark):
    # Made-up insults; each toxic document has its own.
    insults = ["".join(RNG.choices("qvwxyz", k=9)) for _ in range(200)]
    rows = [(i, " ".join(_prose(30) + ([insults[i]] * 3 if i < 200 else [])), int(i < 200)) for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit(docs, docs, per_class=50)
    ratios = model.models.encode(insults)[0].reshape(-1, 2)[:, 0]
    assert (ratios > 5000).all()
