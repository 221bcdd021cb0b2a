"""Repeated lines against a plain version, with hot lines over many ranges."""

import random
from hashlib import sha256

import pytest

from adpanel.llm import line_dedup, queries
from adpanel.llm.line_dedup import BLANKS


def _plain(rows, min_chars=20, min_docs=3):
    """Lines kept of each ``(id, text)``, by dictionaries."""
    def key(line):
        k = line.strip(BLANKS.decode())
        return "".join(c.lower() if c.isascii() else c for c in k) if len(k) >= min_chars else None

    holders = {}
    for id_, text in rows:
        for line in (text or "").split("\n"):
            holders.setdefault(key(line), set()).add(-1 if id_ is None else id_)
    kept = []
    for id_, text in rows:
        own = -1 if id_ is None else id_
        kept.append([line for line in (text or "").split("\n")
                     if key(line) is None or len(holders[key(line)]) < min_docs or own == max(holders[key(line)])])
    return kept


def _rows():
    """Made-up documents: one line in most of them, odd blanks and cases, repeats within a text."""
    rng = random.Random(5)
    pool = [f"a line that some documents share, number {i}" for i in range(40)] + ["short", "", "ÄÖÜ" * 6 + "ä", "ÄÖÜ" * 7]
    hot = "All rights reserved by nobody at all"
    rows = [(i, "\n".join(rng.choices(pool, k=rng.randint(1, 12)) + ([f" {hot}\t", hot.upper()] if i % 3 else [f"only here {i} {i} {i}"])))
            for i in range(600)]
    return rows + [(None, hot), (None, pool[0] + "\n" + hot), (601, None), (602, ""), (603, "\n"), (5, hot), (7, rows[7][1])]


@pytest.mark.parametrize("min_docs", [1, 2, 3, 5])
def test_lines_left_equal_the_plain_version(spark, min_docs):
    rows = _rows()
    docs = spark.createDataFrame([(i, i_, t, "kept", 7) for i, (i_, t) in enumerate(rows)], "row int, doc_id long, text string, keep string, n_lines int")
    found = {r.row: r for r in line_dedup.drop_repeated_lines(docs.repartition(7), min_docs=min_docs).collect()}
    assert len(found) == len(rows)
    for i, ((_, text), lines) in enumerate(zip(rows, _plain(rows, min_docs=min_docs))):
        before = (text or "").count("\n") + 1
        assert (found[i].text or "", found[i].n_lines, found[i].n_dropped, found[i].keep) == ("\n".join(lines), before, before - len(lines), "kept")


def test_a_hot_line_is_settled_across_ranges():
    rows = [(b"h", doc, 0) for doc in range(100, 0, -1)] + [(b"i", 4, 0), (b"i", 3, 0)]
    ranges = [rows[:1], rows[1:50], rows[50:]]
    found = [list(line_dedup.stream_range(iter(r), 3)) for r in ranges]
    assert [sum(rank is None for _, rank, _ in f) for f in found] == [0, 48, 49]
    assert [[(row[0], rank, docs) for row, rank, docs in f if rank is not None] for f in found] == [
        [(b"h", 0, 1)], [(b"h", 0, 49)], [(b"h", 0, 50), (b"i", 0, 2), (b"i", 1, 2)]]


def test_texts_stay_in_place_while_bitmaps_are_small(spark):
    docs = spark.createDataFrame([r for r in _rows() if r[0] is not None], "doc_id long, text string")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        sent, shuffled = (line_dedup.drop_repeated_lines(docs, max_bitmaps=most) for most in (1_000_000, 1000))
        plans = [df._jdf.queryExecution().executedPlan().toString() for df in (sent, shuffled)]
        assert ["SortMergeJoin" in p for p in plans] == ["hashpartitioning" in p for p in plans] == [False, True]
        assert sorted(map(tuple, sent.collect()), key=str) == sorted(map(tuple, shuffled.collect()), key=str)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert line_dedup.drop_repeated_lines(docs).collect() == []


def test_query_digests_the_kept_text(spark, data_root):
    folder = f"{data_root}/odd"
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()]
    want = sorted((i, (t or "").count("\n") + 1, (t or "").count("\n") + 1 - len(k), sha256("\n".join(k).encode()).hexdigest())
                  for (i, t), k in zip(rows, _plain(rows)))
    assert sorted(map(tuple, queries.repeated_lines(spark, folder).collect())) == want
