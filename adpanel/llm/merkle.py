"""Fingerprint texts with Merkle trees and compare the trees.

A text is cut into paragraphs at line breaks and each paragraph into short runs of
words that end at punctuation or after eight words.  The runs are the leaves of the
tree.  Every node above them is a digest of the digests below it: a paragraph of its
runs, a section of its paragraphs, the root of all sections.  A section ends after
each paragraph whose digest is divisible by ``SECTION``, so borders follow the
content and an inserted paragraph changes one section, or two, but none after it.
Equal roots mean equal texts; where roots differ, the branches that differ lead to
the edit (``changed_paragraphs``).

The fingerprint is one string, ``root|section,section,...|runs``: 16 hexadecimal
digits for the root and 8 for every other digest.  Each section's digest is followed
by those of its paragraphs.

Defined results: a null text counts as empty; the empty text has a fingerprint of its
own without runs, equal only to itself.  Everything is built from SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adpanel.llm.ordering import with_next

SECTION = 4  # paragraphs of a section, on average; a power of two
#: Blanks, up to seven words without punctuation at their end, one more word; or the blanks that end a paragraph.
_RUN = r"\s*+(?:[^\s.,;:!?]++\s++){0,7}\S++|\s++"


def _short(digest: Column) -> Column:
    return F.substring(F.lpad(F.hex(digest), 16, "0"), 9, 8)


def fingerprint(text: Column) -> Column:
    """The tree of a text as one string."""
    paragraphs = F.transform(
        F.split(F.coalesce(text, F.lit("")), "\n", -1),
        lambda p: F.transform(F.regexp_extract_all(p, F.lit(_RUN), F.lit(0)), lambda run: F.xxhash64(run)))

    # Arrays of one element give a level of the tree a name, so that it is computed once.
    def with_digests(runs: Column) -> Column:
        return F.struct(runs.alias("runs"), F.transform(runs, lambda r: F.xxhash64(r)).alias("paragraphs"))

    def with_ends(tree: Column) -> Column:
        last = F.size(tree["paragraphs"]) - 1
        ends = F.transform(tree["paragraphs"], lambda p, i: F.when((p % SECTION == 0) | (i == last), i + 1))
        return F.struct(tree["runs"].alias("runs"), tree["paragraphs"].alias("paragraphs"), F.array_compact(ends).alias("ends"))

    def with_sections(tree: Column) -> Column:
        def section(end: Column, i: Column) -> Column:
            start = F.when(i == 0, 0).otherwise(F.get(tree["ends"], i - 1))
            return F.slice(tree["paragraphs"], start + 1, end - start)

        return F.struct(tree["runs"].alias("runs"), F.transform(
            F.transform(tree["ends"], section), lambda ps: F.struct(F.xxhash64(ps).alias("digest"), ps.alias("paragraphs"))).alias("sections"))

    def written(tree: Column) -> Column:
        return F.lower(F.concat_ws(
            "|",
            F.lpad(F.hex(F.xxhash64(tree["sections"]["digest"])), 16, "0"),
            F.array_join(F.transform(tree["sections"], lambda s: F.concat(
                _short(s["digest"]), F.array_join(F.transform(s["paragraphs"], _short), ""))), ","),
            F.array_join(F.transform(F.flatten(tree["runs"]), _short), "")))

    tree = F.array(paragraphs)
    for level in (with_digests, with_ends, with_sections, written):
        tree = F.transform(tree, level)
    return tree[0]


def _parts(digests: Column) -> Column:
    return F.regexp_extract_all(digests, F.lit("[0-9a-f]{8}"), F.lit(0))


def likeness(left: Column, right: Column) -> Column:
    """Share of distinct runs of words that two fingerprints have in common (Dice
    coefficient): 1 for equal roots, 0 for nothing shared."""
    both = F.array(F.struct(
        F.array_distinct(_parts(F.split_part(left, F.lit("|"), F.lit(3)))).alias("a"),
        F.array_distinct(_parts(F.split_part(right, F.lit("|"), F.lit(3)))).alias("b")))
    shared = F.transform(both, lambda s: F.when(
        F.size(s["a"]) + F.size(s["b"]) > 0,
        2.0 * F.size(F.array_intersect(s["a"], s["b"])) / (F.size(s["a"]) + F.size(s["b"]))).otherwise(F.lit(0.0)))[0]
    return F.when(F.substring(left, 1, 16) == F.substring(right, 1, 16), F.lit(1.0)).otherwise(shared)


def changed_paragraphs(left: Column, right: Column) -> Column:
    """Where the second text differs from the first: ``section`` and ``paragraph``
    (from 0, within the section) of every paragraph that the first text lacks.
    Only sections that differ are searched."""
    old, new = (F.split(F.split_part(x, F.lit("|"), F.lit(2)), ",") for x in (left, right))
    known = F.flatten(F.transform(F.array_except(old, new), lambda s: F.slice(_parts(s), 2, F.length(s))))

    def search(trees: Column) -> Column:
        sections = F.transform(trees["new"], lambda s, i: F.struct(i.alias("i"), s.alias("s")))
        return F.flatten(F.transform(
            F.filter(sections, lambda x: F.array_contains(trees["changed"], x["s"])),
            lambda x: F.array_compact(F.transform(F.slice(_parts(x["s"]), 2, F.length(x["s"])), lambda p, k: F.when(
                ~F.array_contains(trees["known"], p), F.struct(x["i"].alias("section"), k.alias("paragraph")))))))

    return F.transform(F.array(F.struct(new.alias("new"), F.array_except(new, old).alias("changed"), known.alias("known"))), search)[0]


def compare_with_next(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprint every text, the text after it in ascending order of ids (after
    the last: the first), and an edited text whose last quarter is replaced by the
    beginning of that next text."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(id_col, text.alias("text")).withColumn("fingerprint", fingerprint(F.col("text")))
    rows = with_next(rows, id_col, ["text", "fingerprint"]).withColumn("n_chars", F.char_length("text").cast("long"))
    tail = F.floor(F.col("n_chars") / 4).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.col("n_chars").cast("int") - tail), F.substring("next_text", F.lit(1), tail))
    rows = rows.select(id_col, "n_chars", "fingerprint", "next_fingerprint", edited.alias("edited"))
    rows = rows.withColumn("edited_fingerprint", fingerprint(F.col("edited")))
    return rows.select(
        id_col, "n_chars", F.sha2("edited", 256).alias("edited_sha256"), "fingerprint", "edited_fingerprint",
        likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"))
