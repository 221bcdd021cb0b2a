"""The corpus operators applied to whole tables of a data folder.

Each query takes ``(spark, data_dir)``, runs its operator with production settings
and returns one row per document (or page) with compact digests of the result.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpanel.llm import collocations, jaccard_join, line_dedup, main_text, merkle, personal_data, phrase_index, piece_counts, pieces, quality, token_alignment, token_files, toxicity
from adpanel.llm.labels import id_remainder
from adpanel.session import new_run_dir

#: Longest text, in tokens, that fits a training sequence.
TOKEN_LIMIT = 4096
#: Least scores at which a document counts as toxic, and as good enough to keep.
TOXIC_SCORE, QUALITY_SCORE = 0.7, 0.3


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """One input table.  Python workers import this package from where the
    caller has it; on a cluster, ship or install it there as usual."""
    home = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    env = spark.sparkContext.environment
    if home not in env.get("PYTHONPATH", "").split(os.pathsep):
        env["PYTHONPATH"] = os.pathsep.join(filter(None, [home, env.get("PYTHONPATH")]))
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def vocabulary(name: str) -> str:
    """Path of a public vocabulary file in the folder TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def sha256(column) -> F.Column:
    return F.sha2(column, 256)


def joined(numbers) -> F.Column:
    return F.concat_ws(",", numbers.cast("array<string>"))


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page and its length."""
    pages = main_text.with_main_text(read(spark, data_dir, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats benchmark items, and which."""
    found = phrase_index.contamination(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))
    n_hit = F.aggregate("spans", F.lit(0), lambda n, s: n + s["end"] - s["start"]).cast("long")
    items = F.array_sort(F.col("items").cast("array<string>"))
    return found.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        sha256(F.concat_ws(",", items)).alias("items_sha256"), (n_hit > 0).alias("contaminated"),
        F.size("near_items").cast("long").alias("n_near_items"))


def piece_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's piece ids and of the text decoded from them."""
    model = vocabulary("piece_bpe_32k.model")
    docs = pieces.encode(read(spark, data_dir, "documents").select("doc_id", "text"), model, decoded_col="text")
    return docs.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), sha256(joined(F.col("ids"))).alias("ids_sha256"),
                       sha256(F.col("text")).alias("decoded_sha256"))


def piece_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size of every document in bytes and tokens, and whether it exceeds one
    training sequence."""
    docs = piece_counts.count_tokens(read(spark, data_dir, "documents").select("doc_id", "text"), vocabulary("piece_bpe_32k.model"))
    return docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "n_tokens",
                       (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts by kind and the positions."""
    docs = personal_data.with_spans(read(spark, data_dir, "documents").select("doc_id", "text"))
    base = ["email", "ip", "card", "phone"]

    def listed(spans):
        return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))

    def count(kind):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return docs.select("doc_id", *map(count, base), sha256(listed(F.filter("spans", lambda s: s["kind"].isin(base)))).alias("base_sha256"),
                       listed(F.col("spans")).alias("spans"))


def token_file_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as coded token files, read them back, and return the
    place, size and check sum of every document's ids."""
    path = new_run_dir(spark, "token-files")
    token_files.write(read(spark, data_dir, "documents"), path, vocabulary("word_bpe_49k.json"), end_id=1)
    return token_files.read(spark, path).select("doc_id", "start", "n_tokens", F.crc32("tokens").alias("ids_crc32"))


def quality_model(spark: SparkSession, docs: DataFrame, data_dir: str) -> quality.AttentionModel:
    """The quality model, learned without a fifth of the labels."""
    return quality.fit(docs, read(spark, data_dir, "labels").where(id_remainder("doc_id", 5) != 0))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned without a third of the labels."""
    docs, labels = read(spark, data_dir, "documents").select("doc_id", "text"), read(spark, data_dir, "labels")
    held_out = id_remainder("doc_id", 3) == 1
    model = toxicity.fit(docs, labels.where(~held_out))
    return toxicity.with_score(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learned without a fifth of the labels."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    return quality.with_score(docs, quality_model(spark, docs, data_dir)).select(
        "doc_id", (id_remainder("doc_id", 5) == 0).alias("held_out"), "score", (F.col("score") >= QUALITY_SCORE).cast("int").alias("predicted"))


def text_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merkle fingerprints of every document and of an edited version of it, and
    how alike they are."""
    return merkle.compare_with_next(read(spark, data_dir, "documents").select("doc_id", "text"))


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """The component of near duplicates that every document belongs to."""
    return jaccard_join.near_duplicates(read(spark, data_dir, "documents").select("doc_id", "text"))


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document once lines that documents repeat stay in one only."""
    docs = line_dedup.drop_repeated_lines(read(spark, data_dir, "documents").select("doc_id", "text"))
    return docs.select("doc_id", "n_lines", "n_dropped", sha256(F.coalesce("text", F.lit(""))).alias("kept_sha256"))


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strongest collocations of each language."""
    return collocations.collocations(read(spark, data_dir, "documents").select("lang", "text"))


def tokenizer_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the byte-level and the piece tokens of every document line up."""
    paths = vocabulary("byte_bpe_50k.json"), vocabulary("piece_bpe_32k.model")
    aligned = token_alignment.align(read(spark, data_dir, "documents").select("doc_id", "text"), *paths)
    digest = F.when(F.col("groups") == "", "").otherwise(sha256(F.col("groups")))
    aligned = aligned.select("doc_id", "n_a", "n_b", "n_groups", "n_links", digest.alias("groups_sha256"), "links")
    return token_alignment.with_pair_counts(aligned, *paths).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
