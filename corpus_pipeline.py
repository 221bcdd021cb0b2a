"""Turn raw documents into token sequences for training a language model.

The stages drop poor documents, keep one of each group of near duplicates, drop
documents that contain benchmark passages, mask personal data, and encode what is
left.  ``run`` stores the result of every stage as Parquet in the shared folder, so a
stage starts from a finished table and a lost executor never reaches back beyond it.

Stages take ``(spark, docs, data_dir)``; all but the last return the columns of the
documents.  Null texts count as empty, rows without an id are kept, and an empty table
passes through.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpanel.llm import jaccard_join, personal_data, phrase_index, pieces, quality, queries
from adpanel.session import new_run_dir

#: Near duplicates share this percentage of their runs of so many words.
DUPLICATE_SHARE, DUPLICATE_WORDS = 80, 5


def drop_poor_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the documents that the quality classifier accepts."""
    scored = quality.with_score(docs, queries.quality_model(spark, docs, data_dir), score_col="__quality")
    return scored.where(F.col("__quality") >= queries.QUALITY_SCORE).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return jaccard_join.keep_one(docs, width=DUPLICATE_WORDS, share=DUPLICATE_SHARE)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the documents without any passage of the benchmark."""
    return phrase_index.drop_contaminated(docs, queries.read(spark, data_dir, "benchmark"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data by its kind."""
    masked = personal_data.masked(docs)
    if "n_chars" in docs.columns:
        masked = masked.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return masked.select(*docs.columns)


def encode_pieces(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Encode every text as SentencePiece ids; ``text`` becomes what they decode to."""
    return pieces.encode(docs, queries.vocabulary("piece_bpe_32k.model"), ids_col="token_ids", decoded_col="text")


STAGES = [
    ("quality classifier", drop_poor_quality),
    ("n-gram Jaccard join", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("personal data", mask_personal_data),
    ("SentencePiece encoding", encode_pieces),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of ``data_dir``."""
    docs = queries.read(spark, data_dir, "documents")
    for number, (_, stage) in enumerate(STAGES, 1):
        path = new_run_dir(spark, f"corpus-stage-{number}")
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
