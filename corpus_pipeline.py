"""Corpus preprocessing pipeline: quality filtering, deduplication, decontamination, tokenization.

Every stage takes `(spark, docs, sf_dir)` and processes the previous stage's full output. `sf_dir`
contains the `documents`, `labels` and `benchmark` tables. All stages except the last preserve
their input columns. See each stage's operator for how it handles nulls and duplicates.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct, when

from tallyglass.functions.basics import named
from tallyglass.llm.decontamination import decontaminate
from tallyglass.llm.jaccard_join import drop_near_duplicates
from tallyglass.llm.line_dedup import dedup_lines
from tallyglass.llm.queries import MIN_QUALITY, quality_model
from tallyglass.llm.sentence_pieces import PieceModel
from tallyglass.sources.parquet import read_table
from tallyglass.workspace import scratch_path, scratch_scope


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with the quality classifier. If there are no labels, all are kept."""
    return quality_model(docs, sf_dir).keep(docs, MIN_QUALITY)


def strip_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by many documents and update `n_chars`. No documents are dropped."""
    row = struct(*map(named, docs.columns)).alias("row")
    deduped_df = dedup_lines(docs.select("doc_id", "text", row))
    updated_row = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        text_length = length("text").cast(docs.schema["n_chars"].dataType)
        n_chars = when(col("n_dropped") > 0, text_length).otherwise(col("row.n_chars"))
        updated_row = updated_row.withField("n_chars", n_chars)
    return deduped_df.select(updated_row.alias("row")).select("row.*")


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest ID in each near-duplicate cluster (Jaccard >= 0.8 on 5-word shingles)."""
    return drop_near_duplicates(docs, min_jaccard=0.8, shingle_words=5)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each document's text with its token IDs."""
    return PieceModel().encode(docs).drop("text")


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", strip_common_lines),
    ("jaccard_join", keep_one_of_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("sentencepiece", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, writing each output to the shared scratch directory."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name)
        with scratch_scope(spark):
            stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
