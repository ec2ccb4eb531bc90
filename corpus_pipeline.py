"""Turn raw documents into packed training sequences in five stages, persisting each output before the next stage.

Every stage takes a SparkSession, the previous stage's output, and the directory containing the ``labels`` and
``benchmark`` tables. All stages but the last preserve their input columns, regardless of name, and pass nulls through.
Null or empty text is treated as clean, is not considered a duplicate, and is packed as just the end token. Text is
never truncated, and empty input produces empty output.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py TABLES OUTPUT
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct, when

from tallymill.llm.benchmark_index import BenchmarkIndex
from tallymill.llm.decontamination import drop_leaking_documents
from tallymill.llm.jaccard_join import drop_similar_documents
from tallymill.llm.line_chunks import remove_repeated_chunks
from tallymill.llm.packing import pack_documents
from tallymill.llm.queries import toxicity_model, word_tokenizer_file
from tallymill.llm.toxicity import score_toxicity
from tallymill.runtime.session import create_cluster_session
from tallymill.sources.tables import Results, read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a toxicity model on the labeled documents and keep rows scoring below 0.5. Duplicates get the same score."""
    scored_df = score_toxicity(
        _with_row_struct(docs),
        toxicity_model(docs, read_table(spark, sf_dir, "labels")),
    )
    return scored_df.filter("toxicity < 0.5").select("row.*")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove line chunks seen in an earlier document, recompute ``n_chars``, and drop rows left blank as a result.

    Rows with the same id and text count as one document and are not deduplicated against each other.
    """
    has_removed_lines = col("n_removed_lines") > 0
    cleaned_df = remove_repeated_chunks(_with_row_struct(docs)).filter(
        ~has_removed_lines | col("text").rlike(r"\S")
    )
    row = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        row = row.withField(
            "n_chars",
            when(has_removed_lines, length("text")).otherwise(col("row.n_chars")),
        )
    return cleaned_df.select(row.alias("row")).select("row.*")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row, with the lowest id, per cluster of exact or near duplicates (5-word shingles, Jaccard >= 0.8)."""
    return drop_similar_documents(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows that contain a benchmark item. Duplicate rows are kept or dropped together."""
    return drop_leaking_documents(
        docs, BenchmarkIndex.build(read_table(spark, sf_dir, "benchmark"))
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents and pack them into 4096-token sequences. Columns other than id and text are dropped."""
    return pack_documents(docs, word_tokenizer_file())


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("jaccard_join", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, writing each output as Parquet to the shared scratch directory."""
    store = Results.in_scratch(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = store.write(name, stage(spark, docs, sf_dir))
    return docs


def _with_row_struct(docs: DataFrame) -> DataFrame:
    """Nest the input columns in a ``row`` struct to avoid name collisions with result columns."""
    return docs.select("doc_id", "text", struct("*").alias("row"))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate and pack a corpus."
    )
    parser.add_argument(
        "tables",
        help="folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="new folder for the packed pieces")
    arguments = parser.parse_args()
    run(create_cluster_session("corpus pipeline"), arguments.tables).write.parquet(
        arguments.output
    )
