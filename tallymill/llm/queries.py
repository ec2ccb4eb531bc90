"""Queries that run each operator with production settings on full tables from a Parquet directory."""

from __future__ import annotations

import math
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    floor,
    get,
    length,
    lit,
    posexplode,
    regexp_replace,
    sha2,
    size,
    transform,
    trim,
    try_add,
    try_multiply,
    try_subtract,
    when,
    zeroifnull,
)

from tallymill.functions.columns import optimizer_barrier
from tallymill.llm.benchmark_index import BenchmarkIndex
from tallymill.llm.decontamination import find_leaks
from tallymill.llm.filter_audit import audit_quality_filters
from tallymill.llm.jaccard_join import similar_documents
from tallymill.llm.license_scan import find_licenses
from tallymill.llm.line_chunks import remove_repeated_chunks
from tallymill.llm.main_text import extract_main_text, fit_token_weights
from tallymill.llm.packing import pack_documents
from tallymill.llm.phrase_automata import remove_recurring_phrases
from tallymill.llm.repeated_passages import remove_repeated_passages
from tallymill.llm.secret_scan import BASE_RULES, find_secrets
from tallymill.llm.shingle_sets import Similarity
from tallymill.llm.toxicity import ToxicityModel, score_toxicity
from tallymill.llm.toxicity_training import (
    fit_toxicity_model,
    infer_spans,
    sample_examples,
)
from tallymill.llm.vector_search import VectorIndex
from tallymill.llm.whitening import WhiteningModel, deduplicate_vectors, is_valid_vector
from tallymill.sources.tables import read_table


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack documents into 4096-token sequences and return each piece's placement and a checksum of its token ids."""
    pieces = pack_documents(
        read_table(spark, sf_dir, "documents"), word_tokenizer_file()
    )
    checksum = crc32("token_ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "piece", "start", "length", checksum, "sequence_id", "offset"
    )


def documents_without_repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate passages of 50 or more words, keeping the first occurrence, and report each document's repeats."""
    return remove_repeated_passages(
        read_table(spark, sf_dir, "documents").select("doc_id", "text")
    )


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the top five neighbours of every 50th embedding by inner product, after quantizing to steps of 1/256."""
    vectors = _read_quantized_embeddings(spark, sf_dir)
    return VectorIndex.build(vectors).search(
        vectors.filter("vec_id % 50 = 0"), k=5, skip_own_id=True
    )


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract each page's main text, using weights fitted on pages with an ``<article>`` element."""
    pages = read_table(spark, sf_dir, "pages")
    extracted = extract_main_text(pages, fit_token_weights(pages))
    return extracted.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Scan each document for secrets: counts and a digest of base rule matches, plus all matches as ``kind:start:end``."""
    base_kinds = [rule.kind for rule in BASE_RULES]

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return find_secrets(read_table(spark, sf_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def document_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the license statements in each document, with their surrounding context."""
    return find_licenses(read_table(spark, sf_dir, "documents"))


def documents_without_repeated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate multi-line chunks, keeping the first occurrence, and report removal counts per document."""
    cleaned = remove_repeated_chunks(read_table(spark, sf_dir, "documents"))
    return cleaned.withColumn("n_chars", length("text").cast("long"))


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each benchmark item found in a document, with its retrieval score and the fraction of the item matched."""
    index = BenchmarkIndex.build(read_table(spark, sf_dir, "benchmark"))
    return find_leaks(read_table(spark, sf_dir, "documents"), index)


def document_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's shingle count and connected component, at 85% Jaccard similarity on four-word shingles."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    return similar_documents(docs, Similarity(4, 85), count_links=False)


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's toxicity score, toxic spans and whether its label was held out from training.

    Rows with a null id are still scored, but have no training label and a null ``held_out``.
    """
    docs = read_table(spark, sf_dir, "documents")
    return score_toxicity(
        docs, toxicity_model(docs, read_table(spark, sf_dir, "labels"))
    ).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        col("toxicity").alias("score"),
        (col("toxicity") >= 0.5).cast("int").alias("predicted"),
        "toxic_spans",
    )


def whitened_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Whiten each valid embedding using the top four principal components of the deduplicated embeddings.

    Embeddings are first quantized to steps of 1/256. ``deviation`` is the squared distance from the mean of the ``n``
    distinct embeddings, multiplied by ``n`` squared. It is exact, or null if it overflows a long. Zero-variance
    components produce no rows.
    """
    vectors = _read_quantized_embeddings(spark, sf_dir).select(
        "vec_id", optimizer_barrier(col("embedding")).alias("embedding")
    )
    distinct_vectors = deduplicate_vectors(vectors)
    model = WhiteningModel.fit(distinct_vectors, n_components=4)
    whitened = model.transform(vectors.filter(is_valid_vector("embedding")))
    per_component = whitened.withColumn("deviation", _scaled_deviation(model)).select(
        "vec_id", "deviation", posexplode("whitened").alias("index", "whitened")
    )
    return per_component.select(
        "vec_id",
        (col("index") + 1).alias("component"),
        lit(model.n).cast("long").alias("n"),
        "deviation",
        "whitened",
        lit(model.explained).cast("array<double>")[col("index")].alias("explained"),
        lit(model.identity_error(distinct_vectors)).alias("identity_error"),
    )


def documents_without_recurring_phrases(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove 50-word windows found in a document with a smaller id; return word counts and a digest of the words kept."""
    cleaned = remove_recurring_phrases(
        read_table(spark, sf_dir, "documents").select("doc_id", "text")
    )
    normalized_text = trim(
        regexp_replace(coalesce("text", lit("")), r"\s\s+|[\t-\r]", " ")
    )
    digest = sha2(normalized_text, 256).alias("kept_sha256")
    return cleaned.select(
        "doc_id", "n_words", col("n_removed_words").alias("n_removed"), digest
    )


def filter_interactions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report, per language, what each of the five quality filters removes at each step of all 120 filter orderings."""
    return audit_quality_filters(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    )


def toxicity_model(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Train a model on document-level ``toxic`` labels, holding out 20% of the ids for evaluation."""
    return fit_toxicity_model(
        infer_spans(sample_examples(docs, labels.filter(~_is_held_out())))
    )


def word_tokenizer_file(tokenizer_dir: str | None = None) -> str:
    """Return the path of the word-end BPE vocabulary in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"
    )


def _read_quantized_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    def quantize(component: Column) -> Column:
        return when(F.abs(component) < math.inf, floor(256 * component.cast("double")))

    return read_table(spark, sf_dir, "embeddings").withColumn(
        "embedding", transform("embedding", quantize)
    )


def _scaled_deviation(model: WhiteningModel) -> Column:
    """Sum (n * x - S)^2 over all dimensions, splitting each total S into n * q + r to avoid intermediate overflow."""
    divmod_pairs = [divmod(int(total), model.n) for total in model.totals]
    quotients, remainders = (
        lit([str(pair[i]) for pair in divmod_pairs]).try_cast("array<long>")
        for i in (0, 1)
    )

    def square_difference(quotient: Column, dimension: Column) -> Column:
        shifted = try_subtract(zeroifnull(get("embedding", dimension)), quotient)
        difference = try_subtract(
            try_multiply(shifted, lit(model.n)), remainders[dimension]
        )
        return try_multiply(difference, difference)

    return aggregate(
        transform(quotients, square_difference),
        lit(0).cast("long"),
        lambda acc, term: try_add(acc, term),
    )


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string")) % 5 == 0
