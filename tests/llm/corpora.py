"""Small synthetic corpora, and the edge-case rows that every operator must handle."""

import random
import re

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import arrow_udf, lit

from tallymill.runtime.sizes import create_small_df

DOCUMENT_SCHEMA = "doc_id long, text string"
EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \n\t "),
    (None, "one stray row"),
    (9004, "twice"),
    (9004, "twice"),
]
# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = "id digest row notes lines words hashes start end count node head chunk band cut label a.b".split()


def words(seed, n, vocabulary=100_000):
    """Generate ``n`` random words, some with non-ASCII characters."""
    rng = random.Random(seed)
    return [
        f"{'wéß語'[number % 4]}{number}"
        for number in (rng.randrange(vocabulary) for _ in range(n))
    ]


def make_text(seed, n, vocabulary=100_000):
    return " ".join(words(seed, n, vocabulary))


def split(text):
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^ \t-\r]+", text or "")


def replace_random_words(original, n_edits, seed):
    """Return a copy of a word list with ``n_edits`` randomly chosen words replaced."""
    rng, edited = random.Random(seed), list(original)
    for position in rng.sample(range(len(edited)), n_edits):
        edited[position] = f"edit{rng.randrange(10**9)}"
    return edited


def make_documents_df(spark, rows, schema=DOCUMENT_SCHEMA):
    """Create a multi-partition DataFrame with the extra ``CONFLICTING_COLUMNS``, one of which is null."""
    extra_columns = {
        name: lit(None if name == "row" else name).cast("string")
        for name in CONFLICTING_COLUMNS
    }
    return (
        create_small_df(spark, rows, schema).withColumns(extra_columns).repartition(3)
    )


def assert_extra_columns_preserved(rows):
    assert rows and all(
        row[name] == (None if name == "row" else name)
        for row in rows
        for name in CONFLICTING_COLUMNS
    )


def read_sample_rows(data_dir, table, *columns):
    """Read the given columns of a sample table as a list of tuples."""
    return [
        tuple(row.values())
        for row in pq.read_table(f"{data_dir}/{table}.parquet")
        .select(columns)
        .to_pylist()
    ]


def get_executed_plan(df):
    """Run the query and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def with_read_counter(docs):
    """Return an instrumented DataFrame and an accumulator counting the ``text`` values read by all later jobs."""
    read_counter = docs.sparkSession.sparkContext.accumulator(0)

    @arrow_udf("string")
    def count_reads(texts: pa.Array) -> pa.Array:
        read_counter.add(len(texts))
        return texts

    return docs.withColumn("text", count_reads("text")), read_counter
