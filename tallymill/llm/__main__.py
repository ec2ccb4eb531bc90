"""Run a corpus operator on a full table from the command line: ``python -m tallymill.llm JOB TABLES OUTPUT``."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tallymill.llm import queries
from tallymill.runtime import files
from tallymill.runtime.session import create_cluster_session

_JOBS = {
    "main-text": queries.page_texts,
    "secrets": queries.document_secrets,
    "licenses": queries.document_licenses,
    "toxicity": queries.document_toxicity,
    "repeated-lines": queries.documents_without_repeated_lines,
    "repeated-passages": queries.documents_without_repeated_passages,
    "recurring-phrases": queries.documents_without_recurring_phrases,
    "near-duplicates": queries.document_components,
    "benchmark-leaks": queries.benchmark_leaks,
    "nearest-vectors": queries.nearest_embeddings,
    "whiten": queries.whitened_embeddings,
    "filter-audit": queries.filter_interactions,
    "pack": queries.packed_documents,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job and write its result as Parquet."""
    parser = argparse.ArgumentParser(prog="python -m tallymill.llm")
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in _JOBS.items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__.splitlines()[0].replace("%", "%%")
        )
        subparser.add_argument(
            "tables",
            help="folder with documents.parquet and the other tables that the job reads",
        )
        subparser.add_argument("output", help="new folder for the result")
        subparser.set_defaults(job=job)
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or create_cluster_session()
    files.require_path_absent(spark, args.output)
    args.job(spark, args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
