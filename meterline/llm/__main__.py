"""Command-line interface for corpus queries: `python -m meterline.llm QUERY --corpus FOLDER --output FOLDER`."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from meterline.catalog import summary
from meterline.llm import queries
from meterline.session import start_local_session, start_session

QUERIES = (
    queries.rule_verdicts,
    queries.quality_scores,
    queries.toxicity_scores,
    queries.license_matches,
    queries.simhash_components,
    queries.nearest_embeddings,
    queries.source_mix,
    queries.document_token_counts,
    queries.piece_ids,
    queries.token_shard_digests,
)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a query and write its result as Parquet, starting a Spark session if none is given."""
    parser = argparse.ArgumentParser(
        prog="meterline.llm", description="Prepare a corpus for training."
    )
    subparsers = parser.add_subparsers(metavar="QUERY", required=True)
    for query in QUERIES:
        subparser = subparsers.add_parser(
            query.__name__, help=summary(query), description=summary(query)
        )
        subparser.add_argument(
            "--corpus",
            required=True,
            help="folder of the corpus's tables, or catalog:<namespace>",
        )
        subparser.add_argument(
            "--output", required=True, help="new folder for the result as Parquet"
        )
        subparser.add_argument(
            "--local", type=int, metavar="CORES", help="run on this machine"
        )
        subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    spark = spark or (
        start_local_session(args.local) if args.local else start_session()
    )
    args.query(spark, args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()
