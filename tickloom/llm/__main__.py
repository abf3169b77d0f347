"""Run a corpus operator with its production settings against a data directory and write the result as Parquet."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tickloom.llm import queries
from tickloom.session import build_session

QUERIES = (
    queries.exact_duplicate_groups,
    queries.simhash_components,
    queries.repeated_text_report,
    queries.quality_selection,
    queries.language_model_scores,
    queries.benchmark_contamination,
    queries.license_report,
    queries.url_verdicts,
    queries.source_mixture,
    queries.token_checksums,
)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run the query specified on the command line."""
    queries_by_name = {query.__name__: query for query in QUERIES}
    parser = argparse.ArgumentParser(prog="python -m tickloom.llm", description=__doc__)
    parser.add_argument("query", choices=queries_by_name)
    parser.add_argument(
        "data_dir",
        help="the folder with documents.parquet and the other tables of the corpus",
    )
    parser.add_argument("output", help="a new folder for the result")
    args = parser.parse_args(argv)
    queries_by_name[args.query](spark or build_session(), args.data_dir).write.parquet(
        args.output
    )


if __name__ == "__main__":
    main()
