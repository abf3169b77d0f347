"""From a raw corpus to token ids for training, in five stages.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and ``sf_dir`` is the data
directory containing ``labels`` and ``benchmark``. All stages but the last filter ``docs`` without modifying rows, and
preserve extra columns. Every stage treats null text as empty, processes long text without truncation, accepts null or
duplicate ids, and returns an empty result for empty input.
"""

import argparse
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tickloom.llm import recipes
from tickloom.llm.decontamination import drop_contaminated
from tickloom.llm.mixing import plan_mixture
from tickloom.llm.quality import resample_by_labels
from tickloom.llm.queries import store_tokens
from tickloom.llm.simhash import drop_near_duplicates
from tickloom.llm.tables import read_corpus_table
from tickloom.plans.scratch import materialize_with_cleanup
from tickloom.session import build_session

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out junk, toxic and empty documents by resampling towards those labelled high quality.

    Duplicate rows are either all kept or all dropped.
    """
    return resample_by_labels(
        docs, read_corpus_table(spark, sf_dir, "labels"), **recipes.QUALITY_OPTIONS
    ).documents()


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the one with the smallest id in each group of near or exact duplicates.

    Identical rows count as duplicates, as do all empty texts. Null ids sort last.
    """
    return drop_near_duplicates(docs, **recipes.SIMHASH_OPTIONS)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Each row is checked independently, and empty texts are kept."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample, without replacement, the domains, languages and sources that exceed their weights.

    A null language or source forms its own group. Duplicate rows are either all kept or all dropped.
    """
    return plan_mixture(docs, recipes.SINGLE_PASS_MIXTURE).documents()


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the token store, then read back and return each document's token range and checksum.

    Empty text is encoded as just the end token, null ids sort last, and duplicate rows are each written.
    """
    return store_tokens(docs)


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("simhash_near_dedup", keep_one_of_near_copies),
    ("benchmark_decontamination", keep_uncontaminated),
    ("source_mixing", mix_sources),
    ("token_output", write_tokens),
]


def run(
    spark: SparkSession, sf_dir: str, stages: Sequence[tuple[str, Stage]] = STAGES
) -> DataFrame:
    """Apply the stages to ``documents``, materializing each result as Parquet in the shared directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in stages:
        docs = materialize_with_cleanup(spark, partial(stage, spark, docs, sf_dir))
    return docs


def main(
    arguments: Sequence[str] | None = None, spark: SparkSession | None = None
) -> None:
    """Run the pipeline from the command line and write the token store to the given output directory."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir",
        help="the folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="a new folder for the token store")
    args = parser.parse_args(arguments)
    stored_df = store_tokens(
        run(spark or build_session(), args.data_dir, STAGES[:-1]), args.output
    )
    stored_df.selectExpr("count(*) AS documents", "sum(n_tokens) AS tokens").show()


if __name__ == "__main__":
    main()
