"""Queries that run each operator with its production settings over the full corpus in a data directory."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    crc32,
    length,
    lit,
    sha2,
    size,
    sort_array,
)

from tickloom.llm import recipes
from tickloom.llm.decontamination import find_contamination
from tickloom.llm.exact_dedup import find_exact_duplicates
from tickloom.llm.language_model import score_documents
from tickloom.llm.license_templates import KEY_PHRASES, TEMPLATES
from tickloom.llm.licenses import find_licenses
from tickloom.llm.mixing import plan_mixture
from tickloom.llm.quality import resample_by_labels
from tickloom.llm.repeats import remove_repeats
from tickloom.llm.simhash import find_near_duplicates
from tickloom.llm.tables import read_corpus_table
from tickloom.llm.token_store import write_token_store
from tickloom.llm.url_filter import classify_urls, build_page_lexicon
from tickloom.plans.passes import repartition_to_all_cores
from tickloom.plans.scratch import new_output_path

logger = logging.getLogger(__name__)

# DuckDB equivalent of exact_duplicate_groups.
EXACT_DUPLICATE_GROUPS_SQL = r"""
WITH hashed AS (
    SELECT doc_id, length(coalesce(text, '')) AS code_points,
           sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g')) AS text_sha256
    FROM documents
)
SELECT doc_id, first_value(doc_id) OVER copies AS keep_id, count(*) OVER (PARTITION BY text_sha256) AS group_size,
       row_number() OVER copies = 1 AS kept, text_sha256
FROM hashed
WINDOW copies AS (PARTITION BY text_sha256 ORDER BY code_points DESC, doc_id)
"""


def _read_repartitioned_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return repartition_to_all_cores(
        read_corpus_table(spark, sf_dir, "documents"), "doc_id"
    )


def exact_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Map each document to the representative of its exact-duplicate group, ignoring whitespace."""
    return find_exact_duplicates(read_corpus_table(spark, sf_dir, "documents"))


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's probability under a trigram model trained on 80% of the corpus."""
    is_held_out = crc32(col("doc_id").cast("string")) % 5 == 1
    return score_documents(
        _read_repartitioned_documents(spark, sf_dir), is_held_out
    ).scores


def license_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's license labels and best match score. ``base`` metrics cover only the three key phrases."""
    base_spans = F.filter(
        "spans",
        lambda span: span.template.isin(
            [TEMPLATES.index(phrase) for phrase in KEY_PHRASES]
        ),
    )
    matches = find_licenses(
        _read_repartitioned_documents(spark, sf_dir), TEMPLATES
    ).withColumn("base", base_spans)
    return matches.select(
        "doc_id",
        "n_words",
        size("base").cast("long").alias("n_base"),
        array_min("base.first_word").alias("first_word"),
        array_max("base.first_word").alias("last_word"),
        array_join(sort_array(array_distinct("base.label")), ",").alias("base_labels"),
        array_join(sort_array(array_distinct("spans.label")), ",").alias("labels"),
        coalesce(array_max("spans.score"), lit(0.0)).alias("score"),
    )


def source_mixture(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the documents of a training mixture, with one row per epoch in which each is sampled."""
    return plan_mixture(
        read_corpus_table(spark, sf_dir, "documents"), recipes.REPEATING_MIXTURE
    ).draws()


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Check each document for benchmark items, either verbatim or with different numbers, names and units."""
    matches = find_contamination(
        _read_repartitioned_documents(spark, sf_dir),
        read_corpus_table(spark, sf_dir, "benchmark"),
    )
    return matches.withColumn(
        "item_ids", array_join(col("item_ids").cast("array<string>"), ",")
    )


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Allow or block each page using the URL rules, falling back to a classifier seeded with spam keywords."""
    pages = read_corpus_table(spark, sf_dir, "pages")
    rules = spark.createDataFrame(
        recipes.URL_RULES, "host string, path string, verdict string"
    )
    verdicts = classify_urls(
        pages, rules, build_page_lexicon(pages), seeds=recipes.URL_SEEDS
    )
    return verdicts.withColumn("tokens", array_join("tokens", " "))


def simhash_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    return find_near_duplicates(
        _read_repartitioned_documents(spark, sf_dir), **recipes.SIMHASH_OPTIONS
    )


def repeated_text_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report how much of each document repeats 100 or more bytes of earlier text, with a hash of the remainder."""
    return remove_repeats(
        _read_repartitioned_documents(spark, sf_dir), min_bytes=100
    ).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def quality_selection(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's importance weight and whether resampling for high-quality, non-toxic text selects it."""
    labels = read_corpus_table(spark, sf_dir, "labels")
    return resample_by_labels(
        _read_repartitioned_documents(spark, sf_dir), labels, **recipes.QUALITY_OPTIONS
    ).decisions()


def store_tokens(docs: DataFrame, output_dir: str | None = None) -> DataFrame:
    """Write a token store, by default in the shared directory, and return each document's token range and checksum."""
    output_dir = output_dir or new_output_path(docs.sparkSession, "tokens")
    stored_docs = write_token_store(
        docs, output_dir, recipes.tokenizer_file(), recipes.EOS_TOKEN_ID
    ).documents()
    logger.info("wrote the token store %s", output_dir)
    return stored_docs.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def token_checksums(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Tokenize the full corpus and return per-document checksums. See :func:`store_tokens`."""
    return store_tokens(read_corpus_table(spark, sf_dir, "documents"))
