"""Corpus tables, and helpers for joining results back to documents."""

from collections.abc import Callable, Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    coalesce,
    col,
    concat_ws,
    count,
    lit,
    min_by,
    struct,
    to_json,
    translate,
    xxhash64,
)

from tickloom.functions.columns import ColumnOrName
from tickloom.plans.joins import lookup_join
from tickloom.plans.scratch import materialize_with_cleanup
from tickloom.sources.schemas import table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "pages": "page_id bigint, url string, html string",
    "benchmark": "item_id bigint, text string",
    "labels": "doc_id bigint, quality bigint, toxic bigint",
}

WHITE_SPACE = " \t\n\x0b\x0c\r"

MOST_BROADCAST_BYTES = 16 << 20
MOST_BROADCAST_KEYS = 100_000


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table from a data directory."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce("text", lit(""))


def lower_ascii(text: ColumnOrName) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def select_id_and_text(docs: DataFrame, *extra_columns: Column) -> DataFrame:
    """Select ``doc_id``, ``text`` and ``extra_columns``, so other input columns cannot collide with internal ones."""
    return docs.select(
        col("doc_id").cast("long"), text_or_empty().alias("text"), *extra_columns
    )


def doc_identity_hash() -> Column:
    """Hash the id and text to distinguish documents with duplicate or null ids."""
    return xxhash64(col("doc_id").cast("long"), text_or_empty())


def doc_key() -> Column:
    """Build a non-null join key shared only by rows with the same id and text."""
    return concat_ws(":", col("doc_id").cast("long"), xxhash64(text_or_empty())).alias(
        "doc_key"
    )


def wrap_rows_in_struct(docs: DataFrame) -> DataFrame:
    """Pack each row into a ``row`` struct alongside its ``doc_key``. Unpack with ``select("row.*")``."""
    return docs.select(struct("*").alias("row"), doc_key())


def broadcast_or_salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    spread: ColumnOrName,
    how: str = "inner",
) -> DataFrame:
    """Join a materialized ``lookup``, broadcasting up to ``MOST_BROADCAST_BYTES`` and otherwise salting by ``spread``."""
    return lookup_join(rows, lookup, [key], spread, how, MOST_BROADCAST_BYTES)


def skew_aware_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], size: str, how: str
) -> DataFrame:
    """Inner or left join a materialized, fixed-width ``lookup`` with unique keys and per-key row counts in ``size``.

    Hot keys, with at least ``1 / MOST_BROADCAST_KEYS`` of those rows, are broadcast so their rows are never shuffled.
    There are at most ``MOST_BROADCAST_KEYS`` hot keys, and no other key is large enough to skew a shuffle.
    """
    n_keys, total_rows = lookup.agg(count("*"), F.sum(size)).first()
    if n_keys <= MOST_BROADCAST_KEYS:
        return rows.join(broadcast(lookup), list(keys), how)
    is_hot = col(size) >= total_rows / MOST_BROADCAST_KEYS
    hot_lookup = broadcast(lookup.filter(is_hot))
    cold_joined = rows.join(hot_lookup, list(keys), "left_anti").join(
        lookup.filter(~is_hot), list(keys), how
    )
    return rows.join(hot_lookup, list(keys)).unionByName(cold_joined)


def keep_group_representatives(
    docs: DataFrame, get_group_members: Callable[[], DataFrame]
) -> DataFrame:
    """Drop all but one row of each duplicate group, preserving all columns.

    ``get_group_members`` returns one row per group member: its ``doc_key``, and ``stays``, whether to keep that key.
    """

    def find_duplicate_keys() -> DataFrame:
        keys = (
            get_group_members()
            .groupBy("doc_key")
            .agg(bool_or("stays").alias("stays"), count("*").alias("rows"))
        )
        return keys.filter("NOT stays OR rows > 1").drop("rows")

    rows = wrap_rows_in_struct(docs)
    keys = materialize_with_cleanup(docs.sparkSession, find_duplicate_keys)
    deduplicated = broadcast_or_salted_join(
        rows, keys, "doc_key", "doc_key", "left_anti"
    )
    tied_keys = keys.filter("stays")
    if not tied_keys.isEmpty():
        # If several rows share a representative's id and text, keep only one of them.
        tied_rows = broadcast_or_salted_join(
            rows, tied_keys, "doc_key", "doc_key", "left_semi"
        )
        deduplicated = deduplicated.unionByName(
            tied_rows.groupBy("doc_key").agg(min_by("row", to_json("row")).alias("row"))
        )
    return deduplicated.select("row.*")
