"""Exact deduplication by a tree merge of sorted digest runs, using only built-in Spark functions.

Each input partition starts with one run of digests; the ``holder`` column tracks an entry's current partition. In each
round, partitions whose ids differ only in that round's bits exchange runs: an entry moves to the partition whose id
matches its digest in those bits. Each digest is therefore reduced along its own binomial tree, which keeps partitions
balanced. After each exchange, a partition merges the runs it received in digest order and keeps one entry per text.

Texts are read once and never shuffled. A large duplicate group shrinks to one entry per partition in the first round.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnull,
    length,
    lit,
    lower,
    monotonically_increasing_id,
    octet_length,
    replace,
    sha2,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    unhex,
    when,
    xxhash64,
)

from tickloom.llm.tables import (
    WHITE_SPACE,
    skew_aware_join,
    doc_key,
    select_id_and_text,
    keep_group_representatives,
)
from tickloom.plans.scratch import materialize

# Runs are sorted by the short digest. To guard against collisions, entries merge only if length and SHA-256 also match.
_DEDUP_KEYS = ["digest", "n_bytes", "sha256"]


def _compute_digests(
    docs: DataFrame, digest_bits: int, **extra_columns: Column
) -> DataFrame:
    normalized_text = reduce(
        lambda text, space: replace(text, lit(space)), WHITE_SPACE, col("text")
    )
    texts = select_id_and_text(docs).withColumns(
        {"n_chars": length("text"), "bare": normalized_text, **extra_columns}
    )
    return texts.select(
        spark_partition_id().alias("holder"),
        monotonically_increasing_id().alias("row"),
        "doc_id",
        "n_chars",
        shiftrightunsigned(xxhash64("bare"), 64 - digest_bits).alias("digest"),
        octet_length("bare").alias("n_bytes"),
        unhex(sha2("bare", 256)).alias("sha256"),
        *extra_columns,
    )


def _exchange_and_merge(runs: DataFrame, n_partitions: int, settled: int) -> DataFrame:
    """Run one merge round, after which each entry's partition id matches its digest in the ``settled`` bit mask."""
    target_partition = (
        col("holder")
        .bitwiseAND(~settled)
        .bitwiseOR(col("digest").bitwiseAND(settled).cast("int"))
    )
    return (
        runs.withColumn("holder", target_partition)
        .repartitionById(n_partitions, "holder")
        .sortWithinPartitions("holder", *_DEDUP_KEYS)
        .groupBy("holder", *_DEDUP_KEYS)
        .agg(F.min("best").alias("best"), F.sum("group_size").alias("group_size"))
    )


def _tree_merge(digests: DataFrame, fan_in: int) -> DataFrame:
    """Return one entry per distinct text, with its ``best`` row and ``group_size``."""
    parallelism = digests.sparkSession.sparkContext.defaultParallelism
    n_partitions = (
        1
        << max(
            digests.agg(F.max("holder")).first()[0] or 0, parallelism - 1, 1
        ).bit_length()
    )
    rank_key = struct(
        (-col("n_chars")).alias("brevity"),
        isnull("doc_id").alias("no_id"),
        "doc_id",
        "row",
    )
    runs = digests.select(
        "holder", *_DEDUP_KEYS, rank_key.alias("best"), lit(1).alias("group_size")
    )
    merge_width = 1
    while merge_width < n_partitions:
        merge_width = min(merge_width * fan_in, n_partitions)
        runs = _exchange_and_merge(runs, n_partitions, settled=merge_width - 1)
    return runs


def _assign_duplicate_groups(
    docs: DataFrame, fan_in: int, digest_bits: int, **extra_columns: Column
) -> DataFrame:
    """Return each row's digests and ``extra_columns``, plus its group's ``best`` and ``group_size`` if duplicated."""
    if fan_in < 2 or fan_in.bit_count() != 1:
        raise ValueError(f"fan_in must be a power of two above 1, got {fan_in}")
    digests = materialize(_compute_digests(docs, digest_bits, **extra_columns))
    groups = materialize(
        _tree_merge(digests, fan_in).filter("group_size > 1").drop("holder")
    )
    return skew_aware_join(digests, groups, _DEDUP_KEYS, "group_size", "left")


def find_exact_duplicates(
    docs: DataFrame, *, fan_in: int = 4, digest_bits: int = 64
) -> DataFrame:
    """Group documents whose texts are identical after removing ASCII whitespace, and pick a representative per group.

    The document with the most code points in its original text is kept, with ties broken by smallest id (nulls last).
    Null texts are treated as empty, and long texts are hashed without truncation. Identical rows are ordinary
    duplicates: all are counted and returned, and at most one is ``kept``. Empty input produces empty output, and other
    columns are ignored.

    Args:
        fan_in: The number of runs a partition merges per round; a power of two. Higher values mean fewer rounds.
        digest_bits: The width of the digest used to sort and partition the runs. Does not affect the result.

    Returns:
        For each row: ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``, the hash of the text
        with whitespace removed.
    """
    is_unique = isnull("group_size")
    return _assign_duplicate_groups(docs, fan_in, digest_bits).select(
        "doc_id",
        when(is_unique, col("doc_id")).otherwise(col("best.doc_id")).alias("keep_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
        (is_unique | (col("best.row") == col("row"))).alias("kept"),
        lower(F.hex("sha256")).alias("text_sha256"),
    )


def drop_exact_duplicates(docs: DataFrame, *, fan_in: int = 4) -> DataFrame:
    """Return the rows that :func:`find_exact_duplicates` marks as ``kept``, preserving all columns."""
    is_representative = col("best.row") == col("row")

    def find_group_members() -> DataFrame:
        return (
            _assign_duplicate_groups(docs, fan_in, 64, doc_key=doc_key())
            .filter("group_size > 1")
            .withColumn("stays", is_representative)
        )

    return keep_group_representatives(docs, find_group_members)
