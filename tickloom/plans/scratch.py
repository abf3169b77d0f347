"""Scratch space on shared storage, so that intermediate results survive executor loss."""

import re
import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tickloom.sources.files import Draft

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_temp_table_scope: ContextVar[list[Draft] | None] = ContextVar(
    "temporary_tables", default=None
)


def is_local(spark: SparkSession) -> bool:
    """Check whether Spark is running in local mode."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def get_scratch_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may fall back on a temporary one."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="tickloom-"))
    return context.getCheckpointDir()


def new_output_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the scratch root for output that is retained after the application exits."""
    return f"{get_scratch_root(spark)}/{prefix}-{uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a temporary Parquet table under the scratch root and read it back.

    Downstream steps then see identical values on every evaluation, even for floating-point sums. The table is
    deleted when the enclosing :func:`temporary_tables` block exits, or at application exit if there is none.
    """
    spark = rows.sparkSession
    table = Draft(spark, get_scratch_root(spark), "step")
    rows.write.parquet(table.path)
    _schedule_cleanup(table)
    return spark.read.schema(rows.schema).parquet(table.path)


def _schedule_cleanup(table: Draft) -> None:
    if (scope := _temp_table_scope.get()) is None:
        table.discard_on_exit()
    else:
        scope.append(table)


@contextmanager
def temporary_tables() -> Iterator[None]:
    """On exit, delete the tables that this thread materialized inside the block."""
    tables: list[Draft] = []
    token = _temp_table_scope.set(tables)
    try:
        yield
    finally:
        _temp_table_scope.reset(token)
        for table in tables:
            table.discard()


@contextmanager
def _enable_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup after each action. If blocks overlap, the first one entered restores the setting."""
    was_enabled = spark.conf.get(_SHUFFLE_CLEANUP_SETTING) == "true"
    if not was_enabled:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        if not was_enabled:
            spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "false")


def materialize_with_cleanup(
    spark: SparkSession, build_df: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``build_df`` and delete its shuffle files and intermediate tables."""
    with _enable_shuffle_cleanup(spark), temporary_tables():
        result = materialize(build_df())
        table = _temp_table_scope.get().pop()
    _schedule_cleanup(table)
    return result


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of a ``with`` block. Lineage is preserved, so lost blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
