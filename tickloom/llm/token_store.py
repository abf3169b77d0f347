"""Token ids for training, stored as one wavelet matrix per shard.

A store is a directory with two tables, both written by Spark, so it works on any file system and survives task retries:

- ``shards`` has one single-row, Zstandard-compressed Parquet file per shard. It holds the bit planes and alphabet of a
  :class:`WaveletMatrix`, and the ids and boundaries of the shard's documents. Each file is self-contained.
- ``offsets`` records the number of tokens before each *part*, the consecutive shards written by one task.

The same bit planes serve document reads, token lookups by position, counts and occurrences. There is no other index.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from math import ceil
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    exists,
    lit,
    make_valid_utf8,
    octet_length,
    spark_partition_id,
    xxhash64,
)

from tickloom.llm.bits import BitVector
from tickloom.llm.tables import broadcast_or_salted_join, select_id_and_text
from tickloom.llm.texts import iter_chunks, use_small_batches
from tickloom.llm.tokenizing import Encoder
from tickloom.llm.wavelet import WaveletMatrix
from tickloom.plans.ordered import Ordering, running_sum
from tickloom.plans.scratch import materialize, temporary_tables

SHARD_BYTES = 8 << 20
_TASK_BYTES = 256 << 20
_SHARDS_SCHEMA = (
    "part long, offset_in_part long, n_tokens long, doc_ids array<long>, bounds array<long>, "
    "alphabet array<long>, planes array<binary>"
)


def _shard_columns(docs: pa.Table, encoder: Encoder, end_id: int) -> dict:
    ids, bounds = encoder.encode(docs["text"])
    ids = np.insert(ids, bounds[1:], end_id)
    # Arrow's memory pool would otherwise retain freed memory while NumPy allocates the same amount again.
    pa.default_memory_pool().release_unused()
    matrix = WaveletMatrix.of(ids)
    return {
        "n_tokens": [len(ids)],
        "doc_ids": pa.array([docs["doc_id"].to_pylist()], pa.list_(pa.int64())),
        "bounds": [bounds + np.arange(len(bounds))],
        "alphabet": [matrix.alphabet],
        "planes": [[plane.words.tobytes() for plane in matrix.planes]],
    }


def _build_shards(
    batches: Iterator[pa.RecordBatch],
    definition: Broadcast,
    end_id: int,
    shard_bytes: int,
) -> Iterator[pa.RecordBatch]:
    encoder, offset = Encoder(definition.value), 0
    for docs in iter_chunks(batches, shard_bytes):
        shard = _shard_columns(docs, encoder, end_id)
        yield pa.record_batch(
            {"part": [TaskContext.get().partitionId()], "offset_in_part": [offset]}
            | shard
        )
        offset += shard["n_tokens"][0]


class _Shard(NamedTuple):
    offset: int
    doc_ids: pa.Array
    bounds: np.ndarray
    matrix: WaveletMatrix

    def locate(self, indices: np.ndarray) -> dict:
        doc_indices = np.searchsorted(self.bounds, indices, side="right") - 1
        return {
            "position": self.offset + indices,
            "doc_id": self.doc_ids.take(doc_indices),
            "place": indices - self.bounds[doc_indices],
        }


def _open_shards(
    batches: Iterator[pa.RecordBatch], use: Callable[[_Shard], dict]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_struct_array():
            n_tokens = row["n_tokens"].as_py()
            planes = [
                BitVector(np.frombuffer(plane.as_buffer(), "<u8"), n_tokens)
                for plane in row["planes"]
            ]
            matrix = WaveletMatrix(row["alphabet"].values.to_numpy(), planes)
            shard = _Shard(
                row["offset"].as_py(),
                row["doc_ids"].values,
                row["bounds"].values.to_numpy(),
                matrix,
            )
            yield pa.record_batch(use(shard))


@dataclass(frozen=True)
class TokenStore:
    """Reader for the store in ``folder``. A token's ``position`` is its global index, ``place`` its in-document one."""

    spark: SparkSession
    folder: str

    def _shards(self) -> DataFrame:
        offsets = self.spark.read.schema("part long, offset long").parquet(
            f"{self.folder}/offsets"
        )
        shards = self.spark.read.schema(_SHARDS_SCHEMA).parquet(f"{self.folder}/shards")
        joined = broadcast_or_salted_join(shards, offsets, "part", "offset_in_part")
        return joined.withColumn("offset", col("offset") + col("offset_in_part"))

    def documents(self) -> DataFrame:
        """Return each document's ``doc_id``, ``start`` position, ``n_tokens`` and ``ids`` (little-endian uint32)."""

        def unpack_documents(shard: _Shard) -> dict:
            ids = [
                doc_tokens.tobytes()
                for doc_tokens in np.split(shard.matrix.unpack(), shard.bounds[1:-1])
            ]
            starts = shard.offset + shard.bounds[:-1]
            return {
                "doc_id": shard.doc_ids,
                "start": starts,
                "n_tokens": np.diff(shard.bounds),
                "ids": ids,
            }

        schema = "doc_id long, start long, n_tokens long, ids binary"
        return self._shards().mapInArrow(
            partial(_open_shards, use=unpack_documents), schema
        )

    def tokens_at(self, positions: Sequence[int]) -> DataFrame:
        """Return ``position``, ``doc_id``, ``place`` and ``token`` for each position, skipping those out of range."""
        targets = np.array(positions, np.int64)

        def look_up_tokens(shard: _Shard) -> dict:
            indices = (
                targets[
                    (targets >= shard.offset)
                    & (targets < shard.offset + shard.bounds[-1])
                ]
                - shard.offset
            )
            return shard.locate(indices) | {"token": shard.matrix.access(indices)}

        pos_col = lit(targets.tolist()).cast("array<long>")
        shards = self._shards().filter(
            exists(pos_col, lambda x: (x - col("offset")).between(0, col("n_tokens")))
        )
        schema = "position long, doc_id long, place long, token long"
        return shards.mapInArrow(partial(_open_shards, use=look_up_tokens), schema)

    def counts(self, tokens: Sequence[int]) -> DataFrame:
        """Return the ``count`` of each distinct requested ``token``. An empty store returns no rows."""
        token_ids = np.unique(np.array(tokens, np.int64))

        def count_tokens(shard: _Shard) -> dict:
            return {
                "token": token_ids,
                "count": np.array(
                    [shard.matrix.count(token) for token in token_ids], np.int64
                ),
            }

        shard_counts = self._shards().mapInArrow(
            partial(_open_shards, use=count_tokens), "token long, count long"
        )
        return shard_counts.groupBy("token").agg(F.sum("count").alias("count"))

    def occurrences(self, token: int) -> DataFrame:
        """Return the ``position``, ``doc_id`` and ``place`` of every occurrence of a token."""
        find_occurrences = partial(
            _open_shards,
            use=lambda shard: shard.locate(shard.matrix.occurrences(token)),
        )
        return self._shards().mapInArrow(
            find_occurrences, "position long, doc_id long, place long"
        )


def write_token_store(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int,
    *,
    shard_bytes: int = SHARD_BYTES,
) -> TokenStore:
    """Encode the documents, append ``end_id`` to each, and write them to a new store in ascending id order.

    A null or empty text encodes to just ``end_id``, and long texts are never truncated or split. Null ids sort last,
    and documents that share an id are ordered by a hash of their text. Duplicate rows are kept. Empty input creates an
    empty store, and extra columns are ignored. An existing store is never overwritten.

    Args:
        tokenizer_file: A JSON file in the ``tokenizers`` library's format. It only needs to exist on the driver.
        shard_bytes: Target text size per shard. A shard ends with the document that reaches this size.
    """
    spark = docs.sparkSession
    use_small_batches(spark)
    definition = spark.sparkContext.broadcast(Path(tokenizer_file).read_text("utf-8"))
    texts = select_id_and_text(docs, spark_partition_id().alias("origin"))
    n_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    n_partitions = max(
        ceil(n_bytes / _TASK_BYTES), spark.sparkContext.defaultParallelism
    )
    # Including the source partition id lets even large runs of identical rows be split across tasks.
    sort_keys = [asc_nulls_last("doc_id"), xxhash64("text"), "origin"]
    sorted_texts = texts.repartitionByRange(
        n_partitions, *sort_keys
    ).sortWithinPartitions(*sort_keys)
    shards = sorted_texts.select(
        "doc_id", make_valid_utf8("text").alias("text")
    ).mapInArrow(
        partial(
            _build_shards, definition=definition, end_id=end_id, shard_bytes=shard_bytes
        ),
        _SHARDS_SCHEMA,
    )
    shards.write.options(compression="zstd", maxRecordsPerFile=1).parquet(
        f"{folder}/shards"
    )

    written_shards = spark.read.schema(_SHARDS_SCHEMA).parquet(f"{folder}/shards")
    with temporary_tables():
        part_sizes = materialize(
            written_shards.groupBy("part").agg(F.sum("n_tokens").alias("n_tokens"))
        )
        offsets = Ordering(part_sizes, ["part"], size=n_partitions).running(
            offset=running_sum("n_tokens").before()
        )
        offsets.select("part", "offset").write.parquet(f"{folder}/offsets")
    return TokenStore(spark, folder)
