"""Corpus-wide aggregation for keys whose cardinality is comparable to the corpus word count.

One Spark row per n-gram would be many times larger than the text. Instead, documents are packed into blocks of a few
megabytes. Each block pre-aggregates its keys and shuffles the encoded partial aggregates to the shards that own them.
Each shard merges them and returns the totals in each block's original key order, so neither positions nor keys need to
be shuffled back. Even a hot key is sent only once per block.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import partial, reduce
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    from_json,
    lit,
    monotonically_increasing_id,
    shiftright,
)

from tickloom.llm.arrays import sizes_to_bounds, factorize_keys, run_bounds
from tickloom.llm.texts import as_bytes, iter_chunks, use_small_batches
from tickloom.plans.scratch import materialize

BLOCK_BYTES = 8 << 20
KEYS_PER_SHARD = 1_000_000
# Above this limit, each task processes several blocks or shards sequentially.
_MAX_TASKS = 200_000
_COUNTER_BITS = 33
_ADDRESS_SCHEMA = "shard int, part int, block long"
_VARINT_LIMITS = np.array([1 << bits for bits in range(7, 63, 7)])

BlockAggregator = Callable[[int, pa.Table], tuple[np.ndarray, np.ndarray]]


def _serialize_blocks(
    batches: Iterator[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches, block_bytes):
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(
            sink, chunk.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")
        ) as writer:
            writer.write_table(chunk)
        yield pa.record_batch(
            {"n_bytes": [chunk.nbytes], "rows": [sink.getvalue().to_pybytes()]}
        )


def _deserialize_block(payload: pa.BinaryScalar) -> pa.Table:
    return pa.ipc.open_stream(
        payload.as_buffer(), options=pa.ipc.IpcReadOptions(use_threads=False)
    ).read_all()


def _slices(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    buffers = [
        None,
        pa.py_buffer((bounds * data.itemsize).astype(np.int32)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


def _encode_varints(matrix: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Encode the rows between consecutive bounds as one binary value of varints (7 bits per byte, low bits first)."""
    remaining = matrix.ravel()
    offsets = sizes_to_bounds(
        np.searchsorted(_VARINT_LIMITS, remaining, side="right") + 1
    )
    data = np.empty(offsets[-1], np.uint8)
    positions = offsets[:-1]
    while len(positions):
        has_more = remaining > 127
        data[positions] = remaining.astype(np.uint8) | has_more.view(np.uint8) << 7
        positions = positions.compress(has_more) + 1
        remaining = remaining.compress(has_more) >> 7
    return _slices(data, offsets[bounds * matrix.shape[1]])


def _decode_varints(column: pa.ChunkedArray, width: int) -> np.ndarray:
    data = np.frombuffer(b"".join(as_bytes(column)), np.uint8)
    positions = np.flatnonzero(data < 128)
    values = data[positions].astype(np.int64)
    pending = np.arange(len(positions))
    while len(positions):
        has_more = data[positions - 1] > 127
        positions = positions.compress(has_more) - 1
        pending = pending.compress(has_more)
        values[pending] = values[pending] << 7 | data[positions] & 127
    return values.reshape(-1, width)


def _emit_partial_aggregates(
    batches: Iterator[pa.RecordBatch], tally: BlockAggregator, shards: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part_id, block_id, payload in zip(
            batch["part"].to_pylist(), batch["block"].to_pylist(), batch["rows"]
        ):
            keys, values = tally(block_id, _deserialize_block(payload))
            shard_ids = ((keys >> 32) * shards >> 32).astype(np.int32)
            bounds = run_bounds(shard_ids)
            yield pa.record_batch(
                {
                    "shard": shard_ids[bounds[:-1]],
                    "part": np.full(len(bounds) - 1, part_id, np.int32),
                    "block": np.full(len(bounds) - 1, block_id),
                    "keys": _slices(keys, bounds),
                    "values": _encode_varints(values, bounds),
                }
            )


def _merge_partial_aggregates(
    partials: pa.Table, reducers: Sequence[np.ufunc]
) -> pa.Table:
    key_buffers = as_bytes(partials["keys"])
    distinct_keys, codes = factorize_keys(
        np.frombuffer(b"".join(key_buffers), np.uint64)
    )
    value_matrix = _decode_varints(partials["values"], len(reducers))
    totals = [
        np.full(len(distinct_keys), 0 if reducer is np.add else np.iinfo(np.int64).max)
        for reducer in reducers
    ]
    for reducer, total, values in zip(reducers, totals, value_matrix.T):
        reducer.at(total, codes, values.copy())
        values[:] = total[codes]
    n_keys = np.zeros(len(key_buffers), np.int64)
    n_keys[0] = np.count_nonzero(totals[0])
    encoded_totals = _encode_varints(
        value_matrix,
        sizes_to_bounds(np.array([len(keys) // 8 for keys in key_buffers])),
    )
    address = partials.select(["shard", "part", "block"])
    return address.append_column("totals", encoded_totals).append_column(
        "n_keys", pa.array(n_keys)
    )


def read_totals(aggregates: pa.Table, width: int) -> np.ndarray:
    """Decode one block's :meth:`Blocks.census` output into a matrix with a row of ``width`` totals per emitted key."""
    return _decode_varints(aggregates.sort_by("shard")["totals"], width)


def _block_partition_id() -> Column:
    """Extract the source partition id from the block id, whose low bits are a per-partition counter."""
    return shiftright("block", _COUNTER_BITS).cast("int")


class Blocks:
    """Rows with a non-null ``text``, materialized as compressed blocks so that every pass reads the same blocks."""

    def __init__(self, table: DataFrame):
        self._table = table
        self._cores = table.sparkSession.sparkContext.defaultParallelism
        partition_stats = (
            table.groupBy(_block_partition_id())
            .agg(count("*"), F.sum("n_bytes"))
            .toArrow()
        )
        partition_ids, counts, sizes = (
            column.to_numpy() for column in partition_stats.columns
        )
        self.count = int(counts.sum())
        self.n_bytes = int(sizes.sum())
        self._first_blocks = sizes_to_bounds(
            np.bincount(partition_ids, counts)
        ).tolist()

    @classmethod
    def of(cls, *parts: DataFrame, block_bytes: int = BLOCK_BYTES) -> "Blocks":
        """Serialize each DataFrame into separate blocks. A block exceeds ``block_bytes`` by at most its last row."""
        use_small_batches(parts[0].sparkSession)
        serialize = partial(_serialize_blocks, block_bytes=block_bytes)
        block_dfs = (
            df.mapInArrow(serialize, "n_bytes long, rows binary").withColumn(
                "part", lit(part_id)
            )
            for part_id, df in enumerate(parts)
        )
        table = reduce(DataFrame.unionByName, block_dfs).withColumn(
            "block", monotonically_increasing_id()
        )
        return cls(materialize(table))

    def part(self, part_id: int) -> "Blocks":
        """Return only the blocks built from the input DataFrame at index ``part_id``."""
        return Blocks(self._table.filter(col("part") == part_id))

    def census(
        self, tally: BlockAggregator, reducers: Sequence[np.ufunc], bytes_per_key: float
    ) -> DataFrame:
        """Aggregate values by key across all blocks, for use with :meth:`visit` and :func:`read_totals`.

        Each output row identifies its destination by ``block`` and ``part``. The ``n_keys`` column sums to the number
        of distinct keys whose first total is not 0.

        Args:
            tally: Given a block's id and rows, returns its distinct hashed keys in ascending order, and a matrix
                with one row of non-negative values per key.
            reducers: ``np.add`` or ``np.minimum``, for each column of that matrix.
            bytes_per_key: Estimated bytes of text per key. Only affects the number of shards.
        """
        shards = max(ceil(self.n_bytes / bytes_per_key / KEYS_PER_SHARD), self._cores)
        partials = self._table.mapInArrow(
            partial(_emit_partial_aggregates, tally=tally, shards=shards),
            f"{_ADDRESS_SCHEMA}, keys binary, values binary",
        )
        by_shard = partials.repartitionById(min(shards, _MAX_TASKS), "shard").groupBy(
            "shard"
        )
        return by_shard.applyInArrow(
            lambda group: _merge_partial_aggregates(group, reducers),
            f"{_ADDRESS_SCHEMA}, totals binary, n_keys long",
        )

    def visit(
        self,
        df: DataFrame,
        use: Callable[[int, pa.Table, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Cogroup with ``df`` on ``block`` and call ``use`` with each block's id, its rows, and its rows of ``df``."""

        def process_block(block: pa.Table, matching_rows: pa.Table) -> pa.Table:
            return use(
                block["block"][0].as_py(),
                _deserialize_block(block["rows"][0]),
                matching_rows,
            )

        blocks = self._by_block(self._table.select("block", "rows"))
        return blocks.cogroup(self._by_block(df)).applyInArrow(process_block, schema)

    def _by_block(self, df: DataFrame) -> GroupedData:
        """Group by block with one partition per block, since hash partitioning would distribute blocks unevenly."""
        offset = from_json(lit(str(self._first_blocks)), "array<int>")[
            _block_partition_id()
        ]
        indexed = df.withColumn(
            "place",
            offset + col("block").bitwiseAND((1 << _COUNTER_BITS) - 1).cast("int"),
        )
        return indexed.repartitionById(
            min(max(self.count, 1), _MAX_TASKS), "place"
        ).groupBy("place")
