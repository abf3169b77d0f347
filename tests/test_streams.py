"""Tests that streams produce the same results regardless of micro-batch boundaries and restarts."""

import json
import logging
import os
import time
from collections.abc import Callable
from functools import partial
from pathlib import Path
from threading import Event

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from tests.support import arrow_table, assert_rows_equal, at, frame
from tickloom.functions.times import HOUR, SECOND
from tickloom.jobs.system import MarketSystem
from tickloom.queries.defaults import CLOCK
from tickloom.sources.files import Location
from tickloom.sources.schemas import (
    MESSAGE_SCHEMA,
    SCHEMAS,
    TRADE_SCHEMA,
    read_table,
    table_path,
)
from tickloom.sources.store import (
    PRICE_TABLE,
    ROLLUP_TABLE,
    TRADE_LOG,
    TableLayout,
    Table,
)
from tickloom.streaming.alerts import ALERT_TABLE, start_whale_alerts
from tickloom.streaming.batches import CATCH_UP
from tickloom.streaming.capture import start_quote_capture, start_trade_capture
from tickloom.streaming.deliveries import DELIVERY_LOG, start_unique_trades
from tickloom.streaming.leaderboard import start_leaderboard
from tickloom.streaming.matches import MATCH_TABLE, start_quote_matching
from tickloom.streaming.prices import start_price_updates, start_quote_audit
from tickloom.streaming.relay import start_quote_relay, start_trade_relay
from tickloom.streaming.rollups import start_hourly_rollups


class StreamHarness:
    """Streaming test harness with a manually populated source directory and sibling target and checkpoint directories."""

    def __init__(self, spark, base_dir: Path, data_dir: str = ""):
        self.spark = spark
        self.folder = base_dir
        self.data_dir = data_dir
        self.source, self.target, self.progress = (
            str(base_dir / name) for name in ("source", "target", "progress")
        )
        Path(self.source).mkdir(parents=True)
        self._files = 0

    def deliver(self, batch: pa.Table) -> Path:
        self._files += 1
        path = Path(self.source) / f"{self._files}.parquet"
        pq.write_table(batch, path)
        os.utime(path, (self._files, self._files))
        return path

    def parts(self, name: str) -> list[pa.Table]:
        """Read a table from the data directory, sort it by its first column and split it into three batches."""
        table = pq.read_table(table_path(self.data_dir, name))
        table, num_rows = table.sort_by(table.column_names[0]), len(table)
        return [
            table[: num_rows // 2],
            table[num_rows // 2 : num_rows * 3 // 4],
            table[num_rows * 3 // 4 :],
        ]

    def run(self, start: Callable, **options) -> None:
        source = f"{self.source}?maxFilesPerTrigger=1"
        start(
            self.spark, source, self.target, self.progress, CATCH_UP, **options
        ).awaitTermination()

    def forget_last_batch(self) -> None:
        """Delete the last checkpoint commit to simulate a crash after a batch was written but before it was committed."""
        last_commit = max(Path(self.progress, "commits").glob("[0-9]"))
        for file in last_commit.parent.glob(f"*{last_commit.name}*"):
            file.unlink()

    def run_with_crash(self, start: Callable, name: str, **options) -> None:
        """Run three micro-batches, replaying the second after a simulated crash."""
        first, second, third = self.parts(name)
        self.deliver(first)
        self.deliver(second)
        self.run(start, **options)
        self.forget_last_batch()
        self.deliver(third)
        self.run(start, **options)

    def stored(self, layout: TableLayout) -> Table:
        return Table(self.spark, self.target, layout)


def run_table_stream(
    start: Callable, name: str, layout: TableLayout, harness: StreamHarness, **options
) -> DataFrame:
    harness.run_with_crash(start, name, **options)
    return harness.stored(layout).read()


def run_capture_stream(start: Callable, name: str, harness: StreamHarness) -> DataFrame:
    harness.run_with_crash(start, name)
    return harness.spark.read.parquet(harness.target)


def run_relay_stream(start: Callable, name: str, harness: StreamHarness) -> DataFrame:
    return run_capture_stream(start, name, harness).drop("received_at")


def run_prices_in_reverse(harness: StreamHarness) -> DataFrame:
    price_table = harness.stored(PRICE_TABLE).create(
        read_table(harness.spark, harness.data_dir, "current_price")
    )
    for batch in reversed(harness.parts("quote_feed")):
        harness.deliver(batch)
    harness.run(start_price_updates)
    harness.forget_last_batch()
    harness.run(start_price_updates)
    return price_table.read().drop("seq", "pos")


def run_alert_stream(harness: StreamHarness) -> DataFrame:
    history_df = read_table(harness.spark, harness.data_dir, "historical_trades")
    return run_table_stream(
        start_whale_alerts, "trade_ticks", ALERT_TABLE, harness, history=history_df
    )


def run_matching_at_uneven_rates(harness: StreamHarness) -> DataFrame:
    quote_harness = StreamHarness(harness.spark, harness.folder / "quotes")
    run_matching = partial(
        harness.run,
        start_quote_matching,
        quote_source=quote_harness.source,
        period=12 * HOUR,
    )
    trade_batches = harness.parts("trade_ticks")
    quote_batches = harness.parts("quote_ticks")
    harness.deliver(trade_batches[0])
    quote_harness.deliver(quote_batches[0])
    run_matching()
    harness.forget_last_batch()
    harness.deliver(pa.concat_tables(trade_batches[1:]))
    run_matching()
    quote_harness.deliver(pa.concat_tables(quote_batches))
    run_matching()
    return harness.stored(MATCH_TABLE).read().drop("received_at")


def run_end_to_end(harness: StreamHarness) -> DataFrame:
    quote_harness = StreamHarness(harness.spark, harness.folder / "quotes")
    for hours_early, trade_batch, quote_batch in zip(
        (30, 1, 0), harness.parts("trade_feed"), harness.parts("quote_feed")
    ):
        harness.deliver(trade_batch)
        quote_harness.deliver(quote_batch)
        dashboard_df = MarketSystem(harness.spark, harness.target).catch_up(
            harness.source, quote_harness.source, CLOCK - hours_early * HOUR
        )
    return dashboard_df


@pytest.fixture
def rig(spark, tmp_path) -> StreamHarness:
    return StreamHarness(spark, tmp_path)


def make_message(seq: int, *elements: dict, action: str = "insert") -> pa.Table:
    return arrow_table(
        MESSAGE_SCHEMA,
        [(seq, at("10:00"), json.dumps({"action": action, "data": elements}))],
    )


def make_trade(trade_id: str, volume: float = 1.0, day: str = "2024-01-01") -> dict:
    return {
        "trdMatchID": trade_id,
        "symbol": "AAA",
        "foreignNotional": volume,
        "timestamp": f"{day}T10:00:00Z",
    }


def make_quote(bid: float, second: int = 0) -> dict:
    return {
        "symbol": "AAA",
        "bidPrice": bid,
        "timestamp": f"2024-01-01T10:00:0{second}Z",
    }


def trade_ticks(*rows: tuple[int, str, str, float]) -> pa.Table:
    return arrow_table(
        SCHEMAS["trade_ticks"],
        [
            {
                "seq": seq,
                "trade_id": trade_id,
                "symbol": "AAA",
                "trade_time": at(trade_time),
                "foreign_notional": volume,
            }
            for seq, trade_id, trade_time, volume in rows
        ],
    )


def test_quote_stream_logs_each_batch_and_skips_empty_writes(rig, caplog):
    rig.deliver(
        make_message(
            1, make_quote(2.0, second=2), *(make_quote(1.0, second=1) for _ in range(6))
        )
    )
    rig.deliver(make_message(2, make_quote(9.0, second=9), action="partial"))
    with caplog.at_level(logging.INFO, "tickloom"):
        rig.run(start_price_updates)
    assert "batch 0, 7 quotes" in caplog.text and caplog.text.count("Row(") == 5
    assert f"batch 1 of {rig.progress} has 0 rows" in caplog.text
    price_table = rig.stored(PRICE_TABLE)
    assert price_table.version().number == 2
    assert_rows_equal(price_table.read().select("buyprice"), [(2.0,)])


def test_write_failure_is_logged_and_stops_stream_and_restart_skips_missing_files(
    rig, caplog, monkeypatch
):
    def fail_upsert(*_):
        raise OSError("disk full")

    failed_batch_file = rig.deliver(make_message(1, make_quote(1.0)))
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="disk full"
    ):
        patch.setattr(Table, "upsert", fail_upsert)
        rig.run(start_price_updates)
    assert "could not be stored" in caplog.text and "disk full" in caplog.text

    failed_batch_file.unlink()
    rig.deliver(make_message(2, make_quote(2.0)))
    rig.run(start_price_updates)
    assert_rows_equal(rig.stored(PRICE_TABLE).read().select("buyprice"), [(2.0,)])


def make_log_with_two_writes(harness: StreamHarness) -> Table:
    initial_rows = [
        ("a", "AAA", 1.0, at("2023-06-01 00:00")),
        ("a", "AAA", 1.0, at("09:00")),
        (None, "AAA", 1.0, at("09:00")),
    ]
    trade_log = harness.stored(TRADE_LOG).create(
        frame(harness.spark, TRADE_SCHEMA, initial_rows)
    )
    trade_log.commit(frame(harness.spark, TRADE_SCHEMA, [("b", "AAA", 1.0, None)]))
    return trade_log


def make_trade_channel_message(seq: int, *elements: dict) -> pa.Table:
    payload = json.dumps({"table": "trade", "action": "insert", "data": elements})
    return arrow_table(MESSAGE_SCHEMA, [(seq, at("10:00"), payload)])


def test_interrupted_capture_preserves_file_order_for_downstream_streams(
    rig, monkeypatch
):
    original_move = Location.move

    def move_then_fail(*args):
        original_move(*args)
        raise OSError("power cut")

    rig.deliver(
        pa.concat_tables(
            make_trade_channel_message(seq, make_trade("a", float(seq)))
            for seq in (40, 10, 30, 20)
        )
    )
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(Location, "move", move_then_fail)
        rig.run(start_trade_capture)
    rig.run(start_trade_capture)
    files = sorted(
        Path(rig.target).glob("ticks-*"), key=lambda file: file.stat().st_mtime_ns
    )
    assert [
        seq for file in files for seq in pq.read_table(file)["seq"].to_pylist()
    ] == [0, 1, 2, 3] and len(files) > 1

    downstream = StreamHarness(rig.spark, rig.folder / "downstream")
    downstream.source = rig.target
    downstream.run(start_unique_trades)
    assert_rows_equal(
        downstream.stored(DELIVERY_LOG).read(), [("a", 0, "AAA", 10.0, at("12:00"))]
    )


def test_capture_handles_large_seq_and_element_count(rig):
    rig.deliver(
        make_trade_channel_message(
            1_730_000_000_000_000, *({"size": pos} for pos in range(65_537))
        )
    )
    rig.run(start_trade_capture)
    assert (
        rig.spark.read.parquet(rig.target).filter("seq = trade_size").count() == 65_537
    )


def test_dashboard_orders_quotes_by_full_precision_timestamp(rig):
    quote_harness = StreamHarness(rig.spark, rig.folder / "quotes")
    later, earlier = (
        make_quote(bid) | {"timestamp": f"2024-01-01T10:00:00.000{bid:.0f}Z"}
        for bid in (900.0, 100.0)
    )
    quote_harness.deliver(make_message(1, later, earlier))
    dashboard_df = MarketSystem(rig.spark, rig.target).catch_up(
        rig.source, quote_harness.source, at("14:00")
    )
    assert_rows_equal(dashboard_df.select("buyprice"), [(900.0,)])


def test_out_of_range_timestamp_closes_earlier_hourly_windows(rig):
    rig.deliver(
        trade_ticks((1, "a", "10:30", 1.0), (2, "b", "9999-12-31 23:59:59", 2.0))
    )
    rig.run(start_hourly_rollups)
    assert_rows_equal(rig.stored(ROLLUP_TABLE).read(), [("AAA", at("12:00"), 1, 1.0)])


def test_cumulative_table_rejects_stream_with_different_checkpoint(rig):
    rig.deliver(make_message(1, make_quote(1.0)))
    rig.run(start_quote_audit)
    rig.progress += "-new"
    with pytest.raises(StreamingQueryException, match="another progress folder"):
        rig.run(start_quote_audit)


def test_hourly_rollup_is_written_on_window_close_and_updated_for_late_trades(rig):
    def process_batch(*rows):
        rig.deliver(trade_ticks(*rows))
        rig.run(start_hourly_rollups)
        return rig.stored(ROLLUP_TABLE).read()

    assert_rows_equal(
        process_batch((1, "a", "10:30", 1.0), (2, "b", "11:09:59.999", 2.0)), []
    )
    assert_rows_equal(
        process_batch((3, "c", "11:10", 4.0)), [("AAA", at("12:00"), 1, 1.0)]
    )
    assert_rows_equal(
        process_batch((4, "a", "23:00", 8.0), (5, "d", "10:00", 16.0)),
        [("AAA", at("12:00"), 2, 17.0)],
    )


def test_batch_recovers_from_lost_shuffle_outputs_and_cached_blocks(rig, monkeypatch):
    original_commit = Table.commit
    spark_env = rig.spark._jvm.org.apache.spark.SparkEnv.get()

    def commit_after_executor_loss(*args, **options):
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        for rdd_id in rig.spark._jsc.getPersistentRDDs():
            spark_env.blockManager().master().removeRdd(rdd_id, True)
        original_commit(*args, **options)

    monkeypatch.setattr(Table, "commit", commit_after_executor_loss)
    rig.deliver(trade_ticks((1, "a", "10:00", 1.0), (2, "a", "10:00", 2.0)))
    rig.deliver(trade_ticks((3, "a", "10:00", 3.0), (4, "b", "10:00", 4.0)))
    rig.run(start_unique_trades)
    assert_rows_equal(
        rig.stored(DELIVERY_LOG).read().select("trade_id", "trade_volume"),
        [("a", 1.0), ("b", 4.0)],
    )


def test_out_of_range_timestamp_does_not_stop_system(rig):
    quote_harness = StreamHarness(rig.spark, rig.folder / "quotes")
    rig.deliver(
        make_message(
            1,
            make_trade("a", 1.0),
            make_trade("b", 2.0) | {"timestamp": "9999-12-31T23:59:59Z"},
        )
    )
    dashboard_df = MarketSystem(rig.spark, rig.target).catch_up(
        rig.source, quote_harness.source, at("14:00")
    )
    assert_rows_equal(dashboard_df, [("AAA", 1, 1.0, 2.0, None, None)])


def test_initial_alert_thresholds_persist_across_restarts(rig):
    for seq, historical_volume in enumerate([10.0, 1000.0]):
        rig.deliver(trade_ticks((seq, str(seq), "10:00", 50.0)))
        rig.run(
            start_whale_alerts,
            history=frame(
                rig.spark,
                TRADE_SCHEMA,
                [("old", "AAA", historical_volume, at("09:00"))],
            ),
        )
    assert_rows_equal(
        rig.stored(ALERT_TABLE).read().select("trade_id", "fence"),
        [("0", 10.0), ("1", 10.0)],
    )


def test_system_runs_hourly_rollups_and_stops_streams_on_shutdown(rig):
    quote_harness = StreamHarness(rig.spark, rig.folder / "quotes")
    rig.deliver(make_message(1, make_trade("a", 5.0)))
    system = MarketSystem(rig.spark, rig.target)
    stop_event = Event()
    deadline = time.monotonic() + 300

    def fake_now():
        if system.rollups.folders() or time.monotonic() > deadline:
            stop_event.set()
        return at("13:00") if system.trades.folders() else at("12:59")

    system.run(rig.source, quote_harness.source, SECOND / 10, stop_event, fake_now)
    assert_rows_equal(system.rollups.read(), [("AAA", at("12:00"), 1, 5.0)])
    assert not rig.spark.streams.active
