"""The end-to-end pipeline under one root directory: both feeds, the three stored tables and the dashboard metrics."""

from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from datetime import datetime, timedelta
from functools import partial
from threading import Event

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tickloom.functions.times import HOUR, floor_datetime, stored_now, trailing
from tickloom.jobs.maintenance import compact
from tickloom.jobs.rollup import refresh_rollups
from tickloom.operators.feed import QUOTE_BATCH_INTERVAL
from tickloom.operators.reports import dashboard_metrics
from tickloom.sources.store import PRICE_TABLE, ROLLUP_TABLE, TRADE_LOG, Table
from tickloom.streaming.batches import CATCH_UP, Interval
from tickloom.streaming.prices import start_price_updates
from tickloom.streaming.trade_log import start_trade_ingest

# Each micro-batch adds a directory to the log. Days above this threshold are compacted at the next hour boundary.
FOLDERS_PER_DAY = 100


class MarketSystem:
    """Manage the trade log, rollup and current price tables under ``root``. Missing tables are created empty.

    ``index_ids`` is passed to the trade ingestion stream and must not change between restarts.
    """

    def __init__(self, spark: SparkSession, root: str, index_ids: bool = True):
        self.spark = spark
        self.root = root
        self.index_ids = index_ids
        self.trades = Table(spark, f"{root}/historical_trades", TRADE_LOG).create()
        self.rollups = Table(
            spark, f"{root}/symbol_stats_last_hour", ROLLUP_TABLE
        ).create()
        self.prices = Table(spark, f"{root}/current_price", PRICE_TABLE).create()

    @contextmanager
    def streams(
        self, trade_feed: str, quote_feed: str, interval: Interval
    ) -> Iterator[list[StreamingQuery]]:
        """Stream both feeds into their tables for the duration of a ``with`` block, resuming from their checkpoints."""
        feeds = {
            "trades": (
                partial(start_trade_ingest, index_ids=self.index_ids),
                trade_feed,
                self.trades,
            ),
            "quotes": (
                partial(start_price_updates, whole_millis=False),
                quote_feed,
                self.prices,
            ),
        }
        with ExitStack() as stack:
            queries = []
            for name, (start_stream, source, table) in feeds.items():
                queries.append(
                    start_stream(
                        self.spark,
                        source,
                        table.root.path,
                        f"{self.root}/progress/{name}",
                        interval,
                    )
                )
                stack.callback(queries[-1].stop)
            yield queries

    def figures(self, as_of: datetime) -> DataFrame:
        """Compute each symbol's dashboard metrics at ``as_of`` from the stored tables."""
        recent_trades = self.trades.read(trailing(HOUR, as_of))
        return dashboard_metrics(
            self.rollups.read(), recent_trades, self.prices.read(), as_of
        )

    def catch_up(self, trade_feed: str, quote_feed: str, as_of: datetime) -> DataFrame:
        """Ingest all available feed data, refresh the rollups, and return the metrics from :meth:`figures`."""
        with self.streams(trade_feed, quote_feed, CATCH_UP) as queries:
            for query in queries:
                query.awaitTermination()
        refresh_rollups(self.trades, self.rollups, as_of)
        return self.figures(as_of)

    def run(
        self,
        trade_feed: str,
        quote_feed: str,
        interval: timedelta = QUOTE_BATCH_INTERVAL,
        stop: Event | None = None,
        now: Callable[[], datetime] = stored_now,
    ) -> None:
        """Run both streams until ``stop`` is set or one fails, compacting the log and refreshing rollups hourly."""
        stop, last_refresh_hour = stop or Event(), None
        with self.streams(trade_feed, quote_feed, interval) as queries:
            while not stop.wait(max(interval.total_seconds(), 1)):
                for error in filter(None, (query.exception() for query in queries)):
                    raise error
                if (current_hour := floor_datetime(now(), HOUR)) != last_refresh_hour:
                    compact(self.trades, tolerated=FOLDERS_PER_DAY)
                    refresh_rollups(self.trades, self.rollups, current_hour)
                    last_refresh_hour = current_hour
