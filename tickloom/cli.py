"""Run tickloom's streams, batch jobs and built-in queries. Times are ISO 8601, in stored time unless noted."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import datetime, timedelta
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tickloom.functions.times import (
    HOUR,
    LOCAL_ZONE,
    MINUTE,
    Span,
    last_complete_intervals,
    stored_now,
    trailing,
)
from tickloom.jobs import (
    csv_load,
    database_rollups,
    exploration,
    maintenance,
    reports,
    responses,
    rollup,
    sql,
)
from tickloom.jobs.system import MarketSystem
from tickloom.operators import activity
from tickloom.queries.catalog import all_queries
from tickloom.session import build_session
from tickloom.sources.database import TRADE_TABLE, Database
from tickloom.sources.exports import write_parquet
from tickloom.sources.store import PRICE_TABLE, TRADE_LOG, Table, read_stored
from tickloom.streaming import (
    alerts,
    buffers,
    capture,
    deliveries,
    leaderboard,
    matches,
    prices,
    relay,
    rollups,
    trade_log,
)
from tickloom.streaming.batches import CATCH_UP

Command = Callable[..., DataFrame | StreamingQuery | None]

COMMANDS: dict[str, Command] = {}


def seconds(text: str) -> timedelta:
    """Parse a number of seconds into a timedelta."""
    return timedelta(seconds=float(text))


# argparse settings for options that are not plain strings.
_OPTIONS = {
    **dict.fromkeys(
        ("clock", "first_hour", "last_hour", "cutoff", "as_of", "until"),
        {"type": datetime.fromisoformat},
    ),
    **dict.fromkeys(("hours", "minutes", "top_n", "connections"), {"type": int}),
    "every": {"type": seconds, "metavar": "SECONDS", "help": "time between batches"},
    "period": {
        "type": seconds,
        "metavar": "SECONDS",
        "help": "time that one folder of a new table covers",
    },
    "index_ids": {
        "action": argparse.BooleanOptionalAction,
        "help": "keep ids in stream state, or reread the log",
    },
    "catch_up": {
        "action": "store_true",
        "help": "process what the source holds, then stop",
    },
    "symbols": {"nargs": "+"},
}

SIMPLE_STREAMS = {
    "relay-trades": relay.start_trade_relay,
    "relay-quotes": relay.start_quote_relay,
    "capture-trades": capture.start_trade_capture,
    "capture-quotes": capture.start_quote_capture,
    "update-prices": prices.start_price_updates,
    "audit-quotes": prices.start_quote_audit,
    "unique-trades": deliveries.start_unique_trades,
    "stream-rollups": rollups.start_hourly_rollups,
    "leaderboard": leaderboard.start_leaderboard,
    "buffer-prices": buffers.start_price_buffers,
    "live-panel": buffers.start_live_panel,
}


def command(run: Command) -> Command:
    """Register a function as a CLI command, with one option for each parameter after ``spark``."""
    COMMANDS[run.__name__.replace("_", "-")] = run
    return run


def _trigger_options(every: float | None, catch_up: bool) -> dict:
    if catch_up:
        return {"interval": CATCH_UP}
    return {} if every is None else {"interval": every}


def _make_stream_command(start_stream: Callable[..., StreamingQuery]) -> Command:
    def run(spark, source, target, progress, every=None, catch_up=False):
        return start_stream(
            spark, source, target, progress, **_trigger_options(every, catch_up)
        )

    run.__doc__ = start_stream.__doc__
    return run


COMMANDS.update(
    {
        name: _make_stream_command(start_stream)
        for name, start_stream in SIMPLE_STREAMS.items()
    }
)


@command
def ingest_trades(
    spark,
    source,
    target,
    progress,
    quarantine=None,
    index_ids=True,
    every=None,
    catch_up=False,
):
    """Validate and deduplicate a trade feed and stream it into the trade log."""
    options = {
        "quarantine": quarantine,
        "index_ids": index_ids,
        **_trigger_options(every, catch_up),
    }
    return trade_log.start_trade_ingest(spark, source, target, progress, **options)


@command
def ingest_database(
    spark,
    source,
    url,
    progress,
    table=TRADE_TABLE,
    properties_file=None,
    every=None,
    catch_up=False,
):
    """Validate and deduplicate a trade feed and stream it into a database table."""
    database = _build_database(url, properties_file)
    return trade_log.start_database_ingest(
        spark, source, database, table, progress, **_trigger_options(every, catch_up)
    )


@command
def whale_alerts(spark, source, target, progress, log, every=None, catch_up=False):
    """Alert on incoming trades that are far larger than the symbol's historical trades."""
    history = read_stored(spark, log, TRADE_LOG)
    return alerts.start_whale_alerts(
        spark,
        source,
        target,
        progress,
        history=history,
        **_trigger_options(every, catch_up),
    )


@command
def match_quotes(
    spark,
    trades,
    quotes,
    target,
    progress,
    period=matches.LIVE_PERIOD,
    every=None,
    catch_up=False,
):
    """Join each incoming trade to the latest quote from the preceding ten seconds."""
    options = {
        "quote_source": quotes,
        "period": period,
        **_trigger_options(every, catch_up),
    }
    return matches.start_quote_matching(spark, trades, target, progress, **options)


@command
def clear_buffer(spark, target, symbol, as_of):
    """Clear a symbol's price buffer up to a UTC timestamp."""
    buffers.PriceBuffers(spark, target).clear(symbol, as_of)


@command
def run_system(
    spark, trade_feed, quote_feed, root, index_ids=True, catch_up=False, clock=None
):
    """Run the trade and quote streams and the hourly rollup, with all tables under one root directory."""
    system = MarketSystem(spark, root, index_ids)
    return (
        system.catch_up(trade_feed, quote_feed, clock)
        if catch_up
        else system.run(trade_feed, quote_feed)
    )


@command
def roll_up(spark, log, rollups, clock=None):
    """Compute and store the rollup for the last complete hour."""
    return rollup.run_hourly_rollup(spark, log, rollups, clock).read(
        last_complete_intervals(1, HOUR, clock)
    )


@command
def backfill(spark, log, rollups, last_hour, first_hour=None):
    """Rebuild the rollups for a range of hours."""
    rollup.backfill_rollups(spark, log, rollups, first_hour, last_hour)


@command
def import_trades(spark, source, log):
    """Create a trade log from plain Parquet files."""
    Table(spark, log, TRADE_LOG).create(read_stored(spark, source, TRADE_LOG))


@command
def import_prices(spark, source, prices):
    """Create a price table from plain Parquet files."""
    Table(spark, prices, PRICE_TABLE).create(read_stored(spark, source, PRICE_TABLE))


@command
def import_rollups(spark, history, rollups):
    """Create a rollup table from a Parquet history of earlier runs."""
    rollup.import_rollups(spark, history, rollups)


@command
def expire(spark, log, archive, cutoff):
    """Archive trades older than a cutoff as hourly totals and remove them from the log."""
    maintenance.expire_trades(spark, log, archive, cutoff)


@command
def compact(spark, log, cutoff=None):
    """Compact the trade log's small data directories, optionally only for days before a cutoff."""
    maintenance.compact(Table(spark, log, TRADE_LOG), Span(None, cutoff))


@command
def unlisted(spark, table):
    """Print the data directories that a stored table no longer references."""
    print(*Table(spark, table, TRADE_LOG).unlisted(), sep="\n")


@command
def offload(spark, url, table, log, properties_file=None, connections=8):
    """Copy a database's trade table into a trade log. Credentials come from a JSON file of JDBC properties."""
    return maintenance.offload_trade_log(
        spark, _build_database(url, properties_file, connections), table, log
    )


@command
def roll_up_database(spark, url, properties_file=None, connections=8, clock=None):
    """Roll up the last complete hour of a database's historical_trades into its symbol_stats_last_hour."""
    database_rollups.roll_up_in_database(
        spark, _build_database(url, properties_file, connections), clock
    )


@command
def serve_database(spark, url, output, properties_file=None, clock=None, hours=12):
    """Write the hourly series and both six-hour totals from a database's rollups as three JSON files."""
    return database_rollups.serve_from_database(
        spark, _build_database(url, properties_file), output, clock, hours
    )


@command
def transaction_counts(spark, rollups, output, clock=None, hours=6):
    """Write the trade count per symbol over the last N complete hours to a JSON file."""
    return responses.deliver_transaction_counts(
        _read_recent_rollups(spark, rollups, clock, hours), output, clock, hours
    )


@command
def volumes(spark, rollups, output, clock=None, hours=6):
    """Write the volume per symbol over the last N complete hours to a JSON file."""
    return responses.deliver_volumes(
        _read_recent_rollups(spark, rollups, clock, hours), output, clock, hours
    )


@command
def hourly_series(spark, rollups, output, clock=None, hours=12):
    """Write each symbol's hourly series for the last N complete hours to a JSON file."""
    return responses.deliver_hourly_series(
        _read_recent_rollups(spark, rollups, clock, hours), output, clock, hours
    )


@command
def trade_counts(spark, log, output, symbols, clock=None, minutes=5):
    """Write trade counts for the given symbols over the last N complete minutes as JSON records."""
    trades = read_stored(
        spark, log, TRADE_LOG, last_complete_intervals(minutes, MINUTE, clock)
    )
    return responses.deliver_trade_counts(trades, output, clock, symbols, minutes)


@command
def top_volumes(spark, log, output, clock=None, top_n=3, until=None):
    """Write the top symbols by volume in the trailing hour to a JSON file."""
    trades = read_stored(spark, log, TRADE_LOG, trailing(HOUR, clock, until))
    return responses.deliver_top_volumes(trades, output, clock, top_n, until)


@command
def local_activity(spark, log, as_of, zone=LOCAL_ZONE, until=None, output=None):
    """Show six-hour totals and the trailing hour's ranking, with all times in the given time zone."""
    six_hour_window, _ = activity.local_windows(as_of, zone, until)
    result = activity.local_activity(
        read_stored(spark, log, TRADE_LOG, Span(six_hour_window.start)),
        {as_of: until},
        zone,
    )
    return write_parquet(result, output) if output else result


@command
def current_prices(spark, prices, output, symbols):
    """Write the current prices of the given symbols as JSON records."""
    return responses.deliver_current_prices(
        read_stored(spark, prices, PRICE_TABLE), output, symbols
    )


@command
def activity_reports(spark, rollups, output, clock=None, hours=6):
    """Export the rankings by trade count and by volume as two CSV files."""
    return reports.export_activity_reports(
        _read_recent_rollups(spark, rollups, clock, hours), output, clock, hours
    )


@command
def hourly_report(spark, rollups, output, clock=None, hours=12):
    """Export the hourly report as a CSV file."""
    return reports.export_hourly_report(
        _read_recent_rollups(spark, rollups, clock, hours), output, clock, hours
    )


@command
def load_csv(spark, source, output):
    """Load CSV trade exports into a typed table sorted by timestamp."""
    return csv_load.load_csv_folder(spark, source, output).trades


@command
def explore(spark, source, output):
    """Run exploratory data analysis on CSV trade exports."""
    return exploration.explore_csv_folder(spark, source, output)


@command
def run_sql(spark, statement, log, rollups, prices, output=None):
    """Run SQL over historical_trades, symbol_stats_last_hour and current_price."""
    trades = read_stored(spark, log, TRADE_LOG)
    latest_prices = read_stored(spark, prices, PRICE_TABLE)
    result = sql.run_sql(
        statement, trades, rollup.read_rollups(spark, rollups), latest_prices
    )
    return write_parquet(result, output) if output else result


@command
def query(spark, name, data_dir, output=None):
    """Run a built-in query against a data directory."""
    queries = all_queries()
    if name not in queries:
        raise ValueError(
            f"no query is called {name}; choose from {', '.join(sorted(queries))}"
        )
    result = queries[name](spark, data_dir)
    return write_parquet(result, output) if output else result


def _build_database(
    url: str, properties_file: str | None, connections: int = 8
) -> Database:
    return Database(
        url,
        json.loads(Path(properties_file).read_text()) if properties_file else {},
        connections,
    )


def _read_recent_rollups(
    spark: SparkSession, path: str, clock: datetime, hours: int
) -> DataFrame:
    return rollup.read_rollups(spark, path, last_complete_intervals(hours, HOUR, clock))


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, with a subparser for each registered command."""
    parser = argparse.ArgumentParser(prog="tickloom", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, handler in COMMANDS.items():
        summary = inspect.getdoc(handler).splitlines()[0].replace("``", "")
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        for param in list(inspect.signature(handler).parameters.values())[1:]:
            kwargs = (
                {"required": True}
                if param.default is param.empty
                else {"default": param.default}
            )
            subparser.add_argument(
                f"--{param.name.replace('_', '-')}",
                **kwargs,
                **_OPTIONS.get(param.name, {}),
            )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a command, then await termination of its streaming query or show the first rows of its result."""
    options = vars(build_parser().parse_args(argv))
    if "clock" in options:
        options["clock"] = options["clock"] or stored_now()
    if spark is None:
        logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
        logging.getLogger("tickloom").setLevel(logging.INFO)
        spark = build_session()
    try:
        result = COMMANDS[options.pop("command")](spark, **options)
    except (ValueError, FileExistsError, FileNotFoundError) as error:
        raise SystemExit(f"tickloom: {type(error).__name__}: {error}") from error
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    elif result is not None:
        result.show(truncate=False)
