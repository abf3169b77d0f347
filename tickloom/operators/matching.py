"""Match each trade with its symbol's recent quotes, without generating trade-quote pairs.

A quote matches if its quote time is within the ``MATCH_WINDOW`` ending at the trade, and it arrived no more than
``ALLOWED_LATENESS`` after the trade did. A busy symbol has thousands of quotes per window, so matches are counted
rather than enumerated.

Nearly every quote is prompt: it arrives early enough that the second condition holds for every trade. The number of
prompt matches is the difference between running counts of issued and expired quotes, and the latest is the best match.
Only delayed quotes need both conditions checked. Those in a window form a contiguous index range, which is covered by
a few aligned blocks of 1, 2, 4, ... quotes. Within a block, a running count in arrival order evaluates the second
condition.
"""

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    create_map,
    explode,
    expr,
    length,
    lit,
    sequence,
    struct,
    when,
)

from tickloom.functions.columns import integer_divide
from tickloom.functions.times import MINUTE, SECOND, interval_index
from tickloom.plans.joins import lookup_join
from tickloom.plans.ordered import Ordering, running_count_if, running_max
from tickloom.plans.scratch import materialize

MATCH_WINDOW = 10 * SECOND
ALLOWED_LATENESS = 10 * SECOND

TRADE_COLUMNS = ("trade_id", "symbol", "trade_time", "received_at")
QUOTE_COLUMNS = ("seq", "symbol", "quote_time", "received_at", "bid_price", "ask_price")

# Sort order for events with the same timestamp, which makes both window bounds inclusive.
_QUOTED, _TRADED, _EXPIRED = range(3)


def _materialize_with_metrics(
    df: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, int]]:
    """Materialize ``df`` and collect the aggregate ``metrics`` during the write. Null metrics are returned as 0."""
    observation = Observation()
    materialized = materialize(
        df.observe(
            observation, *(metric.alias(name) for name, metric in metrics.items())
        )
    )
    return materialized, {name: value or 0 for name, value in observation.get.items()}


def _filter_candidate_quotes(trades: DataFrame, quotes: DataFrame) -> DataFrame:
    """Keep the quotes in minutes that overlap the match window of a trade with the same symbol.

    A quote is flagged ``prompt`` if it would be within the allowed lateness even for the lowest-latency of those
    trades, had that trade occurred at the quote time.
    """
    time = col("trade_time")
    minutes = explode(
        sequence(
            interval_index(time - lit(MATCH_WINDOW), MINUTE),
            interval_index(time, MINUTE),
        )
    )
    trades_by_minute = trades.withColumn("minute", minutes).groupBy("symbol", "minute")
    delays = materialize(
        trades_by_minute.agg(F.min(col("received_at") - time).alias("least_delay"))
    )
    bucketed = quotes.withColumn("minute", interval_index("quote_time", MINUTE))
    is_prompt = col("received_at") <= col("quote_time") + lit(ALLOWED_LATENESS) + col(
        "least_delay"
    )
    return lookup_join(bucketed, delays, ["symbol", "minute"], "seq").select(
        *QUOTE_COLUMNS, is_prompt.alias("prompt")
    )


def _build_timeline(trades: DataFrame, quotes: DataFrame) -> DataFrame:
    """Build a timeline with one event per trade and two per candidate quote: its issue and its expiry."""
    event_times = create_map(
        lit(_QUOTED),
        col("quote_time"),
        lit(_EXPIRED),
        col("quote_time") + lit(MATCH_WINDOW),
    )
    quote = struct("quote_time", "seq", "received_at", "bid_price", "ask_price")
    quote_events = quotes.select(
        "*", explode(event_times).alias("event", "time")
    ).select(
        "symbol",
        "time",
        "event",
        "seq",
        "prompt",
        when(col("event") == _QUOTED, quote).alias("quote"),
    )
    trade_events = trades.select(
        *TRADE_COLUMNS, col("trade_time").alias("time"), lit(_TRADED).alias("event")
    )
    return trade_events.unionByName(quote_events, allowMissingColumns=True)


def _sweep_timeline(timeline: DataFrame, num_events: int) -> DataFrame:
    """Compute running aggregates over the timeline and return its trades and delayed quotes.

    Each trade gets ``found`` and ``best`` for its prompt matches, and the index range ``[start, stop)`` of the
    delayed quotes in its window. A delayed quote's own index is its ``stop - 1``.
    """
    event, is_prompt = col("event"), col("prompt")
    counted = Ordering(
        timeline,
        ["time", "event", "seq"],
        by=["symbol"],
        spread=["trade_id"],
        size=num_events,
    ).running(
        made=running_count_if(is_prompt & (event == _QUOTED)),
        expired=running_count_if(is_prompt & (event == _EXPIRED)),
        latest=running_max(when(is_prompt, col("quote"))),
        stop=running_count_if(~is_prompt & (event == _QUOTED)),
        start=running_count_if(~is_prompt & (event == _EXPIRED)),
    )
    count = col("made") - col("expired")
    return counted.filter(
        (event == _TRADED) | (~is_prompt & (event == _QUOTED))
    ).select(
        *TRADE_COLUMNS,
        count.alias("found"),
        when(count > 0, col("latest")).alias("best"),
        "start",
        "stop",
        "quote"
    )


def _split_into_aligned_blocks(ranges: DataFrame) -> DataFrame:
    """Split each row's range into the fewest aligned blocks, at most two per ``size``, indexed by ``block``."""
    start = col("start")
    stop = col("stop")
    size = col("size")
    first_block = integer_divide(start + size - 1, size)
    end_block = integer_divide(stop, size)
    # A block is needed if its sibling, the other half of its parent block, lies outside the range.
    unpaired_blocks = array(
        when(first_block % 2 == 1, first_block), when(end_block % 2 == 1, end_block - 1)
    )
    return (
        ranges.withColumn(
            "level", explode(sequence(lit(0), length(F.bin(stop - start)) - 1))
        )
        .withColumn("size", expr("shiftleft(1L, level)"))
        .filter(first_block < end_block)
        .withColumn("block", explode(unpaired_blocks))
        .filter(col("block").isNotNull())
    )


def _match_delayed_quotes(
    trades: DataFrame, delayed_quotes: DataFrame, max_range_size: int
) -> DataFrame:
    """Compute ``found`` and ``best`` for each trade and each block of delayed quotes in its window.

    ``max_range_size`` is the largest number of delayed quotes in any trade's window.
    """
    block_key = ["symbol", "size", "block"]
    deadline = col("received_at") + lit(ALLOWED_LATENESS)
    probes = _split_into_aligned_blocks(trades).select(
        *TRADE_COLUMNS, deadline.alias("arrival"), "size", "block"
    )
    block_sizes = lit(
        [1 << level for level in range(max_range_size.bit_length())]
    ).cast("array<bigint>")
    block_quotes = (
        delayed_quotes.withColumn("size", explode(block_sizes))
        .withColumn("block", integer_divide(col("stop") - 1, col("size")))
        .select(*block_key, col("quote.received_at").alias("arrival"), "quote")
    )
    events = probes.unionByName(block_quotes, allowMissingColumns=True)
    # A quote has a null trade id, so it sorts before a probe whose deadline equals its arrival time.
    matches = Ordering(
        events, ["arrival", "trade_id"], by=block_key, spread=["quote.seq"]
    ).running(
        found=running_count_if(col("quote").isNotNull()), best=running_max("quote")
    )
    return matches.filter(col("trade_id").isNotNull()).select(
        *TRADE_COLUMNS, "found", "best"
    )


def flag_affected_trades(trades: DataFrame, quotes: DataFrame) -> DataFrame:
    """Add a ``has_news`` flag, which is false for trades whose matches cannot be affected by the new ``quotes``."""
    bucket = interval_index("quote_time", MATCH_WINDOW)
    quotes_by_bucket = quotes.withColumn(
        "cell", explode(array(bucket, bucket + 1))
    ).groupBy("symbol", "cell")
    quote_bounds = quotes_by_bucket.agg(
        F.min("quote_time").alias("first"),
        F.max("quote_time").alias("last"),
        F.min("received_at").alias("soonest"),
    )
    bucketed = trades.withColumn("cell", interval_index("trade_time", MATCH_WINDOW))
    joined = lookup_join(
        bucketed, materialize(quote_bounds), ["symbol", "cell"], "trade_id", "left"
    )
    in_window = col("trade_time").between(col("first"), col("last") + lit(MATCH_WINDOW))
    within_lateness = col("soonest") <= col("received_at") + lit(ALLOWED_LATENESS)
    return joined.select(
        *trades.columns,
        coalesce(in_window & within_lateness, lit(False)).alias("has_news")
    )


def match_quotes(trades: DataFrame, quotes: DataFrame) -> DataFrame:
    """Return each trade with its ``quote_count`` and latest matching quote. Both inputs must be deduplicated."""
    # An Ordering scans its input several times, so materialize only the rows that each of the two orderings needs.
    candidates, counts = _materialize_with_metrics(
        _filter_candidate_quotes(trades, quotes), quotes=F.count("*")
    )
    swept = materialize(
        _sweep_timeline(
            _build_timeline(trades, candidates), trades.count() + 2 * counts["quotes"]
        )
    )
    is_trade = col("trade_id").isNotNull()
    has_delayed = col("start") < col("stop")
    pending, range_metrics = _materialize_with_metrics(
        swept.filter(~is_trade | has_delayed),
        longest=F.max(when(is_trade, col("stop") - col("start"))),
    )
    prompt_only_trades = swept.filter(is_trade & ~has_delayed)
    pending_trades = pending.filter(is_trade)
    result_columns = [*TRADE_COLUMNS, "found", "best"]
    merged_matches = (
        _match_delayed_quotes(
            pending_trades, pending.filter(~is_trade), range_metrics["longest"]
        )
        .union(pending_trades.select(*result_columns))
        .groupBy(*TRADE_COLUMNS)
        .agg(F.sum("found"), F.max("best"))
    )
    return (
        prompt_only_trades.select(*result_columns)
        .union(merged_matches)
        .withColumnRenamed("found", "quote_count")
        .select(
            *TRADE_COLUMNS,
            "quote_count",
            "best.quote_time",
            "best.bid_price",
            "best.ask_price"
        )
    )
