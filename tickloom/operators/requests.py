"""Answer a log of service requests in one batch, each with its own timestamp and parameters."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, create_map, explode, lit, struct

from tickloom.functions.times import MINUTE, interval_index, to_utc
from tickloom.operators.ticks import filter_not_null
from tickloom.operators.trailing_leaders import rank_trailing_volumes
from tickloom.plans.joins import as_of_join, lookup_join
from tickloom.plans.ordered import Ordering, running_sum

# Endpoint names as they appear in the request log.
PRICE_ENDPOINT = "current_price"
TRADE_COUNT_ENDPOINT = "transactions_in_last_n_min"
TOP_VOLUMES_ENDPOINT = "top_n_highest_volumes"


def _select_endpoint_requests(
    requests: DataFrame, endpoint: str, *columns: str
) -> DataFrame:
    return requests.filter(col("endpoint") == endpoint).select("request_id", *columns)


def answer_price_requests(requests: DataFrame, prices: DataFrame) -> DataFrame:
    """Answer price requests from the current price table. Requests for unknown symbols are dropped."""
    price_requests = filter_not_null(
        _select_endpoint_requests(requests, PRICE_ENDPOINT, "symbol"), "symbol"
    )
    responses = lookup_join(
        price_requests,
        prices.select("symbol", "sellprice", "buyprice"),
        ["symbol"],
        "request_id",
    )
    return responses.select("request_id", "symbol", "sellprice", "buyprice")


def price_at_request_time(requests: DataFrame, quote_ticks: DataFrame) -> DataFrame:
    """Return the point-in-time price for each price request, from the latest quote received by the request time."""
    responses = as_of_join(
        _select_endpoint_requests(requests, PRICE_ENDPOINT, "symbol", "requested_at"),
        filter_not_null(quote_ticks, "symbol", "quote_time"),
        ["symbol"],
        probe_time=to_utc("requested_at"),
        event_time="received_at",
        best=struct(
            "quote_time",
            "seq",
            col("bid_price").alias("buyprice"),
            col("ask_price").alias("sellprice"),
        ),
        name="quote",
    )
    return responses.select(
        "request_id", "symbol", "quote.quote_time", "quote.buyprice", "quote.sellprice"
    )


def answer_trade_count_requests(requests: DataFrame, trades: DataFrame) -> DataFrame:
    """Count the symbol's trades in the ``n_minutes`` complete minutes before each request; null for invalid requests.

    The result is the difference between the symbol's cumulative trade counts at the two window bounds, so the cost
    does not depend on the window length.
    """
    count_requests = _select_endpoint_requests(
        requests, TRADE_COUNT_ENDPOINT, "symbol", "n_minutes", "requested_at"
    )
    request_columns = ["request_id", "symbol", "n_minutes"]
    is_valid = col("symbol").isNotNull() & (col("n_minutes") >= 0).eqNullSafe(True)

    end_minute = interval_index("requested_at", MINUTE)
    window_bounds = create_map(
        lit(1), end_minute, lit(-1), end_minute - col("n_minutes")
    )
    probes = count_requests.filter(is_valid).select(
        *request_columns, explode(window_bounds).alias("sign", "minute")
    )
    # Trades are keyed by the end of their minute, and their null request id sorts them before the probes at that time.
    bucketed = trades.select(
        "symbol", (interval_index("currenttimestamp", MINUTE) + 1).alias("minute")
    )
    timeline = probes.unionByName(
        bucketed.groupBy("symbol", "minute").count(), allowMissingColumns=True
    )
    ordering = Ordering(
        timeline,
        ["minute", "request_id"],
        by=["symbol"],
        like=probes.unionByName(bucketed, allowMissingColumns=True),
    )
    responses = (
        ordering.running(so_far=running_sum("count"))
        .filter(col("request_id").isNotNull())
        .groupBy(*request_columns)
        .agg(
            lit(True).alias("is_valid"),
            F.sum(col("sign") * col("so_far")).alias("number_of_trades"),
        )
    )
    return responses.union(
        count_requests.filter(~is_valid).select(*request_columns, lit(False), lit(None))
    )


def answer_top_volume_requests(requests: DataFrame, trades: DataFrame) -> DataFrame:
    """Return the ``top_n`` symbols by volume in the hour up to each request with a positive ``top_n``."""
    top_n_requests = _select_endpoint_requests(
        requests, TOP_VOLUMES_ENDPOINT, "requested_at", "top_n"
    ).filter(col("top_n") > 0)
    return rank_trailing_volumes(top_n_requests, trades)
