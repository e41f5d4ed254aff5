"""Answering the read requests of the API log from gold, all at once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlake.functions.symbols import stored_ticker
from barlake.operators.market import market_status

HISTORY_ROUTE = "GET /history"
STATUS_ROUTE = "GET /market-status"


def ticker_summaries(gold: DataFrame) -> DataFrame:
    """What a history read of each ticker returns, in one row: its bars, their first and last date, the last close."""
    return gold.where(F.col("ticker") != "").groupBy("ticker").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("trade_date").alias("first_date"),
        F.max("trade_date").alias("last_date"),
        F.max_by("close", "trade_date").alias("last_close"),
    )


def answer_read_requests(requests: DataFrame, gold: DataFrame) -> DataFrame:
    """One row per history or market-status request, with the size and span of its answer.

    History requests meet one summary row a ticker, never the bars themselves, so a ticker that most requests ask for costs
    no more than its requests. A symbol that gold does not know, or none at all, gets an empty answer.
    """
    ticker = F.when(F.col("route") == HISTORY_ROUTE, stored_ticker("raw_symbol"))
    reads = requests.where(F.col("route").isin(HISTORY_ROUTE, STATUS_ROUTE)).select("request_id", "route", ticker.alias("ticker"))
    board = market_status(gold).agg(F.struct(F.count(F.lit(1)).alias("rows"), F.max("trade_date").alias("date")).alias("board")).scalar()
    is_status = F.col("route") == STATUS_ROUTE
    return reads.join(ticker_summaries(gold), "ticker", "left").select(
        "request_id",
        "route",
        "ticker",
        F.when(is_status, board["rows"]).otherwise(F.coalesce("rows", F.lit(0))).cast("long").alias("rows"),
        F.when(is_status, board["date"]).otherwise(F.col("first_date")).alias("first_date"),
        F.when(is_status, board["date"]).otherwise(F.col("last_date")).alias("last_date"),
        "last_close",
    )
