"""The trades that the buy/sell rule would have made."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barlake.operators.signals import BUY, SELL


def rule_trades(history: DataFrame) -> DataFrame:
    """Every position that the labels of ``history`` open, with the sale that closes it.

    A ticker holds at most one position: a BUY while one is open and a SELL while none is do nothing. So only the
    first label of each run of equal ones counts, and what follows a counted BUY is the SELL that closes it.
    The exit is null for a position still open at the ticker's last bar.
    """
    by_date = Window.partitionBy("ticker").orderBy("trade_date")
    acts = history.where(F.col("signal").isin(BUY, SELL)).select("ticker", "trade_date", "close", "signal")
    turns = acts.withColumn("before", F.lag("signal").over(by_date)).where(~F.col("signal").eqNullSafe(F.col("before")))
    paired = turns.select(
        "ticker",
        "signal",
        F.col("trade_date").alias("entry_date"),
        F.col("close").alias("entry_price"),
        F.lead("trade_date").over(by_date).alias("exit_date"),
        F.lead("close").over(by_date).alias("exit_price"),
    )
    gain = (F.try_divide("exit_price", "entry_price") - 1) * 100
    return paired.where(F.col("signal") == BUY).drop("signal").withColumn("return_pct", gain)


def trade_summary(trades: DataFrame) -> DataFrame:
    """Per ticker: closed and open positions, the share of closed ones that gained, and what all of them in a row return."""
    growth = 1 + F.col("return_pct") / 100
    # A total loss ends the product at zero, which a sum of logarithms cannot express.
    product = F.when(F.count_if(growth <= 0) > 0, F.lit(0.0)).otherwise(F.exp(F.sum(F.when(growth > 0, F.ln(growth)))))
    closed = F.count("return_pct")
    return trades.groupBy("ticker").agg(
        closed.alias("closed"),
        F.count_if(F.col("exit_date").isNull()).alias("open"),
        F.try_divide(F.count_if(F.col("return_pct") > 0) * 100.0, closed).alias("gained_pct"),
        ((product - 1) * 100).alias("total_return_pct"),
    )
