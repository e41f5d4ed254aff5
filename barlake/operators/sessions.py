"""The exchange's session calendar and the sessions that tickers lack."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def session_calendar(bars: DataFrame) -> DataFrame:
    """Every date on which any ticker has a bar, numbered 1, 2, ... in order.

    Only the distinct dates, about 250 a year whatever the number of tickers, meet in one task to be numbered.
    """
    return bars.select("trade_date").distinct().withColumn("session", F.row_number().over(Window.orderBy("trade_date")))


def missing_sessions(bars: DataFrame, calendar: DataFrame) -> DataFrame:
    """Sessions within a ticker's history on which it has no bar, each with the date of its next bar.

    Two neighbouring bars of a ticker whose session numbers differ by more than one span a gap, and only gaps
    are expanded: no row is made for a session that a ticker has.
    """
    by_date = Window.partitionBy("ticker").orderBy("trade_date")
    placed = bars.select("ticker", "trade_date").join(calendar, "trade_date").select(
        "ticker",
        F.col("session").alias("held"),
        F.lead("session").over(by_date).alias("next_held"),
        F.lead("trade_date").over(by_date).alias("next_date"),
    )
    gaps = placed.where(F.col("next_held") > F.col("held") + 1)
    lacking = gaps.select("ticker", "next_date", F.explode(F.sequence(F.col("held") + 1, F.col("next_held") - 1)).alias("session"))
    return lacking.join(calendar, "session").select("ticker", "trade_date", "next_date")
