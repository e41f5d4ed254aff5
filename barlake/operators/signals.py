"""The buy/sell rule, decision records and the decision audit.

The rule looks at one bar: BUY on a low-volume fall above the exponential
mean, SELL on a high-volume rise below it, NEUTRAL otherwise.  Comparisons are
strict, and any null or NaN input gives NEUTRAL (Spark orders NaN above every
number, so NaN is guarded explicitly).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUY, SELL, NEUTRAL = "BUY", "SELL", "NEUTRAL"

REASONS = {
    BUY: "low-volume fall above EMA",
    SELL: "high-volume rise below EMA",
    NEUTRAL: "inconclusive",
}

# Signal words written by older runs of the audit, mapped to the current ones.
LEGACY_SIGNALS = {"COMPRA": BUY, "VENDA": SELL, "NEUTRO": NEUTRAL}

RULE_INPUTS = ["return_pct", "volume", "avg_volume_21", "close", "ema_21"]


def _usable(name: str) -> Column:
    c = F.col(name)
    return c.isNotNull() & ~F.isnan(c)


def classify_signal() -> Column:
    """BUY, SELL or NEUTRAL for the current row's rule inputs."""
    usable = _usable(RULE_INPUTS[0])
    for name in RULE_INPUTS[1:]:
        usable = usable & _usable(name)
    ret, vol, avg_vol = F.col("return_pct"), F.col("volume"), F.col("avg_volume_21")
    close, ema = F.col("close"), F.col("ema_21")
    buy = usable & (ret < 0) & (vol < avg_vol) & (close > ema)
    sell = usable & (ret > 0) & (vol > avg_vol) & (close < ema)
    return F.when(buy, F.lit(BUY)).when(sell, F.lit(SELL)).otherwise(F.lit(NEUTRAL))


def signal_reason(signal: Column) -> Column:
    return (
        F.when(signal == BUY, F.lit(REASONS[BUY]))
        .when(signal == SELL, F.lit(REASONS[SELL]))
        .otherwise(F.lit(REASONS[NEUTRAL]))
    )


def signal_history(inputs: DataFrame) -> DataFrame:
    """Every bar of the decision inputs with its label and reason."""
    labelled = inputs.withColumn("signal", classify_signal())
    return labelled.select(
        "ticker",
        "trade_date",
        "close",
        "return_pct",
        "volume",
        "avg_volume_21",
        "ema_21",
        "signal",
        signal_reason(F.col("signal")).alias("reason"),
    )


def signal_summary(history: DataFrame) -> DataFrame:
    """BUY, SELL and NEUTRAL counts per ticker over its whole history."""
    s = F.col("signal")
    return history.groupBy("ticker").agg(
        F.count_if(s == BUY).alias("buys"),
        F.count_if(s == SELL).alias("sells"),
        F.count_if(s == NEUTRAL).alias("neutrals"),
        F.count(F.lit(1)).alias("bars"),
    )


def decision_records(latest: DataFrame, decided_at: Column) -> DataFrame:
    """Shape decisions: the bar's date and ticker, the rule's signal, close as price."""
    return latest.select(
        "trade_date",
        "ticker",
        classify_signal().alias("signal"),
        F.col("close").alias("execution_price"),
        decided_at.alias("decided_at"),
    )


def audit_text_rows(decisions: DataFrame, decided_at_text: str | Column) -> DataFrame:
    """Decisions in the audit table's stored text form, with one decision time or a column of them."""
    return decisions.select(
        F.date_format("trade_date", "yyyy-MM-dd").alias("trade_date"),
        "ticker",
        "signal",
        "execution_price",
        F.lit(decided_at_text).alias("decided_at"),
    )


def map_signal_word(c: Column) -> Column:
    """Current signal word for a stored one; unknown words give null."""
    word = F.upper(F.trim(c))
    out = F.when(word.isin(BUY, SELL, NEUTRAL), word)
    for old, new in LEGACY_SIGNALS.items():
        out = out.when(word == old, F.lit(new))
    return out


def collapse_audit(audit: DataFrame) -> DataFrame:
    """One decision per ``(ticker, trade_date)`` from an audit with reruns.

    The row with the greatest decision time wins (unparsable times last), then
    the greatest price (NaN greatest) and signal.  ``runs`` counts every audit
    row of the key.  Rows whose date does not parse are dropped.
    """
    from barlake.functions.parsing import parse_utc_timestamp_text

    typed = audit.select(
        "ticker",
        F.try_to_date(F.col("trade_date"), "yyyy-MM-dd").alias("trade_date"),
        map_signal_word(F.col("signal")).alias("signal"),
        F.col("execution_price"),
        parse_utc_timestamp_text(F.col("decided_at")).alias("decided_at"),
    ).where(F.col("trade_date").isNotNull())
    best = F.max(
        F.struct(
            F.col("decided_at").isNotNull().alias("has_time"),
            "decided_at",
            "execution_price",
            "signal",
        )
    ).alias("best")
    return typed.groupBy("ticker", "trade_date").agg(best, F.count(F.lit(1)).alias("runs")).select(
        "ticker",
        "trade_date",
        F.col("best.signal").alias("signal"),
        F.col("best.execution_price").alias("execution_price"),
        F.col("best.decided_at").alias("decided_at"),
        "runs",
    )


def decision_outcomes(decisions: DataFrame, bars: DataFrame) -> DataFrame:
    """The session close and the next session's close and return after each decision.

    Decisions and bars are merged into one date-ordered stream per ticker (one
    exchange by ticker, no range join).  Reading the stream forward, the last
    bar at or before a decision gives ``session_close`` when it is on the
    decided date; reading it backward, the last bar seen is the first bar
    after the decision.
    """
    keys = decisions.select(
        "ticker",
        "trade_date",
        "signal",
        F.lit(0).alias("is_bar"),
        F.lit(None).cast("struct<trade_date:date,close:double>").alias("bar"),
    )
    bar_rows = bars.select(
        "ticker",
        "trade_date",
        F.lit(None).cast("string").alias("signal"),
        F.lit(1).alias("is_bar"),
        F.struct("trade_date", "close").alias("bar"),
    )
    merged = keys.unionByName(bar_rows)
    before = (
        Window.partitionBy("ticker")
        .orderBy(F.col("trade_date").asc(), F.col("is_bar").desc())
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    after = (
        Window.partitionBy("ticker")
        .orderBy(F.col("trade_date").desc(), F.col("is_bar").asc())
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    located = merged.select(
        "ticker",
        "trade_date",
        "signal",
        "is_bar",
        F.last("bar", ignorenulls=True).over(before).alias("prev_bar"),
        F.last("bar", ignorenulls=True).over(after).alias("next_bar"),
    ).where(F.col("is_bar") == 0)
    session_close = F.when(
        F.col("prev_bar.trade_date") == F.col("trade_date"), F.col("prev_bar.close")
    )
    out = located.select(
        "ticker",
        "trade_date",
        "signal",
        session_close.alias("session_close"),
        F.col("next_bar.trade_date").alias("next_date"),
        F.col("next_bar.close").alias("next_close"),
    )
    return out.withColumn(
        "next_return_pct",
        (F.try_divide(F.col("next_close"), F.col("session_close")) - 1) * 100,
    )
