"""Indicators and the rule on a hand-checkable eight-bar series."""

import datetime as dt
import math

from pyspark.sql import functions as F

from barlake.operators import indicators, signals
from barlake.schemas import BAR_SCHEMA

DATES = [dt.date(2024, 1, d) for d in (2, 3, 4, 5, 8, 9, 10, 11)]
CLOSES = [10, 11, 12, 13, 12.5, 9, 8, 8.5]
VOLUMES = [100, 200, 300, 400, 100, 300, 300, 900]

# Expected values, worked out by hand (RSI and bands with n = 3).
RETURN = [None, 10, 9.090909, 8.333333, -3.846154, -28, -11.111111, 6.25]
SMA7 = [10, 10.5, 11, 11.5, 11.7, 11.25, 10.785714, 10.571429]
AVG_VOL = [100, 150, 200, 250, 220, 233.333333, 242.857143, 325]
EMA = [10, 10.090909, 10.264463, 10.513148, 10.693771, 10.539792, 10.308902, 10.144456]
RSI3 = [None, None, None, 100, 80, 25.806452, 20, 31.550802]
UPPER3 = [None, None, 12.632993, 13.632993, 13.316497, 15.059026, 13.691946, 9.316497]
SIGNAL = ["NEUTRAL", "NEUTRAL", "NEUTRAL", "NEUTRAL", "BUY", "NEUTRAL", "NEUTRAL", "SELL"]


def _bars(spark, ticker="AAAA3", closes=CLOSES, volumes=VOLUMES, dates=DATES):
    rows = [(ticker, d, float(c), float(c), float(c), float(c), float(v)) for d, c, v in zip(dates, closes, volumes)]
    return spark.createDataFrame(rows, BAR_SCHEMA)


def _close(a, b):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(a, b, rel_tol=0, abs_tol=1e-6)


def test_worked_example(spark):
    bars = _bars(spark)
    windowed = bars.select(
        "ticker",
        "trade_date",
        "close",
        "volume",
        indicators.daily_return().alias("return_pct"),
        indicators.moving_average(7).alias("sma_7"),
        indicators.average_volume(21).alias("avg_volume_21"),
    )
    windowed = indicators.with_bollinger_bands(windowed, 3)
    full = indicators.with_recursive_indicators(windowed, rsi_period=3)
    out = full.withColumn("signal", signals.classify_signal()).orderBy("trade_date").collect()
    for i, r in enumerate(out):
        assert _close(r.return_pct, RETURN[i]), (i, r.return_pct)
        assert _close(r.sma_7, SMA7[i])
        assert _close(r.avg_volume_21, AVG_VOL[i])
        assert _close(r.ema_21, EMA[i])
        assert _close(r.rsi_14, RSI3[i]), (i, r.rsi_14)
        assert _close(r.band_upper, UPPER3[i]), (i, r.band_upper)
        assert r.signal == SIGNAL[i]


def test_flat_series_laws(spark):
    dates = [dt.date(2024, 1, 1) + dt.timedelta(days=i) for i in range(30)]
    bars = _bars(spark, closes=[0.1] * 30, volumes=[5] * 30, dates=dates)
    out = indicators.decision_inputs(bars).collect()
    for r in out:
        assert r.ema_21 == 0.1
        if r.band_upper is not None:
            assert r.band_upper == 0.1 and r.band_lower == 0.1
        if r.rsi_14 is not None:
            assert r.rsi_14 == 50.0
    assert sum(r.band_upper is None for r in out) == 19
    assert sum(r.rsi_14 is None for r in out) == 14


def test_zero_previous_close_gives_null_return(spark):
    bars = _bars(spark, closes=[0.0, 5.0], volumes=[1, 1], dates=DATES[:2])
    got = bars.select(indicators.daily_return().alias("r")).orderBy(F.col("r").asc_nulls_first()).collect()
    assert [r.r for r in got] == [None, None]


def test_tickers_do_not_affect_each_other(spark):
    a = _bars(spark, "AAAA3")
    b = _bars(spark, "BBBB4", closes=[c * 3 for c in CLOSES])
    alone = indicators.decision_inputs(a).collect()
    together = indicators.decision_inputs(a.unionByName(b)).where("ticker = 'AAAA3'").collect()
    key = lambda r: r.trade_date
    assert sorted(alone, key=key) == sorted(together, key=key)


def test_later_bars_never_change_earlier_values(spark):
    full = indicators.decision_inputs(_bars(spark)).where(F.col("trade_date") <= DATES[4])
    cut = indicators.decision_inputs(_bars(spark).where(F.col("trade_date") <= DATES[4]))
    assert sorted(full.collect()) == sorted(cut.collect())


def test_nan_or_null_rule_input_is_neutral(spark):
    rows = [(-1.0, 1.0, 2.0, 5.0, 4.0), (float("nan"), 1.0, 2.0, 5.0, 4.0), (-1.0, None, 2.0, 5.0, 4.0)]
    df = spark.createDataFrame(rows, "return_pct double, volume double, avg_volume_21 double, close double, ema_21 double")
    got = [r.s for r in df.select(signals.classify_signal().alias("s")).collect()]
    assert got == ["BUY", "NEUTRAL", "NEUTRAL"]
